"""Connected clusters, and those of daily product ids.

``connected_components`` turns any graph into stars around each component's
smallest node. A round first links every node's larger neighbours to the
smallest node it knows, then its smaller neighbours. Paths shrink by a constant
factor each round, so even long chains take few rounds. Both steps are a
partial aggregation and a join that Spark can split where one node has a very
large number of neighbours, and lineage is cut every round through the shared
checkpoint folder.

Daily ids are linked through shared link keys: (vendor, normalised barcode),
(vendor, sku) and the stable product id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.operators.joins import lookup_join
from pricetide.session import cut_lineage


def link_edges(int_prod: DataFrame) -> DataFrame:
    """Distinct (id, link) pairs; a link is a typed key such as 'u|vendor|upc'."""
    links = F.array_compact(F.array(
        F.when(F.col("upc_normalized").isNotNull(), F.concat_ws("\u0001", F.lit("u"), "vendor", "upc_normalized")),
        F.when(F.col("sku").isNotNull(), F.concat_ws("\u0001", F.lit("s"), "vendor", "sku")),
        F.concat_ws("\u0001", F.lit("i"), "stable_product_id"),
    ))
    return int_prod.select(F.col("product_daily_id").alias("id"), F.explode(links).alias("link")).distinct()


def _to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Relink the larger (or else the smaller) neighbours of every node to the
    smallest node among itself and its neighbours on that side."""
    if larger:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = edges.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    linked = edges.join(least, "a")
    if larger:
        return linked.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    others = linked.where(F.col("b") > F.col("least")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return others.unionByName(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a and b, of one
    orderable type) that has an edge to another node; a component is named by
    its smallest node."""
    edges = edges.where(F.col("a") != F.col("b")).select("a", "b")
    before = None
    while True:
        edges = cut_lineage(_to_smallest(_to_smallest(edges, larger=True), larger=False))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def component_labels(edges: DataFrame) -> DataFrame:
    """(id, label): the smallest id reachable from each id through shared links."""
    hubs = edges.groupBy("link").agg(F.min("id").alias("hub"))
    linked = connected_components(lookup_join(edges, hubs, "link", "inner").select(F.col("id").alias("a"), F.col("hub").alias("b")))
    labels = edges.select("id").distinct().join(linked.withColumnRenamed("node", "id"), "id", "left")
    return labels.select("id", F.coalesce("component", "id").alias("label"))


def product_identity_clusters(int_prod: DataFrame) -> DataFrame:
    """Per daily id: its cluster (smallest id in it), cluster size and the
    number of distinct product keys in the cluster."""
    labels = component_labels(link_edges(int_prod))
    keys = int_prod.select(F.col("product_daily_id").alias("id"), "product_key").distinct().join(labels, "id")
    per_cluster = keys.groupBy("label").agg(
        F.count_distinct("id").alias("cluster_size"), F.count_distinct("product_key").alias("products"))
    return labels.join(per_cluster, "label").select(
        F.col("id").alias("product_daily_id"), F.col("label").alias("cluster_id"), "cluster_size", "products")

"""Approximate nearest neighbours by largest inner product, over graphs.

Vectors are dealt into shards, and each shard has a directed graph of its own.
Vectors join the graph in batches: a greedy search for each proposes
neighbours, and pruning keeps an edge only if no kept neighbour is clearly
closer to its end than the vector itself, so edges stay few and lead in
different directions. A query is answered by a beam search in every shard,
whose best results are scored in double precision and merged.

One more coordinate makes all vectors of a shard equally long. The nearest
vector to a query is then the one with the largest inner product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.llm.texts import map_texts, saved

SHARD_ROWS = 8192
QUERY_ROWS = 16384
_BATCH = 512
_EXPANDED = 4  # nodes of a beam whose neighbours are looked at in one step


def doubles(values: list | None) -> np.ndarray | None:
    """The vector in double precision; None if it is NULL, zero or holds a
    component that isn't a finite number."""
    if not values or None in values:
        return None
    vector = np.array(values, np.float64)
    return vector if np.isfinite(vector).all() and vector.any() else None


def equally_long(vectors: np.ndarray) -> np.ndarray:
    """The vectors, scaled together, with one more coordinate that gives all of
    them the same length."""
    scaled = vectors / np.abs(vectors).max()
    squares = (scaled**2).sum(axis=1)
    return np.hstack([scaled, np.sqrt(squares.max() - squares)[:, None]]).astype(np.float32)


def beam_search(points: np.ndarray, edges: np.ndarray, starts: np.ndarray, queries: np.ndarray, width: int) -> np.ndarray:
    """For each query the ``width`` nearest nodes that a greedy search from
    ``starts`` finds, nearest first, -1 where there are fewer."""
    squares = np.einsum("nd,nd->n", points, points)
    starts = starts[:width]
    beam = np.full((len(queries), width), -1)
    far = np.full((len(queries), width), np.inf, np.float32)
    beam[:, :len(starts)] = starts
    far[:, :len(starts)] = squares[starts] - 2 * queries @ points[starts].T
    open_ = beam >= 0
    rows = np.arange(len(queries))
    while len(rows):
        ids, distances, unseen = beam[rows], far[rows], open_[rows]
        # Look at the neighbours of the nearest nodes not yet expanded.
        key = np.where(unseen, distances, np.inf)
        nearest = np.argpartition(key, _EXPANDED - 1, axis=1)[:, :_EXPANDED]
        chosen = np.take_along_axis(unseen, nearest, 1)
        found = np.where(chosen[:, :, None], edges[np.take_along_axis(ids, nearest, 1)], -1).reshape(len(rows), -1)
        np.put_along_axis(unseen, nearest, False, 1)
        to = squares[found] - 2 * np.matmul(points[found], queries[rows][:, :, None])[:, :, 0]
        ids = np.hstack([ids, found])
        distances = np.hstack([distances, np.where(found < 0, np.inf, to)])
        unseen = np.hstack([unseen, found >= 0])
        # Of equal nodes the first stays, which may be expanded already.
        order = np.argsort(ids, axis=1, kind="stable")
        ordered = np.take_along_axis(ids, order, 1)
        again = np.zeros(ids.shape, bool)
        np.put_along_axis(again, order[:, 1:], ordered[:, 1:] == ordered[:, :-1], 1)
        distances[again] = np.inf
        best = np.argsort(distances, axis=1, kind="stable")[:, :width]
        far[rows] = np.take_along_axis(distances, best, 1)
        beam[rows] = np.where(np.isinf(far[rows]), -1, np.take_along_axis(ids, best, 1))
        open_[rows] = np.take_along_axis(unseen, best, 1) & (beam[rows] >= 0)
        rows = rows[open_[rows].any(axis=1)]
    return beam


def pruned(points: np.ndarray, nodes: np.ndarray, proposed: np.ndarray, degree: int, relaxed: float) -> np.ndarray:
    """At most ``degree`` of the nodes ``proposed`` (-1: none) for each of
    ``nodes``. The nearest one stays, then all others go that are ``relaxed``
    times closer to it than to the node, and so on."""
    proposed = np.sort(proposed, axis=1)
    proposed[:, 1:][proposed[:, 1:] == proposed[:, :-1]] = -1
    ends = points[proposed]
    squares = np.einsum("bcd,bcd->bc", ends, ends)
    own = squares - 2 * np.matmul(ends, points[nodes][:, :, None])[:, :, 0] + (points[nodes] ** 2).sum(axis=1)[:, None]
    own[(proposed < 0) | (proposed == nodes[:, None])] = np.inf
    between = squares[:, :, None] + squares[:, None, :] - 2 * np.matmul(ends, ends.transpose(0, 2, 1))
    kept = np.full((len(nodes), degree), -1)
    each = np.arange(len(nodes))
    for place in range(degree):
        nearest = own.argmin(axis=1)
        left = np.isfinite(own[each, nearest])
        if not left.any():
            break
        kept[left, place] = proposed[each, nearest][left]
        own[each, nearest] = np.inf
        own[relaxed**2 * between[each, nearest] <= own] = np.inf
    return kept


def build_graph(points: np.ndarray, degree: int, width: int, relaxed: float) -> tuple[np.ndarray, np.ndarray]:
    """The edges of each point (-1: none), and the nodes where searches start:
    the most central point, or all if a beam holds them all."""
    edges = np.full((len(points), degree), -1)
    order = np.random.default_rng(5).permutation(len(points))
    center = int(((points - points.mean(axis=0)) ** 2).sum(axis=1).argmin())
    order = np.concatenate([[center], order[order != center]])
    at = 1
    while at < len(order):
        batch = order[at:at + min(at, _BATCH)]
        near = beam_search(points, edges, order[:at] if at <= width else order[:1], points[batch], width)
        edges[batch] = pruned(points, batch, near, degree, relaxed)
        # The neighbours link back, and prune their own edges where too many.
        source, target = np.repeat(batch, degree), edges[batch].ravel()
        source, target = source[target >= 0], target[target >= 0]
        far = ((points[source] - points[target]) ** 2).sum(axis=1)
        by_target = np.lexsort((far, target))
        source, target = source[by_target], target[by_target]
        nodes, first, count = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, count)
        new = np.full((len(nodes), degree), -1)
        near = place < degree
        new[np.repeat(np.arange(len(nodes)), count)[near], place[near]] = source[near]
        for some in range(0, len(nodes), _BATCH):
            part = slice(some, some + _BATCH)
            edges[nodes[part]] = pruned(points, nodes[part], np.hstack([edges[nodes[part]], new[part]]), degree, relaxed)
        at += len(batch)
    return edges, np.arange(len(points)) if len(points) <= width else np.array([center])


def graph_index(vectors: DataFrame, copies: int, degree: int = 32, width: int = 64, relaxed: float = 1.2) -> DataFrame:
    """A searchable table of ``vectors`` (vec_id, digest, vector): one row per
    distinct vector with its shard, node number, edges, whether searches start
    there, and the ``copies`` smallest ids that have it."""
    ids = vectors.select("digest", "vec_id").distinct().withColumn(
        "place", F.row_number().over(Window.partitionBy("digest").orderBy("vec_id"))).where(F.col("place") <= copies)
    ids = ids.groupBy("digest").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    nodes = saved(vectors.groupBy("digest").agg(F.first("vector").alias("vector")).join(ids, "digest"), "distinct-vectors")
    shards = 1 + nodes.count() // SHARD_ROWS
    dealt = nodes.select(
        F.octet_length("vector").alias("size"), F.pmod(F.xxhash64("digest"), F.lit(shards)).cast("int").alias("shard"), "vector", "ids")

    def build(table: pa.Table) -> pa.Table:
        points = equally_long(np.stack([np.frombuffer(v) for v in table["vector"].to_pylist()]))
        edges, starts = build_graph(points, degree, width, relaxed)
        return table.append_column("node", pa.array(np.arange(len(points)), pa.int32())).append_column(
            "edges", pa.array([e[e >= 0] for e in edges], pa.list_(pa.int32()))).append_column(
            "starts", pa.array(np.isin(np.arange(len(points)), starts)))

    return saved(dealt.repartition(4 * shards, "size", "shard").groupBy("size", "shard").applyInArrow(
        build, "size int, shard int, vector binary, ids array<long>, node int, edges array<int>, starts boolean"), "vector-graph")


def search_shard(graph: pa.Table, queries: pa.Table, count: int, width: int) -> pa.Table:
    """(query_id, ids, score): the ``count`` best vectors of one shard for each query."""
    empty = pa.table({"query_id": pa.array([], pa.int64()), "ids": pa.array([], pa.list_(pa.int64())), "score": pa.array([], pa.float64())})
    if not len(graph) or not len(queries):
        return empty
    graph = graph.sort_by("node")
    vectors = np.stack([np.frombuffer(v) for v in graph["vector"].to_pylist()])
    lists = graph["edges"].to_pylist()
    edges = np.full((len(lists), max(1, *map(len, lists)) if len(lists) > 1 else 1), -1)
    for node, own in enumerate(lists):
        edges[node, :len(own)] = own
    points, starts = equally_long(vectors), np.flatnonzero(graph["starts"].to_numpy())
    found = []
    for at in range(0, len(queries), _BATCH):
        wanted = np.stack([np.frombuffer(v) for v in queries["vector"].slice(at, _BATCH).to_pylist()])
        scaled = np.hstack([wanted / np.abs(wanted).max(axis=1)[:, None], np.zeros((len(wanted), 1))]).astype(np.float32)
        near = beam_search(points, edges, starts, scaled, width)
        scores = np.where(near < 0, -np.inf, np.matmul(vectors[near], wanted[:, :, None])[:, :, 0])
        best = np.argsort(-scores, axis=1, kind="stable")[:, :count]
        nodes, scores = np.take_along_axis(near, best, 1), np.take_along_axis(scores, best, 1)
        query, place = np.nonzero(nodes >= 0)
        found.append(pa.table({
            "query_id": queries["query_id"].slice(at, _BATCH).combine_chunks().take(pa.array(query)),
            "ids": graph["ids"].combine_chunks().take(pa.array(nodes[query, place])), "score": scores[query, place]}))
    return pa.concat_tables(found)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = 20, width: int = 160) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row of ``queries`` the
    ``count`` rows of ``vectors`` (both vec_id, embedding) with the largest
    inner product that were found, ties to the smaller vec_id; all if there are
    fewer. A vector with the query's own vec_id isn't among them.

    Vectors that are NULL, zero or hold a NULL or non-finite component, and
    rows without a vec_id, take no part; vectors of different length don't
    meet. Rows that repeat an id and its vector are one; of different vectors
    with one id, one is searched for.

    Every vector is indexed. A wider beam finds more and takes longer. Queries
    meet the shards in blocks, whatever their number.
    """

    def read():
        def compute(rows):
            found = [doubles(row) for row in rows]
            return ([None if v is None else v.tobytes() for v in found],
                    [None if v is None else xxhash.xxh3_128_digest(v.tobytes()) for v in found])

        return compute

    def readable(frame, purpose):
        rows = map_texts(frame.select(F.col("vec_id").cast("long"), "embedding"), read, "vector binary, digest binary", text="embedding")
        return saved(rows.where("vector is not null and vec_id is not null"), purpose)

    graph = graph_index(readable(vectors, "vectors"), count + 1)
    asked = saved(readable(queries, "queries").groupBy("vec_id").agg(F.min_by("vector", "digest").alias("vector")).select(
        F.col("vec_id").alias("query_id"), F.octet_length("vector").alias("size"), "vector"), "distinct-queries")
    blocks = 1 + asked.count() // QUERY_ROWS
    shards = 1 + (graph.agg(F.max("shard")).first()[0] or 0)
    asked = asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int")).withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    graph = graph.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    keys = ["size", "shard", "block"]
    tasks = 4 * blocks * shards
    found = graph.repartition(tasks, *keys).groupBy(*keys).cogroup(asked.repartition(tasks, *keys).groupBy(*keys)).applyInArrow(
        lambda shard, block: search_shard(shard, block, count + 1, width), "query_id long, ids array<long>, score double")
    others = found.select("query_id", F.explode("ids").alias("vec_id"), "score").where(F.col("vec_id") != F.col("query_id"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return others.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")

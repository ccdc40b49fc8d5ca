"""Jobs that maintain written tables across deliveries, and identity
clustering across product files.

Each function takes ``(spark, data_dir)``. Tables it maintains are written
below a fresh folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.operators import clusters, identity, merge, staging, versions
from pricetide.plans.models import StarModels, replace_table
from pricetide.session import new_work_dir, stored
from pricetide.sources.tables import read_table


def price_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged price table of the current delivery after merging the
    next price delivery into it."""
    work = new_work_dir(spark, "price-upsert")
    root = f"{work}/stg_prices"
    merge.create_staged_prices(read_table(spark, data_dir, "price_observations"), root)
    merge.merge_staged_prices(spark, root, read_table(spark, data_dir, "price_increment"), f"{work}/_scratch/increment")
    return merge.read_staged_prices(spark, root)


def product_refresh_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product dimension of the current product file after merging the
    next day's product file into it."""
    work = new_work_dir(spark, "product-merge")
    root = f"{work}/dim_products"
    merge.create_product_dimension(read_table(spark, data_dir, "product_listings"), root)
    merge.merge_product_file(spark, root, read_table(spark, data_dir, "product_refresh"), f"{work}/_scratch/refresh")
    return merge.read_product_dimension(spark, root)


def product_versions(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every name and pack size that a product had in the daily product files,
    and how many prices fall into its time.

    Writes the table product_versions, and as fct_prices the facts of the daily
    price files with the name and size in force on their day, below ``root`` or
    else a new folder below the shared checkpoint folder."""
    root = root or new_work_dir(spark, "versions")
    resolved = identity.int_products(staging.stg_products(read_table(spark, data_dir, "product_deliveries"), ["delivered_on"]), ["delivered_on"])
    found = replace_table(versions.product_versions(resolved.withColumn("delivered_on", F.to_date("delivered_on"))), f"{root}/product_versions", "product_versions")
    facts = stored(StarModels.from_folder(spark, data_dir, prices="price_deliveries").fct_prices, "delivered-facts")
    priced = replace_table(versions.versioned_facts(facts, found), f"{root}/fct_prices", "fct_prices")
    return versions.with_price_counts(found, priced)


def product_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected clusters of the daily ids of both product files."""
    raw = read_table(spark, data_dir, "product_listings").unionByName(read_table(spark, data_dir, "product_refresh"))
    return clusters.product_identity_clusters(identity.int_products(staging.stg_products(raw)))


def publish_marts(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Build and publish dim_date, dim_products, fct_prices and
    mart_price_trends under ``target`` (a fresh folder below the shared
    checkpoint folder when not given); report rows written per table."""
    from pricetide.plans.pipeline import publish_marts as publish

    return publish(StarModels.from_folder(spark, data_dir), target or new_work_dir(spark, "marts"))

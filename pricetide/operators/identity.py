"""Identity resolution: daily product ids to stable, vendor-scoped keys.

The source regenerates product ids every day, so a product is identified by
its barcode, else its sku, else a hash of name and pack size, always within
its vendor. int_products is a row-wise projection (no shuffle); the product
dimension keeps one representative row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricetide.functions import key_tier, normalize_upc, stable_product_id, surrogate_key
from pricetide.functions.identity import UNKNOWN_KEY

INT_PRODUCTS_COLUMNS = [
    "product_key", "product_daily_id", "stable_product_id", "upc_normalized",
    "vendor", "product_name", "units", "sku", "upc",
]
DIM_PRODUCTS_COLUMNS = [
    "product_key", "stable_product_id", "vendor", "product_name", "units",
    "sku", "upc", "upc_normalized", "key_tier",
]
KEY_TIERS = ["upc", "sku", "hash", "unknown"]


def int_products(stg: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Attach the stable id, the normalised barcode and the surrogate key.
    Columns named in ``keep`` pass through."""
    sid = stable_product_id(F.col("vendor"), F.col("upc"), F.col("sku"), F.col("product_name"), F.col("units"))
    return (
        stg.select(
            "product_daily_id", "vendor", "product_name", "units", "sku", "upc",
            normalize_upc(F.col("upc")).alias("upc_normalized"),
            sid.alias("stable_product_id"),
            *keep,
        )
        .withColumn("product_key", surrogate_key(F.col("stable_product_id")))
        .select(*INT_PRODUCTS_COLUMNS, *keep)
    )


def unknown_member(spark: SparkSession) -> DataFrame:
    """The dimension row that orphan facts point at."""
    null = F.lit(None).cast("string")
    return spark.range(1).select(
        F.lit(UNKNOWN_KEY).alias("product_key"),
        F.lit("unknown").alias("stable_product_id"),
        F.lit("unknown").alias("vendor"),
        F.lit("Unknown Product").alias("product_name"),
        null.alias("units"),
        null.alias("sku"),
        null.alias("upc"),
        null.alias("upc_normalized"),
        F.lit("unknown").alias("key_tier"),
    )


def representative_rows(int_prod: DataFrame) -> DataFrame:
    """One row per product key: the greatest daily id compared as strings
    (so '9' beats '10'), ties by the other columns ascending, NULLs last."""
    w = Window.partitionBy("product_key").orderBy(
        F.col("product_daily_id").desc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in INT_PRODUCTS_COLUMNS if c not in ("product_key", "product_daily_id")],
    )
    return int_prod.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def dim_products(int_prod: DataFrame) -> DataFrame:
    """Product dimension with its unknown member."""
    reps = representative_rows(int_prod).select(
        *[c for c in DIM_PRODUCTS_COLUMNS if c != "key_tier"],
        key_tier(F.col("stable_product_id")).alias("key_tier"),
    )
    return reps.unionByName(unknown_member(int_prod.sparkSession))

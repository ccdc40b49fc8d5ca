"""Diagnostics of the feed and of identity resolution: match rates, format
mix, orphan and hot ids, price-text profile, rejected rows, name variants
and barcode collisions.

Shares of a total are computed after aggregation: the few aggregated rows
(formats, or the top ids plus the total) are small by construction, so
relating them to their total moves no unbounded data into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions import classify_price_format, clean_text, month_start, parse_money, key_tier
from pricetide.functions.identity import UNKNOWN_KEY
from pricetide.functions.numeric import share_pct
from pricetide.operators.joins import DEFAULT_BROADCAST_BYTES, fits_broadcast
from pricetide.operators.staging import dedup_rank, product_keep_condition, typed_prices
from pricetide.session import cut_lineage, stored
from pricetide.sources.tables import PRODUCT_COLUMNS, raw_prices, require_columns


def fact_match_rate(facts: DataFrame) -> DataFrame:
    """Per month: fact rows, rows matched to a real product, and their share."""
    return facts.groupBy(month_start(F.col("observed_at")).alias("price_month")).agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_if(F.col("product_key") != UNKNOWN_KEY).alias("matched_rows"),
    ).withColumn("pct_matched", share_pct(F.col("matched_rows"), F.col("fact_rows")))


def identity_coverage(int_prod: DataFrame) -> DataFrame:
    """Rows, distinct daily ids and distinct products per identification tier."""
    return int_prod.groupBy(key_tier(F.col("stable_product_id")).alias("key_tier")).agg(
        F.count(F.lit(1)).alias("id_rows"),
        F.count_distinct("product_daily_id").alias("daily_ids"),
        F.count_distinct("product_key").alias("products"),
    )


def price_format_mix(stg_prices: DataFrame) -> DataFrame:
    """Staged rows per price format and their share of all staged rows."""
    per_format = stg_prices.groupBy("price_format").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return per_format.select("price_format", "rows", share_pct(F.col("rows"), total).alias("pct_rows"))


def orphan_price_ids(stg_prices: DataFrame, int_prod: DataFrame,
                     max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Staged daily ids that match no product row (NULL ids form one
    group), with row counts and first and last times. Prices are counted per
    id before the anti-join, so only distinct ids meet the product ids."""
    per_id = stg_prices.groupBy("product_daily_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("observed_at").alias("first_seen"),
        F.max("observed_at").alias("last_seen"),
    )
    ids = int_prod.select("product_daily_id").where(F.col("product_daily_id").isNotNull()).distinct()
    if fits_broadcast(ids, max_broadcast_bytes):
        ids = F.broadcast(ids)
    return per_id.join(ids, "product_daily_id", "left_anti")


def top_observed_products(stg_prices: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` daily ids with the most staged rows (ties by id), with
    their share of all staged rows, NULL ids included in the total."""
    per_id = cut_lineage(stg_prices.groupBy("product_daily_id").agg(F.count(F.lit(1)).alias("rows")))
    top = per_id.where(F.col("product_daily_id").isNotNull()).orderBy(
        F.col("rows").desc(), F.col("product_daily_id")).limit(k)
    total = per_id.agg(F.sum("rows").alias("rows")).select(F.lit(None).cast("string").alias("product_daily_id"),
                                                            "rows", F.lit(True).alias("_total"))
    both = top.withColumn("_total", F.lit(False)).unionByName(total)
    everything = Window.partitionBy()
    ranked = both.withColumn("_all", F.max(F.when(F.col("_total"), F.col("rows"))).over(everything))
    order = Window.partitionBy("_total").orderBy(F.col("rows").desc(), F.col("product_daily_id"))
    return ranked.where(~F.col("_total")).select(
        F.row_number().over(order).cast("int").alias("rank"),
        "product_daily_id", "rows",
        (F.col("rows") * 100.0 / F.col("_all")).alias("pct_rows"),
    )


def price_text_profile(raw: DataFrame) -> DataFrame:
    """Every distinct trimmed current-price text with its row count and the
    format and amount staging gives it. Texts are counted first and parsed
    once each."""
    texts = raw_prices(raw).groupBy(clean_text(F.col("current_price")).alias("raw_text")).agg(
        F.count(F.lit(1)).alias("rows"))
    amount = parse_money(F.col("raw_text"))
    return texts.select("raw_text", "rows", classify_price_format(F.col("raw_text"), amount).alias("price_format"),
                        amount.alias("parsed_price"))


def _raw_json(cols: list[str]) -> F.Column:
    """The raw row as JSON, NULL fields included."""
    return F.to_json(F.struct(*[F.col(f"`{c}`") for c in cols]), {"ignoreNullFields": "false"})


def product_rejects(raw: DataFrame) -> DataFrame:
    """Raw product rows staging drops, with the first reason that applies."""
    p = require_columns(raw.withColumn("raw_row", _raw_json(raw.columns)), [*PRODUCT_COLUMNS, "raw_row"], "PRODUCT")
    reason = (
        F.when(F.col("id").isNull(), F.lit("null_id"))
        .when(F.col("vendor").isNull(), F.lit("null_vendor"))
        .when(F.col("vendor").contains(":"), F.lit("shifted_vendor"))
    )
    return p.where(~product_keep_condition(F.col("id"), F.col("vendor"))).select(
        F.lit("product").alias("source"), reason.alias("reason"), "raw_row")


def price_rejects(raw: DataFrame) -> DataFrame:
    """Raw price rows staging drops: unparseable times, and rows that lose
    the deduplication of their (id, time)."""
    typed = typed_prices(raw.withColumn("raw_row", _raw_json(raw.columns)), keep=["raw_row"])
    t = stored(typed.withColumn("_row", F.monotonically_increasing_id()), "numbered-prices")
    bad = t.where(F.col("observed_at").isNull()).select(F.lit("bad_time").alias("reason"), "raw_row")
    # Survivors are found by a top-1 and taken away by row number, so the copies
    # of one (id, time) never meet in one task.
    timed = t.where(F.col("observed_at").isNotNull())
    kept = timed.withColumn("_rank", dedup_rank("_row")).where(F.col("_rank") == 1).select("_row")
    dup = timed.join(kept, "_row", "left_anti").select(F.lit("duplicate").alias("reason"), "raw_row")
    return bad.unionByName(dup).select(F.lit("price").alias("source"), "reason", "raw_row")


def rejected_rows(raw_products_df: DataFrame, raw_prices_df: DataFrame) -> DataFrame:
    """Every raw row staging drops, unchanged (as JSON), with source and reason."""
    return product_rejects(raw_products_df).unionByName(price_rejects(raw_prices_df))


def staging_rejects(quarantine: DataFrame) -> DataFrame:
    """Quarantined row counts per source and reason."""
    return quarantine.groupBy("source", "reason").agg(F.count(F.lit(1)).alias("rows"))


def product_name_variants(int_prod: DataFrame) -> DataFrame:
    """Products listed under more than one distinct name."""
    return int_prod.groupBy("product_key").agg(
        F.min("vendor").alias("vendor"),
        F.count_distinct("product_daily_id").alias("daily_ids"),
        F.count_distinct("product_name").alias("names"),
    ).where(F.col("names") > 1)


def upc_collisions(int_prod: DataFrame) -> DataFrame:
    """Normalised barcodes reached from several raw texts or vendors."""
    return int_prod.where(F.col("upc").isNotNull()).groupBy("upc_normalized").agg(
        F.count_distinct("upc").alias("raw_forms"),
        F.count_distinct("vendor").alias("vendors"),
        F.count_distinct("product_key").alias("products"),
        (F.max(F.length("upc")) > 13).alias("truncated"),
    ).where((F.col("raw_forms") > 1) | (F.col("vendors") > 1))

"""Staging models: clean products and typed, classified, deduplicated prices.

stg_products keeps every qualifying product row (repeats included); its only
filters are on the raw id and vendor. stg_prices parses, classifies and keeps
one row per (daily id, scrape time): the cheapest, NULL prices last, ties by
the remaining columns. The deduplication is the only full-size shuffle of
the price feed; unparseable times are dropped before it so they never enter
the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions import (
    clean_text,
    parse_money,
    parse_scrape_time,
    trim_spaces,
)
from pricetide.functions.money import classify_lowered
from pricetide.sources.tables import PRICE_COLUMNS, PRODUCT_COLUMNS, require_columns

STG_PRODUCTS_COLUMNS = [
    "product_daily_id", "vendor", "product_name", "brand", "units", "sku", "upc", "detail_url",
]
STG_PRICES_COLUMNS = [
    "product_daily_id", "observed_at", "current_price_raw", "old_price_raw", "price_per_unit_raw",
    "status_note", "price_format", "current_price", "old_price", "is_on_sale",
]
# The columns that decide which row of one (id, time) survives, in order:
# the cheapest, NULL prices last, then the remaining columns ascending with
# NULLs last. The format, old price and sale flag are functions of these
# texts, so they can never break a tie and are left out of the sort.
_DEDUP_ORDER = ["current_price", "current_price_raw", "old_price_raw", "price_per_unit_raw", "status_note"]


def product_keep_condition(id_col, vendor_col):
    """Raw product rows staging keeps: id and vendor present and the vendor
    holding no ':' (a URL or timestamp there marks a column-shifted row)."""
    return id_col.isNotNull() & vendor_col.isNotNull() & ~vendor_col.contains(":")


def stg_products(raw: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Clean the scraped product file. Columns named in ``keep`` pass through
    as text."""
    p = require_columns(raw, PRODUCT_COLUMNS + list(keep), "PRODUCT")
    return p.where(product_keep_condition(F.col("id"), F.col("vendor"))).select(
        trim_spaces(F.col("id")).alias("product_daily_id"),
        F.coalesce(F.lower(trim_spaces(F.col("vendor"))), F.lit("unknown")).alias("vendor"),
        trim_spaces(F.col("product_name")).alias("product_name"),
        clean_text(F.col("brand")).alias("brand"),
        clean_text(F.col("units")).alias("units"),
        clean_text(F.col("sku")).alias("sku"),
        clean_text(F.col("upc")).alias("upc"),
        trim_spaces(F.col("detail_url")).alias("detail_url"),
        *keep,
    )


def parsed_prices(raw: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Trimmed texts, parsed scrape time and parsed current price of every
    raw price row: everything deduplication needs. Columns named in
    ``keep`` pass through unchanged."""
    p = require_columns(raw, PRICE_COLUMNS + list(keep), "PRICE")
    current_raw = clean_text(F.col("current_price"))
    return p.select(
        trim_spaces(F.col("product_id")).alias("product_daily_id"),
        parse_scrape_time(F.col("nowtime")).alias("observed_at"),
        current_raw.alias("current_price_raw"),
        clean_text(F.col("old_price")).alias("old_price_raw"),
        clean_text(F.col("price_per_unit")).alias("price_per_unit_raw"),
        clean_text(F.col("other")).alias("status_note"),
        parse_money(current_raw).alias("current_price"),
        *[F.col(c) for c in keep],
    )


def classified(parsed: DataFrame) -> DataFrame:
    """Add the price format, the parsed old price and the sale flag, all
    functions of the raw texts. The lower-cased text is projected once, and
    Spark keeps it as its own expression rather than repeating it per test."""
    lowered = parsed.withColumn("_lowered", F.lower(F.col("current_price_raw")))
    extra = [c for c in parsed.columns if c not in STG_PRICES_COLUMNS]
    return lowered.select(
        "product_daily_id", "observed_at", "current_price_raw", "old_price_raw", "price_per_unit_raw",
        "status_note",
        classify_lowered(F.col("_lowered"), F.col("current_price")).alias("price_format"),
        "current_price",
        parse_money(F.col("old_price_raw")).alias("old_price"),
        F.col("old_price_raw").isNotNull().alias("is_on_sale"),
        *extra,
    )


def typed_prices(raw: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Parse and classify every raw price row, before any row is dropped."""
    return classified(parsed_prices(raw, keep))


def dedup_rank(*then, within: tuple = ()) -> F.Column:
    """Row number within one (daily id, scrape time), and the columns of
    ``within``; 1 is the survivor. Rows equal in every column are ordered by
    ``then``."""
    w = Window.partitionBy("product_daily_id", "observed_at", *within).orderBy(
        *[F.col(c).asc_nulls_last() for c in _DEDUP_ORDER], *then
    )
    return F.row_number().over(w)


def dedup_prices(rows: DataFrame) -> DataFrame:
    """Keep the cheapest row per (daily id, scrape time), NULL ids grouping
    together.

    Spark plans the rank filter as a top-1 per key in every task before the
    shuffle and again after it, so even one (id, time) whose copies were a
    third of the feed reaches the exchange as at most one row per task.
    """
    return rows.withColumn("_rank", dedup_rank()).where(F.col("_rank") == 1).drop("_rank")


def dedup_history(rows: DataFrame) -> DataFrame:
    """The survivors of ``dedup_prices`` after every delivery: each row that
    was the best so far when delivered (``delivered_on``), with the delivery
    that replaced it (``replaced_on``; NULL if none did)."""
    best = rows.withColumn("_rank", dedup_rank(within=("delivered_on",))).where("_rank = 1")
    place = best.withColumn("_place", F.struct(*[x for i, c in enumerate(_DEDUP_ORDER) for x in (F.isnull(c).alias(f"none{i}"), F.col(c).alias(f"text{i}"))]))
    by_day = Window.partitionBy("product_daily_id", "observed_at").orderBy("delivered_on")
    before = F.min("_place").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    kept = place.withColumn("_before", before).where("_before is null or _place < _before")
    return kept.withColumn("replaced_on", F.lead("delivered_on").over(by_day)).drop("_rank", "_place", "_before")


def stg_prices(raw: DataFrame) -> DataFrame:
    """Typed, classified, deduplicated prices. Formats are assigned after
    the deduplication shuffle, to the surviving rows only."""
    parsed = parsed_prices(raw).where(F.col("observed_at").isNotNull())
    return classified(dedup_prices(parsed)).select(*STG_PRICES_COLUMNS)

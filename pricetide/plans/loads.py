"""Load-side jobs over the delivered tables under a folder: watermark,
incremental rows, skipped rows, changed archives, member selection, row
counts, schema validation and the drift that appending prices while
replacing products produces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetide.operators import diagnostics
from pricetide.plans.models import StarModels
from pricetide.session import new_work_dir
from pricetide.sources import archives, loads, storage
from pricetide.sources.tables import read_table
from pricetide.streaming import late_prices, scrape_runs


def high_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest parseable scrape time of the raw price table."""
    return loads.high_watermark(read_table(spark, data_dir, "price_observations"))


def incremental_price_load(spark: SparkSession, data_dir: str, raw_root: str | None = None) -> DataFrame:
    """Append the next price delivery to the raw price table below
    ``raw_root`` and return the appended rows. A missing table is first
    loaded from the current delivery; without ``raw_root`` a new one is made
    below the shared checkpoint folder."""
    root = f"{raw_root or new_work_dir(spark, 'raw')}/PRICE"
    if storage.read_table_segments(spark, root) is None:
        loads.full_refresh_load(read_table(spark, data_dir, "price_observations"), root, "PRICE")
    return loads.incremental_load(spark, read_table(spark, data_dir, "price_increment"), root)[1]


def late_rows_skipped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the next price delivery an incremental load leaves out."""
    existing = read_table(spark, data_dir, "price_observations")
    new = read_table(spark, data_dir, "price_increment")
    return loads.late_rows_summary(new, existing)


def changed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered archives whose stamp is missing or was never loaded."""
    return archives.changed_sources(read_table(spark, data_dir, "source_archives"),
                                    read_table(spark, data_dir, "load_markers"))


def archive_member_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product and price members of every delivered archive."""
    return archives.archive_member_scan(read_table(spark, data_dir, "source_archives"))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the two raw tables."""
    return loads.table_row_counts({
        "PRODUCT": read_table(spark, data_dir, "product_listings"),
        "PRICE": read_table(spark, data_dir, "price_observations"),
    })


def validate_raw_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presence of every column staging reads, per raw table. Stops with an
    error that names the missing ones, if any."""
    tables = {"PRODUCT": read_table(spark, data_dir, "product_listings"), "PRICE": read_table(spark, data_dir, "price_observations")}
    loads.require_raw_schema(tables)
    return loads.validate_raw_schema(spark, tables)


def drift_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly match rate when prices accumulate incrementally while the
    product file is replaced by the next day's."""
    existing = read_table(spark, data_dir, "price_observations")
    appended = loads.rows_after(read_table(spark, data_dir, "price_increment"), existing)
    prices = existing.unionByName(appended)
    m = StarModels(spark, read_table(spark, data_dir, "product_refresh"), prices)
    return diagnostics.fact_match_rate(m.fct_prices)


def stream_late_arrivals(spark: SparkSession, data_dir: str, state_root: str | None = None) -> DataFrame:
    """Per delivery, the price rows that landed in months already closed and
    the rewrite they cause. Give ``state_root`` to continue from earlier runs."""
    # A pattern, as a stream takes a single file only through one.
    return late_prices.stream_late_arrivals(
        spark, f"{data_dir}/price_deliveries*.parquet", state_root or new_work_dir(spark, "late-prices"))


def scrape_sessions(spark: SparkSession, data_dir: str, state_root: str | None = None) -> DataFrame:
    """When each retailer's scraping runs started and ended, and how many prices
    they brought. Give ``state_root`` to continue from earlier runs."""
    products = StarModels.from_folder(spark, data_dir).int_products
    return scrape_runs.follow_scrape_runs(
        spark, f"{data_dir}/price_deliveries*.parquet", products, state_root or new_work_dir(spark, "scrape-runs"))

"""Retailers' scraping runs, followed as price files arrive.

A run is a series of prices of one vendor without a longer pause. Each batch is
reduced to its runs within a day, and runs merge: two that overlap or follow
each other within the pause are one. So the result depends neither on how files
were batched nor on their order, and no batch looks at earlier prices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricetide.functions import micros, parse_scrape_time, trim_spaces
from pricetide.operators.joins import lookup_join
from pricetide.session import stored
from pricetide.streaming.batches import process_new_files, read_results

# Every batch sends the vendors of all products to each task anew, so only a
# small table is sent; a larger one is joined by a shuffle.
_SENT_BYTES = 4 * 1024 * 1024
RUNS = "vendor string, started_at timestamp_ntz, ended_at timestamp_ntz, rows bigint"


def is_on_time(days: int) -> F.Column:
    """Whether a row was scraped on its delivery day or at most ``days`` before."""
    scraped = parse_scrape_time(F.col("nowtime")).cast("date")
    return F.coalesce(F.date_diff("delivered_on", scraped).between(0, days), F.lit(False))


def runs_within_days(prices: DataFrame, vendors: DataFrame, minutes: int) -> DataFrame:
    """Runs of each vendor and day. ``vendors`` (product_daily_id, vendor) tells
    whose prices they are; an id with several vendors counts for each, one with
    none for 'unknown'."""
    times = prices.select(trim_spaces(F.col("product_id")).alias("product_daily_id"), parse_scrape_time(F.col("nowtime")).alias("at"))
    named = lookup_join(times, vendors, "product_daily_id", "left", _SENT_BYTES).withColumn("vendor", F.coalesce("vendor", F.lit("unknown")))
    # Session windows that touch are merged, and a pause of ``minutes`` must part
    # them. Grouped by day as well, so a vendor with most prices spreads over its days.
    return named.groupBy("vendor", F.col("at").cast("date").alias("day"), F.session_window("at", f"{minutes * 60_000_000 - 1} microseconds")).agg(
        F.min("at").alias("started_at"), F.max("at").alias("ended_at"), F.count("*").alias("rows")).select("vendor", "started_at", "ended_at", "rows")


def merged_runs(runs: DataFrame, minutes: int) -> DataFrame:
    """Runs of a vendor that overlap, or of which one starts less than
    ``minutes`` after the other, as one."""
    in_order = Window.partitionBy("vendor").orderBy("started_at", "ended_at")
    latest = F.max("ended_at").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    pause = micros(F.col("started_at")) - micros(latest)
    starts = runs.withColumn("_new", F.coalesce(pause >= minutes * 60_000_000, F.lit(True)).cast("int"))
    numbered = starts.withColumn("_run", F.sum("_new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("vendor", "_run").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("rows").alias("rows")).drop("_run")


def follow_scrape_runs(spark: SparkSession, deliveries: str, vendors: DataFrame, state_root: str, minutes: int = 60,
                       late_after_days: int = 2, files_per_batch: int = 8) -> DataFrame:
    """Every scraping run so far, after reading the price files below
    ``deliveries`` that arrived since the last call.

    Rows scraped more than ``late_after_days`` days before their delivery, after
    it or at an unreadable time belong to no run; they are kept below
    ``state_root``, like the runs and the stream's progress.
    """
    on_time = is_on_time(late_after_days)
    vendors = stored(vendors.select("product_daily_id", "vendor").distinct(), "vendors")
    process_new_files(spark, deliveries, state_root, {
        "runs": lambda batch: runs_within_days(batch.where(on_time), vendors, minutes),
        "late": lambda batch: batch.where(~on_time),
    }, files_per_batch)
    return merged_runs(read_results(spark, state_root, "runs", RUNS), minutes)

"""Prices that arrive for months already closed, delivery by delivery.

Deliveries are read as a stream. Each batch adds the row counts of its days
and months to a small table, at most once however often the batch is replayed;
the report follows from these counts alone, so it does not depend on how files
were batched, and a restart continues after the last complete batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricetide.functions import month_start, parse_scrape_time
from pricetide.streaming.batches import process_new_files, read_results


def count_months(prices: DataFrame) -> DataFrame:
    """Rows per delivery and month of the scrape; unreadable times are ignored."""
    observed = prices.withColumn("price_month", month_start(parse_scrape_time(F.col("nowtime")))).where("price_month is not null")
    return observed.groupBy("delivered_on", "price_month").agg(F.count("*").alias("rows"))


def late_arrivals(counts: DataFrame) -> DataFrame:
    """Per delivery and month closed before it: the rows that arrived late,
    those held from earlier deliveries, and both, which a rewrite of the month
    must touch. A month is closed once a later one has been delivered."""
    daily = counts.groupBy("delivered_on", "price_month").agg(F.sum("rows").alias("late_rows"))
    newest = daily.groupBy("delivered_on").agg(F.max("price_month").alias("newest"))
    # One row per delivery day: a window over all of them stays small.
    before = Window.orderBy("delivered_on").rowsBetween(Window.unboundedPreceding, -1)
    closed = newest.select("delivered_on", F.max("newest").over(before).alias("closed_before"))
    earlier = Window.partitionBy("price_month").orderBy("delivered_on").rowsBetween(Window.unboundedPreceding, -1)
    held = daily.withColumn("held_rows", F.coalesce(F.sum("late_rows").over(earlier), F.lit(0)))
    return held.join(closed, "delivered_on").where("price_month < closed_before").select(
        "delivered_on", "price_month", "late_rows", "held_rows", (F.col("late_rows") + F.col("held_rows")).alias("rewrite_rows"))


def stream_late_arrivals(spark: SparkSession, deliveries: str, state_root: str, files_per_batch: int = 8) -> DataFrame:
    """Count what has arrived below ``deliveries`` (Parquet) since the last run
    and return the report over all deliveries so far. Progress and counts are
    kept below ``state_root``."""

    process_new_files(spark, deliveries, state_root, {"counts": count_months}, files_per_batch)
    return late_arrivals(read_results(spark, state_root, "counts", "delivered_on date, price_month timestamp_ntz, rows long"))

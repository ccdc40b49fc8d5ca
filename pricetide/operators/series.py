"""Ordered operations per product over time, safe for hot products.

A window partitioned by product alone would send every observation of a
heavily scraped product to one task. Here each product's points are ordered
within its months or days, and only what crosses their boundaries (the first and
last point of a month, or a running count per day) is ordered by product, so the
work spreads over time while staying exact. The points are checkpointed once,
since both steps read them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions import month_start
from pricetide.session import cut_lineage


def with_previous_point(points: DataFrame, key: str, ts: str, values: list[str]) -> DataFrame:
    """Add ``prev_<ts>`` and ``prev_<value>`` for each point: the point of
    the same key just before it in time (NULL for the first). ``points``
    must hold one row per (key, ts).

    Points are ordered within (key, month). Only the first and last point of
    each are then ordered by key alone, which gives the first its previous one."""
    point = F.struct(F.col(ts).alias("t"), *[F.col(v) for v in values])
    local = Window.partitionBy(key, "_month").orderBy(ts)
    p = cut_lineage(points.withColumn("_month", month_start(F.col(ts))).withColumns(
        {"_prev": F.lag(point).over(local), "_last": F.lead(ts).over(local).isNull()}))
    first = F.col("_prev").isNull()
    ends = p.where(first | F.col("_last")).withColumn("_before", F.lag(point).over(Window.partitionBy(key).orderBy(ts)))
    placed = p.where(~first).unionByName(ends.where(first).withColumn("_prev", F.col("_before")).drop("_before"))
    return placed.select(
        *points.columns,
        F.col("_prev")["t"].alias(f"prev_{ts}"),
        *[F.col("_prev")[v].alias(f"prev_{v}") for v in values],
    )


def runs_of_true(points: DataFrame, key: str, ts: str, flag: str) -> DataFrame:
    """Maximal runs of consecutive points with ``flag`` true, per key: one
    row per run with its first and last time and its number of points.
    ``points`` must hold one row per (key, ts)."""
    p = cut_lineage(points.withColumn("_day", F.col(ts).cast("date")).withColumn(
        "_off", F.when(F.col(flag), F.lit(0)).otherwise(F.lit(1))))
    local = Window.partitionBy(key, "_day").orderBy(ts).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    p = p.withColumn("_off_local", F.sum("_off").over(local))
    per_day = p.groupBy(key, "_day").agg(F.sum("_off").alias("_off_day"))
    before = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.select(key, "_day", F.coalesce(F.sum("_off_day").over(before), F.lit(0)).alias("_off_before"))
    runs = (
        p.where(F.col(flag))
        .join(offsets, [key, "_day"], "left")
        .withColumn("_run", F.col("_off_before") + F.col("_off_local"))
    )
    return runs.groupBy(key, "_run").agg(
        F.min(ts).alias("start_at"), F.max(ts).alias("end_at"), F.count(F.lit(1)).alias("points")
    ).drop("_run")

"""Approximate aggregates and repeatable samples for cheap dashboards and
audits over the full fact.

Quantiles use Spark's Greenwald-Khanna sketch (``percentile_approx``), which
returns values present in the data with a rank error of at most n/accuracy;
distinct counts use HyperLogLog++. Both merge partial sketches per task, so
cost is one pass with bounded memory per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions import month_start

# Sketch accuracy: rank error at most n / ACCURACY, i.e. 0.01% of n.
ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_monthly_median(trend_rows: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """Exact row count and approximate median price per vendor and month."""
    return trend_rows.groupBy("vendor", month_start(F.col("observed_at")).alias("price_month")).agg(
        F.count(F.lit(1)).alias("observations"),
        F.percentile_approx("current_price", 0.5, accuracy).cast("decimal(10,2)").alias("approx_median"),
    )


def approx_distinct_products(valid: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct products priced per vendor and month."""
    return valid.groupBy("vendor", month_start(F.col("observed_at")).alias("price_month")).agg(
        F.approx_count_distinct("product_key", rsd).cast("double").alias("approx_products"))


def approx_price_deciles(trend_rows: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """Approximate price deciles 1 to 9 per vendor over the whole history."""
    levels = [d / 10 for d in range(1, 10)]
    sketch = trend_rows.groupBy("vendor").agg(F.percentile_approx("current_price", levels, accuracy).alias("_q"))
    return sketch.select("vendor", F.posexplode("_q").alias("_pos", "_price")).select(
        "vendor", (F.col("_pos") + 1).cast("int").alias("decile"), F.col("_price").cast("decimal(10,2)").alias("price"))


SAMPLE_COLUMNS = ["vendor", "price_month", "product_key", "observed_at", "current_price", "is_on_sale"]
_TWO_53 = float(2 ** 53)


def _uniform(seed: int, cols: list, i) -> F.Column:
    """A pseudo-random number in (0, 1) from a hash of the seed, the
    columns and ``i``."""
    h = F.xxhash64(F.lit(seed), *cols, i)
    return (F.pmod(h, F.lit(2 ** 53)).cast("double") + 0.5) / _TWO_53


def price_audit_sample(valid: DataFrame, k: int = 25, seed: int = 17, copies: str | None = None) -> DataFrame:
    """Exactly min(k, n) valid facts per vendor and month, drawn uniformly
    without replacement and repeatably for a seed.

    Conceptually every fact gets an independent uniform draw and the k
    smallest draws per group win. Identical facts are first counted instead
    of kept (one aggregation, partial per task, so a huge group of copies
    costs one row per task). For a fact with m copies only the smallest
    min(m, k) of its m draws can win, and those are generated directly as
    the first order statistics of m uniforms (each from a hash of the seed,
    the fact and its rank), so at most k rows per distinct fact go on. The
    k smallest per group are a top-k per task before the shuffle.

    Where the number of identical facts is known, ``copies`` names its column
    and ``valid`` holds each different fact once, so that no task has to keep
    its facts in memory to count them.
    """
    facts = valid.select(
        "vendor", month_start(F.col("observed_at")).alias("price_month"), "product_key", "observed_at",
        "current_price", "is_on_sale", "product_daily_id", "price_format", "old_price",
        *([F.col(copies).alias("_m")] if copies else []))
    content = [c for c in facts.columns if c != "_m"]
    counted = facts if copies else facts.groupBy(*content).agg(F.count(F.lit(1)).alias("_m"))
    keys = [F.col(c) for c in content]
    m = F.col("_m")

    def next_order_statistic(acc, i):
        previous = F.coalesce(F.try_element_at(acc, F.lit(-1)), F.lit(0.0))
        gap = F.lit(1.0) - F.pow(_uniform(seed, keys, i), F.lit(1.0) / (m - i).cast("double"))
        return F.concat(acc, F.array(previous + (F.lit(1.0) - previous) * gap))

    draws = F.aggregate(F.sequence(F.lit(0), F.least(m, F.lit(k)).cast("int") - 1),
                        F.array().cast("array<double>"), next_order_statistic)
    drawn = counted.select(*content, F.explode(draws).alias("_draw"))
    pick = Window.partitionBy("vendor", "price_month").orderBy("_draw", *content)
    return drawn.withColumn("_pick", F.row_number().over(pick)).where(F.col("_pick") <= k).select(*SAMPLE_COLUMNS)

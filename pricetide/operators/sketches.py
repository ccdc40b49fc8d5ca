"""Daily summaries that answer price questions for any range of days.

A summary holds the number of prices, a quantile sketch of them in cents and a
distinct-count sketch of the products. Sketches merge, so a range of days is
answered from its summaries alone, with the same errors whatever its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.functions import money_cents

# Rank error of the median below 0.5 %, error of the distinct count about 1 %.
_QUANTILE_SIZE, _DISTINCT_BITS = 800, 14


def daily_sketches(trend_rows: DataFrame) -> DataFrame:
    """One summary per vendor and day."""
    return trend_rows.groupBy("vendor", F.col("observed_at").cast("date").alias("price_date")).agg(
        F.count("*").alias("observations"),
        F.kll_sketch_agg_bigint(money_cents(F.col("current_price")), _QUANTILE_SIZE).alias("prices"),
        F.hll_sketch_agg("product_key", _DISTINCT_BITS).alias("products"))


def merged_figures(sketches: DataFrame, *keys) -> DataFrame:
    """Number of prices, distinct products and median price of the summaries
    that share ``keys``."""
    merged = sketches.groupBy(*keys).agg(
        F.sum("observations").alias("observations"), F.kll_merge_agg_bigint("prices", _QUANTILE_SIZE).alias("prices"),
        F.hll_union_agg("products").alias("products"))
    cents = F.kll_sketch_get_quantile_bigint("prices", F.lit(0.5))
    return merged.select(
        *keys, "observations", F.hll_sketch_estimate("products").cast("double").alias("approx_products"),
        (cents.cast("decimal(10,0)") / 100).cast("decimal(10,2)").alias("approx_median"))


def moving_figures(sketches: DataFrame, days: int = 30) -> DataFrame:
    """The figures of the ``days`` days that end with each day on which a
    vendor has prices."""
    ends = sketches.select("vendor", F.col("price_date").alias("end"))
    reaching = sketches.withColumn("end", F.explode(F.sequence("price_date", F.date_add("price_date", days - 1)))).drop("price_date")
    return merged_figures(reaching.join(ends, ["vendor", "end"]), "vendor", "end").withColumnRenamed("end", "price_date")

"""Vendor price trends by month and by day.

The exact median is computed over whole cents with Spark's percentile
aggregate, which keeps a count per distinct value and combines partial
counts before the shuffle. Trend rows are capped below 1000, so a group
never holds more than 100,000 distinct values however many rows it has:
even a vendor-month holding a third of the feed aggregates in bounded memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.functions import money_cents, month_start
from pricetide.functions.numeric import cents_median_to_money, share_pct

MART_COLUMNS = [
    "vendor", "price_month", "observations", "median_price", "avg_price",
    "min_price", "max_price", "on_sale_count", "pct_on_sale",
]


def exact_median_cents(price: str = "current_price") -> F.Column:
    """Exact median (averaging the middle pair) in cents, as a double."""
    return F.median(money_cents(F.col(price)))


def exact_mean(price: str = "current_price", type_: str = "decimal(14,6)") -> F.Column:
    """Mean of a money column rounded half up: an exact decimal sum divided
    as a decimal (Spark's own decimal average is computed in double)."""
    return (F.sum(price) / F.count(F.lit(1)).cast("decimal(20,0)")).cast(type_)


def monthly_price_stats(rows: DataFrame) -> DataFrame:
    """Observation count, exact median, mean, minimum, maximum and sale share
    per vendor and calendar month."""
    return (
        rows.groupBy("vendor", month_start(F.col("observed_at")).alias("price_month"))
        .agg(
            F.count(F.lit(1)).alias("observations"),
            exact_median_cents().alias("_median_cents"),
            exact_mean("current_price").alias("avg_price"),
            F.min("current_price").alias("min_price"),
            F.max("current_price").alias("max_price"),
            F.count_if(F.col("is_on_sale")).alias("on_sale_count"),
        )
        .select(
            "vendor", "price_month", "observations",
            cents_median_to_money(F.col("_median_cents")).alias("median_price"),
            "avg_price", "min_price", "max_price", "on_sale_count",
            share_pct(F.col("on_sale_count"), F.col("observations")).alias("pct_on_sale"),
        )
    )


def mart_price_trends(trend_rows: DataFrame) -> DataFrame:
    """Monthly vendor trends, ordered by vendor then month."""
    return monthly_price_stats(trend_rows).orderBy("vendor", "price_month")


def daily_vendor_prices(trend_rows: DataFrame) -> DataFrame:
    """The trend statistics at day grain."""
    return (
        trend_rows.groupBy("vendor", F.col("observed_at").cast("date").alias("price_date"))
        .agg(
            F.count(F.lit(1)).alias("observations"),
            exact_median_cents().alias("_median_cents"),
            F.min("current_price").alias("min_price"),
            F.max("current_price").alias("max_price"),
            F.count_if(F.col("is_on_sale")).alias("on_sale_count"),
        )
        .select(
            "vendor", "price_date", "observations",
            cents_median_to_money(F.col("_median_cents")).alias("median_price"),
            "min_price", "max_price", "on_sale_count",
        )
    )


# Trend state as a price histogram ----------------------------------------------

HISTOGRAM_KEYS = ["vendor", "price_month", "cents", "is_on_sale"]


def price_histogram(trend_rows: DataFrame, sign: str | None = None) -> DataFrame:
    """Trend rows counted per vendor, month, price in cents and sale flag;
    with ``sign``, rows count as +1 or -1 (a change to the histogram). The
    histogram is bounded by vendors x months x distinct cents below the
    cap, however many rows it summarises, and holds every monthly trend
    figure exactly."""
    weight = F.col(sign) if sign else F.lit(1)
    return trend_rows.groupBy(
        "vendor", month_start(F.col("observed_at")).alias("price_month"),
        money_cents(F.col("current_price")).alias("cents"), "is_on_sale",
    ).agg(F.sum(weight).cast("long").alias("n"))


def trends_from_histogram(hist: DataFrame) -> DataFrame:
    """The monthly trend figures from a price histogram: the exact median is
    read off the cumulative counts (the values at the two middle positions,
    averaged), the mean from the exact sum of cents."""
    from pyspark.sql import Window

    h = hist.where(F.col("n") > 0)
    per_value = h.groupBy("vendor", "price_month", "cents").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("is_on_sale"), F.col("n")).otherwise(0)).alias("sale_n"))
    group = Window.partitionBy("vendor", "price_month")
    running = group.orderBy("cents").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = per_value.select(
        "*", F.sum("n").over(running).alias("_cum"), F.sum("n").over(group).alias("_total"))
    lower = ((F.col("_total") - 1) / 2).cast("long")
    upper = (F.col("_total") / 2).cast("long")
    covers = lambda pos: (F.col("_cum") - F.col("n") <= pos) & (pos < F.col("_cum"))
    stats = ranked.groupBy("vendor", "price_month").agg(
        F.max("_total").alias("observations"),
        F.max(F.when(covers(lower), F.col("cents"))).alias("_lo"),
        F.max(F.when(covers(upper), F.col("cents"))).alias("_hi"),
        F.sum(F.col("cents") * F.col("n")).alias("_sum_cents"),
        F.min("cents").alias("_min"),
        F.max("cents").alias("_max"),
        F.sum("sale_n").alias("on_sale_count"),
    )
    money = lambda c: (c.cast("decimal(20,0)") / F.lit(100)).cast("decimal(10,2)")
    total_money = (F.col("_sum_cents").cast("decimal(20,0)") / F.lit(100)).cast("decimal(20,2)")
    return stats.select(
        "vendor", "price_month", F.col("observations").cast("long").alias("observations"),
        cents_median_to_money((F.col("_lo") + F.col("_hi")) / 2.0).alias("median_price"),
        (total_money / F.col("observations").cast("decimal(20,0)")).cast("decimal(14,6)").alias("avg_price"),
        money(F.col("_min")).alias("min_price"), money(F.col("_max")).alias("max_price"),
        F.col("on_sale_count").cast("long").alias("on_sale_count"),
        share_pct(F.col("on_sale_count"), F.col("observations")).alias("pct_on_sale"),
    )

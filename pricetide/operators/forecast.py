"""Forecasts of each vendor's monthly median price.

A least-squares line is fitted to all of each vendor's monthly medians
(Spark's regression aggregates, one pass) and extended over the coming months. Months are numbered by calendar distance, so gaps in the
history keep their true spacing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def forecast_vendor_prices(mart: DataFrame, horizon: int = 3) -> DataFrame:
    """Per vendor and each of the next ``horizon`` months after its last
    month: the forecast median price from a line fitted to its whole
    history, with the fit's slope and the months used."""
    months = mart.select("vendor", "price_month", F.col("median_price").cast("double").alias("y"))
    base = F.to_date(F.lit("2000-01-01"))
    rows = months.withColumn(
        "x", F.months_between(F.col("price_month").cast("date"), base).cast("double"))
    fit = rows.groupBy("vendor").agg(
        F.count(F.lit(1)).alias("history_months"),
        F.max("price_month").alias("_last"),
        F.max("x").alias("_last_x"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.avg("y").alias("_mean"),
    )
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    x = F.col("_last_x") + F.col("horizon")
    # A vendor with a single month has no slope: its forecast is that month.
    predicted = F.when(F.col("slope").isNull(), F.col("_mean")).otherwise(F.col("intercept") + F.col("slope") * x)
    return ahead.select(
        "vendor",
        F.add_months(F.col("_last").cast("date"), F.col("horizon")).cast("timestamp_ntz").alias("forecast_month"),
        F.col("horizon").cast("int").alias("horizon"),
        predicted.alias("forecast_median_price"),
        F.coalesce(F.col("slope"), F.lit(0.0)).alias("slope_per_month"),
        "history_months",
    )

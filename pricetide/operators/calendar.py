"""Calendar dimension: one row per day between two bounds, inclusive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.functions import date_key

# Default calendar bounds: the first day of the price history through the
# last full day of the current delivery.
DEFAULT_START = dt.date(2024, 2, 1)
DEFAULT_END = dt.date(2026, 8, 10)

DIM_DATE_COLUMNS = [
    "date_key", "full_date", "year", "quarter", "month", "month_name",
    "day_of_month", "day_name", "week_of_year", "is_weekend",
]


def date_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` through ``end``; empty when end < start."""
    days = max((end - start).days + 1, 0)
    return spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("full_date"))


def dim_date(spark: SparkSession, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> DataFrame:
    """Calendar attributes of every day in the range. Day and month names are
    three-letter English abbreviations ('Feb', 'Sat'); weeks are ISO weeks."""
    d = F.col("full_date")
    return date_spine(spark, start, end).select(
        date_key(d).alias("date_key"),
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMM").alias("month_name"),
        F.dayofmonth(d).alias("day_of_month"),
        F.date_format(d, "EEE").alias("day_name"),
        F.weekofyear(d).alias("week_of_year"),
        F.date_format(d, "EEE").isin("Sat", "Sun").alias("is_weekend"),
    )

"""Day-to-day price moves worth an alert."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def price_change_alerts(valid: DataFrame, threshold: float = 20.0) -> DataFrame:
    """Products whose lowest valid price of a day differs by more than
    ``threshold`` percent, up or down, from that of the last earlier day with a
    valid price. ``valid`` holds valid facts with their vendor.

    Days are aggregated before they are ordered, so a product has at most one
    row per calendar day in its window, however often it was scraped.
    """
    days = valid.groupBy("product_key", "vendor", F.col("observed_at").cast("date").alias("price_date")).agg(
        F.min("current_price").alias("price"))
    order = Window.partitionBy("product_key").orderBy("price_date")
    moved = days.select(
        "*", F.lag("price_date").over(order).alias("prev_date"), F.lag("price").over(order).alias("prev_price"))
    # Compared as decimals: a move of exactly the threshold is no alert.
    bound = F.lit(str(threshold)).cast("decimal(10,4)") * F.col("prev_price")
    return moved.where(F.abs(F.col("price") - F.col("prev_price")) * 100 > bound).select(
        "vendor", "price_date", "product_key", "prev_date", "prev_price", "price",
        ((F.col("price") - F.col("prev_price")).cast("double") * 100 / F.col("prev_price").cast("double")).alias("change_pct"))

"""Which vendors follow whose price changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions.numeric import share_pct
from pricetide.operators.vendors import barcode_rows
from pricetide.session import cut_lineage


def daily_changes(prices: DataFrame) -> DataFrame:
    """Days on which a vendor's lowest price of a barcode is above or below
    that of its previous day with prices. ``up`` tells the direction."""
    previous = F.lag("price").over(Window.partitionBy("upc_normalized", "vendor").orderBy("day"))
    return prices.withColumn("before", previous).where("price <> before").select(
        "upc_normalized", "vendor", "day", (F.col("price") > F.col("before")).alias("up"))


def price_followers(trend_rows: DataFrame, days: int = 14) -> DataFrame:
    """Per leader and follower: the leader's changes on barcodes that both
    carry, and how many of them the follower matches in direction within
    ``days`` days, after the given median of days.

    Answers are found by a join on barcode, direction and a stretch of days, so
    a change meets only changes that are at most two stretches away. A barcode
    has one row per vendor and day there, however many prices it has.
    """
    prices = cut_lineage(barcode_rows(trend_rows).groupBy(
        "upc_normalized", "vendor", F.unix_date(F.col("observed_at").cast("date")).alias("day")).agg(F.min("current_price").alias("price")))
    changes = cut_lineage(daily_changes(prices))
    carriers = prices.select("upc_normalized", F.col("vendor").alias("follower")).distinct()
    led = changes.groupBy("upc_normalized", F.col("vendor").alias("leader")).agg(F.count("*").alias("changes")).join(
        carriers, "upc_normalized").where("leader <> follower").groupBy("leader", "follower").agg(F.sum("changes").alias("leader_changes"))

    stretch = lambda day: F.floor(day / days)
    first, last = stretch(F.col("day") + 1), stretch(F.col("day") + days)
    leaders = changes.select("upc_normalized", "up", F.col("vendor").alias("leader"), "day", F.explode(F.sequence(first, last)).alias("stretch"))
    answers = changes.select("upc_normalized", "up", F.col("vendor").alias("follower"), F.col("day").alias("answer"), stretch(F.col("day")).alias("stretch"))
    lags = leaders.join(answers, ["upc_normalized", "up", "stretch"]).where(
        (F.col("leader") != F.col("follower")) & (F.col("answer") - F.col("day")).between(1, days)
    ).groupBy("upc_normalized", "leader", "follower", "day").agg((F.min("answer") - F.col("day")).alias("lag"))
    followed = lags.groupBy("leader", "follower").agg(F.count("*").alias("followed_changes"), F.median("lag").alias("median_lag_days"))
    count = F.coalesce("followed_changes", F.lit(0).cast("long"))
    return led.join(followed, ["leader", "follower"], "left").select(
        "leader", "follower", "leader_changes", count.alias("followed_changes"), share_pct(count, F.col("leader_changes")).alias("pct_followed"), "median_lag_days")

"""Whether struck-through prices were ever charged."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions import micros, month_start
from pricetide.functions.numeric import share_pct
from pricetide.session import cut_lineage

_DAY = 24 * 3600 * 1_000_000  # microseconds


def with_highest_before(facts: DataFrame, days: int) -> DataFrame:
    """``facts`` with ``highest``: the highest price of the same product
    strictly before each fact and at most ``days`` times 24 hours before it;
    NULL if there is none.

    A product's history isn't sorted in one task. The window of a fact is a
    part of its own day, some whole days, and a part of the day at its far end.
    Whole days are read off one summary row per product and day. Facts moved
    ahead by the window's length land on the day that needs them, so both parts
    are found among the rows of one product and day.
    """
    own = cut_lineage(facts.withColumn("_at", micros(F.col("observed_at"))).withColumn("_day", F.unix_date(F.col("observed_at").cast("date"))))
    moved = own.select("product_key", F.col("current_price").alias("_moved"), (F.col("_at") + days * _DAY).alias("_at"), (F.col("_day") + days).alias("_day"))
    in_day = Window.partitionBy("product_key", "_day")
    before = in_day.orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    from_now = in_day.orderBy(-F.col("_at")).rangeBetween(Window.unboundedPreceding, 0)
    parts = own.unionByName(moved, allowMissingColumns=True).select(
        "*", F.max("current_price").over(before).alias("_near"), F.max("_moved").over(from_now).alias("_far"))
    daily = own.groupBy("product_key", "_day").agg(F.max("current_price").alias("_most"))
    whole = daily.select("product_key", "_day", F.max("_most").over(
        Window.partitionBy("product_key").orderBy("_day").rangeBetween(1 - days, -1)).alias("_between"))
    return parts.where(F.col("_moved").isNull()).join(whole, ["product_key", "_day"]).select(
        *facts.columns, F.greatest("_near", "_between", "_far").alias("highest"))


def sale_claim_audit(valid: DataFrame, days: int = 90) -> DataFrame:
    """Per vendor and month: discounts claimed (an old price above the current
    one), those whose product has a price within the ``days`` before, and those
    whose old price it really had in that time, or more."""
    facts = with_highest_before(valid.select("product_key", "vendor", "observed_at", "current_price", "old_price"), days)
    return facts.where("old_price > current_price").groupBy("vendor", month_start(F.col("observed_at")).alias("price_month")).agg(
        F.count("*").alias("claims"), F.count("highest").alias("checkable_claims"),
        F.count_if(F.coalesce(F.col("highest") >= F.col("old_price"), F.lit(False))).alias("supported_claims"),
    ).withColumn("pct_supported", F.when(F.col("checkable_claims") > 0, share_pct(F.col("supported_claims"), F.col("checkable_claims"))))

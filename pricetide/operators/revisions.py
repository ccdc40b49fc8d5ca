"""How published monthly figures change as later deliveries arrive."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.functions import money_cents, month_start
from pricetide.functions.numeric import cents_median_to_money
from pricetide.operators import facts, staging


def published_on(deliveries: DataFrame, month: F.Column) -> F.Column:
    """The first delivery made after ``month`` was over; NULL if none was. The
    first deliveries of all months, one date each, become part of the plan."""
    firsts = deliveries.groupBy(F.trunc("delivered_on", "month")).agg(F.min("delivered_on").alias("day")).collect()
    days = F.array(*[F.lit(r["day"]) for r in firsts]).cast("array<date>")
    return F.array_min(F.filter(days, lambda day: F.trunc(day, "month") > month.cast("date")))


def price_count_changes(deliveries: DataFrame, int_products: DataFrame) -> DataFrame:
    """By how much each delivery changed the number of prices that a vendor has
    at one amount in one published month. Deliveries up to the publishing one
    are summed up as that one."""
    parsed = staging.parsed_prices(deliveries, keep=["delivered_on"]).where("observed_at is not null").withColumn(
        "delivered_on", F.col("delivered_on").cast("date"))  # raw columns are read as texts
    staged = staging.classified(staging.dedup_history(parsed))
    rows = facts.trend_rows(facts.enriched_facts(staged, int_products, keep=["delivered_on", "replaced_on"]))
    changes = F.array(F.struct(F.col("delivered_on").alias("day"), F.lit(1).alias("by")), F.struct(F.col("replaced_on").alias("day"), F.lit(-1).alias("by")))
    dated = rows.select("vendor", month_start(F.col("observed_at")).alias("price_month"), money_cents(F.col("current_price")).alias("cents"), F.explode(changes).alias("change"))
    published = dated.where("change.day is not null").withColumn("published_on", published_on(deliveries, F.col("price_month"))).where("published_on is not null")
    return published.groupBy("vendor", "price_month", "published_on", F.greatest("change.day", "published_on").alias("day"), "cents").agg(
        F.sum("change.by").alias("by")).where("by <> 0")


def _revised(changes: pd.DataFrame) -> pd.DataFrame:
    """The published and the last figures of one vendor and month."""
    first = changes.iloc[0]
    amounts, places = np.unique(changes["cents"], return_inverse=True)
    held = np.zeros(len(amounts), np.int64)
    now = published = (0, None)
    settled, revisions = first["published_on"], 0
    for day, rows in changes.assign(place=places).groupby("day", sort=True):
        held[rows["place"]] += rows["by"].to_numpy()
        upto, before = held.cumsum(), now
        count = int(upto[-1])
        middle = amounts[np.searchsorted(upto, [(count - 1) // 2, count // 2], side="right")].mean() if count else None
        now = (count, middle)
        if day == first["published_on"]:
            published = now
        elif now != before:
            settled, revisions = day, revisions + 1
    return pd.DataFrame([(first["vendor"], first["price_month"], first["published_on"], published[1], published[0], now[1], now[0], revisions, settled)][:now[0]],
                        columns=["vendor", "price_month", "published_on", "published_cents", "published_observations", "cents", "observations", "revisions", "settled_on"])


def trend_revisions(deliveries: DataFrame, int_products: DataFrame) -> DataFrame:
    """Per vendor and month: the median price and number of observations when
    the month was published (by the first delivery of a later month) and now,
    how many later deliveries changed them, and which did so last.

    No trend is built again for each delivery. A row counts from the delivery
    that brought it to the one that replaced it, so the figures after every
    delivery follow from counts per amount, of which a vendor has at most
    100,000 in a month and delivery.
    """
    found = price_count_changes(deliveries, int_products).groupBy("vendor", "price_month").applyInPandas(
        _revised, "vendor string, price_month timestamp_ntz, published_on date, published_cents double, published_observations long, "
                  "cents double, observations long, revisions long, settled_on date")
    return found.select(
        "vendor", "price_month", "published_on", cents_median_to_money(F.col("published_cents")).alias("published_median"), "published_observations",
        cents_median_to_money(F.col("cents")).alias("median_price"), "observations", "revisions", "settled_on")

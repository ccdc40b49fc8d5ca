"""Lasting price levels of products, and price levels of whole vendors."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.functions import money_cents
from pricetide.functions.numeric import cents_median_to_money
from pricetide.operators.vendors import vendor_barcode_medians


def cut_levels(prices: np.ndarray, shortest: int, penalty: Fraction) -> list[int]:
    """The places at which whole-number ``prices`` are best cut into levels of
    at least ``shortest``.

    A cut costs ``penalty`` times the median of all prices, and every price its
    distance from the median of its level. Costs are whole numbers, so they
    compare exactly. Ties go to fewer cuts, then to earlier ones.

    The median is the price with the least distances, so levels are sought
    among the prices that occur. The cheapest way to go on from each place is
    found from the last place to the first, for all of these at once.
    """
    n = len(prices)
    middle = np.sort(prices)
    twice_median = int(middle[(n - 1) // 2]) + int(middle[n // 2])
    unit = 2 * penalty.denominator * (n + 1)  # the lowest digits count the cuts
    cut = penalty.numerator * twice_median * (n + 1) + 1
    whole = np.int64 if (int(middle[-1]) * unit + cut) * (n + 1) < 2**62 else object
    distances = np.abs(prices[:, None] - np.unique(prices)[None, :]).astype(whole) * unit
    spent = np.concatenate([np.zeros_like(distances[:1]), np.cumsum(distances, axis=0)])
    last = n - shortest  # the last place at which a level can begin
    rest = np.zeros(last + 1, whole)
    ends = spent[n]
    for start in range(last, -1, -1):
        end = start + shortest
        if end <= last:
            ends = np.minimum(ends, spent[end] + (rest[end] + cut))
        rest[start] = (ends - spent[start]).min()

    cuts, start = [], 0
    while start + shortest <= last:
        level = (spent[start + shortest:last + 1] - spent[start]).min(axis=1)
        best = np.flatnonzero(level + rest[start + shortest:] + cut == rest[start])
        if not len(best):
            break
        start += shortest + int(best[0])
        cuts.append(start)
    return cuts


def price_level_breaks(valid: DataFrame, shortest: int = 7, penalty: str = "0.5") -> DataFrame:
    """The days on which a product's price moved to a new level that lasted at
    least ``shortest`` days with prices, with the median prices of both levels.

    Each day counts with its lowest price. A higher ``penalty`` (a share of the
    product's median price) leaves fewer breaks. A product is handled as a
    whole, as one number for each of its days.
    """
    share = Fraction(penalty)

    @F.pandas_udf("array<struct<day: int, before: double, after: double>>")
    def breaks(histories: pd.Series) -> pd.Series:
        def of_one(prices):
            cuts = cut_levels(prices, shortest, share)
            levels = [float(np.median(part)) for part in np.split(prices, cuts)]
            return [{"day": day, "before": before, "after": after} for day, before, after in zip(cuts, levels, levels[1:])]

        return histories.map(of_one)

    daily = valid.groupBy("product_key", "vendor", F.col("observed_at").cast("date").alias("day")).agg(
        F.min(money_cents(F.col("current_price"))).alias("cents"))
    histories = daily.groupBy("product_key", "vendor").agg(F.sort_array(F.collect_list(F.struct("day", "cents"))).alias("days")).where(
        F.size("days") >= 2 * shortest)
    found = histories.withColumn("found", breaks("days.cents")).select("product_key", "vendor", "days", F.explode("found").alias("found"))
    return found.select(
        "product_key", F.col("days.day")[F.col("found.day")].alias("break_date"), "vendor",
        cents_median_to_money(F.col("found.before")).alias("prev_price"), cents_median_to_money(F.col("found.after")).alias("price"),
        (100 * (F.col("found.after") - F.col("found.before")) / F.col("found.before")).alias("change_pct"))


def vendor_price_levels(trend_rows: DataFrame) -> DataFrame:
    """Every vendor's overall price level of each month; 100 is the geometric
    mean of the vendors that it can be compared with.

    A median price is taken as the vendor's level times the barcode's own
    price, and the levels fit all of these best (least squares of logarithms).
    So vendors compare through others even if they share no barcode. Those not
    linked at all are in different groups (``vendor_group``), whose levels don't
    compare. Barcodes are summed up per pair of vendors first, so one month's
    fit sees only as many numbers as there are such pairs.
    """
    shared = vendor_barcode_medians(trend_rows).groupBy("upc_normalized", "price_month").agg(
        F.collect_list(F.struct("vendor", F.ln("median_cents").alias("log"))).alias("offers"), F.avg(F.ln("median_cents")).alias("mean"),
    ).where(F.size("offers") > 1)
    links = shared.select("price_month", "mean", "offers", F.explode("offers").alias("own")).select(
        "price_month", "own.vendor", (F.col("own.log") - F.col("mean")).alias("above"), (1 / F.size("offers")).alias("weight"),
        F.explode("offers.vendor").alias("other"))
    pairs = links.groupBy("price_month", "vendor", "other").agg(
        F.sum("above").alias("above"), F.sum("weight").alias("weight"), F.count("*").alias("barcodes"))

    def fit(month: pd.DataFrame) -> pd.DataFrame:
        weights = month.pivot(index="vendor", columns="other", values="weight").fillna(0.0).sort_index().sort_index(axis=1)
        own = month[month["vendor"] == month["other"]].sort_values("vendor")
        linked = weights.to_numpy() > 0
        for _ in range(len(linked).bit_length()):
            linked = linked @ linked
        # The last term makes the logarithms of each group's levels sum to zero.
        levels = np.linalg.solve(np.diag(own["barcodes"]) - weights.to_numpy() + linked / linked.sum(axis=1), own["above"])
        names = own["vendor"].to_numpy()
        return pd.DataFrame({
            "price_month": own["price_month"].to_numpy(), "vendor": names, "vendor_group": names[linked.argmax(axis=1)],
            "barcodes": own["barcodes"].to_numpy(), "price_level": 100 * np.exp(levels)})

    return pairs.groupBy("price_month").applyInPandas(
        fit, "price_month timestamp_ntz, vendor string, vendor_group string, barcodes long, price_level double")

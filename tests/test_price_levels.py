"""Price levels and joint sales against brute force. All rows are made up for
the tests."""

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction
from statistics import median

import numpy as np
import pytest

from pricetide.operators import price_levels
from pricetide.plans import analyses

FACTS = "product_key string, vendor string, observed_at timestamp_ntz, current_price decimal(10,2), is_on_sale boolean"


def cheapest_cuts(prices, shortest, penalty):
    """The best of all ways to cut, by cost, number of cuts and their places."""
    def cost(cuts):
        parts = [prices[a:b] for a, b in itertools.pairwise((0, *cuts, len(prices)))]
        apart = sum(abs(p - Fraction(median(map(Fraction, part)))) for part in parts for p in part)
        return apart + len(cuts) * penalty * Fraction(median(map(Fraction, prices))), len(cuts), cuts

    ways = (cuts for k in range(len(prices) // shortest) for cuts in itertools.combinations(range(shortest, len(prices) - shortest + 1), k)
            if all(b - a >= shortest for a, b in itertools.pairwise(cuts)))
    return list(min(map(cost, ways))[2])


def test_cuts_cost_least():
    draw = random.Random(2)
    found = Counter()
    for _ in range(400):
        prices = [draw.choice([1, 2, 3, 8, 9]) for _ in range(draw.randint(4, 12))]
        shortest, penalty = draw.choice([1, 2, 3]), draw.choice([Fraction(1, 2), Fraction(1), Fraction(1, 3), Fraction(0)])
        cuts = price_levels.cut_levels(np.array(prices), shortest, penalty)
        assert cuts == cheapest_cuts(prices, shortest, penalty), (prices, shortest, penalty)
        found[len(cuts)] += 1
    assert len(found) > 3


def test_very_high_prices_are_cut_exactly():
    prices = np.array([10**15] * 8 + [3 * 10**15] * 9)
    assert price_levels.cut_levels(prices, 7, Fraction("0.123456")) == [8]


def test_breaks_pass_over_sales_and_skipped_days(spark):
    day = lambda n: dt.datetime(2025, 1, 1, 9) + dt.timedelta(days=n)
    prices = [2, 2, 2, 1, 2, 2, 2, 2] + [4, 4, 40, 4, 4, 4, Decimal("4.01")]
    rows = [("a", "v", day(2 * i), Decimal(p), False) for i, p in enumerate(prices)]
    rows += [("a", "v", day(4) + dt.timedelta(hours=3), Decimal(50), False)]  # not the day's lowest
    rows += [("short", "v", day(i), Decimal(1 + 9 * (i > 6)), False) for i in range(13)] + [("flat", "v", day(i), Decimal(3), False) for i in range(20)]
    found = price_levels.price_level_breaks(spark.createDataFrame(rows, FACTS)).collect()
    assert [tuple(r) for r in found] == [("a", dt.date(2025, 1, 17), "v", Decimal(2), Decimal(4), 100.0)]


def test_vendor_levels_fit_all_medians(spark):
    draw = random.Random(4)
    carried = [("abc", 12), ("cd", 3), ("xy", 2), ("z", 2)]  # x and y share nothing with the others, z with nobody
    rows = [(vendor, f"{group}{i}", dt.datetime(2025, month, 5), Decimal(draw.randint(100, 900)) / 100)
            for group, many in carried for i in range(many) for vendor in group for month in (1, 2) if draw.random() < 0.8 or group != "abc"]
    found = price_levels.vendor_price_levels(spark.createDataFrame(
        rows, "vendor string, upc_normalized string, observed_at timestamp_ntz, current_price decimal(10,2)")).collect()
    for month in (1, 2):
        own = {r.vendor: r for r in found if r.price_month.month == month}
        offers = defaultdict(dict)
        for vendor, upc, at, price in rows:
            if at.month == month:
                offers[upc][vendor] = math.log(price)
        offers = {upc: by for upc, by in offers.items() if len(by) > 1}
        vendors, upcs = sorted({v for by in offers.values() for v in by}), sorted(offers)
        points = [(v, upc, y) for upc, by in offers.items() for v, y in by.items()]
        design = np.zeros((len(points), len(vendors) + len(upcs)))
        for row, (v, upc, _) in enumerate(points):
            design[row, vendors.index(v)] = design[row, len(vendors) + upcs.index(upc)] = 1
        level = dict(zip(vendors, np.linalg.lstsq(design, np.array([y for *_, y in points]), rcond=None)[0]))
        for group in ("abcd", "xy"):
            mean = sum(level[v] for v in group) / len(group)
            for v in group:
                assert own[v].price_level == pytest.approx(100 * math.exp(level[v] - mean))
                assert own[v].vendor_group == group[0] and own[v].barcodes == sum(v in by for by in offers.values())
        assert set(own) == set("abcdxy")


def test_level_of_one_shared_barcode(spark):
    rows = [("a", "1", dt.datetime(2025, 1, 1), Decimal(2)), ("b", "1", dt.datetime(2025, 1, 9), Decimal(4))]
    found = price_levels.vendor_price_levels(spark.createDataFrame(
        rows, "vendor string, upc_normalized string, observed_at timestamp_ntz, current_price decimal(10,2)"))
    assert {r.vendor: round(r.price_level, 4) for r in found.collect()} == {"a": 70.7107, "b": 141.4214}


def test_whole_tables(spark, sf0001):
    assert analyses.price_level_breaks(spark, sf0001).columns == ["product_key", "break_date", "vendor", "prev_price", "price", "change_pct"]
    assert analyses.vendor_price_levels(spark, sf0001).columns == ["price_month", "vendor", "vendor_group", "barcodes", "price_level"]
    assert analyses.joint_sales(spark, sf0001).columns == ["vendor", "products", "size", "joint_weeks"]

"""The star schema kept up to date delivery by delivery, against one built at
once from all rows. Rows written out here are made up for the tests."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest

from fixtures import prices_df, products_df
from pricetide.operators import sketches
from pricetide.plans.models import StarModels

TABLES = ["stg_products", "stg_prices", "dim_products", "fct_prices", "mart_price_trends"]


def bag(frame):
    return Counter(tuple(r) for r in frame.collect())


def built_at_once(spark, deliveries):
    products, prices = (a.unionByName(b) for a, b in zip(*deliveries))
    models = StarModels(spark, products, prices)
    return {t: bag(getattr(models, t)) for t in TABLES}


@pytest.fixture()
def deliveries(spark):
    first = (
        products_df(spark, [("1", "Metro", "Milk", None, None, "M1", None, None), ("2", "Metro", "Tea", None, None, "T1", None, None)]),
        prices_df(spark, [
            ("1", "2024-02-01 10:00:00", "2.00"), ("1", "2024-03-01 10:00:00", "3.00"), ("2", "2024-04-01 10:00:00", "4.00"),
            ("7", "2024-05-01 10:00:00", "5.00"), ("2", "2024-06-01 10:00:00", "6.00")]))
    second = (  # new ids; 7 is the product of an old price
        products_df(spark, [("7", "Metro", "Rice", None, None, "R1", None, None), ("8", "Metro", "Whole milk", None, None, "M1", None, None)]),
        prices_df(spark, [
            ("8", "2027-01-05 10:00:00", "2.50"), ("1", "2024-03-01 10:00:00", "2.90"),  # beats the old row
            ("1", "2024-02-01 10:00:00", "2.10"), ("2", "2024-04-01 10:00:00", "4.00"),  # loses; repeats
            ("9", "2024-06-02 10:00:00", "1.00"), ("8", "never", "1.00")]))  # an orphan
    return first, second


def test_sketches_answer_any_range(spark, tmp_path):
    """Made-up prices of one vendor on 40 days, 400 a day."""
    draw = random.Random(2)
    rows = [("v", dt.datetime(2024, 2, 1) + dt.timedelta(days=day), Decimal(draw.randint(1, 99999)) / 100, str(draw.randrange(3000))) for day in range(40) for _ in range(400)]
    facts = spark.createDataFrame(rows, "vendor string, observed_at timestamp_ntz, current_price decimal(10,2), product_key string")
    stored = sketches.daily_sketches(facts)
    stored.write.parquet(f"{tmp_path}/sketches")
    stored = spark.read.parquet(f"{tmp_path}/sketches")
    for days in (1, 7, 30):
        found = {r.price_date: r for r in sketches.moving_figures(stored, days).collect()}
        assert len(found) == 40
        for end, r in found.items():
            own = [row for row in rows if 0 <= (end - row[1].date()).days < days]
            below, upto = (sum(test(row[2]) for row in own) for test in (lambda p: p < r.approx_median, lambda p: p <= r.approx_median))
            assert r.observations == len(own) and below <= 0.52 * len(own) and upto >= 0.48 * len(own) and below < upto
            exact = len({row[3] for row in own})
            assert abs(r.approx_products - exact) <= 0.05 * exact

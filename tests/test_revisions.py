"""Revised trends against trends built anew after every delivery."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from fixtures import products_df
from pricetide.operators import revisions
from pricetide.plans import analyses
from pricetide.plans.models import StarModels


def rebuilt(spark, products, deliveries):
    """The figures as they come from building all trends after each delivery."""
    days = sorted(r[0] for r in deliveries.select("delivered_on").distinct().collect())
    after = {day: {(r.vendor, r.price_month): (r.median_price, r.observations) for r in StarModels(
        spark, products, deliveries.where(F.col("delivered_on") <= F.lit(day)).drop("delivered_on")).mart_price_trends.collect()} for day in days}
    rows = set()
    for key, last in after[days[-1]].items():
        later = [day for day in days if (day.year, day.month) > (key[1].year, key[1].month)]
        if later:
            figures = [after[day].get(key, (None, 0)) for day in later]
            changed = [day for day, old, new in zip(later[1:], figures, figures[1:]) if old != new]
            rows.add((*key, later[0], *figures[0], *last, len(changed), changed[-1] if changed else later[0]))
    return rows


def test_late_and_replaced_prices(spark):
    """Made-up prices in which later deliveries add, cheapen and spoil rows."""
    draw = random.Random(8)
    products = products_df(spark, [(str(i), draw.choice(["Metro", "Voila"]), f"name {i}", None, None, f"s{i}", None, None) for i in range(6)]
                           + [("0", "Loblaws", "twice listed", None, None, "t", None, None)])
    texts = ["1.00", "2.00", "$3.00", "3", "0.00", "2/$5.00", "1500", None, "soon"]
    days = [dt.date(2025, 1, 20), dt.date(2025, 2, 1), dt.date(2025, 2, 20), dt.date(2025, 3, 2), dt.date(2025, 3, 3)]
    rows = [(day, str(draw.randrange(7)), f"2025-0{draw.randint(1, 3)}-0{draw.randint(1, 2)} 10:00:00", draw.choice(texts), None, None, draw.choice([None, "x"]))
            for day in days for _ in range(25)]
    rows += [(days[0], "1", "no time", "1", None, None, None), (days[1], None, "2025-01-01 10:00:00", "1", None, None, None)]
    deliveries = spark.createDataFrame(
        rows + rows[:9], "delivered_on date, product_id string, nowtime string, current_price string, old_price string, price_per_unit string, other string")
    found = revisions.trend_revisions(deliveries, StarModels(spark, products, deliveries).int_products).collect()
    expected = rebuilt(spark, products, deliveries)
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    assert max(r.revisions for r in found) > 1


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_delivered_tables(spark, data_root, folder):
    source = str(data_root / folder)
    found = analyses.trend_revisions(spark, source).collect()
    last = {(r.vendor, r.price_month): (r.median_price, r.observations) for r in StarModels.from_folder(
        spark, source, prices="price_deliveries").mart_price_trends.collect()}
    assert found and all((r.median_price, r.observations) == last[r.vendor, r.price_month] for r in found)
    unchanged = [r for r in found if r.revisions == 0]
    assert all((r.published_median, r.published_observations, r.published_on) == (r.median_price, r.observations, r.settled_on) for r in unchanged)

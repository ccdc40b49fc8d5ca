"""The star-schema models on hand-worked rows."""

import datetime as dt
from decimal import Decimal

import pytest

from fixtures import PRODUCTS, prices_df, products_df
from pricetide.functions import classify_price_format, parse_money
from pricetide.plans.models import StarModels


@pytest.fixture(scope="module")
def models(spark):
    return StarModels(spark, products_df(spark), prices_df(spark))


def test_stg_products_drops_and_cleans(models):
    rows = models.stg_products.collect()
    assert len(rows) == 8
    by_id = {r.product_daily_id: r for r in rows}
    assert by_id["9"].vendor == "metro"
    assert by_id["12"].upc is None
    assert {"17", "18", "19"}.isdisjoint(by_id)


def test_stable_ids_and_keys(models):
    ids = {r.product_daily_id: r for r in models.int_products.collect()}
    assert ids["9"].stable_product_id == "metro|upc|0012345678905"
    assert ids["9"].product_key == "9e724d38334d38ee01532cae8557d3b0"
    assert ids["10"].product_key == ids["9"].product_key
    assert ids["11"].stable_product_id == "walmart|upc|0012345678905"
    assert ids["12"].stable_product_id == "loblaws|sku|B-77"
    assert ids["13"].stable_product_id == "voila|hash|6ec911cc09b346cfd5d455099cbfea4e"
    assert ids["14"].stable_product_id == "galleria|hash|b99834bc19bbad24580b3adfa04fb947"
    assert ids["15"].stable_product_id == "tandt|upc|1234567890123"
    assert ids["16"].stable_product_id == "newmart|sku|C1"


def test_dimension_keeps_string_greatest_id(models):
    dim = {r.product_key: r for r in models.dim_products.collect()}
    assert len(dim) == 8
    milk = dim["9e724d38334d38ee01532cae8557d3b0"]
    assert milk.product_name == "Milk 2%"  # id '9' beats '10' as text
    unknown = dim["-1"]
    assert (unknown.vendor, unknown.product_name, unknown.key_tier) == ("unknown", "Unknown Product", "unknown")


def test_staged_prices(models):
    rows = {(r.product_daily_id, r.observed_at): r for r in models.stg_prices.collect()}
    assert len(rows) == 11
    first = rows[("9", dt.datetime(2024, 2, 28, 10))]
    assert (first.current_price, first.is_on_sale, first.price_format) == (Decimal("3.98"), True, "plain_price")
    rounded = rows[("10", dt.datetime(2024, 3, 1, 9))]
    assert rounded.current_price == Decimal("3.00") and rounded.old_price is None and rounded.is_on_sale
    assert rows[("12", dt.datetime(2024, 2, 29, 10))].current_price == Decimal("399.00")
    assert rows[("14", dt.datetime(2024, 2, 28, 10))].current_price == Decimal("0.00")
    assert rows[("15", dt.datetime(2024, 2, 28, 10))].price_format == "other"


def test_fact(models):
    facts = models.fct_prices.collect()
    assert len(facts) == 11
    assert sum(r.product_key != "-1" for r in facts) == 10
    orphan = [r for r in facts if r.product_key == "-1"]
    assert orphan[0].is_valid_price and orphan[0].date_key == 20240228
    zero = [r for r in facts if r.current_price == Decimal("0.00")]
    assert not zero[0].is_valid_price


def test_mart_matches_hand_worked_rows(models):
    got = [tuple(r) for r in models.mart_price_trends.collect()]
    assert got == [
        ("loblaws", dt.datetime(2024, 2, 1), 1, Decimal("399.000"), Decimal("399.000000"), Decimal("399.00"),
         Decimal("399.00"), 0, Decimal("0.0")),
        ("metro", dt.datetime(2024, 2, 1), 2, Decimal("3.235"), Decimal("3.235000"), Decimal("2.49"),
         Decimal("3.98"), 1, Decimal("50.0")),
        ("metro", dt.datetime(2024, 3, 1), 1, Decimal("3.000"), Decimal("3.000000"), Decimal("3.00"),
         Decimal("3.00"), 1, Decimal("100.0")),
    ]


def test_repeated_daily_id_multiplies_facts(spark):
    rows = PRODUCTS + [("12", "Loblaws", "Bread", None, "675 g", "B-78", None, None)]
    m = StarModels(spark, products_df(spark, rows), prices_df(spark))
    assert m.fct_prices.count() == 13


def test_format_precedence(spark):
    texts = ["2/$5 avg", "2 FOR 5", "CLEARANCE", "0.50/100ml", "123456789", None, "$7.50 avg", "1.99 ea", "2.99/LB",
             "$0.89/100g", "3 for $10.00", "$1,249.99"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(classify_price_format(df.t, parse_money(df.t))).collect()]
    assert got == ["unit_price", "multi_buy", "estimated", "other", "other", "other", "estimated", "estimated",
                   "unit_price", "unit_price", "multi_buy", "plain_price"]


def test_calendar(spark):
    from pricetide.operators.calendar import dim_date

    cal = dim_date(spark)
    assert cal.count() == 922
    day = cal.where("date_key = 20240203").first()
    assert (day.month_name, day.day_name, day.week_of_year, day.is_weekend) == ("Feb", "Sat", 5, True)

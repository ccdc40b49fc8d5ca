"""Jobs over small raw tables whose results are worked out by hand. All rows
are made up for the tests."""

from collections import Counter
from decimal import Decimal

import pytest

from pyspark.sql import functions as F

from fixtures import prices_df, products_df
from pricetide.operators.matching import match_products_without_upc
from pricetide.operators import diagnostics, identity, staging
from pricetide.operators.pack_sizes import exact_size
from pricetide.operators.unit_comparison import price_per_measure
from pricetide.plans import analyses, loads, models
from pricetide.sources import storage

MILK = "012345678905"


@pytest.fixture()
def folder(spark, tmp_path):
    def build(products, prices):
        products_df(spark, [(*p, *[None] * (8 - len(p))) for p in products]).write.parquet(f"{tmp_path}/product_listings.parquet")
        prices_df(spark, prices).write.parquet(f"{tmp_path}/price_observations.parquet")
        return str(tmp_path)

    return build


def test_price_index_ratio_and_collisions(spark, folder):
    products = [
        ("1", "Metro", "Milk", None, "1 L", None, MILK), ("2", "Walmart", "Milk", None, "1 L", None, "0" + MILK),
        ("3", "Metro", "Tea", None, None, None, "999999999999")]
    prices = [
        ("1", "2024-02-01 10:00:00", "2.00"), ("1", "2024-02-02 10:00:00", "4.00"), ("2", "2024-02-01 10:00:00", "6.00"),
        ("3", "2024-02-01 10:00:00", "1.00")]
    data = folder(products, prices)
    # Metro's median for the shared barcode is 3.00 against 6.00.
    ratios = {tuple(r)[:2]: r for r in analyses.vendor_price_ratio(spark, data).collect()}
    assert len(ratios) == 1 and 0.5 in [v for r in ratios.values() for v in r if isinstance(v, float)] + [
        float(v) for r in ratios.values() for v in r if isinstance(v, Decimal)]
    [clash] = analyses.upc_collisions(spark, data).collect()
    assert (clash.raw_forms, clash.vendors, clash.products, clash.truncated) == (2, 2, 2, False)


def test_stale_products(spark, folder):
    products = [("1", "Metro", "Milk", None, None, "M1"), ("2", "Metro", "Tea", None, None, "T1"), ("3", "Metro", "Rice", None, None, "R1")]
    prices = [
        ("1", "2024-02-01 00:00:00", "1.00"), ("2", "2024-02-10 00:00:00", "1.00"), ("3", "2024-03-11 00:00:00", "call"),
        ("2", "2024-01-01 00:00:00", "1.00")]
    # 39 days before the newest observation is stale; 30 days exactly isn't.
    assert [(r.vendor, str(r.last_seen), r.days_since) for r in analyses.stale_products(spark, folder(products, prices)).collect()] == [
        ("metro", "2024-02-01 00:00:00", 39)]


def test_discounts_count_struck_prices_above_the_current_one(spark, folder):
    products = [("1", "Metro", "Milk", None, None, "M1")]
    prices = [
        ("1", "2024-02-01 10:00:00", "3.00", "4.00"), ("1", "2024-02-02 10:00:00", "2.00", "4.00"),
        ("1", "2024-02-03 10:00:00", "5.00", "4.00"), ("1", "2024-02-04 10:00:00", "5.00", "was more")]
    [row] = analyses.discount_depth(spark, folder(products, prices)).collect()
    values = {float(v) for v in row if isinstance(v, int | float | Decimal)}
    assert row.vendor == "metro" and {2.0, 37.5} <= values  # 25 and 50 percent off


def test_dropped_rows_are_quarantined_unchanged(spark, folder, tmp_path):
    data = folder([("1", "Metro", "Milk"), (None, "Metro", "Tea"), ("2", "a:b", "Tea")],
                  [("1", "2024-02-01 10:00:00", "2.00"), ("1", "2024-02-01 10:00:00", "1.00"), ("1", "never", " 3.00")])
    root = str(tmp_path / "quarantine")
    for _ in range(2):
        counts = {(r.source, r.reason): r.rows for r in analyses.staging_rejects(spark, data, root).collect()}
        assert counts == {("product", "null_id"): 1, ("product", "shifted_vendor"): 1, ("price", "bad_time"): 1, ("price", "duplicate"): 1}
        rows = storage.read_table_segments(spark, root).collect()
        assert len(rows) == 4 and any('" 3.00"' in r.raw_row for r in rows) and any('"2.00"' in r.raw_row for r in rows)


def test_all_copies_of_one_price_but_one_are_dropped(spark):
    row = ("1", "2024-02-01 10:00:00", "1.00")
    raw = prices_df(spark, [*[row] * 40, ("1", "2024-02-01 10:00:00", "0.90"), *[(None, *row[1:])] * 3]).repartition(5)
    dropped = Counter(r.raw_row for r in diagnostics.price_rejects(raw).collect())
    assert sorted(dropped.values()) == [2, 40] and not any('"0.90"' in text for text in dropped)


def test_fact_and_trends_are_written_and_replaced(spark, folder, tmp_path):
    data = folder([("1", "Metro", "Milk")], [("1", "2024-02-01 10:00:00", "2.00"), ("9", "2024-02-01 10:00:00", "2.00")])
    for name, rows in (("fct_prices", 2), ("mart_price_trends", 1)):
        root = str(tmp_path / name)
        for _ in range(2):
            returned = getattr(models, name)(spark, data, root).collect()
            assert len(returned) == rows and storage.read_table_segments(spark, root).count() == rows


def test_incremental_load_appends_once(spark, folder, tmp_path):
    data = folder([], [("1", "2024-02-01 10:00:00", "1.00")])
    prices_df(spark, [("1", "2024-02-01 10:00:00", "1.00"), ("1", "2024-02-02 10:00:00", "2.00"), ("1", "never", "3.00")]).write.parquet(
        f"{data}/price_increment.parquet")
    root = str(tmp_path / "raw")
    assert [r.current_price for r in loads.incremental_price_load(spark, data, root).collect()] == ["2.00"]
    assert loads.incremental_price_load(spark, data, root).count() == 0
    assert storage.read_table_segments(spark, f"{root}/PRICE").count() == 2


def test_known_brands_must_agree(spark):
    products = [
        ("1", "Metro", "Pure Meadow Aged Ramen", "Pure Meadow", "1 kg"), ("2", "Walmart", "Prairie Gold Aged Ramen", "Prairie Gold", "1 kg"),
        ("3", "Loblaws", "Aged Ramen", "Pure Meadow", "1000 g"), ("4", "Metro", "Black Tea", "Hill", "20 g"), ("5", "Voila", "Tea, black", None, "20 g")]
    stg = staging.stg_products(products_df(spark, [(*p, None, None, None) for p in products]))
    found = {}
    for r in match_products_without_upc(stg, identity.int_products(stg)).collect():
        found.setdefault((r.match_key, r.vendors, r.products), set()).add(r.vendor)
    assert sorted(map(sorted, found.values())) == [["loblaws", "metro"], ["metro", "voila"]]


def test_product_analyses_hash_their_groups(spark, sf0001):
    for name in ("product_price_history", "product_price_extremes", "price_volatility", "new_products_by_month", "stale_products"):
        plan = getattr(analyses, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        assert "SortAggregate" not in plan, name


def test_alerts_above_a_fifth(spark, folder):
    products = [("1", "Metro", "Milk", None, None, "M1"), ("2", "Metro", "Tea", None, None, "T1")]
    prices = [
        ("1", "2024-02-01 10:00:00", "5.00"), ("1", "2024-02-03 10:00:00", "6.00"), ("1", "2024-02-04 10:00:00", "4.00"),
        ("1", "2024-02-04 11:00:00", "9.00"), ("2", "2024-02-01 10:00:00", "5.00"), ("2", "2024-02-09 10:00:00", "6.01")]
    rows = analyses.price_change_alerts(spark, folder(products, prices)).collect()
    found = {(str(r.price_date), str(r.prev_date), str(r.prev_price), str(r.price), round(r.change_pct, 6)) for r in rows}
    assert found == {("2024-02-04", "2024-02-03", "6.00", "4.00", -33.333333), ("2024-02-09", "2024-02-01", "5.00", "6.01", 20.2)}


def test_shrinking_packs(spark, folder):
    # One product under three daily ids; 12 x 355 ml is 4260 ml.
    products = [("1", "Metro", "Cola", None, "12 x 355 mL", "C1"), ("2", "Metro", "Cola", None, "4 L", "C1"), ("3", "Metro", "Cola", None, "per pack", "C1")]
    prices = [("1", "2024-02-01 10:00:00", "4.26"), ("1", "2024-02-02 10:00:00", "4.26"), ("2", "2024-02-03 10:00:00", "1.00"),
              ("3", "2024-03-01 10:00:00", "1.00"), ("2", "2024-04-01 10:00:00", "8.00"), ("1", "2024-05-01 10:00:00", "4.26")]
    [row] = analyses.pack_size_cuts(spark, folder(products, prices)).collect()
    assert (row.measure, str(row.price_month)[:10], row.vendor) == ("ml", "2024-04-01", "metro")
    assert (row.prev_size, row["size"], row.prev_price, row.price) == (4260.0, 4000.0, 4.26, 8.0)
    assert row.unit_price_change_pct == pytest.approx(100.0)


def test_cheapest_by_unit_price(spark, folder):
    products = [("1", "Metro", "Milk", "Hill", None, None, MILK), ("2", "Walmart", "hill milk", None, None, None, "0" + MILK)]
    notes = [("1", "$0.20/100g"), ("1", "$0.40 / 100 g"), ("2", "1.00/lb"), ("2", "2/0g"), ("2", "about 3"), ("1", "1.00/ea")]
    prices = [(i, f"2024-02-0{day} 10:00:00", "call", None, text) for day, (i, text) in enumerate(notes, 1)]
    rows = {r.match_type: r for r in analyses.unit_price_comparison(spark, folder(products, prices)).collect()}
    assert set(rows) == {"upc", "name"} and rows["name"].match_value == "hill milk"
    # Metro's median is 3.00 a kilogram, Walmart's 1 / 0.45359237.
    for r in rows.values():
        assert (r.measure, r.vendors, r.cheapest_vendor, r.unit_price) == ("kg", 2, "walmart", Decimal("2.20460"))


def test_late_rows_and_restart(spark, tmp_path):
    import datetime as dt

    from pricetide.streaming.late_prices import stream_late_arrivals

    def deliver(name, *rows):
        spark.createDataFrame([(dt.date(2026, m, d), t) for (m, d), t in rows], "delivered_on date, nowtime string").write.parquet(
            f"{tmp_path}/{name}")
        for part in (tmp_path / name).glob("part-*.parquet"):
            part.rename(tmp_path / "in" / f"{name}-{part.name}")

    (tmp_path / "in").mkdir()
    march, april = "2026-03-05 10:00:00", "2026-04-01 09:00:00"
    deliver("a", ((3, 5), march), ((3, 6), march), ((3, 6), "never"), ((4, 1), april), ((4, 1), march))
    run = lambda: sorted(tuple(map(str, r)) for r in stream_late_arrivals(spark, f"{tmp_path}/in", f"{tmp_path}/state").collect())
    assert run() == []  # March closes with the delivery of 1 April, not before it
    deliver("b", ((4, 2), march), ((4, 2), march), ((4, 2), april))
    want = [("2026-04-02", "2026-03-01 00:00:00", "2", "3", "5")]
    assert run() == want and run() == want


def test_a_price_at_five_times_the_median_is_no_outlier(spark, folder):
    """0.29 has no exact double, and neither has 5 * 0.29."""
    prices = [("1", f"2024-02-{day:02d} 10:00:00", price) for day, price in enumerate(["0.29"] * 5 + ["1.45", "1.46", "0.05", "0.06"], 1)]
    found = analyses.price_outliers(spark, folder([("1", "Metro", "Milk")], prices)).collect()
    assert sorted((str(r.current_price), r.median_price) for r in found) == [("0.05", 0.29), ("1.46", 0.29)]


def test_odd_pack_sizes(spark):
    texts = ["123456789 x 2 g", "0.00001 kg", "99999999999999999999 x 1 g", "0 x 5 g", "2 x 1.5 L", "1.123456 kg", "x 5 g", None]
    sizes = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", exact_size(F.col("t")).alias("s")).collect()
    assert {r.i: (r.s.measure, float(r.s.size)) for r in sizes if r.s} == {
        0: ("g", 246913578.0), 1: ("g", 0.01), 4: ("ml", 3000.0), 5: ("g", 1123.456)}


def test_odd_unit_prices(spark):
    texts = ["9999999999/0.0001g", "1/0g", "0/1g", "$0.42/100g", "99999999999999999999/g", "1/ea"]
    prices = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", price_per_measure(F.col("t")).alias("p")).collect()
    assert {r.i: (r.p.measure, float(r.p.price)) for r in prices if r.p} == {3: ("kg", 4.2), 5: ("item", 1.0)}


def test_a_missing_raw_column_stops_the_run(spark, folder, tmp_path):
    data = folder([("1", "Metro", "Milk")], [("1", "2024-02-01 10:00:00", "1.00")])
    assert loads.validate_raw_schema(spark, data).where("present").count() == 14
    spark.read.parquet(f"{data}/product_listings.parquet").drop("upc").write.parquet(f"{tmp_path}/other/product_listings.parquet")
    spark.read.parquet(f"{data}/price_observations.parquet").write.parquet(f"{tmp_path}/other/price_observations.parquet")
    with pytest.raises(ValueError, match="PRODUCT.UPC"):
        loads.validate_raw_schema(spark, f"{tmp_path}/other")

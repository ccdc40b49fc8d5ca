"""Approximate aggregates within their stated error, and the audit sample,
checked against exact computations over the whole rows."""

from collections import Counter, defaultdict

from pricetide.operators import approx
from pricetide.functions import month_start
from pricetide.plans import analyses
from pricetide.plans.models import StarModels
from pyspark.sql import functions as F


def _groups(rows, key):
    out = defaultdict(list)
    for r in rows:
        out[key(r)].append(r.current_price)
    return out


def _rank_ok(values, x, q, err=0.01):
    n = len(values)
    below = sum(v < x for v in values)
    at_or_below = sum(v <= x for v in values)
    return x in values and below <= (q + err) * n and at_or_below >= (q - err) * n


def test_monthly_median_rank_error(spark, sf001):
    m = StarModels.from_folder(spark, sf001)
    rows = m.trend_rows.select("vendor", month_start(F.col("observed_at")).alias("m"), "current_price").collect()
    exact = _groups(rows, lambda r: (r.vendor, r.m))
    got = approx.approx_monthly_median(m.trend_rows).collect()
    assert len(got) == len(exact)
    for r in got:
        values = exact[(r.vendor, r.price_month)]
        assert r.observations == len(values)
        assert _rank_ok(values, r.approx_median, 0.5)


def test_deciles_rank_error(spark, sf001):
    m = StarModels.from_folder(spark, sf001)
    exact = _groups(m.trend_rows.select("vendor", "current_price").collect(), lambda r: r.vendor)
    got = approx.approx_price_deciles(m.trend_rows).collect()
    assert len(got) == 9 * len(exact)
    for r in got:
        assert _rank_ok(exact[r.vendor], r.price, r.decile / 10)


def test_distinct_products_within_five_percent(spark, sf001):
    m = StarModels.from_folder(spark, sf001)
    exact = {(r.vendor, r.m): r.n for r in m.valid_facts.groupBy(
        "vendor", month_start(F.col("observed_at")).alias("m")).agg(F.count_distinct("product_key").alias("n")).collect()}
    for r in approx.approx_distinct_products(m.valid_facts).collect():
        assert abs(r.approx_products - exact[(r.vendor, r.price_month)]) <= 0.05 * exact[(r.vendor, r.price_month)]


def test_audit_sample_sizes_validity_and_repeatability(spark, sf001):
    m = StarModels.from_folder(spark, sf001)
    sizes = {(r.vendor, r.m): r.n for r in m.valid_facts.groupBy(
        "vendor", month_start(F.col("observed_at")).alias("m")).count().withColumnRenamed("count", "n").collect()}
    sample = approx.price_audit_sample(m.valid_facts).collect()
    per_group = Counter((r.vendor, r.price_month) for r in sample)
    assert per_group == Counter({g: min(25, n) for g, n in sizes.items()})
    valid = Counter((r.product_key, r.observed_at, r.current_price) for r in m.valid_facts.collect())
    drawn = Counter((r.product_key, r.observed_at, r.current_price) for r in sample)
    assert all(valid[k] >= c for k, c in drawn.items())
    again = approx.price_audit_sample(m.valid_facts.repartition(5)).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, sample))
    other_seed = approx.price_audit_sample(m.valid_facts, seed=99).collect()
    assert Counter(map(tuple, other_seed)) != Counter(map(tuple, sample))


def test_audit_sample_of_counted_copies(spark, sf001):
    """Counting equal product rows before they multiply prices changes no draw."""
    m = StarModels.from_folder(spark, sf001)
    counted = analyses.price_audit_sample(spark, sf001)
    assert sorted(map(tuple, counted.collect())) == sorted(map(tuple, approx.price_audit_sample(m.valid_facts).collect()))
    plan = counted._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [product_daily_id" in plan and "Aggregate [vendor" not in plan  # no facts are grouped


def test_audit_sample_counts_copies_once_each(spark):
    # Made-up group: 6 distinct valid facts plus one fact repeated 4 times.
    import datetime as dt
    from decimal import Decimal

    base = dict(vendor="metro", product_daily_id="1", price_format="plain_price", old_price=None, is_on_sale=False)
    rows = [dict(base, product_key=f"p{i}", observed_at=dt.datetime(2024, 2, 1 + i), current_price=Decimal("1.00"))
            for i in range(6)]
    rows += [dict(base, product_key="dup", observed_at=dt.datetime(2024, 2, 20), current_price=Decimal("2.00"))] * 4
    schema = ("vendor string, product_daily_id string, price_format string, old_price decimal(10,2), "
              "is_on_sale boolean, product_key string, observed_at timestamp_ntz, current_price decimal(10,2)")
    df = spark.createDataFrame([tuple(r[c.split()[0]] for c in schema.split(", ")) for r in rows], schema)
    all_rows = approx.price_audit_sample(df, k=10).collect()
    assert Counter(r.product_key for r in all_rows)["dup"] == 4 and len(all_rows) == 10
    seen = Counter()
    for seed in range(12):
        sample = approx.price_audit_sample(df, k=5, seed=seed).collect()
        assert len(sample) == 5
        seen.update(r.product_key for r in sample)
    assert seen["dup"] <= 4 * 12 and sum(seen.values()) == 60

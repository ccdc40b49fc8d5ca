"""Laws the models obey, checked on the real tables."""

from collections import Counter

from pyspark.sql import functions as F

from pricetide.operators import staging
from pricetide.plans.models import StarModels
from pricetide.sources.tables import read_table


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_staging_is_independent_of_partitioning(spark, sf001):
    raw = read_table(spark, sf001, "price_observations")
    assert _bag(staging.stg_prices(raw)) == _bag(staging.stg_prices(raw.repartition(7, "nowtime")))


def test_dedup_is_idempotent(spark, sf001):
    staged = staging.stg_prices(read_table(spark, sf001, "price_observations"))
    assert _bag(staging.dedup_prices(staged)) == _bag(staged)


def test_staged_key_is_unique(spark, sf001):
    staged = staging.stg_prices(read_table(spark, sf001, "price_observations"))
    assert staged.groupBy("product_daily_id", "observed_at").count().where("count > 1").count() == 0


def test_facts_equal_staged_rows_when_ids_are_unique(spark, sf001):
    products = read_table(spark, sf001, "product_listings").dropDuplicates(["id"])
    m = StarModels(spark, products, read_table(spark, sf001, "price_observations"))
    unique_ids = m.int_products.groupBy("product_daily_id").count().where("count > 1").count() == 0
    assert unique_ids
    assert m.fct_prices.count() == m.stg_prices.count()


def test_rejects_account_for_every_raw_row(spark, sf001):
    from pricetide.operators import diagnostics

    m = StarModels.from_folder(spark, sf001)
    counts = {(r.source, r.reason): r.rows for r in diagnostics.staging_rejects(
        diagnostics.rejected_rows(m.raw_products, m.raw_prices)).collect()}
    product_rejects = sum(v for (s, _), v in counts.items() if s == "product")
    price_rejects = sum(v for (s, _), v in counts.items() if s == "price")
    assert product_rejects + m.stg_products.count() == m.raw_products.count()
    assert price_rejects + m.stg_prices.count() == m.raw_prices.count()


def test_orphans_sum_to_unknown_facts(spark, sf001):
    from pricetide.operators import diagnostics

    m = StarModels.from_folder(spark, sf001)
    orphan_rows = diagnostics.orphan_price_ids(m.stg_prices, m.int_products).agg(F.sum("rows")).first()[0]
    assert orphan_rows == m.fct_prices.where("product_key = '-1'").count()


def test_daily_trends_sum_to_monthly(spark, sf001):
    from pricetide.operators import marts
    from pricetide.functions import month_start

    m = StarModels.from_folder(spark, sf001)
    daily = marts.daily_vendor_prices(m.trend_rows).groupBy(
        "vendor", month_start(F.col("price_date").cast("timestamp_ntz")).alias("price_month")).agg(
        F.sum("observations").alias("observations"))
    monthly = m.mart_price_trends.select("vendor", "price_month", "observations")
    assert _bag(daily) == _bag(monthly)


def test_single_lookup_join_equals_fact_dimension_join(spark, sf001):
    from pricetide.operators import facts

    m = StarModels.from_folder(spark, sf001)
    via_dimension = facts.facts_with_dimension(m.fct_prices, m.dim_products).select(
        "product_key", "observed_at", "current_price", "is_valid_price", "vendor", "upc_normalized")
    direct = m.enriched_facts.where("product_key <> '-1'").select(
        "product_key", "observed_at", "current_price", "is_valid_price", "vendor", "upc_normalized")
    assert _bag(via_dimension) == _bag(direct)


def test_views_serve_sql(spark, sf001):
    m = StarModels.from_folder(spark, sf001)
    m.publish_views()
    assert spark.sql("SELECT count(*) FROM stg_prices").first()[0] == m.stg_prices.count()

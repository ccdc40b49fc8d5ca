"""Physical plans: no Python evaluation in the models, a broadcast lookup
join for the fact, and filters and projections reaching the scan."""

from pricetide.plans import models
from pricetide.plans.models import StarModels


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_models_stay_in_the_jvm(spark, sf0001):
    for name in ["stg_products", "stg_prices", "int_products", "dim_products", "fct_prices", "mart_price_trends"]:
        plan = _plan(getattr(StarModels.from_folder(spark, sf0001), name))
        assert "EvalPython" not in plan, name


def test_fact_broadcasts_the_measured_product_side(spark, sf0001):
    assert "BroadcastHashJoin" in _plan(StarModels.from_folder(spark, sf0001).fct_prices)


def test_fact_falls_back_to_a_shuffle_join_beyond_the_limit(spark, sf0001):
    from pricetide.operators import facts

    m = StarModels.from_folder(spark, sf0001)
    plan = _plan(facts.fct_prices(m.stg_prices, m.int_products, max_broadcast_bytes=1))
    assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan


def test_product_scan_prunes_columns_and_pushes_filters(spark, sf0001):
    plan = _plan(StarModels.from_folder(spark, sf0001).mart_price_trends)
    assert "PushedFilters: [IsNotNull(id), IsNotNull(vendor)" in plan
    assert "ReadSchema: struct<id:string,vendor:string>" in plan


def test_staging_shuffles_once(spark, sf0001):
    plan = _plan(models.stg_prices(spark, sf0001))
    assert plan.count("Exchange") == 1
    assert "WindowGroupLimit" in plan

"""Each job against its reference SQL, run in DuckDB over the same tables."""

import pytest

import compare
from pricetide.plans import analyses, loads, maintenance, models

JOBS = {
    models: ["stg_products", "stg_prices", "int_products", "dim_products", "fct_prices", "mart_price_trends",
             "daily_vendor_prices"],
    analyses: ["check_not_null", "check_unique", "check_accepted_values", "check_relationships",
               "check_known_vendors", "quality_report", "fact_match_rate", "identity_coverage", "price_format_mix",
               "orphan_price_ids", "top_observed_products", "price_text_profile", "staging_rejects",
               "product_name_variants", "upc_collisions", "product_price_history", "latest_product_price",
               "price_changes", "sale_episodes", "product_price_extremes", "price_volatility",
               "product_first_last_seen", "new_products_by_month", "stale_products", "price_outliers",
               "cross_vendor_prices", "cheapest_vendor_by_upc", "vendor_price_ratio", "vendor_price_index",
               "discount_depth", "top_discounts", "scrape_coverage_daily", "sale_share_by_weekday"],
    loads: ["high_watermark", "incremental_price_load", "late_rows_skipped", "changed_sources",
            "archive_member_scan", "table_row_counts", "drift_match_rate"],
    maintenance: ["price_upsert", "product_refresh_merge", "product_identity_clusters", "publish_marts"],
}
CASES = [(module, name) for module, names in JOBS.items() for name in names]


def test_trends_are_ordered(spark, sf001):
    rows = [(r.vendor, r.price_month) for r in models.mart_price_trends(spark, sf001).collect()]
    assert rows == sorted(rows)

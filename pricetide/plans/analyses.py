"""Checks, diagnostics and analyses over the current delivery's models.

Every function takes ``(spark, data_dir)``, reads the raw product and price
tables under ``data_dir`` and returns its result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.functions import normalize_upc
from pricetide.operators import (
    alerts, approx, claims, diagnostics, facts, followers, identity, misspellings, pack_sizes, price_levels, products, promotions, quality, revisions,
    staging, unit_comparison, vendors,
)
from pricetide.operators.joins import lookup_join
from pricetide.plans.models import StarModels, replace_table
from pricetide.sources.tables import read_table


def _models(spark: SparkSession, data_dir: str) -> StarModels:
    return StarModels.from_folder(spark, data_dir)


def check_models(m: StarModels) -> dict[str, DataFrame]:
    """The models the declared checks look at."""
    return {
        "stg_products": m.stg_products,
        "stg_prices": m.stg_prices,
        "dim_date": m.dim_date,
        "dim_products": m.dim_products,
        "fct_prices": m.fct_prices,
    }


# Data-quality checks ---------------------------------------------------------

def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of every column declared never NULL."""
    return quality.check_not_null(check_models(_models(spark, data_dir)))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated values of the two dimension keys."""
    return quality.check_unique(check_models(_models(spark, data_dir)))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price formats and key tiers outside their allowed lists."""
    return quality.check_accepted_values(check_models(_models(spark, data_dir)))


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact keys without a dimension row."""
    return quality.check_relationships(check_models(_models(spark, data_dir)))


def check_known_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendors outside the known retailers (a warning)."""
    return quality.check_known_vendors(_models(spark, data_dir).stg_products)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of all eighteen declared checks. The staged prices, the
    dimension and the fact are written once to the shared folder and every
    check reads them."""
    from pricetide.session import new_work_dir

    models = _models(spark, data_dir).materialize(new_work_dir(spark, "checks"))
    return quality.quality_report(check_models(models))


# Diagnostics -----------------------------------------------------------------

def fact_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly share of facts that resolve to a real product."""
    return diagnostics.fact_match_rate(_models(spark, data_dir).fct_prices)


def identity_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily ids and products per identification tier."""
    return diagnostics.identity_coverage(_models(spark, data_dir).int_products)


def price_format_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of staged prices per format."""
    return diagnostics.price_format_mix(_models(spark, data_dir).stg_prices)


def orphan_price_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged daily ids with no product row."""
    m = _models(spark, data_dir)
    return diagnostics.orphan_price_ids(m.stg_prices, m.int_products)


def top_observed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most observed daily ids."""
    return diagnostics.top_observed_products(_models(spark, data_dir).stg_prices)


def price_text_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw price text with its staging outcome."""
    return diagnostics.price_text_profile(_models(spark, data_dir).raw_prices)


def staging_rejects(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Write every raw row that staging drops, unchanged, to a quarantine table
    and count its rows per source and reason. Without a folder, the table is
    made below the shared checkpoint folder."""
    m = _models(spark, data_dir)
    return diagnostics.staging_rejects(
        replace_table(diagnostics.rejected_rows(m.raw_products, m.raw_prices), table_root, "quarantine"))


def product_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products listed under several names."""
    return diagnostics.product_name_variants(_models(spark, data_dir).int_products)


def upc_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised barcodes reached from several raw forms or vendors."""
    return diagnostics.upc_collisions(_models(spark, data_dir).int_products)


# Per-product analyses --------------------------------------------------------

def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily price history per product."""
    return products.product_price_history(_models(spark, data_dir).valid_facts)


def latest_product_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest valid price per product."""
    return products.latest_product_price(_models(spark, data_dir).valid_facts)


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price changes between consecutive observations."""
    return products.price_changes(_models(spark, data_dir).valid_facts)


def sale_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive on-sale observations per product."""
    return products.sale_episodes(_models(spark, data_dir).fct_prices)


def product_price_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time low and high price per product."""
    return products.product_price_extremes(_models(spark, data_dir).valid_facts)


def price_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, standard deviation and coefficient of variation per product."""
    return products.price_volatility(_models(spark, data_dir).valid_facts)


def product_first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime of each product in the feed."""
    m = _models(spark, data_dir)
    return products.product_first_last_seen(m.fct_prices, m.int_products)


def new_products_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products per vendor by month of first observation."""
    return products.new_products_by_month(_models(spark, data_dir).enriched_facts)


def stale_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products not observed in the last 30 days of the feed."""
    return products.stale_products(_models(spark, data_dir).enriched_facts)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid prices far from their product's median."""
    return products.price_outliers(_models(spark, data_dir).valid_facts)


# Vendor analyses -------------------------------------------------------------

def cross_vendor_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Barcodes carried by several vendors, with their price range."""
    return vendors.cross_vendor_prices(_models(spark, data_dir).trend_rows)


def cheapest_vendor_by_upc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheapest vendor per shared barcode and month."""
    return vendors.cheapest_vendor_by_upc(_models(spark, data_dir).trend_rows)


def vendor_price_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median price ratio of vendor pairs on shared barcodes."""
    return vendors.vendor_price_ratio(_models(spark, data_dir).trend_rows)


def vendor_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chained monthly price index per vendor."""
    return vendors.vendor_price_index(_models(spark, data_dir).trend_rows)


def discount_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth of sale discounts per vendor and month."""
    return vendors.discount_depth(_models(spark, data_dir).valid_facts)


def top_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most discounted products per vendor and month."""
    return vendors.top_discounts(_models(spark, data_dir).valid_facts)


def scrape_coverage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily scrape coverage per vendor."""
    return vendors.scrape_coverage_daily(_models(spark, data_dir).enriched_facts)


def sale_share_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale share per vendor and weekday through the calendar."""
    m = _models(spark, data_dir)
    return vendors.sale_share_by_weekday(m.enriched_facts, m.dim_date)


def sale_claim_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many discounts start from a price really charged in the 90 days before."""
    return claims.sale_claim_audit(_models(spark, data_dir).valid_facts)


def price_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which vendors follow whose price changes, and how soon."""
    return followers.price_followers(_models(spark, data_dir).trend_rows)


def misspelt_product_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that a typing slip in a delivered name split into two keys."""
    return misspellings.misspelt_product_links(identity.int_products(staging.stg_products(read_table(spark, data_dir, "product_deliveries"))))


def price_level_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The days on which products' prices moved to a lasting new level."""
    return price_levels.price_level_breaks(_models(spark, data_dir).valid_facts)


def vendor_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """How dear each vendor is overall, month by month."""
    return price_levels.vendor_price_levels(_models(spark, data_dir).trend_rows)


def joint_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of products that a vendor puts on sale in the same weeks."""
    return promotions.joint_sales(_models(spark, data_dir).valid_facts)


def trend_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far late deliveries revised the published monthly vendor prices."""
    return revisions.trend_revisions(read_table(spark, data_dir, "price_deliveries"), _models(spark, data_dir).int_products)


# Approximate aggregates and samples ----------------------------------------------

def approx_monthly_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate monthly median price per vendor."""
    return approx.approx_monthly_median(_models(spark, data_dir).trend_rows)


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct products per vendor and month."""
    return approx.approx_distinct_products(_models(spark, data_dir).valid_facts)


def approx_price_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate price deciles per vendor."""
    return approx.approx_price_deciles(_models(spark, data_dir).trend_rows)


def price_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable sample of 25 valid facts per vendor and month. A price has one
    fact per row of its product, so equal product rows are counted before they
    multiply the prices."""
    m = _models(spark, data_dir)
    listed = m.int_products.groupBy("product_daily_id", "product_key", "vendor", "upc_normalized").agg(F.count(F.lit(1)).alias("copies"))
    once = facts.enriched_facts(m.stg_prices, listed, product_columns=["copies"])
    return approx.price_audit_sample(facts.valid_facts(once), copies="copies")


# Comparison across pack sizes and vendors, and forecasts ---------------------------

def parse_unit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged prices with their per-unit text read into a price per
    kilogram, litre or item."""
    from pricetide.operators import unit_prices

    return unit_prices.parse_unit_prices(_models(spark, data_dir).stg_prices)


def match_products_without_upc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products without a barcode matched across vendors by name and size."""
    from pricetide.operators import matching

    m = _models(spark, data_dir)
    return matching.match_products_without_upc(m.stg_products, m.int_products)


def forecast_vendor_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vendor's median valid price forecast for the next three months."""
    from pricetide.operators import forecast

    return forecast.forecast_vendor_prices(_models(spark, data_dir).mart_price_trends)


def unit_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cheapest vendor per matched product, month and measure by price per
    kilogram, litre or item."""
    m = _models(spark, data_dir)
    described = m.stg_products.select(
        "product_daily_id", "vendor", normalize_upc(F.col("upc")).alias("upc_normalized"),
        F.when(F.col("product_name") != "", unit_comparison.sorted_words("product_name", "brand")).alias("words"))
    prices = m.stg_prices.where("price_per_unit_raw is not null").select("product_daily_id", "observed_at", "price_per_unit_raw")
    return unit_comparison.unit_price_comparison(lookup_join(prices, described, "product_daily_id", "inner"))


def price_change_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose price moved by more than a fifth from one day to the next."""
    return alerts.price_change_alerts(_models(spark, data_dir).valid_facts)


def pack_size_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose pack shrank from one month to the next."""
    m = _models(spark, data_dir)
    packs = m.int_products.where("units is not null").select("product_daily_id", "product_key", "vendor", "units")
    prices = m.stg_prices.where("price_format = 'plain_price' and current_price > 0").select(
        "product_daily_id", "observed_at", "current_price")
    return pack_sizes.pack_size_cuts(lookup_join(prices, packs, "product_daily_id", "inner"))

"""The price fact and the fact rows the analyses start from.

Every staged observation becomes one fact row per matching product row
(repeated daily ids multiply facts), or one row with the unknown member's
key when nothing matches. Product keys determine the vendor and normalised
barcode (both are part of the stable id that the key hashes), so analyses
that need them take them from the same lookup join instead of joining the
fact to the dimension a second time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.functions import date_key
from pricetide.functions.identity import UNKNOWN_KEY
from pricetide.operators.joins import DEFAULT_BROADCAST_BYTES, lookup_join

FCT_PRICES_COLUMNS = [
    "product_key", "date_key", "observed_at", "price_format", "current_price",
    "old_price", "is_on_sale", "is_valid_price",
]


def valid_price_flag(price_format, current_price):
    """A plain price above zero; never NULL."""
    return F.coalesce((price_format == "plain_price") & (current_price > 0), F.lit(False))


def _keyed_prices(stg_prices: DataFrame, int_prod: DataFrame, extra: list[str], max_broadcast_bytes: int) -> DataFrame:
    lookup = int_prod.select("product_daily_id", "product_key", *extra)
    joined = lookup_join(stg_prices, lookup, "product_daily_id", "left", max_broadcast_bytes)
    return joined.withColumn("product_key", F.coalesce(F.col("product_key"), F.lit(UNKNOWN_KEY)))


def fct_prices(stg_prices: DataFrame, int_prod: DataFrame, max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Price fact: staged prices keyed to products and dates."""
    keyed = _keyed_prices(stg_prices, int_prod, [], max_broadcast_bytes)
    return keyed.select(
        "product_key",
        date_key(F.col("observed_at")).alias("date_key"),
        "observed_at", "price_format", "current_price", "old_price", "is_on_sale",
        valid_price_flag(F.col("price_format"), F.col("current_price")).alias("is_valid_price"),
    )


def enriched_facts(stg_prices: DataFrame, int_prod: DataFrame, max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
                   keep: list[str] = (), product_columns: list[str] = ()) -> DataFrame:
    """Fact rows with the product's vendor and normalised barcode, and the
    daily id they came from. Orphans carry vendor 'unknown', like the
    dimension's unknown member. Columns named in ``keep`` pass through from the
    prices, and ``product_columns`` from the products."""
    keyed = _keyed_prices(stg_prices, int_prod, ["vendor", "upc_normalized", *product_columns], max_broadcast_bytes)
    return keyed.select(
        "product_key", "product_daily_id",
        date_key(F.col("observed_at")).alias("date_key"),
        "observed_at", "price_format", "current_price", "old_price", "is_on_sale",
        valid_price_flag(F.col("price_format"), F.col("current_price")).alias("is_valid_price"),
        F.coalesce(F.col("vendor"), F.lit("unknown")).alias("vendor"),
        "upc_normalized",
        *keep,
        *product_columns,
    )


def facts_with_dimension(fct: DataFrame, dim: DataFrame, max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Fact rows of real products joined to the product dimension for their
    vendor and barcode. The unknown member is dropped before the join: its
    key can hold most of the fact and it carries no product attributes."""
    lookup = dim.where(F.col("product_key") != UNKNOWN_KEY).select("product_key", "vendor", "upc_normalized")
    return lookup_join(fct.where(F.col("product_key") != UNKNOWN_KEY), lookup, "product_key", "inner", max_broadcast_bytes)


def valid_facts(facts: DataFrame) -> DataFrame:
    """Valid prices of real products."""
    return facts.where(F.col("is_valid_price") & (F.col("product_key") != UNKNOWN_KEY))


def trend_rows(facts: DataFrame, price_cap: float = 1000) -> DataFrame:
    """Rows the vendor trends are computed from: valid prices below the cap
    of known vendors."""
    return facts.where(
        F.col("is_valid_price") & (F.col("vendor") != "unknown") & (F.col("current_price") < price_cap)
    )

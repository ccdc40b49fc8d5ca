"""Comparable unit prices: every staged price's per-unit text read into a
price per kilogram, litre or item."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.functions.units import parse_unit_price


def parse_unit_prices(stg_prices: DataFrame) -> DataFrame:
    """One row per staged price with a per-unit text: the amount, quantity
    and unit read from it, the basis ('kg', 'l' or 'item') and the price per
    basis unit; the parsed fields are NULL for texts in no known shape."""
    parsed = stg_prices.where(F.col("price_per_unit_raw").isNotNull()).select(
        "product_daily_id", "observed_at", "price_per_unit_raw", parse_unit_price(F.col("price_per_unit_raw")).alias("u"))
    return parsed.select(
        "product_daily_id", "observed_at", "price_per_unit_raw",
        F.col("u.amount").alias("unit_amount"), F.col("u.quantity").alias("unit_quantity"),
        F.col("u.unit").alias("unit"), F.col("u.basis").alias("basis"),
        F.col("u.price_per_basis").alias("price_per_basis"),
    )

"""Column expressions shared by the models. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from pricetide.functions.text import trim_spaces, blank_to_null, clean_text
from pricetide.functions.times import parse_scrape_time, micros, month_start, date_key
from pricetide.functions.money import parse_money, classify_price_format, money_cents
from pricetide.functions.identity import (
    normalize_upc,
    stable_product_id,
    surrogate_key,
    key_tier,
)

__all__ = [
    "trim_spaces",
    "blank_to_null",
    "clean_text",
    "parse_scrape_time",
    "micros",
    "month_start",
    "date_key",
    "parse_money",
    "money_cents",
    "classify_price_format",
    "normalize_upc",
    "stable_product_id",
    "surrogate_key",
    "key_tier",
]

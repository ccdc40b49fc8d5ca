"""Price text: money parsing and price-format classification."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(10,2)"

# Price formats, in the order they are tested.
PRICE_FORMATS = ["unit_price", "multi_buy", "estimated", "plain_price", "other"]


def parse_money(raw: Column) -> Column:
    """Delete every '$' and ',' and read the rest as decimal(10,2), rounding
    half up; NULL when unreadable or too large. '3,99' reads as 399.00."""
    return F.translate(raw, "$,", "").try_cast(MONEY_TYPE)


def money_cents(amount: Column) -> Column:
    """A decimal(10,2) amount as whole cents (exact)."""
    return (amount * 100).cast("long")


def classify_lowered(lowered: Column, parsed: Column) -> Column:
    """Label a lower-cased raw current-price text; the first match wins:
    '/lb' or a '/' later followed by 'g' is a unit price; '/$' or 'for' a
    multi-buy; 'avg' or 'ea' an estimate; a readable amount a plain price;
    anything else (NULL included) is 'other'. Plain substring tests: a 'g'
    after some '/' is a 'g' after the first '/'."""
    first_slash = F.instr(lowered, "/")
    slash_then_g = (first_slash > 0) & F.substr(lowered, first_slash + 1).contains("g")
    return (
        F.when(lowered.contains("/lb") | slash_then_g, F.lit("unit_price"))
        .when(lowered.contains("/$") | lowered.contains("for"), F.lit("multi_buy"))
        .when(lowered.contains("avg") | lowered.contains("ea"), F.lit("estimated"))
        .when(parsed.isNotNull(), F.lit("plain_price"))
        .otherwise(F.lit("other"))
    )


def classify_price_format(raw: Column, parsed: Column) -> Column:
    """Label a raw current-price text, ignoring case (see classify_lowered)."""
    return classify_lowered(F.lower(raw), parsed)

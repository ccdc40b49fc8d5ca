"""Exact rounding for shares and medians.

Shares are rounded half up with integer arithmetic, and medians of money are
taken over whole cents, so no binary floating-point error can move a value
across a rounding boundary.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _floor_div(a: Column, b: Column) -> Column:
    """Integer division of non-negative longs, rounded down (exact below 2**53)."""
    return ((a - F.pmod(a, b)) / b).cast("long")


def share_pct(part: Column, whole: Column, type_: str = "decimal(4,1)") -> Column:
    """100 * part / whole rounded half up to one decimal place."""
    part = part.cast("long")
    whole = whole.cast("long")
    tenths = _floor_div(part * 2000 + whole, whole * 2)
    return (tenths.cast("decimal(20,0)") / F.lit(10)).cast(type_)


def cents_median_to_money(median_cents: Column, type_: str = "decimal(11,3)") -> Column:
    """A median of whole cents (a double holding an integer or a half) as an
    exact decimal amount."""
    return (median_cents.cast("decimal(20,1)") / F.lit(100)).cast(type_)

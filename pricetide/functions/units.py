"""Pack sizes and per-unit price texts, read into a common basis: kilograms
for weights, litres for volumes, items for counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unit spellings and their size in the basis unit.
UNIT_BASIS = {
    "mg": ("kg", 0.000001), "g": ("kg", 0.001), "kg": ("kg", 1.0),
    "oz": ("kg", 0.028349523125), "lb": ("kg", 0.45359237), "lbs": ("kg", 0.45359237),
    "ml": ("l", 0.001), "cl": ("l", 0.01), "l": ("l", 1.0),
    "ea": ("item", 1.0), "each": ("item", 1.0), "ct": ("item", 1.0), "pc": ("item", 1.0), "pk": ("item", 1.0),
}

# '$0.42/100g', '2.08 / 1 kg', '$1,05/ea'.
UNIT_PRICE_PATTERN = r"^\$?\s*([0-9][0-9,]*(?:\.[0-9]+)?)\s*/\s*([0-9]*(?:\.[0-9]+)?)\s*([a-z]+)$"
# '675 g', '12 x 355 mL', '1.36 kg', 'per lb', 'ea', '30'.
PACK_PATTERN = r"^(?:([0-9]+)\s*x\s*)?([0-9]*(?:\.[0-9]+)?)\s*([a-z]*)$"


def _basis_map():
    pairs = []
    for unit, (basis, _) in UNIT_BASIS.items():
        pairs += [F.lit(unit), F.lit(basis)]
    return F.create_map(*pairs)


def _factor_map():
    pairs = []
    for unit, (_, factor) in UNIT_BASIS.items():
        pairs += [F.lit(unit), F.lit(factor)]
    return F.create_map(*pairs)


def unit_basis(unit: Column) -> Column:
    """'kg', 'l' or 'item' for a known unit spelling, else NULL."""
    return F.element_at(_basis_map(), unit)


def unit_factor(unit: Column) -> Column:
    """Size of one ``unit`` in its basis unit, else NULL."""
    return F.element_at(_factor_map(), unit)


def parse_unit_price(text: Column) -> Column:
    """A struct (amount, quantity, unit, basis, price_per_basis) from a
    per-unit price text; fields are NULL when the text does not parse. A
    missing quantity means one unit."""
    t = F.lower(F.trim(text))
    ok = t.rlike(UNIT_PRICE_PATTERN)
    amount = F.when(ok, F.translate(F.regexp_extract(t, UNIT_PRICE_PATTERN, 1), ",", "").try_cast("decimal(12,4)"))
    qty_text = F.regexp_extract(t, UNIT_PRICE_PATTERN, 2)
    quantity = F.when(ok, F.when(qty_text == "", F.lit(1.0)).otherwise(qty_text.try_cast("double")))
    unit = F.when(ok, F.regexp_extract(t, UNIT_PRICE_PATTERN, 3))
    size = quantity * unit_factor(unit)
    per_basis = F.when(size > 0, amount.cast("double") / size)
    return F.struct(
        amount.alias("amount"), quantity.alias("quantity"), unit.alias("unit"),
        unit_basis(unit).alias("basis"), per_basis.alias("price_per_basis"),
    )


def pack_size(units: Column) -> Column:
    """A struct (basis, size) for a pack-size text: '12 x 355 mL' is 4.26
    litres, 'per lb' is a price per weight (size NULL), a bare number is a
    count of items."""
    t = F.regexp_replace(F.lower(F.trim(units)), r"^per\s+", "")
    ok = t.rlike(PACK_PATTERN)
    count = F.coalesce(F.regexp_extract(t, PACK_PATTERN, 1).try_cast("double"), F.lit(1.0))
    qty_text = F.regexp_extract(t, PACK_PATTERN, 2)
    unit_text = F.regexp_extract(t, PACK_PATTERN, 3)
    unit = F.when(unit_text == "", F.lit("ea")).otherwise(unit_text)
    quantity = F.when(qty_text == "", F.when(units.rlike(r"(?i)^\s*per\s"), F.lit(None)).otherwise(F.lit(1.0))) \
        .otherwise(qty_text.try_cast("double"))
    return F.struct(
        F.when(ok, unit_basis(unit)).alias("basis"),
        F.when(ok, count * quantity * unit_factor(unit)).alias("size"),
    )

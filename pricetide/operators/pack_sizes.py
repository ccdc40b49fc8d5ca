"""Packs that shrink: the same product in a smaller size than the month before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions import money_cents, month_start

# '[count x] number unit', spaces aside: 675g, 12x355ml, 1.5kg.
_PACK = r"^(?:([0-9]+(?:\.[0-9]+)?)x)?([0-9]+(?:\.[0-9]+)?)(kg|g|ml|l)$"


def exact_size(units) -> F.Column:
    """(measure, size): grams or millilitres in a pack, exactly; NULL where
    the text names no size."""
    text = F.replace(F.lower(units), F.lit(" "), F.lit(""))
    part = lambda i: F.regexp_extract(text, _PACK, i)
    count = F.coalesce(F.nullif(part(1), F.lit("")), F.lit("1")).try_cast("decimal(14,4)")
    # Wide enough for an exact product of all three.
    scale = F.when(part(3).isin("kg", "l"), 1000).otherwise(1).cast("decimal(4,0)")
    size = count * part(2).try_cast("decimal(16,8)") * scale
    measure = F.when(part(3).isin("kg", "g"), "g").when(part(3).isin("ml", "l"), "ml")
    return F.when(size > 0, F.struct(measure.alias("measure"), size.alias("size")))


def pack_size_cuts(facts: DataFrame) -> DataFrame:
    """Months in which a product's pack is smaller than in its previous month
    with a known size, and the change of its price per gram or millilitre.

    ``facts`` holds valid facts with vendor and the units of the product row
    each was joined to. A month's size is the one with most facts (the larger,
    if tied) and its price the exact median of those facts.
    """
    sized = facts.withColumn("pack", exact_size(F.col("units"))).where("pack is not null")
    sizes = sized.groupBy("product_key", "vendor", "pack.measure", month_start(F.col("observed_at")).alias("price_month"), "pack.size").agg(
        F.count("*").alias("facts"), (F.median(money_cents(F.col("current_price"))) / 100).alias("price"))
    months = sizes.groupBy("product_key", "vendor", "measure", "price_month").agg(
        F.max(F.struct("facts", "size", "price")).alias("most"))
    order = Window.partitionBy("product_key", "measure").orderBy("price_month")
    previous = F.lag("most").over(order)
    cut = months.withColumn("before", previous).where("most.size < before.size")
    as_double = lambda name: F.col(name).cast("double")
    return cut.select(
        "product_key", "measure", "price_month", "vendor",
        as_double("before.size").alias("prev_size"), as_double("most.size").alias("size"),
        F.col("before.price").alias("prev_price"), F.col("most.price").alias("price"),
        (100 * ((F.col("most.price") / as_double("most.size")) / (F.col("before.price") / as_double("before.size")) - 1)).alias("unit_price_change_pct"))

"""The cheapest vendor of a product by price per kilogram, litre or item."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions import month_start

# amount/[number]unit, spaces, '$' and ',' aside: 0.42/100g, 3.5/lb, 1/ea.
_UNIT_PRICE = r"^([0-9]+(?:\.[0-9]+)?|\.[0-9]+)/([0-9]+(?:\.[0-9]+)?|\.[0-9]+)?(kg|g|lb|ml|l|ea)$"
_IN_MEASURE = {"g": ("kg", "0.001"), "kg": ("kg", "1"), "lb": ("kg", "0.45359237"), "ml": ("l", "0.001"), "l": ("l", "1"), "ea": ("item", "1")}


def price_per_measure(text) -> F.Column:
    """(measure, price) of a unit price text, to 4 places; NULL if unreadable."""
    plain = F.translate(F.lower(text), " $,", "")
    parts = F.split(F.regexp_replace(plain, _UNIT_PRICE, "$1 $2 $3"), " ")
    measures = F.create_map(*(F.lit(v) for unit, (of, _) in _IN_MEASURE.items() for v in (unit, of)))
    shares = F.create_map(*(v for unit, (_, size) in _IN_MEASURE.items() for v in (F.lit(unit), F.lit(size).cast("decimal(9,8)"))))

    def read(part):
        amount = F.get(part, F.lit(0)).try_cast("decimal(16,6)")
        number = F.coalesce(F.nullif(F.get(part, F.lit(1)), F.lit("")), F.lit("1")).try_cast("decimal(12,4)")
        unit = F.get(part, F.lit(2))
        # A number of zero or a price beyond the type makes the text unreadable.
        price = F.round(amount / F.nullif(number * F.try_element_at(shares, unit), F.lit(0)), 4).try_cast("decimal(17,4)")
        return F.when((amount > 0) & price.isNotNull(), F.struct(F.try_element_at(measures, unit).alias("measure"), price.alias("price")))

    # Inside a lambda the text is matched once, however often its parts are used.
    return F.get(F.transform(F.array(parts), read), F.lit(0))


def sorted_words(*texts) -> F.Column:
    """Distinct lower-case words of all texts, sorted and joined by a space."""
    words = F.split(F.lower(F.concat_ws(" ", *texts)), " ")
    return F.array_join(F.array_sort(F.array_distinct(F.filter(words, lambda w: w != ""))), " ")


def unit_price_comparison(described: DataFrame) -> DataFrame:
    """Per match, measure and month with several vendors: how many they are,
    and the one with the lowest exact median (ties by name).

    ``described`` holds staged prices with the vendor, upc_normalized and words
    (see sorted_words; NULL without a name) of every product row of their daily
    id. Each row counts for its barcode and for its name.
    """
    unit = described.select("*", F.inline(F.array_compact(F.array(price_per_measure(F.col("price_per_unit_raw"))))))
    matches = F.array_compact(F.array(
        F.when(F.col("upc_normalized") != "", F.struct(F.lit("upc").alias("match_type"), F.col("upc_normalized").alias("match_value"))),
        F.when(F.col("words").isNotNull(), F.struct(F.lit("name").alias("match_type"), F.col("words").alias("match_value")))))
    rows = unit.select("vendor", "measure", "price", month_start(F.col("observed_at")).alias("price_month"), F.inline(matches))
    keys = ["match_type", "match_value", "measure", "price_month"]
    # The mean of the middle one or two, exact over whole ten-thousandths.
    own = Window.partitionBy(*keys, "vendor")
    placed = rows.withColumn("price", (F.col("price") * 10000).cast("long")).withColumn(
        "place", F.row_number().over(own.orderBy("price"))).withColumn("prices", F.count("*").over(own))
    medians = placed.where("2 * place between prices and prices + 2").groupBy(*keys, "vendor").agg(F.avg("price").alias("median"))
    best = medians.groupBy(*keys).agg(F.count("*").alias("vendors"), F.min(F.struct("median", "vendor")).alias("best"))
    return best.where("vendors > 1").select(
        *keys, "vendors", F.col("best.vendor").alias("cheapest_vendor"),
        (F.col("best.median").cast("decimal(18,1)") / 10000).cast("decimal(18,5)").alias("unit_price"))

"""Products that a typing slip in the name split in two.

Two names one slip apart have a spelling in common once a character is left
out of one or both: that of the slip. So every name is listed under itself and
under each of its spellings with one character less, and only names listed
together are compared. No name meets all others, however many a vendor has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.session import stored


def one_slip_apart(a: str, b: str) -> F.Column:
    """Whether two texts are equal, or equal but for one character inserted,
    deleted or replaced, or two neighbouring characters swapped."""
    left, right = F.col(a), F.col(b)
    places = F.filter(F.sequence(F.lit(1), F.greatest(F.length(left), F.lit(1))), lambda i: F.substr(left, i, F.lit(1)) != F.substr(right, i, F.lit(1)))
    first, second = F.get(places, F.lit(0)), F.get(places, F.lit(1))
    swapped = (
        (F.length(left) == F.length(right)) & (F.size(places) == 2) & (second == first + 1)
        & (F.substr(left, first, F.lit(1)) == F.substr(right, second, F.lit(1))) & (F.substr(left, second, F.lit(1)) == F.substr(right, first, F.lit(1))))
    return F.levenshtein(left, right, 1).between(0, 1) | F.coalesce(swapped, F.lit(False))


def misspelt_product_links(products: DataFrame) -> DataFrame:
    """Pairs of products of one vendor and pack size, known by name alone, whose
    names are at most one slip apart (case aside) and hold the same digits.

    ``kept_key`` is the one with more rows in ``products`` (resolved product
    rows), the smaller key if tied. Links aren't followed further.
    """
    named = products.where("upc is null and sku is null and product_name <> ''").groupBy("product_key").agg(
        F.first("vendor").alias("vendor"), F.first("units").alias("units"), F.first("product_name").alias("name"), F.count("*").alias("rows"))
    named = stored(named.withColumn("lower", F.lower("name")).withColumn("digits", F.regexp_replace("name", "[^0-9]", "")), "names")
    shorter = F.transform(F.sequence(F.lit(1), F.length("lower")), lambda i: F.concat(F.substr(F.col("lower"), F.lit(1), i - 1), F.substr(F.col("lower"), i + 1)))
    listed = named.select("product_key", F.explode(F.array_distinct(F.transform(
        F.array_append(shorter, F.col("lower")), lambda s: F.xxhash64("vendor", "units", F.col("units").isNull(), "digits", s)))).alias("spelling"))
    # Two names share many spellings, so their texts are compared only once paired.
    one, other = (listed.select("spelling", F.col("product_key").alias(f"{side}_product_key")) for side in ("a", "b"))
    pairs = one.join(other, "spelling").where("a_product_key < b_product_key").drop("spelling").distinct()
    for side in ("a", "b"):
        pairs = pairs.join(named.select(*(F.col(c).alias(f"{side}_{c}") for c in named.columns)), f"{side}_product_key")
    pairs = pairs.where("a_vendor = b_vendor and a_units <=> b_units and a_digits = b_digits").where(one_slip_apart("a_lower", "b_lower"))
    kept = F.col("a_rows") >= F.col("b_rows")
    pick = lambda field, first: F.when(kept == F.lit(first), F.col(f"a_{field}")).otherwise(F.col(f"b_{field}"))
    return pairs.select(
        pick("product_key", True).alias("kept_key"), pick("product_key", False).alias("misspelt_key"), F.col("a_vendor").alias("vendor"),
        pick("name", True).alias("kept_name"), pick("name", False).alias("misspelt_name"))

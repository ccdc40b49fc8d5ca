"""Matching products across vendors when no barcode links them.

Products without a barcode are described by a match key: the words of
their name, lower-cased, without the brand's words and in sorted order
(scraped names reorder words and sometimes carry the brand), plus their
pack size read into a common basis ('12 x 355 mL' and '4260 ml' agree).
Products of different vendors sharing a key are taken as the same product
unless both brands are known and differ. A product without a brand joins
the key's brand when the key has just one, and otherwise matches only others
without a brand. Grouping is by aggregation; every product gets its group's
vendor and product counts, and no pairs are formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.functions.identity import UNKNOWN_KEY
from pricetide.functions.units import pack_size


def name_words(name, brand) -> F.Column:
    """Sorted distinct lower-case words of a name, without the brand's words."""
    words = F.filter(F.split(F.lower(F.coalesce(name, F.lit(""))), r"[^\p{L}\p{N}%]+"), lambda w: w != "")
    brand_words = F.split(F.lower(F.coalesce(brand, F.lit(""))), r"[^\p{L}\p{N}%]+")
    return F.array_sort(F.array_distinct(F.array_except(words, brand_words)))


def match_key(name, brand, units) -> F.Column:
    """Name words and normalised pack size; NULL when the name has no words."""
    words = name_words(name, brand)
    size = pack_size(units)
    size_text = F.when(size["basis"].isNotNull(),
                       F.concat_ws(":", size["basis"], F.format_number(F.coalesce(size["size"], F.lit(0.0)), 6)))
    return F.when(F.size(words) > 0, F.concat_ws("|", F.array_join(words, " "), F.coalesce(size_text, F.lit(""))))


def match_products_without_upc(stg_products: DataFrame, int_prod: DataFrame) -> DataFrame:
    """Per product key without a barcode whose match key is shared by more
    than one vendor: the key, the product's vendor, name and units, and the
    number of vendors and products sharing the key."""
    described = (
        stg_products.select("product_daily_id", "vendor", "brand").dropDuplicates(["product_daily_id", "vendor", "brand"])
    )
    products = (
        int_prod.where(F.col("upc_normalized").isNull() & (F.col("product_key") != UNKNOWN_KEY))
        .join(described, ["product_daily_id", "vendor"], "left")
        .withColumn("match_key", match_key(F.col("product_name"), F.col("brand"), F.col("units")))
        .where(F.col("match_key").isNotNull())
        .withColumn("brand", F.nullif(F.array_join(name_words(F.col("brand"), F.lit(None)), " "), F.lit("")))
        .groupBy("product_key", "match_key", "brand")
        .agg(F.min("vendor").alias("vendor"), F.min("product_name").alias("product_name"), F.min("units").alias("units"))
    )
    # The only brand of a key, if it has exactly one.
    brands = products.groupBy("match_key").agg(F.min("brand").alias("first"), F.max("brand").alias("last")).select(
        "match_key", F.when(F.col("first") == F.col("last"), F.col("first")).alias("only_brand"))
    products = products.join(brands, "match_key").withColumn("brand", F.coalesce("brand", "only_brand", F.lit("")))
    groups = products.groupBy("match_key", "brand").agg(
        F.count_distinct("vendor").alias("vendors"), F.count_distinct("product_key").alias("products"))
    return products.join(groups.where(F.col("vendors") > 1), ["match_key", "brand"]).select(
        "match_key", "product_key", "vendor", "product_name", "units", "vendors", "products")

"""The names and pack sizes that products had over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.operators import identity
from pricetide.operators.joins import lookup_join
from pricetide.session import stored


def product_versions(daily: DataFrame) -> DataFrame:
    """(product_key, valid_from, valid_to, product_name, units): a product's
    states in turn, from resolved product rows with their ``delivered_on``.

    One row of a product counts per delivery, as in the product dimension. A
    version lasts until another name or size is delivered; the last one has no
    end. Versions of a product never overlap and leave no gap.
    """
    names = [c for c in identity.INT_PRODUCTS_COLUMNS if c not in ("product_key", "product_daily_id")]
    best = Window.partitionBy("product_key", "delivered_on").orderBy(
        F.col("product_daily_id").desc_nulls_last(), *(F.col(c).asc_nulls_last() for c in names))
    by_day = Window.partitionBy("product_key").orderBy("delivered_on")  # a row a day at most
    state = F.struct("product_name", "units")
    states = daily.withColumn("_rank", F.row_number().over(best)).where("_rank = 1").select(
        "product_key", "delivered_on", "product_name", "units", F.lag(state).over(by_day).alias("_before"))
    return states.where(~state.eqNullSafe(F.col("_before"))).select(
        "product_key", F.col("delivered_on").alias("valid_from"),
        F.date_sub(F.lead("delivered_on").over(by_day), 1).alias("valid_to"), "product_name", "units")


def versions_by_day(versions: DataFrame, facts: DataFrame) -> DataFrame:
    """(product_key, date_key, valid_from, product_name, units): the version in
    force on each day on which a product has facts. Days before its first
    version take that one."""
    days = facts.select("product_key", "date_key").distinct().select("product_key", F.to_date(F.col("date_key").cast("string"), "yyyyMMdd").alias("day"), "date_key")
    version = F.struct("valid_from", "product_name", "units")
    both = versions.select("product_key", F.col("valid_from").alias("day"), version.alias("version")).unionByName(days, allowMissingColumns=True)
    # On a day on which a version starts, its row comes first.
    by_day = Window.partitionBy("product_key").orderBy("day", F.col("date_key").asc_nulls_first())
    since = F.last("version", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    first = F.first("version", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return both.select("product_key", "date_key", F.coalesce(since, first).alias("version")).where(
        "date_key is not null and version is not null").select("product_key", "date_key", "version.*")


def versioned_facts(facts: DataFrame, versions: DataFrame) -> DataFrame:
    """``facts`` with the product's valid_from, product_name and units in force
    on their day; NULL for products without versions. Facts and versions meet by
    product and day, so a heavily scraped product spreads over its days."""
    by_day = stored(versions_by_day(versions, facts), "versions-by-day")
    key = F.concat_ws("|", "product_key", "date_key")
    return lookup_join(facts.withColumn("_day", key), by_day.select(key.alias("_day"), "valid_from", "product_name", "units"), "_day", "left").drop("_day")


def with_price_counts(versions: DataFrame, priced: DataFrame) -> DataFrame:
    """``versions`` with the number of facts in each."""
    counts = priced.where("valid_from is not null").groupBy("product_key", "valid_from").agg(F.count("*").alias("prices"))
    return versions.join(counts, ["product_key", "valid_from"], "left").select(
        "product_key", "valid_from", "valid_to", "product_name", "units", F.coalesce("prices", F.lit(0).cast("long")).alias("prices"))

"""Cells of a table that is looked up by either of two columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.operators.joins import lookup_join
from pricetide.session import stored

_PREFIX = 3  # hex digits of a product key: 4,096 groups of products


def with_cells(facts: DataFrame, cells: int = 100) -> DataFrame:
    """``facts`` with a column ``cell`` (text), of about ``cells`` values.

    Products are first cut into slices with about equally many rows, then each
    slice into stretches of days, more of them the larger the slice is. So a
    product's rows lie in the cells of one slice, a day's rows in one cell of
    each slice, and a heavily scraped product spreads over the stretches of its
    slice. Cuts are read off counts per key prefix and day, never off the rows.
    """
    facts = stored(facts.withColumn("_prefix", F.substring("product_key", 1, _PREFIX)), "uncut-facts")
    counts = stored(facts.groupBy("_prefix", "date_key").agg(F.count("*").alias("n")), "fact-counts")
    slices = int(cells**0.5)
    running = lambda *by: Window.partitionBy(*by[:-1]).orderBy(by[-1]).rowsBetween(Window.unboundedPreceding, -1)
    # At most 4,097 rows; a window without partitions takes them in one task.
    prefixes = counts.groupBy("_prefix").agg(F.sum("n").alias("n"))
    total = prefixes.agg(F.sum("n")).first()[0] or 1
    sliced = prefixes.select("_prefix", F.floor(F.coalesce(F.sum("n").over(running("_prefix")), F.lit(0)) * slices / total).alias("slice"))
    days = counts.join(F.broadcast(sliced), "_prefix").groupBy("slice", "date_key").agg(F.sum("n").alias("n"))
    of_slice = F.sum("n").over(Window.partitionBy("slice"))
    before = F.coalesce(F.sum("n").over(running("slice", "date_key")), F.lit(0))
    stretches = days.select("slice", "date_key", F.floor(before * F.ceil(of_slice * cells / total) / of_slice).alias("stretch"))
    placed = facts.join(F.broadcast(sliced), "_prefix").drop("_prefix").withColumn("_at", F.concat_ws("|", "slice", "date_key")).drop("slice")
    cell = F.format_string("%04d-%04d", "slice", "stretch")
    return lookup_join(placed, stretches.select(F.concat_ws("|", "slice", "date_key").alias("_at"), cell.alias("cell")), "_at", "inner").drop("_at")

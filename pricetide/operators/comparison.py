"""Row-by-row comparison of two builds of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unequal_rows(production: DataFrame, candidate: DataFrame) -> DataFrame:
    """Rows without an equal partner in the other build (all columns equal, NULL
    equal to NULL; repeated rows pair off), with the ``side`` that has them,
    'removed' or 'added', and how many ``copies``. Equal rows are counted in
    each task before they move, so a row repeated many times stays cheap."""
    columns = production.columns
    both = production.withColumn("_more", F.lit(-1)).unionByName(candidate.withColumn("_more", F.lit(1)))
    more = F.sum("_more")
    return both.groupBy(*columns).agg(more.alias("_more")).where("_more <> 0").select(
        *columns, F.when(F.col("_more") < 0, "removed").otherwise("added").alias("side"), F.abs("_more").alias("copies"))


def comparison(name: str, production: DataFrame, candidate: DataFrame, unequal: DataFrame, key: list[str]) -> DataFrame:
    """One row: how many rows the builds have, share, lack and add, and how many
    keys have unequal rows in both (NULL for a table without a key)."""
    def rows(side):
        return F.coalesce(F.sum(F.when(F.col("side") == side, F.col("copies"))), F.lit(0).cast("long"))

    sums = unequal.agg(rows("removed").alias("removed_rows"), rows("added").alias("added_rows"))
    changed = F.lit(None).cast("long")
    if key:
        changed = F.lit(unequal.groupBy(*key).agg(F.count_distinct("side").alias("sides")).where("sides = 2").count()).cast("long")
    return sums.select(
        F.lit(name).alias("table_name"), F.lit(production.count()).cast("long").alias("production_rows"), F.lit(candidate.count()).cast("long").alias("candidate_rows"),
        "removed_rows", "added_rows", changed.alias("changed_keys")).withColumn("equal_rows", F.col("production_rows") - F.col("removed_rows")).select(
        "table_name", "production_rows", "candidate_rows", "equal_rows", "removed_rows", "added_rows", "changed_keys")

"""A ledger of results by content: what was computed once for a text under one
version of the rules is never computed again.

The ledger is a table of committed segments (``content``, ``version`` and the
result columns), where ``content`` is the SHA-256 digest of the text. Only
distinct texts without an entry are sent to the computation; their results are
appended, and every row of the input takes its result from the ledger. A run
that stops before its append commits leaves the ledger as it was.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.llm.texts import map_texts
from pricetide.sources.storage import read_table_segments, write_segment


def content_digest(text):
    """SHA-256 of a text column; NULL counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def entries(spark, ledger_dir: str, version: str) -> DataFrame | None:
    """The ledger's results for one version, one row per content."""
    table = read_table_segments(spark, ledger_dir)
    return table and table.where(F.col("version") == version).drop("version").dropDuplicates(["content"])


def missing(texts: DataFrame, ledger_dir: str, version: str) -> DataFrame:
    """Distinct (content, text) without a result in the ledger."""
    known = entries(texts.sparkSession, ledger_dir, version)
    if known is not None:
        texts = texts.join(known.select("content"), "content", "left_anti")
    return texts.groupBy("content").agg(F.first("text").alias("text"))


def resolve(docs: DataFrame, ledger_dir: str, version: str, make: Callable, fields: str) -> DataFrame:
    """``docs`` (with a column ``text``) with ``text`` replaced by the columns
    ``content`` and ``fields``; ``make`` is that of ``map_texts``."""
    keyed = docs.withColumn("content", content_digest(F.col("text")))
    found = map_texts(missing(keyed.select("content", "text"), ledger_dir, version), make, fields)
    write_segment(found.withColumn("version", F.lit(version)), ledger_dir, base=False)
    return keyed.drop("text").join(entries(docs.sparkSession, ledger_dir, version), "content")

"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns a DataFrame. ``run``
writes every stage's result as Parquet in the shared checkpoint folder and
reads it back as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.llm import decontamination, language, near_duplicates, packing, personal_data
from pricetide.llm.queries import table, tokenizer
from pricetide.llm.texts import saved


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no language of the corpus, and those without letters."""
    return language.keep_known(docs, language.train(docs))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return decontamination.remove_leaking(docs, table(spark, data_dir, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask personal data in the texts that stay."""
    masked = personal_data.redact(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every piece and its place in a training sequence."""
    return packing.pack(docs, tokenizer(), keep_ids=True)


STAGES = [
    ("language ID", known_languages),
    ("near-duplicate removal", without_near_duplicates),
    ("benchmark decontamination", without_benchmarks),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, data_dir), "corpus-stage")
    return STAGES[-1][1](spark, docs, data_dir)

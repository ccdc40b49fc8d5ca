"""The corpus operators over a folder of tables (documents, labels, benchmark,
embeddings and conversations), each returning whole results.

Tokenizer files are read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.llm import (
    decontamination, filter_audit, language, near_duplicates, neighbour_graph, packing, personal_data, prefix_trie, secrets, sharding,
    similar_vectors, token_counts, toxicity,
)
from pricetide.llm.spans import count_of, digest, joined, of_kinds
from pricetide.llm.tokenizer import read_spec
from pricetide.operators.joins import lookup_join
from pricetide.session import new_work_dir

TOKENIZER = "byte_bpe_50k.json"
SHARDS = [f"shard-{i:04d}" for i in range(256)]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer(folder: str | None = None) -> str:
    return read_spec(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER))


def fold(folds: int):
    """A document's fold, by the checksum of its id; NULL ids are in fold 0."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)), F.lit(0))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a sequence.
    Starts from an empty cache; keep the cache folder to count only new texts."""
    return token_counts.token_counts(table(spark, data_dir, "documents"), tokenizer(), new_work_dir(spark, "token-cache"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its shard."""
    return sharding.place(table(spark, data_dir, "documents"), SHARDS)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 1024 tokens."""
    return packing.pack(table(spark, data_dir, "documents"), tokenizer())


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, and the places of all."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = secrets.find_secrets(docs, new_work_dir(spark, "secret-ledger"))
    return found.select(
        "doc_id", *(count_of("spans", kind).alias(f"n_{kind}") for kind in secrets.BASE_KINDS),
        digest(of_kinds("spans", secrets.BASE_KINDS)).alias("base_sha256"), joined("spans").alias("spans"))


def linked_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many embeddings are near copies of each one, and its group."""
    return similar_vectors.similar_vectors(table(spark, data_dir, "embeddings"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, and the places of all."""
    found = personal_data.find_personal_data(table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", *(count_of("seeds", kind).alias(f"n_{kind}") for kind in personal_data.KINDS),
        digest("seeds").alias("base_sha256"), joined("spans").alias("spans"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document into which a benchmark item leaks, with the item and the
    words concerned."""
    return decontamination.find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document. One fold in five is held out of training."""
    docs = table(spark, data_dir, "documents")
    model = language.train(docs.where(fold(5) != 0))
    return language.identify(docs.select("doc_id", (fold(5) == 0).alias("held_out"), "text"), model)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates.near_duplicates(table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic. One fold in four is held out of training."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    labels = table(spark, data_dir, "labels").where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    model = toxicity.train(lookup_join(docs.where(fold(4) != 2), labels, "doc_id", "inner"))
    return toxicity.rate(docs.select("doc_id", (fold(4) == 2).alias("held_out"), "text"), model)


def shared_beginnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trie of all conversations, each continuing the first of its twenty
    from up to three of its turns."""
    conversations = table(spark, data_dir, "conversations")
    conv = F.col("conv_id")
    links = conversations.where(conv.isNotNull()).select(conv.cast("long").alias("conv_id")).distinct().select(
        "conv_id", (conv - F.pmod(conv, F.lit(20))).alias("base_id"), (F.crc32(conv.cast("string")) % 4).cast("int").alias("head"))
    return prefix_trie.prefix_trie(conversations, links)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = table(spark, data_dir, "embeddings")
    return neighbour_graph.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def filter_audit_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from each source, in every order, and
    how many good and toxic documents go with it."""
    labels = table(spark, data_dir, "labels").groupBy("doc_id").agg(
        F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    judged = filter_audit.text_failures(table(spark, data_dir, "documents")).join(labels, "doc_id", "left")
    filters = filter_audit.TEXT_FILTERS
    letters = F.create_map(*(F.lit(v) for pair in zip(filters, "ABCDE") for v in pair))
    found = filter_audit.filter_interactions(judged, filters, ["good", "toxic"])
    return found.withColumn("filter_order", F.array_join(F.transform("filter_order", lambda name: letters[name]), "")).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", F.col("removed_good").alias("good_lost"),
        F.col("removed_toxic").alias("toxic_lost"), "shapley")

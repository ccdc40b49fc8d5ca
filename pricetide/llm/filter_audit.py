"""How quality filters interact: what each removes, alone and after others.

Every filter keeps the sorted ids of the documents that it fails. These
posting lists are cut into ranges of ids within one part of the corpus, and
the lists of a range are merged by galloping: where only one list goes on, its
ids up to the next head of another list are counted in one step. The merge
says how many documents each combination of filters fails. Unions and
differences of the lists, for every order of the filters, are sums of these
counts.

Ranges come from a range-partitioned sort, so a part that holds most documents
spreads over many tasks, and a task holds one batch of ids at a time.
"""

from __future__ import annotations

import hashlib
import itertools
import re
from bisect import bisect_left
from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.llm.texts import map_texts, saved

_CAPITALS = bytes(range(65, 91))
_SYMBOL = re.compile(r"[#$%&*|]")
TEXT_FILTERS = ["short", "repetitive", "capitals", "symbols", "copy"]


def _judge():
    def compute(texts):
        results = []
        for text in texts:
            text = text or ""
            raw = text.encode("utf-8", "surrogatepass")
            words = raw.split()
            results.append((
                len(words) < 200,
                2 * len(set(words)) < len(words),
                100 * (len(raw) - len(raw.translate(None, _CAPITALS))) > 2 * len(text),
                _SYMBOL.search(text) is not None,
                hashlib.sha256(raw).digest(),
            ))
        return list(zip(*results))

    return compute


def text_failures(docs: DataFrame) -> DataFrame:
    """(doc_id, part, and a boolean per filter, true where a document fails).

    A document is short below 200 words, repetitive if under half of its words
    are distinct, in capitals if more than 2 % of its characters are A-Z, has
    symbols if it holds any of #$%&*|, and a copy if a smaller doc_id anywhere
    in ``docs`` has the same text. A NULL text is empty, a NULL source the
    part ''. A row without a doc_id takes a number made from its text.
    """
    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), "text")
    fields = ", ".join(f"{name} boolean" for name in TEXT_FILTERS[:-1]) + ", content binary"
    judged = saved(map_texts(rows, _judge, fields), "judged-documents").withColumn(
        "doc_id", F.coalesce("doc_id", F.xxhash64("content")))
    first = judged.groupBy("content").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    # The join key holds the id, so the copies of one text spread over tasks.
    return judged.join(first, ["doc_id", "content"], "left").select(
        "doc_id", "part", *TEXT_FILTERS[:-1], F.col("first").isNull().alias("copy"))


def posting_lists(judged: DataFrame, lists: list[str]) -> DataFrame:
    """(part, documents, failing): for each range of ids of a part its number
    of documents and, for each column of ``lists``, the sorted ids for which it
    is true. Rows of a part that share a doc_id are one document, for which a
    column is true if it is in any of them."""
    once = judged.groupBy("part", "doc_id").agg(*(F.coalesce(F.bool_or(c), F.lit(False)).alias(c) for c in lists))

    def run(batches):
        for batch in batches:
            for part in pc.unique(batch.column("part")):
                own = batch.filter(pc.equal(batch.column("part"), part))
                ids = own.column("doc_id")
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.as_py()]), pa.array([len(ids)], pa.int64()),
                     pa.array([[ids.filter(own.column(c)).to_pylist() for c in lists]], pa.list_(pa.list_(pa.int64())))],
                    names=["part", "documents", "failing"])

    ordered = once.repartitionByRange("part", "doc_id").sortWithinPartitions("part", "doc_id")
    return ordered.mapInArrow(run, "part string, documents long, failing array<array<long>>")


def merged_counts(lists: list[list[int]]) -> Counter:
    """How many ids each combination of the sorted ``lists`` holds and no other
    list does. Bit k of a combination stands for ``lists[k]``."""
    counts: Counter = Counter()
    at = [0] * len(lists)
    live = [k for k, ids in enumerate(lists) if ids]
    while live:
        heads = [lists[k][at[k]] for k in live]
        least = min(heads)
        holders = [k for k, head in zip(live, heads) if head == least]
        if len(holders) > 1:
            counts[sum(1 << k for k in holders)] += 1
            for k in holders:
                at[k] += 1
        else:
            k = holders[0]
            ids, start, step = lists[k], at[k], 1
            if len(live) == 1:
                at[k] = len(ids)
            else:
                until = min(head for head in heads if head != least)
                while start + step < len(ids) and ids[start + step] < until:
                    step *= 2
                at[k] = bisect_left(ids, until, start + step // 2, min(start + step, len(ids)))
            counts[1 << k] += at[k] - start
        live = [k for k in live if at[k] < len(lists[k])]
    return counts


def combinations(postings: DataFrame) -> DataFrame:
    """(part, held, n): how many documents of a part are in exactly the lists
    that the bits of ``held`` name; 0 is for those in no list."""

    def run(batches):
        for batch in batches:
            rows = []
            for part, documents, failing in zip(*(batch.column(c).to_pylist() for c in ("part", "documents", "failing"))):
                counts = merged_counts(failing)
                counts[0] = documents - sum(counts.values())
                rows += [{"part": part, "held": held, "n": n} for held, n in counts.items()]
            yield pa.RecordBatch.from_pylist(rows, pa.schema({"part": pa.string(), "held": pa.int32(), "n": pa.int64()}))

    return postings.mapInArrow(run, "part string, held int, n long").groupBy("part", "held").agg(F.sum("n").alias("n"))


def filter_interactions(judged: DataFrame, filters: list[str], losses: list[str]) -> DataFrame:
    """What every order of ``filters`` removes from each part of a corpus.

    ``judged`` has doc_id, part, a boolean column per filter (true: the
    document fails) and one per kind of document whose loss is to be counted
    (``losses``). The result has one row per part, ``filter_order`` (an array
    of filters) and ``step`` (from 1): ``filter``, the number of documents
    ``kept`` after it, ``removed`` by it, ``redundant`` (failing it, but
    removed before), ``unique_fails`` (failing it alone) and
    ``removed_<loss>``, and ``shapley``, what the filter removes summed over
    all orders. Parts come from the documents, so an empty table has no rows.
    """
    lists = [*filters, *losses]
    counts = combinations(saved(posting_lists(judged, lists), "filter-postings"))
    every = (1 << len(filters)) - 1
    held, own, earlier, n = F.col("held"), F.col("own"), F.col("earlier"), F.col("n")

    def total(condition):
        return F.sum(F.when(condition, n).otherwise(0))

    fails = held.bitwiseAND(own) != 0
    fresh = held.bitwiseAND(earlier) == 0
    before = F.bit_count("earlier").cast("int")
    orders = F.factorial(before) * F.factorial(F.lit(len(filters) - 1) - before)
    choices = counts.withColumn("own", F.explode(F.array(*(F.lit(1 << k) for k in range(len(filters)))))).withColumn(
        "earlier", F.explode(F.sequence(F.lit(0), F.lit(every)))).where(earlier.bitwiseAND(own) == 0)
    sizes = choices.groupBy("part", "own", "earlier").agg(
        total(~fails & fresh).alias("kept"), total(fails & fresh).alias("removed"), total(fails & ~fresh).alias("redundant"),
        total(held.bitwiseAND(F.lit(every)) == own).alias("unique_fails"),
        *(total(fails & fresh & (held.bitwiseAND(F.lit(1 << (len(filters) + k))) != 0)).alias(f"removed_{loss}")
          for k, loss in enumerate(losses)),
    ).withColumn("shapley", F.sum(F.col("removed") * orders).over(Window.partitionBy("part", "own")))

    steps = [([filters[k] for k in order], step + 1, filters[k], 1 << k, sum(1 << j for j in order[:step]))
             for order in itertools.permutations(range(len(filters))) for step, k in enumerate(order)]
    plan = judged.sparkSession.createDataFrame(steps, "filter_order array<string>, step int, filter string, own int, earlier int")
    return sizes.join(F.broadcast(plan), ["own", "earlier"]).drop("own", "earlier")

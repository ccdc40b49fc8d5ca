"""Packing of tokenised documents into as few fixed-length sequences as possible.

Only the number of pieces of each length matters for the plan, so it is made
once from that histogram, whose size is bounded by the sequence length:

1. Dominance reduction. For a longest piece, the set of pieces joined to it is
   fixed for good when no other choice can be better: nothing else fits beside
   it, one piece fills the sequence exactly, or no two pieces fit and the
   longest one that fits is taken.
2. The rest is placed by best fit, longest first.

The plan is a list of runs: the pieces of one length with ranks from r to r+n
go to sequences s to s+n at one offset. Each piece finds its own place from its
rank among the pieces of its length.
"""

from __future__ import annotations

import bisect
import zlib
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.llm.texts import map_texts, saved
from pricetide.llm.tokenizer import encoder
from pricetide.operators.joins import fits_broadcast


@dataclass
class Plan:
    """Runs (length, first rank, first sequence, offset) and how many
    sequences they fill."""

    capacity: int
    left: list[int]
    runs: list[tuple[int, int, int, int]] = field(default_factory=list)
    sequences: int = 0

    def __post_init__(self):
        self._placed = [0] * len(self.left)

    def put(self, length: int, count: int, sequence: int, offset: int) -> None:
        self.runs.append((length, self._placed[length], sequence, offset))
        self._placed[length] += count
        self.left[length] -= count

    def open(self, count: int) -> int:
        self.sequences += count
        return self.sequences - count


def reduce_dominated(plan: Plan) -> None:
    """Fix every longest-piece set that dominates its alternatives."""
    for longest in range(plan.capacity, 0, -1):
        while plan.left[longest]:
            room = plan.capacity - longest
            fitting = [n for n in range(1, room + 1) if plan.left[n] > (n == longest)]
            if not fitting:
                plan.put(longest, plan.left[longest], plan.open(plan.left[longest]), 0)
                continue
            least, partner = fitting[0], fitting[-1]
            twice = plan.left[least] > 1 + (least == longest)
            second = least if twice else next(iter(fitting[1:]), room + 1)
            if partner < room and least + second <= room:
                break
            pairs = plan.left[longest] // 2 if partner == longest else min(plan.left[longest], plan.left[partner])
            first = plan.open(pairs)
            plan.put(longest, pairs, first, 0)
            plan.put(partner, pairs, first, longest)


def best_fit(plan: Plan) -> None:
    """Place what is left, longest first, each into the fullest open sequence
    that still has room."""
    rooms: list[int] = []  # sorted distinct free lengths
    ranges: dict[int, list[tuple[int, int]]] = {}  # free length -> (first sequence, count)

    def release(room: int, first: int, count: int) -> None:
        if room and count:
            if room not in ranges:
                bisect.insort(rooms, room)
            ranges.setdefault(room, []).append((first, count))

    for length in range(plan.capacity, 0, -1):
        while count := plan.left[length]:
            at = bisect.bisect_left(rooms, length)
            if at == len(rooms):
                each = min(plan.capacity // length, count)
                bins = count // each
                first = plan.open(bins)
                for k in range(each):
                    plan.put(length, bins, first, k * length)
                release(plan.capacity - each * length, first, bins)
                continue
            room = rooms[at]
            first, free = ranges[room].pop()
            if not ranges[room]:
                del ranges[room]
                rooms.pop(at)
            used = min(free, count)
            plan.put(length, used, first, plan.capacity - room)
            release(room, first + used, free - used)
            release(room - length, first, used)


def pack_lengths(counts: dict[int, int], capacity: int) -> Plan:
    """A plan for ``counts`` pieces of each length from 1 to ``capacity``."""
    plan = Plan(capacity, [counts.get(n, 0) for n in range(capacity + 1)])
    reduce_dominated(plan)
    best_fit(plan)
    return plan


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, keep_ids: bool = False) -> DataFrame:
    """Documents as pieces of at most ``capacity`` ids: doc_id, piece, start,
    length, ids_crc32, the ids themselves if asked for, and the piece's number
    ``nth`` (from 0) among those of its length that its ``task`` made.

    A document is its text's ids and then ``end_id``; a NULL text is empty.
    Longer ones are cut from the end, so only the first piece can be short.
    """
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def make():
        ids_of, end = encoder(spec.value).ids, np.array([end_id], "<u4")
        made = [0] * (capacity + 1)

        def pieces(text: str | None) -> list[dict]:
            ids = np.concatenate([ids_of(text), end])
            cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
            found = []
            for a, b in zip(cuts, cuts[1:]):
                found.append({"start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[a:b].tobytes()),
                              "ids": ids[a:b].view("<i4") if keep_ids else None, "nth": made[b - a]})
                made[b - a] += 1
            return found

        return lambda texts: [[pieces(text) for text in texts]]

    cut = map_texts(docs.select("doc_id", "text"), make,
                    "pieces array<struct<start:long,length:long,ids_crc32:long,ids:array<int>,nth:long>>")
    columns = ["doc_id", "piece", "p.start", "p.length", "p.ids_crc32", *["p.ids"] * keep_ids, "p.nth", "task"]
    return cut.select("doc_id", F.spark_partition_id().alias("task"), F.posexplode("pieces").alias("piece", "p")).select(*columns)


def pack(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2, keep_ids: bool = False) -> DataFrame:
    """The pieces of ``docs`` with sequence_id and offset, each sequence filled
    without gaps from 0. Repeated rows and NULL ids are packed like any other;
    an empty table gives an empty result."""
    spark = docs.sparkSession
    cut = saved(token_pieces(docs, tokenizer, capacity, end_id, keep_ids), "token-pieces")
    # Pieces of one length are ranked by task, then by their number within it,
    # so only the counts are shuffled and not the ids.
    made = saved(cut.groupBy("length", "task").count(), "piece-counts")
    counts = {row["length"]: row["count"] for row in made.groupBy("length").agg(F.sum("count").alias("count")).collect()}  # capacity rows at most
    plan = pack_lengths(counts, capacity)
    earlier = F.sum("count").over(Window.partitionBy("length").orderBy("task")) - F.col("count")
    starts = made.select("length", "task", earlier.alias("before"))
    ranked = cut.join(F.broadcast(starts) if fits_broadcast(starts) else starts, ["length", "task"])

    runs = np.array(sorted(plan.runs) or [(0, 0, 0, 0)], np.int64)
    places = spark.sparkContext.broadcast((runs[:, 0] << 40 | runs[:, 1], runs[:, 1], runs[:, 2], runs[:, 3]))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        keys, ranks, sequences, offsets = places.value
        run = np.searchsorted(keys, length.to_numpy() << 40 | rank.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": sequences[run] + rank.to_numpy() - ranks[run], "offset": offsets[run]})

    placed = ranked.withColumn("at", place("length", F.col("before") + F.col("nth")))
    return placed.select(*[c for c in cut.columns if c not in ("nth", "task")], "at.sequence_id", "at.offset")

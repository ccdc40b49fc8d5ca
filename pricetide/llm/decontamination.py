"""Benchmark passages in a corpus, found even where words were substituted.

Seeds are spaced: each mask names the words of a window that count, and the
others may differ. Benchmark windows are hashed under every mask and document
windows are joined to them by hash. Around each hit the benchmark item is laid
over the document and compared word by word; a leak is a stretch of the
overlap with enough equal words. Items of a few words have masks of their own,
so that no substitution that may differ hides all seeds, and the shortest ones
must make up a whole line.

The benchmark is taken in slices of bounded size, each sent to all tasks, so
documents are never shuffled and a larger benchmark only means more passes.
"""

from __future__ import annotations

import itertools
import math
import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.llm.shingles import windows, word_hashes
from pricetide.llm.texts import map_texts, saved

# Word positions that count; the gaps between them may hold any word. Wherever
# two of 13 words are substituted, one of these masks misses both somewhere.
MASKS = ((0, 1, 2, 4, 6, 7), (0, 1, 3, 6, 7, 8))
LEAKS = "array<struct<item_id:long,first_word:long,end_word:long,matched:long>>"
_MARKS = re.compile(r"[^\w\s]+")


def passage_words(text: str | None) -> np.ndarray:
    """Word hashes, upper case and punctuation aside."""
    return word_hashes(_MARKS.sub("", text)) if text else word_hashes(text)


def short_masks(words: int, share: float) -> list[tuple[int, ...]]:
    """Masks for whole items of ``words`` words, at least one of which misses
    the substituted words wherever they are, if at least ``share`` are equal.
    Each leaves out as many of some classes of positions as words may differ."""
    wrong = words - math.ceil(share * words)
    classes = min(words, wrong + 3)
    return [tuple(i for i in range(words) if i % classes not in left_out) for left_out in itertools.combinations(range(classes), wrong)]


@dataclass
class SeedIndex:
    """Benchmark items and their seeds, sorted by hash for each mask. Items
    below ``least`` words are looked up as whole lines."""

    items: list[tuple[int, np.ndarray]]
    stretch: int
    share: float
    least: int

    def __post_init__(self):
        self.lines: dict[bytes, list[int]] = {}
        for item_id, words in self.items:
            if 0 < len(words) < self.least:
                self.lines.setdefault(words.tobytes(), []).append(item_id)
        lengths = {len(w) for _, w in self.items if len(w) >= self.least}
        self.masks = []
        short = [(n, mask) for n in sorted(lengths) if n < 13 for mask in short_masks(n, self.share)]
        for size, mask in [*((None, mask) for mask in MASKS), *short]:
            seeds = [(i, windows(w, mask)) for i, (_, w) in enumerate(self.items)
                     if (len(w) >= 13 if size is None else len(w) == size)]
            seeds = [(i, h if size is None else h[:1]) for i, h in seeds]
            hashes = np.concatenate([h for _, h in seeds] or [np.empty(0, np.uint64)])
            item = np.concatenate([np.full(len(h), i) for i, h in seeds] or [np.empty(0, np.int64)])
            start = np.concatenate([np.arange(len(h)) for _, h in seeds] or [np.empty(0, np.int64)])
            order = np.argsort(hashes, kind="stable")
            if not len(hashes):
                continue
            bits = min(24, 8 + len(hashes).bit_length())  # a filter with one place in a hundred taken
            present = np.zeros(1 << bits, bool)
            present[hashes >> np.uint64(64 - bits)] = True
            self.masks.append((mask, hashes[order], item[order], start[order], present, np.uint64(64 - bits)))

    def leaks(self, text: str | None) -> list[dict]:
        """The best overlap with each item that leaks into ``text``."""
        words = passage_words(text)
        placed = set()
        for mask, hashes, item, start, present, shift in self.masks:
            seeds = windows(words, mask)
            at = np.flatnonzero(present[seeds >> shift])
            first, last = (np.searchsorted(hashes, seeds[at], side) for side in ("left", "right"))
            for position, a, b in zip(at[last > first], first[last > first], last[last > first]):
                placed.update(zip(item[a:b].tolist(), (position - start[a:b]).tolist()))
        best = self._whole_lines(text) if self.lines and text else {}
        for i, shift in sorted(placed):
            found = self._overlap(words, i, shift)
            if found and found["matched"] > best.get(i, {"matched": 0})["matched"]:
                best[i] = found
        return list(best.values())

    def _whole_lines(self, text: str) -> dict[int, dict]:
        """Items that are all the words of a line, at their first place."""
        found, at = {}, 0
        for line in text.split("\n"):
            words = passage_words(line)
            for item_id in self.lines.get(words.tobytes(), []) if len(words) < self.least else []:
                found.setdefault(item_id, {"item_id": item_id, "first_word": at, "end_word": at + len(words), "matched": len(words)})
            at += len(words)
        return found

    def _overlap(self, words: np.ndarray, i: int, shift: int) -> dict | None:
        item_id, item = self.items[i]
        begin, end = max(0, shift), min(len(words), shift + len(item))
        equal = words[begin:end] == item[begin - shift:end - shift]
        length = min(self.stretch, len(item))
        if len(equal) < length:
            return None
        total = np.concatenate([[0], np.cumsum(equal)])
        enough = np.flatnonzero(total[length:] - total[:-length] >= self.share * length)
        if not len(enough):
            return None
        a, b = int(enough[0]), int(enough[-1]) + length
        return {"item_id": item_id, "first_word": begin + a, "end_word": begin + b, "matched": int(total[b] - total[a])}


def with_leaks(docs: DataFrame, benchmark: DataFrame, stretch: int = 13, share: float = 0.8,
               least_words: int = 5, slice_bytes: int = 32 << 20, column: str = "leaks") -> DataFrame:
    """``docs`` with ``column`` added or replaced: for each benchmark item that
    leaks into the row's text its item_id, the leaking words' range
    [first_word, end_word) in the text and how many of them are equal.

    A leak is ``stretch`` words in a row (the whole item, if shorter) of which
    at least ``share`` equal the item's. Items of fewer than ``least_words``
    words occur by chance within sentences, so they leak only as a whole line.
    Nothing leaks into NULL and empty texts.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null and item_id is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = 1 + size // slice_bytes
    found = docs.withColumn(column, F.array().cast(LEAKS))
    for part in range(slices):
        mine = items.where(F.pmod(F.xxhash64("text"), F.lit(slices)) == part)
        taken = [(row["item_id"], passage_words(row["text"])) for row in mine.collect()]  # about slice_bytes
        index = spark.sparkContext.broadcast(
            SeedIndex(sorted(taken, key=lambda x: x[0]), stretch, share, least_words))

        def make(index=index):
            return lambda texts: [[index.value.leaks(text) for text in texts]]

        found = map_texts(found, make, f"__more {LEAKS}", keep=True)
        found = found.withColumn(column, F.concat(column, "__more")).drop("__more")
        if slices > 1:  # so that tasks hold one slice at a time
            found = saved(found, "benchmark-slice")
    return found


def find_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """One row per document row and benchmark item that leaks into it: doc_id
    and the fields of ``with_leaks``. Repeated rows are each reported."""
    return with_leaks(docs.select("doc_id", "text"), benchmark, **options).select("doc_id", F.inline("leaks"))


def remove_leaking(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without the rows into which a benchmark item leaks."""
    return with_leaks(docs, benchmark, column="__leaks", **options).where(F.size("__leaks") == 0).select(docs.columns)

"""Near-duplicate documents by circulant MinHash and exact Jaccard similarity.

A document is the set of its distinct five-word shingles. Two fixed
permutations give its whole signature: the first scatters the shingles, the
second, shifted by one place per coordinate, ranks them. Documents whose
signatures agree in one band are candidates, linked to the smallest document
of that band, so a band with many members gives as many rows, not all pairs.

Groups of candidates are then compared on their full sets, in blocks of
bounded size, so that large groups spread over tasks. Within a block and
between blocks, a document is compared with all others unless it already
belongs to the largest cluster: every link between clusters has an end outside
it, so no link that joins two clusters is missed, while near copies of one text
cost a few comparisons each.

Documents with equal sets are one node throughout.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.llm.shingles import mix, shingle_set
from pricetide.llm.texts import map_texts, saved
from pricetide.operators.clusters import connected_components

# 42 bands of 6 coordinates: a pair at similarity 0.75 shares a band with
# probability 0.9997, one at 0.3 with 0.03.
BANDS, ROWS = 42, 6
_PLACES = 1 << 22
BLOCK = 128


@functools.cache
def _permutations() -> tuple[np.ndarray, np.ndarray]:
    """The scattering permutation, and for each place the ranks that the
    shifted ones give it."""
    random = np.random.default_rng(11)
    scatter, rank = (random.permutation(_PLACES).astype(np.int32) for _ in range(2))
    around = np.concatenate([rank, rank[:BANDS * ROWS - 1]])
    return scatter, np.lib.stride_tricks.sliding_window_view(around, BANDS * ROWS)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest rank of any shingle under each shift."""
    scatter, ranks = _permutations()
    places = scatter[(shingles & np.uint64(_PLACES - 1)).astype(np.int64)]
    least = np.full(BANDS * ROWS, _PLACES, np.int32)
    for start in range(0, len(places), 1024):
        np.minimum(least, ranks[places[start:start + 1024]].min(axis=0), out=least)
    return least


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One hash per band of the signature."""
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in signature(shingles).reshape(BANDS, ROWS).T.astype(np.uint64):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """Per row: doc_id, n_shingles, digest of the shingle set (NULL if empty)
    and band keys."""

    def make():
        def compute(texts):
            sets = [shingle_set(text, width) for text in texts]
            digests = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
            return [len(s) for s in sets], digests, [band_keys(s) if len(s) else None for s in sets]

        return compute

    return map_texts(docs.select("doc_id", "text"), make, "n_shingles long, digest binary, bands array<long>")


def linked_within(ids: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """A spanning set of the links among ``sets``: pairs of ids that connect
    exactly what all links at ``percent`` similarity or more connect. It is the
    same for every order of the input, so a task that runs again agrees."""
    order = sorted(range(len(ids)), key=lambda i: (ids[i], xxhash.xxh3_64_intdigest(sets[i])))
    ids, sets = [ids[i] for i in order], [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    ends = np.cumsum(sizes)
    cluster = np.arange(len(sets))
    waiting = np.ones(len(sets), bool)
    marked = np.zeros(codes.max() + 1, bool)
    links = []
    while True:
        outside = waiting & (cluster != np.bincount(cluster).argmax())
        if not outside.any():
            return links
        one = int(outside.argmax())
        waiting[one] = False
        mine = codes[ends[one] - sizes[one]:ends[one]]
        marked[mine] = True
        shared = np.bincount(owner[marked[codes]], minlength=len(sets))
        marked[mine] = False
        similar = 100 * shared >= percent * (sizes + sizes[one] - shared)
        for other in np.unique(cluster[similar]):
            if other != cluster[one]:
                links.append((ids[one], ids[int((similar & (cluster == other)).argmax())]))
                cluster[cluster == other] = cluster[one]


def stars(links: list[tuple[int, int]], preferred: set[int]) -> list[tuple[int, int]]:
    """The clusters that ``links`` make, each as pairs of its center and one
    other member. The center is the smallest of its ``preferred`` members, or
    of all if it has none."""
    cluster = {}
    for a, b in links:
        one, other = cluster.setdefault(a, [a]), cluster.setdefault(b, [b])
        if one is not other:
            one += other
            cluster |= dict.fromkeys(other, one)
    centers = {id(c): min(c, key=lambda node: (node not in preferred, node)) for c in cluster.values()}
    return [(centers[id(c)], node) for node, c in cluster.items() if node != centers[id(c)]]


def compared(docs: DataFrame, members: DataFrame, meetings: Column, width: int, percent: int) -> DataFrame:
    """Clusters of members that meet, from links confirmed on their full sets,
    as pairs of center a and member b. Members of block 0 are centers where
    possible. ``meetings`` gives every member the (left, right) numbers of the
    meetings of its component that it takes part in."""

    def make():
        return lambda texts: [[shingle_set(text, width).tobytes() for text in texts]]

    def link(table: pa.Table) -> pa.Table:
        ids = table.column("node").to_pylist()
        links = linked_within(ids, [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()], percent)
        found = stars(links, {node for node, block in zip(ids, table.column("block").to_pylist()) if block == 0})
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    texts = docs.select(F.col("doc_id").alias("node"), "text").join(members, "node")
    met = map_texts(texts, make, "shingles binary").select("component", "node", "block", "shingles", F.explode(meetings).alias("at"))
    return met.select("component", "at.left", "at.right", "node", "block", "shingles").groupBy(
        "component", "left", "right").applyInArrow(link, "a long, b long")


def meeting(left, right) -> Column:
    return F.struct(left.alias("left"), right.alias("right"))


def verified_links(docs: DataFrame, candidates: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs (a, b) that connect what all links within the candidate groups
    connect. ``candidates`` has the columns node and component.

    First every block of a group is compared with itself and with block 0, so
    near copies of one text come together, around one member of block 0, in
    work that grows with their number. Then only documents outside the group's
    largest cluster meet all others: a link that is still missing has an end
    among them.
    """
    zero, one, last = F.lit(0), F.lit(1), F.col("blocks") - 1
    sizes = candidates.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = candidates.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    with_first = F.when((F.col("block") == 0) & (last > 0), F.transform(F.sequence(one, F.greatest(last, one)), lambda b: meeting(zero, b)))
    near = saved(compared(docs, members, with_first.otherwise(F.array(meeting(zero, F.col("block")))), width, percent), "near-links")

    large = members.where("blocks > 1")
    clusters = near.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("cluster"))
    placed = large.join(clusters, "node", "left").withColumn("cluster", F.coalesce("cluster", "node"))
    counts = placed.groupBy("component", "cluster").agg(F.count("*").alias("n"))
    rest = counts.groupBy("component").agg(
        F.max(F.struct("n", "cluster")).alias("largest"),
        F.ceil((F.sum("n") - F.max("n")) / BLOCK).cast("int").alias("rest_blocks")).where("rest_blocks > 0")
    apart = placed.join(rest, "component").select(
        "node", "component", "blocks", "block", "rest_blocks",
        F.when(F.col("cluster") != F.col("largest.cluster"), F.pmod(F.xxhash64("node"), F.col("rest_blocks")).cast("int")).alias("rest_block"))
    as_other = F.transform(F.sequence(zero, F.col("rest_blocks") - 1), lambda r: meeting(r, F.col("block")))
    as_rest = F.transform(F.sequence(zero, last), lambda b: meeting(F.col("rest_block"), b))
    meetings = F.when(F.col("rest_block").isNull(), as_other).otherwise(F.array_union(as_other, as_rest))
    return near.unionByName(saved(compared(docs, apart, meetings, width, percent), "far-links"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles, component_id and kept.

    Documents are linked where their intersection is at least ``percent``
    hundredths of their union; a component is named by its smallest doc_id,
    and that document is kept. A text without words has no shingles and is
    linked with nothing. Rows that repeat a doc_id are one document. A row
    with a NULL doc_id takes the component of its text, if others have it, and
    is kept otherwise.
    """
    rows = saved(sketches(docs.select(F.col("doc_id").cast("long"), "text"), width), "sketches")
    unique = rows.where("digest is not null and doc_id is not null").groupBy("digest").agg(
        F.min(F.struct("doc_id", "bands")).alias("first"))
    unique = saved(unique.select("digest", "first.doc_id", "first.bands"), "distinct-sketches")
    keys = unique.select(F.col("doc_id").alias("node"), F.explode("bands").alias("key"))
    hubs = keys.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last").drop("last")
    candidates = connected_components(keys.join(hubs, "key").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct())
    linked = connected_components(verified_links(docs, candidates, width, percent))
    named = unique.select("digest", F.col("doc_id").alias("node")).join(linked, "node", "left").select(
        "digest", F.coalesce("component", "node").alias("found"))
    return rows.select("doc_id", "n_shingles", "digest").join(named, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("found", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def keep_one(docs: DataFrame, **options) -> DataFrame:
    """One document of each group of near duplicates, its row unchanged. Rows
    that repeat a kept row exactly are dropped; rows with a NULL doc_id stay."""
    kept = near_duplicates(docs, **options).where("kept and doc_id is not null").select("doc_id").distinct()
    named = docs.where("doc_id is not null").join(kept, "doc_id", "left_semi").select(docs.columns).dropDuplicates()
    return named.unionByName(docs.where("doc_id is null"))

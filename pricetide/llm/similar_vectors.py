"""Near-duplicate embeddings through an inverted multi-index.

Vectors are scaled to length one and cut in half; each half has its own small
codebook, and every pair of codewords is a cell of the index. A search visits
cells in the order of their distance, by merging the two sorted lists of half
distances, and stops where the target recall is reached: the codebooks come
with the extra distance up to which that share of vectors just at the wanted
cosine lies. A pair is met if either vector visits the other's cell, counted
once for both, and verified in double precision.

Equal vectors are one entry with a weight. Cells with many vectors are searched
in blocks of bounded size, and a block reports how many links each vector has
and a spanning set of them, never all pairs.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.llm.texts import map_texts, saved
from pricetide.operators.clusters import connected_components

BLOCK = 256


def unit(values: list | None) -> np.ndarray | None:
    """The vector at length one, in double precision; None if it has no
    direction or a component that isn't a finite number."""
    if not values or None in values:
        return None
    vector = np.array(values, np.float64)
    if not np.isfinite(vector).all() or not vector.any():
        return None
    vector = vector / np.abs(vector).max()
    return vector / np.sqrt(vector @ vector)


def codebook(points: np.ndarray, words: int, rounds: int = 12) -> np.ndarray:
    """Codewords by k-means."""
    points = np.unique(points, axis=0)
    chosen = points[np.random.default_rng(2).permutation(len(points))[:words]]
    for _ in range(rounds):
        nearest = squared_distances(points, chosen).argmin(axis=1)
        chosen = np.array([points[nearest == i].mean(axis=0) if (nearest == i).any() else c for i, c in enumerate(chosen)])
    return np.unique(chosen, axis=0)


def squared_distances(points: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.maximum((points**2).sum(1)[:, None] - 2 * points @ words.T + (words**2).sum(1), 0)


def nearest_cells(first: np.ndarray, second: np.ndarray, extra: float):
    """Cells, as i * len(second) + j, by rising first[i] + second[j], until
    that exceeds the nearest cell's by more than ``extra``."""
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    ahead = [(first[a[0]] + second[b[0]], 0, 0)]
    bound = ahead[0][0] + extra
    while ahead and ahead[0][0] <= bound:
        _, i, j = heapq.heappop(ahead)
        yield int(a[i]) * len(b) + int(b[j])
        if j + 1 < len(b):
            heapq.heappush(ahead, (first[a[i]] + second[b[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(ahead, (first[a[i + 1]] + second[b[0]], i + 1, 0))


class MultiIndex:
    """Codebooks for the halves of vectors of each length, and how much
    farther than the nearest cell a search must look."""

    def __init__(self, sample: list[np.ndarray], words: int, cosine: float, recall: float):
        self.lengths = {}
        for length in {len(v) for v in sample}:
            points = np.stack([v for v in sample if len(v) == length])
            halves = [codebook(h, words) for h in (points[:, :length // 2], points[:, length // 2:])]
            # Turn each sampled vector by the widest angle that still matches.
            aside = np.random.default_rng(4).normal(size=points.shape)
            aside -= (aside * points).sum(1)[:, None] * points
            aside /= np.maximum(np.sqrt((aside**2).sum(1)), 1e-12)[:, None]
            turned = cosine * points + (1 - cosine**2) ** 0.5 * aside
            extra = np.zeros(len(points))
            for words_of, part in zip(halves, (slice(None, length // 2), slice(length // 2, None))):
                to = squared_distances(points[:, part], words_of)
                home = squared_distances(turned[:, part], words_of).argmin(axis=1)
                extra += to[np.arange(len(to)), home] - to.min(axis=1)
            self.lengths[length] = (halves, float(np.quantile(extra, recall)) + 1e-9)

    def cells(self, vector: np.ndarray) -> list[int]:
        """The cells to visit; the first is the vector's own."""
        length = len(vector)
        if length not in self.lengths:  # a length that the sample lacks is one cell
            return [0]
        halves, extra = self.lengths[length]
        parts = (vector[None, :length // 2], vector[None, length // 2:])
        return list(nearest_cells(*(squared_distances(p, w)[0] for p, w in zip(parts, halves)), extra))


def block_links(table: pa.Table, cosine: float) -> pa.Table:
    """Within one block: for every matched vector the weight of the matches
    counted here and the smallest id that it is connected to."""
    nodes, weights = table.column("node").to_numpy(), table.column("weight").to_numpy()
    search = table.column("searching").to_numpy(zero_copy_only=False)
    vectors = np.stack([np.frombuffer(v) for v in table.column("vector").to_pylist()])
    visited = table.column("visited").to_pylist()
    searching, stored = np.flatnonzero(search), np.flatnonzero(~search)
    i, j = np.nonzero(vectors[searching] @ vectors[stored].T >= cosine)
    i, j = searching[i], stored[j]
    # Where both vectors visit each other's cell, the smaller one's search counts.
    once = [nodes[a] < nodes[b] or (nodes[a] > nodes[b] and visited[a][0] not in visited[b]) for a, b in zip(i, j)]
    i, j = i[once], j[once]
    links = np.bincount(i, weights[j], len(nodes)) + np.bincount(j, weights[i], len(nodes))
    root = nodes.copy()
    while True:
        before = root.copy()
        np.minimum.at(root, i, root[j])
        np.minimum.at(root, j, root[i])
        if (root == before).all():
            break
    met = links > 0
    return pa.table({"node": nodes[met], "links": links[met].astype(np.int64), "root": root[met]})


def similar_vectors(vectors: DataFrame, cosine: float = 0.95, recall: float = 0.999, words: int = 24,
                    sample_rows: int = 20000) -> DataFrame:
    """Per row of ``vectors`` (vec_id, embedding): vec_id, n_links,
    component_id and kept.

    n_links counts the other vectors at ``cosine`` or more; a component is
    named by the smallest vec_id reachable through links, and that vector is
    kept. Vectors that are NULL, zero or hold a NULL or non-finite component
    link with nothing, nor do vectors of different length with each other.
    Rows that repeat both id and vector are one vector; rows with a NULL id
    are counted by none. The codebooks are fitted on about ``sample_rows``
    vectors at most; all vectors are indexed.
    """
    spark = vectors.sparkSession

    def scale():
        def compute(rows):
            units = [unit(row) for row in rows]
            digests = [None if u is None else xxhash.xxh3_128_digest(u.tobytes()) for u in units]
            return [None if u is None else u.tobytes() for u in units], digests

        return compute

    rows = vectors.select(F.col("vec_id").cast("long"), "embedding")
    rows = saved(map_texts(rows, scale, "vector binary, digest binary", text="embedding"), "unit-vectors")
    known = rows.where("digest is not null and vec_id is not null").dropDuplicates(["vec_id", "digest"])
    nodes = saved(known.groupBy("digest", "vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("weight")), "distinct-vectors")

    share = min(1.0, sample_rows / max(1, nodes.count()))
    drawn = nodes.where(F.pmod(F.xxhash64("digest"), F.lit(1 << 30)) < int(share * (1 << 30))).select("digest", "vector")
    sample = [np.frombuffer(r["vector"]) for r in sorted(drawn.collect(), key=lambda r: bytes(r["digest"]))]
    index = spark.sparkContext.broadcast(MultiIndex(sample, words, cosine, recall))

    def assign():
        def compute(found):
            units = [np.frombuffer(v) for v in found]
            return [len(u) for u in units], [index.value.cells(u) for u in units]

        return compute

    placed = saved(map_texts(nodes.drop("digest"), assign, "length int, visited array<int>", text="vector", keep=True), "vector-cells")
    stored = placed.withColumn("cell", F.get("visited", F.lit(0))).withColumn("searching", F.lit(False))
    search = placed.withColumn("cell", F.explode("visited")).withColumn("searching", F.lit(True))

    # Each block of a cell's vectors meets each block of those that visit it.
    def blocks(frame, name):
        return frame.groupBy("length", "cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))

    sizes = blocks(stored, "stored_blocks").join(blocks(search, "search_blocks"), ["length", "cell"])
    mine = F.when(F.col("searching"), F.col("search_blocks")).otherwise(F.col("stored_blocks"))
    theirs = F.when(F.col("searching"), F.col("stored_blocks")).otherwise(F.col("search_blocks"))
    met = stored.unionByName(search).join(sizes, ["length", "cell"]).withColumn("own", F.pmod(F.xxhash64("node"), mine)).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), theirs.cast("long") - 1)))
    pairs = met.select(
        "length", "cell", F.when(F.col("searching"), F.col("own")).otherwise(F.col("other")).alias("search_block"),
        F.when(F.col("searching"), F.col("other")).otherwise(F.col("own")).alias("stored_block"), "node", "weight", "vector", "visited", "searching")
    found = saved(pairs.groupBy("length", "cell", "search_block", "stored_block").applyInArrow(
        lambda table: block_links(table, cosine), "node long, links long, root long"), "vector-links")

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")).distinct())
    named = nodes.select("digest", "node", "weight").join(links, "node", "left").join(components, "node", "left").select(
        "digest", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("links"), F.coalesce("component", "node").alias("found"))
    return rows.select("vec_id", "digest").join(named, "digest", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("found", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))

"""Nearest neighbours by graph against comparing all vectors."""

import numpy as np
import pytest

from pricetide.llm import neighbour_graph, queries

SCHEMA = "vec_id long, embedding array<double>"


def all_pairs(rows, asked, count):
    known = {(i, tuple(v)) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    best = {}
    for query, wanted in known:
        if query in asked:
            scored = sorted((-float(np.dot(v, wanted)), i) for i, v in known if i != query and len(v) == len(wanted))
            best[query] = scored[:count]
    return best


def found_by(frame):
    got = {}
    for r in sorted(frame.collect(), key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append((-r.score, r.vec_id))
        assert r.rank == len(got[r.query_id])
    return got


def test_few_vectors_are_all_found(spark):
    """Made-up vectors: copies, unusable ones, another length, a missing id."""
    draw = np.random.default_rng(1)
    rows = [(i, draw.integers(-3, 4, 6).astype(float).tolist()) for i in range(30)]
    rows += [(i, [1.0, 2.0, 0.0, 0.0, 0.0, 1.0]) for i in range(30, 75)] + [(80, [1.0, 2.0]), (81, [3.0, 1.0])]
    rows += [(90, None), (91, []), (92, [0.0] * 6), (93, [float("nan")] * 6), (94, [None, *[1.0] * 5]), (None, [1.0] * 6), rows[3]]
    vectors = spark.createDataFrame(rows, SCHEMA)
    asked = {0, 1, 31, 74, 80, 90, 92}
    found = found_by(neighbour_graph.nearest_neighbours(vectors, vectors.where(f"vec_id in ({','.join(map(str, asked))})"), 20))
    assert found == all_pairs(rows, asked, 20)
    assert neighbour_graph.nearest_neighbours(vectors.limit(0), vectors).count() == 0


@pytest.mark.parametrize("longest", [1.0, 4.0])
def test_recall_over_many_shards(spark, monkeypatch, longest):
    """Made-up clusters of vectors, of one length and of different ones."""
    monkeypatch.setattr(neighbour_graph, "SHARD_ROWS", 700)
    monkeypatch.setattr(neighbour_graph, "QUERY_ROWS", 50)
    draw = np.random.default_rng(3)
    points = draw.normal(size=(20, 24))[draw.integers(0, 20, 2500)] + 0.7 * draw.normal(size=(2500, 24))
    points *= (draw.uniform(1, longest, 2500) / np.linalg.norm(points, axis=1))[:, None]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = found_by(neighbour_graph.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), 10))
    assert set(found) == set(range(0, 2500, 20))
    scores = points @ points.T
    np.fill_diagonal(scores, -np.inf)
    right = sum(len({i for _, i in own} & set(np.argsort(-scores[query])[:10].tolist())) for query, own in found.items())
    assert right >= 0.97 * 10 * len(found)


def test_nearest_of_a_whole_table(spark, corpus_dir):
    found = queries.nearest_vectors(spark, corpus_dir)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    rows = [(r.vec_id, r.embedding) for r in queries.table(spark, corpus_dir, "embeddings").collect()]
    expected = all_pairs(rows, {i for i, _ in rows if i % 20 == 0}, 20)
    got = found_by(found)
    assert {q: [i for _, i in own] for q, own in got.items()} == {q: [i for _, i in own] for q, own in expected.items()}
    assert all(np.allclose([s for s, _ in got[q]], [s for s, _ in expected[q]], rtol=1e-12) for q in got)

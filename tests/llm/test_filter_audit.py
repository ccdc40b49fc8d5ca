"""Filter interactions against removing documents one filter at a time."""

import itertools
import random

from pricetide.llm import queries
from pricetide.llm.filter_audit import filter_interactions, merged_counts, text_failures


def test_merge_counts_every_combination():
    draw = random.Random(1)
    for _ in range(200):
        lists = [sorted(draw.sample(range(60), draw.randint(0, 40))) for _ in range(draw.randint(1, 5))]
        lists.append(list(range(100, 100 + draw.randint(0, 50))))  # a long run of its own
        expected = {}
        for i in {i for ids in lists for i in ids}:
            held = sum(1 << k for k, ids in enumerate(lists) if i in ids)
            expected[held] = expected.get(held, 0) + 1
        assert dict(merged_counts(lists)) == expected


def one_by_one(rows, filters, losses):
    """rows: dicts with part and a boolean per column."""
    expected = {}
    for part in {r["part"] for r in rows}:
        own = [r for r in rows if r["part"] == part]
        removed_by = dict.fromkeys(filters, 0)
        for order in itertools.permutations(filters):
            left = own
            for step, name in enumerate(order):
                gone = [r for r in left if r[name]]
                before, left = left, [r for r in left if not r[name]]
                removed_by[name] += len(gone)
                expected[part, order, step + 1] = [
                    len(left), len(gone), sum(r[name] for r in own) - sum(r[name] for r in before),
                    sum(r[name] and sum(r[f] for f in filters) == 1 for r in own), *(sum(r[loss] for r in gone) for loss in losses)]
        for (p, order, step), values in expected.items():
            if p == part:
                values.append(removed_by[order[step - 1]])
    return expected


def test_every_order_equals_removing_one_by_one(spark):
    draw = random.Random(2)
    names = ["a", "b", "c", "good"]
    rows = [{"doc_id": i * i, "part": draw.choice(["big", "big", "big", "small", ""]), **{n: draw.random() < 0.4 for n in names}} for i in range(400)]
    judged = spark.createDataFrame(rows, "doc_id long, part string, a boolean, b boolean, c boolean, good boolean")
    found = filter_interactions(judged.repartition(7).unionByName(judged.limit(20)), names[:3], ["good"]).collect()
    got = {(r.part, tuple(r.filter_order), r.step): [r.kept, r.removed, r.redundant, r.unique_fails, r.removed_good, r.shapley] for r in found}
    assert got == one_by_one(rows, names[:3], ["good"])
    assert all(r.filter == r.filter_order[r.step - 1] for r in found)
    assert filter_interactions(judged.limit(0), names[:3], ["good"]).count() == 0


def test_failures_of_texts(spark, documents):
    """Made-up texts, one for each limit of each filter."""
    words = " ".join(f"w{i}" for i in range(200))
    texts = [words, words[:-5], None, "", "a " * 200 + "b", "x y " * 100 + words, "AB" + "c" * 98, "AB" + "c" * 97, words, "a & b", "É" * 9]
    rows = documents([*enumerate(texts), (None, words), (None, "only here")])
    found = text_failures(rows).collect()
    failed = {r.doc_id: "".join(k for k, v in zip("ABCDE", r[2:]) if v) for r in found}
    assert len(found) == len(texts) + 2 and {r.part for r in found} == {"made up"}
    assert [failed[i] for i in range(len(texts))] == ["", "A", "A", "AE", "B", "", "A", "AC", "E", "AD", "A"]


def test_audit_of_whole_tables(spark, corpus_dir):
    found = queries.filter_audit_by_source(spark, corpus_dir)
    assert found.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    rows = found.collect()
    documents = queries.table(spark, corpus_dir, "documents")
    assert len(rows) == 600 * documents.select("source").distinct().count()
    whole = [r for r in rows if r.filter_order == "DECAB"]
    assert sum(r.removed for r in whole) + sum(r.kept for r in whole if r.step == 5) == documents.count()

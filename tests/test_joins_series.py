"""Hot-key joins and time-ordered operators against brute force, on small
made-up rows that cross day boundaries and repeat keys."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from pricetide.operators.joins import hot_keys, lookup_join, measured_bytes
from pricetide.operators.series import runs_of_true, with_previous_point


def test_hot_key_split_equals_plain_join(spark):
    big = spark.createDataFrame([("7",)] * 50 + [("1",), ("2",), (None,), ("9",)] * 3, "k string")
    small = spark.createDataFrame([("7", "a"), ("1", "b"), ("2", "c"), ("2", "d")], "k string, v string")
    split = lookup_join(big, small, "k", "left", max_broadcast_bytes=150)
    plain = big.join(small, "k", "left")
    assert Counter(map(tuple, split.collect())) == Counter(map(tuple, plain.collect()))
    inner = lookup_join(big, small, "k", "inner", max_broadcast_bytes=150)
    assert Counter(map(tuple, inner.collect())) == Counter(map(tuple, big.join(small, "k").collect()))


def test_large_lookup_scans_the_big_side_once(spark):
    rows = [("7",)] * 60 + [(str(i),) for i in range(40)]
    small = spark.createDataFrame([(str(i), "text") for i in range(40)], "k string, v string")
    joined = lookup_join(spark.createDataFrame(rows, "k string"), small, "k", "left", max_broadcast_bytes=150)
    plan = joined._jdf.queryExecution().optimizedPlan().toString()
    assert "lookup-join" in joined.inputFiles()[0] and "Union" in plan
    assert joined.count() == 100 and hot_keys(spark.createDataFrame(rows, "k string"), "k", 4) == ["7"]


def test_measured_bytes_counts_strings(spark):
    df = spark.createDataFrame([("ab", 1), (None, 2)], "s string, n long")
    assert measured_bytes(df) == (2, (2 + 8 + 16) + (0 + 8 + 16))


def _points():
    t = dt.datetime
    return [
        ("a", t(2024, 2, 1, 23, 0), 5, True), ("a", t(2024, 2, 2, 1, 0), 5, True),
        ("a", t(2024, 2, 2, 2, 0), 6, False), ("a", t(2024, 2, 5, 9, 0), 4, True),
        ("a", t(2024, 2, 5, 10, 0), 4, True), ("a", t(2024, 2, 6, 0, 0), 3, True),
        ("b", t(2024, 2, 1, 0, 0), 1, False), ("b", t(2024, 3, 1, 0, 0), 2, True),
    ]


def test_previous_point_matches_brute_force(spark):
    rows = _points()
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, v int, f boolean").drop("f")
    got = {(r.k, r.ts): (r.prev_ts, r.prev_v) for r in with_previous_point(df, "k", "ts", ["v"]).collect()}
    expected = {}
    for k in {r[0] for r in rows}:
        pts = sorted((r[1], r[2]) for r in rows if r[0] == k)
        for i, (ts, _) in enumerate(pts):
            expected[(k, ts)] = pts[i - 1] if i else (None, None)
    assert got == expected


def test_previous_points_need_one_shuffle_and_no_join(spark):
    """Made-up points: the first of a month follows the last of an earlier one."""
    days = ["2024-01-05", "2024-01-20", "2024-04-02", "2024-04-03", "2024-05-01"]
    df = spark.createDataFrame([("a", d, i) for i, d in enumerate(days)] + [("b", "2024-04-01", 9)], "k string, ts string, v int")
    found = with_previous_point(df.withColumn("ts", F.col("ts").cast("timestamp_ntz")), "k", "ts", ["v"])
    assert sorted((r.k, r.v, r.prev_v) for r in found.collect()) == [("a", 0, None)] + [("a", i, i - 1) for i in range(1, 5)] + [("b", 9, None)]
    plan = found.select("*")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan


def test_runs_match_brute_force(spark):
    rows = _points()
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, v int, f boolean")
    got = sorted(tuple(r) for r in runs_of_true(df, "k", "ts", "f").select("k", "start_at", "end_at", "points").collect())
    expected = []
    for k in sorted({r[0] for r in rows}):
        run = []
        for _, ts, _, flag in sorted(r for r in rows if r[0] == k):
            if flag:
                run.append(ts)
            elif run:
                expected.append((k, run[0], run[-1], len(run)))
                run = []
        if run:
            expected.append((k, run[0], run[-1], len(run)))
    assert got == sorted(expected)

"""Scraping runs from a stream of price files, against sorting all rows. The
rows are made up for the tests."""

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F

from pricetide.functions import parse_scrape_time
from pricetide.plans import loads
from pricetide.plans.models import int_products
from pricetide.sources import storage
from pricetide.streaming.scrape_runs import follow_scrape_runs

SCHEMA = "delivered_on date, product_id string, nowtime string"


def sorted_runs(rows, vendors, minutes=60):
    times = defaultdict(list)
    for delivered, product, text in rows:
        at = dt.datetime.fromisoformat(text) if text and text[0] == "2" else None
        if at and 0 <= (delivered - at.date()).days <= 2:
            for vendor in vendors.get(product.strip(), ["unknown"]):
                times[vendor].append(at)
    runs = set()
    for vendor, own in times.items():
        run = []
        for at in [*sorted(own), None]:
            if run and (at is None or at - run[-1] >= dt.timedelta(minutes=minutes)):
                runs.add((vendor, run[0], run[-1], len(run)))
                run = []
            run.append(at)
    return runs


def test_runs_are_the_same_for_any_batches(spark, tmp_path):
    draw = random.Random(8)
    vendors = {"1": ["metro"], "2": ["metro", "voila"], "3": ["voila"]}
    products = spark.createDataFrame([(i, v) for i, own in vendors.items() for v in own * 2], "product_daily_id string, vendor string")
    rows = []
    for _ in range(600):
        at = dt.datetime(2026, 3, 1) + dt.timedelta(minutes=20 * draw.randrange(1500), seconds=draw.choice([0, 0, 1]))
        rows.append((at.date() + dt.timedelta(days=draw.choice([0, 0, 0, 1, 2, 3, -1])), draw.choice(["1", " 2", "3 ", "9"]), str(at)))
    rows += [(dt.date(2026, 3, 1), "1", "never"), (dt.date(2026, 3, 1), "1", None)] + rows[:5]
    # A run over midnight, and pauses of an hour exactly.
    rows += [(dt.date(2026, 5, 2), "1", t) for t in ("2026-05-01 23:30:00", "2026-05-02 00:29:59", "2026-05-02 01:29:59")]
    expected = sorted_runs(rows, vendors)
    for files in (1, 3):
        folder, state = f"{tmp_path}/files{files}", f"{tmp_path}/state{files}"
        half = len(rows) // 2
        for part, mode in ((rows[half:], "overwrite"), (rows[:half], "append")):  # a run of the job after each half
            spark.createDataFrame(part, SCHEMA).repartition(4).write.mode(mode).parquet(folder)
            found = follow_scrape_runs(spark, folder, products, state, files_per_batch=files)
        assert {tuple(r) for r in found.collect()} == expected and found.count() == len(expected)
        again = follow_scrape_runs(spark, folder, products, state)
        assert {tuple(r) for r in again.collect()} == expected
    late = [storage.committed_output(spark, f"{tmp_path}/state3/late/{b}", None) for b in storage.list_children(spark, f"{tmp_path}/state3/late")]
    on_time = sum(0 <= (d - dt.date.fromisoformat(t[:10])).days <= 2 for d, _, t in rows if t and t[0] == "2")
    assert spark.read.parquet(*late).count() == len(rows) - on_time


def test_whole_table(spark, sf0001):
    vendors = defaultdict(set)
    for r in int_products(spark, sf0001).collect():
        vendors[r.product_daily_id].add(r.vendor)
    found = loads.scrape_sessions(spark, sf0001)
    rows = [tuple(r) for r in spark.read.parquet(f"{sf0001}/price_deliveries.parquet").select("delivered_on", F.coalesce("product_id", F.lit("")), parse_scrape_time(F.col("nowtime")).cast("string")).collect()]
    assert {tuple(r) for r in found.collect()} == sorted_runs(rows, vendors)

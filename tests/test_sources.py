"""Round trips through delivered files and raw tables, each in a fresh
folder: CSV dialects, segmented tables, archives and loads."""

import io
import threading
import zipfile

import pytest

from pricetide.sources import  storage
from pricetide.sources.tables import raw_prices


def test_segments_replace_and_append(spark, tmp_path):
    root = str(tmp_path / "t")
    assert storage.read_table_segments(spark, root) is None
    storage.write_segment(spark.range(3), root, base=True)
    storage.write_segment(spark.range(10, 12), root, base=False)
    assert sorted(r.id for r in storage.read_table_segments(spark, root).collect()) == [0, 1, 2, 10, 11]
    storage.write_segment(spark.range(100, 101), root, base=True)
    assert [r.id for r in storage.read_table_segments(spark, root).collect()] == [100]
    (tmp_path / "t" / "seg=000009").mkdir()  # a stopped write: no commit marker
    assert [r.id for r in storage.read_table_segments(spark, root).collect()] == [100]

"""Incremental merges, publishing, the daily job and the price stream."""

import zipfile
from collections import Counter


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def _archive(path, products, prices):
    def text(rows, cols):
        lines = ["﻿" + ",".join(cols)]
        lines += [",".join("" if v is None else '"' + v + '"' for v in r) for r in rows]
        return "\n".join(lines) + "\n"
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("d-product.csv", text(products, ["id", "vendor", "product_name", "brand", "units", "sku", "upc",
                                                     "detail_url"]))
        zf.writestr("d-raw.csv", text(prices, ["product_id", "nowtime", "current_price", "old_price",
                                               "price_per_unit", "other"]))
    return str(path)


def _delivery(spark, tmp_path, entries):
    """A listing of made-up archives (name, stamp, day, prices); those without
    prices have no file."""
    import datetime as dt

    rows = []
    for name, stamp, day, prices in entries:
        path = str(tmp_path / name)
        if prices is not None:
            _archive(path, [("1", "Metro", "Milk", None, "1 L", "M1", None, None)], prices)
        rows.append((path, stamp, ["d-product.csv", "d-raw.csv"], dt.datetime(2026, 8, day)))
    return spark.createDataFrame(rows, "path string, stamp string, members array<string>, modified_at timestamp")


def test_long_chains_form_one_cluster(spark):
    from pricetide.operators.clusters import connected_components

    chain = [(f"{i:04d}", f"{i + 1:04d}") for i in range(600)]
    edges = spark.createDataFrame([*chain, ("x", "y"), ("z", "z")], "a string, b string")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {f"{i:04d}": "0000" for i in range(601)} | {"x": "x", "y": "x"}

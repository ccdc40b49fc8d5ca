"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter
from pathlib import Path

import duckdb

TABLES = [
    "product_listings", "product_refresh", "price_observations", "price_increment",
    "source_archives", "load_markers",
]


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(data_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("num", format(v.normalize(), "f") if v != 0 else "0")
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", f"{v:.9g}")
    if isinstance(v, int):
        return ("num", str(v))
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    return v


def _float_norm(v):
    """Numbers to 9 significant digits, so exact decimals and doubles compare."""
    if isinstance(v, tuple) and v and v[0] == "num":
        x = float(v[1])
        return ("num", f"{x:.9g}")
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_float_norm(_norm(v)) for v in r) for r in rows)


def diff(spark_df, sql: str, data_dir: str, ordered: bool = False) -> str:
    """Empty string when equal as multisets (or as lists when ``ordered``)."""
    cols, expected = duckdb_rows(sql, data_dir)
    got = [tuple(r) for r in spark_df.collect()]
    if list(spark_df.columns) != cols:
        return f"columns differ: {spark_df.columns} vs {cols}"
    if ordered:
        a = [tuple(_float_norm(_norm(v)) for v in r) for r in got]
        b = [tuple(_float_norm(_norm(v)) for v in r) for r in expected]
        return "" if a == b else f"order or values differ ({len(a)} vs {len(b)} rows)"
    a, b = normalise(got), normalise(expected)
    if a == b:
        return ""
    extra = list((a - b).elements())[:5]
    missing = list((b - a).elements())[:5]
    return f"{len(got)} vs {len(expected)} rows; spark-only {extra}; sql-only {missing}"

"""Raw tables and their required columns.

Raw tables hold the scraped files as landed: every column a nullable string.
Column names are matched ignoring case and surrounding spaces, extra columns
are ignored, and a missing required column stops the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns staging reads from the product file and the price file.
PRODUCT_COLUMNS = ["id", "vendor", "product_name", "brand", "units", "sku", "upc", "detail_url"]
PRICE_COLUMNS = ["product_id", "nowtime", "current_price", "old_price", "price_per_unit", "other"]

RAW_COLUMNS = {"PRODUCT": PRODUCT_COLUMNS, "PRICE": PRICE_COLUMNS}


class MissingColumnsError(ValueError):
    """A raw table lacks columns that staging reads."""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _canonical(name: str) -> str:
    return name.strip().lower()


def column_presence(df: DataFrame, required: list[str]) -> list[tuple[str, bool]]:
    """(required column, present) pairs, matching names ignoring case and
    surrounding spaces. Only the schema is inspected; no data is read."""
    have = {_canonical(c) for c in df.columns}
    return [(c, _canonical(c) in have) for c in required]


def require_columns(df: DataFrame, required: list[str], table: str = "raw table") -> DataFrame:
    """Select the required columns under their canonical lower-case names,
    ignoring extra columns; raise naming every missing one."""
    by_name = {}
    for c in df.columns:
        by_name.setdefault(_canonical(c), c)
    missing = [c for c in required if _canonical(c) not in by_name]
    if missing:
        raise MissingColumnsError(f"{table} is missing columns: {', '.join(c.upper() for c in missing)}")
    return df.select(*[F.col(f"`{by_name[_canonical(c)]}`").cast("string").alias(c) for c in required])


def raw_products(df: DataFrame) -> DataFrame:
    """The product file's required columns."""
    return require_columns(df, PRODUCT_COLUMNS, "PRODUCT")


def raw_prices(df: DataFrame) -> DataFrame:
    """The price file's required columns."""
    return require_columns(df, PRICE_COLUMNS, "PRICE")

"""The star-schema models built from one product file and one price file.

``StarModels`` builds each model lazily, once, from the raw tables under a
folder, so several jobs can share one plan. Every function below takes
``(spark, data_dir)`` and returns the model as a DataFrame.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pricetide.operators import calendar, facts, identity, marts, staging
from pricetide.operators.joins import DEFAULT_BROADCAST_BYTES
from pricetide.session import new_work_dir
from pricetide.sources import storage
from pricetide.sources.tables import read_table


class StarModels:
    """Lazily built models over raw product and price DataFrames."""

    def __init__(
        self,
        spark: SparkSession,
        raw_products: DataFrame,
        raw_prices: DataFrame,
        calendar_start: dt.date = calendar.DEFAULT_START,
        calendar_end: dt.date = calendar.DEFAULT_END,
        max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    ):
        self.spark = spark
        self.raw_products = raw_products
        self.raw_prices = raw_prices
        self.calendar_start = calendar_start
        self.calendar_end = calendar_end
        self.max_broadcast_bytes = max_broadcast_bytes

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str, products: str = "product_listings",
                    prices: str = "price_observations", **kwargs) -> "StarModels":
        return cls(spark, read_table(spark, data_dir, products), read_table(spark, data_dir, prices), **kwargs)

    def materialize(self, work_dir: str, names=("stg_prices", "int_products", "dim_products", "fct_prices")) -> "StarModels":
        """Write the named models once as Parquet below ``work_dir`` (a
        folder in the shared checkpoint location) and read them back, so
        several jobs over them reuse the result instead of recomputing the
        deduplication and the join, and lineage is cut."""
        run = uuid.uuid4().hex[:12]
        for name in names:
            path = f"{work_dir.rstrip('/')}/{name}-{run}"
            getattr(self, name).write.mode("errorifexists").parquet(path)
            self.__dict__[name] = self.spark.read.parquet(path)
        return self

    def publish_views(self, names=("stg_products", "stg_prices", "int_products")) -> list[str]:
        """Expose models as temporary views for SQL users; a view does no
        work until a query reads it."""
        for name in names:
            getattr(self, name).createOrReplaceTempView(name)
        return list(names)

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stg_products(self.raw_products)

    @cached_property
    def stg_prices(self) -> DataFrame:
        return staging.stg_prices(self.raw_prices)

    @cached_property
    def int_products(self) -> DataFrame:
        return identity.int_products(self.stg_products)

    @cached_property
    def dim_products(self) -> DataFrame:
        return identity.dim_products(self.int_products)

    @cached_property
    def dim_date(self) -> DataFrame:
        return calendar.dim_date(self.spark, self.calendar_start, self.calendar_end)

    @cached_property
    def fct_prices(self) -> DataFrame:
        return facts.fct_prices(self.stg_prices, self.int_products, self.max_broadcast_bytes)

    @cached_property
    def enriched_facts(self) -> DataFrame:
        """Fact rows with vendor and normalised barcode (see facts.enriched_facts)."""
        return facts.enriched_facts(self.stg_prices, self.int_products, self.max_broadcast_bytes)

    @cached_property
    def valid_facts(self) -> DataFrame:
        return facts.valid_facts(self.enriched_facts)

    @cached_property
    def trend_rows(self) -> DataFrame:
        return facts.trend_rows(self.enriched_facts)

    @cached_property
    def mart_price_trends(self) -> DataFrame:
        return marts.mart_price_trends(self.trend_rows)


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean product catalogue of the current delivery."""
    return StarModels.from_folder(spark, data_dir).stg_products


def stg_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, classified, deduplicated prices of the current delivery."""
    return StarModels.from_folder(spark, data_dir).stg_prices


def int_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily product ids resolved to stable product keys."""
    return StarModels.from_folder(spark, data_dir).int_products


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension with the unknown member."""
    return StarModels.from_folder(spark, data_dir).dim_products


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar dimension over the default bounds (the folder is not read)."""
    return calendar.dim_date(spark)


def replace_table(model: DataFrame, table_root: str | None, name: str) -> DataFrame:
    """Write ``model`` as the table at ``table_root``, replacing the previous
    one at once when the write is complete, and read it back. Without a
    folder, the table is made below the shared checkpoint folder."""
    root = table_root or new_work_dir(model.sparkSession, name)
    return model.sparkSession.read.parquet(storage.write_segment(model, root, base=True))


def fct_prices(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Price fact of the current delivery, written as a table."""
    return replace_table(StarModels.from_folder(spark, data_dir).fct_prices, table_root, "fct_prices")


def mart_price_trends(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Monthly price and sale trends per vendor, written as a table and
    returned by vendor and month."""
    trends = StarModels.from_folder(spark, data_dir).mart_price_trends
    return replace_table(trends, table_root, "mart_price_trends").orderBy("vendor", "price_month")


def daily_vendor_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily price statistics per vendor."""
    return marts.daily_vendor_prices(StarModels.from_folder(spark, data_dir).trend_rows)

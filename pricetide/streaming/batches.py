"""Results of a stream's batches, each written at most once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pricetide.sources import storage


def process_new_files(spark: SparkSession, files: str, state_root: str, results: dict[str, Callable[[DataFrame], DataFrame]],
                      files_per_batch: int) -> None:
    """Read the Parquet files below ``files`` (a folder or pattern) that earlier
    runs have not, and write for each batch what every function of ``results``
    makes of it below ``state_root``. Progress is saved after each batch, and a
    replayed batch finds its results written."""

    def add(batch: DataFrame, number: int) -> None:
        for name, make in results.items():
            storage.committed_output(spark, f"{state_root}/{name}/batch={number}", lambda path: make(batch).write.parquet(path))

    query = (
        spark.readStream.schema(spark.read.parquet(files).schema).option("maxFilesPerTrigger", files_per_batch).parquet(files)
        .writeStream.foreachBatch(add).option("checkpointLocation", f"{state_root}/progress").trigger(availableNow=True).start())
    query.awaitTermination()


def read_results(spark: SparkSession, state_root: str, name: str, schema: str) -> DataFrame:
    """One result of all batches so far."""
    done = [f"{state_root}/{name}/{batch}" for batch in storage.list_children(spark, f"{state_root}/{name}")]
    parts = [storage.committed_output(spark, path, lambda _: None) for path in done]
    return spark.read.schema(schema).parquet(*parts) if parts else spark.createDataFrame([], schema)

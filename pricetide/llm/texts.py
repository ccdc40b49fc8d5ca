"""Shared steps of the text operators: numpy work on a column of texts inside
Spark tasks, and intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from pricetide.session import new_work_dir


ROWS = 256


def saved(frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` to a new folder below the shared checkpoint folder and
    read it back, so later steps neither recompute it nor depend on the
    executors that made it."""
    path = new_work_dir(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def map_texts(frame: DataFrame, make: Callable[[], Callable], fields: str, text: str = "text", keep: bool = False) -> DataFrame:
    """Replace the column ``text`` by the columns ``fields`` (a DDL string), or
    add them to it with ``keep``.

    ``make`` runs once per task and returns a function from a list of texts
    (None for NULL) to one list or array per new column.
    """
    kept = [f for f in frame.schema if keep or f.name != text]
    schema = StructType([*kept, *_parse_datatype_string(fields)])
    arrow = to_arrow_schema(schema)

    def run(batches):
        compute = make()
        # Results of few rows at a time are held as Python objects.
        for batch in (whole.slice(at, ROWS) for whole in batches for at in range(0, whole.num_rows, ROWS)):
            new = compute(batch.column(text).to_pylist())
            columns = [batch.column(f.name) for f in kept]
            columns += [pa.array(values, arrow.field(len(kept) + i).type) for i, values in enumerate(new)]
            yield pa.RecordBatch.from_arrays(columns, names=arrow.names)

    return frame.mapInArrow(run, schema)

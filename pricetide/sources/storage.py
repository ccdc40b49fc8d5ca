"""Committed segments of a table on any Hadoop-compatible file system.

A table is a folder of segments ``seg=000001``, ``seg=000002``, ... Each is
written by one Spark job and counts only once its job committed (Spark's
``_SUCCESS`` file). A full refresh writes a *base* segment, which replaces
everything before it; an append writes a *delta* segment. Readers take the
latest committed base and every committed segment after it, so they see the
table before or after a load, never half of one, and a load that stopped
midway is simply absent and redone by the next run.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

_SEGMENT = re.compile(r"^seg=(\d+)(\.base)?$")


class TableReadError(RuntimeError):
    """An existing table could not be read."""


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _jvm_path(spark, path)
    return bool(fs.exists(p))


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create (or replace) a small text file, such as a commit marker."""
    p, fs = _jvm_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def publish_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file that readers see whole or not at all. Fails if
    it exists, so of two writers of one file only the first succeeds."""
    draft = f"{path}.{uuid.uuid4().hex}"
    write_text_file(spark, draft, text)
    source, fs = _jvm_path(spark, draft)
    target, _ = _jvm_path(spark, path)
    if fs.exists(target) or not fs.rename(source, target):
        raise FileExistsError(f"{path} was written by another run")


def read_text_file(spark: SparkSession, path: str) -> str:
    """The content of a small text file."""
    p, fs = _jvm_path(spark, path)
    source = fs.open(p)
    try:
        return bytes(source.readAllBytes()).decode("utf-8")
    finally:
        source.close()


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty when missing)."""
    p, fs = _jvm_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def _segments(spark: SparkSession, root: str) -> list[tuple[int, bool, str]]:
    found = []
    for name in list_children(spark, root):
        m = _SEGMENT.match(name)
        if m and path_exists(spark, f"{root}/{name}/_SUCCESS"):
            found.append((int(m.group(1)), bool(m.group(2)), f"{root}/{name}"))
    return sorted(found)


def _next_number(spark: SparkSession, root: str) -> int:
    numbers = [int(m.group(1)) for m in (_SEGMENT.match(n) for n in list_children(spark, root)) if m]
    return max(numbers, default=0) + 1


def live_segments(spark: SparkSession, root: str) -> list[str] | None:
    """Paths of the segments that make up the table now; None when the
    table does not exist."""
    if not path_exists(spark, root):
        return None
    segs = _segments(spark, root)
    bases = [i for i, (_, base, _) in enumerate(segs) if base]
    start = bases[-1] if bases else 0
    return [p for _, _, p in segs[start:]]


def read_table_segments(spark: SparkSession, root: str) -> DataFrame | None:
    """The table's current rows; None when it is missing or holds no
    committed segment yet. Raises TableReadError when it exists but cannot
    be read."""
    paths = live_segments(spark, root)
    if not paths:
        return None
    try:
        return spark.read.parquet(*paths)
    except Exception as exc:  # surfaced with the table name, never swallowed
        raise TableReadError(f"cannot read table at {root}: {exc}") from exc


def write_segment(df: DataFrame, root: str, base: bool) -> str:
    """Write ``df`` as the next segment of the table at ``root`` and return
    its path. ``base=True`` replaces the table's earlier content."""
    spark = df.sparkSession
    name = f"seg={_next_number(spark, root):06d}" + (".base" if base else "")
    path = f"{root}/{name}"
    df.write.mode("errorifexists").parquet(path)
    return path


def committed_output(spark: SparkSession, base: str, write) -> str:
    """The committed output below ``base``, written at most once: a
    committed earlier attempt is reused; otherwise ``write(path)`` writes a
    new attempt folder. Earlier unfinished attempts are left untouched."""
    for name in sorted(list_children(spark, base)):
        if name.startswith("attempt=") and path_exists(spark, f"{base}/{name}/_SUCCESS"):
            return f"{base}/{name}"
    path = f"{base}/attempt={uuid.uuid4().hex[:12]}"
    write(path)
    return path


def committed_rows(spark: SparkSession, path: str) -> int:
    """Row count of a written Parquet folder (read from file footers)."""
    return spark.read.parquet(path).count()

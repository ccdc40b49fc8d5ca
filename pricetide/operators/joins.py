"""Lookup joins of the large price side against a product-side table.

A lookup side is broadcast only after its size has been measured: the exact
row count and the exact bytes of its columns come from one aggregate over
that side. Beyond the limit the join shuffles both sides on the key and
builds a hash table from the lookup side in each partition (so the big
side is never sorted), and keys that hold a large share of the big side (the feed has one id holding a
tenth of all prices) are split off first and joined against a broadcast of
just their lookup rows, so no single task receives a hot key's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricetide.session import cut_lineage, stored

# Largest lookup side, in bytes of column data, that is broadcast.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
# Largest share of the lookup side per shuffle partition for which a hash
# table is built in memory; beyond it the join sorts both sides (and spills).
MAX_HASH_PARTITION_BYTES = 256 * 1024 * 1024


def measured_bytes(df: DataFrame) -> tuple[int, int]:
    """(rows, bytes) of a DataFrame's column data, measured exactly: string
    and binary columns count their length, other columns eight bytes."""
    sizes = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.StringType, T.BinaryType)):
            sizes.append(F.coalesce(F.octet_length(F.col(f"`{f.name}`")), F.lit(0)).cast("long"))
        else:
            sizes.append(F.lit(8).cast("long"))
    row_bytes = sum(sizes[1:], sizes[0]) if sizes else F.lit(0)
    row = df.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(row_bytes + 16), F.lit(0)).alias("b")).first()
    return int(row["n"]), int(row["b"])


def fits_broadcast(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """True when the measured size of ``df`` is within ``max_bytes``."""
    return measured_bytes(df)[1] <= max_bytes


def hot_keys(big: DataFrame, key: str, partitions: int) -> list:
    """Non-NULL keys holding more rows of ``big`` than an even share of one
    shuffle partition. There are fewer of them than partitions, whatever the
    data; counting is partial per task before the shuffle."""
    counts = cut_lineage(big.groupBy(key).count())
    total = counts.agg(F.sum("count")).first()[0] or 0
    return [r[key] for r in counts.where(F.col(key).isNotNull() & (F.col("count") * partitions > total)).collect()]


def lookup_join(
    big: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "left",
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Equi-join ``big`` to ``lookup`` on ``key`` (``how`` is 'left' or
    'inner'), choosing the strategy from the measured size of ``lookup``."""
    if how not in ("left", "inner"):
        raise ValueError("lookup_join supports 'left' and 'inner'")
    lookup_bytes = measured_bytes(lookup)[1]
    if lookup_bytes <= max_broadcast_bytes:
        return big.join(F.broadcast(lookup), key, how)
    partitions = int(big.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    strategy = "shuffle_hash" if lookup_bytes / max(partitions, 1) <= MAX_HASH_PARTITION_BYTES else "merge"
    big = stored(big, "lookup-join")  # counted and joined from one scan
    hot = hot_keys(big, key, partitions)
    if not hot:
        return big.join(lookup.hint(strategy), key, how)
    is_hot = F.coalesce(F.col(key).isin(hot), F.lit(False))
    hot_lookup = lookup.where(is_hot)
    if not fits_broadcast(hot_lookup, max_broadcast_bytes):
        # Lookup rows of the hot keys are themselves too many to broadcast:
        # leave the split to adaptive skew-join handling.
        return big.join(lookup.hint(strategy), key, how)
    hot_part = big.where(is_hot).join(F.broadcast(hot_lookup), key, how)
    cold_part = big.where(~is_hot).join(lookup.where(~is_hot).hint(strategy), key, how)
    return hot_part.unionByName(cold_part)

"""Stable placement of documents onto shards through a lookup table.

Every shard has its own preference order over the slots of a prime-sized table
and the shards take turns, each claiming the free slot it likes best. All
shards end up with the same number of slots, give or take one, and adding or
removing a shard moves few slots between the others. A row's slot is its key's
hash modulo the table size, so placing it is one lookup in a broadcast table
whose size depends on ``slots`` alone, never on the data.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def slot_owners(shards: list[str], slots: int) -> list[int]:
    """The shard (its place in ``shards``) that owns each slot."""
    if slots < max(2, len(shards)) or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError(f"slots must be a prime of at least the number of shards, not {slots}")
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("shards must be distinct names, at least one")
    names = [int.from_bytes(hashlib.sha256(name.encode()).digest(), "big") for name in shards]
    steps = [1 + (name >> 128) % (slots - 1) for name in names]
    wanted = [name % slots for name in names]
    owners, free = [-1] * slots, slots
    while True:
        for shard, step in enumerate(steps):
            while owners[wanted[shard]] >= 0:
                wanted[shard] = (wanted[shard] + step) % slots
            owners[wanted[shard]] = shard
            free -= 1
            if free == 0:
                return owners


def lookup_table(spark, shards: list[str], slots: int) -> DataFrame:
    """The table as rows (slot, shard)."""
    owners = F.split(F.lit(",".join(map(str, slot_owners(shards, slots)))), ",")
    names = F.split(F.lit("\n".join(shards)), "\n")
    return spark.range(1).select(F.posexplode(owners).alias("slot", "owner")).select(
        "slot", F.get(names, F.col("owner").cast("int")).alias("shard"))


def place(docs: DataFrame, shards: list[str], key: str = "doc_id", slots: int = 65537) -> DataFrame:
    """``docs`` with the columns ``slot`` and ``shard`` added (replaced where
    they exist). Rows with equal keys share a shard, so a key should be close
    to unique; a NULL key has a slot like any other value. Rows are neither
    moved between tasks nor changed."""
    rows = docs.drop("slot", "shard").withColumn("slot", F.pmod(F.xxhash64(key), F.lit(slots)).cast("int"))
    return rows.join(F.broadcast(lookup_table(docs.sparkSession, shards, slots)), "slot").select(
        *(rows[c] for c in rows.columns), "shard")

"""Sharding with a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a prime-sized table. The shards take
turns; at its turn a shard claims the slot it likes best among those still free. So each shard owns
the same number of slots (give or take one), and adding or removing a shard moves few slots between
the others. A row goes to the shard that owns slot ``hash(key) mod size``.

The table depends on the shard names and its size alone, never on the data, so broadcasting it is
safe: 65,537 slots are about 1 MB. Placement is one hash lookup per row without a shuffle, which no
hot key can slow down.

Odd input: rows with a null key are placed by a hash of all their columns, so that they spread; rows
with equal keys share a shard; an empty table stays empty; existing columns called like the results
are replaced.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import blake2b

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_SIZE = 65_537


def fill_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """Index of the owning shard for each of ``size`` slots (a prime, at least the number of shards)."""
    if len(set(shards)) != len(shards) or not 0 < len(shards) <= size:
        raise ValueError("shards must be distinct names, at least one and at most one per slot")
    if size < 2 or any(size % k == 0 for k in range(2, int(size**0.5) + 1)):
        raise ValueError("the table size must be a prime, so that each preference order visits all slots")
    favourite, stride = [], []
    for name in shards:
        digest = blake2b(name.encode(), digest_size=16).digest()
        favourite.append(int.from_bytes(digest[:8], "big") % size)
        stride.append(int.from_bytes(digest[8:], "big") % (size - 1) + 1)
    owner = [-1] * size
    for turn in range(size):
        shard = turn % len(shards)
        slot = favourite[shard]
        while owner[slot] >= 0:
            slot = (slot + stride[shard]) % size
        owner[slot], favourite[shard] = shard, slot
    return owner


def table_frame(spark: SparkSession, shards: Sequence[str], size: int = TABLE_SIZE) -> DataFrame:
    """The table as rows ``(slot int, shard string)``."""
    owners = ",".join(map(str, fill_table(shards, size)))
    names = F.array(*map(F.lit, shards))
    one = spark.range(1, numPartitions=1)
    slots = one.select(F.posexplode(F.split(F.lit(owners), ",")).alias("slot", "_owner"))
    return slots.select("slot", F.get(names, F.col("_owner").cast("int")).alias("shard"))


def place(df: DataFrame, key: str, shards: Sequence[str], size: int = TABLE_SIZE) -> DataFrame:
    """``df`` with ``slot`` (int) and ``shard`` (name) of each row, placed by column ``key``."""
    hashable = [F.col(f"`{name}`") for name, kind in df.dtypes if "map<" not in kind and "variant" not in kind]
    by_key: Column = F.xxhash64(F.col(f"`{key}`").cast("string"))
    slot = F.pmod(F.when(F.col(f"`{key}`").isNull(), F.xxhash64(*hashable)).otherwise(by_key), F.lit(size))
    placed = df.withColumn("slot", slot.cast("int")).drop("shard")
    return placed.join(F.broadcast(table_frame(df.sparkSession, shards, size)), "slot").select(
        *[f"`{c}`" for c in placed.columns if c.lower() != "slot"], "slot", "shard")

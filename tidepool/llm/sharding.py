"""Placing rows on shards by a lookup table.

Each shard has its own order of preference over the slots of a table whose
size is a prime.  The shards take turns claiming their next free slot until
the table is full, so all get the same number of slots within one, and few
slots change hands when a shard joins or leaves.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

#: A prime; bounds the table that is sent to every executor.
SLOTS = 65_537


def is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n ** 0.5) + 1))


def lookup_table(shards: list[str], slots: int = SLOTS) -> np.ndarray:
    """The index of the shard that owns each slot."""
    if not is_prime(slots) or not 0 < len(shards) <= slots:
        raise ValueError("slots must be a prime that is no smaller than the number of shards, of which one is needed")
    if len(set(shards)) < len(shards):
        raise ValueError("shard names must differ")
    offset = [xxhash.xxh64_intdigest(s, 1) % slots for s in shards]
    skip = [xxhash.xxh64_intdigest(s, 2) % (slots - 1) + 1 for s in shards]
    owner = np.full(slots, -1, np.int32)
    turn, left = [0] * len(shards), slots
    while left:
        for i in range(min(len(shards), left)):
            while owner[slot := (offset[i] + turn[i] * skip[i]) % slots] >= 0:
                turn[i] += 1
            owner[slot] = i
            left -= 1
    return owner


def assign_shards(df: DataFrame, key: Column, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """Add ``slot`` and ``shard`` to every row of ``df``.

    A row's slot is a hash of ``key``, so equal keys share a shard and a
    null key has one too.  The table of ``slots`` rows is the only thing
    broadcast.  An existing column named slot or shard is replaced.
    """
    owner = lookup_table(shards, slots)
    table = df.sparkSession.createDataFrame(
        [(i, shards[o]) for i, o in enumerate(owner.tolist())], "__slot int, __shard string")
    placed = df.withColumn("slot", F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")).drop("shard")
    return placed.join(F.broadcast(table), F.col("slot") == F.col("__slot"), "left") \
        .withColumnRenamed("__shard", "shard").drop("__slot")

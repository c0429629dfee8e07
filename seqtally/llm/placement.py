"""Placement of rows on shards by a lookup table that moves few rows when the shards change."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_table(shards: list[str], size: int = 65537) -> np.ndarray:
    """The shard number of each slot of a table of prime `size`.

    Every shard has its own order of preference over all slots, a fixed step
    from a fixed start. Shards take turns; each claims its next free slot
    until none is left, so they hold equally many slots, give or take one.
    """
    if not shards or len(set(shards)) != len(shards) or len(shards) > size:
        raise ValueError("shards must be distinct names, at least one and no more than slots")
    if size < 3 or any(size % d == 0 for d in range(2, int(size**0.5) + 1)):
        raise ValueError("size must be an odd prime, so that each step reaches every slot")
    place = [xxhash.xxh64_intdigest(s, 1) % size for s in shards]
    step = [xxhash.xxh64_intdigest(s, 2) % (size - 1) + 1 for s in shards]
    table, filled = [-1] * size, 0
    while True:
        for k in range(len(shards)):
            while table[place[k]] >= 0:
                place[k] = (place[k] + step[k]) % size
            table[place[k]] = k
            filled += 1
            if filled == size:
                return np.array(table, dtype=np.int32)


def place_rows(df: DataFrame, keys: list[str], shards: list[str], size: int = 65537) -> DataFrame:
    """df with the columns `slot` and `shard` (which replace any of those names).

    A row's slot is a hash of its key columns; the table, of `size` rows
    whatever the data, is broadcast. Equal keys share a shard, rows with only
    null keys too, and no row moves between shards that both stay.
    """
    table = lookup_table(shards, size)
    rows = df.sparkSession.createDataFrame([(i, shards[k]) for i, k in enumerate(table.tolist())], "slot int, shard string")
    placed = df.drop("shard").withColumn("slot", F.pmod(F.xxhash64(*keys), F.lit(size)).cast("int"))
    return placed.join(F.broadcast(rows), "slot").select(*[c for c in placed.columns if c != "slot"], "slot", "shard")

"""Sharding by jump consistent hashing.

A document's shard follows from its key and the number of shards alone; there is no table of
shards to keep. When a shard is appended, only the documents that move into it change place:
about one in every (shards + 1). See Lamping and Veach, "A Fast, Minimal Memory, Consistent
Hash Algorithm" (2014)."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARDS = 24
OVERHEAD_BYTES = 8
SLOT_GROUPS = 256


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each unsigned 64-bit key.

    A key jumps to ever higher shard numbers, driven by a generator that the key seeds, and
    stays at the last one below `shards`."""
    state = keys.astype(np.uint64)
    shard, after = np.full(len(state), -1, np.int64), np.zeros(len(state), np.int64)
    while (moving := after < shards).any():
        shard = np.where(moving, after, shard)
        state = state * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state >> np.uint64(33)).astype(np.float64) + 1
        jump = np.minimum((shard + 1) * (float(1 << 31) / draw), float(1 << 62))
        after = np.where(moving, jump.astype(np.int64), after)
    return shard


def shard_of(key: Column, shards: int = SHARDS) -> Column:
    """Shard, from 0, of a long column. Null keys share the shard of a fixed key."""

    @F.pandas_udf("int")
    def run(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(np.int64).view(np.uint64), shards).astype(np.int32))

    return run(F.xxhash64(key))


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """`docs` with the column `shard`, which replaces any column of that name."""
    return docs.withColumn("shard", shard_of(F.col("doc_id"), shards))


def shard_index(docs: DataFrame, shards: int = SHARDS, groups: int = SLOT_GROUPS) -> DataFrame:
    """Per row of `docs`: doc_id, size (UTF-8 bytes of the text plus eight), text_crc32, shard,
    slot (its place in the shard, from 0 without gaps) and grown_shard (with one shard more).

    Slots are counted within `groups` hash groups per shard, which then follow each other, so
    that no task sorts a whole shard. A null text counts as empty. Repeated rows get a slot each."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + OVERHEAD_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
    )
    rows = assign_shards(rows, shards).withColumn("grown_shard", shard_of(F.col("doc_id"), shards + 1))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit("slot")), F.lit(groups)).cast("int")).checkpoint()
    counts = rows.groupBy(F.col("shard").alias("of_shard"), F.col("part").alias("of_part")).count()
    earlier = Window.partitionBy("of_shard").orderBy("of_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("of_shard", "of_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size")) - 1
    # At most shards x groups rows, whatever the size of `docs`.
    same = (F.col("shard") == F.col("of_shard")) & (F.col("part") == F.col("of_part"))
    rows = rows.withColumn("place", place).join(F.broadcast(offsets), same)
    return rows.select("doc_id", "size", "text_crc32", "shard", (F.col("place") + F.col("offset")).cast("long").alias("slot"),
                       "grown_shard")

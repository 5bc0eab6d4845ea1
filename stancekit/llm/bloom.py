"""Blocked Bloom filters of 64-bit blocks, as DataFrame expressions and for numpy.

A filter has 2**20 blocks at most, which bounds what is sent to every task. With more
keys it lets more rows pass, and the exact join that follows removes them.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits that each key sets in its block.
BITS_PER_KEY = 5
KEYS_PER_BLOCK, MAX_BLOCKS = 5, 1 << 20


def bits(key: Column) -> Column:
    """The bits that a key sets in its block."""
    spread = F.xxhash64(key, F.lit("bits"))
    mask = F.lit(0).cast("long")
    for k in range(BITS_PER_KEY):
        place = F.shiftrightunsigned(spread, 6 * k).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return mask


def block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def split_by(df: DataFrame, key: Column, listed: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """Rows whose key may be among ``listed[column]``, and rows whose key surely is not.

    Keys that are null surely are not.
    """
    blocks = max(1, min(MAX_BLOCKS, listed.count() // KEYS_PER_BLOCK + 1))
    own = F.col(column)
    rows = listed.groupBy(block(own, blocks).alias("_block")).agg(F.bit_or(bits(own)).alias("_bits"))
    mask = bits(key)
    marked = df.withColumn("_at", block(key, blocks)).join(F.broadcast(rows), F.col("_at") == F.col("_block"), "left")
    marked = marked.withColumn("_maybe", key.isNotNull() & F.coalesce(F.col("_bits").bitwiseAND(mask) == mask, F.lit(False)))
    extra = ["_at", "_block", "_bits", "_maybe"]
    return marked.where("_maybe").drop(*extra), marked.where("not _maybe").drop(*extra)


def bitmap(keys: DataFrame, column: str) -> np.ndarray:
    """2**24 bits (2 MB) for numpy: the bit of each key's lowest 24 bits is set."""
    key = F.col(column)
    place = F.call_function("shiftleft", F.lit(1).cast("long"), key.bitwiseAND(F.lit(63)).cast("int"))
    words = keys.groupBy(F.shiftrightunsigned(key, 6).bitwiseAND(F.lit((1 << 18) - 1)).alias("word")).agg(F.bit_or(place).alias("bits")).toArrow()
    out = np.zeros(1 << 18, np.int64)
    out[words["word"].to_numpy()] = words["bits"].to_numpy()
    return np.unpackbits(out.view(np.uint8), bitorder="little").view(bool)


def in_bitmap(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    return table[(hashes & np.uint64(0xFFFFFF)).astype(np.int64)]

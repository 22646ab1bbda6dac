"""A Bloom filter stored as a table, so that it can scale beyond the memory of a single machine.

Uses a split-block layout (Putze, Sanders and Singler, 2007): each key sets eight bits within one
256-bit block. Each block is stored as a row, and a lookup is a join on the block index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold.functions.keys import all_of

# 16 keys per 32-byte block gives a false positive rate of about 1 in 750.
KEYS_PER_BLOCK = 16
_WORD_COLUMNS = ("word0", "word1", "word2", "word3")


def build_bloom_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter from the non-null values of `key`. Every row stores the filter size, `n_blocks`."""
    keys = df.select(key).dropna()
    n_blocks = (
        keys.agg(F.approx_count_distinct(key, 0.02)).first()[0] // KEYS_PER_BLOCK + 1
    )
    word_exprs = [
        F.bit_or(mask).alias(word) for word, mask in zip(_WORD_COLUMNS, _bit_masks(key))
    ]
    blocks = keys.groupBy(_block_index(key, n_blocks).alias("block")).agg(*word_exprs)
    return blocks.withColumn("n_blocks", F.lit(n_blocks).cast("bigint"))


def might_contain(bloom_filter: DataFrame, df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key may be in the filter. The key type must match the one used to build it."""
    metadata = bloom_filter.select("n_blocks").first()
    if metadata is None:
        return df.filter(F.lit(False))
    block_matches = _block_index(key, metadata.n_blocks) == F.col("block")
    all_bits_set = all_of(
        F.col(word).bitwiseAND(mask) == mask
        for word, mask in zip(_WORD_COLUMNS, _bit_masks(key))
    )
    return df.filter(F.col(key).isNotNull()).join(
        bloom_filter, block_matches & all_bits_set, "left_semi"
    )


def _block_index(key: str, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_blocks))


def _bit_masks(key: str) -> list[Column]:
    """Return a mask per word, with one bit set in each 32-bit lane, selected by five bits of a second hash."""
    secondary_hash = F.xxhash64(F.lit("bits"), key)

    def build_lane_mask(lane: int) -> Column:
        position = F.shiftrightunsigned(secondary_hash, 5 * lane).bitwiseAND(
            31
        ) + 32 * (lane % 2)
        return F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), position.cast("int")
        )

    return [
        build_lane_mask(2 * word).bitwiseOR(build_lane_mask(2 * word + 1))
        for word in range(len(_WORD_COLUMNS))
    ]

"""Bitmap encoding of key sets, small enough to broadcast even when the keys themselves are not."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from kinfold import scratch
from kinfold.functions.keys import null_as_false
from kinfold.functions.names import column
from kinfold.session import get_broadcast_threshold

# Each block holds 2^10 bits, stored as words of 2^6 bits.
BLOCK_SHIFT, WORD_SHIFT = 10, 6
WORDS_PER_BLOCK = 1 << (BLOCK_SHIFT - WORD_SHIFT)
# Size limit for a bitmap's words, unless the session's broadcast threshold is higher.
MAX_BITMAP_BYTES = 16 << 20
# Maximum and minimum bits per hashed key. Below the minimum, too few rows would be filtered out.
BITS_PER_KEY, LEAST_BITS_PER_KEY = 16, 1


@dataclass(frozen=True)
class Bitmap:
    """A sparse bitmap with one bit per key, stored as a table of non-empty blocks.

    Integer keys that span few enough blocks are used directly as bit positions, giving an exact bitmap.
    Other keys are hashed to `n_hashed_bits` positions, so false positives are possible.
    """

    blocks: DataFrame
    kinds: tuple[str, ...]
    n_hashed_bits: int | None

    @classmethod
    def of(cls, keys: DataFrame, n_keys: int) -> Bitmap | None:
        """Build a bitmap from `keys`.

        Returns None if broadcasting is disabled, there are too many keys, or a key column is neither
        an integer nor a string.
        """
        threshold = get_broadcast_threshold(keys.sparkSession)
        key_types = _normalized_key_types(keys)
        if threshold <= 0 or not set(key_types) <= {"bigint", "string"}:
            return None
        max_bits = 8 * max(threshold, MAX_BITMAP_BYTES)
        if key_types == ("bigint",) and _count_blocks(keys) << BLOCK_SHIFT <= max_bits:
            n_hashed_bits = None
        elif LEAST_BITS_PER_KEY * n_keys <= max_bits:
            n_hashed_bits = min(BITS_PER_KEY * n_keys, max_bits)
        else:
            return None
        block, word, bit = _bit_position(keys.columns, key_types, n_hashed_bits)
        positions_df = keys.select(
            block.alias("block"), word.alias("word"), bit.alias("bit")
        )
        word_exprs = (
            F.expr(f"bit_or(if(word = {n}, shiftleft(1L, bit), 0L))")
            for n in range(WORDS_PER_BLOCK)
        )
        return cls(
            scratch.save(
                positions_df.groupBy("block").agg(F.array(*word_exprs).alias("words"))
            ).rows,
            key_types,
            n_hashed_bits,
        )

    @property
    def is_exact(self) -> bool:
        return self.n_hashed_bits is None

    def suits(self, df: DataFrame, columns: Sequence[str]) -> bool:
        """Return whether `columns` match the bitmap's key types, so that equal values map to the same bit."""
        return _normalized_key_types(df.select(*map(column, columns))) == self.kinds

    def marked(
        self, df: DataFrame, columns: Sequence[str], output_column: str
    ) -> DataFrame:
        """Add a boolean `output_column` indicating whether each key's bit is set, without shuffling `df`."""
        block, word, bit = _bit_position(columns, self.kinds, self.n_hashed_bits)
        block_column = f"{output_column}_block"
        words_column = f"{output_column}_words"
        joined_df = df.join(
            F.broadcast(self.blocks.toDF(block_column, words_column)),
            block == F.col(block_column),
            "left",
        )
        return joined_df.withColumn(
            output_column, null_as_false(F.getbit(F.get(words_column, word), bit) == 1)
        ).drop(block_column, words_column)


def _normalized_key_types(keys: DataFrame) -> tuple[str, ...]:
    return tuple(
        "bigint" if isinstance(f.dataType, IntegralType) else f.dataType.simpleString()
        for f in keys.schema
    )


def _count_blocks(keys: DataFrame) -> int:
    block, _, _ = _bit_position(keys.columns, _normalized_key_types(keys), None)
    return keys.agg(F.approx_count_distinct(block)).first()[0]


def _bit_position(
    columns: Sequence[str], key_types: Sequence[str], n_hashed_bits: int | None
) -> tuple[Column, Column, Column]:
    """Return a key's block index, word index within the block and bit index within the word."""
    values = [column(name).cast(key_type) for name, key_type in zip(columns, key_types)]
    position = (
        values[0]
        if n_hashed_bits is None
        else F.pmod(F.xxhash64(*values), F.lit(n_hashed_bits))
    )
    word = F.shiftright(position, WORD_SHIFT).bitwiseAND(WORDS_PER_BLOCK - 1)
    bit = position.bitwiseAND((1 << WORD_SHIFT) - 1)
    return F.shiftright(position, BLOCK_SHIFT), word.cast("int"), bit.cast("int")

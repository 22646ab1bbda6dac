"""Pack tokenised documents into fixed-length training sequences, minimising padding and splits."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from math import isqrt
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinfold import scratch
from kinfold.llm.batches import annotate
from kinfold.llm.cutting_stock import plan_patterns
from kinfold.llm.tokens import encode_texts, load_byte_bpe
from kinfold.session import create_small_dataframe

# Each distinct word is encoded once per batch, so larger batches avoid more repeated work.
TOKENISER_BATCH_BYTES = 4 << 20


class PackingResult(NamedTuple):
    """Document pieces assigned to sequences. The binary `ids` column holds a NumPy array of dtype `id_type`."""

    pieces: DataFrame
    id_type: np.dtype
    sequence_length: int

    def sequences(self, pad_id: int = 0) -> DataFrame:
        """Return one row per `sequence_id` with its padded `ids` and the `doc_ids` and `lengths` of its pieces."""
        pieces = F.array_sort(
            F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
        )
        packed_ids = F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        )
        padding = F.lit(np.array(pad_id, self.id_type).tobytes())
        return (
            self.pieces.groupBy("sequence_id")
            .agg(pieces.alias("pieces"))
            .select(
                "sequence_id",
                F.rpad(
                    packed_ids, self.sequence_length * self.id_type.itemsize, padding
                ).alias("ids"),
                F.col("pieces.doc_id").alias("doc_ids"),
                F.col("pieces.length").alias("lengths"),
            )
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    sequence_length: int = 2048,
    max_padding: float = 0.02,
) -> PackingResult:
    """Tokenise each `text`, append `end_id`, and pack the token ids into sequences.

    Each document is split into full-length pieces and one shorter remainder. A cutting-stock plan
    over the histogram of piece lengths decides which lengths share a sequence, and the k-th piece of
    a given length fills the k-th slot for that length. Pieces that the plan leaves unassigned, or
    would pad by more than the fraction `max_padding`, are concatenated and split at sequence
    boundaries instead. As a result, only the last sequence can exceed `max_padding`.

    Each piece has `doc_id`, `start` within its document, `length`, `doc_tokens`, `sequence_id`,
    `offset` within that sequence, and `ids`. A null or empty text is encoded as just `end_id`. Every
    row is packed, including rows with a null or duplicate id. Empty input produces no pieces, and
    other input columns are ignored.
    """
    encoder = load_byte_bpe(tokenizer_file)
    id_type = np.dtype(
        "<u2" if max(encoder.max_token_value, end_id) < 1 << 16 else "<u4"
    )
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)
    eos_bytes = np.array(end_id, id_type).tobytes()
    piece_bytes = sequence_length * id_type.itemsize

    def tokenise_and_split(texts: list[bytes]) -> tuple[list, list]:
        encoded = [
            ids.astype(id_type).tobytes() + eos_bytes
            for ids in encode_texts(broadcast_encoder.value, texts)
        ]
        pieces = [
            [ids[i : i + piece_bytes] for i in range(0, len(ids), piece_bytes)]
            for ids in encoded
        ]
        return [len(ids) // id_type.itemsize for ids in encoded], pieces

    schema = "doc_tokens bigint, pieces array<binary>"
    tokenised = annotate(
        docs.select("doc_id", "text"),
        tokenise_and_split,
        schema,
        batch_bytes=TOKENISER_BATCH_BYTES,
    )
    pieces = tokenised.select(
        "doc_id", "doc_tokens", F.posexplode("pieces").alias("number", "ids")
    ).select(
        "doc_id",
        (F.col("number").cast("bigint") * sequence_length).alias("start"),
        (F.length("ids") / id_type.itemsize).cast("bigint").alias("length"),
        "doc_tokens",
        "ids",
    )
    positioned = _with_positions(
        scratch.save(pieces).rows, sequence_length, max_padding
    )
    return PackingResult(
        _split_at_sequence_boundaries(positioned, sequence_length, id_type.itemsize),
        id_type,
        sequence_length,
    )


def _with_positions(
    pieces: DataFrame, sequence_length: int, max_padding: float
) -> DataFrame:
    """Add `position`, each piece's global token offset across all padded sequences.

    The sizes of the histogram and the plan are bounded by the sequence length, regardless of row count.
    """
    histogram = dict(pieces.groupBy("length").count().collect())
    slots = create_small_dataframe(
        pieces.sparkSession,
        _plan_slots(histogram, sequence_length, max_padding),
        "length bigint, first_rank bigint, n_places bigint, first_position bigint, per_sequence bigint",
    )
    slot_index = F.col("rank") - F.col("first_rank")
    position = (
        F.col("first_position")
        + F.call_function("div", slot_index, F.col("per_sequence")) * sequence_length
        + slot_index % F.col("per_sequence") * F.col("length")
    )
    joined = _rank_within_length(pieces, histogram).join(F.broadcast(slots), "length")
    return joined.filter(
        (slot_index >= 0) & (slot_index < F.col("n_places"))
    ).withColumn("position", position)


def _plan_slots(
    histogram: Mapping[int, int], sequence_length: int, max_padding: float
) -> Iterator[tuple]:
    """Yield the rank range for each pattern and piece length, then the unassigned range for each length."""
    assigned: Counter = Counter()
    position = 0
    for pattern in plan_patterns(histogram, sequence_length):
        if pattern.n_tokens >= (1 - max_padding) * sequence_length:
            offset = 0
            for length, per_sequence in pattern.pieces.items():
                yield length, assigned[
                    length
                ], per_sequence * pattern.count, position + offset, per_sequence
                assigned[length] += per_sequence * pattern.count
                offset += per_sequence * length
            position += pattern.count * sequence_length
    for length, n_remaining in sorted(
        (Counter(histogram) - assigned).items(), reverse=True
    ):
        yield length, assigned[length], n_remaining, position, n_remaining
        position += n_remaining * length


def _rank_within_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add `rank`, a zero-based row number among pieces of the same length.

    To avoid skew, the n pieces of each length are salted into sqrt(n) buckets and ranked per bucket.
    No window partition then holds much more than sqrt(n) rows, however common the length is.
    """
    salt_counts = [(length, isqrt(count)) for length, count in histogram.items()]
    salt_counts = create_small_dataframe(
        pieces.sparkSession, salt_counts, "length bigint, n_stripes bigint"
    )
    salt = F.pmod(F.xxhash64("doc_id", "start"), F.col("n_stripes"))
    salted = pieces.join(F.broadcast(salt_counts), "length").withColumn("stripe", salt)
    offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("stripe")
    ) - F.col("count")
    bucket_offsets = (
        salted.groupBy("length", "stripe")
        .count()
        .select("length", "stripe", offset.alias("n_before"))
    )
    bucket_window = Window.partitionBy("length", "stripe").orderBy(
        "doc_id", "start", "doc_tokens", "ids"
    )
    ranked = salted.withColumn("rank", F.row_number().over(bucket_window) - 1)
    return ranked.join(bucket_offsets, ["length", "stripe"]).withColumn(
        "rank", F.col("rank") + F.col("n_before")
    )


def _split_at_sequence_boundaries(
    pieces: DataFrame, sequence_length: int, id_bytes: int
) -> DataFrame:
    capacity = sequence_length - F.col("position") % sequence_length
    head = F.struct(
        F.lit(0).cast("bigint").alias("skip"), F.least("length", capacity).alias("take")
    )
    tail = F.struct(capacity.alias("skip"), (F.col("length") - capacity).alias("take"))
    skip, take = F.col("skip"), F.col("take")
    position = F.col("position") + skip
    return (
        pieces.select("*", F.inline(F.array(head, tail)))
        .filter(take > 0)
        .select(
            "doc_id",
            (F.col("start") + skip).alias("start"),
            take.alias("length"),
            "doc_tokens",
            F.call_function("div", position, F.lit(sequence_length)).alias(
                "sequence_id"
            ),
            (position % sequence_length).alias("offset"),
            F.substring(
                "ids", (skip * id_bytes + 1).cast("int"), (take * id_bytes).cast("int")
            ).alias("ids"),
        )
    )

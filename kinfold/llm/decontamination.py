"""Detect and remove passages of training documents that overlap with a benchmark."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold import scratch
from kinfold.llm.batches import annotate
from kinfold.llm.fm_index import FmIndex
from kinfold.llm.words import (
    ASCII_NON_ALPHANUMERIC,
    TokenizedTexts,
    range_coverage_mask,
    expand_group_indices,
    window_hashes,
)

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
MATCHES_SCHEMA = (
    f"n_words bigint, n_hit bigint, spans {SPANS_TYPE}, item_ids array<string>"
)
# One block's `BenchmarkPhrases`, with numeric arrays packed as 64-bit integers and item IDs dictionary-encoded.
_BLOCK_SCHEMA = "words binary, firsts binary, lengths binary, item_bounds binary, item_codes binary, item_ids array<string>"
# Symbol 0 is the index sentinel. Symbol 1 terminates each document so that matches cannot span documents.
END_OF_DOCUMENT, FIRST_WORD = 1, 2
SHARD_BYTES, BLOCK_BYTES = 2 << 20, 8 << 20


class BenchmarkPhrases(NamedTuple):
    """The distinct phrases (word n-grams) of a set of benchmark items.

    Phrase `p` consists of the `lengths[p]` hashes in `words` starting at `firsts[p]`. It occurs in the items
    `item_ids[item_bounds[p]:item_bounds[p + 1]]`.
    """

    words: np.ndarray
    firsts: np.ndarray
    lengths: np.ndarray
    item_bounds: np.ndarray
    item_ids: np.ndarray


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Flag the words of each `text` that are covered by a match of `window` consecutive benchmark words.

    Words are split on non-alphanumeric ASCII characters, and matching ignores ASCII case. `benchmark`
    has the columns `item_id` and `text`; an item shorter than `window` must match in full. Each shard of
    about `shard_bytes` of documents gets a word-level FM-index, which is searched for all phrases.
    Documents are never shuffled. Executors extract the distinct phrases from each benchmark block of
    about `block_bytes`. The phrases are broadcast, with one pass over the documents per block.

    Adds `n_words`, `n_hit`, the merged `spans` of matched words as UTF-8 byte offsets, and the sorted,
    distinct `item_ids` as strings, with a null ID mapped to the empty string. Documents and items that
    are null or contain no words never match. Duplicate rows each get their own result.
    """
    return _search(
        docs, _build_phrase_table(benchmark, window, block_bytes), shard_bytes
    )


def remove_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return `docs` with every span reported by `find_contamination` removed from `text`.

    Removing a span can join the surrounding words into a new match, so modified texts are searched
    again and dropped if they still match or have no words left. Documents without a match, including
    those with null text, are unchanged. As a result, no output text contains a benchmark phrase.
    """
    phrases_df = _build_phrase_table(benchmark, window, BLOCK_BYTES)
    matches_df = _search(docs.select(F.struct("*").alias("row"), "text"), phrases_df)
    cleaned_text = F.when(
        F.col("n_hit") > 0, _remove_spans(F.col("text"), F.col("spans"))
    )
    rechecked_df = _search(
        matches_df.select("row", cleaned_text.alias("text")), phrases_df
    )
    clean_df = rechecked_df.filter(
        F.isnull("text") | ((F.col("n_words") > 0) & (F.col("n_hit") == 0))
    )
    row = F.col("row").withField("text", F.coalesce("text", "row.text"))
    return clean_df.select(row.alias("row")).select("row.*")


def _search(
    docs: DataFrame, phrases_df: DataFrame, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    matches_df = docs.withColumns(
        {
            "spans": F.array().cast(SPANS_TYPE),
            "item_ids": F.array().cast("array<string>"),
        }
    )
    broadcast_phrases = None
    for phrases in _fetch_blocks(phrases_df):
        if broadcast_phrases is not None:
            matches_df = scratch.save(matches_df).rows
            broadcast_phrases.destroy()
        broadcast_phrases = docs.sparkSession.sparkContext.broadcast(tuple(phrases))
        search_fn = partial(_search_shard, broadcast_phrases)
        matches_df = annotate(
            matches_df,
            search_fn,
            MATCHES_SCHEMA,
            ["spans", "item_ids"],
            batch_bytes=shard_bytes,
        )
    return matches_df


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove the byte ranges in `spans` from `text` and concatenate the remaining segments."""

    def extract_segments(data: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(data).cast("bigint"))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )

    # Passing the bytes as a lambda argument copies them once per text instead of once per span.
    return F.array_join(
        F.flatten(F.transform(F.array(text.cast("binary")), extract_segments)), ""
    )


def _build_phrase_table(
    benchmark: DataFrame, window: int, block_bytes: int
) -> DataFrame:
    """Materialize a table with one row of serialized phrases per benchmark `block`."""

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for block in _split_into_blocks(rows, block_bytes):
            *numeric_arrays, item_ids = _extract_phrases(block, window)
            codes, unique_ids = pd.factorize(item_ids)
            packed = [
                pa.array([values.astype("<i8").tobytes()])
                for values in (*numeric_arrays, codes)
            ]
            id_array = pa.array([unique_ids.tolist()], pa.list_(pa.string()))
            yield pa.record_batch(
                [*packed, id_array],
                [*BenchmarkPhrases._fields[:-1], "item_codes", "item_ids"],
            )

    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id")
    items_df = benchmark.select(item_id, F.col("text").cast("binary")).dropna()
    n_bytes = (
        items_df.agg(F.sum(F.length("item_id") + F.length("text"))).first()[0] or 0
    )
    blocks_df = items_df.repartition(n_bytes // block_bytes + 1).mapInArrow(
        build_blocks, _BLOCK_SCHEMA
    )
    return scratch.save(
        blocks_df.withColumn("block", F.monotonically_increasing_id())
    ).rows


def _fetch_blocks(phrases_df: DataFrame) -> Iterator[BenchmarkPhrases]:
    """Collect phrases one block at a time. An empty benchmark yields one empty block so words are still counted."""
    block_ids = sorted(row.block for row in phrases_df.select("block").collect())
    if not block_ids:
        yield _extract_phrases([], 1)
    for block_id in block_ids:
        [(*packed, unique_ids)] = (
            phrases_df.filter(F.col("block") == block_id).drop("block").collect()
        )
        words, starts, lengths, bounds, codes = (
            np.frombuffer(buffer, "<i8").copy() for buffer in packed
        )
        yield BenchmarkPhrases(
            words.view(np.uint64),
            starts,
            lengths,
            bounds,
            np.array(unique_ids, object)[codes],
        )


def _split_into_blocks(
    items: Iterable[tuple[str, bytes]], block_bytes: int
) -> Iterator[list[tuple[str, bytes]]]:
    """Split items into blocks of at most `block_bytes`. An oversized item gets its own block."""
    block, size = [], 0
    for item_id, text in items:
        if block and size + len(item_id) + len(text) > block_bytes:
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += len(item_id) + len(text)
    if block:
        yield block


def _words(texts: Sequence[bytes]) -> TokenizedTexts:
    return TokenizedTexts([text.lower() for text in texts], ASCII_NON_ALPHANUMERIC)


def _extract_phrases(
    items: Sequence[tuple[str, bytes]], window: int
) -> BenchmarkPhrases:
    words = _words([text for _, text in items])
    hashes = words.hashes()
    starts, lengths = words.windows(window, keep_short=True)
    keys = window_hashes(hashes, starts, lengths)
    order = keys.argsort()
    _, bounds = np.unique(keys[order], return_index=True)
    item_ids = np.array([item_id for item_id, _ in items], object)[
        words.owners[starts[order]]
    ]
    unique_idx = order[bounds]
    return BenchmarkPhrases(
        hashes,
        starts[unique_idx],
        lengths[unique_idx],
        np.append(bounds, len(keys)),
        item_ids,
    )


def _search_shard(
    shared: Broadcast,
    texts: list[bytes],
    known_spans: list[list[dict]],
    known_items: list[list[str]],
) -> tuple:
    """Search one shard for the broadcast phrases and merge in the matches from earlier benchmark blocks."""
    phrases = BenchmarkPhrases(*shared.value)
    words = _words(texts)
    phrase_indices, match_starts = _find_occurrences(words, phrases)
    is_hit = range_coverage_mask(
        match_starts, match_starts + phrases.lengths[phrase_indices], len(words)
    )
    for offset, spans in zip(words.offsets, known_spans):
        for span in spans:
            start, end = words.starts.searchsorted(
                [offset + span["start"], offset + span["end"]]
            )
            is_hit[start:end] = True

    items = [set(known_ids) for known_ids in known_items]
    for text_idx, phrase_idx in set(
        zip(words.owners[match_starts].tolist(), phrase_indices.tolist())
    ):
        items[text_idx].update(
            phrases.item_ids[
                phrases.item_bounds[phrase_idx] : phrases.item_bounds[phrase_idx + 1]
            ]
        )
    return (
        words.counts,
        words.count(is_hit),
        _merge_hit_spans(words, is_hit),
        [sorted(ids) for ids in items],
    )


def _find_occurrences(
    words: TokenizedTexts, phrases: BenchmarkPhrases
) -> tuple[np.ndarray, np.ndarray]:
    """Return the phrase index and starting word index of every match."""
    codes, vocabulary = pd.factorize(words.hashes())
    index = FmIndex(np.insert(codes + FIRST_WORD, words.bounds[1:], END_OF_DOCUMENT))
    query_codes = pd.Index(vocabulary).get_indexer(phrases.words)
    symbols = np.where(query_codes < 0, 0, query_codes + FIRST_WORD)
    start_rows, end_rows = index.search(symbols, phrases.firsts, phrases.lengths)
    phrase_indices, row_offsets = expand_group_indices(end_rows - start_rows)
    positions = index.locate(start_rows[phrase_indices] + row_offsets)
    document_ends = words.bounds[1:] + np.arange(len(words.counts))
    return phrase_indices, positions - document_ends.searchsorted(positions)


def _merge_hit_spans(
    words: TokenizedTexts, is_hit: np.ndarray
) -> list[list[tuple[int, int]]]:
    """Merge consecutive matched words into byte ranges, grouped by text."""
    hits = np.flatnonzero(is_hit)
    spans: list[list] = [[] for _ in words.counts]
    for run in np.split(
        hits, np.flatnonzero(np.diff(hits + words.owners[hits]) > 1) + 1
    ):
        if len(run):
            text_idx = words.owners[run[0]]
            offset = words.offsets[text_idx]
            spans[text_idx].append(
                (words.starts[run[0]] - offset, words.ends[run[-1]] - offset)
            )
    return spans

"""Rule-based quality filtering using per-document metrics and per-host boilerplate line detection."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from kinfold import scratch
from kinfold.llm.batches import annotate, decode
from kinfold.llm.near_duplicates import find_duplicate_classes, select_texts_by_id
from kinfold.llm.words import WHITE_SPACE, TokenizedTexts
from kinfold.operators.joins import lookup

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_PROFILE_SCHEMA = (
    ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
    + ", lines array<bigint>, line_words array<int>"
)
_SPACE_AND_CONTINUATION_BYTES = WHITE_SPACE + bytes(range(0x80, 0xC0))
_DIGITS_AS_ZERO = bytes.maketrans(b"123456789", b"000000000")


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for rejecting documents and detecting boilerplate lines.

    A document fails the base checks if it has fewer than `min_words` words, or if more than
    `max_repeat_percent` of its words are in repeated trigrams. A line is boilerplate if it appears in
    more than `max_line_texts` distinct documents from one host, regardless of the host's document count.
    A document is also rejected if the fraction of its words in such lines exceeds `max_removed_share`.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_texts: int = 5
    max_removed_share: float = 0.5


def evaluate_documents(
    docs: DataFrame,
    host: str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the `doc_id`, quality metrics and filter result for each row of `docs`.

    Words are split on ASCII whitespace. The metrics are `n_words`, `word_chars` (code points in words),
    `n_symbols`, `n_dup_lines` (non-blank lines that duplicate an earlier line) and `n_repeat_words`.
    `removed_lines` holds the zero-based indices of boilerplate lines, and `n_removed_words` their word count.
    `kept` is true unless `base_failed` is true or the document has too much boilerplate.

    Lines are compared after normalising case, digits and whitespace. Exact duplicates, and near-duplicates
    that `find_duplicate_classes` finds among texts with a frequent line, count as one document so that
    duplicated content is not mistaken for boilerplate. Null is treated as a regular host value. Null or
    empty texts have counts of 0. Other columns are ignored.
    """
    return _evaluate_rules(docs, host, thresholds).drop("text_key")


def clean_documents(
    docs: DataFrame,
    host: str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that pass `evaluate_documents`, keeping all columns and removing boilerplate from `text`."""
    results = _evaluate_rules(docs, host, thresholds)
    changes = results.filter(~F.col("kept") | (F.size("removed_lines") > 0))
    changes = scratch.save(
        changes.select("text_key", "kept", "removed_lines").distinct()
    )
    keyed_docs = docs.select(
        F.struct("*").alias("row"), _text_key(host).alias("text_key")
    )
    valid_docs = lookup(keyed_docs, changes, ["text_key"], "left").filter(
        F.coalesce("kept", F.lit(True))
    )
    valid_docs = valid_docs.select(
        "row", "removed_lines", F.when(F.col("kept"), F.col("row.text")).alias("text")
    )
    cleaned_docs = annotate(valid_docs, _remove_lines, "text string", ["removed_lines"])
    row = F.col("row").withField("text", F.coalesce("text", "row.text"))
    return cleaned_docs.select(row.alias("row")).select("row.*")


def _text_key(host: str):
    """Build a 96-bit join key by hashing the host and text. Unlike an id, it is never null or ambiguous."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return F.struct(
        F.xxhash64(F.xxhash64(host), text).alias("hash"),
        F.crc32(text).alias("checksum"),
    )


def _evaluate_rules(
    docs: DataFrame, host: str, thresholds: QualityThresholds
) -> DataFrame:
    keyed_docs = docs.select(
        "doc_id",
        "text",
        F.xxhash64(host).alias("host"),
        _text_key(host).alias("text_key"),
    )
    profiles = scratch.save(
        annotate(keyed_docs, _profile_texts, _PROFILE_SCHEMA).drop("text")
    ).rows
    texts = scratch.save(
        profiles.select("text_key", "host", "lines", "line_words").distinct()
    )
    removals = scratch.save(
        _find_lines_to_remove(
            texts.rows, _find_boilerplate_lines(keyed_docs, texts.rows, thresholds)
        )
    )
    texts.discard()

    n_words = F.col("n_words")
    n_removed = F.coalesce("n_removed_words", F.lit(0))
    too_repetitive = (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    base_failed = (n_words < thresholds.min_words) | too_repetitive
    return lookup(
        profiles.select("doc_id", "text_key", *COUNT_COLUMNS),
        removals,
        ["text_key"],
        "left",
    ).select(
        "doc_id",
        *COUNT_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & (n_removed <= thresholds.max_removed_share * n_words)).alias(
            "kept"
        ),
        n_removed.alias("n_removed_words"),
        F.coalesce("removed_lines", F.array()).alias("removed_lines"),
        "text_key",
    )


def _find_boilerplate_lines(
    keyed_docs: DataFrame, texts: DataFrame, thresholds: QualityThresholds
) -> scratch.MaterializedTable:
    """Find (`host`, `line`) pairs shared by too many documents. Only texts with a frequent line are compared."""

    def find_frequent_lines(doc_lines: DataFrame) -> scratch.MaterializedTable:
        counts = doc_lines.groupBy("host", "line").count()
        return scratch.save(
            counts.filter(F.col("count") > thresholds.max_line_texts).drop("count")
        )

    text_id = F.xxhash64("text_key").alias("doc_id")
    non_blank_lines = F.filter("lines", lambda _, i: F.col("line_words")[i] > 0)
    doc_lines = texts.select(
        text_id, "host", F.explode(F.array_distinct(non_blank_lines)).alias("line")
    )
    frequent_lines = find_frequent_lines(doc_lines)
    if not frequent_lines.n_rows:
        return frequent_lines
    doc_lines = scratch.save(
        lookup(doc_lines, frequent_lines, ["host", "line"], "left_semi")
    ).rows
    candidates = select_texts_by_id(
        keyed_docs.select(text_id, "text"),
        scratch.save(doc_lines.select("doc_id").distinct()),
    )
    duplicates = scratch.save(
        find_duplicate_classes(candidates)
        .filter(F.col("doc_id") != F.col("class_id"))
        .distinct()
    )
    class_lines = lookup(doc_lines, duplicates, ["doc_id"], "left").select(
        "host", "line", F.coalesce("class_id", "doc_id")
    )
    return find_frequent_lines(class_lines.distinct())


def _find_lines_to_remove(
    texts: DataFrame, boilerplate: scratch.MaterializedTable
) -> DataFrame:
    """Return the boilerplate line indices and word count for each distinct text that contains boilerplate."""
    lines = texts.select(
        "text_key", "host", F.posexplode(F.arrays_zip("lines", "line_words"))
    )
    lines = lines.select(
        "text_key", "host", "pos", F.col("col.lines").alias("line"), "col.line_words"
    )
    return (
        lookup(
            lines.filter(F.col("line_words") > 0),
            boilerplate,
            ["host", "line"],
            "left_semi",
        )
        .groupBy("text_key")
        .agg(
            F.array_sort(F.collect_list("pos")).alias("removed_lines"),
            F.sum("line_words").alias("n_removed_words"),
        )
    )


def _profile_texts(texts: list[bytes]) -> tuple:
    words = TokenizedTexts(texts)
    line_hashes, line_words = zip(*map(_hash_lines, texts))
    return (
        words.counts,
        [len(text.translate(None, _SPACE_AND_CONTINUATION_BYTES)) for text in texts],
        [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        [_count_repeated_lines(text) for text in texts],
        words.count(words.repeated(words.hashes(), REPEAT_WINDOW)),
        line_hashes,
        line_words,
    )


def _count_repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _hash_lines(text: bytes) -> tuple[np.ndarray, list[int]]:
    """Return the hash and word count of each normalised line."""
    lines = [
        line.split()
        for line in decode(text)
        .lower()
        .encode()
        .translate(_DIGITS_AS_ZERO)
        .split(b"\n")
    ]
    hashes = np.array(
        [xxh3_64_intdigest(b" ".join(words)) for words in lines], np.uint64
    )
    return hashes.view(np.int64), [len(words) for words in lines]


def _remove_lines(
    texts: list[bytes], numbers_by_text: list[list[int] | None]
) -> tuple[list]:
    def drop_lines(text: bytes, line_numbers: set[int]) -> str:
        return "\n".join(
            line
            for i, line in enumerate(decode(text).split("\n"))
            if i not in line_numbers
        )

    return (
        [
            drop_lines(text, set(numbers)) if numbers else None
            for text, numbers in zip(texts, numbers_by_text)
        ],
    )

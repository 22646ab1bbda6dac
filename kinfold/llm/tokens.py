"""Batch tokenisation with a byte-level BPE loaded from a `tokenizers` file."""

from __future__ import annotations

import json
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from kinfold.errors import InvalidCall
from kinfold.llm.batches import decode
from kinfold.llm.words import expand_group_indices

# The pattern a byte-level pre-tokeniser uses to split text before applying BPE merges.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_IS_WORD_START_BYTE = np.array(
    [
        chr(code).isalnum() if code < 128 else code not in _UNICODE_SPACE_LEAD_BYTES
        for code in range(256)
    ]
)


def load_byte_bpe(path: str) -> tiktoken.Encoding:
    """Load a `tokenizers` file as a tiktoken encoder, which produces the same ids several times faster."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model = spec["model"]
    splitter = spec["pre_tokenizer"] or {}
    is_supported = (
        splitter.get("type") == "ByteLevel"
        and splitter["use_regex"]
        and not splitter["add_prefix_space"]
    )
    if model.get("type") != "BPE" or spec["normalizer"] or not is_supported:
        raise InvalidCall(f"{path} is no plain byte-level BPE")
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    special_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
    if merged_ids != sorted(merged_ids) or any(
        " " in token for token in special_tokens
    ):
        raise InvalidCall(
            f"{path} must number its tokens in merge order, and add none with a space"
        )
    # The file stores printable bytes as is and maps the rest to code points starting at U+0100.
    printable = [code for code in range(33, 256) if chr(code).isprintable()]
    non_printable = [code for code in range(256) if code not in printable]
    codepoint_to_byte = {256 + i: code for i, code in enumerate(non_printable)}
    ranks = {
        token.translate(codepoint_to_byte).encode("latin-1"): rank
        for token, rank in model["vocab"].items()
        if token not in special_tokens
    }
    return tiktoken.Encoding(
        Path(path).name,
        pat_str=BYTE_LEVEL_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


def encode_texts(
    encoder: tiktoken.Encoding, texts: Sequence[bytes]
) -> list[np.ndarray]:
    """Return the token ids of each text. Special tokens in the text are recognised, but none are added.

    Tokens never cross the boundary before a word's leading space, so the texts are split there and
    each distinct segment is encoded only once.
    """
    texts = [decode(text).encode() for text in texts]
    data = b"".join(texts)
    byte_values = np.frombuffer(data, np.uint8)
    text_offsets = np.cumsum([0, *map(len, texts)])
    spaces = np.flatnonzero(byte_values[:-1] == ord(" "))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    spaces = spaces[
        _IS_WORD_START_BYTE[byte_values[spaces + 1]] & ~is_boundary[spaces + 1]
    ]
    is_boundary[spaces] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    segments = pa.Array.from_buffers(
        pa.large_string(), len(boundaries) - 1, buffers
    ).dictionary_encode()
    codes = segments.indices.to_numpy()
    text_starts = np.searchsorted(boundaries, text_offsets)

    ids, id_offsets = _encode_distinct(
        encoder, segments.dictionary, codes[text_starts[text_starts < len(codes)]]
    )
    n_ids = np.diff(id_offsets)[codes]
    segment_indices, positions = expand_group_indices(n_ids)
    return np.split(
        ids[id_offsets[codes][segment_indices] + positions],
        np.append(0, n_ids.cumsum())[text_starts[1:-1]],
    )


def _encode_distinct(
    encoder: tiktoken.Encoding,
    segments: pa.LargeStringArray,
    text_start_codes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all segments and each segment's offset into them.

    Segments are encoded together, except that each segment that starts a text (`text_start_codes`)
    begins a new encoder call, because it has no leading space to separate it from the previous one.
    """
    if not len(segments):
        return np.zeros(0, np.uint32), np.zeros(1, np.int64)
    offsets = np.frombuffer(segments.buffers()[1], np.int64, len(segments) + 1)
    data = segments.buffers()[2].to_pybytes()
    chunk_offsets = offsets[np.union1d(text_start_codes, [len(segments)])]
    chunks = (
        data[start:end].decode() for start, end in zip(chunk_offsets, chunk_offsets[1:])
    )
    ids = np.concatenate(
        [encoder.encode_to_numpy(text, allowed_special="all") for text in chunks]
    )
    token_sizes = np.bincount(ids)
    used_ids = np.flatnonzero(token_sizes)
    token_sizes[used_ids] = [
        len(token) for token in encoder.decode_tokens_bytes(used_ids.tolist())
    ]
    return ids, np.searchsorted(token_sizes[ids].cumsum(), offsets, "right")

"""Tokenization and exact token counts with a byte-level BPE vocabulary."""

import base64
import os
import re
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from ticketrail.llm.support.arrays import run_offsets, slices_by_size
from ticketrail.llm.support.tasks import iter_text_chunks

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern that splits a text before the BPE merges are applied.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CHUNK_BYTES = 12 << 20

# The split pattern overflows the tokenizer's stack on a very long run of whitespace.
MAX_WHITESPACE_RUN = 4096
_LONG_WHITESPACE_PATTERN = re.compile(rf"(?<!\s)\s{{{MAX_WHITESPACE_RUN + 1},}}")

# Lookup table of the bytes that can start a whitespace character in UTF-8.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read a tiktoken rank file, defaulting to `DEFAULT_VOCABULARY` in the `TOKENIZER_DIR` directory."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Give the path of a rank file, or set TOKENIZER_DIR.")
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, file.read_bytes().splitlines())
    }


def build_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    """Build a tokenizer that treats special-token strings as ordinary text."""
    return tiktoken.Encoding(
        "corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encode_text(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Tokenize a text, splitting whitespace runs every `MAX_WHITESPACE_RUN` characters without dropping any."""
    if len(text) <= MAX_WHITESPACE_RUN:
        return encoding.encode_ordinary(text)
    split_offsets = [
        offset
        for run in _LONG_WHITESPACE_PATTERN.finditer(text)
        for offset in range(*run.span(), MAX_WHITESPACE_RUN)[1:]
    ]
    segments = (
        text[start:stop] for start, stop in pairwise([0, *split_offsets, len(text)])
    )
    return [
        token for segment in segments for token in encoding.encode_ordinary(segment)
    ]


def token_count(text: Column | str, vocabulary: str | None = None) -> Column:
    """Return the number of tokens in a text, or 0 for null. Only the driver needs the vocabulary file."""
    ranks = read_ranks(vocabulary)

    def count_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = build_encoding(ranks)
        for texts in batches:
            chunks = slices_by_size(pc.binary_length(texts).to_numpy(), CHUNK_BYTES)
            yield pa.array(
                np.concatenate(
                    [
                        _count_tokens(texts[chunk].to_pylist(), encoding)
                        for chunk in chunks
                    ]
                )
            )

    return F.arrow_udf(count_batches, "long")(
        F.coalesce(text, F.lit("")).cast("binary")
    )


def token_ids(text: Column | str, vocabulary: str | None = None) -> Column:
    """Return the token IDs of a text, followed by the end-of-text token (the first ID after the vocabulary)."""
    ranks = read_ranks(vocabulary)

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = build_encoding(ranks)
        for batch in batches:
            texts = (text for _, chunk in iter_text_chunks(batch) for text in chunk)
            encoded = [
                np.array([*encode_text(encoding, text), encoding.n_vocab], np.int32)
                for text in texts
            ]
            yield pa.array(encoded, pa.list_(pa.int32()))

    return F.arrow_udf(encode_batches, "array<int>")(text)


def _count_tokens(texts: list[bytes], encoding: tiktoken.Encoding) -> np.ndarray:
    """Count the tokens in each text, encoding each distinct segment only once.

    The space before a word always starts a new token, so splitting texts there does not change the counts.
    """
    text_bytes = np.frombuffer(b"".join([*texts, b"\0"]), np.uint8)
    text_offsets = run_offsets(np.array([len(text) for text in texts]))
    is_boundary = text_bytes == ord(" ")
    space_offsets = np.flatnonzero(is_boundary)
    is_boundary[space_offsets] = ~_IS_WHITESPACE_LEAD_BYTE[
        text_bytes[space_offsets + 1]
    ]
    is_boundary[text_offsets] = True
    split_offsets = np.flatnonzero(is_boundary)

    buffers = [None, pa.py_buffer(split_offsets), pa.py_buffer(text_bytes)]
    segments = pa.Array.from_buffers(
        pa.large_binary(), len(split_offsets) - 1, buffers
    ).dictionary_encode()
    distinct_segments = (
        segment.decode(errors="replace") for segment in segments.dictionary.to_pylist()
    )
    token_counts = np.fromiter(
        map(len, map(partial(encode_text, encoding), distinct_segments)), np.int64
    )
    return np.diff(
        run_offsets(token_counts[segments.indices.to_numpy()])[
            np.searchsorted(split_offsets, text_offsets)
        ]
    )

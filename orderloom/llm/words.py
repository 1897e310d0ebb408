"""Vectorised tokenisation, hashing and shingling that avoids a Python object per word."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from orderloom.llm.arrays import (
    run_start_mask,
    uint64_windows,
    concat_ranges,
    mix64,
    rolling_hashes,
)

WHITE_SPACE = b" \t\n\v\f\r"
ASCII_PUNCTUATION = bytes(code for code in range(128) if not chr(code).isalnum())

_LOWER_CASE = bytes(range(256)).lower()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and concatenated UTF-8 bytes of ``texts``, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def split_words(texts: pa.Array, separators: bytes) -> pa.LargeListArray:
    """Split each text into words on ASCII ``separators``, lowercasing ASCII letters only."""
    text_offsets, data = text_bytes(texts)
    raw = data.tobytes()
    in_word = np.frombuffer(
        raw.translate(bytes(b not in separators for b in range(256))), bool
    )
    continues_word = np.zeros(len(raw) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])

    word_offsets = np.cumulative_sum(ends - starts + 1, include_initial=True)
    buffers = [
        None,
        pa.py_buffer(word_offsets),
        pa.py_buffer(raw.translate(_LOWER_CASE, separators)),
    ]
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
    return pa.LargeListArray.from_arrays(np.searchsorted(starts, text_offsets), words)


def word_hashes(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each word. Words must be non-empty."""
    offsets, data = text_bytes(words)
    block_counts = (np.diff(offsets) + 7) // 8
    block_starts = np.repeat(offsets[:-1], block_counts) + 8 * concat_ranges(
        0, block_counts
    )
    remaining_bytes = np.repeat(offsets[1:], block_counts) - block_starts
    excess_bits = (8 * np.maximum(8 - remaining_bytes, 0)).astype(np.uint64)
    blocks = uint64_windows(data)[block_starts] << excess_bits >> excess_bits
    block_hashes = mix64(blocks ^ mix64(remaining_bytes.astype(np.uint64)))
    return np.add.reduceat(block_hashes, np.cumsum(block_counts) - block_counts)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles of ``width`` words as sorted 64-bit hashes.

    A text shorter than ``width`` words produces one shingle, or none if it has no words.
    """
    words = split_words(texts, WHITE_SPACE)
    hashes = word_hashes(words.values)
    shingles = rolling_hashes(hashes, width).view(np.int64)
    for start, end in pairwise(words.offsets.to_numpy().tolist()):
        if end - start < width:
            yield rolling_hashes(hashes[start:end], end - start).view(np.int64)
        else:
            sorted_shingles = np.sort(shingles[start : end - width + 1])
            yield sorted_shingles[run_start_mask(sorted_shingles)]

"""Vectorized word splitting and hashing for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cytotally.llm.batches import (
    read_uint64_at,
    sizes_to_offsets,
    concat_ranges,
    utf8_bytes,
)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB


class WordSpans(NamedTuple):
    """Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has the words ``bounds[t]:bounds[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def find_words(texts: pa.Array) -> WordSpans:
    """Split texts on ASCII whitespace."""
    data, text_offsets = utf8_bytes(texts)
    in_word = np.concatenate(
        [[False], (data != 0x20) & ((data < 0x09) | (data > 0x0D)), [False]]
    )
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(is_boundary & in_word[1:])
    ends = np.flatnonzero(is_boundary & in_word[:-1])
    return WordSpans(data, starts, ends, np.searchsorted(starts, text_offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values = (values ^ (values >> 27)) * _SECOND_MULTIPLIER
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span. Spans must be non-empty."""
    num_chunks = (ends - starts + 7) >> 3
    chunk_starts = np.repeat(starts, num_chunks) + 8 * concat_ranges(0, num_chunks)
    remaining_bytes = (np.repeat(ends, num_chunks) - chunk_starts).view(np.uint64)
    chunks = read_uint64_at(data, chunk_starts) << (
        64 - 8 * np.minimum(remaining_bytes, 8)
    )
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(mix64(chunks + remaining_bytes * _GOLDEN))]
    )
    return np.diff(prefix_sums[sizes_to_offsets(num_chunks)])


def hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each ``width``-word shingle of one text. A shorter text yields one shingle, or none if it has no words."""
    width = max(1, min(width, len(word_hashes)))
    num_shingles = len(word_hashes) - width + 1
    combined = word_hashes[:num_shingles]
    for offset in range(1, width):
        combined = combined * _GOLDEN + word_hashes[offset : offset + num_shingles]
    return mix64(combined)

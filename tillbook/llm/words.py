"""Vectorized word splitting and hashing for text columns."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from tillbook.llm.arrays import flatten

# The SplitMix64 finalizer's multipliers, and the generator's odd increment.
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_POLYNOMIAL_HASH_BASE = 0x9E3779B97F4A7C15

_MAX_SHORT_SPAN_BYTES = 32
# Hashing batch size, chosen to keep temporary arrays in the CPU cache.
_HASHES_PER_STEP = 2**14


class WordSpans(NamedTuple):
    """Word spans for a batch of texts, delimited by ASCII whitespace.

    ``edges`` (text boundaries), ``starts`` and ``stops`` (word boundaries) are byte offsets into
    ``content``. ``offsets`` gives the range of word indices for each text.
    """

    content: np.ndarray
    edges: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.content, self.starts, self.stops)


def split_words(texts: pa.Array) -> WordSpans:
    """Split a text column into words on ASCII whitespace."""
    content, text_offsets = flatten(texts)
    is_space = (content == 0x20) | ((content >= 0x09) & (content <= 0x0D))
    starts, stops = find_true_runs(~is_space, text_offsets)
    return WordSpans(
        content, text_offsets, starts, stops, np.searchsorted(starts, text_offsets)
    )


def find_true_runs(
    mask: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and stops of runs of true values, splitting runs at ``boundaries``."""
    is_boundary = np.ones(len(mask) + 1, bool)
    is_boundary[1:-1] = mask[1:] != mask[:-1]
    is_boundary[boundaries] = True
    return (
        np.flatnonzero(is_boundary[:-1] & mask),
        np.flatnonzero(is_boundary[1:] & mask) + 1,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_MULTIPLIERS[0])
    values = (values ^ (values >> 27)) * np.uint64(_MIX_MULTIPLIERS[1])
    return values ^ (values >> 31)


def hash_spans(
    content: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of each byte span. Short spans are vectorized, eight bytes at a time."""
    padded = np.concatenate([content, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(content) + 1, "<u8", padded, strides=1)
    prefix_masks = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
    hashes = np.empty(len(starts), np.uint64)
    for batch_slice in _batch_slices(len(starts)):
        batch_starts = starts[batch_slice]
        lengths = stops[batch_slice] - starts[batch_slice]
        batch_hashes = lengths.astype(np.uint64) * np.uint64(_POLYNOMIAL_HASH_BASE)
        for offset in range(0, _MAX_SHORT_SPAN_BYTES, 8):
            active = np.flatnonzero(lengths > offset) if offset else slice(None)
            mask = prefix_masks.take(lengths[active] - offset, mode="clip")
            batch_hashes[active] = mix64(
                batch_hashes[active]
                ^ (uint64_windows[batch_starts[active] + offset] & mask)
            )
        for i in np.flatnonzero(lengths > _MAX_SHORT_SPAN_BYTES):
            batch_hashes[i] = xxhash.xxh3_64_intdigest(
                content[batch_starts[i] : batch_starts[i] + lengths[i]]
            )
        hashes[batch_slice] = batch_hashes
    return hashes


def hash_sequences(
    hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return a 64-bit polynomial hash of each ``hashes[start:stop]``, in O(1) per sequence."""
    powers = np.cumprod(np.full(len(hashes), _POLYNOMIAL_HASH_BASE, np.uint64))
    inverse_powers = np.cumprod(
        np.full(len(hashes), pow(_POLYNOMIAL_HASH_BASE, -1, 2**64), np.uint64)
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    return mix64((prefix_sums[stops] - prefix_sums[starts]) * inverse_powers[starts])


def hash_ngrams(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Compute ``hash_sequences`` for fixed-length n-grams by repeatedly doubling the window."""
    ngram_hashes = np.empty(max(len(hashes) - length + 1, 0), np.uint64)
    for batch_slice in _batch_slices(len(ngram_hashes)):
        word_hashes = hashes[batch_slice.start : batch_slice.stop + length - 1]
        sums, window_size = word_hashes, 1
        for bit in f"{length:b}"[1:]:
            sums = sums[:-window_size] + sums[window_size:] * np.uint64(
                pow(_POLYNOMIAL_HASH_BASE, window_size, 2**64)
            )
            window_size *= 2
            if bit == "1":
                sums = sums[:-1] + word_hashes[window_size:] * np.uint64(
                    pow(_POLYNOMIAL_HASH_BASE, window_size, 2**64)
                )
                window_size += 1
        ngram_hashes[batch_slice] = mix64(sums)
    return ngram_hashes[starts]


def count_remaining_words(offsets: np.ndarray) -> np.ndarray:
    """For each word, count the words remaining in its text, including the word itself."""
    return np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])


def _batch_slices(count: int) -> Iterator[slice]:
    return (
        slice(start, start + _HASHES_PER_STEP)
        for start in range(0, count, _HASHES_PER_STEP)
    )

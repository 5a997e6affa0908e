"""Prefilter the words that can belong to a passage, using the word n-grams unique to one text.

A passage with k edits matches its source in k + 1 exact segments. No segment can contain an n-gram
that occurs nowhere else, which bounds the number of words that can match with k edits. A common
line surrounded by unrelated words is thus pruned without being compared to its other occurrences.
"""

import math
from itertools import pairwise
from typing import TYPE_CHECKING

import numpy as np

from tillbook.llm.arrays import run_offsets

if TYPE_CHECKING:
    from tillbook.llm.passages import PassageRules

# Process whole texts in chunks of about this many words, so each chunk stays in the CPU cache.
_WORDS_PER_STEP = 2**15


def max_match_lengths(is_shared: np.ndarray, run: int) -> np.ndarray:
    """Return an upper bound on the length of an exact match starting at each word.

    ``is_shared`` marks the n-grams of ``run`` words that also occur elsewhere.
    """
    positions = np.arange(len(is_shared), dtype=np.int32)
    return (
        np.minimum.accumulate(np.where(is_shared, len(positions), positions)[::-1])[
            ::-1
        ]
        - positions
        + (run - 1)
    )


def passage_candidate_mask(
    rules: "PassageRules", max_exact: np.ndarray, remaining_words: np.ndarray
) -> np.ndarray:
    """Return a mask of the words that may be in a passage of up to twice ``core_words``, or its source.

    For each word, ``max_exact`` is the longest possible exact match starting there, and
    ``remaining_words`` is the number of words from there to the end of its text.
    """
    max_exact = np.minimum(max_exact, remaining_words).astype(np.int32)
    text_starts = np.flatnonzero(np.append(1, remaining_words)[:-1] == 1)
    chunk_offsets = [
        *text_starts[run_offsets(text_starts // _WORDS_PER_STEP)[:-1]],
        len(remaining_words),
    ]
    chunk_masks = (
        _compute_candidate_mask(
            rules, max_exact[start:stop], remaining_words[start:stop]
        )
        for start, stop in pairwise(chunk_offsets)
    )
    return np.concatenate([np.empty(0, bool), *chunk_masks])


def range_coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions in any range. ``starts`` must be sorted."""
    stops = np.minimum(np.maximum.accumulate(stops), np.append(starts, size)[1:])
    lengths = np.diff(np.column_stack([starts, stops]).ravel(), prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)


def _compute_candidate_mask(
    rules: "PassageRules", max_exact: np.ndarray, remaining_words: np.ndarray
) -> np.ndarray:
    # Among words whose exact matches end at the same edit, the first has the longest passage. Track
    # only that word, plus the words at which matching resumes after an edit.
    size = len(remaining_words)
    match_ends = np.arange(size) + max_exact
    next_edit = np.where(max_exact < remaining_words, match_ends, size)
    is_tracked = np.zeros(size + 2, bool)
    is_tracked[run_offsets(match_ends)] = is_tracked[next_edit] = is_tracked[
        next_edit + 1
    ] = True
    positions = np.flatnonzero(is_tracked[:size])
    next_edit = is_tracked.cumsum()[next_edit[positions]] - 1
    max_exact = max_exact[positions]
    remaining_words = remaining_words[positions]

    last_word_indices = np.flatnonzero(remaining_words == 1)
    max_matches = max_exact.copy()
    passage_lengths = np.zeros(len(positions), np.int32)
    matches_after_edit = np.zeros(len(positions) + 1, np.int32)
    for num_edits in range(int(2 * rules.core_words * rules.edit_rate) + 1):
        min_matches = (
            max(rules.min_words, math.ceil(num_edits / rules.edit_rate)) - num_edits
        )
        np.add(
            max_matches,
            num_edits,
            out=passage_lengths,
            where=max_matches >= min_matches,
        )
        # An edit consumes either a word of this text or only a word of the other text.
        np.maximum(max_matches[:-1], max_matches[1:], out=matches_after_edit[:-2])
        matches_after_edit[last_word_indices] = max_matches[last_word_indices]
        matches_after_edit.take(next_edit, out=max_matches, mode="clip")
        max_matches += max_exact
    return range_coverage_mask(
        positions, positions + np.minimum(passage_lengths, remaining_words), size
    )

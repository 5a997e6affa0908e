"""Chain and extend exact matches between two texts into approximately matching passages.

Positions are word offsets. Matches that are collinear in both texts are chained, with a gap penalty
for the words in between (Abouelhoda and Ohlebusch 2005). Each chain is then aligned: its gaps are
closed and its ends extended using the diagonal method for edit distance (Ukkonen 1985).
"""

import math
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from typing import NamedTuple

# A matching word scores 1. Chaining penalizes each word skipped in either text, alignment each edit.
GAP_COST = 0.1
EDIT_COST = 3

# Alignment stops after this many edits without improving the best score.
_MAX_EXTRA_EDITS = 8
# Without a run of ``EDIT_COST`` matches the score cannot improve, so it stops within this many words.
_MAX_SCORE_DROP = EDIT_COST * (_MAX_EXTRA_EDITS + 1)


class Match(NamedTuple):
    """A span of a text and the source span that it matches within ``edits`` word edits."""

    start: int
    stop: int
    source_start: int
    source_stop: int
    edits: int = 0

    @property
    def words(self) -> int:
        """The length of the text span in words."""
        return self.stop - self.start


class PrefixMaxTree:
    """A Fenwick tree for prefix maximum queries in logarithmic time."""

    def __init__(self, size: int, min_value):
        self._tree = [min_value] * (size + 1)

    def offer(self, slot: int, value) -> None:
        """Update the 1-based ``slot`` to the maximum of its current value and ``value``."""
        while slot < len(self._tree):
            self._tree[slot] = max(self._tree[slot], value)
            slot += slot & -slot

    def best(self, n: int):
        """Return the maximum value in slots 1 to ``n``."""
        max_value = self._tree[0]
        while n:
            max_value = max(max_value, self._tree[n])
            n -= n & -n
        return max_value


def chains(anchors: Sequence[Match]) -> list[list[Match]]:
    """Group exact matches into collinear chains, highest-scoring chain first.

    A gap's cost separates into one term for the preceding anchor and one for the following anchor.
    A sweep over the text can therefore index finished anchors in a tree by source end position and
    find each anchor's best predecessor with a single query.
    """
    source_stops = sorted({anchor.source_stop for anchor in anchors})
    tree = PrefixMaxTree(len(source_stops), (-math.inf, -1))
    scores = [0.0] * len(anchors)
    predecessors = [None] * len(anchors)
    events = [(a.stop, False, i) for i, a in enumerate(anchors)]
    events += [(a.start, True, i) for i, a in enumerate(anchors)]
    for _, is_start, i in sorted(events):
        anchor = anchors[i]
        if is_start:
            adjusted_score, best_index = tree.best(
                bisect_right(source_stops, anchor.source_start)
            )
            gain = adjusted_score - GAP_COST * (anchor.start + anchor.source_start)
            scores[i], predecessors[i] = anchor.words + max(gain, 0), (
                best_index if gain > 0 else None
            )
        else:
            adjusted_score = scores[i] + GAP_COST * (anchor.stop + anchor.source_stop)
            tree.offer(
                bisect_right(source_stops, anchor.source_stop), (adjusted_score, i)
            )

    unused, result = set(range(len(anchors))), []
    for i in sorted(unused, key=lambda i: -scores[i]):
        chain = []
        while i in unused:
            unused.remove(i)
            chain.append(anchors[i])
            i = predecessors[i]
        if chain:
            result.append(chain[::-1])
    return result


def align_chain(
    chain: Sequence[Match], text: list[int], source: list[int]
) -> Iterator[Match]:
    """Yield the alignments along a chain, splitting it at any gap that cannot be aligned."""

    def extend_left(anchor: Match, start: int, source_start: int) -> Match:
        left_context = (
            text[start : anchor.start][::-1],
            source[source_start : anchor.source_start][::-1],
        )
        words, source_words, edits = extend_alignment(*left_context)
        return anchor._replace(
            start=anchor.start - words,
            source_start=anchor.source_start - source_words,
            edits=edits,
        )

    def extend_right(match: Match, words: int, source_words: int, edits: int) -> Match:
        stop = match.stop + words
        source_stop = match.source_stop + source_words
        return match._replace(
            stop=stop, source_stop=source_stop, edits=match.edits + edits
        )

    match = extend_left(chain[0], 0, 0)
    for anchor in chain[1:]:
        gap = (
            text[match.stop : anchor.start],
            source[match.source_stop : anchor.source_start],
        )
        match = extend_right(match, *extend_alignment(*gap, closing=True))
        if (match.stop, match.source_stop) == (anchor.start, anchor.source_start):
            match = extend_right(match, anchor.words, anchor.words, 0)
        else:
            yield match
            match = extend_left(anchor, match.stop, match.source_stop)
    yield extend_right(
        match, *extend_alignment(text[match.stop :], source[match.source_stop :])
    )


def extend_alignment(
    a: list[int], b: list[int], closing: bool = False
) -> tuple[int, int, int]:
    """Return the best-scoring prefix alignment as (words of ``a``, words of ``b``, edit count).

    When ``closing`` a gap, an alignment that consumes both sequences is preferred to any other.
    """
    prefix_len = 0
    edits = 0
    a_len = len(a)
    b_len = len(b)
    while prefix_len < a_len and prefix_len < b_len and a[prefix_len] == b[prefix_len]:
        prefix_len += 1
    best = (prefix_len, prefix_len, 0)
    best_score = prefix_len
    may_close = closing and max(a_len, b_len) - prefix_len <= _MAX_SCORE_DROP
    if not may_close and set(_early_runs(a[prefix_len:])).isdisjoint(
        _early_runs(b[prefix_len:])
    ):
        return best
    # Maps each diagonal (j - i) to the furthest position in a reachable with the current edit count.
    wavefront = {0: prefix_len}
    while wavefront and edits <= best[2] + _MAX_EXTRA_EDITS:
        next_wavefront = {}
        for diagonal, i in wavefront.items():
            j = i + diagonal
            while i < a_len and j < b_len and a[i] == b[j]:
                i, j = i + 1, j + 1
            if closing and i == a_len and j == b_len:
                return i, j, edits
            if (score := (i + j) / 2 - EDIT_COST * edits) > best_score:
                best, best_score = (i, j, edits), score
            if i < a_len:
                if i >= next_wavefront.get(diagonal - 1, -1):
                    next_wavefront[diagonal - 1] = i + 1
                if j < b_len and i >= next_wavefront.get(diagonal, -1):
                    next_wavefront[diagonal] = i + 1
            if j < b_len and i > next_wavefront.get(diagonal + 1, -1):
                next_wavefront[diagonal + 1] = i
        wavefront, edits = next_wavefront, edits + 1
    return best


def _early_runs(words: list[int]) -> Iterator[tuple[int, ...]]:
    """Return the leading n-grams that could first improve an alignment's score after an edit."""
    return zip(*(words[n:_MAX_SCORE_DROP] for n in range(EDIT_COST)))

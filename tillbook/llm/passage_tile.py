"""Exact passage search over the contexts that contain a given set of seeds, within one task.

Each context with open seeds (seeds not yet removed) is compared with every distinct earlier
context. Two filters prune most candidates without false negatives: a source must contain at least
one word from any set of words larger than the edit budget, and each word missing from the source
costs one edit. The remaining candidates are aligned.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tillbook.llm.arrays import (
    Rows,
    flatten,
    offsets_to_parent_indices,
    unique_with_inverse,
    run_offsets,
    unique_with_counts,
)
from tillbook.llm.chaining import EDIT_COST, Match

if TYPE_CHECKING:
    from tillbook.llm.passages import PassageRules

# Sources are searched in growing batches because the first few often cover all open seeds.
_INITIAL_BATCH_SIZE = 16
_MAX_BATCH_SIZE = 1024
_BOUND_BATCH_SIZE = 128
_ALIGN_BATCH_SIZE = 512
# Number of words that alignments advance between early-termination checks.
_WORDS_PER_STRIDE = 16
_MOST_CELLS_ACCUMULATED = 3000


def search_tile(
    rules: "PassageRules", contexts: pa.Table, keys: Sequence[str] = ()
) -> Rows:
    """Find passages containing open seeds, within one ``part`` of the contexts or between two.

    Multiple tiles, identified by the ``keys`` columns, can be batched into one call. Each tile is
    searched independently.
    """
    index = _TileIndex(rules, contexts, keys)
    return [passage for n in index.hopeful() for passage in index.passages(n)]


def select_required_contexts(
    groups: list, words: pa.Array, first: pa.Array, flags: pa.Array
) -> np.ndarray:
    """Return indices of rows that have an open seed or are a context's first copy in its group."""
    required, seen = [], set()
    rows = zip(groups, words.to_pylist(), first.to_numpy().tolist(), flags.to_pylist())
    for n, (group, context_words, first_seed, is_open) in enumerate(rows):
        key = group, context_words, first_seed, len(is_open)
        if any(is_open) or key not in seen:
            required.append(n)
        seen.add(key)
    return np.array(required, np.int64)


def _expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return every position in the given ranges and the index of the range it belongs to."""
    range_idx = np.arange(len(lengths)).repeat(lengths)
    return (
        np.arange(len(range_idx))
        + (starts + lengths - lengths.cumsum()).repeat(lengths),
        range_idx,
    )


def _narrowest_cost_dtype(largest: int) -> type:
    """Return the narrowest integer dtype for costs up to ``largest``; narrow types add faster."""
    return np.promote_types(np.int16, np.min_scalar_type(-largest - 1)).type


def _propagate_source_skips(row: np.ndarray, max_skips: int) -> None:
    """Apply an in-place rolling minimum that looks back at least ``max_skips`` cells."""
    for power in range(max_skips.bit_length()):
        step = 2**power
        row[step:] = np.minimum(row[step:], row[:-step])


def _prefix_min_inplace(row: np.ndarray) -> None:
    """Compute the prefix minimum in place. Doubling needs more calls but is cheaper per cell."""
    if row.size <= _MOST_CELLS_ACCUMULATED:
        np.minimum.accumulate(row, out=row)
    else:
        _propagate_source_skips(row, len(row) - 1)


class _TileIndex:
    """Each tile's contexts, sorted earliest first, with an inverted index from word to contexts.

    A word gets a different ID in each tile, so contexts from different tiles never match.
    """

    def __init__(self, rules: "PassageRules", contexts: pa.Table, keys: Sequence[str]):
        sort_keys = [
            (name, "ascending")
            for name in (*keys, "doc_id", "address", "start", "first")
        ]
        contexts = contexts.sort_by(sort_keys)
        tile_ids = offsets_to_parent_indices(
            run_offsets(
                np.zeros(len(contexts)), *(contexts[k].to_numpy() for k in keys)
            )
        )
        required = select_required_contexts(
            tile_ids.tolist(), *contexts.select(["words", "first", "is_open"])
        )
        contexts, tile_ids = contexts.take(required), tile_ids[required]
        self._rules = rules
        self._count = len(contexts)
        self._ids = contexts["doc_id"]
        self._addresses, self._starts, self._parts, self._first_seeds = (
            contexts[name].to_numpy() for name in ("address", "start", "part", "first")
        )

        hashes, self._offsets = flatten(contexts["words"].combine_chunks(), np.uint32)
        tile_tags = np.repeat(
            tile_ids << (32 - int(tile_ids[-1]).bit_length()), np.diff(self._offsets)
        )
        _, self._words = unique_with_inverse(
            hashes.astype(np.uint64) << 32 | tile_tags.view(np.uint64)
        )
        postings = np.sort(
            self._words.astype(np.int64) << 32
            | offsets_to_parent_indices(self._offsets)
        )
        self._postings = postings[run_offsets(postings)[:-1]]
        self._holders = self._postings.astype(np.int32)
        self._firsts = run_offsets(self._postings >> 32)[:-1]
        self._slots = np.zeros(len(self._firsts), np.int32)

        is_open, seed_offsets = flatten(contexts["is_open"].combine_chunks(), bool)
        open_idx = np.flatnonzero(is_open)
        self._open_offsets = np.searchsorted(open_idx, seed_offsets)
        self._open = (
            open_idx
            + (self._first_seeds - seed_offsets[:-1])[
                offsets_to_parent_indices(self._open_offsets)
            ]
        )
        self._seeds_from = self._offsets[:-1] + self._first_seeds
        self._seed_counts = np.diff(seed_offsets)

        self._tile_starts = run_offsets(tile_ids)[tile_ids]
        is_other_part = self._parts != self._parts[self._tile_starts]
        self._is_one_part = (np.bincount(tile_ids, is_other_part) == 0)[tile_ids]
        doc_offsets = run_offsets(tile_ids, self._addresses)
        self._earlier = doc_offsets[offsets_to_parent_indices(doc_offsets)]

    def hopeful(self) -> Iterator[int]:
        """Yield open contexts that could have a passage if all earlier contexts were one source."""
        rules = self._rules
        earliest_context = self._holders[self._firsts]
        open_rows = np.flatnonzero(
            np.diff(self._open_offsets) * (self._earlier > self._tile_starts)
        )
        for batch_start in range(0, len(open_rows), _BOUND_BATCH_SIZE):
            rows = open_rows[batch_start : batch_start + _BOUND_BATCH_SIZE, None]
            starts = self._offsets[rows]
            lengths = self._offsets[rows + 1] - self._offsets[rows]
            positions = np.arange(lengths.max())
            missing = (
                earliest_context.take(self._words.take(starts + positions, mode="clip"))
                >= self._earlier[rows]
            )
            missing |= positions >= lengths
            invalid_start = missing | (
                positions > self._open[self._open_offsets[rows + 1] - 1]
            )
            invalid_end = missing | (
                positions < self._open[self._open_offsets[rows]] + rules.seed_words - 1
            )
            slack = self._spare_edits(missing, positions, invalid_start, invalid_end)
            yield from rows[slack >= 0, 0].tolist()

    def passages(self, n: int) -> Iterator[dict]:
        """Yield passages of context ``n`` until its open seeds are covered or no sources remain."""
        text = self._words[self._offsets[n] : self._offsets[n + 1]]
        seeds = self._open[self._open_offsets[n] : self._open_offsets[n + 1]]
        sources = self._with_rare_words(text, seeds, n)
        batch_size = _INITIAL_BATCH_SIZE
        if not self._is_one_part[n]:
            sources = sources[self._parts[sources] != self._parts[n]]
        while len(sources) and len(seeds):
            batch = self._with_most_words(text, seeds, sources[:batch_size])
            sources = sources[batch_size:]
            batch_size = min(4 * batch_size, _MAX_BATCH_SIZE)
            for source, match in (
                self._aligned(text, seeds, batch) if len(batch) else ()
            ):
                uncovered = (seeds < match.start) | (
                    seeds + self._rules.seed_words > match.stop
                )
                if not uncovered.all():
                    seeds = seeds[uncovered]
                    base_offsets = np.repeat(
                        [self._starts[n], self._starts[source], 0], [2, 2, 1]
                    )
                    yield dict(
                        zip(Match._fields, (base_offsets + match).tolist()),
                        address=int(self._addresses[n]),
                        source=int(self._addresses[source]),
                        source_id=self._ids[source].as_py(),
                    )
                if not len(seeds):
                    return

    def _spare_edits(
        self,
        missing: np.ndarray,
        seeds: np.ndarray,
        invalid_start: np.ndarray | None = None,
        invalid_end: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the largest remaining edit budget for each row of the ``missing`` word mask.

        The maximum is taken over spans of at least ``min_words`` words that overlap the seed range.
        ``invalid_start`` and ``invalid_end`` mark the words that cannot start or end a span.
        """
        min_words = self._rules.min_words
        num_words = missing.shape[1]
        first_stop = max(min_words, seeds[0] + self._rules.seed_words)
        if num_words < first_stop:
            return np.full(len(missing), -np.inf)
        num_starts = min(seeds[-1], num_words - min_words) + 1
        prefix_slack = np.zeros((len(missing), num_words + 1))
        np.cumsum(self._rules.edit_rate - missing, axis=1, out=prefix_slack[:, 1:])
        start_slack = prefix_slack[:, :num_starts]
        stop_slack = prefix_slack[:, first_stop:]
        if invalid_start is not None:
            start_slack = np.where(invalid_start[:, :num_starts], np.inf, start_slack)
            stop_slack = np.where(invalid_end[:, first_stop - 1 :], -np.inf, stop_slack)
        latest_starts = np.arange(first_stop - min_words, num_words + 1 - min_words)
        min_start_slack = np.minimum.accumulate(start_slack, axis=1).take(
            latest_starts, axis=1, mode="clip"
        )
        return (stop_slack - min_start_slack).max(axis=1)

    def _with_rare_words(
        self, text: np.ndarray, seeds: np.ndarray, n: int
    ) -> np.ndarray:
        """Return earlier contexts that share enough of the text's rarest words to be a source."""
        posting_starts = self._firsts[text]
        earlier_stop = self._earlier[n]
        frequencies = (
            np.searchsorted(self._postings, text.astype(np.int64) << 32 | earlier_stop)
            - posting_starts
        )
        thresholds = (
            2 ** np.arange(int(earlier_stop - self._tile_starts[n]).bit_length() + 1)
            - 1
        )
        slack = self._spare_edits(frequencies <= thresholds[:, None], seeds)
        # Probe more words than strictly needed so a source must match more than it would by chance.
        level = min(np.argmax(slack < 0) + 2, len(thresholds) - 1)
        is_rare = frequencies <= thresholds[level]
        sources, match_counts = unique_with_counts(
            self._holders[
                _expand_ranges(posting_starts[is_rare], frequencies[is_rare])[0]
            ]
        )
        return sources[match_counts + slack[level] >= 0]

    def _with_most_words(
        self, text: np.ndarray, seeds: np.ndarray, sources: np.ndarray
    ) -> np.ndarray:
        """Return the sources whose missing words fit the edit budget of some span of the text."""
        starts = self._offsets[sources]
        positions, source_idx = _expand_ranges(
            starts, self._offsets[sources + 1] - starts
        )
        self._slots[text] = np.arange(1, len(text) + 1)
        missing = np.ones((len(sources), len(text) + 1), bool)
        missing[source_idx, self._slots[self._words[positions]]] = False
        missing = missing[:, self._slots[text]]
        self._slots[text] = 0
        return sources[self._spare_edits(missing, seeds, missing, missing) >= 0]

    def _most_matches(self, text: np.ndarray, sources: np.ndarray) -> int:
        """Return the size of the largest multiset intersection of the text with any source."""
        unique_words, text_counts = unique_with_counts(text)
        starts = self._offsets[sources]
        width = len(unique_words) + 1
        positions, source_idx = _expand_ranges(
            starts, self._offsets[sources + 1] - starts
        )
        self._slots[unique_words] = np.arange(1, width)
        bins = source_idx * width + self._slots[self._words[positions]]
        self._slots[unique_words] = 0
        source_counts = np.bincount(bins, minlength=len(sources) * width).reshape(
            -1, width
        )
        return np.minimum(source_counts[:, 1:], text_counts).sum(axis=1).max()

    def _longest(self, text: np.ndarray, sources: np.ndarray) -> np.ndarray:
        """Return an upper bound on passage length per source, from its best local alignment.

        The alignment scores +4 per word of the text and -5 per edit.
        """
        rules = self._rules
        starts = self._offsets[sources]
        stops = self._offsets[sources + 1]
        index = starts + np.arange((stops - starts).max())[:, None]
        source_words = np.where(index < stops, self._words.take(index, mode="clip"), -1)
        cost_dtype = _narrowest_cost_dtype(
            5 * (len(text) + len(source_words) + rules.core_words)
        )
        # Each cell stores its cost minus 5 per preceding source word, so skips need no addition.
        skip_costs = 5 * np.arange(len(source_words) + 1, dtype=cost_dtype)[
            :, None
        ].repeat(len(sources), axis=1)
        doublings = int(rules.core_words * rules.edit_rate).bit_length()
        padding = 2**doublings
        padded = np.full(
            (2, padding + len(skip_costs), len(sources)),
            np.iinfo(cost_dtype).max,
            cost_dtype,
        )
        rows = padded[:, padding:]
        skip_views = [
            (rows[n % 2], padded[n % 2, padding - 2**n : -(2**n)], rows[1 - n % 2])
            for n in range(doublings)
        ]
        row = rows[doublings % 2]
        next_row = rows[0]
        restart_costs = 1 - skip_costs
        best_costs = -skip_costs
        row[:], diag_from, diag_to, prev_word = (
            best_costs,
            next_row[:-1],
            next_row[1:],
            None,
        )
        self._slots[source_words[index < stops]] = 1
        shared_positions = np.flatnonzero(self._slots[text])
        self._slots[source_words] = 0
        for word, distance in zip(
            text[shared_positions].tolist(),
            np.diff(shared_positions, prepend=-1).tolist(),
        ):
            if word != prev_word:
                gains = (source_words == word) * cost_dtype(5) + cost_dtype(5)
                prev_word = word
            # A word missing from every source costs one edit, even if it replaces a source word.
            if distance > 1:
                row += skip_costs
                _propagate_source_skips(row, distance - 1)
                row -= skip_costs
            np.minimum(row + distance, restart_costs, out=next_row)
            np.minimum(diag_to, diag_from - gains, out=diag_to)
            for current, shifted, output in skip_views:
                np.minimum(current, shifted, out=output)
            np.minimum(best_costs, row, out=best_costs)
        max_lengths = -(best_costs + skip_costs).min(axis=0) / max(
            4 - 5 * rules.edit_rate, 1e-9
        )
        return max_lengths.clip(max=rules.core_words).astype(int)

    def _aligned(
        self, text: np.ndarray, seeds: np.ndarray, sources: np.ndarray
    ) -> Iterator[tuple[int, Match]]:
        """Yield the best passage, if any, for each run of seeds shared with a source."""
        rules = self._rules
        seed_len = self._rules.seed_words
        source_seeds, source_idx = _expand_ranges(
            self._seeds_from[sources], self._seed_counts[sources]
        )
        is_match = np.ones((len(source_seeds), len(seeds)), bool)
        for offset in range(seed_len):
            is_match &= self._words[source_seeds + offset, None] == text[seeds + offset]
        is_consecutive = (np.diff(source_idx) == 0)[:, None] & (np.diff(seeds) == 1)
        is_match[1:, 1:] &= ~(is_match[:-1, :-1] & is_consecutive)
        pairs = np.argwhere(is_match)
        max_lengths = np.full(len(source_seeds), rules.core_words)
        # Periodic texts match on many diagonals, so an extra bound covering all of them pays off.
        if len(pairs) > _INITIAL_BATCH_SIZE * len(sources):
            if self._most_matches(text, sources) < rules.min_words * (
                1 - rules.edit_rate
            ):
                return
            max_lengths = self._longest(text, sources)[source_idx]
            pairs = pairs[max_lengths[pairs[:, 0]] >= rules.min_words]
            pairs = pairs[np.argsort(-max_lengths[pairs[:, 0]], kind="stable")]
        batch_bounds = {
            0,
            *range(_INITIAL_BATCH_SIZE, len(pairs), _ALIGN_BATCH_SIZE),
            len(pairs),
        }
        for batch_start, batch_stop in pairwise(sorted(batch_bounds)):
            source_seed_idx, text_seed_idx = pairs[batch_start:batch_stop].T
            text_pos = seeds[text_seed_idx]
            source_pos = source_seeds[source_seed_idx]
            source = sources[source_idx[source_seed_idx]]
            diagonal_edits = self._extensions(
                text,
                text_pos,
                source_pos,
                source,
                int(max_lengths[source_seed_idx].max()),
            )
            edits, main_diagonal = (
                diagonal_edits.min(axis=3).astype(int),
                diagonal_edits.shape[3] // 2,
            )
            steps = np.arange(edits.shape[2])
            left_slack, right_slack = rules.edit_rate * steps - edits
            best_right_slack = np.maximum.accumulate(right_slack[:, ::-1], axis=1)[
                :, ::-1
            ]
            slack = (
                left_slack
                + best_right_slack[:, (rules.min_words - seed_len - steps).clip(min=0)]
            )
            for n in np.flatnonzero(
                slack.max(axis=1) + rules.edit_rate * seed_len >= 0
            ):
                left_lens, right_lens = (
                    np.flatnonzero(side[n] <= 2 * main_diagonal + 2) for side in edits
                )
                lengths = left_lens[:, None] + seed_len + right_lens
                cost = edits[0, n, left_lens, None] + edits[1, n, right_lens]
                is_valid = (lengths >= rules.min_words) & (
                    cost <= rules.edit_rate * lengths
                )
                score = np.where(is_valid, lengths - EDIT_COST * cost, -np.inf)
                best = np.unravel_index(score.argmax(), score.shape)
                left = left_lens[best[0]]
                right = right_lens[best[1]]
                length_diffs = (
                    diagonal_edits[(0, 1), n, (left, right)].argmin(axis=1)
                    - main_diagonal
                )
                seed_start = source_pos[n] - self._offsets[source[n]]
                source_span = (
                    seed_start - left - length_diffs[0],
                    seed_start + seed_len + right + length_diffs[1],
                )
                yield source[n], Match(
                    text_pos[n] - left,
                    text_pos[n] + seed_len + right,
                    *source_span,
                    cost[best]
                )

    def _extensions(
        self,
        text: np.ndarray,
        at: np.ndarray,
        source_pos: np.ndarray,
        source: np.ndarray,
        max_length: int,
    ) -> np.ndarray:
        """Compute banded edit distances for extending each seed up to a matching word.

        The result is indexed by direction (left, right), seed, number of text words, and diagonal.
        Extensions that do not end on a matching word get a value above the edit budget. On the
        middle diagonal the source has as many words as the text; on the next it has one more.
        """
        rules = self._rules
        seed_len = self._rules.seed_words
        max_edits = int(max_length * rules.edit_rate)
        min_steps = max(rules.min_words - seed_len, 1)
        steps_to_edge = int(max(at.max(), len(text) - seed_len - at.min()))
        max_steps = max(min(max_length - seed_len, steps_to_edge), min_steps)

        def gather_flanks(words, seed, start, stop, steps, fill_value) -> np.ndarray:
            index = np.stack(
                [seed - 1 - steps[:, None], seed + seed_len + steps[:, None]], axis=1
            )
            in_bounds = (index >= start) & (index < stop) & (steps >= 0)[:, None, None]
            return np.where(
                in_bounds, words.take(index, mode="clip"), fill_value
            ).reshape(len(steps), -1)

        source_bounds = self._offsets[source], self._offsets[source + 1]
        text_flanks = gather_flanks(text, at, 0, len(text), np.arange(max_steps), -1)
        source_flanks = gather_flanks(
            self._words,
            source_pos,
            *source_bounds,
            np.arange(-max_edits, max_steps + max_edits),
            -2
        )
        band_width = 2 * max_edits + 1
        sentinel = 2 * max_edits + 3
        bands = sliding_window_view(source_flanks, band_width, axis=0).transpose(
            0, 2, 1
        )
        # Each cell stores its edits plus the number of later diagonals, so skipping source words
        # needs no addition.
        cost_dtype = np.min_scalar_type(2 * sentinel + max_steps).type
        diagonal = np.arange(band_width)[:, None].repeat(text_flanks.shape[1], axis=1)
        diagonal_bias = diagonal[::-1].astype(cost_dtype)
        rows = np.empty((_WORDS_PER_STRIDE + 1, *diagonal_bias.shape), cost_dtype)
        rows[0] = (
            np.where(diagonal < max_edits, sentinel, diagonal - max_edits)
            + diagonal_bias
        )
        end_edits = np.full((max_steps + 1, *diagonal_bias.shape), sentinel, cost_dtype)
        end_edits[0, max_edits], steps_done, deletion_cost = 0, 0, cost_dtype(2)
        while steps_done < max_steps:
            stride = slice(steps_done, steps_done + _WORDS_PER_STRIDE)
            mismatches = np.not_equal(
                text_flanks[stride, None], bands[stride], order="C"
            ).astype(cost_dtype)
            for row, next_row, substitution_cost in zip(rows, rows[1:], mismatches):
                np.add(row, substitution_cost, out=next_row)
                np.minimum(next_row[:-1], row[1:] + deletion_cost, out=next_row[:-1])
                _prefix_min_inplace(next_row)
            edits = rows[: len(mismatches)] - diagonal_bias
            valid_steps = np.count_nonzero(edits.min(axis=(1, 2)) <= max_edits)
            end_edits[steps_done + 1 : steps_done + 1 + valid_steps] = np.maximum(
                edits, mismatches * cost_dtype(sentinel)
            )[:valid_steps]
            steps_done, rows[0] = steps_done + valid_steps, rows[len(mismatches)]
            if valid_steps < len(mismatches):
                break
        return (
            end_edits[: max(steps_done, min_steps) + 1]
            .reshape(-1, band_width, 2, len(at))
            .transpose(2, 3, 0, 1)
        )

"""Subset-sum solver: determine whether zero, one or multiple subsets of prices sum to an amount.

Uses meet-in-the-middle (Horowitz and Sahni 1974): the subset sums of two halves of the prices are
stored in tables, and a match is a pair of entries, one from each. Equal sums share an entry, so
table size is bounded by the amount. If both tables still reach capacity, subsets of the remaining
prices are enumerated and checked against them. This takes longer but needs no extra memory and
stays exact. If the amount exceeds half the total, the solver searches for the complement instead.

With many prices, almost every amount has multiple matches. Finding two is enough to return, so a
cheap heuristic check runs before the full search.
"""

import math
import sys
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import compress
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need tillbook installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MULTIPLE_MATCHES = 2
TABLE_ENTRIES = 2**20

_INITIAL_SEARCH_ENTRIES = 2**16

# The probability of a coincidental match is estimated from sums up to this fraction below target.
_NEARBY_FRACTION = 0.1


class CandidatePrice(NamedTuple):
    """A price in paise. A match must include at least one price with ``is_recent`` set."""

    price: int
    is_recent: bool


class SubsetResult(NamedTuple):
    """Search result, where ``fits`` is the match count: 0, 1 or ``MULTIPLE_MATCHES``.

    A unique match includes the full available count of each candidate price in ``used``.
    """

    fits: int
    used: tuple[CandidatePrice, ...] = ()
    chance_of_luck: float | None = None


def find_subset(
    amount: int, price_counts: Mapping[CandidatePrice, int]
) -> SubsetResult:
    """Search for subsets that sum to ``amount``, using each price up to its available count."""
    price_counts = {
        candidate: count
        for candidate, count in price_counts.items()
        if candidate.price <= amount
    }
    total = sum(candidate.price * count for candidate, count in price_counts.items())
    if total < amount or not any(candidate.is_recent for candidate in price_counts):
        return SubsetResult(0)
    price_gcd = math.gcd(*(candidate.price for candidate in price_counts))
    if amount % price_gcd:
        return SubsetResult(0)

    lots = sorted(
        _split_into_lots(price_counts, amount),
        key=lambda lot: (lot.offer.is_recent, lot.value),
    )
    complement_sum = sum(lot.value for lot in lots) - amount
    target = min(amount, complement_sum)
    selects_paid = amount <= complement_sum
    if target < 0:
        return SubsetResult(0)
    if _plainly_several(lots, amount):
        return SubsetResult(MULTIPLE_MATCHES)
    left = _Sums(target, selects_paid)
    right = _Sums(target, selects_paid)
    remaining_lots = [*lots]
    while remaining_lots and len(smaller := min(left, right, key=len)) < TABLE_ENTRIES:
        smaller.add(remaining_lots.pop())
        if len(left.pairs(right, target, needs_recent=True)) > 1:
            return SubsetResult(MULTIPLE_MATCHES)

    def get_paid_lots(selected: list[_Lot], all_lots: list[_Lot]) -> list[_Lot]:
        return (
            selected
            if selects_paid
            else [*(Counter(all_lots) - Counter(selected)).elements()]
        )

    matches = []
    table_total = sum(lot.value for lot in left.lots + right.lots)
    for selected in _iter_subsets_in_range(
        remaining_lots, target - table_total, target
    ):
        needs_recent = not any(
            lot.offer.is_recent for lot in get_paid_lots(selected, remaining_lots)
        )
        for left_key, right_key in left.pairs(
            right, target - sum(lot.value for lot in selected), needs_recent
        ):
            matches.append(
                get_paid_lots(
                    [*selected, *left.behind(left_key), *right.behind(right_key)], lots
                )
            )
        if len(matches) > 1:
            return SubsetResult(MULTIPLE_MATCHES)
    if not matches:
        return SubsetResult(0)

    used_counts = Counter()
    for lot in matches[0]:
        used_counts[lot.offer] += lot.count
    if any(count < price_counts[candidate] for candidate, count in used_counts.items()):
        return SubsetResult(MULTIPLE_MATCHES)
    range_width = max(math.ceil(_NEARBY_FRACTION * target), 1)
    sum_density = (
        left.count_between(right, target - range_width, target)
        * price_gcd
        / range_width
    )
    return SubsetResult(1, tuple(used_counts), -math.expm1(-sum_density))


class _Lot(NamedTuple):
    offer: CandidatePrice
    count: int

    @property
    def value(self) -> int:
        return self.offer.price * self.count


def _split_into_lots(
    price_counts: Mapping[CandidatePrice, int], amount: int
) -> Iterator[_Lot]:
    """Split each count into lots of 1, 2, 4, ... plus a remainder, which can form any smaller count."""
    for candidate, remaining in price_counts.items():
        size = 1
        while remaining:
            lot = _Lot(candidate, min(size, remaining))
            if lot.value <= amount:
                yield lot
            remaining, size = remaining - lot.count, 2 * size


def _plainly_several(lots: list[_Lot], amount: int) -> bool:
    """Return True if a fast heuristic finds two matches. False is inconclusive.

    Subset sums are densest among the cheapest lots, so only those are tabulated. One recent lot and
    some larger lots are subtracted from the amount to bring it near the midpoint of these sums.
    """
    values = sorted(lot.value for lot in lots)
    min_recent_value = min(lot.value for lot in lots if lot.offer.is_recent)
    values.remove(min_recent_value)
    amount -= min_recent_value
    small_table = large_table = np.zeros(1, np.int64)
    table_total, next_check_size = 0, 256
    for count, value in enumerate(values, 1):
        if value > amount or len(small_table) >= _INITIAL_SEARCH_ENTRIES:
            break
        extended = np.sort(
            np.append(small_table, small_table[small_table <= amount - value] + value),
            kind="stable",
        )
        small_table, large_table = sorted((extended, large_table), key=len)
        table_total += value
        if len(small_table) < next_check_size:
            continue
        remainder = amount
        next_check_size = min(2 * len(small_table), _INITIAL_SEARCH_ENTRIES)
        for larger_value in reversed(values[count:]):
            if 2 * (remainder - larger_value) >= table_total:
                remainder -= larger_value
        complements = remainder - small_table
        if (
            large_table.searchsorted(complements, "right")
            - large_table.searchsorted(complements)
        ).sum() > 1:
            return True
    return False


def _iter_subsets_in_range(
    lots: list[_Lot], min_sum: int, max_sum: int
) -> Iterator[list[_Lot]]:
    """Yield every subset of lots with a total between ``min_sum`` and ``max_sum``, inclusive.

    The search starts near the midpoint, where matches are densest, to detect ambiguity early.
    """
    is_selected = [False] * (len(lots) + 1)
    stack = [(0, False, 0, sum(lot.value for lot in lots))]
    while stack:
        depth, was_included, current_sum, remaining_sum = stack.pop()
        if current_sum > max_sum or current_sum + remaining_sum < min_sum:
            continue
        is_selected[depth] = was_included
        if depth == len(lots):
            yield list(compress(lots, is_selected[1:]))
            continue
        lot_value = lots[depth].value
        prefer_include = current_sum + lot_value <= (max(min_sum, 0) + max_sum) / 2
        for include in (not prefer_include, prefer_include):
            stack.append(
                (
                    depth + 1,
                    include,
                    current_sum + include * lot_value,
                    remaining_sum - lot_value,
                )
            )


class _Sums:
    """Table of subset sums over the selected lots, which are the paid lots or their complement.

    Each key is ``2 * sum``, plus 1 if the paid lots include a recent one. ``trail`` is a
    backpointer: the index of the last lot selected, and the position of the previous backpointer
    in that lot's ``_trails`` array.
    """

    _ENTRY = np.dtype([("key", "i8"), ("ways", "i1"), ("trail", "i4", 2)])

    def __init__(self, limit: int, selects_paid: bool):
        self._limit = limit
        self._picks_paid = selects_paid
        self.lots, self._trails = [], []
        self._entries = np.array([(0, 1, (-1, 0))], self._ENTRY)

    def __len__(self) -> int:
        return len(self._entries)

    def add(self, lot: _Lot) -> None:
        without_lot = self._entries
        with_lot = without_lot[without_lot["key"] >> 1 <= self._limit - lot.value]
        with_lot["key"] += 2 * lot.value
        (with_lot if self._picks_paid else without_lot)["key"] |= lot.offer.is_recent
        entries = np.concatenate([without_lot, with_lot])
        _, first_idx, inverse_idx = np.unique(
            entries["key"], return_index=True, return_inverse=True
        )
        self._entries = entries[first_idx]
        self._entries["ways"] = np.bincount(inverse_idx, entries["ways"]).clip(
            max=MULTIPLE_MATCHES
        )

        new_idx = np.flatnonzero(first_idx >= len(without_lot))
        backpointers = self._entries["trail"]
        self._trails.append(backpointers[new_idx])
        backpointers[new_idx, 0], backpointers[new_idx, 1] = len(self.lots), np.arange(
            len(new_idx)
        )
        self.lots.append(lot)

    def pairs(
        self, other: "_Sums", amount: int, needs_recent: bool
    ) -> list[tuple[int, int]]:
        """Return the key pairs for up to two ways of summing to ``amount`` across both tables."""
        entries, matches = self._entries, []
        for is_recent in (0, 1):
            target_keys = 2 * (amount - (entries["key"] >> 1)) + is_recent
            other_entries = other._nearest(target_keys)
            is_valid = (entries["key"] & 1).astype(bool) | bool(
                is_recent or not needs_recent
            )
            for i in np.flatnonzero((other_entries["key"] == target_keys) & is_valid)[
                :MULTIPLE_MATCHES
            ]:
                matches += [(entries["key"][i], target_keys[i])] * int(
                    entries["ways"][i] * other_entries["ways"][i]
                )
        return matches[:MULTIPLE_MATCHES]

    def count_between(self, other: "_Sums", low: int, high: int) -> int:
        """Count the pairs of sums, one from each table, whose total is in ``[low, high)``."""
        sums = self._entries["key"] >> 1
        other_sums = other._entries["key"] >> 1
        return int(
            (
                other_sums.searchsorted(high - sums)
                - other_sums.searchsorted(low - sums)
            ).sum()
        )

    def behind(self, key: int) -> Iterator[_Lot]:
        """Follow the backpointers to yield the lots that first produced ``key``."""
        lot_idx, position = self._nearest(key)["trail"]
        while lot_idx >= 0:
            yield self.lots[lot_idx]
            lot_idx, position = self._trails[lot_idx][position]

    def _nearest(self, keys):
        return self._entries.take(
            np.searchsorted(self._entries["key"], keys), mode="clip"
        )

"""Pairwise comparison of the bounded number of shingle sets in one Jaccard join task."""

from fractions import Fraction

import numpy as np

_BITS_PER_SHINGLE = 4


def build_bitmap(shingles: np.ndarray, num_bits: int) -> np.ndarray:
    """Build a parity bitmap in which each shingle flips one bit.

    The Hamming distance of two bitmaps is at most the size of their sets' symmetric difference.
    """
    flip_counts = np.bincount((shingles % num_bits).astype(np.intp), minlength=num_bits)
    return np.packbits(flip_counts & 1).view(np.uint64)


class Cell:
    """Sorted shingle sets, indexed by position, with bitmaps that bound their pairwise overlap."""

    def __init__(
        self, shingle_sets: list[np.ndarray], unshared: np.ndarray, threshold: Fraction
    ):
        """``unshared`` counts each set's shingles that occur nowhere else in the corpus."""
        self._sets = shingle_sets
        self._sizes = np.array([len(shingles) for shingles in shingle_sets])
        self._shareable = self._sizes - unshared
        # Minimum overlap of two similar sets, as a fraction of the sum of their sizes.
        self._overlap_share = threshold / (1 + threshold)
        num_bits = max(64, _BITS_PER_SHINGLE << int(self._sizes.max()).bit_length())
        self._bitmaps = np.stack(
            [build_bitmap(shingles, num_bits) for shingles in shingle_sets]
        )

    def is_distant(self, index: int) -> bool:
        """Return whether a set has too many unshared shingles to match any other distant set."""
        return int(self._shareable[index]) < self._overlap_share * 2 * int(
            self._sizes[index]
        )

    def possible_partners(self, index: int, among: np.ndarray) -> np.ndarray:
        """Return the indices below ``index`` that pass the ``among`` mask and the overlap bounds."""
        size_sums = self._sizes[:index] + self._sizes[index]
        # The tolerance prevents false negatives from floating-point rounding.
        min_overlap = float(self._overlap_share) * size_sums - 0.001
        has_enough_shareable = (
            np.minimum(self._shareable[:index], self._shareable[index]) >= min_overlap
        )
        candidates = np.flatnonzero(has_enough_shareable & among)
        differing_bits = np.bitwise_count(
            self._bitmaps[candidates] ^ self._bitmaps[index]
        )
        max_overlap = (
            size_sums[candidates] - differing_bits.sum(axis=1, dtype=np.int64)
        ) // 2
        return candidates[max_overlap >= min_overlap[candidates]]

    def are_similar(self, index: int, other_index: int) -> bool:
        """Check whether two sets meet the Jaccard threshold, using their exact intersection."""
        a, b = self._sets[index], self._sets[other_index]
        overlap = len(np.intersect1d(a, b, assume_unique=True))
        return overlap >= self._overlap_share * (len(a) + len(b))

    def connect(self, initial_labels: np.ndarray) -> np.ndarray:
        """Label each set with the lowest index in its connected component.

        Sets with equal ``initial_labels`` are treated as already connected.
        """
        _, first_indices, group_ids = np.unique(
            initial_labels, return_index=True, return_inverse=True
        )
        labels = first_indices[group_ids]
        for i in range(len(labels)):
            candidates = self.possible_partners(i, among=labels[:i] != labels[i])
            while len(candidates):
                candidate = candidates[0]
                candidates = candidates[1:]
                if self.are_similar(i, candidate):
                    min_label, max_label = sorted(labels[[i, candidate]])
                    labels[labels == max_label] = min_label
                    candidates = candidates[labels[candidates] != min_label]
        return labels

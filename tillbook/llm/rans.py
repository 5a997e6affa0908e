"""Static range asymmetric numeral system (rANS, Duda 2013) with interleaved lanes (Giesen 2014).

Symbol ``i`` of a block is assigned to lane ``i mod lanes``. The lanes share one stream of 32-bit
words and advance in lockstep using vectorized operations. States stay within ``[2**31, 2**63)``.
"""

import numpy as np

from tillbook.llm.arrays import lengths_to_offsets
from tillbook.llm.vocabulary import TOKEN_ID_DTYPE

STATE, WORD = np.dtype("<i8"), np.dtype("<u4")

_STATE_LOWER_BOUND = 2**31
_MIN_SCALE_BITS = 18

# Each lane stores its final state, so it needs enough symbols to amortize that overhead.
_SYMBOLS_PER_LANE = 512
_MAX_LANES = 4096


class CorruptBlockError(ValueError):
    """Raised when a block does not decode to the data that was written."""


class FrequencyTable:
    """Symbol frequencies normalized to sum to a power of two; absent symbols have frequency 0."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = np.asarray(frequencies, np.int64)
        self._starts = lengths_to_offsets(self.frequencies)
        self.scale_bits = int(self._starts[-1]).bit_length() - 1
        if self._starts[-1] != 2**self.scale_bits:
            raise ValueError("frequencies must add up to a power of two")

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Normalize counts without rounding any down to zero. At least one must be positive."""
        num_present = int(np.count_nonzero(counts))
        total = 2 ** max(_MIN_SCALE_BITS, num_present.bit_length() + 4)
        frequencies = (counts / counts.sum() * (total - num_present)).astype(
            np.int64
        ) + (counts > 0)
        frequencies[counts.argmax()] += total - frequencies.sum()
        return cls(frequencies)

    def encode(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode symbols and return the final lane states and word stream that ``decode`` needs."""
        num_lanes = min(max(len(symbols) // _SYMBOLS_PER_LANE, 1), _MAX_LANES)
        states = np.full(num_lanes, _STATE_LOWER_BOUND, STATE)
        stream = [np.empty(0, WORD)]
        for start in reversed(range(0, len(symbols), num_lanes)):
            step_symbols = symbols[start : start + num_lanes].astype(np.intp)
            state = states[: len(step_symbols)]
            frequency = self.frequencies[step_symbols]
            renorm_lanes = np.flatnonzero(state >> (63 - self.scale_bits) >= frequency)
            stream.append(state[renorm_lanes].astype(WORD))
            state[renorm_lanes] >>= 32
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (
                (quotient << self.scale_bits) + remainder + self._starts[step_symbols]
            )
        return states, np.concatenate(stream[::-1])

    def decode(self, states: np.ndarray, stream: np.ndarray, count: int) -> np.ndarray:
        """Decode a block of ``count`` symbols. Every lane must end in the encoder's initial state."""
        slot_to_symbol = np.repeat(
            np.arange(len(self.frequencies), dtype=TOKEN_ID_DTYPE), self.frequencies
        )
        states = states.copy()
        symbols = np.empty(count, TOKEN_ID_DTYPE)
        words_read = 0
        for start in range(0, count, len(states)):
            state = states[: count - start]
            slot = state & (2**self.scale_bits - 1)
            symbols[start : start + len(state)] = step_symbols = slot_to_symbol[
                slot
            ].astype(np.intp)
            state >>= self.scale_bits
            state *= self.frequencies[step_symbols]
            state += slot - self._starts[step_symbols]
            renorm_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
            if words_read + len(renorm_lanes) > len(stream):
                raise CorruptBlockError("the stream ends early")
            state[renorm_lanes] = (
                state[renorm_lanes] << 32
                | stream[words_read : words_read + len(renorm_lanes)]
            )
            words_read += len(renorm_lanes)
        if words_read != len(stream) or (states != _STATE_LOWER_BOUND).any():
            raise CorruptBlockError("the lanes do not return to their first state")
        return symbols

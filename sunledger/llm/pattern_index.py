"""Internal pattern matching: find other occurrences of a block within the same sequence.

All query methods are vectorized over arrays of queries.
"""

from dataclasses import dataclass
from itertools import count

import numpy as np

from sunledger.llm import arrays

# Store ranks only for every third doubling: a third of the memory, for a few extra query steps.
_DOUBLINGS_PER_TABLE = 3
_LOW_BIT_MASKS = np.array([2**n_bits - 1 for n_bits in range(64)], np.uint64)


class WaveletTree:
    """Answer range successor queries over a permutation, using 1.5 bits per value per level.

    The tree is stored level by level. Each level stably partitions the values by their next bit.
    """

    def __init__(self, values: np.ndarray):
        self._size, self._levels = len(values), []
        for bit in reversed(range(self._size.bit_length())):
            is_one = values & (1 << bit) > 0
            packed = np.packbits(is_one, bitorder="little")
            words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
            ones_before = arrays.lengths_to_offsets(np.bitwise_count(words)).astype(
                np.int32
            )
            self._levels.append((bit, words, ones_before))
            values = np.concatenate((values.compress(~is_one), values.compress(is_one)))

    def successor(self, bounds: np.ndarray, min_values: np.ndarray) -> np.ndarray:
        """Return the smallest value >= ``min_values`` in each range ``bounds[0]:bounds[1]``.

        Queries with no such value return the total number of values.
        """
        min_values, ranges, n_smaller = (
            np.minimum(min_values, self._size),
            bounds,
            np.zeros(len(min_values), int),
        )
        for bit, *level in self._levels:
            zeros, ones = self._children(ranges, *level)
            goes_right = min_values & (1 << bit) > 0
            n_smaller += goes_right * (zeros[1] - zeros[0])
            ranges = np.where(goes_right, ones, zeros)

        exists = n_smaller < bounds[1] - bounds[0]
        ranges = bounds[:, exists]
        ranks = n_smaller[exists]
        values = 0
        for _, *level in self._levels:
            zeros, ones = self._children(ranges, *level)
            goes_right = ranks >= zeros[1] - zeros[0]
            ranks -= goes_right * (zeros[1] - zeros[0])
            ranges = np.where(goes_right, ones, zeros)
            values = 2 * values + goes_right
        successors = np.full(len(min_values), self._size)
        successors[exists] = values
        return successors

    def _children(
        self, bounds: np.ndarray, words: np.ndarray, ones_before: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map each range to the ranges of its zeros and its ones on the next level."""
        word_indices = bounds >> 6
        ones = ones_before.take(word_indices) + np.bitwise_count(
            words.take(word_indices) & _LOW_BIT_MASKS.take(bounds & 63)
        )
        return bounds - ones, ones + (self._size - ones_before[-1])


@dataclass(frozen=True)
class Blocks:
    """Blocks of equal ``size``, each with its start position and matching suffix array range."""

    size: int
    starts: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def __getitem__(self, key: np.ndarray | slice) -> "Blocks":
        return Blocks(self.size, self.starts[key], self.bounds[:, key])


class PatternIndex:
    """A wavelet tree over the suffix array of a sequence that ends in a unique sentinel.

    Suffixes are sorted by prefix doubling, which also ranks the substrings of each power-of-two
    length. For each such length from ``min_block`` up, ``repeated_blocks`` holds the aligned blocks
    that occur more than once. ``symbols`` is overwritten to save memory.
    """

    def __init__(self, symbols: np.ndarray, min_block: int = 1):
        self.size = len(symbols)
        self._min_block = min_block
        self.repeated_blocks: list[Blocks] = []
        self._tables: list[tuple[int, np.ndarray]] = []
        self._suffixes = WaveletTree(self._sort_suffixes(symbols))

    def next_occurrence(self, blocks: Blocks, min_starts: np.ndarray) -> np.ndarray:
        """Return each block's first occurrence at or after ``min_starts``, or ``size`` if none."""
        return self._suffixes.successor(blocks.bounds, min_starts)

    def match_forward(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix length starting at each pair of distinct positions."""
        return self._match(left, right, backward=False)

    def match_backward(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common suffix length just before each pair of distinct positions."""
        return self._match(left, right, backward=True)

    def _match(self, left: np.ndarray, right: np.ndarray, backward: bool) -> np.ndarray:
        lengths = np.zeros(len(left), int)
        distances = right - left
        for width, ranks in reversed(self._tables):
            active = np.arange(len(left))
            while len(active):
                positions = left[active] + (
                    -lengths[active] - width if backward else lengths[active]
                )
                positions, active = positions[positions >= 0], active[positions >= 0]
                active = active[
                    ranks[positions] == ranks[positions + distances[active]]
                ]
                lengths[active] += width
        return lengths

    def _sort_suffixes(self, keys: np.ndarray) -> np.ndarray:
        """Build the suffix array by prefix doubling.

        A suffix's rank is the first slot of its tie group. Untied suffixes skip later rounds.
        """
        suffixes = np.empty(self.size, np.int32)
        ranks = np.empty(self.size, np.int32)
        slots = tied = np.arange(self.size, dtype=np.int32)
        for doublings in count():
            width = 1 << doublings
            tied = tied[np.argsort(keys)]
            keys.sort()
            is_first = arrays.is_run_start(keys)
            first_slots = np.maximum.accumulate(slots * is_first)
            is_last = np.roll(is_first, -1)
            suffixes[slots], ranks[tied], is_tied = (
                tied,
                first_slots,
                ~(is_first & is_last),
            )
            if not is_tied.any():
                return suffixes
            if doublings % _DOUBLINGS_PER_TABLE == 0:
                self._tables.append((width, ranks.copy()))
            if width >= self._min_block:
                last_slots = np.minimum.accumulate(
                    np.where(is_last, slots, self.size)[::-1]
                )[::-1]
                aligned = np.flatnonzero(is_tied & (tied & (width - 1) == 0))
                bounds = np.stack((first_slots[aligned], last_slots[aligned] + 1))
                self.repeated_blocks.append(Blocks(width, tied[aligned], bounds))

            slots, tied = slots[is_tied], tied[is_tied]
            keys = np.left_shift(ranks[tied], 32, out=keys[: len(tied)], dtype=np.int64)
            keys |= ranks[tied + width]

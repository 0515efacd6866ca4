"""Blockwise suffix sorting with a difference cover, following Karkkainen (2007).

For any two positions there is a shift below ``PERIOD`` that moves both into the cover sample. Once
the sample is ranked, two suffixes that share their first ``PERIOD`` bytes compare in constant time,
however long their common prefix is. Only the sample ranks and one block of the suffix array are
held in memory at a time.
"""

from collections.abc import Iterator

import numpy as np

from sunledger.llm import arrays

PERIOD = 16
COVER = (0, 1, 2, 5, 8)
MIN_DEPTH = 2 * PERIOD

_IN_COVER = np.isin(np.arange(PERIOD), COVER)
_SHIFTS = np.array(
    [
        [
            np.argmax(np.roll(_IN_COVER, -i) & np.roll(_IN_COVER, -j))
            for j in range(PERIOD)
        ]
        for i in range(PERIOD)
    ]
)
_SPLITTER_SAMPLES = 64


class SuffixSorter:
    """Sorts suffixes of ``data`` by their first ``depth`` bytes, which must all be in bounds."""

    def __init__(self, data: np.ndarray, depth: int):
        self._eight = arrays.sliding_int_view(
            np.concatenate((data, np.zeros(PERIOD, np.uint8))), ">u8"
        )
        self._depth = depth
        self._sample_depth = (depth - PERIOD + 1) // PERIOD * PERIOD
        self._sample_ranks = self._rank_sample(len(data))

    def blocks(
        self, positions: np.ndarray, block_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the suffix array in blocks, as indexes into ``positions`` and ranks in the block.

        Suffixes that are equal up to the full depth share a rank and keep their input order.
        """
        prefixes = self._eight[positions].astype(np.uint64)
        sample = np.sort(prefixes[:: max(block_size // _SPLITTER_SAMPLES, 1)])
        splitters = np.unique(sample[_SPLITTER_SAMPLES::_SPLITTER_SAMPLES])
        buckets = np.searchsorted(splitters, prefixes, side="right").astype(np.int32)
        for bucket in range(len(splitters) + 1):
            indexes = np.flatnonzero(buckets == bucket)
            ranks = self._break_ties(
                positions[indexes], self._rank_period(positions[indexes])
            )
            order = _radix_argsort(ranks)
            yield indexes[order], ranks[order]

    def _rank_period(self, positions: np.ndarray) -> np.ndarray:
        """Rank suffixes by their first ``PERIOD`` bytes."""
        high, low = (
            self._eight[positions + offset].astype(np.uint64) for offset in (0, 8)
        )
        return _rank_keys(low, high)

    def _rank_sample(self, size: int) -> np.ndarray:
        """Rank the sample suffixes by prefix doubling.

        This works because a sample position shifted by whole periods is also in the sample.
        """
        sample = np.flatnonzero(np.resize(_IN_COVER, size))
        ranks = self._rank_period(sample)
        prefix_length = PERIOD
        while prefix_length < self._sample_depth:
            step = min(prefix_length, self._sample_depth - prefix_length)
            next_ranks = ranks[step // PERIOD * len(COVER) :]
            ranks = _rank_keys(
                ranks * len(ranks)
                + np.pad(next_ranks, (0, len(ranks) - len(next_ranks)))
            )
            prefix_length += step
        ranks_by_position = np.zeros(size, np.int32)
        ranks_by_position[sample] = ranks
        return ranks_by_position

    def _break_ties(self, positions: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Refine ranks with a three-way quicksort, vectorized over all groups of tied suffixes."""
        size = len(ranks)
        tied = np.flatnonzero(np.bincount(ranks, minlength=size)[ranks] > 1)
        tied = np.random.default_rng(0).permutation(tied)
        pivots = np.zeros(size, np.int64)
        while len(tied):
            groups = ranks[tied]
            pivots[groups] = positions[tied]
            tied_pos = positions[tied]
            pivot_pos = pivots[groups]
            signs = np.zeros(len(tied), np.int32)
            non_pivots = np.flatnonzero(tied_pos != pivot_pos)
            signs[non_pivots] = self._compare(
                tied_pos[non_pivots], pivot_pos[non_pivots]
            )
            n_smaller = np.bincount(groups[signs < 0], minlength=size)[groups]
            n_equal = np.bincount(groups[signs == 0], minlength=size)[groups]
            ranks[tied] += (signs >= 0) * n_smaller + (signs > 0) * n_equal
            tied = tied[signs != 0]
        return ranks

    def _compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare suffixes tied on their first period, by sample rank and then trailing bytes."""
        shifts = _SHIFTS[left % PERIOD, right % PERIOD]
        signs = np.sign(
            self._sample_ranks[left + shifts] - self._sample_ranks[right + shifts]
        )
        for start in range(self._sample_depth, self._depth, 8):
            tied = np.flatnonzero(signs == 0)
            offset = min(start, self._depth - 8)
            left_keys = self._eight[left[tied] + offset]
            right_keys = self._eight[right[tied] + offset]
            signs[tied] = (left_keys > right_keys).astype(np.int32) - (
                left_keys < right_keys
            )
        return signs


def _radix_argsort(low: np.ndarray, high: np.ndarray | int = 0) -> np.ndarray:
    """Return the stable argsort of unsigned keys of up to 128 bits, using an LSD radix sort.

    NumPy's sort is several times faster than its argsort, so each digit is packed with its index.
    """
    low, indexes = low.view(np.uint64), np.arange(len(low), dtype=np.uint64)
    order = indexes.view(np.int64)
    index_bits = len(low).bit_length()
    while low.any() or np.any(high):
        digits = low.take(order) << index_bits | indexes
        digits.sort()
        order = order.take((digits & (2**index_bits - 1)).view(np.int64))
        low = low >> (64 - index_bits) | high << index_bits
        high = high >> (64 - index_bits)
    return order


def _rank_keys(low: np.ndarray, high: np.ndarray | int = 0) -> np.ndarray:
    """Return the rank of each key, defined as the number of smaller keys."""
    order = _radix_argsort(low, high)
    ranks = np.empty(len(low), np.int64)
    is_new_key = arrays.is_run_start(low.take(order))
    if np.any(high):
        is_new_key |= arrays.is_run_start(high.take(order))
    ranks[order] = np.maximum.accumulate(np.arange(len(low)) * is_new_key)
    return ranks

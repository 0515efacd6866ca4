"""Brute-force reference implementation of periodic run detection that tries every period."""

from collections.abc import Sequence

import numpy as np


def reference_runs(words: Sequence, min_length: int = 12) -> list[tuple[int, int, int]]:
    """Return ``(start, length, period)`` for each run, sorted by start and period."""
    word_ids = {}
    symbols = np.array([word_ids.setdefault(word, len(word_ids)) for word in words])
    periods = {}
    for period in range(1, len(words) // 2 + 1):
        matches = np.concatenate(
            ([False], symbols[period:] == symbols[:-period], [False])
        )
        starts, stops = np.flatnonzero(np.diff(matches)).reshape(-1, 2).T
        is_long_enough = stops + period - starts >= max(min_length, 2 * period)
        for start, stop in zip(
            starts[is_long_enough].tolist(), stops[is_long_enough].tolist()
        ):
            periods.setdefault((start, stop + period - start), period)
    runs = [(start, length, period) for (start, length), period in periods.items()]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse_runs(
    words: Sequence[bytes], runs: list[tuple[int, int, int]]
) -> list[bytes]:
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped]

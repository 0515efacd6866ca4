"""Fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017) and LSH banding."""

import numpy as np

from sunledger.llm import arrays

_EMPTY_BIN = np.iinfo(np.uint64).max
_VALUE_BITS = 48
_ELEMENTS_PER_BATCH = 2**19


def compute_fast_sketches(
    elements: np.ndarray, set_ids: np.ndarray, n_sets: int, size: int
) -> np.ndarray:
    """Compute one sketch of ``size`` coordinates per set, for estimating Jaccard similarity.

    Each of the first ``size`` rounds hashes every element to a random bin, with a value greater
    than any from earlier rounds. Bins keep their minimum, so a set is done once all its bins are
    filled, after about ``size * log(size)`` placements. Each of ``size`` further rounds assigns all
    elements to one fixed bin, so a non-empty set has no empty coordinates. As with independent
    MinHash values, the number of matching coordinates satisfies Chernoff bounds.
    """
    if len(elements) > _ELEMENTS_PER_BATCH:
        # The sketch of a union is the element-wise minimum of its parts' sketches.
        halves = zip(np.array_split(elements, 2), np.array_split(set_ids, 2))
        return np.minimum(
            *(compute_fast_sketches(*half, n_sets, size) for half in halves)
        )
    sketches = np.full((n_sets, size), _EMPTY_BIN)
    rounds_done = 0
    while len(elements) and rounds_done < 2 * size:
        # Later rounds never overwrite earlier ones, so several rounds can be batched together.
        rounds = np.arange(
            rounds_done, min(max(2 * rounds_done, 1), 2 * size), dtype=np.uint64
        )[:, None]
        hashes = arrays.mix64(elements + arrays.mix64(rounds + 1))
        bins = np.where(
            rounds < size, (hashes >> _VALUE_BITS) * size >> 16, rounds - size
        )
        values = rounds << _VALUE_BITS | hashes & (2**_VALUE_BITS - 1)
        np.minimum.at(
            sketches.ravel(),
            (set_ids * size + bins.astype(int)).ravel(),
            values.ravel(),
        )
        is_active = (sketches == _EMPTY_BIN).any(axis=1)[set_ids]
        elements = elements[is_active]
        set_ids = set_ids[is_active]
        rounds_done = rounds_done + len(rounds)
    return sketches


def choose_rows_per_band(similarity: float, size: int, miss_rate: float) -> int:
    """Return the largest band size with a false negative rate <= ``miss_rate`` at ``similarity``."""
    for rows_per_band in range(size, 0, -1):
        if (1 - similarity**rows_per_band) ** (size // rows_per_band) <= miss_rate:
            return rows_per_band
    raise ValueError(f"{size} coordinates are too few for a miss rate of {miss_rate}")


def compute_band_keys(sketches: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Hash each band of each sketch to a 64-bit key."""
    n_bands = sketches.shape[1] // rows_per_band
    keys = np.broadcast_to(arrays.mix64(np.arange(n_bands)), (len(sketches), n_bands))
    for row in range(rows_per_band):
        keys = arrays.mix64(
            keys + sketches[:, row : n_bands * rows_per_band : rows_per_band]
        )
    return keys.view(np.int64)

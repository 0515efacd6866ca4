"""Detect periodic runs (maximal repetitions) in a text and collapse each to its first period.

A run of period q repeats at least q words at distance q. Those words contain an aligned block whose
size is a power of two above q / 4, so each such block is searched for in the window that follows it.
Its occurrences there form a few arithmetic progressions, whose distances are the candidate periods,
and extending a match in both directions gives the run. This takes O(n log n) queries for n words.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sunledger.llm import arrays
from sunledger.llm.arrays import Words
from sunledger.llm.corpus import select_texts
from sunledger.llm.parcels import Batches
from sunledger.llm.pattern_index import Blocks, PatternIndex

_TRANSLATION_TABLE = arrays.make_translation_table(arrays.WHITE_SPACE)
_WORDS_PER_STEP = 2**17
_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long,"
    " runs array<struct<start: long, length: long, period: long>>, text binary"
)


def collapse_runs(
    documents: DataFrame,
    min_length: int = 12,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Find all runs in each document and drop the words after each run's first period.

    Words are split on ASCII whitespace and compared exactly. A run is a periodic span that cannot be
    extended in either direction and covers at least ``min_length`` words and twice its smallest
    period. Runs may overlap and nest, and a period may be of any length.

    Returns ``doc_id, n_words, n_removed, runs, text`` for every document. ``runs`` is sorted by
    start (a zero-based word index), then by period. ``text`` holds the remaining words, joined by
    single spaces. A text with no words has no runs. No shuffle is needed. Because a run can span an
    entire text, each text is indexed whole, which takes 80 to 120 bytes per word.
    """
    if min_length < 2:
        raise ValueError("min_length must be at least 2")

    def collapse_partition(batches: Batches) -> Batches:
        for batch in arrays.slices(batches):
            words = Words.of(batch["text"], _TRANSLATION_TABLE)
            starts, stops, periods = find_maximal_runs(_encode_words(words), min_length)
            # Each text is encoded as its words plus one end-of-text sentinel.
            doc_indices = (
                np.searchsorted(
                    words.first + np.arange(len(batch) + 1), starts, "right"
                )
                - 1
            )
            starts = starts - doc_indices
            stops = stops - doc_indices
            runs = pa.StructArray.from_arrays(
                [starts - words.first[doc_indices], stops - starts, periods],
                ["start", "length", "period"],
            )
            run_offsets = np.searchsorted(
                doc_indices, np.arange(len(batch) + 1)
            ).astype(np.int32)
            keep_mask = ~arrays.range_coverage_mask(
                starts + periods, stops, words.first[-1]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": np.diff(words.first),
                    "n_removed": np.diff(
                        arrays.lengths_to_offsets(~keep_mask)[words.first]
                    ),
                    "runs": pa.ListArray.from_arrays(run_offsets, runs),
                    "text": words.joined(keep_mask),
                }
            )

    collapsed = select_texts(documents, id_col, text_col).mapInArrow(
        collapse_partition, _RESULT_SCHEMA
    )
    return collapsed.withColumn("text", col("text").cast("string"))


def find_maximal_runs(symbols: np.ndarray, min_length: int) -> np.ndarray:
    """Return the starts, stops and periods of all runs. ``symbols`` must end in a unique sentinel."""
    # At least half of any run repeats, and 2b - 1 repeated words contain an aligned block of size b.
    min_block = 1 << ((min_length + 3) // 4).bit_length() - 1
    index = PatternIndex(symbols, min_block)
    run_batches = [np.zeros((3, 0), np.int64)]
    for blocks in index.repeated_blocks:
        min_period = 1 if blocks.size == min_block else 2 * blocks.size - 1
        batch_size = max(_WORDS_PER_STEP // blocks.size, 1)
        for i in range(0, len(blocks), batch_size):
            for positions, periods in _iter_candidate_periods(
                index, blocks[i : i + batch_size], min_period
            ):
                starts = positions - index.match_backward(
                    positions, positions + periods
                )
                stops = (
                    positions
                    + periods
                    + index.match_forward(positions, positions + periods)
                )
                is_run = stops - starts >= np.maximum(min_length, 2 * periods)
                run_batches.append(
                    _keep_smallest_periods(
                        np.stack((starts, stops, periods))[:, is_run]
                    )
                )
    runs = _keep_smallest_periods(np.concatenate(run_batches, axis=1))
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _iter_candidate_periods(
    index: PatternIndex, blocks: Blocks, min_period: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield block starts and the distances at which they recur, from ``min_period`` to 4b - 2.

    Here b is the block size. Each iteration handles one arithmetic progression per block. Adjacent
    or overlapping occurrences stay evenly spaced as long as the text keeps that period, so two
    queries and one match find them all.
    """
    min_starts = blocks.starts + min_period
    while len(blocks):
        max_starts = np.minimum(
            blocks.starts.astype(int) + 4 * blocks.size - 2, index.size - 1
        )
        first = index.next_occurrence(blocks, min_starts)
        in_window = first <= max_starts
        blocks = blocks[in_window]
        first = first[in_window]
        max_starts = max_starts[in_window]
        if not len(blocks):
            return
        step = index.next_occurrence(blocks, first + 1) - first
        distance = first - blocks.starts

        is_contiguous = step <= blocks.size
        extent = np.zeros(len(blocks), int)
        left = first[is_contiguous]
        right = (first + step)[is_contiguous]
        extent[is_contiguous] = (
            right - left + index.match_forward(left, right) - blocks.size
        )
        counts = np.minimum(extent, max_starts - first) // step + 1
        min_starts = first + (counts - 1) * step + 1

        # If a block lies on its own progression, only the step itself can be a smallest period.
        on_progression = np.flatnonzero(is_contiguous & (distance % step == 0))
        starts = blocks.starts[on_progression]
        on_progression = on_progression[
            index.match_forward(starts, starts + step[on_progression])
            >= distance[on_progression]
        ]
        counts[on_progression] = distance[on_progression] == step[on_progression]
        periods = np.repeat(distance, counts) + arrays.concat_ranges(
            0, counts
        ) * np.repeat(step, counts)
        yield np.repeat(blocks.starts, counts), periods


def _keep_smallest_periods(runs: np.ndarray) -> np.ndarray:
    runs = runs[:, np.lexsort(runs[::-1])]
    return runs[:, arrays.is_run_start(runs[0]) | arrays.is_run_start(runs[1])]


def _encode_words(words: Words) -> np.ndarray:
    """Dictionary-encode words with codes scoped to each text, and end each text with a sentinel."""
    codes = words.spaced().dictionary_encode().indices.to_numpy()
    doc_prefixes = np.repeat(
        np.arange(len(words.first) - 1) << 32, np.diff(words.first) + 1
    )
    return doc_prefixes + np.insert(codes, words.first[1:], -1)

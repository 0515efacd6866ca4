"""Word-level substring deduplication using super-k-mer partitioning.

Consecutive windows that share a minimiser are packed into one string, so each word is shuffled
about three times rather than once per window. Each bucket sorts its windows to count occurrences.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from sunledger.llm import arrays, minimisers
from sunledger.llm.arrays import Words
from sunledger.llm.corpus import count_documents_and_bytes, select_texts
from sunledger.llm.minimisers import Cutter, Symbols
from sunledger.llm.parcels import Batches, estimate_bucket_count

_TRANSLATION_TABLE = arrays.make_translation_table(arrays.WHITE_SPACE)
_MINIMISER_WORDS = 4
_SEGMENT_WORDS = 2**16
_RESULT_SCHEMA = (
    "doc_id long, text binary, n_words long, n_removed long,"
    " spans array<struct<start: long, stop: long>>"
)


def remove_repeated_windows(
    documents: DataFrame,
    window: int = 35,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_bytes: int = 8 * 2**20,
    crowded_pieces: int = 4096,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once.

    Words are split on ASCII whitespace. All occurrences are removed, including the first one and
    repeats within a single document. Texts shorter than one window keep all their words. Long
    texts are searched in overlapping segments.

    Returns ``doc_id, text, n_words, n_removed, spans`` for every document. ``text`` holds the
    remaining words joined by single spaces, and ``spans`` the removed ranges as zero-based word
    indices. ``bucket_bytes`` and ``crowded_pieces`` limit task memory and never affect the result.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    texts = select_texts(documents, id_col, text_col)
    full_texts = texts.withColumn("offset", lit(0))
    minimiser_length = min(_MINIMISER_WORDS, window)
    prepare = partial(_split_into_segments, window=window)
    cutter = Cutter(_to_word_symbols, window, minimiser_length).avoiding_crowds(
        full_texts, crowded_pieces, prepare
    )
    expansion_factor = 1 + 2 * (window - 1) / (window - minimiser_length + 2)
    n_buckets = estimate_bucket_count(
        texts, expansion_factor * count_documents_and_bytes(texts)[1], bucket_bytes
    )
    spans = cutter.repeats(
        full_texts, n_buckets, partial(_flag_repeated_windows, window=window), prepare
    )
    cleaned = minimisers.with_spans(texts, spans).mapInArrow(
        _drop_words, _RESULT_SCHEMA
    )
    return cleaned.withColumn("text", col("text").cast("string"))


def _split_into_segments(batches: Batches, window: int) -> Batches:
    """Split long texts into overlapping segments so that each window falls in exactly one."""
    for batch in arrays.slices(batches):
        if batch.nbytes <= 4 * arrays.SLICE_BYTES:
            yield batch
            continue
        words = Words.of(batch["text"], _TRANSLATION_TABLE)
        for doc_id, doc_start, doc_stop in zip(
            batch["doc_id"].to_pylist(), words.first, words.first[1:]
        ):
            for start in range(doc_start, doc_stop - window + 1, _SEGMENT_WORDS):
                stop = min(start + _SEGMENT_WORDS + window - 1, doc_stop)
                text = words.data[words.starts[start] : words.starts[stop]].tobytes()
                segment = {"doc_id": doc_id, "offset": start - doc_start, "text": text}
                yield pa.RecordBatch.from_pylist([segment])


def _to_word_symbols(texts: pa.Array) -> Symbols:
    words = Words.of(texts, _TRANSLATION_TABLE)
    return Symbols(words.hashes(), words.first, words.phrases)


def _flag_repeated_windows(
    pieces: np.ndarray, payload: bytes, window: int
) -> np.ndarray:
    """Return a mask of the windows in a bucket that occur more than once."""
    offsets = arrays.lengths_to_offsets(pieces["n_bytes"])
    strings = arrays.to_binary_array(
        np.frombuffer(payload, np.uint8), offsets
    ).dictionary_encode()
    codes = strings.indices.to_numpy()
    string_counts = np.bincount(codes, weights=1 + pieces["repeated"])

    words = Words.of(strings.dictionary, _TRANSLATION_TABLE)
    starts, string_indices = arrays.window_starts(words.first, window)
    hashes = arrays.hash_windows(words.hashes(), window)[starts]
    order = np.argsort(hashes)
    is_run_start = arrays.is_run_start(hashes[order])
    candidates = order[~(is_run_start & np.roll(is_run_start, -1))]
    # Hashes can collide, so confirm matches by sorting the candidate windows by their words.
    phrases = pa.array(
        words.phrases(starts[candidates], starts[candidates] + window),
        pa.large_binary(),
    )
    ranks = pc.rank(phrases, tiebreaker="dense").to_numpy().astype(np.int64)
    counts = string_counts[string_indices]
    counts[candidates] = np.bincount(ranks, weights=counts[candidates])[ranks]

    first_windows = np.searchsorted(string_indices, codes)
    return counts[arrays.concat_ranges(first_windows, pieces["n_windows"])] > 1


def _drop_words(batches: Batches) -> Batches:
    for batch in arrays.slices(batches):
        words = Words.of(batch["text"], _TRANSLATION_TABLE)
        keep_mask, n_removed, spans = minimisers.remove_spans(batch, words.first)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": words.joined(keep_mask),
                "n_words": np.diff(words.first),
                "n_removed": n_removed,
                "spans": spans,
            }
        )

"""Byte-level substring deduplication using blockwise suffix arrays, keeping first occurrences.

Suffixes are partitioned by minimiser, so all suffixes with a long common prefix land in the same
shard. Each shard builds its suffix array one bucket at a time, using a difference cover to break
long ties, and finds duplicates by comparing adjacent entries. A suffix with a unique minimiser
cannot be a duplicate, so a cheap first shuffle of minimisers excludes it from the main shuffle.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr

from sunledger.llm import arrays, minimisers, parcels
from sunledger.llm.corpus import count_documents_and_bytes, select_texts
from sunledger.llm.difference_cover import MIN_DEPTH, SuffixSorter
from sunledger.llm.minimisers import Cutter, Symbols
from sunledger.llm.parcels import Batches, estimate_bucket_count, make_structured_array

_BYTE_HASHES = arrays.mix64(np.arange(1, 257))
_OCCURRENCE_DTYPE = np.dtype(
    [
        ("key", "u4"),
        ("doc_id", "i8"),
        ("start", "i4"),
        ("n_windows", "u1"),
        ("repeated", "?"),
    ]
)
_SIGHTINGS_PER_BUFFER = 2**19
# Number of substring start positions per segment when splitting long texts.
_SEGMENT = 2**19
_RESULT_SCHEMA = (
    "doc_id long, text binary, n_bytes long, n_removed long,"
    " spans array<struct<start: long, stop: long>>"
)


def remove_later_repeats(
    documents: DataFrame,
    length: int = 100,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_bytes: int = 4 * 2**20,
    block_suffixes: int = 2**17,
    crowded_pieces: int = 4096,
) -> DataFrame:
    """Remove every substring of ``length`` bytes that also occurs earlier in the corpus.

    Occurrences are ordered by document id, then by start offset, and may overlap. Substrings never
    cross document boundaries, so texts shorter than ``length`` are left unchanged.

    Returns ``doc_id, text, n_bytes, n_removed, spans`` for every document, where ``spans`` holds
    the maximal removed ranges as byte offsets. ``text`` is binary because a span boundary may fall
    inside a UTF-8 character. ``shard_bytes``, ``block_suffixes`` and ``crowded_pieces`` limit task
    memory and never affect the result.
    """
    if length < MIN_DEPTH:
        raise ValueError(f"length must be at least {MIN_DEPTH}")
    texts = select_texts(documents, id_col, text_col)
    segments = _split_into_segments(texts, length)
    cutter = Cutter(_to_byte_symbols, length, anchor=length // 3)
    n_pieces = count_documents_and_bytes(texts)[1] * 2 / (length - cutter.anchor + 2)

    n_buckets = estimate_bucket_count(
        texts, n_pieces * _OCCURRENCE_DTYPE.itemsize, shard_bytes
    )
    skew_aware_cutter = cutter.avoiding_crowds(segments, crowded_pieces)
    candidate_spans = _find_candidate_spans(
        segments, cutter, n_buckets, skew_aware_cutter.hot_keys()
    )
    candidates = minimisers.with_spans(texts, candidate_spans)

    n_shards = estimate_bucket_count(texts, n_pieces * length * 4 / 3, shard_bytes)
    flag_duplicates = partial(
        _flag_later_occurrences, length=length, block_suffixes=block_suffixes
    )
    spans = skew_aware_cutter.repeats(
        candidates,
        n_shards,
        flag_duplicates,
        prepare=partial(_extract_span_bytes, length=length),
    )
    return minimisers.with_spans(texts, spans).mapInArrow(_drop_bytes, _RESULT_SCHEMA)


def _split_into_segments(texts: DataFrame, length: int) -> DataFrame:
    """Split texts into overlapping segments, returned as ``doc_id, offset, text``.

    Each substring of ``length`` bytes falls in exactly one segment.
    """
    offsets_expr = (
        f"sequence(0, greatest(octet_length(text) - {length}, 0), {_SEGMENT})"
    )
    segments = texts.withColumn("text", col("text").cast("binary"))
    segments = segments.withColumn("offset", explode(expr(offsets_expr)))
    segment_expr = f"substring(text, offset + 1, {_SEGMENT + length - 1})"
    return segments.withColumn("text", expr(segment_expr))


def _to_byte_symbols(texts: pa.Array) -> Symbols:
    data, offsets = arrays.flatten_texts(texts)

    def extract_substrings(starts: np.ndarray, stops: np.ndarray) -> list[bytes]:
        raw = data.tobytes()
        return [raw[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())]

    return Symbols(_BYTE_HASHES.take(data), offsets, extract_substrings)


def _find_candidate_spans(
    texts: DataFrame, cutter: Cutter, n_buckets: int, hot_keys: np.ndarray
) -> DataFrame:
    """Return spans covering all substrings with a repeated minimiser, and hence all duplicates."""

    def pack_occurrences(
        keys: list[np.ndarray], occurrences: list[np.ndarray]
    ) -> pa.RecordBatch:
        keys = np.concatenate(keys)
        occurrences = np.concatenate(occurrences)
        unique_keys, first_indices, codes, counts = np.unique(keys, True, True, True)
        is_hot = np.isin(unique_keys, hot_keys, assume_unique=True)
        occurrences["repeated"] |= ((counts > 1) | is_hot)[codes]
        # A minimiser's bucket needs only one occurrence, or none for a hot key.
        # Distribute the rest evenly to avoid skew.
        partition_keys = arrays.mix64(occurrences["doc_id"])
        first_indices = first_indices[~is_hot]
        partition_keys[first_indices] = keys[first_indices]
        return parcels.pack(partition_keys % n_buckets, occurrences)

    def emit_occurrences(batches: Batches) -> Batches:
        keys, occurrences = [], []
        for batch in arrays.slices(batches):
            symbols = cutter.read(batch["text"])
            cuts = cutter.cut(symbols)
            location_fields = cutter.locate(batch, symbols, cuts)
            keys.append(cuts.keys)
            occurrences.append(
                make_structured_array(
                    _OCCURRENCE_DTYPE,
                    key=cuts.keys >> 32,
                    repeated=cuts.periodic,
                    **location_fields,
                )
            )
            if sum(map(len, keys)) >= _SIGHTINGS_PER_BUFFER:
                yield pack_occurrences(keys, occurrences)
                keys, occurrences = [], []
        if keys:
            yield pack_occurrences(keys, occurrences)

    def select_candidate_spans(occurrences: np.ndarray, _: bytes) -> pa.Table:
        _, codes, counts = np.unique(
            occurrences["key"], return_inverse=True, return_counts=True
        )
        repeated = occurrences[occurrences["repeated"] | (counts[codes] > 1)]
        starts = repeated["start"].astype(np.int64)
        stops = starts + repeated["n_windows"] + cutter.window - 1
        return pa.table({"doc_id": repeated["doc_id"], "start": starts, "stop": stops})

    sorted_texts = texts.sortWithinPartitions("doc_id", "offset")
    return parcels.exchange(
        sorted_texts,
        emit_occurrences,
        _OCCURRENCE_DTYPE,
        select_candidate_spans,
        minimisers.SPANS_SCHEMA,
        n_buckets,
    )


def _extract_span_bytes(batches: Batches, length: int) -> Batches:
    """Yield the bytes covered by each row's spans, in the format of ``_split_into_segments``."""
    for batch in arrays.slices(batches):
        data, offsets = arrays.flatten_texts(batch["text"])
        row_indices, starts, stops = minimisers.extract_merged_spans(batch)
        segment_counts = (stops - starts - length) // _SEGMENT + 1
        row_indices, starts, stops = (
            np.repeat(column, segment_counts) for column in (row_indices, starts, stops)
        )
        starts += _SEGMENT * arrays.concat_ranges(0, segment_counts)
        stops = np.minimum(stops, starts + _SEGMENT + length - 1)
        bounds = zip(offsets[row_indices] + starts, offsets[row_indices] + stops)
        texts = pa.array(
            [data[start:stop].tobytes() for start, stop in bounds], pa.binary()
        )
        doc_ids = batch["doc_id"].take(row_indices)
        yield pa.record_batch({"doc_id": doc_ids, "offset": starts, "text": texts})


def _flag_later_occurrences(
    pieces: np.ndarray, payload: bytes, length: int, block_suffixes: int
) -> np.ndarray:
    """Flag each suffix in a shard that shares its first ``length`` bytes with an earlier one."""
    corpus_order = np.lexsort((pieces["start"], pieces["doc_id"]))
    window_counts = pieces["n_windows"][corpus_order]
    positions = arrays.concat_ranges(
        arrays.lengths_to_offsets(pieces["n_bytes"])[corpus_order], window_counts
    )
    window_indices = arrays.concat_ranges(
        arrays.lengths_to_offsets(pieces["n_windows"])[corpus_order], window_counts
    )

    is_duplicate = np.zeros(len(positions), bool)
    sorter = SuffixSorter(np.frombuffer(payload, np.uint8), length)
    for suffixes, ranks in sorter.blocks(positions, block_suffixes):
        is_duplicate[window_indices[suffixes]] = ~arrays.is_run_start(ranks)
    return is_duplicate


def _drop_bytes(batches: Batches) -> Batches:
    for batch in arrays.slices(batches):
        data, offsets = arrays.flatten_texts(batch["text"])
        keep_mask, n_removed, spans = minimisers.remove_spans(batch, offsets)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": arrays.to_binary_array(
                    data[keep_mask], offsets - arrays.lengths_to_offsets(n_removed)
                ),
                "n_bytes": np.diff(offsets),
                "n_removed": n_removed,
                "spans": spans,
            }
        )

"""Co-locate identical text windows by splitting texts into pieces and bucketing by minimiser.

A window's minimiser is its run of ``anchor`` symbols with the smallest hash, so identical windows
have the same minimiser regardless of position. Consecutive windows usually share a minimiser and
are shuffled as a single piece, keyed on it. Symbols are words or bytes.

Skew is handled in three ways. Each task deduplicates pieces before the shuffle. A minimiser with
very many distinct pieces is a hot key, and its windows are bucketed by their own hashes instead.
For a piece that is common to very many tasks, only the earliest occurrences are shuffled.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field, replace
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, desc, struct

from sunledger.llm import arrays, parcels
from sunledger.llm.parcels import Batches, make_structured_array

# ``start`` is the offset of the first window in its document. A piece with no payload
# (``n_bytes == 0``) marks windows that are already known to be duplicates.
PIECE_DTYPE = np.dtype(
    [
        ("doc_id", "i8"),
        ("start", "i4"),
        ("n_windows", "i4"),
        ("n_bytes", "i4"),
        ("repeated", "?"),
    ]
)
SPANS_SCHEMA = "doc_id long, start long, stop long"

MAX_HOT_KEYS = 2**20
MAX_COMMON, MAX_COMMON_BYTES = 2**14, 2**11

_BUFFER_BYTES = 6 * 2**20
_MAX_PIECE_WINDOWS = 255
_POSITION_MASK = 2**32 - 1
_PROBED_SHARE = 1 / 64


@dataclass(frozen=True)
class Symbols:
    """Symbol hashes for a batch of texts. Text ``t`` starts at offset ``first[t]``."""

    hashes: np.ndarray
    first: np.ndarray
    strings: Callable[[np.ndarray, np.ndarray], list[bytes]]


@dataclass(frozen=True)
class PieceBounds:
    """Piece boundaries by start symbol. A piece is ``periodic`` if its minimiser recurs in it."""

    starts: np.ndarray
    n_windows: np.ndarray
    texts: np.ndarray
    keys: np.ndarray
    periodic: np.ndarray


@dataclass(frozen=True)
class Cutter:
    """Splits each row's ``text`` into pieces. The text begins at ``offset`` in its document."""

    read: Callable[[pa.Array], Symbols]
    window: int
    anchor: int
    crowded: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    # Maps each known duplicate piece to the (doc_id, start, key) of one occurrence.
    common: dict[bytes, tuple[int, int, int]] = field(default_factory=dict)

    def cut(self, symbols: Symbols) -> PieceBounds:
        starts, text_indices = arrays.window_starts(symbols.first, self.window)
        anchors = arrays.hash_windows(symbols.hashes, self.anchor)
        min_positions = _sliding_argmin(anchors, self.window - self.anchor + 1)[starts]
        keys = anchors[min_positions]
        run_starts = np.flatnonzero(
            arrays.is_run_start(keys) | arrays.is_run_start(text_indices)
        )
        run_lengths = np.diff(run_starts, append=len(keys))
        is_hot_run = _isin_sorted(keys[run_starts], self.crowded)

        steps = np.where(is_hot_run, 1, _MAX_PIECE_WINDOWS)
        counts = -(-run_lengths // steps)
        first_windows = np.repeat(run_starts, counts) + arrays.concat_ranges(
            0, counts
        ) * np.repeat(steps, counts)
        n_windows = np.diff(first_windows, append=len(keys))
        keys = keys[first_windows]
        is_hot_piece = np.repeat(is_hot_run, counts)
        if is_hot_piece.any():
            keys[is_hot_piece] = arrays.hash_windows(symbols.hashes, self.window)[
                starts[first_windows[is_hot_piece]]
            ]
        periodic = (
            min_positions[first_windows] != min_positions[first_windows + n_windows - 1]
        )
        return PieceBounds(
            starts[first_windows],
            n_windows,
            text_indices[first_windows],
            arrays.mix64(keys),
            periodic,
        )

    def locate(
        self, batch: pa.RecordBatch, symbols: Symbols, bounds: PieceBounds
    ) -> dict[str, np.ndarray]:
        """Return the ``doc_id``, ``start`` and ``n_windows`` of each piece."""
        shifts = batch["offset"].to_numpy() - symbols.first[:-1]
        return {
            "doc_id": batch["doc_id"].to_numpy()[bounds.texts],
            "start": bounds.starts + shifts[bounds.texts],
            "n_windows": bounds.n_windows,
        }

    def distinct_pieces(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, list[bytes], np.ndarray]]:
        """Deduplicate the pieces within each buffer.

        Yields the keys, records and bytes of first occurrences, and the records of duplicates.
        """
        for buffer in _buffer_batches(arrays.slices(batches)):
            piece_codes: dict[bytes, int] = {}
            keys, records, codes = [], [], []
            for batch in buffer:
                symbols = self.read(batch["text"])
                bounds = self.cut(symbols)
                stops = bounds.starts + bounds.n_windows + self.window - 1
                strings = symbols.strings(bounds.starts, stops)
                codes.append(
                    np.array(
                        [piece_codes.setdefault(s, len(piece_codes)) for s in strings],
                        np.int64,
                    )
                )
                keys.append(bounds.keys)
                records.append(
                    make_structured_array(
                        PIECE_DTYPE, **self.locate(batch, symbols, bounds)
                    )
                )
            keys, records, codes = map(np.concatenate, (keys, records, codes))
            order = np.lexsort((records["start"], records["doc_id"], codes))
            is_first = arrays.is_run_start(codes[order])
            first_records = records[order[is_first]]
            first_records["n_bytes"] = np.fromiter(
                map(len, piece_codes), np.int64, len(piece_codes)
            )
            first_records["repeated"] = np.bincount(codes) > 1
            send_mask = np.ones(len(piece_codes), bool)
            for piece in self.common.keys() & piece_codes.keys():
                first_records["repeated"][piece_codes[piece]] = True
                send_mask[piece_codes[piece]] = (
                    first_records[piece_codes[piece]].item()[:2]
                    <= self.common[piece][:2]
                )
            is_first[is_first] = send_mask
            strings = list(compress(piece_codes, send_mask.tolist()))
            yield keys[order[is_first]], first_records[send_mask], strings, records[
                order[~is_first]
            ]

    def avoiding_crowds(
        self,
        texts: DataFrame,
        max_pieces: int,
        prepare: Callable[[Batches], Batches] = iter,
    ) -> "Cutter":
        """Return a cutter that splits hot keys, minimisers with over ``max_pieces`` distinct pieces.

        This affects only partitioning, not results. The ``MAX_HOT_KEYS`` largest keys are split.
        """

        def count_pieces(batches: Batches) -> Batches:
            for keys, *_ in self.distinct_pieces(prepare(batches)):
                keys, counts = np.unique(keys, return_counts=True)
                yield pa.record_batch({"key": keys.view(np.int64), "n": counts}).filter(
                    counts > 1
                )

        counts = texts.mapInArrow(count_pieces, "key long, n long")
        hot_key_counts = (
            counts.groupBy("key")
            .agg(F.sum("n").alias("n"))
            .filter(col("n") > max_pieces)
        )
        keys = (
            hot_key_counts.orderBy(desc("n"), "key")
            .limit(MAX_HOT_KEYS)
            .toArrow()["key"]
            .to_numpy()
        )
        cutter = replace(self, crowded=np.sort(keys.view(np.uint64)))
        return replace(cutter, common=cutter._common_pieces(texts, max_pieces, prepare))

    def _common_pieces(
        self, texts: DataFrame, max_copies: int, prepare: Callable[[Batches], Batches]
    ) -> dict[bytes, tuple[int, int, int]]:
        """Find the pieces that roughly ``max_copies`` or more buffers would send to one bucket.

        Counts are estimated from a sample. Sampling does not affect results: a later occurrence of
        such a piece is a duplicate either way, and all other pieces are shuffled as usual.
        """

        def extract_pieces(batches: Batches) -> Batches:
            for keys, first_records, strings, _ in self.distinct_pieces(
                prepare(batches)
            ):
                columns = {
                    name: first_records[name].astype(np.int64)
                    for name in ("doc_id", "start")
                }
                columns |= {
                    "key": keys.view(np.int64),
                    "piece": pa.array(strings, pa.binary()),
                }
                yield pa.record_batch(columns).filter(
                    first_records["n_bytes"] <= MAX_COMMON_BYTES
                )

        schema = "doc_id long, start long, key long, piece binary"
        pieces = (
            texts.sample(_PROBED_SHARE, seed=0)
            .mapInArrow(extract_pieces, schema)
            .groupBy("piece")
        )
        earliest = F.min(struct("doc_id", "start", "key")).alias("earliest")
        counts = pieces.agg(earliest, count("*").alias("n"))
        frequent_pieces = counts.filter(col("n") > max(max_copies * _PROBED_SHARE, 1))
        rows = frequent_pieces.orderBy(desc("n"), "piece").take(MAX_COMMON)
        return {bytes(row.piece): tuple(row.earliest) for row in rows}

    def hot_keys(self) -> np.ndarray:
        """Return the union of the hot minimiser keys and the keys of common pieces."""
        common_keys = np.array([key for *_, key in self.common.values()], np.int64)
        return np.union1d(self.crowded, common_keys.view(np.uint64))

    def repeats(
        self,
        texts: DataFrame,
        num_buckets: int,
        search: Callable[[np.ndarray, bytes], np.ndarray],
        prepare: Callable[[Batches], Batches] = iter,
    ) -> DataFrame:
        """Return the symbol spans (``SPANS_SCHEMA``) of duplicate pieces and of matched windows.

        ``search`` takes one bucket's pieces and their bytes, and returns a match flag per window.
        ``prepare`` preprocesses the batches in the same Python worker.
        """

        def map_batches(batches: Batches) -> Batches:
            for keys, first_records, strings, duplicates in self.distinct_pieces(
                prepare(batches)
            ):
                doc_ids, starts, stops = merge_spans(
                    duplicates["doc_id"],
                    duplicates["start"],
                    duplicates["start"] + duplicates["n_windows"],
                )
                known_dups = make_structured_array(
                    PIECE_DTYPE, doc_id=doc_ids, start=starts, n_windows=stops - starts
                )
                bucket_ids = np.concatenate((keys, arrays.mix64(doc_ids))) % num_buckets
                payloads = strings + [b""] * len(known_dups)
                yield parcels.pack(
                    bucket_ids, np.concatenate((first_records, known_dups)), payloads
                )

        def reduce_bucket(records: np.ndarray, payload: bytes) -> pa.Table:
            known_dups = records[records["n_bytes"] == 0]
            pieces = records[records["n_bytes"] > 0]
            matches = (
                np.flatnonzero(search(pieces, payload))
                if len(pieces)
                else np.zeros(0, int)
            )
            offsets = arrays.lengths_to_offsets(pieces["n_windows"])
            piece_indices = np.searchsorted(offsets, matches, side="right") - 1
            starts = pieces["start"][piece_indices] + matches - offsets[piece_indices]
            spans = merge_spans(
                np.concatenate((known_dups["doc_id"], pieces["doc_id"][piece_indices])),
                np.concatenate((known_dups["start"], starts)),
                np.concatenate(
                    (known_dups["start"] + known_dups["n_windows"] - 1, starts)
                )
                + self.window,
            )
            return pa.table(dict(zip(("doc_id", "start", "stop"), spans)))

        sorted_texts = texts.sortWithinPartitions("doc_id")
        return parcels.exchange(
            sorted_texts,
            map_batches,
            PIECE_DTYPE,
            reduce_bucket,
            SPANS_SCHEMA,
            num_buckets,
        )


def merge_spans(
    ids: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans with the same id. The result is sorted by id and start."""
    order = np.lexsort((starts, ids))
    ids = ids[order]
    starts = starts[order].astype(np.int64)
    stops = stops[order]
    id_offsets = np.cumsum(arrays.is_run_start(ids)) << 32
    max_stops = np.maximum.accumulate(id_offsets + stops)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (id_offsets + starts)[1:] > max_stops[:-1]
    return (
        ids[is_new_span],
        starts[is_new_span],
        (max_stops - id_offsets)[np.roll(is_new_span, -1)],
    )


def with_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Add each document's ``spans``, or null if none. There is at most one span per symbol."""
    spans_by_doc = spans.groupBy("doc_id").agg(
        collect_list(struct("start", "stop")).alias("spans")
    )
    # Use a shuffle hash join to avoid sorting the texts.
    return texts.join(spans_by_doc.hint("shuffle_hash"), "doc_id", "left")


def extract_merged_spans(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and stop of each merged span in a ``with_spans`` batch."""
    spans = batch["spans"].flatten()
    row_indices = np.repeat(
        np.arange(len(batch)), batch["spans"].value_lengths().fill_null(0).to_numpy()
    )
    return merge_spans(
        row_indices, spans.field("start").to_numpy(), spans.field("stop").to_numpy()
    )


def remove_spans(
    batch: pa.RecordBatch, first: np.ndarray
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return a mask of symbols to keep, the number removed per row, and each row's merged spans."""
    row_indices, starts, stops = extract_merged_spans(batch)
    boundaries = np.column_stack(
        (first[row_indices] + starts, first[row_indices] + stops)
    ).ravel()
    run_lengths = np.diff(boundaries, prepend=0, append=first[-1])
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    row_offsets = np.searchsorted(row_indices, np.arange(len(batch) + 1))
    spans = pa.StructArray.from_arrays([starts, stops], ["start", "stop"])
    n_removed = np.diff(arrays.lengths_to_offsets(stops - starts)[row_offsets])
    return (
        keep_mask,
        n_removed,
        pa.ListArray.from_arrays(row_offsets.astype(np.int32), spans),
    )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of each sliding window's leftmost minimum, comparing the upper 32 bits."""
    minima = (hashes & ~np.uint64(_POSITION_MASK)) | np.arange(
        len(hashes), dtype=np.uint64
    )
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return (minima & _POSITION_MASK).view(np.int64)


def _isin_sorted(anchors: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    if not len(sorted_keys):
        return np.zeros(len(anchors), bool)
    keys = arrays.mix64(anchors)
    return sorted_keys.take(np.searchsorted(sorted_keys, keys), mode="clip") == keys


def _buffer_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[list[pa.RecordBatch]]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _BUFFER_BYTES:
            yield buffer
            buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer

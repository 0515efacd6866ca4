"""Vectorized word splitting, hashing and range utilities for Arrow batches, used on executors."""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2**19
SPACE = 0x20
WHITE_SPACE = b" \t\n\v\f\r"
PUNCTUATION = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_ANY_SPACE = re.compile(rb"\s")
_ROW_OVERHEAD_BYTES = 128
# Large arrays are processed in blocks to avoid allocating full-size temporary arrays.
_BLOCK_SIZE = 2**18
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def slices(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into about ``limit`` bytes of ``text`` each, to bound memory."""
    # Python workers are reused across tasks and would otherwise retain each task type's peak memory.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_OVERHEAD_BYTES
        )
        for start, stop in iter_run_bounds(cumulative_bytes // limit):
            yield batch.slice(start, stop - start)


def iter_segment_bounds(
    data: np.ndarray, limit: int = 2 * SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Yield ``(start, stop)`` for segments of about ``limit`` bytes, split only after whitespace."""
    start = 0
    while match := _ANY_SPACE.search(data.data, start + limit, len(data) - 1):
        yield start, match.end()
        start = match.end()
    yield start, len(data)


def flatten_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their start offsets, plus a final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. The inverse of ``flatten_texts``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    offsets[1:] = lengths
    return np.cumsum(offsets, out=offsets)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for every start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from their predecessor, including the first value."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def iter_run_bounds(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over ``(start, stop)`` for every run of equal values."""
    starts = np.flatnonzero(is_run_start(values)).tolist()
    return zip(starts, [*starts[1:], len(values)])


def range_coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of which of ``size`` positions are covered by any range. Ranges may overlap."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, 1)
    np.add.at(deltas, stops, -1)
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    values = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def sliding_int_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a view whose element ``i`` is the integer at byte offset ``i``, zero-padded at the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data) + 1, dtype, padded, strides=(1,))


def hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each byte range."""
    u64_view = sliding_int_view(data, "<u8")
    hashes = mix64(
        u64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_ids = np.flatnonzero(lengths > 8)
    chunk_counts = (lengths[long_ids] - 1) // 8
    range_ids = np.repeat(long_ids, chunk_counts)
    offsets = 8 * concat_ranges(1, chunk_counts)
    chunks = (
        u64_view[starts[range_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[range_ids] - offsets, 8)]
    )
    np.add.at(
        hashes, range_ids, mix64(chunks + offsets.astype(np.uint64) * _HASH_MULTIPLIER)
    )
    return mix64(hashes)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` consecutive hashes, in O(log width) passes."""
    result = np.empty(max(len(hashes) - width + 1, 0), np.uint64)
    for start in range(0, len(result), _BLOCK_SIZE):
        windows = hashes[start : start + _BLOCK_SIZE + width - 1]
        span = 1
        while span < width:
            step = min(span, width - span)
            windows = (
                windows[:-step] * pow(_HASH_MULTIPLIER, 2 * span + 1, 2**64)
                + windows[step:]
            )
            span += step
        result[start : start + _BLOCK_SIZE] = mix64(windows)
    return result


def window_starts(first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and text index of every window within one text, given text offsets ``first``."""
    counts = np.maximum(np.diff(first) - width + 1, 0)
    return concat_ranges(first[:-1], counts), np.repeat(np.arange(len(counts)), counts)


def make_translation_table(separators: bytes, lower: bool = False) -> bytes:
    """Build a ``bytes.translate`` table that maps separators to spaces and optionally lowercases A-Z."""
    table = bytes(SPACE if byte in separators else byte for byte in range(256))
    return table.lower() if lower else table


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts in a flat byte buffer, each followed by one space.

    Word ``i`` starts at ``data[starts[i]]``, and text ``t`` contains the words from ``first[t]`` up
    to, but not including, ``first[t + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, table: bytes) -> "Words":
        raw, offsets = flatten_texts(
            pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
        )
        word_bytes = []
        ends = [np.zeros(1, np.int32)]
        first = np.zeros(len(offsets), np.int64)
        size = 0
        for start, stop in iter_segment_bounds(raw):
            data = np.frombuffer(raw[start:stop].tobytes().translate(table), np.uint8)
            in_word = data != SPACE
            after_word = np.concatenate(([False], in_word))[:-1]
            first += np.searchsorted(
                np.flatnonzero(after_word & ~in_word), offsets - start
            )
            word_bytes.append(data[in_word | after_word])
            ends.append(
                (np.flatnonzero(word_bytes[-1] == SPACE) + size + 1).astype(np.int32)
            )
            size += len(word_bytes[-1])
        del raw
        word_bytes = np.concatenate(word_bytes)
        return cls(word_bytes, np.concatenate(ends), first)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.starts) - 1

    def hashes(self) -> np.ndarray:
        result = np.empty(len(self.starts) - 1, np.uint64)
        for block_start in range(0, len(result), _BLOCK_SIZE):
            starts = self.starts[block_start : block_start + _BLOCK_SIZE + 1]
            data = self.data[starts[0] : starts[-1]]
            offsets = starts[:-1] - starts[0]
            result[block_start : block_start + _BLOCK_SIZE] = hash_ranges(
                data, offsets, np.diff(starts) - 1
            )
        return result

    def spaced(self) -> pa.Array:
        """Return each word with its trailing space."""
        return to_binary_array(self.data, self.starts)

    def phrases(self, starts: np.ndarray, stops: np.ndarray) -> list[bytes]:
        """Return the words in each ``[start, stop)`` range, joined by spaces."""
        data = self.data.tobytes()
        byte_starts = self.starts[starts]
        byte_ends = np.maximum(self.starts[stops] - 1, byte_starts)
        return [
            data[start:end]
            for start, end in zip(byte_starts.tolist(), byte_ends.tolist())
        ]

    def joined(self, mask: np.ndarray) -> pa.Array:
        """Return the words of each text that ``mask`` selects, joined by spaces."""
        data, offsets = flatten_texts(self.spaced().filter(mask))
        return pc.binary_slice(
            to_binary_array(data, offsets[lengths_to_offsets(mask)[self.first]]), 0, -1
        )

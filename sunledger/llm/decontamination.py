"""Benchmark contamination detection using a set-similarity join with prefix filtering.

Each window of a benchmark item is a set of shingles, ordered by ascending corpus frequency. A
document span that matches the window must contain one of its first few shingles, so only those
are used as join keys. Length and position filters then prune the candidates, and the rest are
verified word by word. The benchmark is never broadcast: only a Bloom filter of bounded size is.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    bit_xor,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    lit,
    posexplode,
    struct,
    xxhash64,
)

from sunledger.distribution import broadcast_if_small, prepare_for_skew_join
from sunledger.llm import arrays
from sunledger.llm.arrays import Words
from sunledger.llm.corpus import select_texts
from sunledger.llm.parcels import Batches
from sunledger.workspace import materialize

MAX_FILTER_BITS = 2**27

_TRANSLATION_TABLE = arrays.make_translation_table(arrays.PUNCTUATION, lower=True)
_BITS_PER_TOKEN = 256
_TOKENS_PER_BATCH = 2**18
_CLASS_COLUMNS = ["class_high", "class_low"]
_OCCURRENCES_SCHEMA = (
    "doc_id long, n_words long, token long, place long, context binary"
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shingle_words: int = 3,
    min_containment: float = 1.0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Find the windows of the benchmark's ``item_id, text`` rows that occur in each document.

    Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased. A window is
    ``window`` consecutive words of an item, or the whole item if it is shorter. It matches a span
    of equal length that has at least ``min_containment`` of its shingles at the same offsets; by
    default, every word must match.

    Returns ``doc_id, n_words, n_hit, item_ids, spans`` for every document. ``n_hit`` counts the
    words covered by a match, ``item_ids`` lists the matched items as sorted strings, and ``spans``
    holds the matches as zero-based word offsets. An item without words has no windows. An item
    with a null id counts towards ``n_hit`` but is not listed, and rows that share an id are all
    attributed to it. A very long text is searched whole, using under ten times its size in memory.
    """
    if min(window, shingle_words) < 1 or not 0 < min_containment <= 1:
        raise ValueError(
            "Sizes must be at least 1, and min_containment above 0 and at most 1."
        )
    texts = select_texts(documents, id_col, text_col)
    item_windows = materialize(_build_item_windows(benchmark, window, shingle_words))
    windows = item_windows.drop("item_id").distinct()
    prefixes = materialize(
        _select_prefix_tokens(windows, texts, Fraction(str(min_containment)))
    )
    token_hits = materialize(
        _find_token_occurrences(texts, _Filter.of(prefixes), window)
    )

    candidates = (
        token_hits.join(broadcast_if_small(prefixes), "token")
        .withColumn("start", col("place") - col("offset"))
        .filter("n_words >= size AND start >= 0 AND start + size <= n_words")
    )
    span_sql = f"slice(split(string(context), ' '), least(place, {window - 1}) - offset + 1, size)"
    shingle_match_sql = "i -> slice(stretch, i, width) = slice(words, i, width)"
    occurrences = materialize(
        candidates.selectExpr(
            "*", f"{span_sql} AS stretch", "split(phrase, ' ') AS words"
        )
        .filter(
            f"size(filter(sequence(1, size - width + 1), {shingle_match_sql})) >= needed"
        )
        .selectExpr("doc_id", "phrase", "start", "start + size AS stop")
    )

    spans = occurrences.groupBy("doc_id").agg(
        array_sort(collect_set(struct("start", "stop"))).alias("spans")
    )
    items = _items_met(occurrences, item_windows)
    items = items.groupBy("doc_id").agg(
        array_sort(collect_set("item_id")).alias("item_ids")
    )
    covered_sql = (
        "array_distinct(flatten(transform(spans, s -> sequence(s.start, s.stop - 1))))"
    )
    return (
        token_hits.filter("token IS NULL")
        .join(spans, "doc_id", "left")
        .join(items, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n_words",
            f"bigint(nvl(array_size({covered_sql}), 0)) AS n_hit",
            "nvl(item_ids, array()) AS item_ids",
            "nvl(spans, array()) AS spans",
        )
    )


def _items_met(occurrences: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Return ``doc_id, item_id`` for each item with a window that occurs in the document.

    Windows with the same set of items, such as those of a shared prompt, form an equivalence class.
    A document is joined with each class's items once, however many of its windows it contains.
    """
    phrase_items = (
        item_windows.filter("item_id IS NOT NULL")
        .select("phrase", "item_id")
        .distinct()
    )
    class_hashes = (
        bit_xor(xxhash64(lit(name), "item_id")).alias(name) for name in _CLASS_COLUMNS
    )
    classes = materialize(phrase_items.groupBy("phrase").agg(*class_hashes))
    representatives = classes.groupBy(_CLASS_COLUMNS).agg(
        F.min("phrase").alias("phrase")
    )
    class_items = phrase_items.join(representatives, "phrase").drop("phrase")
    doc_classes = occurrences.join(broadcast_if_small(classes), "phrase").select(
        "doc_id", *_CLASS_COLUMNS
    )
    return (
        doc_classes.distinct()
        .join(broadcast_if_small(class_items), _CLASS_COLUMNS)
        .select("doc_id", "item_id")
    )


@dataclass(frozen=True)
class _Filter:
    """A Bloom filter that sets two bits per token: no false negatives, and few false positives."""

    bits: Broadcast
    widths: tuple[int, ...]

    @classmethod
    def of(cls, tokens: DataFrame) -> "_Filter":
        n_tokens, widths = tokens.agg(count("*"), collect_set("width")).first()
        n_bits = min(
            2 ** math.ceil(math.log2(_BITS_PER_TOKEN * max(n_tokens, 1))),
            MAX_FILTER_BITS,
        )
        hashes = tokens.selectExpr(
            "explode(array(token, shiftright(token, 32))) AS half"
        )
        slots = hashes.groupBy(expr(f"(half & {n_bits - 1}) DIV 64").alias("slot"))
        slots = slots.agg(
            expr("bit_or(shiftleft(1L, int(half & 63)))").alias("bits")
        ).toArrow()
        bitset = np.zeros(n_bits // 64, "<i8")
        bitset[slots["slot"].to_numpy()] = slots["bits"].to_numpy()
        return cls(
            tokens.sparkSession.sparkContext.broadcast(bitset.view(np.uint8)),
            tuple(widths),
        )

    def search(
        self, words: Words
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield, per width, the token, start and text index of shingles that pass the filter."""
        hashes = words.hashes()
        for width in self.widths:
            tokens = arrays.hash_windows(hashes, width).view(np.int64)
            blocks = np.array_split(tokens, len(tokens) // _TOKENS_PER_BATCH + 1)
            starts = np.flatnonzero(
                np.concatenate([self._has(block) for block in blocks])
            )
            starts = starts[self._has(tokens[starts] >> 32)]
            row_idx = np.searchsorted(words.first, starts, side="right") - 1
            in_bounds = starts + width <= words.first[row_idx + 1]
            yield tokens[starts[in_bounds]], starts[in_bounds], row_idx[in_bounds]

    def _has(self, hashes: np.ndarray) -> np.ndarray:
        bit_idx = hashes & (8 * len(self.bits.value) - 1)
        return (
            self.bits.value.take(bit_idx >> 3) >> (bit_idx & 7).astype(np.uint8) & 1
        ).view(bool)


def _build_item_windows(
    benchmark: DataFrame, window: int, shingle_words: int
) -> DataFrame:
    """Return one row per item window, with its phrase, word count, shingle width and hashes."""

    def extract_windows(batches: Batches) -> Batches:
        for batch in arrays.slices(batches):
            words = Words.of(batch["text"], _TRANSLATION_TABLE)
            hashes = words.hashes()
            sizes = np.minimum(np.diff(words.first), window)
            for size in np.unique(sizes[sizes > 0]).tolist():
                starts, row_idx = arrays.window_starts(words.first, size)
                starts = starts[sizes[row_idx] == size]
                row_idx = row_idx[sizes[row_idx] == size]
                width = min(shingle_words, size)
                tokens = arrays.hash_windows(hashes, width).view(np.int64)
                yield pa.record_batch(
                    {
                        "item_id": batch["item_id"].take(row_idx),
                        "phrase": words.phrases(starts, starts + size),
                        "size": np.full(len(starts), size, np.int32),
                        "width": np.full(len(starts), width, np.int32),
                        "tokens": list(
                            tokens[starts[:, None] + np.arange(size - width + 1)]
                        ),
                    }
                )

    items = benchmark.selectExpr("string(item_id) AS item_id", "nvl(text, '') AS text")
    schema = "item_id string, phrase binary, size int, width int, tokens array<long>"
    return items.mapInArrow(extract_windows, schema).withColumn(
        "phrase", col("phrase").cast("string")
    )


def _select_prefix_tokens(
    windows: DataFrame, texts: DataFrame, containment: Fraction
) -> DataFrame:
    """Select each window's rarest shingles: one more than the number of mismatches allowed."""
    shingles = windows.select("*", posexplode("tokens").alias("offset", "token")).drop(
        "tokens"
    )
    bloom_filter = _Filter.of(shingles)

    def count_tokens(batches: Batches) -> Batches:
        for batch in arrays.slices(batches):
            for tokens, *_ in bloom_filter.search(
                Words.of(batch["text"], _TRANSLATION_TABLE)
            ):
                tokens, counts = np.unique(tokens, return_counts=True)
                yield pa.record_batch({"token": tokens, "n": counts})

    partial_counts = texts.mapInArrow(count_tokens, "token long, n long").union(
        shingles.selectExpr("token", "1")
    )
    frequencies = partial_counts.groupBy("token").agg(F.sum("n").alias("frequency"))
    ranked_shingles = (
        shingles.join(prepare_for_skew_join(frequencies), "token")
        .groupBy("phrase", "size", "width")
        .agg(
            array_sort(collect_list(struct("frequency", "token", "offset"))).alias(
                "ranked"
            )
        )
    )
    numerator = containment.numerator
    denominator = containment.denominator
    min_matches = expr(
        f"(bigint(size(ranked)) * {numerator} + {denominator - 1}) DIV {denominator}"
    )
    return (
        ranked_shingles.withColumn("needed", min_matches)
        .selectExpr("*", "inline(slice(ranked, 1, size(ranked) - needed + 1))")
        .drop("ranked", "frequency")
    )


def _find_token_occurrences(
    texts: DataFrame, bloom_filter: _Filter, window: int
) -> DataFrame:
    """Return each candidate prefix token with its context, plus a null-token row per document."""

    def probe_filter(batches: Batches) -> Batches:
        for batch in arrays.slices(batches):
            words = Words.of(batch["text"], _TRANSLATION_TABLE)
            documents = pa.record_batch(
                {"doc_id": batch["doc_id"], "n_words": np.diff(words.first)}
            )
            nulls = [None] * len(batch)
            yield _append_occurrence_columns(documents, nulls, nulls, nulls)
            for tokens, starts, row_idx in bloom_filter.search(words):
                contexts = words.phrases(
                    np.maximum(starts - window + 1, words.first[row_idx]),
                    np.minimum(starts + window, words.first[row_idx + 1]),
                )
                positions = starts - words.first[row_idx]
                yield _append_occurrence_columns(
                    documents.take(row_idx), tokens, positions, contexts
                )

    return texts.mapInArrow(probe_filter, _OCCURRENCES_SCHEMA)


def _append_occurrence_columns(
    documents: pa.RecordBatch, tokens, positions, contexts
) -> pa.RecordBatch:
    return (
        documents.append_column("token", pa.array(tokens, pa.int64()))
        .append_column("place", pa.array(positions, pa.int64()))
        .append_column("context", pa.array(contexts, pa.binary()))
    )

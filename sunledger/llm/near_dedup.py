"""Cluster near-duplicates using fast similarity sketches, LSH banding and exact verification.

Buckets are never truncated or exploded into candidate pairs:

1. Documents with identical word sequences are deduplicated to one representative.
2. Every bucket member is compared with the bucket's pivot, its most central member. This resolves
   a large cluster of near-duplicates in linear time.
3. In buckets that still contain several groups, documents with too many unique shingles to reach
   the threshold are pruned.
4. In hot buckets, such as those from templated pages, each document outside the largest group is
   compared with a few random blocks. Linked groups are merged, and this repeats while it finds
   enough edges. Each round is linear and leaves a fraction of the documents for the next.
5. The remaining unmerged documents are compared with their whole bucket, in tiles of bounded size.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import count, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bit_xor,
    col,
    collect_list,
    desc,
    explode,
    expr,
    greatest,
    lit,
    min_by,
    nvl,
    struct,
    xxhash64,
)

from sunledger.distribution import broadcast_if_small, prepare_for_skew_join
from sunledger.llm import arrays, parcels, sketches
from sunledger.llm.arrays import Words
from sunledger.llm.corpus import select_texts
from sunledger.llm.parcels import Batches, make_structured_array
from sunledger.operators.networks import connected_components
from sunledger.workspace import materialize

_TRANSLATION_TABLE = arrays.make_translation_table(arrays.WHITE_SPACE, lower=True)
_SKETCH_SCHEMA = "doc_id long, n_shingles long, digest binary, bands array<long>"
_POSTING_DTYPE = np.dtype(
    [("shingle", "u8"), ("doc_id", "i8"), ("n_shingles", "i4"), ("shared", "?")]
)
_POSTINGS_BUFFER_BYTES = 6 * 2**20
_POSTINGS_BUCKET_BYTES = 16 * 2**20
_POSTINGS_PER_BATCH = 2**20
# A document occupies one block slot per this many shingles, with a minimum of one slot.
_SHINGLES_PER_TILE_SLOT = 1024
# Approximate number of bands in which a pivot collides with a near-duplicate.
_COLLISIONS_PER_COPY = 8
# Block count at which a bucket is hot, and the edges per candidate needed to run another trial.
_CROWDED_BLOCKS, _MIN_LINKED = 3, 0.2
_TRIALS_PER_DOCUMENT = 4
# Approximate shingles per pass and cells per matrix when counting a tile's intersections.
_SHINGLES_PER_PASS, _MATRIX_CELLS = 2**19, 2**21


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    sketch_size: int = 192,
    miss_rate: float = 1e-6,
    block_size: int = 128,
) -> DataFrame:
    """Cluster documents transitively linked by a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, and A to Z are lowercased. Similarity is computed on sets of
    distinct shingles. A text shorter than ``shingle_words`` is a single shingle, and a text with no
    words matches nothing. Returns ``doc_id, n_shingles, component_id, kept`` for every document,
    keeping the smallest id in each component. Every edge is verified on the full shingle sets. A
    pair exactly at the threshold shares no band with probability ``miss_rate``, and more similar
    pairs are missed far less often. A tile compares two blocks of about ``block_size`` documents,
    or fewer if they are long. A very long text is compared whole, which needs about ten times its
    size in memory.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be at least 1, and threshold above 0 and at most 1"
        )
    rule = _SimilarityConfig(shingle_words, Fraction(str(threshold)), block_size)
    texts = select_texts(documents, id_col, text_col)
    rows_per_band = sketches.choose_rows_per_band(threshold, sketch_size, miss_rate)
    doc_sketches = materialize(
        _compute_sketches(texts, rule, sketch_size, rows_per_band)
    )

    first_doc = min_by(struct("doc_id", "n_shingles", "bands"), "doc_id").alias("first")
    unique_docs = doc_sketches.filter("n_shingles > 0").groupBy("digest").agg(first_doc)
    unique_docs = unique_docs.select("digest", "first.*")
    candidates = materialize(_filter_shared_buckets(unique_docs))
    texts = materialize(
        texts.join(broadcast_if_small(candidates.select("doc_id")), "doc_id", "semi")
    )
    members = materialize(_assign_pivots(candidates))
    pivot_edges = materialize(_verify(_build_pivot_tiles(members, rule), texts, rule))

    # A group is a subset of a component: the documents with the same most central linked pivot.
    groups = pivot_edges.groupBy(col("b").alias("doc_id"))
    members = _join_labels(
        members, groups.agg(min_by("a", "tile").alias("group")), "group"
    )
    members = materialize(
        _filter_multi_group_buckets(materialize(members.drop("pivot")))
    )
    members = materialize(
        members.join(_find_isolated_members(texts, members, rule), "doc_id", "anti")
    )
    edges = pivot_edges.select("a", "b")
    for new_edges in _find_cross_group_edges(members, texts, rule):
        edges = edges.union(new_edges)
    labels = connected_components(edges)

    labelled = _join_labels(
        unique_docs, labels.toDF("doc_id", "component_id"), "component_id"
    )
    components = labelled.select("digest", "component_id")
    return doc_sketches.join(components, "digest", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "nvl(component_id, doc_id) AS component_id",
        "doc_id = nvl(component_id, doc_id) AS kept",
    )


@dataclass(frozen=True)
class _SimilarityConfig:
    """Shingle length, Jaccard threshold and block size for comparing documents."""

    shingle_words: int
    threshold: Fraction
    block_size: int

    def reaches(self, part, total):
        """Return whether ``part / total`` meets the threshold. Accepts integers or columns."""
        return part * self.threshold.denominator >= total * self.threshold.numerator

    def hashed_sets(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes, and the text index of each hash."""
        hashes = words.hashes()
        counts = np.diff(words.first)
        shingles = np.zeros_like(hashes)
        starts = words.first[:-1]
        n_windows = max(len(hashes) - self.shingle_words + 1, 0)
        shingles[:n_windows] = arrays.hash_windows(hashes, self.shingle_words)
        for width in np.unique(
            counts[(counts > 0) & (counts < self.shingle_words)]
        ).tolist():
            short_starts = starts[counts == width]
            shingles[short_starts] = arrays.hash_windows(hashes, width)[short_starts]
        del hashes

        stops = starts + np.maximum(counts - self.shingle_words + 1, counts > 0)
        for start, stop in zip(starts.tolist(), stops.tolist()):
            shingles[start:stop].sort()
        doc_indices = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
        keep_mask = arrays.is_run_start(shingles) | arrays.is_run_start(doc_indices)
        keep_mask &= arrays.range_coverage_mask(starts, stops, len(shingles))
        return shingles[keep_mask], doc_indices[keep_mask]

    def intersections(self, texts: pa.Table) -> np.ndarray:
        """Return exact pairwise shingle intersection sizes, with set sizes on the diagonal."""
        codes, offsets = self._word_numbers(texts)
        windows = sliding_window_view(codes, self.shingle_words)
        n_passes = len(codes) // _SHINGLES_PER_PASS + 1
        stops = offsets[1:] - self.shingle_words + 1
        pass_ids = windows.sum(axis=1, dtype=np.int32) % n_passes
        pass_ids[~arrays.range_coverage_mask(offsets[:-1], stops, len(windows))] = -1

        overlaps = np.zeros((len(texts), len(texts)), np.int64)
        for starts in (
            np.flatnonzero(pass_ids == pass_id) for pass_id in range(n_passes)
        ):
            byte_offsets = np.arange(len(starts) + 1) * windows[0].nbytes
            shingles = arrays.to_binary_array(
                windows[starts].ravel(), byte_offsets
            ).dictionary_encode()
            doc_indices = np.searchsorted(offsets, starts, side="right") - 1
            overlaps += _count_co_occurrences(
                doc_indices, shingles.indices.to_numpy(), len(texts)
            )
        return overlaps

    def _word_numbers(self, texts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return dictionary-encoded words and text offsets, padding short texts to one shingle."""
        word_arrays, counts = [], []
        for words in (
            Words.of(batch["text"], _TRANSLATION_TABLE) for batch in texts.to_batches()
        ):
            word_arrays.append(words.spaced())
            counts.append(np.diff(words.first))
        counts = np.concatenate(counts)
        encoded = pa.chunked_array(word_arrays).dictionary_encode()
        codes = np.concatenate([chunk.indices.to_numpy() for chunk in encoded.chunks])
        padding = np.maximum(self.shingle_words - counts, 0)
        if padding.any():
            codes = np.insert(codes, np.repeat(np.cumsum(counts), padding), -1)
        return codes, arrays.lengths_to_offsets(counts + padding)


def _count_co_occurrences(
    doc_indices: np.ndarray, items: np.ndarray, n_docs: int
) -> np.ndarray:
    """Count the distinct items shared by each document pair, using incidence matrix products."""
    is_repeated = np.bincount(items) > 1
    shared_mask = is_repeated[items]
    overlaps = np.diag(np.bincount(doc_indices[~shared_mask], minlength=n_docs))
    doc_indices = doc_indices[shared_mask]
    columns = (np.cumsum(is_repeated) - 1)[items[shared_mask]]
    n_columns = is_repeated.sum()
    chunk_size = _MATRIX_CELLS // n_docs + 1
    for start in range(0, n_columns, chunk_size):
        incidence = np.zeros((n_docs, min(chunk_size, n_columns - start)), np.float32)
        in_chunk = (start <= columns) & (columns < start + chunk_size)
        incidence[doc_indices[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps


def _compute_sketches(
    texts: DataFrame, rule: _SimilarityConfig, size: int, rows_per_band: int
) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = Words.of(batch["text"], _TRANSLATION_TABLE)
        shingles, doc_indices = rule.hashed_sets(words)
        signatures = sketches.compute_fast_sketches(
            shingles, doc_indices, len(batch), size
        )
        normalised_texts = np.split(words.data, words.starts[words.first[1:-1]])
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": np.bincount(doc_indices, minlength=len(batch)),
                "digest": [hashlib.sha256(text).digest() for text in normalised_texts],
                "bands": list(sketches.compute_band_keys(signatures, rows_per_band)),
            }
        )

    return texts.mapInArrow(
        lambda batches: map(sketch_batch, arrays.slices(batches)), _SKETCH_SCHEMA
    )


def _filter_shared_buckets(unique_docs: DataFrame) -> DataFrame:
    """Return colliding documents with their shared ``buckets`` and collision count (``meetings``)."""
    members = unique_docs.select(
        explode("bands").alias("bucket"), "doc_id", "n_shingles"
    )
    bucket_sizes = members.groupBy("bucket").agg((F.count("*") - 1).alias("others"))
    return (
        members.join(prepare_for_skew_join(bucket_sizes.filter("others > 0")), "bucket")
        .groupBy("doc_id", "n_shingles")
        .agg(collect_list("bucket").alias("buckets"), F.sum("others").alias("meetings"))
    )


def _assign_pivots(candidates: DataFrame) -> DataFrame:
    """Return ``bucket, doc_id, n_shingles, pivot`` for every bucket member except the pivot.

    The pivot is the member with the most collisions. In a cluster of near-duplicates this is the
    least edited document, which matches the most members and is the pivot of most buckets.
    """
    members = candidates.withColumn("bucket", explode("buckets"))
    pivots = members.groupBy("bucket").agg(
        expr("max(struct(meetings, doc_id AS id)) AS pivot")
    )
    members = members.join(prepare_for_skew_join(pivots), "bucket").filter(
        "doc_id <> pivot.id"
    )
    return members.select("bucket", "doc_id", "n_shingles", "pivot")


def _join_labels(df: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Left-join ``labels``, defaulting ``label_col`` to the document's own id."""
    return df.join(labels, "doc_id", "left").withColumn(
        label_col, nvl(label_col, "doc_id")
    )


def _build_pivot_tiles(members: DataFrame, rule: _SimilarityConfig) -> DataFrame:
    """Build tiles of one pivot and a block of its candidates. The most central pivots sort first."""
    n_blocks = f"pivot.meetings DIV {_COLLISIONS_PER_COPY * rule.block_size} + 1"
    tile_rows = members.selectExpr(
        f"array(-pivot.meetings, pivot.id, pmod(xxhash64(doc_id), {n_blocks})) AS tile",
        "stack(2, pivot.id, true, doc_id, false) AS (doc_id, waits)",
    )
    return tile_rows.distinct().selectExpr("*", "doc_id AS group", "NOT waits AS looks")


def _find_cross_group_edges(
    members: DataFrame, texts: DataFrame, rule: _SimilarityConfig
) -> Iterator[DataFrame]:
    """Yield the edges from each round of random trials, then from an exhaustive final pass.

    The exhaustive pass replicates each member once per open block, so trials start only in buckets
    with many open blocks. After a productive round, closed blocks count too, so trials also cover
    the last few documents outside a large ``home`` group.
    """
    layouts = materialize(_compute_bucket_layouts(members, rule))
    n_blocks = col("open")
    for trial in count():
        hot_buckets = layouts.filter(n_blocks >= _CROWDED_BLOCKS)
        if hot_buckets.isEmpty():
            break
        hot_members = members.join(prepare_for_skew_join(hot_buckets), "bucket")
        count_exprs = F.count("*"), approx_count_distinct("doc_id")
        n_rows, n_docs = hot_members.filter("group <> home").agg(*count_exprs).first()
        tiles = _sample_trial_tiles(
            hot_members, trial, share=_TRIALS_PER_DOCUMENT * n_docs / n_rows
        )
        edges = materialize(_verify(tiles, texts, rule).select("a", "b").distinct())
        yield edges
        if edges.count() < _MIN_LINKED * n_docs:
            break
        merged_groups = connected_components(edges).toDF("group", "joined")
        members = members.join(prepare_for_skew_join(merged_groups), "group", "left")
        members = materialize(
            members.withColumn("group", nvl("joined", "group")).drop("joined")
        )
        layouts = materialize(_compute_bucket_layouts(members, rule))
        n_blocks = col("open") + col("closed")
    yield _verify(_build_covering_tiles(members, layouts), texts, rule).select("a", "b")


def _compute_bucket_layouts(members: DataFrame, rule: _SimilarityConfig) -> DataFrame:
    """Compute the block counts of each bucket that contains several groups.

    ``home`` is the largest group and ``apart`` is the number of other groups. Members of ``home``
    need not be compared with each other, so they fill ``closed`` blocks, which are compared only
    with the ``open`` blocks that hold the other groups.
    """
    slots = F.sum(greatest(col("n_shingles") / _SHINGLES_PER_TILE_SLOT, lit(1))).alias(
        "seats"
    )
    groups = members.groupBy("bucket", "group").agg(slots)
    layouts = groups.groupBy("bucket").agg(
        expr("max(struct(seats, group)).group AS home"),
        expr("count(*) - 1 AS apart"),
        expr(f"ceil((sum(seats) - max(seats)) / {rule.block_size}) AS open"),
        expr(f"ceil(max(seats) / {rule.block_size}) AS closed"),
    )
    return layouts.filter("apart > 0")


def _sample_trial_tiles(members: DataFrame, trial: int, share: float) -> DataFrame:
    """Sample a fraction ``share`` of tiles, each one random open block and at most one closed."""
    sample_filter = f"pmod(xxhash64(tile), {2**20}) < {share}D * {2**20}"
    n_blocks = "if(group = home, greatest(open, closed), open)"
    block = f"pmod(xxhash64({trial}, bucket, doc_id), {n_blocks})"
    return (
        members.withColumn("tile", expr(f"array(bucket, {block}, {trial}L)"))
        .filter(f"tile[1] < open AND {sample_filter}")
        .selectExpr(
            "tile", "doc_id", "group", "group <> home AS waits", "true AS looks"
        )
    )


def _build_covering_tiles(members: DataFrame, layouts: DataFrame) -> DataFrame:
    """Build two-block tiles covering all pairs in a bucket, except within its largest group."""
    doc_hash = "xxhash64(doc_id)"
    block = f"if(group = home, open + pmod({doc_hash}, closed), pmod({doc_hash}, open))"
    return (
        members.join(prepare_for_skew_join(layouts), "bucket")
        .withColumn("block", expr(block))
        .withColumn(
            "other",
            expr("explode(sequence(0, open - 1 + if(block < open, closed, 0)))"),
        )
        .selectExpr(
            "array(bucket, least(block, other), greatest(block, other)) AS tile",
            "doc_id",
            "group",
            "block <= other AS waits",
            "block >= other AS looks",
        )
    )


def _filter_multi_group_buckets(members: DataFrame) -> DataFrame:
    """Keep the members of multi-group buckets, deduplicating buckets with identical membership."""
    membership_hashes = [bit_xor(xxhash64(lit(seed), "doc_id")) for seed in (0, 1)]
    buckets = members.groupBy("bucket").agg(
        array(*membership_hashes).alias("membership"),
        (F.min("group") < F.max("group")).alias("mixed"),
    )
    distinct_buckets = (
        buckets.filter("mixed")
        .groupBy("membership")
        .agg(F.min("bucket").alias("bucket"))
    )
    return members.join(distinct_buckets.select("bucket"), "bucket", "semi")


def _find_isolated_members(
    texts: DataFrame, members: DataFrame, rule: _SimilarityConfig
) -> DataFrame:
    """Find members that share too few shingles with all other members to match any of them."""
    max_postings = members.selectExpr("nvl(sum(n_shingles), 0)").first()[0]
    num_buckets = parcels.estimate_bucket_count(
        texts, max_postings * _POSTING_DTYPE.itemsize, _POSTINGS_BUCKET_BYTES
    )

    def emit_postings(batches: Batches) -> Batches:
        for batch in arrays.slices(batches, _POSTINGS_BUFFER_BYTES):
            shingles, doc_indices = rule.hashed_sets(
                Words.of(batch["text"], _TRANSLATION_TABLE)
            )
            shingles, first_indices, counts = np.unique(
                shingles, return_index=True, return_counts=True
            )
            doc_ids = batch["doc_id"].to_numpy()
            set_sizes = np.bincount(doc_indices)
            for start in range(0, len(shingles), _POSTINGS_PER_BATCH):
                chunk = slice(start, start + _POSTINGS_PER_BATCH)
                postings = make_structured_array(
                    _POSTING_DTYPE,
                    shingle=shingles[chunk],
                    doc_id=doc_ids[doc_indices[first_indices[chunk]]],
                    n_shingles=set_sizes[doc_indices[first_indices[chunk]]],
                    shared=counts[chunk] > 1,
                )
                yield parcels.pack(shingles[chunk] % num_buckets, postings)

    def count_unique_shingles(postings: np.ndarray, _: bytes) -> pa.Table:
        _, codes, counts = np.unique(
            postings["shingle"], return_inverse=True, return_counts=True
        )
        unique_postings = postings[(counts[codes] == 1) & ~postings["shared"]]
        doc_ids, first_indices, counts = np.unique(
            unique_postings["doc_id"], return_index=True, return_counts=True
        )
        return pa.table(
            {
                "doc_id": doc_ids,
                "n_shingles": unique_postings["n_shingles"][first_indices],
                "own": counts,
            }
        )

    texts = texts.join(members, "doc_id", "semi")
    schema = "doc_id long, n_shingles int, own long"
    unique_counts = parcels.exchange(
        texts, emit_postings, _POSTING_DTYPE, count_unique_shingles, schema, num_buckets
    )
    set_size = F.max("n_shingles").cast("long")
    flagged = unique_counts.groupBy("doc_id").agg(
        rule.reaches(set_size - F.sum("own"), set_size).alias("may_link")
    )
    return flagged.filter("NOT may_link").select("doc_id")


def _verify(tiles: DataFrame, texts: DataFrame, rule: _SimilarityConfig) -> DataFrame:
    """Return ``a, b, tile`` for edges between groups, verified by exact Jaccard similarity.

    Within a tile, each probe row (``looks``) is compared with every earlier build row (``waits``).
    """

    def split_by_tile(batches: Batches) -> Iterator[tuple[list[int], pa.RecordBatch]]:
        for batch in arrays.slices(batches):
            keys = batch["tile"].flatten().to_numpy().view("i8, i8, i8")
            for start, stop in arrays.iter_run_bounds(keys):
                yield list(keys[start].item()), batch.slice(start, stop - start)

    def verify_partition(batches: Batches) -> Batches:
        edges = (
            {"a": a, "b": b, "tile": tile}
            for tile, tile_batches in groupby(split_by_tile(batches), key=itemgetter(0))
            for a, b in _find_spanning_edges(
                pa.Table.from_batches(batch for _, batch in tile_batches), rule
            )
        )
        while chunk := list(islice(edges, 10_000)):
            yield pa.RecordBatch.from_pylist(chunk)

    tiles_with_text = tiles.join(texts, "doc_id").withColumn(
        "text", col("text").cast("binary")
    )
    sorted_tiles = tiles_with_text.repartition("tile").sortWithinPartitions(
        "tile", desc("waits"), "doc_id"
    )
    return sorted_tiles.mapInArrow(verify_partition, "a long, b long, tile array<long>")


def _find_spanning_edges(
    tile_rows: pa.Table, rule: _SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield the edges of one tile, skipping pairs that earlier edges already connect."""
    groups, is_build, is_probe = (
        tile_rows[name].to_numpy() for name in ("group", "waits", "looks")
    )
    candidate_mask = np.tril(is_probe[:, None] & is_build & (groups[:, None] != groups))
    if not candidate_mask.any():
        return
    overlaps = rule.intersections(tile_rows)
    roots = groups.copy()
    unions = np.add.outer(overlaps.diagonal(), overlaps.diagonal()) - overlaps
    # Prefilter with floats, then recheck with Python ints so high-precision thresholds stay exact.
    is_match = candidate_mask & (overlaps >= (float(rule.threshold) - 1e-9) * unions)
    is_match[is_match] = rule.reaches(
        overlaps[is_match].astype(object), unions[is_match].astype(object)
    )
    for row in np.flatnonzero(is_match.any(axis=1)):
        while len(neighbours := np.flatnonzero(is_match[row] & (roots != roots[row]))):
            roots[roots == roots[row]] = roots[neighbours[0]]
            yield int(groups[neighbours[0]]), int(groups[row])

"""Exact deduplication by a tree merge of sorted digest runs.

Each partition sorts its document fingerprints into a run. In every round, groups of partitions
(``partners``) split their runs by digest range and shuffle them, so that each merges one range for
the whole group. Every range is thus reduced along its own binomial tree, and no node holds more
than an input partition did. Duplicates are combined at every level, so even a text that makes up a
third of the corpus arrives as one entry per partner.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lpad,
    octet_length,
    regexp_replace,
    sha2,
    spark_partition_id,
    unhex,
    xxhash64,
)

from sunledger.distribution import broadcast_if_small
from sunledger.llm.arrays import (
    to_binary_array,
    iter_run_bounds,
    flatten_texts,
    is_run_start,
)
from sunledger.llm.corpus import select_texts
from sunledger.llm.parcels import make_structured_array
from sunledger.workspace import materialize

# A fingerprint is a text's SHA-256, plus its length and an independent hash as collision checks.
_FINGERPRINT_BYTES = 32 + 8 + 8
_ENTRY_DTYPE = np.dtype(
    [("fingerprint", f"S{_FINGERPRINT_BYTES}"), ("keep_id", "i8"), ("size", "i8")]
)
_RUNS_ARROW_SCHEMA = pa.schema(
    {"digest_range": pa.int64(), "partners": pa.int64(), "run": pa.binary()}
)
_RUNS_DDL = "digest_range long, partners long, run binary"


def find_exact_duplicates(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    fan_in: int = 16,
) -> DataFrame:
    """Group documents with identical text after collapsing runs of ASCII whitespace to one space.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256`` for every document; the smallest id
    in each group is kept. Null and empty texts form one group. Each merge takes at most ``fan_in``
    runs and combines two entries only if digest, length and check hash all match. Finally, the
    texts within each group are compared, so a hash collision raises instead of dropping a document.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    texts = select_texts(documents, id_col, text_col)
    normalized_text = regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    fingerprints_df = materialize(
        texts.withColumn("text", normalized_text).select(
            "doc_id", _fingerprint().alias("fingerprint")
        )
    )
    groups = materialize(
        fingerprints_df.join(
            _find_duplicate_fingerprints(fingerprints_df, fan_in), "fingerprint", "left"
        ).selectExpr(
            "doc_id",
            "nvl(keep_id, doc_id) AS keep_id",
            "nvl(size, 1L) AS group_size",
            "doc_id = nvl(keep_id, doc_id) AS kept",
            "lower(hex(substring(fingerprint, 1, 32))) AS text_sha256",
        )
    )
    _check_hash_collisions(texts, normalized_text, groups)
    return groups


def _fingerprint() -> Column:
    checks = (
        lpad(F.hex(check_fn("text")), 16, "0") for check_fn in (octet_length, xxhash64)
    )
    return unhex(concat(sha2("text", 256), *checks))


def _find_duplicate_fingerprints(
    fingerprints_df: DataFrame, max_fan_in: int
) -> DataFrame:
    """Return ``fingerprint, keep_id, size`` for every text that occurs more than once."""
    n_leaves = max(fingerprints_df.rdd.getNumPartitions(), 2)
    n_rounds = math.ceil(math.log(n_leaves, max_fan_in))
    fan_in = next(k for k in range(2, max_fan_in + 2) if k**n_rounds >= n_leaves)

    def sort_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = []
        for batch in batches:
            fingerprints = flatten_texts(batch["fingerprint"])[0].view(
                _ENTRY_DTYPE["fingerprint"]
            )
            doc_ids = batch["doc_id"].to_numpy()
            partition_id = batch["leaf"][0].as_py()
            runs.append(
                _merge(
                    [
                        make_structured_array(
                            _ENTRY_DTYPE,
                            fingerprint=fingerprints,
                            keep_id=doc_ids,
                            size=1,
                        )
                    ]
                )
            )
        if runs:
            yield from _split_run_by_digest(
                _merge(runs), fan_in, partition_id // fan_in
            ).to_batches()

    def make_merge_fn(level: int):
        def merge_and_split(runs: pa.Table) -> pa.Table:
            partners = runs["partners"][0].as_py() // fan_in
            return _split_run_by_digest(
                _merge(_unpack_runs(runs)), fan_in ** (level + 1), partners
            )

        return merge_and_split

    runs = fingerprints_df.withColumn("leaf", spark_partition_id()).mapInArrow(
        sort_partition, _RUNS_DDL
    )
    for level in range(1, n_rounds):
        runs = runs.groupBy("digest_range", "partners").applyInArrow(
            make_merge_fn(level), _RUNS_DDL
        )
    return runs.groupBy("digest_range").applyInArrow(
        _merge_final_runs, "fingerprint binary, keep_id long, size long"
    )


def _unpack_runs(runs: pa.Table) -> list[np.ndarray]:
    return [np.frombuffer(run, _ENTRY_DTYPE) for run in runs["run"].to_pylist()]


def _merge(runs: list[np.ndarray]) -> np.ndarray:
    """Merge sorted runs and deduplicate by fingerprint, keeping the smallest id and total size."""
    entries = np.concatenate(runs)
    # NumPy's stable sort is a natural merge sort: it finds the sorted runs and only merges them.
    entries = entries[np.argsort(entries["fingerprint"], kind="stable")]
    starts = np.flatnonzero(is_run_start(entries["fingerprint"]))
    return make_structured_array(
        _ENTRY_DTYPE,
        fingerprint=entries["fingerprint"][starts],
        keep_id=np.minimum.reduceat(entries["keep_id"], starts),
        size=np.add.reduceat(entries["size"], starts),
    )


def _split_run_by_digest(run: np.ndarray, n_ranges: int, partners: int) -> pa.Table:
    """Range-partition a sorted run into ``n_ranges`` equal-width digest ranges."""
    digest_prefixes = np.ndarray(
        len(run), ">u4", run, strides=(_ENTRY_DTYPE.itemsize,)
    ).astype(np.int64)
    digest_ranges = (digest_prefixes * n_ranges) >> 32
    parts = [
        {
            "digest_range": digest_ranges[start],
            "partners": partners,
            "run": run[start:stop].tobytes(),
        }
        for start, stop in iter_run_bounds(digest_ranges)
    ]
    return pa.Table.from_pylist(parts, _RUNS_ARROW_SCHEMA)


def _merge_final_runs(runs: pa.Table) -> pa.Table:
    run = _merge(_unpack_runs(runs))
    run = run[run["size"] > 1]
    data = np.frombuffer(run["fingerprint"].tobytes(), np.uint8)
    fingerprints = to_binary_array(data, _FINGERPRINT_BYTES * np.arange(len(run) + 1))
    return pa.table(
        {"fingerprint": fingerprints, "keep_id": run["keep_id"], "size": run["size"]}
    )


def _check_hash_collisions(
    texts: DataFrame, normalized_text: Column, groups: DataFrame
) -> None:
    duplicates = broadcast_if_small(
        groups.filter("group_size > 1").select("doc_id", "keep_id")
    )
    distinct_texts = (
        texts.join(duplicates, "doc_id").select("keep_id", normalized_text).distinct()
    )
    collision = distinct_texts.groupBy("keep_id").count().filter("count > 1").first()
    if collision:
        raise RuntimeError(
            f"Different texts share the fingerprint of document {collision.keep_id}."
        )

"""Token totals by source, language and tokenizer version, updated incrementally by signed deltas.

The cost of a batch depends only on its own changes: deltas are pre-aggregated before the shuffle
and added to the latest totals, so earlier documents are never rescanned.
"""

import hashlib
import re
import uuid
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    element_at,
    lit,
    make_valid_utf8,
    nvl,
    octet_length,
    regexp_extract,
    split,
)

from sunledger.llm import arrays, tokens
from sunledger.llm.corpus import deduplicate_by_id
from sunledger.llm.parcels import Batches
from sunledger.sources.files import FileSystem
from sunledger.workspace import create_small_df

KEY_COLUMNS = ("source", "lang", "tokenizer")
MEASURE_COLUMNS = ("n_documents", "n_bytes", "n_tokens")

_KEY_FIELDS = "source string, lang string, tokenizer string"
_COUNTS_SCHEMA = f"doc_id long, {_KEY_FIELDS}, n_bytes long, n_tokens long"
_TOTALS_SCHEMA = f"{_KEY_FIELDS}, n_documents long, n_bytes long, n_tokens long"
_COMMIT_DIR_PATTERN = re.compile(r"(\d{10})-(.+)")


def tokenizer_version(path: str) -> str:
    """Return the file stem plus a SHA-256 prefix, so that editing the file changes the version."""
    return (
        f"{Path(path).stem}@{hashlib.sha256(Path(path).read_bytes()).hexdigest()[:12]}"
    )


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id, source, lang, tokenizer, n_bytes, n_tokens`` for every document.

    Empty texts have zero tokens. A null source or language is preserved and is a valid grouping
    key. Very long texts are counted in full, using about ten times their size in memory.
    """
    get_encoder = tokens.distribute_encoder(documents.sparkSession, tokenizer_path)

    def add_token_counts(batches: Batches) -> Batches:
        for batch in arrays.slices(batches, tokens.BUFFER_BYTES):
            counts = np.diff(get_encoder().encode(batch["text"])[1])
            yield batch.drop_columns("text").append_column("n_tokens", pa.array(counts))

    texts = deduplicate_by_id(documents).select(
        col("doc_id").cast("long"),
        col("source").cast("string"),
        col("lang").cast("string"),
        lit(tokenizer_version(tokenizer_path)).alias("tokenizer"),
        nvl(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        make_valid_utf8(nvl("text", lit(""))).alias("text"),
    )
    return texts.mapInArrow(add_token_counts, _COUNTS_SCHEMA)


class TokenLedger:
    """Token totals stored as plain Parquet, with one snapshot directory per committed batch.

    Commits are atomic: each snapshot is written to a staging directory and then renamed.
    Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path.rstrip("/")
        self._files = FileSystem(spark, path)

    def batches(self) -> list[str]:
        """Return the ids of the committed batches, oldest first."""
        return [
            _COMMIT_DIR_PATTERN.fullmatch(commit_dir)[2]
            for commit_dir in self._commits()
        ]

    def totals(self, as_of: str | None = None) -> DataFrame:
        """Return the latest totals, or the snapshot committed by batch ``as_of``."""
        commits = self._commits()
        if not commits and as_of is None:
            return create_small_df(self._spark, [], _TOTALS_SCHEMA)
        commit_dir = commits[-1 if as_of is None else self.batches().index(as_of)]
        return self._spark.read.schema(_TOTALS_SCHEMA).parquet(
            f"{self._path}/{commit_dir}"
        )

    def history(self) -> DataFrame:
        """Return the totals after each batch, with its ``batch_number`` and ``batch_id``."""
        paths = (f"{self._path}/{commit_dir}" for commit_dir in self._commits())
        parent_dir = element_at(split("_metadata.file_path", "/"), -2)
        batch_number, batch_id = (
            regexp_extract(parent_dir, _COMMIT_DIR_PATTERN.pattern, group)
            for group in (1, 2)
        )
        snapshots = self._spark.read.schema(_TOTALS_SCHEMA).parquet(*paths)
        batch_columns = batch_number.cast("int").alias("batch_number"), batch_id.alias(
            "batch_id"
        )
        return snapshots.select(*batch_columns, "*")

    def commit(
        self,
        batch_id: str,
        inserted: DataFrame | None = None,
        deleted: DataFrame | None = None,
        revised: tuple[DataFrame, DataFrame] | None = None,
    ) -> bool:
        """Apply a batch of changes idempotently. Return False if its id is already committed.

        Changes are ``count_tokens`` output rows, and ``revised`` is a ``(before, after)`` pair.
        Rows are not deduplicated, and null counts are treated as 0. Deltas commute, so batches may
        arrive in any order: a delete that precedes its insert shows as a negative total until the
        insert is committed. Keys whose totals are all 0 are dropped.
        """
        if not re.fullmatch(r"[\w.-]+", batch_id):
            raise ValueError(
                "A batch id may hold only letters, digits, '_', '.' and '-'."
            )
        committed_ids = self.batches()
        if batch_id in committed_ids:
            return False
        before, after = revised or (None, None)
        changes = ((inserted, 1), (deleted, -1), (before, -1), (after, 1))
        deltas = [
            _to_signed_deltas(counts, sign)
            for counts, sign in changes
            if counts is not None
        ]
        grouped = reduce(
            lambda acc, delta: acc.union(delta), deltas, self.totals()
        ).groupBy(*KEY_COLUMNS)
        totals = grouped.agg(
            *(F.sum(measure).alias(measure) for measure in MEASURE_COLUMNS)
        )

        staging_path = f"{self._path}/_draft-{uuid.uuid4().hex}"
        totals.filter(
            " OR ".join(f"{measure} <> 0" for measure in MEASURE_COLUMNS)
        ).write.parquet(staging_path)
        if self.batches() != committed_ids:
            raise RuntimeError(
                f"Another writer changed {self._path}; commit {batch_id} again."
            )
        self._files.rename(
            staging_path, f"{self._path}/{len(committed_ids):010d}-{batch_id}"
        )
        return True

    def _commits(self) -> list[str]:
        return sorted(
            filter(_COMMIT_DIR_PATTERN.fullmatch, self._files.names_in(self._path))
        )


def _to_signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    return counts.selectExpr(
        *KEY_COLUMNS,
        f"{sign}L AS n_documents",
        f"{sign}L * nvl(n_bytes, 0) AS n_bytes",
        f"{sign}L * nvl(n_tokens, 0) AS n_tokens",
    )

"""Predefined queries that take ``(spark, data_dir)`` and apply each operator to a full table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sunledger.llm import (
    decontamination,
    exact_dedup,
    licenses,
    near_dedup,
    packing,
    periodic_runs,
    quality,
    substring_dedup,
    suffix_dedup,
    tokens,
    toxicity,
    warc,
)
from sunledger.llm.corpus import (
    mark_ids_unique,
    deduplicate_by_id,
    limit_arrow_batch_size,
    exclude_documents,
)
from sunledger.llm.labelled import held_out
from sunledger.llm.token_counts import TokenLedger, count_tokens
from sunledger.sources.tables import table_path
from sunledger.workspace import new_temp_path, materialize


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table and limit the session's Arrow batch size to handle long texts."""
    limit_arrow_batch_size(spark)
    table = spark.read.parquet(table_path(data_dir, table_name))
    return deduplicate_by_id(table) if table_name == "documents" else table


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame
) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labels outside the held-out fold."""
    return toxicity.train(documents, labels.filter(~held_out()))


def train_quality_model(
    documents: DataFrame, labels: DataFrame
) -> quality.QualityModel:
    """Train the quality model on the labels outside the held-out fold."""
    return quality.train(documents, labels.filter(~held_out()))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by whitespace-normalized text and flag the one to keep in each group."""
    return exact_dedup.find_exact_duplicates(read(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and its offending sentences."""
    documents = read(spark, data_dir, "documents")
    model = train_toxicity_model(documents, read(spark, data_dir, "labels"))
    return toxicity.score(documents, model).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "offending",
    )


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return token totals by source, language and tokenizer at ingestion and after each cleaning step.

    All documents are inserted, exact duplicates are deleted, and the counts of texts with periodic
    runs are updated after the runs are collapsed. Only those texts are tokenized again.
    """
    documents = read(spark, data_dir, "documents")
    tokenizer = tokens.resolve_tokenizer_path()
    documents = mark_ids_unique(documents.select("doc_id", "source", "lang", "text"))
    ledger = TokenLedger(spark, new_temp_path(spark, "token-ledger"))
    counts = materialize(count_tokens(documents, tokenizer))
    ledger.commit("arrived", inserted=counts)

    duplicates = materialize(
        exact_dedup.find_exact_duplicates(documents).filter("NOT kept").select("doc_id")
    )
    ledger.commit("copies-deleted", deleted=counts.join(duplicates, "doc_id", "semi"))

    collapsed = periodic_runs.collapse_runs(
        mark_ids_unique(exclude_documents(documents, duplicates))
    )
    collapsed = materialize(collapsed.filter("n_removed > 0").select("doc_id", "text"))
    stale_counts = mark_ids_unique(counts.join(collapsed, "doc_id"))
    ledger.commit(
        "loops-collapsed", revised=(stale_counts, count_tokens(stale_counts, tokenizer))
    )
    return ledger.history()


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license family and the paragraphs that declare a license."""
    documents = read(spark, data_dir, "documents")
    return licenses.scan_licenses(
        documents, licenses.train(spark, background=documents)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents into connected components at 0.85 similarity on three-word shingles."""
    documents = read(spark, data_dir, "documents")
    return near_dedup.find_near_duplicates(documents, shingle_words=3, threshold=0.85)


def later_repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing later occurrences of repeated 100-byte substrings."""
    cleaned = suffix_dedup.remove_later_repeats(
        read(spark, data_dir, "documents"), length=100
    )
    return cleaned.selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(text, 256) AS kept_sha256",
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives and read back each page's record."""
    archive_dir = new_temp_path(spark, "warc")
    warc.write_pages(
        read(spark, data_dir, "pages"), archive_dir, min_revisit_bytes=1000
    )
    records = warc.read_records(spark, archive_dir).selectExpr(
        "bigint(headers['page-id']) AS page_id",
        "bigint(headers['page-id']) AS holder",
        "bigint(octet_length(payload)) AS payload_bytes",
        "sha1(payload) AS payload_digest",
        "record_type",
        "record_id",
        "refers_to",
    )
    payload_cols = ("holder", "payload_bytes", "payload_digest")
    return warc.resolve_revisits(materialize(records), *payload_cols).selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "if(record_type = 'revisit', holder, NULL) AS refers_to",
    )


def repeated_windows_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing all repeated 35-word windows."""
    cleaned = substring_dedup.remove_repeated_windows(
        read(spark, data_dir, "documents"), window=35
    )
    return cleaned.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence and offset of each document piece, packed into 2048-token sequences."""
    documents = read(spark, data_dir, "documents")
    pieces = packing.tokenize_into_pieces(
        documents, tokens.resolve_tokenizer_path(), max_length=2048, end_id=1
    )
    pieces = pieces.selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
    )
    return packing.pack(
        pieces, packing.estimate_group_count(documents), max_length=2048
    )


def padded_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the token ids of all documents as padded 2048-token training sequences."""
    documents = read(spark, data_dir, "documents")
    return packing.build_sequences(
        packing.pack_documents(documents, tokens.resolve_tokenizer_path())
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram shared with a benchmark item."""
    contamination = decontamination.find_contamination(
        read(spark, data_dir, "documents"),
        read(spark, data_dir, "benchmark"),
        window=10,
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good text. The threshold for keeping it is 0.3."""
    documents = read(spark, data_dir, "documents")
    model = train_quality_model(documents, read(spark, data_dir, "labels"))
    return quality.score(documents, model).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (col("score") >= 0.3).cast("int").alias("predicted"),
        "margin",
    )

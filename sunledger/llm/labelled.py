"""Holdout split and size-bounded training samples of labelled documents for the classifiers."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32

from sunledger.llm.corpus import sample_documents
from sunledger.workspace import cached, create_small_df


@dataclass(frozen=True)
class LabelledSample:
    """Sampled ``doc_id, text, label`` rows in id order, and the eligible text count per label."""

    rows: pa.Table
    available: dict[bool, int]


def held_out(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """Return whether a document is in the holdout fold, which is reserved for evaluation."""
    return crc32(col(doc_id).cast("string")) % folds == 0


def sample(
    texts: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_documents: int,
    max_bytes: int,
) -> LabelledSample:
    """Sample at most ``max_documents`` distinct texts and ``max_bytes`` of text per label.

    Null labels are ignored, and a document with several labels is positive if any of them is. Only
    ids and hashes are shuffled.
    """
    doc_labels = labels.filter(col(label_col).isNotNull()).groupBy("doc_id")
    doc_labels = doc_labels.agg((F.max(col(label_col).cast("int")) > 0).alias("label"))
    text_stats = texts.selectExpr(
        "doc_id", "xxhash64(text) AS content", "octet_length(text) AS size"
    )
    by_content = text_stats.join(doc_labels, "doc_id").groupBy(
        "label", "content", "size"
    )
    eligible = by_content.agg(F.min("doc_id").alias("doc_id")).filter(
        col("size") <= max_bytes
    )
    with cached(eligible):
        label_counts = {False: 0, True: 0} | dict(
            eligible.groupBy("label").count().collect()
        )
        sampled_rows = []
        for label, total in label_counts.items():
            remaining_bytes = max_bytes
            for row in sample_documents(
                eligible.filter(col("label") == label), max_documents, total
            ).collect():
                if row["size"] <= remaining_bytes:
                    remaining_bytes -= row["size"]
                    sampled_rows.append((row["doc_id"], label))
    sampled_ids = create_small_df(
        texts.sparkSession, sampled_rows, "doc_id long, label boolean"
    )
    return LabelledSample(
        texts.join(broadcast(sampled_ids), "doc_id").toArrow().sort_by("doc_id"),
        label_counts,
    )

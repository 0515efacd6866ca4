"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and
``benchmark`` tables. All stages except the last return the retained documents with all columns.
See ``sunledger.llm.corpus`` for how nulls, duplicate rows and empty tables are handled. Each text
is processed whole, which needs about ten times its size in memory: 300 MB is enough for 25 MB.
"""

from pyspark.sql import DataFrame, SparkSession

from sunledger.llm import (
    decontamination,
    exact_dedup,
    near_dedup,
    packing,
    tokens,
    toxicity,
)
from sunledger.llm.corpus import (
    mark_ids_unique,
    deduplicate_by_id,
    limit_arrow_batch_size,
    exclude_documents,
)
from sunledger.llm.queries import read, train_toxicity_model
from sunledger.workspace import new_temp_path


def _deduplicate_input(docs: DataFrame) -> DataFrame:
    """Limit the Arrow batch size and deduplicate the input by id, once for the whole stage."""
    limit_arrow_batch_size(docs.sparkSession)
    return deduplicate_by_id(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or more. Empty texts are kept."""
    docs = _deduplicate_input(docs)
    model = train_toxicity_model(docs, read(spark, sf_dir, "labels"))
    return exclude_documents(docs, toxicity.score(docs, model).filter("score >= 0.5"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, even empty ones. The smallest id is kept."""
    docs = _deduplicate_input(docs)
    return exclude_documents(
        docs, exact_dedup.find_exact_duplicates(docs).filter("NOT kept")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Texts with no words are kept."""
    docs = _deduplicate_input(docs)
    clusters_df = near_dedup.find_near_duplicates(docs, shingle_words=5, threshold=0.8)
    return exclude_documents(docs, clusters_df.filter("NOT kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram of a benchmark item, or all of a shorter item."""
    docs = _deduplicate_input(docs)
    matches_df = decontamination.find_contamination(
        docs, read(spark, sf_dir, "benchmark"), window=10
    )
    return exclude_documents(docs, matches_df.filter("n_hit > 0"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and return token id chunks with their positions in 2048-token sequences."""
    return packing.pack_documents(
        _deduplicate_input(docs), tokens.resolve_tokenizer_path(), max_length=2048
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to shared storage and reading it back."""
    staging_dir = new_temp_path(spark, "corpus")
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, mark_ids_unique(docs), sf_dir).write.parquet(
            f"{staging_dir}/{name}"
        )
        docs = spark.read.parquet(f"{staging_dir}/{name}")
    return docs

"""Input rules for documents, followed by every operator in this package.

- A null text is treated as an empty string.
- Rows with a null id are dropped.
- Rows that share an id are deduplicated, keeping the lexicographically greatest text.
- Only the specified columns are read, so other columns may have any name.
- Empty input yields empty output.
"""

from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    lit,
    max_by,
    nvl,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from sunledger.distribution import broadcast_if_small

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20
_WITH_UNIQUE_IDS: WeakSet[DataFrame] = WeakSet()


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already sets a limit.

    Spark's default batch of 10,000 texts takes tens of megabytes and is copied several times. Jobs
    call this at startup; operators never change the session configuration.
    """
    spark.conf.set(_BATCH_SETTING, spark.conf.get(_BATCH_SETTING, None) or _BATCH_BYTES)


def mark_ids_unique(documents: DataFrame) -> DataFrame:
    """Mark this DataFrame instance as having unique ``doc_id`` values, so operators skip the check."""
    _WITH_UNIQUE_IDS.add(documents)
    return documents


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep one row per id, preserving all columns.

    The ids are checked first, so texts are shuffled only if there are duplicates. Operators that
    receive the result do not repeat the check.
    """
    if id_col == "doc_id" and df in _WITH_UNIQUE_IDS:
        return df
    df = df.filter(col(id_col).isNotNull())
    id_counts = df.groupBy(col(id_col).alias("id")).agg(count("*").alias("copies"))
    if not id_counts.filter("copies > 1").isEmpty():
        row = struct("*")
        sort_key = struct(nvl(col(text_col), lit("")), to_json(row))
        df = df.select(
            col(id_col).alias("id"), row.alias("row"), sort_key.alias("rank")
        )
        df = df.groupBy("id").agg(max_by("row", "rank").alias("row")).select("row.*")
    return mark_ids_unique(df) if id_col == "doc_id" else df


def select_texts(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the non-null ``doc_id`` and ``text`` of every document."""
    texts = documents.select(
        col(id_col).cast("long").alias("doc_id"),
        nvl(col(text_col).cast("string"), lit("")).alias("text"),
    )
    return (
        texts
        if id_col == "doc_id" and documents in _WITH_UNIQUE_IDS
        else deduplicate_by_id(texts)
    )


def count_documents_and_bytes(texts: DataFrame) -> tuple[int, int]:
    """Return the number of documents and the total size of their texts in bytes."""
    return tuple(
        texts.selectExpr("count(*)", "nvl(sum(octet_length(text)), 0)").first()
    )


def sample_documents(
    df: DataFrame, sample_size: int, total_rows: int | None = None
) -> DataFrame:
    """Return a deterministic sample of at most ``sample_size`` rows, ordered by a hash of ``doc_id``.

    Rows are prefiltered so that tasks do not each send ``sample_size`` candidates. The filter needs
    the row count, which is computed unless ``total_rows`` is given.
    """
    bucket = pmod(
        xxhash64("doc_id"),
        lit(max(df.count() if total_rows is None else total_rows, 1)),
    )
    return (
        df.filter(bucket < 2 * sample_size + 100)
        .orderBy(bucket, "doc_id")
        .limit(sample_size)
    )


def exclude_documents(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``rejected``, preserving all columns."""
    remaining = deduplicate_by_id(documents).join(
        broadcast_if_small(rejected.select("doc_id")), "doc_id", "left_anti"
    )
    return remaining.select(*(remaining[f"`{name}`"] for name in documents.columns))

"""Replay of stored messages as a topic with deterministic micro-batches.

The contents of a live batch depend on trigger timing. A replay splits batches by arrival rank
instead, so each batch's mean and advice are reproducible on any file layout and cluster.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, pmod, when, xxhash64

from sunledger.operators.messages import is_decodable
from sunledger.operators.ranks import ranked
from sunledger.sources.files import FileSystem, make_staging_path
from sunledger.sources.topics import DEFAULT_TOPIC, topic_folder

REPLAY_BATCHES = 6

_ARRIVAL_ORDER_COLUMNS = ("arrived_at", "msg_partition", "msg_offset")


def write_replay_topic(
    messages: DataFrame,
    address: str,
    topic: str = DEFAULT_TOPIC,
    batches: int = REPLAY_BATCHES,
) -> int:
    """Write messages to a new file-backed topic and return the ``max_per_batch`` to read it with.

    Batches follow arrival order, and their counts of decodable messages differ by at most one.
    Fewer batches are written only if there are too few decodable messages. An undecodable message
    joins the batch of the next decodable one, so it never shifts a batch boundary. The topic is
    created atomically, with roughly one file per input partition.
    """
    spark = messages.sparkSession
    folder = topic_folder(address, topic)
    fs = FileSystem(spark, folder)
    if batches < 1:
        raise ValueError("A replay needs at least one batch")
    if fs.exists(folder):
        raise FileExistsError(f"{folder} already holds a topic")

    ranked_df, decodable_count = ranked(
        messages, _ARRIVAL_ORDER_COLUMNS, is_decodable()
    )
    batches = max(min(batches, decodable_count), 1)
    files_per_batch = messages.rdd.getNumPartitions() // batches + 1
    if batches > 1:
        # Batches are defined by file count, and Spark writes no file for an empty partition.
        files_per_batch = min(files_per_batch, decodable_count // batches)
    partitioned_df = ranked_df.repartitionById(
        batches * files_per_batch,
        _assign_file_index(max(decodable_count, 1), batches, files_per_batch),
    )

    staging_path = make_staging_path(folder)
    records = partitioned_df.sortWithinPartitions(*_ARRIVAL_ORDER_COLUMNS).drop("rank")
    records.write.option("maxRecordsPerFile", 0).parquet(staging_path)
    for file_name in fs.names_in(staging_path):
        if file_name.startswith("part-"):
            # The file source reads the oldest files first, so set modification times in part order.
            fs.set_modified(
                f"{staging_path}/{file_name}", 1000 * (1 + int(file_name.split("-")[1]))
            )
    fs.rename(staging_path, folder)
    return files_per_batch


def _assign_file_index(
    decodable_count: int, batches: int, files_per_batch: int
) -> Column:
    """Assign decodable messages to files by rank, and hash the rest across their batch's files."""
    index_by_rank = expr(
        f"least(rank, {decodable_count - 1}) * {batches * files_per_batch} DIV {decodable_count}"
    )
    index_by_hash = (
        index_by_rank
        - index_by_rank % files_per_batch
        + pmod(xxhash64(*_ARRIVAL_ORDER_COLUMNS), lit(files_per_batch))
    )
    return when(is_decodable(), index_by_rank).otherwise(index_by_hash).cast("int")

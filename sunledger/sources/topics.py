"""Message topics backed by Kafka or by a directory of Parquet files with the same records.

An address is either ``kafka://host:port[,host:port...]`` or a directory with one subdirectory
per topic. Kafka requires Spark's ``spark-sql-kafka`` package on the classpath.

File-backed topics have exactly-once delivery. Kafka delivery is at-least-once, because task and
batch retries resend messages, so each record carries an ID header that subscribers deduplicate on.
Identical messages that were actually published twice have different IDs and are both kept.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, current_timestamp, md5, unhex

from sunledger.sources.files import FileSystem, write_once
from sunledger.sources.schemas import MESSAGES_SCHEMA
from sunledger.sources.tables import stream_parquet
from sunledger.workspace import new_temp_path

DEFAULT_TOPIC = "uv_index"
KAFKA_SCHEME = "kafka://"
KAFKA_CONNECTOR = "kafka"
RECORD_ID = "record_id"
# How long record IDs stay in deduplication state. A stopped producer should restart within this time.
DEDUP_WATERMARK_DELAY = "1 hour"

_MAX_PENDING_FILES = 10_000


def topic_folder(address: str, topic: str = DEFAULT_TOPIC) -> str:
    return f"{address.rstrip('/')}/{topic}"


def create(spark: SparkSession, address: str, topic: str = DEFAULT_TOPIC) -> None:
    """Create a file-backed topic's directory so consumers can subscribe before the first message."""
    if not address.startswith(KAFKA_SCHEME):
        FileSystem(spark, address).make_folder(topic_folder(address, topic))


def _broker_options(address: str) -> dict[str, str]:
    return {"kafka.bootstrap.servers": address.removeprefix(KAFKA_SCHEME)}


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map the Kafka source columns to the message schema shared by all jobs."""
    return records.selectExpr(
        "bigint(`partition`) AS msg_partition",
        "`offset` AS msg_offset",
        "`timestamp` AS arrived_at",
        "key AS msg_key",
        "value AS msg_value",
    )


def deduplicate_records(
    records: DataFrame, watermark_delay: str = DEDUP_WATERMARK_DELAY
) -> DataFrame:
    """Deduplicate a stream of Kafka records by record ID, keeping all records that have no ID.

    The watermark uses processing time rather than event time, so no record is dropped as late,
    regardless of backlog age or producer clock skew.
    """
    header_id = f"get(filter(headers, header -> header.key = '{RECORD_ID}'), 0).value"
    fallback_id = "binary(concat_ws(' ', `partition`, `offset`))"
    return (
        records.selectExpr(
            "*",
            f"nvl({header_id}, {fallback_id}) AS _id",
            "current_timestamp() AS _read_at",
        )
        .withWatermark("_read_at", watermark_delay)
        .dropDuplicatesWithinWatermark(["_id"])
        .drop("_id", "_read_at")
    )


def subscribe(
    spark: SparkSession,
    address: str,
    topic: str = DEFAULT_TOPIC,
    max_per_batch: int | None = None,
    repeats_within: str | None = DEDUP_WATERMARK_DELAY,
    **options,
) -> DataFrame:
    """Stream a topic from its earliest record, passing ``options`` to the source.

    ``max_per_batch`` caps the number of Kafka records, or files, in each micro-batch.
    ``repeats_within=None`` disables Kafka deduplication, avoiding its shuffle and state.
    """
    is_kafka = address.startswith(KAFKA_SCHEME)
    if max_per_batch and is_kafka:
        options["maxOffsetsPerTrigger"] = max_per_batch
    elif max_per_batch:
        # Spark cuts a batch short when its cached file listing runs out, so size the cache as a
        # multiple of the batch size.
        max_cached_files = max_per_batch * (_MAX_PENDING_FILES // max_per_batch + 1)
        options |= {
            "maxFilesPerTrigger": max_per_batch,
            "maxCachedFiles": max_cached_files,
        }
    if is_kafka:
        default_options = {
            "subscribe": topic,
            "startingOffsets": "earliest",
            "includeHeaders": True,
        }
        reader = spark.readStream.format(KAFKA_CONNECTOR)
        records = reader.load(**_broker_options(address) | default_options | options)
        if repeats_within:
            records = deduplicate_records(records, repeats_within)
        return from_kafka_records(records)
    return stream_parquet(
        spark, topic_folder(address, topic), MESSAGES_SCHEMA, **options
    )


def prepare_sink_write(
    messages: DataFrame, address: str, topic: str
) -> tuple[DataFrame, str, dict]:
    """Return the records to write, the sink format and the sink options.

    Kafka records contain the key, the value and, if present, ``record_id`` as a header. File-backed
    topics keep all columns and store the publish time as ``arrived_at``.
    """
    if address.startswith(KAFKA_SCHEME):
        fields = ["binary(msg_key) AS key", "binary(msg_value) AS value"]
        if RECORD_ID in messages.columns:
            header = f"struct('{RECORD_ID}' AS key, binary({RECORD_ID}) AS value)"
            fields.append(f"array({header}) AS headers")
        return (
            messages.selectExpr(*fields),
            KAFKA_CONNECTOR,
            {**_broker_options(address), "topic": topic},
        )
    folder = topic_folder(address, topic)
    if FileSystem(messages.sparkSession, folder).exists(f"{folder}/_spark_metadata"):
        raise FileExistsError(
            f"Readers of {folder} see only the files of its own stream"
        )
    records = messages.withColumns(
        {
            "msg_key": col("msg_key").cast("binary"),
            "msg_value": col("msg_value").cast("binary"),
            "arrived_at": current_timestamp(),
        }
    )
    return records, "parquet", {"path": folder}


def publish(messages: DataFrame, address: str, topic: str = DEFAULT_TOPIC) -> None:
    """Append a DataFrame of ``msg_key`` and ``msg_value`` to a topic as UTF-8 bytes."""
    if address.startswith(KAFKA_SCHEME):
        publish_once(
            messages, new_temp_path(messages.sparkSession, "outbox"), address, topic
        )
    else:
        _append(messages, address, topic)


def publish_once(
    messages: DataFrame, outbox_dir: str, address: str, topic: str = DEFAULT_TOPIC
) -> None:
    """Publish a DataFrame or micro-batch idempotently, staging it in a dedicated ``outbox_dir``.

    Safe to retry after a failure: subscribers see each message once. For a file-backed topic, a
    retry moves only the files still in the outbox. For Kafka, it resends all messages with their
    original record IDs.
    """
    fs = FileSystem(messages.sparkSession, outbox_dir)
    if not address.startswith(KAFKA_SCHEME):
        records, _, options = prepare_sink_write(messages, address, topic)
        write_once(records, outbox_dir)
        for file_name in fs.names_in(outbox_dir):
            if file_name.endswith(".parquet"):
                fs.move_into(f"{outbox_dir}/{file_name}", options["path"], file_name)
    elif not fs.exists(f"{outbox_dir}/_sent"):
        _append(_stage_with_record_ids(messages, outbox_dir), address, topic)
        fs.create_text(f"{outbox_dir}/_sent", topic)


def _stage_with_record_ids(messages: DataFrame, outbox_dir: str) -> DataFrame:
    """Stage the messages and derive IDs from file name and row index, both stable across retries.

    Spark includes a random UUID in each write's file names, so IDs are unique across outboxes.
    """
    messages = messages.select("msg_key", "msg_value")
    write_once(messages, outbox_dir)
    staged_df = messages.sparkSession.read.schema(messages.schema).parquet(outbox_dir)
    row_location = concat_ws(" ", "_metadata.file_name", "_metadata.row_index")
    return staged_df.withColumn(RECORD_ID, unhex(md5(row_location)))


def _append(messages: DataFrame, address: str, topic: str) -> None:
    records, sink_format, options = prepare_sink_write(messages, address, topic)
    records.write.format(sink_format).options(**options).mode("append").save()

"""Read and write WARC archives (ISO 28500) on any Spark-supported file system.

The reader splits files at every line that starts with the WARC magic bytes, so a task can start
mid-file. Payloads may also contain such lines, so a fragment with a valid-looking header is only a
candidate. ``record_chains`` finds the real record starts; other fragments are merged back into
the payload they came from.
"""

import re
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    expr,
    format_string,
    lit,
    lower,
    md5,
    nvl,
    octet_length,
    raise_error,
    regexp_replace,
    sha1,
    substr,
    substring_index,
    when,
    xxhash64,
)

from sunledger.distribution import broadcast_if_small, prepare_for_skew_join
from sunledger.llm import record_chains
from sunledger.llm.corpus import deduplicate_by_id
from sunledger.llm.parcels import Batches
from sunledger.workspace import materialize, create_small_df

_MAGIC = b"WARC/1."
_BLANK_LINE = "\r\n\r\n"
_HEADER_PATTERN = re.compile(rb"WARC/1\.\d\r\n(?:[^\r\n]+\r\n)+\r\n")
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_FRAGMENTS_SCHEMA = (
    "file string, split long, place long, size long, declared long, content binary"
)


def write_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 1000,
    date: datetime | None = None,
) -> None:
    """Write one WARC record per ``page_id, url, html`` row to a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    ID becomes a response record and the others become revisit records that refer to it. A null
    ``html`` is written as an empty payload and a null ``url`` as ``about:blank``. Null and
    duplicate IDs are handled by ``corpus.deduplicate_by_id``.
    """
    pages = pages.selectExpr(
        "bigint(page_id) AS page_id", "url", "nvl(html, '') AS html"
    )
    pages = deduplicate_by_id(pages, "page_id", "html")
    digests = materialize(
        pages.filter(octet_length("html") >= min_revisit_bytes).selectExpr(
            "page_id", "unhex(sha2(html, 256)) AS digest"
        )
    )
    originals = digests.groupBy("digest").agg(
        F.max("page_id").alias("original"), count("*").alias("n")
    )
    duplicates = digests.join(
        prepare_for_skew_join(originals.filter("n > 1")), "digest"
    )
    revisits = duplicates.filter("page_id <> original").select("page_id", "original")
    joined = pages.join(broadcast_if_small(revisits), "page_id", "left")
    warc_date = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = joined.withColumn("sha1", sha1("html")).select(_format_record(warc_date))
    records.write.option("lineSep", _BLANK_LINE).text(path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read WARC records as ``file, offset, record_type, record_id, refers_to, url, headers, payload``.

    ``headers`` maps lowercased field names to values. ``payload`` is the content block as bytes,
    without any HTTP header. Each gzipped file is read by a single task, and its offsets refer to
    uncompressed bytes. Raises ``ValueError`` if a file's record chain does not end exactly at EOF.
    """
    records, damaged_files = salvage_records(spark, path)
    if first_damaged := damaged_files.first():
        raise ValueError(
            f"{first_damaged.file} is damaged or cut off near byte {first_damaged.reached}."
        )
    return records


def salvage_records(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Return the complete records reachable from the start of each file, and the damaged files.

    Records have the same schema as in :func:`read_records`. Each damaged ``file`` is listed with
    its ``size`` and ``reached``, the offset at which its record chain breaks.
    """
    raw_df = (
        _clone_session_with_fixed_splits(spark)
        .read.option("lineSep", f"\n{_MAGIC.decode()}")
        .text(path)
    )
    raw_df = raw_df.selectExpr(
        "_metadata.file_path", "_metadata.file_block_start", "binary(value)"
    )
    fragment_index = materialize(
        raw_df.mapInArrow(_make_fragment_scanner(keep_content=False), _FRAGMENTS_SCHEMA)
    )

    file_window = Window.partitionBy("file").orderBy("split")
    splits = fragment_index.groupBy("file", "split").agg(F.sum("size").alias("size"))
    base_offset = F.sum("size").over(file_window) - col("size")
    split_id = xxhash64("file", "split").alias("split_id")
    split_offsets = broadcast_if_small(
        splits.select(split_id, base_offset.alias("base"))
    )
    max_splits = (
        splits.groupBy("file").count().selectExpr("nvl(max(count), 1)").first()[0]
    )

    def with_file_offset(fragments: DataFrame) -> DataFrame:
        offset = nvl(col("base") + col("place"), raise_error(f"{path} has changed."))
        joined = fragments.select("*", split_id).join(split_offsets, "split_id", "left")
        return joined.withColumn("offset", offset)

    fragment_index = with_file_offset(fragment_index)
    candidates = fragment_index.filter("declared IS NOT NULL")
    candidates = candidates.withColumn("successor", col("offset") + col("declared"))
    record_starts = materialize(record_chains.filter_reachable(candidates, max_splits))
    damaged_files = materialize(_find_damaged_files(fragment_index, record_starts))

    fragments = with_file_offset(
        raw_df.mapInArrow(_make_fragment_scanner(keep_content=True), _FRAGMENTS_SCHEMA)
    )
    if not damaged_files.isEmpty():
        fragment_index, fragments = (
            _filter_reachable_fragments(df, damaged_files)
            for df in (fragment_index, fragments)
        )
    records = _parse_records(
        _reassemble_records(
            fragments, _find_multipart_fragments(fragment_index, record_starts)
        )
    )
    if not damaged_files.isEmpty():
        # The last record of a broken chain may itself be truncated or declare the wrong length.
        flagged = records.join(
            broadcast_if_small(damaged_files.select("file", "reached")), "file", "left"
        )
        records = flagged.filter("reached IS NULL OR closed").drop("reached")
    # A union uses its left side's session, so this rebinds the results to the caller's session.
    results = records.drop("closed"), damaged_files
    return tuple(
        create_small_df(spark, [], df.schema.toDDL()).union(df) for df in results
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill ``columns`` of each revisit record from the record it refers to, or null if unmatched."""
    is_revisit = col("record_type").eqNullSafe("revisit")
    targets = records.filter(~is_revisit).select(
        col("record_id").alias("refers_to"), *columns
    )
    targets = prepare_for_skew_join(targets.dropDuplicates(["refers_to"]))
    resolved = (
        records.filter(is_revisit).drop(*columns).join(targets, "refers_to", "left")
    )
    return records.filter(~is_revisit).unionByName(resolved)


def _format_record(warc_date: str) -> Column:
    """Serialize a page as a WARC record, without the terminating blank line."""

    def build_record_id(id_col: str) -> Column:
        hex_digest = md5(concat_ws(" ", lit(warc_date), col(id_col), col("sha1")))
        uuid = regexp_replace(
            hex_digest, "^(.{8})(.{4}).(.{3}).(.{3})", "$1-$2-3$3-8$4-"
        )
        return format_string("<urn:uuid:%s>", uuid)

    is_revisit = col("original").isNotNull()
    url = expr(r"replace(replace(nvl(url, 'about:blank'), '\r', '%0D'), '\n', '%0A')")
    http_header = format_string(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n",
        octet_length("html"),
    )
    payload = when(is_revisit, "").otherwise(col("html"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id("page_id"),
        "WARC-Date": lit(warc_date),
        "WARC-Target-URI": url,
        "WARC-Profile": when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": when(is_revisit, build_record_id("original")),
        "WARC-Payload-Digest": concat(lit("sha1:"), "sha1"),
        "Page-ID": col("page_id").cast("string"),
        "Content-Type": lit("application/http;msgtype=response"),
        "Content-Length": (octet_length(http_header) + octet_length(payload)).cast(
            "string"
        ),
    }
    header_lines = (concat(lit(f"{name}: "), value) for name, value in fields.items())
    warc_header = concat_ws("\r\n", lit("WARC/1.1"), *header_lines)
    return concat(warc_header, lit(_BLANK_LINE), http_header, payload)


def _clone_session_with_fixed_splits(spark: SparkSession) -> SparkSession:
    """Clone the session so that every scan uses the same file splits, even if executors are lost."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key) or not key.startswith("spark."):
            session.conf.set(key, value)
    session.conf.set(
        "spark.sql.files.minPartitionNum", spark.sparkContext.defaultParallelism
    )
    return session


def _make_fragment_scanner(keep_content: bool):
    """Build a ``mapInArrow`` function that restores each fragment's magic bytes and newline.

    It also emits the fragment's offset within its split, its size and its declared record length.
    """

    def scan(batches: Batches) -> Batches:
        current_split, offset_in_split = None, 0
        for batch in batches:
            metadata, contents = [], []
            for file, split, value in zip(
                *(column.to_pylist() for column in batch.columns)
            ):
                if (file, split) != current_split:
                    current_split, offset_in_split = (file, split), 0
                content = b"".join(
                    (_MAGIC if split or offset_in_split else b"", value, b"\n")
                )
                metadata.append(
                    (offset_in_split, len(content), _parse_declared_length(content))
                )
                contents.append(content if keep_content else None)
                offset_in_split += len(content)
            metadata_arrays = [
                pa.array(column, pa.int64()) for column in zip(*metadata)
            ]
            columns = [
                *batch.columns[:2],
                *metadata_arrays,
                pa.array(contents, pa.binary()),
            ]
            yield pa.record_batch(
                columns, [field.split()[0] for field in _FRAGMENTS_SCHEMA.split(",")]
            )

    return scan


def _parse_declared_length(fragment: bytes) -> int | None:
    """Return the total record length, or None if the fragment lacks a valid WARC header."""
    header_match = _HEADER_PATTERN.match(fragment)
    length_match = header_match and _CONTENT_LENGTH_PATTERN.search(
        fragment, 0, header_match.end()
    )
    return (
        header_match.end() + int(length_match[1]) + len(_BLANK_LINE)
        if length_match
        else None
    )


def _find_damaged_files(
    fragment_index: DataFrame, record_starts: DataFrame
) -> DataFrame:
    # Subtract the extra newline that the scanner appends to each file's last fragment.
    file_sizes = fragment_index.groupBy("file").agg((F.sum("size") - 1).alias("size"))
    chain_ends = (
        record_starts.groupBy("file")
        .max("offset", "successor")
        .toDF("file", "last", "end")
    )
    reached_sql = "if(end <= size, end, nvl(last, 0)) AS reached"
    files = file_sizes.join(chain_ends, "file", "left").selectExpr(
        "file", "size", reached_sql
    )
    return files.filter("reached < size")


def _filter_reachable_fragments(
    fragments: DataFrame, damaged_files: DataFrame
) -> DataFrame:
    joined = fragments.join(
        broadcast_if_small(damaged_files.select("file", "reached")), "file", "left"
    )
    return joined.filter("reached IS NULL OR offset < reached").drop("reached")


def _find_multipart_fragments(
    fragment_index: DataFrame, record_starts: DataFrame
) -> DataFrame:
    """Return ``file, offset, owner`` for fragments of records whose payload contains the magic bytes."""
    flagged = fragment_index.join(
        record_starts.select("file", "offset", "successor"), ["file", "offset"], "left"
    )
    start_offset = when(col("successor").isNotNull(), col("offset"))
    last_starts = flagged.groupBy("file", "split").agg(
        F.max(start_offset).alias("last")
    )
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_starts = last_starts.select(
        "file", "split", F.max("last").over(preceding_window).alias("carried")
    )
    split_window = Window.partitionBy("file", "split").orderBy("offset")
    return (
        flagged.filter("successor IS NULL OR declared > size")
        .join(previous_starts, ["file", "split"])
        .select(
            "file",
            "offset",
            nvl(F.max(start_offset).over(split_window), "carried").alias("owner"),
        )
    )


def _reassemble_records(fragments: DataFrame, multipart_index: DataFrame) -> DataFrame:
    """Merge fragments into ``file, offset, content`` records. Only multipart records are shuffled."""
    multipart_index = broadcast_if_small(multipart_index)
    fragments = fragments.select("file", "offset", "content")
    if multipart_index.isEmpty():
        return fragments
    multipart_groups = fragments.join(multipart_index, ["file", "offset"]).groupBy(
        "file", "owner"
    )
    single_part = fragments.join(multipart_index, ["file", "offset"], "left_anti")
    return single_part.union(
        multipart_groups.agg(expr("listagg(content) WITHIN GROUP (ORDER BY offset)"))
    )


def _parse_records(records: DataFrame) -> DataFrame:
    def extract_header(col_name: str) -> Column:
        return substring_index(col(col_name).cast("string"), _BLANK_LINE, 1)

    unfolded_sql = r"regexp_replace(head, '\\r\\n[ \\t]+', ' ')"
    fields_sql = (
        rf"transform(slice(split({unfolded_sql}, '\\r\\n'), 2, 2147483645), line -> named_struct("
        " 'name', lower(substring_index(line, ':', 1)),"
        " 'value', btrim(substring(line, instr(line, ':') + 1), ' \t')))"
    )
    # Header fields may repeat but map keys must be unique, so keep the first occurrence.
    is_first_sql = "(field, i) -> array_position(fields.name, field.name) = i + 1"
    block_sql = (
        "substring(content, octet_length(head) + 5, int(headers['content-length']))"
    )
    terminator_sql = (
        "substring(content, octet_length(head) + octet_length(block) + 5, 4)"
    )
    is_http = lower(col("headers")["content-type"]).startswith("application/http")
    http_body = substr("block", octet_length(extract_header("block")) + 5)
    return (
        records.withColumn("head", extract_header("content"))
        .withColumn("fields", expr(fields_sql))
        .withColumn(
            "headers", expr(f"map_from_entries(filter(fields, {is_first_sql}))")
        )
        .withColumn("block", expr(block_sql))
        .select(
            "file",
            "offset",
            col("headers")["warc-type"].alias("record_type"),
            col("headers")["warc-record-id"].alias("record_id"),
            col("headers")["warc-refers-to"].alias("refers_to"),
            col("headers")["warc-target-uri"].alias("url"),
            "headers",
            when(is_http, http_body).otherwise(col("block")).alias("payload"),
            (expr(terminator_sql) == lit(_BLANK_LINE.encode())).alias("closed"),
        )
    )

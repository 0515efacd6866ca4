"""Tests for WARC I/O. All archives are synthetic, and some are deliberately corrupted."""

import gzip
import hashlib
import random
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, substring_index

from sunledger.llm import queries, warc
from sunledger.workspace import create_small_df
from tests.llm.support import collect_by_key, random_text, read_column_by_key
from tests.support import data_dir, setting, collect_sorted_rows, write_parquet

PAGES_SCHEMA = "page_id long, url string, html string"
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
COLUMNS = ("payload_bytes", "payload_digest", "record_type", "refers_to")


def record(block: bytes, length: int | None = None) -> bytes:
    content_length = len(block) if length is None else length
    header = (
        b"WARC/1.0\r\nWARC-Type: resource\r\ncontent-length: %d\r\n\r\n"
        % content_length
    )
    return header + block + b"\r\n\r\n"


def make_false_boundary_blocks() -> list[bytes]:
    rng = random.Random(0)
    nested_records = [record(rng.randbytes(size)) for size in (0, 30, 900)]
    next_record = record(b"plain")
    return [
        b"".join(nested_records),
        b"text\r\n\r\n" + b"".join(nested_records)[:-4],
        b"\n" + record(b"skips a true record", 19 + 4 + len(next_record))[:-4],
        b"plain",
        b"\nWARC/1.\nWARC/1.WARC/1.1\r\nbroken",
        b"\n" + record(b"", 10**12),
        b"",
        record(record(record(b"\n" + next_record * 40))),
        *(rng.randbytes(rng.randrange(300)) for _ in range(60)),
        b"ends with\nWARC/1.",
    ]


def expected_records(pages: dict[int, str | None]) -> dict:
    page_ids_by_payload = defaultdict(list)
    for page_id, html in pages.items():
        page_ids_by_payload[(html or "").encode()].append(page_id)
    expected = {}
    for payload, page_ids in page_ids_by_payload.items():
        for page_id in page_ids:
            is_revisit = len(payload) >= 1000 and page_id < max(page_ids)
            type_and_ref = (
                ("revisit", max(page_ids)) if is_revisit else ("response", None)
            )
            expected[page_id] = (
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                *type_and_ref,
            )
    return expected


@pytest.mark.parametrize("split_bytes", [211, 1500, 2**27])
def test_read_records_ignores_false_boundaries(spark, tmp_path, split_bytes):
    blocks = make_false_boundary_blocks()
    records = list(map(record, blocks))
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "empty.warc").touch()
    with setting(spark, MAX_PARTITION_BYTES_KEY, split_bytes):
        records_df = warc.read_records(spark, str(tmp_path))
    # Collect with a different split size from the one used to plan the read.
    rows = collect_sorted_rows(records_df, "file", "offset", "payload")
    expected = [(sum(map(len, records[:i])), block) for i, block in enumerate(blocks)]
    assert [row[1:] for row in rows] == expected * 2


@pytest.mark.parametrize(
    "content",
    [
        record(b"a") + record(b"cut off")[:-6],
        record(b"a", 3) + record(b"b"),
        b"no archive",
    ],
    ids=["cut off", "wrong length", "foreign"],
)
def test_read_records_raises_on_corrupt_file(spark, tmp_path, content):
    (tmp_path / "bad.warc").write_bytes(content)
    with pytest.raises(ValueError, match="bad.warc is damaged"):
        warc.read_records(spark, str(tmp_path))


@pytest.mark.parametrize("split_bytes", [97, 2**27])
def test_salvage_keeps_complete_records_and_reports_corrupt_files(
    spark, tmp_path, split_bytes
):
    nested = b"\n" + record(b"inner")
    files = {
        "cut": (record(nested) + record(nested)[:-9], [nested], len(record(nested))),
        "foreign": (b"no archive\n" + record(b"a"), [], 0),
        "line-end": (record(b"a") + record(nested) + b"\n", [b"a", nested], -1),
        "long": (
            record(b"a") + record(b"b", 3) + record(b"c"),
            [b"a"],
            2 * len(record(b"a")) + 2,
        ),
        "sound": (record(nested) + record(b"b"), [nested, b"b"], None),
    }
    for name, (content, *_) in files.items():
        (tmp_path / name).write_bytes(content)
    with setting(spark, MAX_PARTITION_BYTES_KEY, split_bytes):
        results = warc.salvage_records(spark, str(tmp_path))
    records_df, corrupt_files_df = (
        df.withColumn("file", substring_index("file", "/", -1)) for df in results
    )
    assert [
        (row[0], row[2])
        for row in collect_sorted_rows(records_df, "file", "offset", "payload")
    ] == [(name, block) for name, (_, blocks, _) in files.items() for block in blocks]
    assert collect_sorted_rows(corrupt_files_df) == [
        (name, len(content), stop_offset % len(content))
        for name, (content, _, stop_offset) in files.items()
        if stop_offset is not None
    ]


def test_parses_folded_and_duplicate_header_fields(spark, tmp_path):
    header = b"WARC/1.1\r\nX-Note: a\r\n\tb: c\r\nx-note: d\r\nContent-Length:1\r\n\r\n"
    (tmp_path / "a.warc").write_bytes(header + b"!\r\n\r\n")
    assert collect_sorted_rows(
        warc.read_records(spark, str(tmp_path)), "headers", "payload"
    ) == [([("x-note", "a b: c"), ("content-length", "1")], b"!")]


def test_edge_case_pages_round_trip(spark, tmp_path):
    nested = (b"\r\n\r\n" + record(b"x" * 1000) * 2).decode()
    htmls = [None, "", *["é" * 500, "x" * 999, nested] * 2, "\r\n\r\n", "%s"]
    htmls += ["hot" * 400] * 30 + [random_text(random.Random(0), 300_000)]
    urls = [None, "http://example.org/\r\nWARC/1.1"]
    urls += [f"http://example.org/{i}" for i in range(39)]
    rows = list(zip(range(41), urls, htmls))
    pages_df = create_small_df(
        spark, [*rows, rows[2], (None, "u", "h")], PAGES_SCHEMA
    ).repartition(3)
    archive_dir = str(tmp_path / "archives")
    warc.write_pages(pages_df.withColumn("original", lit("clash")), archive_dir)

    records_df = warc.resolve_revisits(warc.read_records(spark, archive_dir), "payload")
    actual = collect_by_key(
        records_df.selectExpr("int(headers['page-id']) AS doc_id", "*"),
        "url",
        "payload",
    )
    urls[:2] = "about:blank", "http://example.org/%0D%0AWARC/1.1"
    assert actual == {i: (urls[i], (htmls[i] or "").encode()) for i in range(41)}

    write_parquet(tmp_path / "pages.parquet", rows, PAGES_SCHEMA)
    actual = collect_by_key(
        queries.warc_round_trip(spark, str(tmp_path)), *COLUMNS, key="page_id"
    )
    assert actual == expected_records(dict(enumerate(htmls)))


def test_written_files_are_parseable_by_content_length(spark, tmp_path):
    pages_df = create_small_df(
        spark, [(i, "http://example.org/", "é" * 600) for i in range(3)], PAGES_SCHEMA
    )
    warc.write_pages(pages_df.coalesce(1), str(tmp_path / "out"))
    remaining = b"".join(
        map(Path.read_bytes, sorted((tmp_path / "out").glob("part-*")))
    )
    record_types = []
    while remaining:
        header, remaining = remaining.split(b"\r\n\r\n", 1)
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        content_length = int(fields["Content-Length"])
        assert (version, remaining[content_length : content_length + 4]) == (
            "WARC/1.1",
            b"\r\n\r\n",
        )
        assert {"WARC-Record-ID", "WARC-Date", "WARC-Target-URI"} <= fields.keys()
        record_types.append(fields["WARC-Type"])
        remaining = remaining[content_length + 4 :]
    assert sorted(record_types) == ["response", "revisit", "revisit"]


def test_round_trip_query_matches_source_pages(spark):
    actual = collect_by_key(
        queries.warc_round_trip(spark, data_dir("sf0.01")), *COLUMNS, key="page_id"
    )
    assert actual == expected_records(read_column_by_key("pages", "page_id", "html"))


def test_empty_input_returns_no_records(spark, tmp_path):
    write_parquet(tmp_path / "pages.parquet", [], PAGES_SCHEMA)
    assert queries.warc_round_trip(spark, str(tmp_path)).count() == 0

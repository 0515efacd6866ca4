"""Tests for the CLI, run against the shared test SparkSession."""

import pytest

from sunledger.cli import main
from sunledger.jobs.feed_screening import read_quarantine
from sunledger.jobs.live_advice import read_advice
from sunledger.plans.catalog import get_all_queries
from sunledger.sources.schemas import TABLE_SCHEMAS
from tests.feeds import make_message, send
from tests.support import data_dir, write_parquet

pytestmark = pytest.mark.usefixtures("spark")


def test_list_describes_every_query(capsys):
    main(["list"])
    entries = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [entry[0] for entry in entries if len(entry) == 2] == list(get_all_queries())


def test_query_writes_full_result(spark, tmp_path):
    main(
        [
            "query",
            "yearly_max_avg",
            data_dir("sf0.001"),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).columns == [
        "year",
        "max_uv",
        "avg_uv",
    ]


def test_sql_registers_requested_view(capsys):
    main(
        [
            "sql",
            data_dir("sf0.001"),
            "SELECT count(city) > 0 AS seen FROM feed",
            "--view",
            "feed",
        ]
    )
    assert "|true|" in capsys.readouterr().out


def test_reports_writes_output_and_refuses_to_overwrite(tmp_path):
    (tmp_path / "uv.csv").write_text("header\n2014-03-01 12:00:00,-42.99,147.29,7.5\n")
    (tmp_path / "stats.csv").write_text(
        "h\nMortality,Melanoma of the skin,2014,Persons,Tasmania,4,1,C\n"
    )
    command = [
        "reports",
        *(str(tmp_path / name) for name in ("uv.csv", "stats.csv", "out")),
    ]
    main(command)
    (report_path,) = (tmp_path / "out" / "mortality").glob("*.csv")
    assert report_path.read_text() == "Tasmania|2014|7.5|4.0|Mortality\n"
    with pytest.raises(FileExistsError):
        main(command)


def test_relay_prints_advice_from_api_responses(spark, tmp_path, capsys):
    source_path = f"{data_dir('sf0.001')}/api_responses.parquet"
    main(
        [
            "relay",
            source_path,
            str(tmp_path / "topics"),
            str(tmp_path / "job"),
            "--once",
        ]
    )
    assert "Advice" in capsys.readouterr().out
    assert not read_advice(spark, str(tmp_path / "job")).isEmpty()


def test_timed_respects_max_per_batch(tmp_path, capsys):
    for uv in (1, 3):
        send(tmp_path / "uv_index", [make_message("2024-06-01T10:00:00", uv)])
    main(
        [
            "timed",
            str(tmp_path),
            str(tmp_path / "job"),
            "--once",
            "--max-per-batch",
            "1",
        ]
    )
    assert capsys.readouterr().out.count("Advice") == 2


def test_replay_prints_requested_number_of_batches(odd, tmp_path, capsys):
    main(
        [
            "replay",
            f"{odd}/uv_messages.parquet",
            str(tmp_path / "job"),
            "--batches",
            "2",
        ]
    )
    assert capsys.readouterr().out.count("Advice") == 2


def test_reports_reads_archived_feed(tmp_path, capsys):
    send(tmp_path / "uv_index", [make_message("2014-06-01T10:00:00", 7.25)])
    write_parquet(
        tmp_path / "cities", [("Alpha", -42.99, 147.29, 600)], TABLE_SCHEMAS["cities"]
    )
    (tmp_path / "stats.csv").write_text("header\n")
    main(
        [
            "archive",
            str(tmp_path),
            str(tmp_path / "csv"),
            str(tmp_path / "cities"),
            "--once",
        ]
    )
    main(["reports", *(str(tmp_path / name) for name in ("csv", "stats.csv", "out"))])
    assert "|2014-06-01 20:00:00|-42.99|147.29|7.25" in capsys.readouterr().out


def test_screen_quarantines_outliers_using_trained_model(spark, tmp_path):
    topics_dir, readings_path, model_path, cities_path, job_dir = (
        str(tmp_path / name) for name in ("", "uv.csv", "model", "cities", "job")
    )
    (tmp_path / "uv.csv").write_text("header\n2014-03-21 12:00:00,0.5,140,7\n")
    write_parquet(
        tmp_path / "cities", [("Alpha", 0.0, 0.0, 0)], TABLE_SCHEMAS["cities"]
    )
    send(
        tmp_path / "uv_index",
        [make_message("2024-03-21T12:00:00", uv) for uv in (7, 9)],
    )
    main(["learn", readings_path, model_path])
    main(["screen", topics_dir, job_dir, model_path, cities_path, "--once"])
    assert [row.uv_index for row in read_quarantine(spark, job_dir).collect()] == [9]


def test_refresh_prints_changes(odd, tmp_path, capsys):
    main(["refresh", odd, str(tmp_path / "tables"), str(tmp_path / "update")])
    assert "|true " in capsys.readouterr().out

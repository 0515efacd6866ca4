"""Tests for the batch job and its reports, using hand-written CSV files with known results."""

from pathlib import Path

import pytest

from sunledger.distribution import repeat_rows
from sunledger.jobs.batch_reports import run_batch_reports, union_reports
from sunledger.operators import readings, reports
from sunledger.sources.csv_files import read_readings
from sunledger.workspace import create_small_df
from tests.support import (
    assert_same_rows,
    make_raw_readings,
    collect_rows,
    collect_sorted_rows,
)

READINGS_CSV = """\
timestamp,Lat,Lon,UV_Index
2014-01-15 12:00:00,-34.04,151.10,12.5
2014-01-16 12:00:00,-37.73,145.1,12.5
2014-12-31 12:00:00,-27.45,153.03,12.5
2014-06-01 12:00:00,0,0,2.5
2015-02-01 12:00:00,,,4.0
2015-03-01 12:00:00,-34.04,151.1,n/a
2016-12-31 12:00:00,-42.99,147.29,
not-a-date,-34.04,151.1,9.0
2014-02-01 12:00:00,-34.04
2014-02-01 12:00:00,-34.04,151.1,99,extra
"""

STATISTICS_CSV = """\
Data_type,Cancer_group,Year,Sex,Territory,Count,Age_standardised_rate,ICD10_codes
Incidence,Melanoma of the skin,2014,Persons,Victoria,200,1.0,C43
Incidence,Melanoma of the skin,2015,Persons,New South Wales,1000,1.0,C43
Mortality,Melanoma of the skin,2014,Persons,Victoria,30,1.0,C43
Mortality,Melanoma of the skin,2014,Persons,Queensland,30,1.0,C43
Mortality,Melanoma of the skin,2014,Persons,New South Wales,"1,234",1.0,C43
Mortality,Melanoma of the skin,2014,Persons,Australia,90,1.0,C43
Mortality,Melanoma of the skin,2013,Persons,Victoria,5,1.0,C43
Mortality,Melanoma of the skin,2016,Persons,Tasmania,5,1.0,C43
Mortality,Melanoma of the skin,2014,Males,Victoria,20,1.0,C43
Mortality,Other,2014,Persons,Victoria,70,1.0,C00
"""


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("batch")
    (folder / "readings.csv").write_text(READINGS_CSV)
    (folder / "statistics.csv").write_text(STATISTICS_CSV)
    return folder


def run(spark, folder: Path, output_name: str):
    paths = (
        str(folder / name) for name in ("readings.csv", "statistics.csv", output_name)
    )
    return run_batch_reports(spark, *paths)


@pytest.fixture(scope="module")
def built(spark, folder):
    return {report.name: report for report in run(spark, folder, "out")}


def read_report_lines(folder: Path, report_name: str) -> list[str]:
    (csv_path,) = (folder / "out" / report_name).glob("*.csv")
    return csv_path.read_text().splitlines()


def test_year_summary_keeps_year_with_only_null_values(built):
    assert collect_sorted_rows(built["year_summary"].rows) == [
        (2014, 12.5, 10.0),
        (2015, 4.0, 4.0),
        (2016, None, None),
    ]


def test_six_reports_are_saved(built, folder):
    expected = {
        "territory_max",
        "territory_avg",
        "month_max",
        "peak_month",
        "incidence",
        "mortality",
    }
    assert {path.name for path in (folder / "out").iterdir()} == expected


def test_crosstabs_are_wide_and_unknown_coordinates_use_default_territory(
    built, folder
):
    assert read_report_lines(folder, "territory_max") == [
        "New South Wales||||12.5|||",
        "Northern Territory||||2.5|4.0||",
        "Queensland||||12.5|||",
        "Tasmania|||||||",
        "Victoria||||12.5|||",
    ]
    assert read_report_lines(folder, "month_max") == [
        "2014|12.5|||||2.5||||||12.5",
        "2015||4.0||||||||||",
        "2016||||||||||||",
    ]


def test_peak_month_has_one_row_per_tied_reading(built, folder):
    expected = ["2014|1|12.5", "2014|1|12.5", "2014|12|12.5", "2015|2|4.0"]
    assert read_report_lines(folder, "peak_month") == expected


def test_outcomes_are_sorted_numerically_by_count(built, folder):
    assert read_report_lines(folder, "incidence") == [
        "New South Wales|2015||1000.0|Incidence",
        "Victoria|2014|12.5|200.0|Incidence",
    ]


def test_top_territories_break_ties_by_name_and_put_nulls_last(built):
    assert collect_rows(
        built["top_mortality"].rows, "position", "territory", "case_count"
    ) == [
        (1, "Queensland", 30.0),
        (2, "Victoria", 30.0),
        (3, "New South Wales", None),
    ]


def test_all_eight_reports_are_printed_and_unioned(spark, folder, capsys):
    results = run(spark, folder, "printed")
    stdout = capsys.readouterr().out
    assert len(results) == 8 and all(report.title in stdout for report in results)
    assert {row.report for row in union_reports(results).collect()} == {
        report.name for report in results
    }


def test_three_previews_are_printed_before_reports(spark, folder, capsys):
    first_report_title = run(spark, folder, "previewed")[0].title
    titles = [
        line for line in capsys.readouterr().out.splitlines() if line[:1].isupper()
    ]
    assert titles[:4] == [
        "Readings",
        "New melanoma cases",
        "Melanoma deaths",
        first_report_title,
    ]


def test_daily_totals_and_enrich_keep_the_same_readings(spark):
    timestamps = [
        "2014-01-01\t12:00:00",
        "2014-01-01 12:00:00",
        " 2014-01-01T12",
        "2014-01-01\t",
    ]
    raw_df = make_raw_readings(
        spark, [(ts, 1, 2, 9 - 2 * i) for i, ts in enumerate(timestamps)]
    )
    totals_df = readings.summarise(readings.compute_daily_totals(raw_df))
    enriched_totals_df = readings.enrich(raw_df).selectExpr("count(*)", "max(uv_index)")
    assert (
        collect_rows(totals_df, "n_readings", "max_uv")
        == collect_rows(enriched_totals_df)
        == [(3, 7.0)]
    )


def test_existing_output_folder_raises_and_is_not_modified(spark, folder):
    (folder / "taken").mkdir()
    with pytest.raises(FileExistsError):
        run(spark, folder, "taken")
    assert not list((folder / "taken").iterdir())


def test_distinct_peak_months(spark, folder):
    enriched_df = readings.enrich(read_readings(spark, str(folder / "readings.csv")))
    peaks_df = reports.find_peak_months(
        reports.compute_monthly_totals(enriched_df, "territory"), distinct=True
    )
    assert collect_sorted_rows(peaks_df) == [
        (2014, 1, 12.5),
        (2014, 12, 12.5),
        (2015, 2, 4.0),
    ]


def test_crosstab_adds_columns_for_years_outside_archive_range(spark):
    raw_df = make_raw_readings(
        spark, [("2020-01-01", 0, 0, 3), ("1999-01-01", 0, 0, None)]
    )
    totals_df = readings.with_territory(readings.compute_daily_totals(raw_df))
    crosstab_df = reports.build_territory_crosstab(totals_df)
    assert crosstab_df.columns == [
        "territory",
        "1999",
        *map(str, range(2011, 2018)),
        "2020",
    ]
    assert collect_rows(crosstab_df, "1999", "2020") == [(None, 3.0)]
    assert reports.build_territory_crosstab(totals_df, years=[2020]).columns == [
        "territory",
        "2020",
    ]


def test_unpivoted_crosstab_matches_territory_year_aggregates(spark, folder):
    raw_df = read_readings(spark, str(folder / "readings.csv"))
    totals_df = readings.with_territory(readings.compute_daily_totals(raw_df))
    unpivoted_df = reports.build_territory_crosstab(totals_df).unpivot(
        "territory", None, "year", "max_uv"
    )
    assert_same_rows(
        unpivoted_df.selectExpr("territory", "int(year)", "max_uv").dropna(),
        reports.aggregate_by_territory_year(totals_df).dropna(),
    )


def test_duplicate_sites_do_not_duplicate_readings(spark):
    sites_df = create_small_df(
        spark,
        [("B", 1.0, 2.0), ("A", 1.0, 2.0)],
        "territory string, lat double, lon double",
    )
    enriched_df = readings.enrich(
        make_raw_readings(spark, [("2014-01-01", 1, 2, 3)]), sites_df
    )
    assert collect_rows(enriched_df, "territory") == [("A",)]


def test_repeat_rows_expands_large_counts_across_partitions(spark):
    counts_df = create_small_df(
        spark, [("none", 0), ("one", 1), ("many", 750_001)], "name string, n bigint"
    )
    repeated_df = repeat_rows(counts_df, "n")
    assert collect_sorted_rows(repeated_df.groupBy("name").count()) == [
        ("many", 750_001),
        ("one", 1),
    ]
    if spark.sparkContext.defaultParallelism > 1:
        assert repeated_df.selectExpr("spark_partition_id()").distinct().count() > 1

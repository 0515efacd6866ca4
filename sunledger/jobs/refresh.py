"""Refresh job: ingest new files, update the yearly metrics, and report which of them changed.

The metrics are derived from stored aggregates per territory and month. A refresh recomputes only
the months affected by its files, and does so from the readings, so a correction can lower a maximum.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from sunledger.functions.clock import calendar_parts, utc_day
from sunledger.jobs.deliveries import ReadingStore, StatisticsStore
from sunledger.operators import outcomes, readings
from sunledger.sources.files import write_once
from sunledger.sources.stored_table import StoredTable
from sunledger.workspace import materialize_report

_KEY = ["territory", "year", "measure"]
_TOLERANCE = 1e-9


class ReportTables:
    """The readings, statistics and monthly aggregates stored in ``folder``."""

    def __init__(
        self, spark: SparkSession, folder: str, sites: DataFrame | None = None
    ):
        self._sites = sites
        self.readings = ReadingStore(spark, f"{folder}/readings")
        self.statistics = StatisticsStore(spark, f"{folder}/statistics")
        self._months = StoredTable(
            spark, f"{folder}/months", expr("year * 100 + month")
        )

    def is_loaded(self) -> bool:
        return self._months.exists()

    def load(self, raw_readings: DataFrame, raw_statistics: DataFrame) -> None:
        """Run the initial load from the archive and the statistics."""
        self.readings.load_archive(raw_readings)
        self.statistics.load(raw_statistics)
        self._months.replace(self._totals())

    def take_in(self, reading_lines: DataFrame, release_lines: DataFrame) -> None:
        """Merge delivered readings and a statistics release. Idempotent, even after a failure."""
        months = self.readings.merge_deliveries(reading_lines)
        self._months.write(self._totals(months), replacing=months)
        self.statistics.merge_release(release_lines)

    def figures(self) -> DataFrame:
        """Return max and mean UV and melanoma cases and deaths as ``territory, year, measure, value``."""
        yearly_uv = readings.summarise(self._months.read(), "territory", "year")
        counts = outcomes.filter_by_data_type(outcomes.cohort(self.statistics.read()))
        measure_sql = f"if(data_type = '{outcomes.INCIDENCE}', 'cases', 'deaths')"
        return yearly_uv.unpivot(
            _KEY[:2], ["max_uv", "avg_uv"], "measure", "value"
        ).union(counts.selectExpr("territory", "year", measure_sql, "case_count"))

    def _totals(self, months: Collection[int] | None = None) -> DataFrame:
        with_day = self.readings.read(months).withColumn("day", utc_day("read_at"))
        enriched = readings.with_territory(
            with_day.withColumns(calendar_parts("day")), self._sites
        )
        return enriched.groupBy("territory", "year", "month").agg(*readings.totals())


def refresh_reports(
    tables: ReportTables,
    reading_lines: DataFrame,
    release_lines: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Run one refresh and return the old and new metrics of each territory and year with readings.

    Writes a ``before`` snapshot of the metrics and a table of the ``changed`` ones to ``output_dir``.
    A rerun with the same ``output_dir`` compares against the same snapshot.
    """
    spark = reading_lines.sparkSession
    write_once(tables.figures(), f"{output_dir}/before")
    tables.take_in(reading_lines, release_lines)

    new_metrics = tables.figures()
    in_year_range = f"year BETWEEN {outcomes.FIRST_YEAR} AND {outcomes.LAST_YEAR}"
    measures_sql = f"slice(array('max_uv', 'avg_uv', 'cases', 'deaths'), 1, if({in_year_range}, 4, 2))"
    is_changed = (
        f"nvl(abs(old_value - new_value) > {_TOLERANCE}, NOT old_value <=> new_value)"
    )
    comparison = (
        new_metrics.filter("measure = 'max_uv'")
        .selectExpr("territory", "year", f"explode({measures_sql}) AS measure")
        .join(
            spark.read.parquet(f"{output_dir}/before").toDF(*_KEY, "old_value"),
            _KEY,
            "left",
        )
        .join(new_metrics.toDF(*_KEY, "new_value"), _KEY, "left")
        .withColumn("changed", expr(is_changed))
    )
    comparison = materialize_report(comparison)
    StoredTable(spark, f"{output_dir}/changed").replace(
        comparison.filter("changed").drop("changed")
    )
    return comparison


def read_changes(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the metrics that a refresh changed, with their old and new values."""
    return StoredTable(spark, f"{output_dir}/changed").read()

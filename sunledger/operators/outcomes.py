"""Melanoma incidence and mortality statistics, and reports that join them to UV exposure."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    explode,
    lit,
    rank,
    row_number,
)

from sunledger.functions.parsing import number, whole_number

# Filter values that define the report cohort. Strings are matched exactly.
MELANOMA = "Melanoma of the skin"
PERSONS = "Persons"
MALES = "Males"
FEMALES = "Females"
INCIDENCE = "Incidence"
MORTALITY = "Mortality"
FIRST_YEAR = 2014
LAST_YEAR = 2015

TOP_TERRITORIES = 5


def parse_statistics(raw_df: DataFrame) -> DataFrame:
    """Parse ``year``, ``case_count`` and ``rate``. Suppressed or malformed values become null."""
    return raw_df.withColumns(
        {
            "year": whole_number("stat_year"),
            "case_count": number("case_count"),
            "rate": number("age_standardised_rate"),
        }
    ).drop("stat_year", "age_standardised_rate", "icd10_codes")


def union_area_levels(territories: DataFrame, districts: DataFrame) -> DataFrame:
    """Union territory and district statistics, with the name in ``area`` and type in ``level``."""

    def to_area_schema(stats: DataFrame, level: str) -> DataFrame:
        return stats.withColumnRenamed(level, "area").withColumn("level", lit(level))

    return to_area_schema(territories, "territory").unionByName(
        to_area_schema(districts, "district")
    )


def filter_by_cancer_group(stats: DataFrame, group: str = MELANOMA) -> DataFrame:
    return stats.filter(col("cancer_group") == group)


def filter_by_sex(stats: DataFrame, sex: str = PERSONS) -> DataFrame:
    return stats.filter(col("sex") == sex)


def filter_by_data_type(stats: DataFrame, *data_types: str) -> DataFrame:
    """Filter to the given data types, defaulting to both incidence and mortality."""
    return stats.filter(col("data_type").isin(*(data_types or (INCIDENCE, MORTALITY))))


def filter_by_year_range(
    df: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    return df.filter(col("year").between(first_year, last_year))


def filter_by_year(report: DataFrame, year: int = FIRST_YEAR) -> DataFrame:
    return filter_by_year_range(report, year, year)


def cohort(
    stats: DataFrame,
    group: str = MELANOMA,
    sex: str = PERSONS,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Return case counts by area for a cancer group, sex and year range, keeping duplicates."""
    filtered = filter_by_year_range(
        filter_by_sex(filter_by_cancer_group(stats, group), sex), first_year, last_year
    )
    area_cols = ("level", "area") if "area" in stats.columns else ("territory",)
    return filtered.select(*area_cols, "year", "case_count", "data_type")


def case_count_desc() -> Column:
    return desc_nulls_last("case_count")


def sort_by_count(report: DataFrame) -> DataFrame:
    return report.orderBy(case_count_desc())


def with_count_rank(report: DataFrame) -> DataFrame:
    """Rank cohort rows by descending case count within each data type. Ties share a rank.

    A cohort has one row per territory and year, so the window does not grow with the readings.
    """
    rank_window = Window.partitionBy("data_type").orderBy(case_count_desc())
    return report.withColumn("count_rank", rank().over(rank_window))


def join_exposure_to_outcomes(exposure: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Inner join UV exposure to case counts on territory and year.

    Counts with no matching readings are dropped, including the national total.
    """
    return exposure.join(outcomes, ["territory", "year"]).select(
        *exposure.columns, "case_count", "data_type"
    )


def get_top_territories(
    report: DataFrame, year: int = FIRST_YEAR, k: int = TOP_TERRITORIES
) -> DataFrame:
    """Return the top ``k`` rows of a year by case count, breaking ties by territory name."""
    sort_cols = (case_count_desc(), "territory")
    position = row_number().over(Window.partitionBy("year").orderBy(*sort_cols))
    return (
        filter_by_year(report, year)
        .orderBy(*sort_cols)
        .limit(k)
        .select(position.alias("position"), *report.columns)
    )


def diagnose_join_gaps(partial_totals: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Report the :func:`join_exposure_to_outcomes` match status by territory, year and data type."""
    join_keys = ["data_type", "territory", "year"]
    reading_counts = (
        partial_totals.groupBy("territory", "year")
        .agg(F.sum("n_readings").alias("n_readings"))
        .withColumn("data_type", explode(lit([INCIDENCE, MORTALITY])))
    )
    outcome_counts = (
        filter_by_data_type(outcomes)
        .filter("territory IS NOT NULL")
        .groupBy(*join_keys)
        .agg(count("*").alias("n_stat_rows"), count("case_count").alias("n_counts"))
    )
    return reading_counts.join(outcome_counts, join_keys, "full").selectExpr(
        *join_keys,
        "coalesce(n_readings, 0) AS n_readings",
        "coalesce(n_stat_rows, 0) AS n_stat_rows",
        """CASE WHEN n_readings IS NULL THEN 'no_readings'
                WHEN n_stat_rows IS NULL THEN 'no_statistics'
                WHEN n_stat_rows > 1 THEN 'repeated'
                WHEN n_counts = 0 THEN 'no_count'
                ELSE 'matched' END AS finding""",
    )

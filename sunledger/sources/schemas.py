"""Explicit schemas for all inputs. They are applied on read and never inferred."""

READING_FIELDS = ("ts", "lat", "lon", "uv_index")
STATISTIC_FIELDS = (
    "data_type",
    "cancer_group",
    "stat_year",
    "sex",
    "territory",
    "case_count",
    "age_standardised_rate",
    "icd10_codes",
)


def build_string_schema(fields: tuple[str, ...]) -> str:
    """Build a DDL schema in which every field is a string."""
    return ", ".join(f"{field} string" for field in fields)


READINGS_SCHEMA = build_string_schema(READING_FIELDS)
STATISTICS_SCHEMA = build_string_schema(STATISTIC_FIELDS)
MESSAGES_SCHEMA = (
    "msg_partition bigint, msg_offset bigint, arrived_at timestamp, "
    "msg_key binary, msg_value binary"
)
RESPONSES_SCHEMA = "response_id bigint, city string, requested_at timestamp, http_status int, body string"

TABLE_SCHEMAS = {
    "uv_readings": READINGS_SCHEMA,
    "reading_lines": "file_id bigint, line_no bigint, delivered_at timestamp, raw_line string",
    "territory_sites": "territory string, lat double, lon double",
    "stations": (
        "station_id bigint, station_name string, lat double, lon double, "
        "territory string, district string, elevation_m int"
    ),
    "cancer_stats": STATISTICS_SCHEMA,
    "cancer_lines": "line_no bigint, raw_line string",
    "district_stats": STATISTICS_SCHEMA.replace("territory", "district"),
    "district_population": "district string, stat_year int, sex string, population bigint",
    "uv_messages": MESSAGES_SCHEMA,
    "api_responses": RESPONSES_SCHEMA,
    "cities": "city string, lat double, lon double, utc_offset_min int",
}

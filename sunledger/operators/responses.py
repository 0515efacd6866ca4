"""Batch and streaming transformations for stored UV API responses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    contains,
    expr,
    from_json,
    get,
    lit,
    nvl,
    when,
    xxhash64,
)

from sunledger.functions.clock import SECONDS_PER_HOUR, interval_start
from sunledger.functions.parsing import feed_time, finite_or_null_sql, once
from sunledger.operators.messages import VALUE_FIELDS, encode

HTTP_OK = 200
MESSAGE_COLUMNS = ("response_id", "msg_key", "msg_value", *VALUE_FIELDS)

# Schema for the fields we use from the API's "result" object.
_RESULT_SCHEMA = "struct<uv: variant, uv_max_time: variant, uv_max: variant>"
# Accept only standard JSON, and lift the parser's size limits.
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flaw",
    **dict.fromkeys(("maxNumLen", "maxStringLen", "maxNestingDepth"), str(2**31 - 1)),
}


def _json_number_sql(field: str) -> str:
    is_number = f"schema_of_variant({field}) RLIKE '^(BIGINT|DECIMAL|DOUBLE)'"
    return (
        f"if({is_number}, {finite_or_null_sql(f'try_cast({field} AS double)')}, NULL)"
    )


def _json_string_sql(field: str) -> str:
    return f"if(schema_of_variant({field}) = 'STRING', string({field}), NULL)"


def extract_fields(responses_df: DataFrame, body_col: str = "body") -> DataFrame:
    """Add ``outcome``, ``uv_index``, ``uv_max_time``, ``uv_max`` and ``uv_max_at``.

    The outcome is ``ok``, ``no_result`` or ``bad_body``. A field that is missing or has the wrong
    JSON type becomes null without affecting the other fields.
    """
    # Spark's parser stops after the first value and ignores trailing content. Wrap the body in an
    # array, followed by its hash as a sentinel, to check that it is exactly one complete value.
    sentinel = xxhash64(body_col).cast("string")
    wrapped_body = concat(lit("["), body_col, lit(',{"mark":"'), sentinel, lit('"}]'))
    parsed_json = from_json(
        concat(lit('{"items":'), wrapped_body, lit("}")),
        f"items array<struct<result: {_RESULT_SCHEMA}, mark: string>>, flaw string",
        _JSON_OPTIONS,
    )
    matches_schema = col("_json.flaw").isNull() & (
        get("_json.items", 1)["mark"] == sentinel
    )
    # Valid JSON may not match the schema, so fall back to parsing it as an array of raw strings.
    sentinel_item = get(from_json(wrapped_body, "array<string>", _JSON_OPTIONS), 1)
    is_valid_json = when(matches_schema, True).otherwise(
        nvl(contains(sentinel_item, sentinel), lit(False))
    )
    return (
        responses_df.withColumn("_json", once(parsed_json))
        .withColumn("_complete", once(is_valid_json))
        .withColumn("_result", expr("if(_complete, get(_json.items, 0).result, NULL)"))
        .selectExpr(
            *responses_df.columns,
            """CASE WHEN NOT _complete THEN 'bad_body'
                    WHEN _result IS NULL THEN 'no_result'
                    ELSE 'ok' END AS outcome""",
            f"{_json_number_sql('_result.uv')} AS uv_index",
            f"{_json_string_sql('_result.uv_max_time')} AS uv_max_time",
            f"{_json_number_sql('_result.uv_max')} AS uv_max",
        )
        .withColumn("uv_max_at", feed_time("uv_max_time"))
    )


def to_messages(responses_df: DataFrame) -> DataFrame:
    """Encode each response that has a result as a message, keyed by request time."""
    valid_df = extract_fields(responses_df).filter("outcome = 'ok'")
    return encode(valid_df, "requested_at").select(*MESSAGE_COLUMNS)


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Parse each response once, adding its message fields, ``outcome`` and a ``usable`` flag.

    The raw body is retained only for unusable responses.
    """
    parsed_df = encode(extract_fields(responses_df), "requested_at")
    return parsed_df.withColumns(
        {
            "usable": expr("outcome = 'ok'"),
            "body": expr("if(outcome = 'ok', NULL, body)"),
        }
    )


def summarise_poll_health(responses_df: DataFrame) -> DataFrame:
    """Count polls by result type per city and hour, with the time of the last successful poll."""
    polls_df = extract_fields(responses_df).withColumn(
        "result",
        expr(f"""CASE WHEN http_status IS NULL THEN 'timeouts'
                     WHEN http_status != {HTTP_OK} THEN 'http_errors'
                     WHEN uv_index IS NULL THEN 'unusable'
                     ELSE 'good' END"""),
    )
    result_types = ("timeouts", "http_errors", "unusable", "good")
    hourly_df = polls_df.groupBy(
        "city", interval_start("requested_at", SECONDS_PER_HOUR).alias("hour_start")
    ).agg(
        expr("count(*) AS n_polls"),
        *(
            expr(f"count_if(result = '{result_type}') AS n_{result_type}")
            for result_type in result_types
        ),
        expr("max(if(result = 'good', requested_at, NULL)) AS last_good_at"),
    )
    cumulative_window = Window.partitionBy("city").orderBy("hour_start")
    return hourly_df.withColumn(
        "last_good_at", F.max("last_good_at").over(cumulative_window)
    )

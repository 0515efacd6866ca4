"""Encode and decode live feed messages, in both batch and streaming DataFrames.

The message key is the poll timestamp. The value is four tokens of UTF-8 text: the current UV
index, the time of the daily maximum, the daily maximum, and the city.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, expr, first, when

from sunledger.functions.clock import iso_millis
from sunledger.functions.parsing import feed_time, number, once
from sunledger.operators.readings import STATION_KEY, STATION_DAY_KEY

OBSERVATION_FIELDS = ("observed_at", "uv_index", "uv_max_at", "uv_max", "city")
VALUE_FIELDS = ("uv_index", "uv_max_time", "uv_max", "city")
# Placeholder for a null field in an encoded message.
MISSING_VALUE_TOKEN = "None"

_TOKENS_SQL = r"regexp_extract_all(try_validate_utf8(string(msg_value)), r'\S+', 0)"
_HAS_ALL_TOKENS_SQL = f"array_size(tokens) >= {len(VALUE_FIELDS)}"


def is_decodable() -> Column:
    """Return whether the message value is valid UTF-8 with all four tokens. Never null."""
    return expr(f"nvl(array_size({_TOKENS_SQL}), 0) >= {len(VALUE_FIELDS)}")


def _tokenise(messages: DataFrame) -> DataFrame:
    return messages.withColumn("tokens", once(expr(_TOKENS_SQL)))


def _fields() -> dict[str, Column]:
    fields = {
        "observed_at": feed_time("string(msg_key)"),
        "uv_index": number("tokens[0]"),
        "uv_max_at": feed_time("tokens[1]"),
        "uv_max": number("tokens[2]"),
        "city": expr("tokens[3]"),
    }
    return {name: once(value) for name, value in fields.items()}


def parse_messages(messages: DataFrame) -> DataFrame:
    """Tokenise each message once and add its observation fields or a rejection ``reason``.

    Rejected messages have a ``reason``, ``n_tokens`` and null observation fields.
    """
    has_all_tokens = expr(_HAS_ALL_TOKENS_SQL)
    reason_sql = "if(tokens IS NULL, 'bad_value', 'too_few_fields')"
    return _tokenise(messages).select(
        *messages.columns,
        *(when(has_all_tokens, value).alias(name) for name, value in _fields().items()),
        expr(f"if({_HAS_ALL_TOKENS_SQL}, NULL, {reason_sql}) AS reason"),
        expr("array_size(tokens) AS n_tokens"),
    )


def keep_payload_if_rejected(df: DataFrame) -> DataFrame:
    """Null out the raw key and value of accepted rows, whose parsed fields make them redundant."""
    is_rejected = col("reason").isNotNull()
    return df.withColumns(
        {name: when(is_rejected, col(name)) for name in ("msg_key", "msg_value")}
    )


def rejected(messages: DataFrame) -> DataFrame:
    """Return the undecodable messages unchanged, with ``reason`` and ``n_tokens`` added."""
    return (
        parse_messages(messages).filter("reason IS NOT NULL").drop(*OBSERVATION_FIELDS)
    )


def decode(messages: DataFrame) -> DataFrame:
    """Decode the key and value into the five observation fields. Other columns pass through.

    Drops exactly the messages that :func:`rejected` returns. An unparseable key or token becomes
    null, and tokens after the fourth are ignored.
    """
    fields = _fields()
    passthrough_cols = [
        name
        for name in messages.columns
        if name not in {"msg_key", "msg_value", *fields}
    ]
    decoded_cols = (value.alias(name) for name, value in fields.items())
    return (
        _tokenise(messages)
        .filter(_HAS_ALL_TOKENS_SQL)
        .select(*passthrough_cols, *decoded_cols)
    )


def timed_observations(messages: DataFrame) -> DataFrame:
    """Decode the messages and keep the observations whose key is a valid timestamp."""
    return decode(messages).filter("observed_at IS NOT NULL")


def encode(df: DataFrame, time_col: str = "observed_at") -> DataFrame:
    """Add ``msg_key`` and ``msg_value`` strings from ``time_col`` and the four value fields."""
    tokens = ", ".join(
        f"coalesce(string({name}), '{MISSING_VALUE_TOKEN}')" for name in VALUE_FIELDS
    )
    return df.withColumns(
        {
            "msg_key": iso_millis(time_col),
            "msg_value": expr(f"concat_ws(' ', {tokens})"),
        }
    )


def encode_observations(observations: DataFrame) -> DataFrame:
    """Encode observations as messages; the inverse of :func:`decode`."""
    return encode(observations.withColumn("uv_max_time", iso_millis("uv_max_at")))


def replay(points: DataFrame) -> DataFrame:
    """Convert archived points with a ``territory`` into the messages a poller would have sent."""
    peak_window = Window.partitionBy(*STATION_DAY_KEY).orderBy(
        desc("uv_index"), "read_at"
    )
    enriched = points.withColumns(
        {
            "uv_max": first("uv_index").over(peak_window),
            "uv_max_at": first("read_at").over(peak_window),
            "city": expr("replace(territory, ' ', '')"),
        }
    ).withColumn("uv_max_time", iso_millis("uv_max_at"))
    return encode(enriched, "read_at").select(
        *STATION_KEY, "msg_key", "msg_value", *VALUE_FIELDS
    )

"""Test message and service response parsing. The malformed payloads are synthetic."""

from sunledger.operators import feed, messages, responses
from sunledger.plans.inputs import Inputs
from sunledger.plans.steps.queries import encode_messages
from sunledger.sources.schemas import RESPONSES_SCHEMA
from sunledger.workspace import create_small_df
from tests.support import assert_same_rows, collect_rows, parse_utc

KEY = b"2024-06-01T10:00:05.123Z"
SENT_AT = parse_utc("2024-06-01T10:00:05.123")
PEAK_AT = parse_utc("2024-06-01T11:00")


def topic(spark, *records):
    return create_small_df(spark, records, "msg_key binary, msg_value binary")


def make_responses(spark, *bodies):
    rows = [(i, "Two Words", SENT_AT, 200, body) for i, body in enumerate(bodies)]
    return create_small_df(spark, rows, RESPONSES_SCHEMA)


def test_decode_tolerates_whitespace_extra_tokens_and_invalid_values(spark):
    decoded_df = messages.decode(
        topic(
            spark,
            (KEY, b"3.5 2024-06-01T11:00:00.000Z 7.25 CityA"),
            (KEY, b"\t3.5  2024-06-01T11:00Z\x0b7.25\r\nTwo Words"),
            (None, b"None None nan a,b"),
            (b"\xff", "3,5 soon 1e1 Zürich Nord".encode()),
        )
    )
    assert collect_rows(decoded_df) == [
        (SENT_AT, 3.5, PEAK_AT, 7.25, "CityA"),
        (SENT_AT, 3.5, PEAK_AT, 7.25, "Two"),
        (None, None, None, None, "a,b"),
        (None, None, None, 10.0, "Zürich Nord"),
    ]


def test_each_message_is_either_decoded_or_rejected(spark):
    values = (None, b"1 2 3 four \xe9\xff", b"", b" \n", b"3.5 None 7", b"a b c d")
    records_df = topic(spark, *((KEY, value) for value in values))
    assert collect_rows(
        messages.rejected(records_df), "msg_value", "reason", "n_tokens"
    ) == [
        (None, "bad_value", None),
        (values[1], "bad_value", None),
        (b"", "too_few_fields", 0),
        (b" \n", "too_few_fields", 0),
        (b"3.5 None 7", "too_few_fields", 3),
    ]
    assert collect_rows(messages.decode(records_df), "city") == [("d",)]


def test_encode_decode_round_trip(spark, folder):
    observations_df = Inputs(spark, folder).timed_observations().drop("arrived_at")
    decoded_df = messages.decode(encode_messages(spark, folder))
    assert not observations_df.isEmpty()
    assert_same_rows(decoded_df.select(observations_df.columns), observations_df)


def test_response_body_must_be_single_valid_json_value(spark):
    body = '{"result": {"uv": 1}}'
    malformed = [
        None,
        "",
        "  ",
        body[:-1],
        body + "x",
        body + body,
        body + ",1",
        body + "]",
        "<html>",
    ]
    malformed += [
        "{'result': {'uv': 1}}",
        '{"result": {"uv": NaN}}',
        '{"result": {"uv": 1,}}',
    ]
    no_result = [
        "7",
        "null",
        "[]",
        '"text"',
        '{"result": null}',
        '{"result": [1]}',
        '{"Result": {}}',
    ]
    valid = [f"\n {body} \n", '{"result": {}}']
    outcomes = collect_rows(
        responses.extract_fields(make_responses(spark, *malformed, *no_result, *valid)),
        "outcome",
    )
    assert outcomes == (
        [("bad_body",)] * len(malformed)
        + [("no_result",)] * len(no_result)
        + [("ok",)] * len(valid)
    )


def test_extract_fields_ignores_extra_fields_of_any_size_or_name(spark):
    extra_fields = [
        '"x": 1, "x": 2',
        f'"x": "{"a" * 21_000_000}"',
        f'"x": {"9" * 1200}',
        f'"x": {"[" * 2000}{"]" * 2000}',
        '"mark": {"a": 1}, "flaw": 1',
    ]
    bodies = [
        f'{{{extra}, "result": {{{extra}, "uv": 3.5}}}}' for extra in extra_fields
    ]
    extracted_df = responses.extract_fields(make_responses(spark, *bodies))
    assert collect_rows(extracted_df, "outcome", "uv_index") == [("ok", 3.5)] * len(
        extra_fields
    )


def test_type_mismatch_does_not_affect_other_fields(spark):
    extracted_df = responses.extract_fields(
        make_responses(
            spark,
            '{"result": {"uv": "3.5", "uv_max": 7, "uv_max_time": "2024-06-01T11:00Z"}}',
            '{"result": {"uv": 1e-7, "uv_max": true, "uv_max_time": 20240601}}',
            '{"result": {"grid": {"uv": 9}, "UV": 9, "uv_max": 1e999, "uv_max_time": "soon"}}',
        )
    )
    assert collect_rows(
        extracted_df, "uv_index", "uv_max", "uv_max_time", "uv_max_at"
    ) == [
        (None, 7.0, "2024-06-01T11:00Z", PEAK_AT),
        (1e-7, None, None, None),
        (None, None, "soon", None),
    ]


def test_published_numbers_round_trip_without_precision_loss(spark):
    body = '{"result": {"uv": 0.00001234567890123, "uv_max": 12345678.9}}'
    published_df = responses.to_messages(
        make_responses(spark, body, '{"result": {}}', '{"error": 1}')
    )
    assert collect_rows(published_df, "msg_key", "msg_value")[1] == (
        KEY.decode(),
        "None None None Two Words",
    )
    assert collect_rows(
        messages.decode(published_df.select("msg_key", "msg_value"))
    ) == [
        (SENT_AT, 0.00001234567890123, None, 12345678.9, "Two"),
        (SENT_AT, None, None, None, "Two"),
    ]


def test_query_view_runs_sql_against_named_view(spark):
    observations_df = messages.decode(
        topic(spark, (KEY, b"1 x 2 A"), (None, b"4 x 2 B"))
    )
    result_df = feed.query_view(
        observations_df, "now", "SELECT city FROM now WHERE uv_index > 3"
    )
    assert collect_rows(result_df) == [("B",)]
    assert spark.table("now").columns == list(messages.OBSERVATION_FIELDS)


def test_default_query_returns_one_row_for_empty_input(spark):
    assert collect_rows(feed.query_view(messages.decode(topic(spark)), "none")) == [
        (0, None, "Unknown")
    ]

"""Tests for conversation repair. All chat turns are synthetic."""

import random
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql.functions import lit

from sunledger.llm import conversations, edit_search
from sunledger.llm.conversations import COUNT_COLUMNS
from sunledger.llm.edit_search import Costs
from sunledger.workspace import materialize, create_small_df
from tests.llm.plain_repair import reference_repair
from tests.llm.support import collect_by_key
from tests.support import collect_sorted_rows

ROLES = ("user", "assistant") * 4 + ("system", "tool", "admin", "Üser", "", None)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\v\f\r\n",
    "Again.",
    "Again.",
    "cut of",
    "Done!\v ",
    "Done.\xa0",
    "字?",
)
CUSTOM_COSTS = Costs(rerole=4, delete=9, insert=1, truncated=2)


def table(spark, rows):
    turns_df = create_small_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    conflicting_columns = (
        "cost",
        "segment",
        "turns",
        "rank",
        "count",
        "copy",
        "repeated",
        "before",
    )
    return turns_df.repartition(3).withColumns(
        {name: lit("clash") for name in conflicting_columns}
    )


def make_conversation(rng: random.Random, conv_id: int, length: int) -> list[tuple]:
    return [
        (
            conv_id,
            rng.choice([turn] * 8 + [turn - 1, 2 * turn, None]),
            rng.choice(ROLES) if rng.random() < 0.3 else ROLES[turn % 2],
            rng.choice(EDGE_CASE_TEXTS) if rng.random() < 0.3 else f"Line {turn}.",
        )
        for turn in range(length)
    ]


def assert_matches_reference_repair(spark, rows, costs=Costs(), **options):
    repaired_df = materialize(
        conversations.repair_conversations(table(spark, rows), costs, **options)
    )
    grouped = defaultdict(list)
    for conv_id, *row in rows:
        grouped[conv_id].append(tuple(row))
    expected = {
        key: reference_repair(grouped[key], costs) for key in grouped.keys() - {None}
    }

    summary = collect_by_key(
        conversations.summarize_repairs(repaired_df),
        *COUNT_COLUMNS,
        "audit",
        key="conv_id",
    )
    assert summary == {conv_id: counts for conv_id, (counts, _) in expected.items()}
    turns = collect_sorted_rows(
        conversations.explode_repaired_turns(repaired_df),
        "conv_id",
        "turn",
        "role",
        "text",
    )
    assert turns == [
        (conv_id, turn_number, *turn)
        for conv_id in sorted(expected)
        for turn_number, turn in enumerate(expected[conv_id][1])
    ]
    return repaired_df


@pytest.mark.parametrize("costs", [Costs(), CUSTOM_COSTS])
def test_edit_search_matches_reference_for_all_short_conversations(costs):
    templates = {"-": "Line {}.", "t": "Line {}", "b": ""}
    for length in range(1, 5):
        for pattern in product(
            ["s-", "u-", "a-", "?-", "ut", "at", "ub"], repeat=length
        ):
            rows = [
                (i, role, templates[violation].format(i))
                for i, (role, violation) in enumerate(pattern)
            ]
            initials, violations = map("".join, zip(*pattern))
            (route,) = edit_search.routes(initials, violations, True, True, costs)
            assert (route["cost"], route["audit"]) == reference_repair(rows, costs)[0][
                -2:
            ]


def test_repaired_turns_record_edit_and_source_turn(spark):
    rows = [
        (7, 0, "system", "Be brief."),
        (7, 1, "user", "Hi!"),
        (7, 4, "user", "Hello."),
    ]
    rows += [(7, 5, "user", "Hi!"), (7, 6, "user", "Bye.")]
    repaired_df = conversations.repair_conversations(
        table(spark, rows), Costs(rerole=4, delete=9)
    )
    assert collect_sorted_rows(conversations.explode_repaired_turns(repaired_df)) == [
        (7, 0, "system", "Be brief.", "K", 0),
        (7, 1, "user", "Hi!", "K", 1),
        (7, 2, "assistant", "", "I", None),
        (7, 3, "user", "Hello.", "K", 4),
        (7, 4, "assistant", "Bye.", "R", 6),
    ]
    # KKRDKI has the same cost but loses the tie-break on ASCII order.
    assert collect_sorted_rows(conversations.summarize_repairs(repaired_df)) == [
        (7, 2, 0, 1, 0, 3, 18, "KKIKDR")
    ]


@pytest.mark.parametrize(
    "costs, size", [(Costs(), 64), (Costs(), 6), (CUSTOM_COSTS, 7)]
)
def test_edge_cases_match_reference_for_any_segment_size(spark, costs, size):
    rng = random.Random(size)
    rows = [
        row
        for i in range(-5, 60)
        for row in make_conversation(rng, i, rng.randrange(1, 12))
    ]
    rows += [
        *make_conversation(rng, 2**62, 60),
        rows[0],
        rows[0],
        (None, 0, "user", "Lost."),
    ]
    rows += [(100, None, None, None), *((101, turn, "user", " ") for turn in range(20))]
    rows += [(102, turn, "system", "Late." if turn == 15 else "") for turn in range(30)]
    rows += [(102, 30, "user", "Why? " * 400_000), (102, 31, "assistant", "So.")]
    assert_matches_reference_repair(
        spark, rows, costs, whole_turns=size + 2, segment_turns=size
    )


def test_skewed_conversation_with_duplicate_rows_is_split_into_bounded_segments(spark):
    rows = (
        make_conversation(random.Random(0), 1, 300) + [(1, 150, "user", "Again.")] * 700
    )
    repaired_df = assert_matches_reference_repair(spark, rows)
    assert repaired_df.selectExpr("max(length(replace(audit, 'I')))").first()[0] == 16


def test_empty_input_returns_no_rows_and_invalid_settings_raise(spark):
    assert (
        conversations.summarize_repairs(
            conversations.repair_conversations(table(spark, []))
        ).count()
        == 0
    )
    for settings in ({"segment_turns": 1}, {"costs": Costs(delete=-1)}):
        with pytest.raises(ValueError):
            conversations.repair_conversations(table(spark, []), **settings)

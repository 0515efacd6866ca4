"""Repair the structure of conversations with minimum-cost edits.

Spark sorts the turns, detects their faults and applies the edits. The search receives only one
character per role and fault, so no text is sent to Python. A long conversation is never collected
into one row: it is split into segments at exact ranks, each segment is searched for every pair of
entry and exit states, and a tree of joins selects compatible routes. The result is identical to a
single search over the whole conversation.
"""

from collections.abc import Iterator
from dataclasses import astuple
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    explode_outer,
    expr,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    nvl,
    sha2,
    sort_array,
    struct,
    try_sum,
)
from pyspark.sql.pandas.types import from_arrow_type

from sunledger.distribution import broadcast_if_small
from sunledger.llm import edit_search
from sunledger.llm.edit_search import BLANK, DUPLICATE, SOUND, TRUNCATED, Costs
from sunledger.operators.ranks import ranked
from sunledger.workspace import materialize

COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
MAX_UNSEGMENTED_TURNS = 256

_SORT_COLUMNS = ("conv_id", "turn", "role", "text")
_SEGMENT = ["conv_id", "segment"]
_SHAPE_CACHE_SIZE = 2**14
_ROUTE_FIELDS = {
    "entry": pa.string(),
    "exit": pa.string(),
    "cost": pa.int64(),
    "length": pa.int64(),
}
_LEG_TYPE = pa.struct(
    {"part": pa.int64(), "choice": pa.int32(), "first_turn": pa.int64()}
)
_SEGMENT_ROUTES_TYPE = pa.list_(
    pa.struct(_ROUTE_FIELDS | {"audit": pa.string(), "states": pa.string()})
)
_CHAINED_ROUTES_TYPE = pa.list_(
    pa.struct(_ROUTE_FIELDS | {"legs": pa.list_(_LEG_TYPE)})
)

_LAST_CHAR_SQL = r"right(trim(TRAILING ' \t\n\u000B\u000C\r' FROM t.text), 1)"
_FAULTS_SQL = f"""transform(turns, (t, i) -> CASE
    WHEN {_LAST_CHAR_SQL} = '' THEN '{BLANK}'
    WHEN t.repeated OR exists(slice(turns, 1, i), e -> e.role = t.role AND e.text = t.text)
        THEN '{DUPLICATE}'
    WHEN {_LAST_CHAR_SQL} NOT IN ('.', '!', '?') THEN '{TRUNCATED}'
    ELSE '{SOUND}' END)"""
_STEPS_SQL = """transform(sequence(1, length(route.audit)), i -> struct(
    substr(route.audit, i, 1) AS edit,
    if(substr(route.states, i, 1) = 'u', 'user', 'assistant') AS due,
    length(replace(left(route.audit, i), 'I')) - 1 AS source))"""
_EDITED_TURNS_SQL = f"""transform(filter({_STEPS_SQL}, step -> step.edit <> 'D'), (step, i) -> struct(
    first_turn + i AS turn,
    if(step.edit = 'K', turns[step.source].role, step.due) AS role,
    if(step.edit = 'I', '', turns[step.source].text) AS text,
    step.edit AS edit,
    if(step.edit = 'I', NULL, turns[step.source].turn) AS source_turn))"""


def repair_conversations(
    turns: DataFrame,
    costs: Costs = Costs(),
    whole_turns: int = 128,
    segment_turns: int = 16,
) -> DataFrame:
    """Make roles alternate in each conversation of ``conv_id, turn, role, text``, at minimum cost.

    A turn's fault is the first that applies: blank (only ASCII whitespace), duplicate (the same role
    and text appeared earlier) or truncated (it does not end in ``.!?``). Blank and duplicate turns
    must be deleted (D). Others may also be kept (K) or assigned a new role (R), and empty turns may
    be inserted (I). After the repair, the role initials match ``(s?(ua)+)?``. Cost ties are broken
    by the smallest ``audit``, the string of edit codes, in ASCII order.

    A conversation longer than ``whole_turns`` is split into segments of ``segment_turns``, which
    never changes its repair. Returns one row per ``conv_id`` and ``segment``, with a flag for whether
    it is the ``whole`` conversation, its ``COUNT_COLUMNS``, ``audit`` and repaired ``turns``. ``gaps``
    counts missing turn numbers, and ``illegal`` counts invalid role transitions. See
    :func:`summarize_repairs` and :func:`explode_repaired_turns`.

    Rows with a null ``conv_id`` are dropped. A null role or text is treated as empty. Rows are ordered
    by turn, nulls first, then by role and text; a repeated row is a duplicate. Other columns are
    ignored, and empty input yields empty output. A task holds the texts of one segment at a time,
    with no limit on their length.
    """
    if min(astuple(costs)) < 0:
        raise ValueError("Costs cannot be negative")
    if not 2 <= segment_turns <= whole_turns <= MAX_UNSEGMENTED_TURNS:
        raise ValueError(
            f"Expected 2 <= segment_turns <= whole_turns <= {MAX_UNSEGMENTED_TURNS}"
        )
    turns = turns.selectExpr(
        "conv_id",
        "bigint(turn) AS turn",
        "nvl(string(role), '') AS role",
        "nvl(string(text), '') AS text",
    ).where("conv_id IS NOT NULL")
    turn_counts = turns.groupBy("conv_id").count()
    long_ids = broadcast_if_small(
        turn_counts.where(col("count") > whole_turns).select("conv_id")
    )

    short_convs = _search_routes(
        _to_single_segment(turns.join(long_ids, "conv_id", "anti")), costs
    )
    repaired = _apply_edits(
        short_convs.selectExpr("*", "0 AS choice", "0L AS first_turn")
    )
    if long_ids.isEmpty():
        return repaired
    segments, n_segments = _split_into_segments(
        turns.join(long_ids, "conv_id", "semi"), segment_turns
    )
    segments = materialize(_search_routes(segments, costs))
    parts = segments.selectExpr("conv_id", "segment AS part", "routes")
    choices = _select_routes(parts, n_segments, whole_turns).withColumnRenamed(
        "part", "segment"
    )
    return repaired.union(_apply_edits(segments.join(choices, _SEGMENT)))


def summarize_repairs(repaired: DataFrame) -> DataFrame:
    """Aggregate segments into one row per ``conv_id``, with its ``COUNT_COLUMNS`` and ``audit``."""
    audit = expr("listagg(audit) WITHIN GROUP (ORDER BY segment) AS audit")
    return repaired.groupBy("conv_id").agg(
        *(try_sum(name).alias(name) for name in COUNT_COLUMNS), audit
    )


def explode_repaired_turns(repaired: DataFrame) -> DataFrame:
    """Return ``conv_id, turn, role, text, edit, source_turn``, with turns renumbered from 0."""
    return repaired.select("conv_id", inline("turns"))


def _collect_turns(turns: DataFrame, *keys: str) -> DataFrame:
    turn = struct("turn", "role", "text", "repeated")
    return turns.groupBy(*keys).agg(sort_array(collect_list(turn)).alias("turns"))


def _to_single_segment(turns: DataFrame) -> DataFrame:
    # An explicit shuffle lets Spark split skewed partitions in the upstream join, which may have hot keys.
    turns = turns.repartition("conv_id").withColumn("repeated", lit(False))
    empty_before_sql = (
        "cast(array() AS array<struct<turn: long, role: string>>) AS before"
    )
    return _collect_turns(turns, "conv_id").selectExpr(
        "*", "0L AS segment", empty_before_sql, "true AS closes"
    )


def _split_into_segments(turns: DataFrame, segment_size: int) -> tuple[DataFrame, int]:
    """Return the segments, each with the turn ``before`` it if any, and an upper bound on their ids."""
    # A unique id lets many identical rows span partitions. Sorting first keeps ids stable on retry.
    turns = turns.sortWithinPartitions(*_SORT_COLUMNS).withColumn(
        "copy", monotonically_increasing_id()
    )
    turns, n_turns = ranked(turns, [*_SORT_COLUMNS, "copy"])
    first_ranks = turns.groupBy("conv_id", "role", sha2("text", 256)).agg(
        F.min("rank").alias("first")
    )
    flagged = turns.join(
        first_ranks.select("first"), expr("rank = first"), "left"
    ).selectExpr(
        *_SORT_COLUMNS,
        "first IS NULL AS repeated",
        f"rank DIV {segment_size} AS segment",
    )
    previous_turns = turns.where(f"(rank + 1) % {segment_size} = 0").selectExpr(
        "conv_id",
        f"rank DIV {segment_size} + 1 AS segment",
        "array(struct(turn, role)) AS before",
    )
    non_final_segments = turns.where(f"rank % {segment_size} = 0").selectExpr(
        "conv_id", f"rank DIV {segment_size} - 1 AS segment", "false AS closes"
    )
    segments = (
        _collect_turns(flagged, *_SEGMENT)
        .join(previous_turns, _SEGMENT, "left")
        .join(non_final_segments, _SEGMENT, "left")
        .withColumns({"before": nvl("before", array()), "closes": isnull("closes")})
    )
    return segments, n_turns // segment_size + 1


def _initials(turns_col: str) -> str:
    initial_sql = "if(left(t.role, 1) IN ('s', 'u', 'a'), left(t.role, 1), '?')"
    return f"array_join(transform({turns_col}, t -> {initial_sql}), '')"


def _search_routes(segments: DataFrame, costs: Costs) -> DataFrame:
    """Add the ``initials``, ``faults`` and ``routes`` of each segment."""

    def search_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        cached_routes = lru_cache(_SHAPE_CACHE_SIZE)(
            partial(edit_search.routes, costs=costs)
        )
        for batch in batches:
            results = map(cached_routes, *(column.to_pylist() for column in batch))
            yield pa.array(list(results), _SEGMENT_ROUTES_TYPE)

    encoded = segments.selectExpr(
        "*",
        f"{_initials('turns')} AS initials",
        f"array_join({_FAULTS_SQL}, '') AS faults",
        "size(before) = 0 AS opens",
    )
    search_udf = arrow_udf(search_batches, from_arrow_type(_SEGMENT_ROUTES_TYPE))
    # The explode prevents Spark from inlining the UDF call into the lambdas that use its result.
    routes = explode_outer(array(search_udf("initials", "faults", "opens", "closes")))
    return encoded.withColumn("routes", routes)


def _select_routes(parts: DataFrame, n_parts: int, fan_in: int) -> DataFrame:
    """Select one route for each part, returning ``conv_id, part, choice, first_turn``.

    Adjacent parts are merged recursively until each conversation is a single part with one route.
    That route's legs are then traced back down to the original parts.
    """
    if n_parts == 1:
        return parts.selectExpr("conv_id", "part", "0 AS choice", "0L AS first_turn")

    def chain_groups(groups: pa.Array) -> pa.Array:
        return pa.array(
            [edit_search.chain_routes(group.as_py()) for group in groups],
            _CHAINED_ROUTES_TYPE,
        )

    routes_sql = f"transform(routes, r -> struct({', '.join(f'r.{n} AS {n}' for n in _ROUTE_FIELDS)}))"
    members = expr(f"sort_array(collect_list(struct(part, {routes_sql} AS routes)))")
    groups = parts.groupBy("conv_id", expr(f"part DIV {fan_in}")).agg(members)
    routes = arrow_udf(chain_groups, from_arrow_type(_CHAINED_ROUTES_TYPE))("routes")
    groups = materialize(
        groups.toDF("conv_id", "part", "routes").withColumn("routes", routes)
    )
    return (
        groups.join(
            _select_routes(groups, -(-n_parts // fan_in), fan_in), ["conv_id", "part"]
        )
        .selectExpr("conv_id", "first_turn AS earlier", "inline(routes[choice].legs)")
        .selectExpr("conv_id", "part", "choice", "earlier + first_turn AS first_turn")
    )


def _apply_edits(segments: DataFrame) -> DataFrame:
    """Count each segment's faults and apply the edits of the route selected by ``choice``."""
    with_route = segments.selectExpr(
        "*",
        "routes[choice] AS route",
        "array_compact(array_union(before.turn, turns.turn)) AS numbers",
        f"concat({_initials('before')}, initials) AS neighbours",
    )
    gaps_sql = (
        "try_subtract(array_max(numbers) - (size(numbers) - 1), array_min(numbers))"
    )
    fault_codes = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}
    return with_route.selectExpr(
        *_SEGMENT,
        "opens AND closes AS whole",
        f"if(size(numbers) = 0, 0L, {gaps_sql}) AS gaps",
        *(
            f"bigint(regexp_count(faults, '{code}')) AS {name}"
            for name, code in fault_codes.items()
        ),
        "bigint(regexp_count(neighbours, '(?!su|ua|au).(?=.)')) AS illegal",
        "route.cost",
        "route.audit",
        f"{_EDITED_TURNS_SQL} AS turns",
    )

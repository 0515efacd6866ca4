"""Reference implementation of conversation repair, without the edit search or Spark."""

import re
from itertools import pairwise

from sunledger.llm.edit_search import Costs

WHITESPACE = " \t\n\v\f\r"
VALID_ROLES_PATTERN = re.compile(r"(s?(ua)+)?")
VALID_PREFIX_PATTERN = re.compile(r"s?(ua)*u?")


def sort_turns(rows: list[tuple]) -> list[tuple]:
    """Sort ``(turn, role, text)`` rows by turn (nulls first), then by role and text."""
    filled = [(turn, role or "", text or "") for turn, role, text in rows]
    return sorted(filled, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))


def find_violations(rows: list[tuple]) -> list[str | None]:
    violations, seen = [], set()
    for _, role, text in rows:
        if not text.strip(WHITESPACE):
            violations.append("blank")
        elif (role, text) in seen:
            violations.append("duplicate")
        else:
            violations.append(
                None if text.rstrip(WHITESPACE)[-1] in ".!?" else "truncated"
            )
        seen.add((role, text))
    return violations


def find_min_cost_repair(rows: list[tuple], costs: Costs) -> tuple[int, str, tuple]:
    """Return the cost, audit string and turns of the cheapest repair.

    Uses dynamic programming: after each row, keep only the cheapest path for each last role.
    """

    def prune(paths: list[tuple]) -> list[tuple]:
        by_last_role = {}
        for path in sorted(paths):
            if VALID_PREFIX_PATTERN.fullmatch(path[2]):
                by_last_role.setdefault(path[2][-1:], path)
        return list(by_last_role.values())

    def add_turn(
        paths: list[tuple], edit: str, edit_cost: int, role: str, text: str
    ) -> list[tuple]:
        return [
            (
                cost + edit_cost,
                audit + edit,
                initials + (role[:1] or "?"),
                (*turns, (role, text)),
            )
            for cost, audit, initials, turns in paths
        ]

    def branch_on_role(
        paths: list[tuple], edit: str, edit_cost: int, text: str
    ) -> list[tuple]:
        return add_turn(paths, edit, edit_cost, "user", text) + add_turn(
            paths, edit, edit_cost, "assistant", text
        )

    def expand_inserts(paths: list[tuple]) -> list[tuple]:
        for _ in range(3):
            paths = prune(paths + branch_on_role(paths, "I", costs.insert, ""))
        return paths

    paths = expand_inserts([(0, "", "", ())])
    for (_, role, text), violation in zip(rows, find_violations(rows)):
        candidates = [
            (cost + costs.delete, audit + "D", *rest) for cost, audit, *rest in paths
        ]
        if violation in (None, "truncated"):
            penalty = costs.truncated if violation else 0
            candidates += add_turn(paths, "K", penalty, role, text)
            candidates += branch_on_role(paths, "R", costs.rerole + penalty, text)
        paths = expand_inserts(prune(candidates))
    cost, audit, _, turns = min(
        path for path in paths if VALID_ROLES_PATTERN.fullmatch(path[2])
    )
    return cost, audit, turns


def reference_repair(rows: list[tuple], costs: Costs = Costs()) -> tuple[tuple, tuple]:
    """Return a conversation's counts, cost and audit, and its repaired ``(role, text)`` turns."""
    rows = sort_turns(rows)
    turn_numbers = {turn for turn, *_ in rows} - {None}
    violations = find_violations(rows)
    n_gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    n_invalid_transitions = sum(
        a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)
    )
    cost, audit, turns = find_min_cost_repair(rows, costs)
    counts = map(violations.count, ("blank", "duplicate", "truncated"))
    return (n_gaps, *counts, n_invalid_transitions, cost, audit), turns

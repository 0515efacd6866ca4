"""Iterative-deepening A* search for the minimum-cost edits that make conversation turns alternate.

A state is the first letter of the most recent role. A well-formed conversation is either empty, or
an optional system turn followed by pairs of user and assistant turns.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

SOUND = "-"
BLANK = "b"
DUPLICATE = "d"
TRUNCATED = "t"
START, END = "^", "$"

_EXPECTED_NEXT_ROLE = {START: "u", "s": "u", "u": "a", "a": "u"}
# A third consecutive insert would only return to the state reached by the first.
_MAX_INSERTS = 2

# (number of turns consumed, state, number of inserts since the last consumed turn)
_Node = tuple[int, str, int]


@dataclass(frozen=True)
class Costs:
    """The cost of each edit, and the penalty per retained truncated turn. A keep edit is free."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class _EditSearch:
    """Searches from any state to one goal, sharing a transposition table across searches."""

    def __init__(self, initials: str, faults: str, goal: str, costs: Costs):
        self._initials = initials
        self._faults = faults
        self._goal = goal
        self._costs = costs
        self._accepting = (START, "a") if goal == END else (goal,)
        min_cost_by_fault = {SOUND: 0, TRUNCATED: min(costs.truncated, costs.delete)}
        min_turn_costs = (
            min_cost_by_fault.get(fault, costs.delete) for fault in reversed(faults)
        )
        self._estimates = [*accumulate(min_turn_costs, initial=0)][::-1]
        # Transposition table: for each node, the budget below which the search is known to fail.
        self._needs: dict[_Node, float] = {}

    def cheapest(self, state: str) -> tuple[float, list[tuple[str, str]]]:
        """Return the minimum cost and its path as (edit, state) steps, with ties in ASCII order."""
        root = (0, state, 0)
        while (bound := self._need(root)) < math.inf:
            if (steps := self._descend(root, bound)) is not None:
                return bound, steps[::-1]
        return math.inf, []

    def _need(self, node: _Node) -> float:
        position, state, _ = node
        if self._goal in (START, "s") and state not in (START, self._goal):
            return math.inf
        return self._needs.get(node, self._estimates[position])

    def _descend(self, node: _Node, budget: float) -> list[tuple[str, str]] | None:
        """Return the first accepting path within the budget, in reverse order, or None."""
        if node[0] == len(self._faults) and node[1] in self._accepting:
            return []
        lower_bound = math.inf
        for edit, cost, child in self._edits(node):
            if cost + self._need(child) <= budget:
                if (steps := self._descend(child, budget - cost)) is not None:
                    steps.append((edit, child[1]))
                    return steps
            lower_bound = min(lower_bound, cost + self._need(child))
        self._needs[node] = lower_bound
        return None

    def _edits(self, node: _Node) -> Iterator[tuple[str, int, _Node]]:
        """Yield each applicable edit (Delete, Insert, Keep, Rerole) with its cost and next node."""
        (position, state, n_inserts), costs = node, self._costs
        expected_role = _EXPECTED_NEXT_ROLE[state]
        has_next = position < len(self._faults)
        if has_next:
            yield "D", costs.delete, (position + 1, state, 0)
        if n_inserts < _MAX_INSERTS and (has_next or self._goal == END):
            yield "I", costs.insert, (position, expected_role, n_inserts + 1)
        if has_next and self._faults[position] in (SOUND, TRUNCATED):
            role = self._initials[position]
            penalty = costs.truncated if self._faults[position] == TRUNCATED else 0
            if role == expected_role or (state, role) == (START, "s"):
                yield "K", penalty, (position + 1, role, 0)
            yield "R", costs.rerole + penalty, (position + 1, expected_role, 0)


def routes(
    initials: str, faults: str, opens: bool, closes: bool, costs: Costs
) -> list[dict]:
    """Return a segment's cheapest edits from each ``entry`` state to each ``exit``, in ASCII order.

    The first segment of a conversation (``opens``) has one entry state and the last (``closes``)
    has one exit state, so a whole conversation has a single route. An insert between two segments
    belongs to the later one.
    """
    best_routes = []
    for goal in (END,) if closes else _EXPECTED_NEXT_ROLE:
        search = _EditSearch(initials, faults, goal, costs)
        for entry in (START,) if opens else _EXPECTED_NEXT_ROLE:
            cost, steps = search.cheapest(entry)
            if cost < math.inf:
                edits, states = map("".join, zip(*steps))
                summary = _make_route(entry, goal, cost, len(edits) - edits.count("D"))
                best_routes.append(summary | {"audit": edits, "states": states})
    return sorted(best_routes, key=lambda route: route["audit"])


def chain_routes(parts: Sequence[dict]) -> list[dict]:
    """Return the cheapest routes through consecutive parts, each with ``part`` and ``routes`` keys.

    The results are also in ASCII order, so they can be chained again. Their ``legs`` record the
    route chosen for each part and the number of repaired turns that precede it.
    """
    best_paths = {(route["entry"],) * 2: (0, (), (0,)) for route in parts[0]["routes"]}
    for part in parts:
        extended_paths = {}
        for (entry, state), (cost, choices, offsets) in best_paths.items():
            for choice, route in enumerate(part["routes"]):
                if route["entry"] == state:
                    endpoints, next_offset = (entry, route["exit"]), offsets[
                        -1
                    ] + route["length"]
                    path = (
                        cost + route["cost"],
                        (*choices, choice),
                        (*offsets, next_offset),
                    )
                    extended_paths[endpoints] = min(
                        path, extended_paths.get(endpoints, path)
                    )
        best_paths = extended_paths

    part_numbers = [part["part"] for part in parts]
    return [
        _make_route(*endpoints, cost, offsets[-1])
        | {"legs": list(zip(part_numbers, choices, offsets))}
        for endpoints, (cost, choices, offsets) in sorted(
            best_paths.items(), key=lambda item: item[1][1]
        )
    ]


def _make_route(entry: str, exit_state: str, cost: float, length: int) -> dict:
    return {"entry": entry, "exit": exit_state, "cost": cost, "length": length}

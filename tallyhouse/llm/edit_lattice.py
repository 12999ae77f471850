"""Bidirectional Dijkstra search for the minimum-cost edits that make conversation roles alternate.

The lattice has one layer per row. Between layers there is one node per state of the automaton that
matches the role initials `(s?(ua)+)?`. An edge represents any insertions before a row, followed by
the edit to that row. An audit is an edit script with one letter per edit.

If two audits reach a node at equal cost, neither is a prefix of the other, since the longer one
would contain extra insertions. The lexicographically smallest audit through a node is therefore
its smallest prefix concatenated with its smallest suffix.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from heapq import heappop, heappush
from itertools import product
from typing import NamedTuple

STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, END = range(5)
COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
"""Edit costs: keep a row (K), relabel its role (R), delete it (D), insert an empty row (I)."""
TRUNCATION_COST = 5

UNUSABLE, CLOSE = "-", "$"
"""Symbols for a row that must be deleted and for the end of the conversation. Other rows use their
role initial (`s`, `u`, `a`, otherwise `x`), in uppercase if the row is truncated."""

Node = tuple[int, int]
"""A lattice node: (number of preceding layers, state)."""
Label = tuple[int, str]
"""A path label: (cost, audit)."""


class Edge(NamedTuple):
    entry: int
    exit: int
    cost: int
    audit: str


Layer = Sequence[Edge]


def row_layer(symbol: str) -> list[Edge]:
    """Return the minimum-cost edge for each state transition that a row allows."""
    best_edges: dict[tuple[int, int], Edge] = {}
    for entry in STATES[:END]:
        state = entry
        # A third insert would only lead back to the state after the first.
        for inserts in ("", "I", "II"):
            for edit, exit_state in _allowed_edits(symbol, state):
                cost = sum(COSTS[op] for op in inserts + edit)
                cost += TRUNCATION_COST * (symbol.isupper() and edit != "D")
                edge = Edge(entry, exit_state, cost, inserts + edit)
                best_edges[entry, exit_state] = min(
                    edge, best_edges.get((entry, exit_state), edge)
                )
            state = _next_state(state)
    return list(best_edges.values())


def _next_state(state: int) -> int:
    return AFTER_ASSISTANT if state == AFTER_USER else AFTER_USER


def _allowed_edits(symbol: str, state: int) -> Iterator[tuple[str, int]]:
    if symbol == CLOSE:
        if state in (START, AFTER_ASSISTANT):
            yield "", END
        return
    yield "D", state
    if symbol != UNUSABLE:
        is_expected_role = symbol.lower() == ("a" if state == AFTER_USER else "u")
        yield "K" if is_expected_role else "R", _next_state(state)
        if symbol.lower() == "s" and state == START:
            yield "K", AFTER_SYSTEM


class _DirectionalSearch:
    """One direction of the bidirectional search: `step` is 1 for forward and -1 for reverse."""

    def __init__(self, layers: Sequence[Layer], origin: Node, step: int) -> None:
        self._layers, self._step = layers, step
        self._labels: dict[Node, Label] = {origin: (0, "")}
        self._heap = [(0, 0, origin)]
        self.settled: dict[Node, Label] = {}

    def least_open_cost(self) -> float:
        while self._heap and self._heap[0][-1] in self.settled:
            heappop(self._heap)
        return self._heap[0][0] if self._heap else math.inf

    def settle_next(self, other: _DirectionalSearch) -> Iterator[Label]:
        """Settle the lowest-cost node and yield the complete paths that connect it to `other`."""
        node = heappop(self._heap)[-1]
        label = self.settled[node] = self._labels[node]
        for neighbour, edge in self._neighbours(*node):
            candidate = self._joined(label, (edge.cost, edge.audit))
            if neighbour in other.settled:
                yield self._joined(candidate, other.settled[neighbour])
            if neighbour not in self._labels or candidate < self._labels[neighbour]:
                self._labels[neighbour] = candidate
                # Keeping a row has zero cost, so break ties by layer distance from the origin.
                heappush(
                    self._heap, (candidate[0], self._step * neighbour[0], neighbour)
                )

    def _neighbours(self, position: int, state: int) -> list[tuple[Node, Edge]]:
        if not 0 <= (next_position := position + self._step) <= len(self._layers):
            return []
        if self._step > 0:
            return [
                ((next_position, e.exit), e)
                for e in self._layers[position]
                if e.entry == state
            ]
        return [
            ((next_position, e.entry), e)
            for e in self._layers[next_position]
            if e.exit == state
        ]

    def _joined(self, label: Label, extension: Label) -> Label:
        return label[0] + extension[0], (
            label[1] + extension[1] if self._step > 0 else extension[1] + label[1]
        )


def find_shortest_path(
    layers: Sequence[Layer], entry: int = START, exit: int = END
) -> Label | None:
    """Return the minimum `(cost, audit)` from `entry` to `exit`, or None if there is no path."""
    forward = _DirectionalSearch(layers, (0, entry), 1)
    reverse = _DirectionalSearch(layers, (len(layers), exit), -1)
    best = min(
        [(math.inf, ""), *forward.settle_next(reverse), *reverse.settle_next(forward)]
    )
    # Continue when the sum equals the best cost, so that all tied paths are compared.
    while math.inf > forward.least_open_cost() + reverse.least_open_cost() <= best[0]:
        smaller_search, larger_search = sorted(
            (forward, reverse), key=lambda search: len(search.settled)
        )
        best = min([best, *smaller_search.settle_next(larger_search)])
    return None if best[0] == math.inf else best


def trace_path_edges(layers: Sequence[Layer], entry: int, audit: str) -> Iterator[Edge]:
    """Yield the edge taken in each layer by the path that `audit` describes."""
    offset = 0
    for layer in layers:
        edge = next(
            e for e in layer if e.entry == entry and audit.startswith(e.audit, offset)
        )
        entry, offset = edge.exit, offset + len(edge.audit)
        yield edge


def condensed(layers: Sequence[Layer]) -> list[Edge]:
    """Condense `layers` into one, replacing each audit with a letter that preserves sort order."""
    entries = {edge.entry for edge in layers[0]}
    exits = {edge.exit for edge in layers[-1]}
    paths = (
        (endpoints, find_shortest_path(layers, *endpoints))
        for endpoints in product(sorted(entries), sorted(exits))
    )
    edges = sorted(
        (Edge(*endpoints, *label) for endpoints, label in paths if label),
        key=lambda e: e.audit,
    )
    return [
        edge._replace(audit=chr(ord("a") + rank)) for rank, edge in enumerate(edges)
    ]


def apply_edits(
    symbols: str, entry: int, audit: str
) -> Iterator[tuple[int | None, str | None]]:
    """Yield each output row's source index (None if inserted) and new role (None if unchanged)."""
    row_index, expects_user = 0, entry != AFTER_USER
    for edit in audit:
        if edit != "D":
            expected_role = "user" if expects_user else "assistant"
            yield None if edit == "I" else row_index, (
                None if edit == "K" else expected_role
            )
            if edit != "K" or symbols[row_index].lower() != "s":
                expects_user = not expects_user
        row_index += edit != "I"

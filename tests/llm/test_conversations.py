"""Test conversation repair. All chat turns are synthetic."""

import random
from itertools import product

import pytest

from tallyhouse.llm import edit_lattice as lattice
from tallyhouse.llm.conversations import COUNT_COLUMNS, repair_conversations
from tests.llm.plain_repair import (
    solve_recursively,
    solve_by_brute_force,
    reference_repair,
)
from tests.llm.support import make_documents, with_conflicting_columns

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def search_lattice(symbols):
    return lattice.find_shortest_path(
        [lattice.row_layer(symbol) for symbol in symbols + lattice.CLOSE]
    )


def run_repair(spark, turns, **sizes):
    """Run the repair and merge each conversation's parts into the `reference_repair` format."""
    turns_df = with_conflicting_columns(make_documents(spark, turns, TURN_SCHEMA))
    parts_by_conv_id = {}
    for part in sorted(
        repair_conversations(turns_df, **sizes).collect(), key=lambda row: row.part
    ):
        parts_by_conv_id.setdefault(part.conv_id, []).append(part)
    return {
        conv_id: (
            *(sum(part[name] for part in parts) for name in COUNT_COLUMNS),
            "".join(part.audit for part in parts),
            tuple(tuple(turn) for part in parts for turn in part.turns),
        )
        for conv_id, parts in parts_by_conv_id.items()
    }


def make_edge_case_turns(seed, num_conversations, max_turns):
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "User", "admin", "", None]
    edge_case_texts = [
        None,
        "",
        " \t\v\f\r\n",
        "Again.",
        "cut of",
        "Why? \n",
        " ",
        "Fine. ",
        "😀!",
    ]
    turns = []
    for conv_id in [None, *range(num_conversations)]:
        for turn in range(rng.randint(1, max_turns)):
            text = (
                rng.choice(edge_case_texts) if rng.random() < 0.3 else f"Line {turn}."
            )
            turn_number = rng.choice([turn] * 8 + [None, turn + 3, -turn])
            turns += [(conv_id, turn_number, rng.choice(roles), text)] * rng.choice(
                [1] * 9 + [2]
            )
    return rng.sample(turns, len(turns))


def test_lattice_search_matches_brute_force():
    short_cases = [
        "".join(s) for size in range(3) for s in product("suaxSUA-", repeat=size)
    ]
    longer_cases = ["".join(s) for s in product("suaU-", repeat=3)]
    for symbols in short_cases + random.Random(1).sample(longer_cases, 40):
        assert search_lattice(symbols) == solve_by_brute_force(symbols), symbols


def test_full_and_condensed_lattice_search_match_recursive_solver():
    rng = random.Random(2)
    for _ in range(400):
        symbols = "".join(rng.choices("uuuaaasxUAS-", k=rng.randint(1, 25)))
        rows = [(0, symbol.lower(), "") for symbol in symbols]
        faults = [
            "blank" if s == "-" else "truncated" if s.isupper() else None
            for s in symbols
        ]
        cost, audit, _ = solve_recursively(rows, faults)
        assert search_lattice(symbols) == (cost, audit), symbols

        layers, part_size = [
            *map(lattice.row_layer, symbols + lattice.CLOSE)
        ], rng.randint(1, 6)
        parts = [
            layers[start : start + part_size]
            for start in range(0, len(layers), part_size)
        ]
        condensed_layers = list(map(lattice.condensed, parts))
        edges = lattice.trace_path_edges(
            condensed_layers,
            lattice.START,
            lattice.find_shortest_path(condensed_layers)[1],
        )
        subpaths = [
            lattice.find_shortest_path(part, edge.entry, edge.exit)
            for part, edge in zip(parts, edges)
        ]
        assert (sum(c for c, _ in subpaths), "".join(a for _, a in subpaths)) == (
            cost,
            audit,
        )


def test_repair_matches_hand_computed_results(spark):
    user_turn = ("user", "Hi.")
    assistant_turn = ("assistant", "Yes!")
    conversations = [
        [("system", "Be kind."), user_turn, assistant_turn],
        [user_turn],
        [user_turn, ("user", "Well?"), assistant_turn],
        [user_turn, user_turn, ("assistant", " "), ("user", "Yes!")],
        [("system", "Be kind."), user_turn, ("assistant", "Ye")],
    ]
    turns = [
        (n, 2 * i, *row)
        for n, rows in enumerate(conversations)
        for i, row in enumerate(rows)
    ]
    assert run_repair(spark, turns) == {
        0: (2, 0, 0, 0, 0, 0, "KKK", tuple(conversations[0])),
        1: (0, 0, 0, 0, 0, 2, "D", ()),
        2: (2, 0, 0, 0, 1, 2, "DKK", (("user", "Well?"), assistant_turn)),
        3: (3, 1, 1, 0, 1, 5, "KDDR", (user_turn, assistant_turn)),
        4: (2, 0, 0, 1, 0, 4, "RRD", (("user", "Be kind."), ("assistant", "Hi."))),
    }


def test_repair_matches_reference_on_edge_cases(spark):
    turns = make_edge_case_turns(3, 150, 12) + [(7, 50, "user", "Long. " * 300_000)]
    assert run_repair(spark, turns) == reference_repair(turns)


@pytest.mark.parametrize(
    "sizes", [{"part_rows": 4}, {"part_bytes": 700}], ids=["rows", "bytes"]
)
def test_splitting_long_conversations_preserves_results(spark, sizes):
    turns = make_edge_case_turns(4, 12, 60) + [(99, 1, "user", "Same.")] * 70
    assert run_repair(spark, turns, **sizes) == reference_repair(turns)


def test_large_conversation_parts_respect_size_limit(spark):
    role_expr = "if(id % 2 = 0, 'user', 'assistant') AS role"
    turns_df = spark.range(5000).selectExpr(
        "1 AS conv_id", "id AS turn", role_expr, "id || '.' AS text"
    )
    parts_df = repair_conversations(turns_df)
    summary_df = parts_df.selectExpr(
        "max(size(turns))", "sum(size(turns))", "sum(cost + gaps + illegal)"
    )
    assert tuple(summary_df.first()) == (1024, 5000, 0)


def test_empty_input_returns_no_rows(spark):
    assert run_repair(spark, []) == {}

"""Repair conversation structure: an optional system turn followed by user/assistant pairs.

Spark detects each row's fault and applies the edits; the edit search (see `edit_lattice`) receives
only one symbol per row. A conversation too long for one task is split into parts. Each part is
condensed into one layer of a smaller lattice, whose shortest path gives the entry and exit state of
every part. The result is therefore independent of how a conversation is split.
"""

from __future__ import annotations

import math
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import edit_lattice as lattice
from tallyhouse.llm.corpus import (
    MB,
    ROW_BYTES,
    TEXT,
    make_batch_udf,
    configure_arrow_batch_size,
    stored,
)
from tallyhouse.operators.frames import aggregate, passthrough_columns, extend, project
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordered import batch_by_key
from tallyhouse.session import create_scratch_folder

COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

_PART_KEY = ["conv_id", "part"]
_TURN_STRUCT = "struct(turn, role, text)"
_FULL_PATH_ENDPOINTS = {"entry": str(lattice.START), "exit": str(lattice.END)}
_LAYER_SCHEMA = "array<struct<entry: int, exit: int, cost: bigint, audit: string>>"
_EDITS_SCHEMA = "cost bigint, audit string, rows array<struct<old: int, role: string>>"
_EDGE_TYPE = pa.struct(
    {"entry": "int32", "exit": "int32", "cost": "int64", "audit": "string"}
)
_REPAIRED_ROW_TYPE = pa.struct({"old": "int32", "role": "string"})

_LAST_CHAR_EXPR = r"right(trim(TRAILING ' \t\n\u000B\u000C\r' FROM r.text), 1)"
_MESSAGES_EXPR = "arrays_zip(rows.role, rows.text)"
_FAULTS_EXPR = f"""transform(array({_MESSAGES_EXPR}), said -> transform(rows, (r, i) -> CASE
    WHEN {_LAST_CHAR_EXPR} = '' THEN 'blank'
    WHEN array_position(said, said[i]) <= i OR array_contains(repeats, i) THEN 'duplicate'
    WHEN {_LAST_CHAR_EXPR} NOT IN ('.', '!', '?') THEN 'truncated' END))[0]"""
_ROLE_INITIAL_EXPR = "if(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), 'x')"
_SYMBOLS_EXPR = f"""array_join(zip_with(rows.role, faults, (role, fault) -> CASE
    WHEN fault IS NULL THEN {_ROLE_INITIAL_EXPR} WHEN fault = 'truncated' THEN upper({_ROLE_INITIAL_EXPR})
    ELSE '{lattice.UNUSABLE}' END), '') || if(part = parts - 1, '{lattice.CLOSE}', '')"""


def repair_conversations(
    turns: DataFrame, part_rows: int = 1024, part_bytes: int = 8 * MB
) -> DataFrame:
    """Repair rows of `conv_id`, `turn`, `role` and `text` with minimum-cost edits.

    Rows are ordered by turn (nulls first), role and text. Each row gets the first fault that
    applies: `blank`, `duplicate` (same role and text as an earlier row) or `truncated` (no final
    `.`, `!` or `?`). Blank and duplicate rows are deleted. Others are kept, relabelled with the
    expected role or deleted, and empty turns are inserted, so that the role initials match
    `(s?(ua)+)?`. Costs are defined in `edit_lattice`. Ties are broken by the lexicographically
    smallest `audit`, a string with the initial of each edit.

    Returns `conv_id`, the repaired `turns` as a list of `{role, text}`, the `audit` and the
    `COUNT_COLUMNS`: missing turn numbers, the three faults, `illegal` role transitions and `cost`.
    A conversation exceeding `part_rows` rows or `part_bytes` has `is_whole` set to false and one
    output row per part: concatenate the lists and audits in `part` order and sum the counts. A
    single text is never split, whatever its length.

    A null role or text is treated as empty, and rows with a null id form one conversation. Repeated
    rows count as duplicates. Empty input gives empty output, and other columns are ignored.
    """
    if part_rows < 2:
        raise ValueError("a part must have room for two rows")
    configure_arrow_batch_size(turns.sparkSession)
    scratch_folder = create_scratch_folder(turns.sparkSession, "conversations")
    role_expr = "coalesce(make_valid_utf8(role), '')"
    normalized = project(
        turns, "conv_id", turn="bigint(turn)", role=role_expr, text=TEXT
    )
    sizes = aggregate(
        normalized, ["conv_id"], count="count(*)", bytes=f"sum({ROW_BYTES})"
    )
    long_convs = stored(
        sizes.filter(f"count > {part_rows:d} OR bytes > {part_bytes:d}"), scratch_folder
    )

    short_conv_turns = lookup(
        normalized, long_convs, "conv_id", "anti", nulls_match=True
    )
    short_convs = extend(
        aggregate(
            short_conv_turns,
            ["conv_id"],
            rows=f"sort_array(collect_list({_TURN_STRUCT}))",
        ),
        part="0",
        parts="1L",
        repeats="cast(array() AS array<int>)",
        previous="cast(NULL AS struct<turn: bigint, role: string>)",
        **_FULL_PATH_ENDPOINTS,
    )
    repaired = extend(_repair_parts(_with_faults(short_convs)), is_whole="true")
    max_turns, max_avg_row_bytes = long_convs.selectExpr(
        "max(count)", "max(bytes / count)"
    ).first()
    if max_turns is None:
        return repaired

    part_size = max(1, min(part_rows, int(part_bytes / max_avg_row_bytes)))
    parts = stored(
        _with_faults(
            _split_long_conversations(normalized, long_convs, part_size, scratch_folder)
        ),
        scratch_folder,
    )
    layers = parts.select(
        *_PART_KEY,
        make_batch_udf(_condense_part_layers, _LAYER_SCHEMA)("symbols").alias("layer"),
    )
    endpoints = _ends(
        layers, math.ceil(max_turns / part_size), part_rows, scratch_folder
    )
    with_endpoints = lookup(parts, endpoints, _PART_KEY, nulls_match=True)
    return repaired.union(extend(_repair_parts(with_endpoints), is_whole="false"))


def _split_long_conversations(
    turns: DataFrame, long_convs: DataFrame, part_size: int, scratch_folder: str
) -> DataFrame:
    """Split long conversations into parts, each with the context it needs from earlier parts."""
    long_conv_turns = lookup(turns, long_convs, "conv_id", "semi", nulls_match=True)
    # A materialized unique id lets the sort spread heavily duplicated rows across partitions.
    numbered = stored(
        extend(long_conv_turns, serial="monotonically_increasing_id()"), scratch_folder
    )
    sort_columns = ["turn", "role", "text", "serial"]
    batches = batch_by_key(
        extend(numbered, row=_TURN_STRUCT), ["conv_id"], "row", part_size, sort_columns
    )
    parts = stored(
        project(batches, "conv_id", part="batch_no", rows="items"), scratch_folder
    )

    exploded = parts.selectExpr(*_PART_KEY, "posexplode(rows) AS (place, row)")
    messages = project(
        exploded,
        *_PART_KEY,
        "place",
        role="row.role",
        digest="unhex(sha2(row.text, 256))",
    )
    dedup_key = ["conv_id", "role", "digest"]
    first_seen = aggregate(messages, dedup_key, first_part="min(part)")
    duplicates = lookup(
        messages,
        first_seen,
        dedup_key,
        "semi",
        nulls_match=True,
        where="first_part < part",
    )
    last_turn_expr = (
        "struct(element_at(rows, -1).turn AS turn, element_at(rows, -1).role AS role)"
    )
    for context_df in (
        aggregate(duplicates, _PART_KEY, repeats="collect_list(place)"),
        project(parts, "conv_id", part="part + 1", previous=last_turn_expr),
    ):
        parts = lookup(parts, context_df, _PART_KEY, nulls_match=True)
    part_counts = project(
        long_convs, "conv_id", parts=f"(count + {part_size - 1}) div {part_size}"
    )
    return lookup(parts, part_counts, "conv_id", nulls_match=True)


def _with_faults(parts: DataFrame) -> DataFrame:
    return extend(extend(parts, faults=_FAULTS_EXPR), symbols=_SYMBOLS_EXPR)


def _ends(
    layers: DataFrame, max_layers: int, group_size: int, scratch_folder: str
) -> DataFrame:
    """Return each layer's `entry` and `exit` on the shortest path (at most `max_layers` long)."""
    grouped = aggregate(
        layers,
        ["conv_id", f"part div {group_size} AS group"],
        layers="sort_array(collect_list(struct(part, layer))).layer",
    )
    groups = stored(grouped.withColumnRenamed("group", "part"), scratch_folder)
    if max_layers <= group_size:
        with_endpoints = extend(groups, **_FULL_PATH_ENDPOINTS)
    else:
        parent_layers = groups.withColumn(
            "layer", make_batch_udf(_condense_group_layers, _LAYER_SCHEMA)("layers")
        )
        parent_endpoints = _ends(
            parent_layers,
            math.ceil(max_layers / group_size),
            group_size,
            scratch_folder,
        )
        with_endpoints = lookup(groups, parent_endpoints, _PART_KEY, nulls_match=True)
    path = make_batch_udf(_find_shortest_paths, _LAYER_SCHEMA)(
        "layers", "entry", "exit"
    )
    path_edges = with_endpoints.withColumn("path", path).select(
        *_PART_KEY, F.posexplode("path").alias("n", "way")
    )
    return project(
        path_edges, "conv_id", "way.entry", "way.exit", part=f"part * {group_size} + n"
    )


def _repair_parts(parts: DataFrame) -> DataFrame:
    with_edits = parts.withColumn(
        "edits",
        make_batch_udf(_compute_edits, _EDITS_SCHEMA)("symbols", "entry", "exit"),
    )
    lag_exprs = {
        name: f"if(i = 0, previous.{name}, rows[i - 1].{name})"
        for name in ("turn", "role")
    }
    gaps_expr = f"transform(rows, (r, i) -> greatest(try_subtract(r.turn, {lag_exprs['turn']}) - 1, 0))"
    is_illegal = (
        f"left({lag_exprs['role']}, 1) || left(r.role, 1) NOT IN ('su', 'ua', 'au')"
    )
    turn_expr = "struct(coalesce(r.role, rows[r.old].role) AS role, coalesce(rows[r.old].text, '') AS text)"
    return project(
        with_edits,
        **passthrough_columns(*_PART_KEY),
        turns=f"transform(edits.rows, r -> {turn_expr})",
        audit="edits.audit",
        gaps=f"aggregate({gaps_expr}, 0L, (total, gap) -> try_add(total, gap))",
        **{
            fault: f"bigint(size(filter(faults, fault -> fault = '{fault}')))"
            for fault in ("blank", "duplicate", "truncated")
        },
        illegal=f"bigint(size(filter(rows, (r, i) -> {is_illegal})))",
        cost="edits.cost",
    )


def _compute_edits(*columns: pa.Array) -> pa.Array:
    """Compute edits, cached per batch because most conversations share a few symbol patterns."""
    row_layer = cache(lattice.row_layer)

    @cache
    def find_edits(symbols: str, entry: int, exit: int) -> tuple:
        cost, audit = lattice.find_shortest_path(
            list(map(row_layer, symbols)), entry, exit
        )
        return cost, audit, list(lattice.apply_edits(symbols, entry, audit))

    edits = list(map(find_edits, *(column.to_pylist() for column in columns)))
    field_types = {
        "cost": "int64",
        "audit": "string",
        "rows": pa.list_(_REPAIRED_ROW_TYPE),
    }
    return pa.array(edits, pa.struct(field_types))


def _condense_part_layers(symbols: pa.Array) -> pa.Array:
    row_layer = cache(lattice.row_layer)
    condense_part = cache(lambda part: lattice.condensed(list(map(row_layer, part))))
    return pa.array(list(map(condense_part, symbols.to_pylist())), pa.list_(_EDGE_TYPE))


def _condense_group_layers(groups: pa.Array) -> pa.Array:
    return pa.array(
        [lattice.condensed(_layers(group)) for group in groups], pa.list_(_EDGE_TYPE)
    )


def _find_shortest_paths(
    groups: pa.Array, entries: pa.Array, exits: pa.Array
) -> pa.Array:
    paths = []
    for layers, entry, exit in zip(
        map(_layers, groups), entries.to_pylist(), exits.to_pylist()
    ):
        _, audit = lattice.find_shortest_path(layers, entry, exit)
        paths.append(list(lattice.trace_path_edges(layers, entry, audit)))
    return pa.array(paths, pa.list_(_EDGE_TYPE))


def _layers(group: pa.Scalar) -> list[lattice.Layer]:
    return [[lattice.Edge(**edge) for edge in layer] for layer in group.as_py()]

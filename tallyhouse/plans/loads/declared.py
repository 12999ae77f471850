"""User-declared tables, built from any sheet with a configurable key.

A table stores its declaration in its own files. Merging rows and rounding values are irreversible,
so most changes to a declaration require rebuilding the table from its feed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.names import normalize_name
from tallyhouse.functions.sql import literal, quoted
from tallyhouse.operators.frames import extend, nullify_placeholders
from tallyhouse.operators.merge import SEQ
from tallyhouse.plans.loads.sheets import build_sheet_load
from tallyhouse.plans.workspace import Load, Workspace
from tallyhouse.session import run_concurrently
from tallyhouse.settings import Settings
from tallyhouse.sinks.upsert import LayoutMismatchError, rebuild_table
from tallyhouse.sources.feeds import SETUP_SHEETS, WORK_SHEETS, get_feed_by_name
from tallyhouse.sources.sheets import CELL_KINDS, Cell, validate_mapping

# Default declarations for the jobs; paths are field names.
SPEND_ENTRY_MAPPING = {
    "serial_at": Cell("Serial day", "serial_day"),
    "spend_whole": Cell("Chi phí", "whole"),
    "employee_id": Cell("Nhân sự", "person_id"),
    "second_email": Cell(["Nhân sự", 1, "email"]),
    "creator": Cell("Người tạo.id", "as_person"),
    "remark": Cell(None),
}
GOALS_AND_TOPUPS = {
    "team_goals": {
        "feed": SETUP_SHEETS.name,
        "sheet": "team_targets",
        "mapping": {
            "label": Cell("Team"),
            "date": Cell("Ngày", "ms_time"),
            "amount": Cell("KPI Doanh số", "number"),
        },
        "key": ["label", "date"],
        "loose": True,
    },
    "account_topups": {
        "feed": WORK_SHEETS.name,
        "sheet": "topup_approvals",
        "mapping": {
            "label": Cell("Tên TK chạy Ads"),
            "date": Cell("Ngày nạp", "ms_time"),
            "amount": Cell("Số tiền thực nạp", "number"),
        },
        "key": ["label"],
        "loose": True,
    },
}
_TOPUPS = GOALS_AND_TOPUPS["account_topups"]
_AMOUNT = _TOPUPS["mapping"]["amount"]
TOPUP_DECLARATIONS = (
    {
        **_TOPUPS,
        "table": "account_topups",
        "mapping": _TOPUPS["mapping"] | {"amount": replace(_AMOUNT, kind="whole")},
        "loose": False,
    },
    {"mapping": {"status": Cell("Status")}},
    {"mapping": {"amount": _AMOUNT}, "rebuild": True},
    {"loose": True},
    {"key": ["label", "date"]},
)

_FIRST_SPELLING = "_first_spelling"


def with_normalized_key(load: Load, columns: Sequence[str]) -> Load:
    """Return a load that matches string key `columns` ignoring case, accents and trailing spaces.

    Each row keeps the spelling from its record with the lowest `seq`, regardless of arrival order.
    """
    normalized_names = {name: f"_loose_{name}" for name in columns}
    spelling_expr = f"struct(-{SEQ} AS _earliness, {', '.join(map(quoted, columns))})"

    def parse_and_normalize(df: DataFrame, settings: Settings) -> DataFrame:
        records = nullify_placeholders(load.typed(df, settings))
        keyed = records.withColumns(
            {normalized_names[name]: normalize_name(quoted(name)) for name in columns}
        )
        return extend(keyed, **{_FIRST_SPELLING: spelling_expr}).drop(*columns)

    def restore_spelling(df: DataFrame) -> DataFrame:
        return extend(
            df, **{name: f"{_FIRST_SPELLING}.{quoted(name)}" for name in columns}
        )

    rule = replace(
        load.golden,
        key=[normalized_names.get(name, name) for name in load.golden.key],
        helpers=[*normalized_names.values(), _FIRST_SPELLING],
        greatest=[_FIRST_SPELLING],
        finish=restore_spelling,
    )
    return replace(load, typed=parse_and_normalize, golden=rule)


def sheet_mapping_table(
    spark: SparkSession,
    landing: str,
    sheet: str = "manual_spend",
    mapping: Mapping[str, Any] = SPEND_ENTRY_MAPPING,
    table: str = "manual_spend_entries",
    feed: str = WORK_SHEETS.name,
    key: Sequence[str] = ("record_id",),
    loose: bool = False,
    rebuild: bool = False,
    **options,
) -> DataFrame:
    """Create and load a typed table for any sheet from a mapping of paths and kinds.

    `key` lists mapped columns or `record_id`. Keys match exactly; if `loose`, mapped string keys
    match ignoring case, accents and trailing spaces, and each row keeps its earliest spelling.

    The declaration is compared with the stored one before anything is written. New columns are
    allowed and are backfilled from the full feed. Any other change is rejected unless `rebuild`
    is set. A failed rebuild leaves the table and its declaration unchanged.
    """
    cells = validate_mapping(mapping)
    if not key or len(set(key)) < len(key) or not set(key) <= {*cells, "record_id"}:
        raise ValueError(
            f"a key is some of the columns {', '.join(cells)} and record_id"
        )
    source = get_feed_by_name(feed, [SETUP_SHEETS, WORK_SHEETS])
    load = build_sheet_load(source, sheet, cells, name=table, key=key)
    string_keys = [
        n for n in key if n in cells and CELL_KINDS[cells[n].kind].data_type == "string"
    ]
    if loose and string_keys:
        load = with_normalized_key(load, string_keys)
    declaration = {
        "source": f"{feed}/{sheet}",
        "key": list(key),
        "matching": "loose" if loose and string_keys else "exact",
        **{
            f"column {name}": [cell.kind, *(cell.path or ())]
            for name, cell in cells.items()
        },
    }
    workspace = Workspace(spark, landing, **options)
    load = replace(load, declaration=declaration)
    _apply_declared_load(workspace, load, rebuild)
    return workspace.golden(load).select(
        *map(quoted, dict.fromkeys([*key, *cells, "record_id"]))
    )


def _apply_declared_load(workspace: Workspace, load: Load, allow_rebuild: bool) -> None:
    golden = workspace.golden_table(load)
    raw = workspace.raw_table(load)
    records = workspace.landed(load.feed)
    new = load.declaration
    old = golden.layout.declaration if golden.exists else new
    if old is None:
        raise LayoutMismatchError(
            f"{load.name} is not a declared table; choose another name"
        )
    changes = [
        f"{n} from {old_value} to {new.get(n)}"
        for n, old_value in old.items()
        if new.get(n) != old_value
    ]
    if not changes:
        workspace.load(
            load, workspace.fetched_since(records) if old == new else records
        )
    elif allow_rebuild:
        settings = workspace.settings
        sizing = workspace.sizing
        rebuild_table(golden, load.typed(records, settings), load.golden, sizing)
        rebuild_table(raw, load.as_delivered(records, settings), load.raw, sizing)
    else:
        raise LayoutMismatchError(
            f"{load.name} needs a rebuild to change its {'; '.join(changes)}"
        )


def keyed_sheet_tables(
    spark: SparkSession,
    landing: str,
    tables: Mapping[str, Mapping[str, Any]] = GOALS_AND_TOPUPS,
    **options,
) -> DataFrame:
    """Load several declared tables and return their union with a `table_name` column.

    `tables` maps each table name to its `feed`, `sheet`, `mapping`, `key`, `loose` and `rebuild`.
    """

    def load_table(name: str) -> DataFrame:
        df = sheet_mapping_table(spark, landing, table=name, **tables[name], **options)
        return df.selectExpr(f"{literal(name)} AS table_name", "*")

    table_dfs = run_concurrently(spark, [partial(load_table, name) for name in tables])
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), table_dfs)

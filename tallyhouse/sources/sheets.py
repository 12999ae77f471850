"""Read manually maintained sheets using a declarative column-to-cell mapping.

A pull is one fetched version of a sheet row. It has `record_id` and `fields`, a JSON object with
free-text keys and mixed-type cells. A mapping defines each column's path and how to parse it:

    {"rate": Cell("Rate", "number"), "owner": Cell("People[0].email")}
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from tallyhouse.functions.nested import objects_at, text_at, texts_at
from tallyhouse.functions.numbers import number, whole_number
from tallyhouse.functions.sql import literal, quoted
from tallyhouse.functions.times import to_local_date, start_of_day, ms_time, serial_time
from tallyhouse.operators.frames import with_json_object
from tallyhouse.operators.merge import CHANGED_AT, get_latest_rows
from tallyhouse.settings import Settings
from tallyhouse.sinks.keyed import COHORT

Path = tuple[str | int, ...]


@dataclass(frozen=True)
class CellKind:
    """A cell parsing rule: extract the string at the nested path `inside`, then apply `convert`."""

    data_type: str
    convert: Callable[[str], str] = lambda expr: expr
    inside: Path = ()
    is_list: bool = False


def as_person(user_id: str) -> str:
    """Wrap a user id as a person cell: an array with a single `{id}` struct."""
    return f"array(struct({user_id} AS id))"


CELL_KINDS = {
    "text": CellKind("string"),
    "number": CellKind("double", number),
    "whole": CellKind("bigint", whole_number),
    "ms_time": CellKind("timestamp_ntz", ms_time),
    "serial_day": CellKind("timestamp_ntz", serial_time),
    "formula": CellKind("string", inside=(0, "text")),
    "person_id": CellKind("string", inside=(0, "id")),
    "person_email": CellKind("string", inside=(0, "email")),
    "as_person": CellKind("array<struct<id: string>>", as_person),
    "texts": CellKind("array<string>", is_list=True),
    "emails": CellKind("array<string>", inside=("email",), is_list=True),
}

_DOTTED_PATH = re.compile(r"[^.\[\]]+(?:\.[^.\[\]]+|\.?\[\d+\])*")
_PATH_SEGMENT = re.compile(r"\[(\d+)\]|([^.\[\]]+)")


@dataclass(frozen=True)
class Cell:
    """A column definition in a mapping.

    `path` is a dotted string such as `a.b`, `a[0].b` or `a.[0].b`; a list of names and indexes, for
    names that contain dots or brackets; or None for a column that is always null.
    """

    path: str | Sequence[str | int] | None
    kind: str = "text"

    def __post_init__(self) -> None:
        if self.kind not in CELL_KINDS:
            raise ValueError(
                f"unknown kind {self.kind!r}; choose from {', '.join(CELL_KINDS)}"
            )
        if self.path is not None:
            object.__setattr__(self, "path", _parse_path(self.path))

    @property
    def text(self) -> str:
        """The SQL expression for the cell's raw string value."""
        return "string(NULL)" if self.path is None else _cell_text_expr(self.path)

    @property
    def value(self) -> str:
        """The SQL expression for the cell's typed value."""
        kind = CELL_KINDS[self.kind]
        if self.path is None:
            return f"cast(NULL AS {kind.data_type})"
        if not kind.is_list:
            return kind.convert(_cell_text_expr((*self.path, *kind.inside)))
        if not kind.inside:
            return texts_at("fields", *self.path)
        items = objects_at("fields", *self.path)
        return f"transform({items}, item -> {text_at('item', *kind.inside)})"


def _cell_text_expr(path: Path) -> str:
    return f"cells[{literal(path[0])}]" if len(path) == 1 else text_at("fields", *path)


def _parse_path(path: Any) -> Path:
    if isinstance(path, str) and _DOTTED_PATH.fullmatch(path):
        return tuple(
            int(index) if index else name for index, name in _PATH_SEGMENT.findall(path)
        )
    if isinstance(path, (list, tuple)) and path and isinstance(path[0], str):
        if all(
            isinstance(segment, str) or (type(segment) is int and segment >= 0)
            for segment in path
        ):
            return tuple(path)
    raise ValueError(f"malformed path {path!r}")


def validate_mapping(mapping: Any) -> dict[str, Cell]:
    """Validate a mapping whose entries are cells or JSON-style `{"path": ..., "kind": ...}` dicts."""
    if not isinstance(mapping, Mapping) or not mapping:
        raise ValueError("a mapping needs at least one column")
    cells: dict[str, Cell] = {}
    used_names = {"record_id", CHANGED_AT, COHORT}
    for name, entry in mapping.items():
        if (
            not isinstance(name, str)
            or not name
            or name.startswith("_")
            or name.lower() in used_names
        ):
            raise ValueError(f"column name {name!r} is empty, reserved or repeated")
        used_names.add(name.lower())
        if isinstance(entry, Mapping) and {"path"} <= set(entry) <= {"path", "kind"}:
            entry = Cell(**entry)
        if not isinstance(entry, Cell):
            raise ValueError(f"column {name!r} needs a path and, optionally, a kind")
        cells[name] = entry
    return cells


def build_mapping_schema(mapping: Mapping[str, Cell], typed: bool = True) -> str:
    """Build the DDL schema for a mapping, with either typed or all-string columns."""
    columns = (
        f"{quoted(name)} {CELL_KINDS[cell.kind].data_type if typed else 'string'}"
        for name, cell in mapping.items()
    )
    return ", ".join([*columns, "record_id string"])


def with_cells(pulls: DataFrame) -> DataFrame:
    """Add the `cells` map used by mappings; it is null where `fields` is not a JSON object."""
    return with_json_object(pulls, "fields", "cells")


def filter_sheet_pulls(pulls: DataFrame, sheet: str) -> DataFrame:
    return pulls.filter(f"sheet = {literal(sheet)}")


def get_current_rows(pulls: DataFrame, sheet: str) -> DataFrame:
    """Return the latest parseable version of each row in the sheet, with its `cells`."""
    valid_df = with_cells(filter_sheet_pulls(pulls, sheet)).filter("cells IS NOT NULL")
    return get_latest_rows(valid_df.drop("sheet", "fetched_at"), ["record_id"], "seq")


def is_recently_modified(settings: Settings) -> str:
    """Build a predicate for rows modified within the lookback window before they were fetched."""
    offset = settings.utc_offset_hours
    cutoff_date = (
        f"date_sub({to_local_date('fetched_at', offset)}, {settings.sheet_change_days})"
    )
    return f"{Cell('Last Modified Date', 'ms_time').value} > {start_of_day(cutoff_date, offset)}"

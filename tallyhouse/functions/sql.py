"""Render identifiers and Python values as safely quoted SQL."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime

from pyspark.sql.types import ArrayType, DataType, StructType

Value = str | int | float | bool | date | datetime | None


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def to_sql_type(data_type: DataType) -> str:
    """Render a data type as DDL, with quoted field names and all fields nullable."""
    if isinstance(data_type, StructType):
        return f"struct<{', '.join(f'{quoted(f.name)}: {to_sql_type(f.dataType)}' for f in data_type)}>"
    if isinstance(data_type, ArrayType):
        return f"array<{to_sql_type(data_type.elementType)}>"
    return data_type.simpleString()


def literal(value: Value) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ'{value.isoformat()}'"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    if isinstance(value, int):
        return str(value)
    # Escape ${...} to prevent Spark's variable substitution.
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        + "'"
    )


def is_in(value: str, choices: Iterable[Value]) -> str:
    """Build `value IN (choices)`, allowing empty `choices`. A null value evaluates to null."""
    in_list = ", ".join(map(literal, choices))
    return (
        f"({value} IN ({in_list}))" if in_list else f"if({value} IS NULL, NULL, false)"
    )


def code_to_label(code: str, labels: Mapping[Value, Value]) -> str:
    """Map a code to its label, or to null if it is unmapped."""
    cases = " ".join(
        f"WHEN {literal(key)} THEN {literal(label)}" for key, label in labels.items()
    )
    return f"CASE {code} {cases} END" if cases else "string(NULL)"


def named_struct(fields: Mapping[str, str]) -> str:
    """Build a struct from a mapping of field names to expressions."""
    args = ", ".join(f"{literal(name)}, {value}" for name, value in fields.items())
    return f"named_struct({args})"

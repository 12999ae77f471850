"""Projection and aggregation helpers that take columns as `name=expression` in Spark SQL."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructField, StructType

from tallyhouse.functions.nested import (
    STRICT_JSON_OPTIONS,
    is_single_value,
    json_text,
    escape_floats,
    unescape_map_values,
)
from tallyhouse.functions.sql import Value, literal, quoted, named_struct, to_sql_type
from tallyhouse.functions.text import null_if


def _alias_expressions(columns: Mapping[str, str]) -> list[str]:
    return [f"{expression} AS {quoted(name)}" for name, expression in columns.items()]


def project(rows: DataFrame, /, *columns: str, **computed: str) -> DataFrame:
    """Select `columns`, followed by the `computed` columns."""
    return rows.selectExpr(*columns, *_alias_expressions(computed))


def passthrough_columns(*names: str) -> dict[str, str]:
    """Return identity expressions, for placing unchanged columns between computed ones."""
    return {name: quoted(name) for name in names}


def convert_columns(convert: Callable[[str], str], *names: str) -> dict[str, str]:
    """Return expressions that apply `convert` to each column and keep its name."""
    return {name: convert(quoted(name)) for name in names}


def extend(rows: DataFrame, /, **computed: str) -> DataFrame:
    """Add columns, or replace them in place."""
    return rows.withColumns(
        {name: F.expr(expression) for name, expression in computed.items()}
    )


def aggregate(rows: DataFrame, keys: Sequence[str], /, **agg_exprs: str) -> DataFrame:
    """Group by `keys`, given as columns or `expression AS name`, and compute `agg_exprs`."""
    return rows.groupBy(*map(F.expr, keys)).agg(
        *map(F.expr, _alias_expressions(agg_exprs))
    )


def get_column_types(
    rows: DataFrame, without: Collection[str | None] = ()
) -> dict[str, str]:
    return {
        c.name: to_sql_type(c.dataType) for c in rows.schema if c.name not in without
    }


def observe_metrics(
    rows: DataFrame, /, **metrics: str
) -> tuple[DataFrame, Callable[[], dict[str, Any]]]:
    """Return the observed DataFrame and a getter for the metrics collected by its next write."""
    observation = Observation()

    def get_metrics() -> dict[str, Any]:
        # Spark optimizes the observation away when the plan is known to be empty.
        is_pruned = observation._jo.getRow().length() == 0
        return dict.fromkeys(metrics) if is_pruned else observation.get

    return (
        rows.observe(observation, *map(F.expr, _alias_expressions(metrics))),
        get_metrics,
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Value]]
) -> DataFrame:
    """Create a small DataFrame from literals, avoiding the Python worker `createDataFrame` needs."""
    structs = (
        named_struct({name: literal(value) for name, value in row.items()})
        for row in rows
    )
    return spark.sql(f"SELECT inline(array({', '.join(structs)}))")


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    null_exprs = {
        c.name: f"cast(NULL AS {to_sql_type(c.dataType)})"
        for c in StructType.fromDDL(schema)
    }
    return project(spark.range(0, 0, 1, 1), **null_exprs)


def stringify_columns(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cast all columns except `keep` to strings. Nested values become JSON and nulls stay null."""
    nested_types = (StructType, ArrayType, MapType)

    def to_string_expr(field: StructField) -> str:
        name = quoted(field.name)
        if field.name in keep:
            return name
        return (
            json_text(name)
            if isinstance(field.dataType, nested_types)
            else f"string({name})"
        )

    return project(rows, **{field.name: to_string_expr(field) for field in rows.schema})


def nullify_placeholders(rows: DataFrame) -> DataFrame:
    """Replace the string `None`, which upstream scripts write for missing values, with null."""
    string_cols = [name for name, data_type in rows.dtypes if data_type == "string"]
    cleaned_exprs = convert_columns(lambda text: null_if(text, "None"), *string_cols)
    return project(rows, **(passthrough_columns(*rows.columns) | cleaned_exprs))


def with_json_object(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Parse the JSON object in column `text` into a new map column `name`.

    Both columns are set to null where the input is not a valid JSON object.
    """
    # Spark stops parsing after the first JSON value, so a sentinel field detects trailing content.
    single_value = f"if({is_single_value(text)}, {escape_floats(text)}, NULL)"
    wrapped_json = f"""concat('{{"value":', {single_value}, ',"complete":true}}')"""
    schema = literal("value map<string, string>, complete boolean, fault string")
    map_sql = unescape_map_values(
        "if(_read.complete AND _read.fault IS NULL, _read.value, NULL)"
    )
    parse_sql = f"transform(array(from_json({wrapped_json}, {schema}, {STRICT_JSON_OPTIONS})), _read -> {map_sql})"
    # The generator blocks predicate pushdown, so each string is parsed exactly once.
    parsed_df = project(rows, "*", **{name: f"explode_outer({parse_sql})"})
    return extend(parsed_df, **{text: f"if({name} IS NULL, NULL, {text})"})

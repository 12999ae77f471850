"""Maintain the latest value of every cell in every work sheet, without a column mapping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.nested import json_string, members_are_strings
from tallyhouse.operators.frames import aggregate, project
from tallyhouse.operators.merge import SEQ
from tallyhouse.plans.workspace import Workspace
from tallyhouse.sinks.upsert import MergeRule
from tallyhouse.sources.feeds import WORK_SHEETS
from tallyhouse.sources.sheets import with_cells
from tallyhouse.streaming.follow import Pace, stream_feed

CELLS_RULE = MergeRule(["sheet", "record_id", "field_name"], verbatim=True)


def explode_filled_cells(pulls: DataFrame) -> DataFrame:
    """Return one row per pull and populated cell; `value_text` is set only for strings."""
    zipped_cells = f"arrays_zip(map_keys(cells), map_values(cells), {members_are_strings('fields')})"
    cells = with_cells(pulls).selectExpr(
        "*", f"inline_outer({zipped_cells}) AS (field_name, text, is_string)"
    )
    return project(
        cells.filter("text != 'None'"),
        *CELLS_RULE.key,
        value_seq="seq",
        value_text="if(is_string, text, NULL)",
        value_json=f"if(is_string, {json_string('text')}, text)",
    )


def latest_cells(pulls: DataFrame) -> DataFrame:
    """Return each cell's latest populated value. On a stream, this is a stateful aggregation."""
    return aggregate(
        explode_filled_cells(pulls),
        CELLS_RULE.key,
        value="max_by(struct(value_text AS text, value_json AS json), value_seq)",
        **{SEQ: "max(value_seq)"},
    )


def stream_sheet_cells(
    spark: SparkSession, landing: str, pace: Pace = Pace(), **options
) -> DataFrame:
    """Maintain the latest value of every sheet cell; a cleared cell retains its previous value.

    Each batch emits only the cells in its input and rewrites only the cohorts that contain them.
    """
    workspace = Workspace(spark, landing, **options)
    table = workspace.keyed("golden", "sheet_cells", CELLS_RULE)

    def process_batch(batch: DataFrame) -> None:
        workspace.upsert(table, batch, CELLS_RULE)

    stream_feed(
        workspace, "sheet_cells", WORK_SHEETS, process_batch, pace, latest_cells
    )
    return project(
        table.read(),
        *CELLS_RULE.key,
        value_seq=SEQ,
        value_text="value.text",
        value_json="value.json",
    )

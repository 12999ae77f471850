"""Outbound rows for sheets. Jobs stage them in tables; a separate sender calls the sheet API.

An outbound row holds the report's typed columns plus `fields`, a struct of the same values named by
the sheet's labels and formatted as the sheet expects.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.nested import json_string, json_text
from tallyhouse.functions.sql import code_to_label, literal, quoted, named_struct
from tallyhouse.operators.frames import extend, project
from tallyhouse.operators.ordered import batch_by_key
from tallyhouse.session import freeing_steps, materialize
from tallyhouse.sinks.tables import Table

ITEMS_PER_REQUEST = 500
ACTIONS = ("delete", "create", "update")
"""Sheet API actions, in send order."""
ACTION_ORDER = f"array_position(array({', '.join(map(literal, ACTIONS))}), action)"


@dataclass(frozen=True)
class Sheet:
    name: str
    fields: Mapping[str, str]
    """Maps each sheet label to a SQL expression over the report's columns."""
    sorted_by: Sequence[str] = ()
    descending: Sequence[str] = ()

    def labelled(self, rows: DataFrame) -> DataFrame:
        return extend(rows, fields=named_struct(self.fields))

    def write(self, table: Table, rows: DataFrame, *leading_cols: str) -> None:
        """Overwrite `table` with `rows`, sorted by `leading_cols` and then in the sheet's order."""
        sort_cols = (*leading_cols, *self.sorted_by)
        order = [
            F.desc(name) if name in self.descending else F.asc(name)
            for name in sort_cols
        ]
        table.overwrite(rows.orderBy(*order) if order else rows, order=order)

    def items(self, rows: DataFrame, action: str) -> DataFrame:
        """Convert report rows to labelled request items, keeping the sort columns for creates."""
        keep_cols = self.sorted_by if action == "create" else ()
        return build_request_items(
            rows, self.name, action, named_struct(self.fields), keep_cols
        )


def build_replace_changes(
    current_ids_df: DataFrame, rows: DataFrame, sheet: Sheet
) -> DataFrame:
    """Build a full-refresh change set: delete every current `record_id`, then create `rows`."""
    deletes_df = project(current_ids_df.distinct(), "record_id", action="'delete'")
    creates_df = extend(sheet.labelled(rows), action="'create'")
    return extend(
        deletes_df.unionByName(creates_df, allowMissingColumns=True), step=ACTION_ORDER
    )


def build_request_items(
    rows: DataFrame,
    sheet: str,
    action: str,
    fields: str | None = None,
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Serialize each row to the JSON `item` that the sheet API expects for `action`.

    `fields` is a struct expression of cell values; it defaults to the row's columns, named as is.
    """
    columns = (
        quoted(name) for name in rows.columns if name not in ("action", "record_id")
    )
    fields = (fields or f"struct({', '.join(columns)})") + " AS fields"
    item_expr = {
        "delete": json_string("record_id"),
        "create": json_text(f"struct({fields})"),
        "update": json_text(f"struct(record_id, {fields})"),
    }[action]
    return project(
        rows, *keep_cols, sheet=literal(sheet), action=literal(action), item=item_expr
    )


def build_request_bodies(
    items: DataFrame, order: Sequence[str] = (), descending: Sequence[str] = ()
) -> DataFrame:
    """Batch items by sheet and action into numbered `{"records": [...]}` request bodies."""
    return project(
        batch_by_key(
            items, ["sheet", "action"], "item", ITEMS_PER_REQUEST, order, descending
        ),
        "* EXCEPT (items)",
        item_count="size(items)",
        body="""concat('{"records":[', array_join(items, ','), ']}')""",
    )


def _get_request_table(df: DataFrame, path: str) -> Table:
    return Table(
        df.sparkSession, path, "request", partition_type="string", file_format="text"
    )


def write_request_files(bodies_df: DataFrame, path: str) -> None:
    """Write one request body per line as UTF-8 text, partitioned by sheet and action.

    Partition names sort in send order, so a sheet's deletes precede its creates.
    """
    lines_df = project(
        bodies_df, "body", request=f"concat_ws('.', sheet, {ACTION_ORDER}, action)"
    )
    _get_request_table(bodies_df, path).overwrite(lines_df)


def write_numbered_requests(items: DataFrame, sheet: Sheet, path: str) -> DataFrame:
    """Batch one sheet's items into request bodies, write them as UTF-8 text and read them back.

    Output is partitioned by action. Each line is a tab-separated `send_no` and body. `send_no` is
    contiguous from 0, and sending requests in that order preserves the sheet's row order.
    """
    request_table = _get_request_table(items, path)
    with freeing_steps():
        items = materialize(items)
        item_counts = dict(items.groupBy("action").count().collect())
        request_counts = (
            math.ceil(item_counts.get(action, 0) / ITEMS_PER_REQUEST)
            for action in ACTIONS
        )
        offset_expr = code_to_label(
            "action", dict(zip(ACTIONS, accumulate(request_counts, initial=0)))
        )
        lines_df = project(
            build_request_bodies(items, sheet.sorted_by, sheet.descending),
            value=rf"lpad(string({offset_expr} + batch_no), 10, '0') || '\t' || body",
            request=f"concat_ws('.', {ACTION_ORDER}, action)",
        )
        request_table.overwrite(lines_df, order=["value"])
    body_expr = r"substr(value, instr(value, '\t') + 1)"
    return project(
        request_table.read(),
        sheet=literal(sheet.name),
        send_no=r"int(substring_index(value, '\t', 1))",
        action="substring_index(request, '.', -1)",
        item_count=f"json_array_length(get_json_object({body_expr}, '$.records'))",
        body=body_expr,
    )

"""Tests for schema and other declaration changes to a stored table, using synthetic sheet rows."""

from datetime import datetime

import pytest

from tallyhouse.plans.ad_hoc import run_sql
from tallyhouse.plans.loads.declared import sheet_mapping_table
from tallyhouse.plans.loads.sheets import shops_load
from tallyhouse.sinks.upsert import LayoutMismatchError
from tallyhouse.sources import sheets
from tallyhouse.sources.feeds import WORK_SHEETS
from tallyhouse.sources.sheets import Cell
from tests.support import data_files, job_options, rows

MAPPING = {"name": Cell("Name"), "sum": Cell("Sum", "whole"), "day": Cell("Day")}
CHANGES = {
    "matching": {"loose": True},
    "key": {"key": ["name", "day"]},
    "column sum": {"mapping": MAPPING | {"sum": Cell("Sum", "number")}},
    "column day": {"mapping": {"name": MAPPING["name"], "sum": MAPPING["sum"]}},
    "source": {"sheet": "other"},
}


@pytest.fixture
def declare(spark, landing, warehouse):
    """Create the table with `MAPPING` and the exact-match key `name`, and return its loader."""
    first = {"Name": "Ví", "Sum": 1.5, "Day": "Mon", "Note": "early"}
    second = {"Name": "vi ", "Sum": 2.25, "Day": "Mon"}
    third = {"Name": "Ví", "Day": "Tue"}
    landing.add_sheet(WORK_SHEETS, "costs", a=first, b=second, c=third)

    def load(storage_options=None, **overrides):
        defaults = {
            "sheet": "costs",
            "mapping": MAPPING,
            "table": "costs",
            "key": ["name"],
        }
        options = job_options(warehouse) if storage_options is None else storage_options
        return sheet_mapping_table(
            spark, landing.path, **defaults | overrides | options
        )

    assert rows(load(), "name", "sum") == [("Ví", 2), ("vi ", 2)]
    return load


def test_breaking_change_requires_rebuild_and_rebuild_matches_fresh_load(
    declare, warehouse
):
    files_before = data_files(warehouse)
    for label, change in CHANGES.items():
        with pytest.raises(
            LayoutMismatchError, match=f"needs a rebuild to change its {label}"
        ):
            declare(**change)
    assert data_files(warehouse) == files_before
    for change in CHANGES.values():
        rebuilt = declare(**change, rebuild=True)
        fresh = declare({}, **change)
        assert (rebuilt.dtypes, rows(rebuilt)) == (fresh.dtypes, rows(fresh))
        assert rows(declare(**change)) == rows(fresh)
    assert rows(declare(rebuild=True), "name", "sum") == [("Ví", 2), ("vi ", 2)]


def test_added_column_is_backfilled_from_full_feed(spark, landing, declare, warehouse):
    extended_mapping = MAPPING | {"note": Cell("Note")}
    backfilled = declare(mapping=extended_mapping, since=datetime(2030, 1, 1))
    assert rows(backfilled, "name", "note") == [("Ví", "early"), ("vi ", None)]
    with pytest.raises(LayoutMismatchError, match="column note"):
        declare()
    declare(mapping=extended_mapping, loose=True, rebuild=True)
    result = run_sql(spark, landing.path, "FROM costs", **job_options(warehouse))
    assert set(result.columns) == {*extended_mapping, "record_id", "etl_timestamp"}


def test_failed_rebuild_preserves_table_and_declaration(
    declare, warehouse, monkeypatch
):
    files_before = data_files(warehouse)
    failing_kind = sheets.CellKind(
        "double", lambda expr: f"double(raise_error('lost ' || {expr}))"
    )
    with monkeypatch.context() as patch, pytest.raises(Exception, match="lost"):
        patch.setitem(sheets.CELL_KINDS, "number", failing_kind)
        declare(**CHANGES["column sum"], rebuild=True)
    assert data_files(warehouse) == files_before
    assert rows(declare(), "name", "sum") == [("Ví", 2), ("vi ", 2)]


def test_declaration_cannot_overwrite_built_in_table(
    spark, landing, declare, warehouse
):
    shops_load(spark, landing.path, **job_options(warehouse))
    with pytest.raises(LayoutMismatchError, match="not a declared table"):
        declare(table="shops", rebuild=True)

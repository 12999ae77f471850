"""Test helpers for comparing results and building small landing folders."""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from datetime import datetime, timezone
from io import StringIO
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.settings import SAMPLE_SETTINGS
from tallyhouse.sources import feeds
from tallyhouse.sources.feeds import Feed

FEEDS = [feed for feed in vars(feeds).values() if isinstance(feed, Feed)]
FETCHED_AT = datetime(2025, 3, 19, 3)


def connect_duckdb(landing: str, where: str = "true") -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each feed in the landing folder."""
    connection = duckdb.connect()
    for feed in FEEDS:
        path = Path(feed.path(landing))
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(
            f"CREATE VIEW {feed.name} AS FROM read_parquet('{files}') WHERE {where}"
        )
    return connection


def job_options(warehouse: str) -> dict[str, Any]:
    """Return the options for running a job against the sample company's warehouse."""
    return {"warehouse": warehouse, "settings": SAMPLE_SETTINGS}


def data_files(folder: str) -> set[str]:
    """List the Parquet files under a folder recursively. Every write generates new file names."""
    return {
        str(file.relative_to(folder)) for file in Path(folder).rglob("part-*.parquet")
    }


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `columns` (all by default) as tuples, sorted with nulls first."""
    selected_df = df.selectExpr(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def max_partition_rows(df: DataFrame) -> int:
    partition_ids = df.selectExpr("*", "spark_partition_id() AS _task").toArrow()[
        "_task"
    ]
    return max(Counter(partition_ids.to_pylist()).values())


def _sort_records(records: list[dict]) -> list[dict]:
    def sort_key(record: dict) -> tuple[str, str]:
        values = record.values()
        non_floats = [value for value in values if not isinstance(value, float)]
        return repr(non_floats), repr(
            [f"{v:.8e}" if isinstance(v, float) else "" for v in values]
        )

    return sorted(records, key=sort_key)


def _values_equal(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right and type(left) is type(right)


def assert_same_records(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows match in any order, with a float tolerance for summation order."""
    for left, right in zip(_sort_records(actual), _sort_records(expected)):
        mismatches = {
            c: (left[c], right[c]) for c in left if not _values_equal(left[c], right[c])
        }
        assert not mismatches, f"(found, expected) {mismatches} in {left}"
    assert len(actual) == len(expected)


def assert_same_frames(actual: DataFrame, expected: DataFrame) -> None:
    assert actual.dtypes == expected.dtypes
    assert_same_records(actual.toArrow().to_pylist(), expected.toArrow().to_pylist())


def assert_matches_sql(df: DataFrame, sql: str, landing: str) -> None:
    expected = connect_duckdb(landing).sql(sql)
    assert df.columns == expected.columns
    records = [dict(zip(expected.columns, row)) for row in expected.fetchall()]
    assert_same_records(df.toArrow().to_pylist(), records)


def explain_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def utc_ms(*utc: int) -> int:
    return int(datetime(*utc, tzinfo=timezone.utc).timestamp() * 1000)


class Landing:
    """A landing folder with every feed initially empty. Assigns `seq` in insertion order."""

    def __init__(self, folder: Path) -> None:
        self.path = str(folder)
        self._seq = self._files = 0
        for feed in FEEDS:
            Path(feed.path(self.path)).mkdir(parents=True)
            self.add(feed, [])

    def add(
        self, feed: Feed, records: Iterable[Mapping[str, Any]], **shared: Any
    ) -> None:
        """Write records to one new Parquet file, using `shared` as default field values."""
        full_records = []
        for record in records:
            self._seq += 10
            full_records.append(
                {"seq": self._seq, "fetched_at": FETCHED_AT, **shared, **record}
            )
        schema = to_arrow_schema(StructType.fromDDL(feed.schema))
        assert all(set(record) <= set(schema.names) for record in full_records)
        self._files += 1
        output_path = f"{feed.path(self.path)}/{self._files:04d}.parquet"
        pq.write_table(pa.Table.from_pylist(full_records, schema), output_path)

    def add_bodies(self, feed: Feed, bodies: Iterable[Any], **shared: Any) -> None:
        """Write response bodies, serializing anything other than a string or None as JSON."""
        self.add(feed, [{"body": _as_text(body)} for body in bodies], **shared)

    def add_lookup(self, kind: str, *objects: Mapping[str, Any]) -> None:
        body = {item["id"]: item for item in objects}
        self.add_bodies(feeds.LOOKUP_RESPONSES, [body], kind=kind, team="A")

    def add_sheet(self, feed: Feed, sheet: str, **fields_by_record_id: Any) -> None:
        records = [
            {"record_id": record_id, "fields": _as_text(fields)}
            for record_id, fields in fields_by_record_id.items()
        ]
        self.add(feed, records, sheet=sheet)


def _as_text(value: Any) -> str | None:
    return value if value is None or isinstance(value, str) else json.dumps(value)

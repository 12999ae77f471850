"""Running many loads at once, and saying what each of them did."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.sql import literal
from tallyhouse.operators.frames import create_literal_df, convert_columns, extend
from tallyhouse.plans.refresh import LOAD_JOBS
from tallyhouse.plans.workspace import LoadCounts, Workspace
from tallyhouse.session import run_concurrently


def run_loads(
    spark: SparkSession,
    landing: str,
    jobs: Sequence[str] = (),
    end: datetime | None = None,
    **options,
) -> DataFrame:
    """Run all loads, or only `jobs`, and return the rows that each inserted, changed and set aside.

    They take the records fetched before `end`. `row_count` is the golden table's size afterwards.
    A row is changed only if it gets another value or is marked as removed, so an idle run and a
    repeated one report zeros. If any write fails, so does the job, and it reports nothing.
    """
    loads = {job.__name__: load for load, job in LOAD_JOBS.items()}
    if unknown := set(jobs) - set(loads):
        raise ValueError(f"not a load: {', '.join(sorted(unknown))}")
    workspace = Workspace(spark, landing, **options)

    def run(job: str) -> dict[str, str | int]:
        load = loads[job]
        records = workspace.fetched_since(workspace.landed(load.feed))
        batch = records.filter(f"fetched_at < {literal(end)}") if end else records
        counts = workspace.load(load, batch)
        return {
            "job": job,
            "row_count": workspace.golden(load).count(),
            **counts._asdict(),
        }

    summary = run_concurrently(
        spark, [partial(run, job) for job in dict.fromkeys(jobs or loads)]
    )
    as_counts = convert_columns("bigint({})".format, "row_count", *LoadCounts._fields)
    return extend(create_literal_df(spark, summary), **as_counts)

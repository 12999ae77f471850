"""Run a callback on each micro-batch of newly landed records."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse.plans.workspace import Workspace
from tallyhouse.session import freeing_steps, materialize
from tallyhouse.sources.feeds import Feed


@dataclass(frozen=True)
class Pace:
    """Trigger settings. By default, a job processes all available files in batches, then returns."""

    bytes_per_batch: int = 256 * 2**30
    every: str | None = None
    """If set, keep running and poll for new files at this interval, such as "1 minute"."""


def stream_feed(
    workspace: Workspace,
    name: str,
    feed: Feed,
    process_batch: Callable[[DataFrame], None],
    trigger_config: Pace,
    transform: Callable[[DataFrame], DataFrame] = lambda records: records,
) -> None:
    """Call `process_batch` on the records that are new since the checkpoint of stream `name`.

    `transform` is applied to the stream first. If it aggregates, Spark keeps the groups in its
    state store, and each batch contains the current rows of only the groups that received a record.
    """
    reader = workspace.spark.readStream.option(
        "maxBytesPerTrigger", trigger_config.bytes_per_batch
    )
    records = transform(
        reader.schema(feed.schema).parquet(feed.pattern(workspace.landing))
    )
    # Materialize each batch because it is read several times.
    run_stream(
        workspace,
        name,
        records,
        lambda batch: process_batch(materialize(batch)),
        trigger_config,
    )


def run_stream(
    workspace: Workspace,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame], None],
    trigger_config: Pace,
) -> None:
    """Call `process_batch` on each batch, committing to the checkpoint only after it returns."""

    def on_batch(batch: DataFrame, _: int) -> None:
        with freeing_steps():
            process_batch(batch)

    trigger = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    query = (
        stream.writeStream.foreachBatch(on_batch)
        .outputMode("update")
        .option("checkpointLocation", workspace.path("checkpoints", name))
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()

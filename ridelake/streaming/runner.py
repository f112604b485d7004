"""Helpers for starting streaming queries that write to tables through ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ridelake.scratch import scratch_tables
from ridelake.sources.folders import Location


def apply_batches(
    stream: DataFrame,
    process_batch: Callable[[DataFrame], None],
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch, checkpointing to ``<folder>/checkpoint``.

    If ``every`` is a trigger interval such as ``"5 minutes"``, the query keeps running. Otherwise it processes all
    available data and stops, which suits scheduled jobs.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{folder}/checkpoint"
    )
    return (
        writer.trigger(**trigger)
        .foreachBatch(lambda batch, _: process_batch(batch))
        .start()
    )


def apply_updates(
    stream: DataFrame,
    process_batch: Callable[[DataFrame], None],
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Run :func:`apply_batches` on a stateful stream, materialising each batch because it must not be recomputed."""

    def materialise_and_process(updates: DataFrame) -> None:
        with scratch_tables(updates.sparkSession) as save:
            process_batch(save(updates))

    return apply_batches(stream, materialise_and_process, folder, every)


def apply_listed_batches(
    stream: DataFrame,
    process_batch: Callable[[DataFrame], None],
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Run :func:`apply_batches` on a stream from :mod:`ridelake.sources.growing_files`."""
    if every is None and has_unfinished_batch(stream.sparkSession, folder):
        # With these sources, an availableNow query stops after replaying the uncommitted batch, so replay it first.
        apply_batches(stream, process_batch, folder).awaitTermination()
    return apply_batches(stream, process_batch, folder, every)


def has_unfinished_batch(spark: SparkSession, folder: str) -> bool:
    """Return whether the checkpoint under ``folder`` has a batch that was started but not committed."""
    logs = (
        Location(spark, f"{folder}/checkpoint/{name}")
        for name in ("offsets", "commits")
    )
    last_started, last_committed = (
        max((int(f.name) for f in log.children() if f.name.isdigit()), default=-1)
        for log in logs
    )
    return last_started > last_committed

"""Streaming tables built from trip snapshots."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ridelake.functions.times import day_start
from ridelake.operators.keyed import keep_last
from ridelake.operators.snapshots import (
    DAY_WINDOW,
    DAILY_TRIP_KEY,
    days_ahead,
    first_route_match,
    latest_snapshot,
)
from ridelake.schemas import BOOLEAN, INT, TRIP_SNAPSHOTS, record
from ridelake.sources.stores import AppendLog, UpsertTable
from ridelake.streaming.runner import apply_batches, apply_updates


class SnapshotIngest:
    """Ingest each distinct snapshot row exactly once, partitioned by ``poll_date``.

    Each batch is deduplicated only against the stored parts whose ``seq`` range covers one of its rows.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self.table = AppendLog(
            spark,
            f"{folder}/table",
            TRIP_SNAPSHOTS,
            partition_by="poll_date",
            keys=["seq"],
        )

    def start(self, snapshots: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start consuming snapshots."""
        return apply_batches(snapshots, self.table.append, self.folder, every)


class LatestSnapshots:
    """Maintain the latest snapshot per trip and day, with ``iter_found`` and a ``departs_today`` flag."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = StructType(
            [*TRIP_SNAPSHOTS, *record(iter_found=INT, departs_today=BOOLEAN)]
        )
        self.folder = folder
        self.table = UpsertTable(
            spark,
            f"{folder}/table",
            schema,
            partition_by="poll_date",
            combine=self._combine,
        )

    def start(
        self,
        snapshots: DataFrame,
        lateness: str | None = None,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start consuming snapshots. With ``lateness``, days behind the watermark are closed."""
        return _start_upsert_stream(
            snapshots, latest_snapshot, self._upsert, self.folder, lateness, every
        )

    def _upsert(self, latest: DataFrame) -> None:
        self.table.upsert(
            latest.withColumn("departs_today", days_ahead().eqNullSafe(0))
        )

    @staticmethod
    def _combine(snapshots: DataFrame) -> DataFrame:
        return keep_last(
            snapshots,
            DAILY_TRIP_KEY,
            ["day_counter", "seq"],
            iter_found=F.min("iter_found"),
        )


class FirstRouteMatches:
    """Maintain the first snapshot per trip, route and day, ordered by run rather than arrival time."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self.table = UpsertTable(
            spark,
            f"{folder}/table",
            TRIP_SNAPSHOTS,
            partition_by="poll_date",
            combine=first_route_match,
        )

    def start(
        self,
        snapshots: DataFrame,
        lateness: str | None = None,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start consuming snapshots. With ``lateness``, days behind the watermark are closed."""
        return _start_upsert_stream(
            snapshots,
            first_route_match,
            self.table.upsert,
            self.folder,
            lateness,
            every,
        )


def _start_upsert_stream(
    snapshots: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    upsert: Callable[[DataFrame], None],
    folder: str,
    lateness: str | None,
    every: str | None,
) -> StreamingQuery:
    """Upsert aggregates computed per batch or, if ``lateness`` is set, over watermarked one-day windows."""
    if lateness is None:
        return apply_batches(
            snapshots, lambda batch: upsert(aggregate(batch)), folder, every
        )
    timestamped = snapshots.withColumn("polled_at", day_start("poll_date"))
    windowed = timestamped.withWatermark("polled_at", lateness).withColumn(
        DAY_WINDOW, F.window("polled_at", "1 day")
    )
    return apply_updates(
        aggregate(windowed.drop("polled_at")).drop(DAY_WINDOW), upsert, folder, every
    )

"""Publish each day's final worklist once the allowed lateness has elapsed."""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ridelake.functions.lists import array_literal
from ridelake.operators.bounded import collect_small, distinct_values
from ridelake.operators.snapshots import build_daily_worklist
from ridelake.schemas import DATE, INT, LONG, TRIP_SNAPSHOTS, record
from ridelake.sources.folders import Location
from ridelake.sources.publishing import publish, run_concurrent_writes
from ridelake.sources.stores import AppendLog, VersionedTable, read_partitions
from ridelake.streaming.runner import apply_batches

_DAY_PROGRESS_SCHEMA = record(day=DATE, seq=LONG)
_LATE_ROWS_SCHEMA = StructType([*TRIP_SNAPSHOTS, *record(closed_by=LONG)])
_FINAL_WORKLIST_SCHEMA = StructType([*_LATE_ROWS_SCHEMA, *record(iter_found=INT)])


class ClosedDays:
    """Write an immutable worklist for each closed day and route late-arriving rows to ``late``.

    A day's deadline is midnight at the end of that day plus ``lateness``, which must not change for a given folder.
    The first row with a search time at or after the deadline closes the day, and its ``seq`` becomes ``closed_by``.
    Spark's built-in watermark only advances between batches, so using it would make results depend on batch size.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        lateness: dt.timedelta = dt.timedelta(hours=6),
    ) -> None:
        self.folder, self.lateness = folder, lateness
        self.on_time = AppendLog(
            spark,
            f"{folder}/on_time",
            TRIP_SNAPSHOTS,
            partition_by="poll_date",
            keys=["seq"],
        )
        self.late = AppendLog(
            spark,
            f"{folder}/late",
            _LATE_ROWS_SCHEMA,
            partition_by="poll_date",
            keys=["seq"],
        )
        self._clock = VersionedTable(spark, f"{folder}/clock", _DAY_PROGRESS_SCHEMA)
        self._final = Location(spark, folder) / "worklists"

    def start(self, snapshots: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start consuming snapshots. Batches must arrive in ``seq`` order; rows within a batch may be unordered."""
        return apply_batches(snapshots, self._advance, self.folder, every)

    def worklists(self) -> DataFrame:
        """Return the final worklists of all closed days."""
        return read_partitions(self._final, _FINAL_WORKLIST_SCHEMA)

    def _advance(self, batch: DataFrame) -> None:
        stored = set(self.on_time.root.partitions(["poll_date"]))
        published = set(self._final.partitions(["poll_date"]))
        days = {
            *distinct_values(batch, "poll_date"),
            *(dt.date.fromisoformat(day) for (day,) in stored - published),
        }
        progress = self._move_clock(batch)
        closing_seqs = {
            day: min(seqs)
            for day in days
            if (seqs := [seq for date, seq in progress if date > day])
        }
        entries = array_literal(
            [{"day": day, "seq": seq} for day, seq in closing_seqs.items()],
            _DAY_PROGRESS_SCHEMA,
        )
        closed_by = F.try_element_at(F.map_from_entries(entries), "poll_date")

        is_late = F.coalesce(F.col("seq") > closed_by, F.lit(False))
        run_concurrent_writes(
            batch.sparkSession,
            partial(
                self.late.append,
                batch.filter(is_late).withColumn("closed_by", closed_by),
            ),
            partial(self.on_time.append, batch.filter(~is_late)),
        )
        if ready_days := [day for day in closing_seqs if (str(day),) not in published]:
            worklists = build_daily_worklist(self.on_time.read(ready_days)).withColumn(
                "closed_by", closed_by
            )
            publish(
                worklists,
                self._final,
                ["poll_date"],
                expected=[[day] for day in ready_days],
            )

    def _move_clock(self, batch: DataFrame) -> list[tuple[dt.date, int]]:
        """Update and return the first ``seq`` per watermark day (search time minus lateness); earlier days close."""
        watermark_day = F.to_date(F.col("api_scrape_time") - F.lit(self.lateness))
        self._clock.merge(
            batch.select(watermark_day.alias("day"), "seq").dropna(),
            lambda stored, new: stored.union(new)
            .groupBy("day")
            .agg(F.min("seq").alias("seq")),
        )
        return collect_small(self._clock.read())

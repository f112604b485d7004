"""Directory layout of the daily outputs."""

from __future__ import annotations

import datetime as dt
import hashlib
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ridelake.operators.bounded import collect_small
from ridelake.operators.searches import RUN_KEY
from ridelake.sources.folders import Location, map_in_parallel
from ridelake.sources.formats import PARQUET, FileFormat
from ridelake.sources.publishing import publish, run_concurrent_writes
from ridelake.sources.sinks import EVENING_RUN_TIME, AsOf, parsed_output_name, run_hour
from ridelake.sources.stores import empty_frame
from ridelake.sources.tables import filter_by_days

OUTPUT_NAMES = (
    "manifest",
    "round_states",
    "outcomes",
    "next_round",
    "parsed",
    "detail_dumps",
    "route_matches",
)


@dataclass(frozen=True)
class DayOutputs:
    """Locate, write and read the daily outputs of one pipeline run.

    Each output is partitioned by day and by the hour of ``as_of``. A restart with the same ``as_of`` writes
    the missing outputs, while a run with a later ``as_of`` writes to separate partitions.
    """

    root: Location
    as_of: AsOf = EVENING_RUN_TIME

    def folder(self, name: str, day: dt.date) -> Location:
        """Return the folder for the given output and day."""
        hour = run_hour(self.as_of, day)
        if name == "parsed":
            return self.root / name / parsed_output_name(day, hour)
        return self.root / name / f"poll_date={day}/run_hour={hour}"

    def begin(
        self, snapshots: DataFrame, details: DataFrame, days: Sequence[dt.date] = ()
    ) -> list[dt.date]:
        """Record an input fingerprint for each poll date and return those dates.

        The fingerprint covers the day's row count per run and its counts in ``details``, whose first column is
        the day. ``days`` lists dates to include even without snapshots. Outputs with a different fingerprint are
        archived first, so they are treated as missing and rebuilt.
        """
        collect_tasks = (
            partial(collect_small, df)
            for df in (snapshots.groupBy(*RUN_KEY).count(), details)
        )
        run_counts, detail_counts = run_concurrent_writes(
            self.root.spark, *collect_tasks
        )
        inputs_by_day = defaultdict(list, {day: [] for day in days})
        for day, *run in sorted(run_counts):
            inputs_by_day[day].append(run)
        for day, *counts in detail_counts:
            inputs_by_day.get(day, []).append(counts)

        def update_fingerprint(day: dt.date) -> None:
            marker_dir = self.folder("_covered", day)
            marker = (
                marker_dir
                / hashlib.sha256(repr(inputs_by_day[day]).encode()).hexdigest()
            )
            if not marker.exists():
                if any(marker_dir.children()):
                    for folder in (self.folder(name, day) for name in OUTPUT_NAMES):
                        if folder.is_complete():
                            folder.retire(self.root)
                    marker_dir.retire(self.root)
                marker.write_text("")

        map_in_parallel(update_fingerprint, inputs_by_day)
        return sorted(inputs_by_day)

    def unfinished(self, name: str, days: Sequence[dt.date]) -> list[dt.date]:
        """Return the days for which the output is missing or incomplete."""
        if not (self.root / name).exists():
            return list(days)
        return [day for day in days if not self.folder(name, day).is_complete()]

    def write(
        self,
        name: str,
        df: DataFrame,
        days: Sequence[dt.date],
        file_format: FileFormat = PARQUET,
    ) -> None:
        """Write the output's missing partitions for the given days, including days with no rows."""
        if missing_days := self.unfinished(name, days):
            publish(
                filter_by_days(df, "poll_date", missing_days),
                self.root / name,
                ["poll_date"],
                file_format,
                target=lambda partition: self.folder(
                    name, dt.date.fromisoformat(*partition)
                ),
                expected=[[day] for day in missing_days],
            )

    def read(
        self,
        name: str,
        days: Sequence[dt.date],
        schema: StructType,
        file_format: FileFormat = PARQUET,
    ) -> DataFrame:
        """Read a completed output of this run for the given days."""
        spark = self.root.spark
        if not days:
            return empty_frame(spark, schema)
        reader = (
            file_format.reader(spark)
            .schema(schema)
            .option("basePath", (self.root / name).path)
        )
        return reader.load([self.folder(name, day).path for day in days]).select(
            *schema.names
        )

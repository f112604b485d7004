"""Writers for job outputs. They never overwrite a file or expose a partially written folder."""

from __future__ import annotations

import datetime as dt
import itertools
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.times import hour_label
from ridelake.operators.logs import build_response_log_entries
from ridelake.operators.ordering import random_order
from ridelake.operators.people import PARSED_FILE_MARKER
from ridelake.operators.searches import PAGE_KEY, RUN_KEY
from ridelake.operators.trips import SNAPSHOT_ROW_KEY
from ridelake.sources.folders import Location, Partition
from ridelake.sources.formats import CSV, JSON_LINES, PARQUET, FileFormat
from ridelake.sources.publishing import publish
from ridelake.sources.stores import AppendLog, VersionedTable

# A job's run time: either a timestamp or a time of day applied to each poll date.
AsOf = dt.datetime | dt.time

EVENING_RUN_TIME = dt.time(21, 30)


def sink_table(
    frame: DataFrame,
    path: str,
    partition_by: str | None = None,
    partitions: Iterable[object] = (),
) -> DataFrame:
    """Write a DataFrame as Parquet and read the table back. A rerun replaces only the partitions it covers."""
    table = VersionedTable(
        frame.sparkSession, path, frame.schema, partition_by=partition_by
    )
    table.replace(frame, partitions)
    table.retire_superseded()
    return table.read()


def sink_response_log(pages: DataFrame, path: str) -> DataFrame:
    """Append new pages to the date-partitioned JSON Lines log and return the full log."""
    entries = build_response_log_entries(pages)
    log = _json_log(entries, path, "poll_date", PAGE_KEY)
    log.append(entries)
    return log.read()


def sink_detail_dump(attempts: DataFrame, path: str) -> DataFrame:
    """Append new attempts as another JSON Lines dump per day and return all dumps. The input must be deduplicated."""
    dumps = _json_log(attempts, path, "run_date", ["fetch_id"])
    dumps.append(attempts, may_repeat=False)
    return dumps.read()


def _json_log(
    df: DataFrame, path: str, day_column: str, keys: Sequence[str]
) -> AppendLog:
    return AppendLog(
        df.sparkSession,
        path,
        df.schema,
        partition_by=day_column,
        file_format=JSON_LINES,
        keys=keys,
    )


def sink_snapshots(
    snapshots: DataFrame,
    path: str,
    runs: Iterable[Sequence[object]] = (),
    seed: int = 0,
) -> None:
    """Write each new run as CSV in random row order. The listed ``runs`` are written even if empty."""
    root = Location(snapshots.sparkSession, path)
    publish(
        snapshots,
        root,
        RUN_KEY,
        CSV,
        expected=runs,
        sort_by=random_order(SNAPSHOT_ROW_KEY, seed),
    )


def sink_versioned(
    batch: DataFrame, path: str, file_format: FileFormat = PARQUET
) -> dict[dt.date, int]:
    """Write each day's rows as a new run with the lowest unused run number. Return the run number for each day.

    Rows get their new ``day_counter`` from the partition folder name.
    """
    root = Location(batch.sparkSession, path)

    def find_next_run_folder(day: Partition) -> Location:
        return _next_available_folder(
            lambda number: root.partition(RUN_KEY, [*day, number])
        )

    published = publish(
        batch.drop("day_counter"),
        root,
        ["poll_date"],
        file_format,
        target=find_next_run_folder,
    )
    return {
        dt.date.fromisoformat(day): int(run.name.partition("=")[2])
        for (day,), run in published.items()
    }


def sink_route_matches(
    matches: DataFrame,
    path: str,
    as_of: AsOf = EVENING_RUN_TIME,
    days: Iterable[dt.date] = (),
) -> None:
    """Export matches as CSV partitioned by ``run_hour``. A rerun within an hour replaces only that partition.

    The partition for an ``as_of`` timestamp, or otherwise for each of ``days``, is replaced even if it has no matches.
    """
    is_timestamp = isinstance(as_of, dt.datetime)
    day = F.lit(as_of.date()) if is_timestamp else F.col("poll_date")
    export_df = matches.withColumn("run_hour", hour_label(day, F.lit(as_of.hour)))
    exports = VersionedTable(
        matches.sparkSession,
        path,
        export_df.schema,
        partition_by="run_hour",
        file_format=CSV,
    )
    exports.replace(
        export_df, [run_hour(as_of, day) for day in ([as_of] if is_timestamp else days)]
    )
    exports.retire_superseded()


def run_hour(as_of: AsOf, day: dt.date) -> str:
    """Return the label of the hour in which a poll date is processed."""
    return f"{as_of if isinstance(as_of, dt.datetime) else day:%Y%m%d}_{as_of:%H}"


def parsed_output_name(day: object, suffix: object) -> str:
    """Build the name of a day's parsed output. Downstream stages use it to identify the output and its date."""
    return f"{day}_parsed_{PARSED_FILE_MARKER}_{suffix}"


def sink_parsed_trips(
    rides: DataFrame, path: str, days: Iterable[object] = ()
) -> list[str]:
    """Write the rides of each ``run_date`` as a new numbered output, preserving arrays. Return the new paths.

    Any of the listed ``days`` without rides gets an empty output with the same schema.
    """
    root = Location(rides.sparkSession, path)

    def find_next_output_folder(day: Partition) -> Location:
        return _next_available_folder(
            lambda number: root / parsed_output_name(*day, number)
        )

    published = publish(rides, root, ["run_date"], target=find_next_output_folder)
    for day in {(str(day),) for day in days}.difference(published):
        published[day] = find_next_output_folder(day)
        with root.staging() as staging_folder:
            rides.drop("run_date").limit(0).write.parquet(staging_folder.path)
            staging_folder.move_to(published[day])
    return [folder.path for folder in published.values()]


def _next_available_folder(get_folder: Callable[[int], Location]) -> Location:
    return next(
        folder
        for folder in map(get_folder, itertools.count())
        if not folder.is_complete()
    )

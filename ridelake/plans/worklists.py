"""Jobs that maintain the daily worklist of trips whose details need to be fetched."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ridelake.operators.searches import RUN_KEY
from ridelake.operators.snapshots import (
    SEQ_ORDER,
    build_daily_worklist,
    get_worklist_changes,
)
from ridelake.operators.trips import SNAPSHOT_ROW_KEY
from ridelake.scratch import scratch_tables
from ridelake.sources.folders import Location
from ridelake.sources.publishing import publish
from ridelake.sources.scans import scan_snapshots
from ridelake.sources.sinks import sink_table
from ridelake.sources.stores import read_partitions
from ridelake.sources.tables import get_landed_days, filter_by_days, read_table

WORKLIST_COLUMNS = (
    "poll_date",
    "num_id",
    "seq",
    "trip_id",
    "day_counter",
    "iter_found",
    "dept_num",
    "destination",
    "start_date_time",
    "price_amount",
)


def write_worklist(
    spark: SparkSession,
    landing: str,
    output_path: str,
    days: Sequence[dt.date] | None = None,
    horizon_days: int = 0,
) -> DataFrame:
    """Write the worklist for ``days`` (default: all landed days) and read the table back.

    Each day's partition is overwritten, even if its new worklist is empty. Other partitions are unchanged.
    """
    snapshots = filter_by_days(
        read_table(spark, landing, "trip_snapshots"), "poll_date", days
    )
    if days is None:
        days = (
            get_landed_days(snapshots, None)
            if Location(spark, output_path).exists()
            else ()
        )
    worklist = build_daily_worklist(
        _select_worklist_columns(snapshots, SEQ_ORDER), horizon_days
    ).select(*WORKLIST_COLUMNS)
    return sink_table(worklist, output_path, partition_by="poll_date", partitions=days)


def refresh_worklist(
    spark: SparkSession, snapshots_path: str, output_path: str
) -> DataFrame:
    """Incrementally process new first-stage runs in ``snapshots_path`` and return the full change log.

    Each day with a new run is overwritten in ``<output_path>/worklist``, and each run's changes go to
    ``<output_path>/changes``. The changes are written last and only once, so they also mark the run as processed.
    """
    changes_root = Location(spark, output_path) / "changes"
    new_runs = set(Location(spark, snapshots_path).partitions(RUN_KEY)) - set(
        changes_root.partitions(RUN_KEY)
    )
    days = sorted({dt.date.fromisoformat(day) for day, _ in new_runs})
    snapshots = _select_worklist_columns(
        scan_snapshots(spark, snapshots_path, days), SNAPSHOT_ROW_KEY
    )
    if days:
        with scratch_tables(spark) as materialize:
            materialized = materialize(snapshots)
            sink_table(
                build_daily_worklist(materialized, tie_break=SNAPSHOT_ROW_KEY),
                f"{output_path}/worklist",
                "poll_date",
                days,
            )
            publish(
                get_worklist_changes(materialized, SNAPSHOT_ROW_KEY),
                changes_root,
                RUN_KEY,
                expected=new_runs,
            )
    return read_partitions(
        changes_root, get_worklist_changes(snapshots, SNAPSHOT_ROW_KEY).schema
    )


def _select_worklist_columns(
    snapshots: DataFrame, tie_break: Sequence[str]
) -> DataFrame:
    return snapshots.select(
        *(name for name in snapshots.columns if name in (*WORKLIST_COLUMNS, *tie_break))
    )

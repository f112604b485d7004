"""Queries that reconcile, sort and validate trip snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators import snapshots
from ridelake.operators.ordering import shuffle_rows
from ridelake.operators.places import ROUTE_KEY
from ridelake.operators.searches import RUN_KEY
from ridelake.operators.snapshots import SIGHTING_ORDER, DAILY_TRIP_KEY
from ridelake.plans import ledgers
from ridelake.plans.search import write_snapshots
from ridelake.plans.worklists import refresh_worklist, write_worklist
from ridelake.scratch import scratch_path
from ridelake.sources.scans import scan_route_matches
from ridelake.sources.sinks import sink_route_matches, sink_table
from ridelake.sources.tables import check_tables, get_landed_days, read_table


def _read_snapshots(spark: SparkSession, landing: str) -> DataFrame:
    return read_table(spark, landing, "trip_snapshots")


def daily_worklist(spark: SparkSession, landing: str) -> DataFrame:
    """Return the latest snapshot and first-seen run of each trip departing on its poll date."""
    return write_worklist(spark, landing, scratch_path(spark, "worklist"))


def refresh_worklist_per_poll(spark: SparkSession, landing: str) -> DataFrame:
    """Write the snapshots, then derive the daily worklist entries that each poll added, updated or removed."""
    snapshots_path = scratch_path(spark, "snapshots")
    write_snapshots(spark, landing, snapshots_path)
    return refresh_worklist(spark, snapshots_path, scratch_path(spark, "worklist"))


def two_day_worklist(
    spark: SparkSession, landing: str, horizon_days: int = 1
) -> DataFrame:
    """Return the worklist of trips departing on the poll date or up to ``horizon_days`` later."""
    snapshots_df = _read_snapshots(spark, landing).select(
        *SIGHTING_ORDER, "num_id", "trip_id", "start_date_time"
    )
    return snapshots.build_daily_worklist(snapshots_df, horizon_days).select(
        *DAILY_TRIP_KEY,
        "trip_id",
        "start_date_time",
        snapshots.days_ahead().alias("days_ahead"),
    )


def export_route_matches(spark: SparkSession, landing: str) -> DataFrame:
    """Write the first snapshot per day, trip and route to the evening CSV export and read it back."""
    snapshots_df = _read_snapshots(spark, landing)
    output_path = scratch_path(spark, "route-matches")
    sink_route_matches(
        snapshots.first_route_match(snapshots_df),
        output_path,
        days=get_landed_days(snapshots_df, None),
    )
    return scan_route_matches(spark, output_path).select(
        "run_hour",
        *DAILY_TRIP_KEY,
        *ROUTE_KEY,
        "seq",
        "day_counter",
        "trip_id",
        "start_date_time",
        "end_city",
        "price_amount",
    )


def first_seen_run(spark: SparkSession, landing: str) -> DataFrame:
    """Annotate each snapshot with its trip's first-seen run that day and a flag marking the latest snapshot."""
    return snapshots.with_first_seen_run(_read_snapshots(spark, landing))


def sort_snapshots(spark: SparkSession, landing: str) -> DataFrame:
    """Number each day's snapshots by trip and run, so each trip's history is in chronological order."""
    snapshots_df = snapshots.drop_null_trips(_read_snapshots(spark, landing)).select(
        *SIGHTING_ORDER, "num_id"
    )
    return snapshots.sort_snapshots(snapshots_df.distinct()).select(
        "poll_date", "row_no", "seq", "num_id", "day_counter"
    )


def shuffle_snapshots(spark: SparkSession, landing: str, seed: int = 42) -> DataFrame:
    """Number each run's rows in a reproducible random order."""
    snapshots_df = (
        _read_snapshots(spark, landing).select("seq", *RUN_KEY, "trip_id").distinct()
    )
    return shuffle_rows(snapshots_df, RUN_KEY, ["seq"], seed)


def snapshot_quality_report(spark: SparkSession, landing: str) -> DataFrame:
    """Quarantine invalid rows and return per-run counts of duplicate, empty and invalid rows."""
    check_tables(spark, landing, "trip_snapshots")
    snapshots_df = _read_snapshots(spark, landing)
    sink_table(
        snapshots.get_invalid_rows(snapshots_df), scratch_path(spark, "quarantine")
    )
    return snapshots.build_quality_report(snapshots_df)


def merge_trip_master(spark: SparkSession, landing: str) -> DataFrame:
    """Build the master table, one row per trip, by backfilling the history and then upserting the latest day."""
    snapshots_df = _read_snapshots(spark, landing)
    master_path = scratch_path(spark, "trip-master")
    latest_date = snapshots_df.agg(F.max("poll_date")).first()[0]
    ledgers.merge_trip_master(
        snapshots_df.filter(F.col("poll_date") < latest_date), master_path
    )
    return ledgers.merge_trip_master(snapshots_df, master_path).drop("last_seq")

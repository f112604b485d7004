"""Incrementally merge new days and retry rounds into persistent tables. All merges are idempotent."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from ridelake.operators.attempts import (
    classify_detail_status,
    latest_attempts,
    settle_rounds,
)
from ridelake.operators.bounded import distinct_values
from ridelake.operators.keyed import filled
from ridelake.operators.snapshots import fold_master_rows, build_trip_master
from ridelake.schemas import DATE, INT, LONG, STRING, record
from ridelake.sources.stores import AppendLog, UpsertTable, VersionedTable
from ridelake.sources.tables import filter_by_days

TRIP_STATUS_SCHEMA = record(
    run_date=DATE, trip_id=STRING, fetch_id=LONG, round_no=INT, status=STRING
)
ROUND_STATE_SCHEMA = record(
    run_date=DATE,
    trip_id=STRING,
    status=STRING,
    round_no=INT,
    fetch_id=LONG,
    rounds_used=LONG,
)


def merge_trip_master(snapshots: DataFrame, path: str) -> DataFrame:
    """Merge unprocessed poll dates into the master table and return the updated table.

    Each merge writes only the trips from the new dates, with metadata listing all processed dates. This prevents
    double counting and lets the scan skip those dates. Pass only dates for which polling has finished: late-arriving
    rows for a processed date are ignored.
    """
    master = UpsertTable(
        snapshots.sparkSession,
        path,
        build_trip_master(snapshots).schema,
        combine=fold_master_rows,
    )
    processed_days = [dt.date.fromisoformat(day) for day in master.note().split()]
    new_days = distinct_values(
        snapshots.filter(~snapshots["poll_date"].isin(processed_days)), "poll_date"
    )
    if new_days:
        updates = build_trip_master(filter_by_days(snapshots, "poll_date", new_days))
        master.upsert(
            fold_master_rows(updates),
            note=" ".join(map(str, sorted(processed_days + new_days))),
        )
    return master.read()


def upsert_attempts(responses: DataFrame, path: str) -> DataFrame:
    """Upsert attempts and return the current status and ride for each trip and day.

    The latest attempt is kept regardless of status. Each upsert adds one narrow row per incoming trip to
    ``<path>/status``. Ride payloads are stored under ``<path>/rides``, where each is written only once.
    """
    spark = responses.sparkSession
    status_table = UpsertTable(
        spark,
        f"{path}/status",
        TRIP_STATUS_SCHEMA,
        partition_by="run_date",
        combine=latest_attempts,
    )
    fetched_rides = responses.filter(filled("ride")).select(
        "fetch_id", "run_date", "ride"
    )
    ride_log = AppendLog(
        spark,
        f"{path}/rides",
        fetched_rides.schema,
        partition_by="run_date",
        keys=["fetch_id"],
    )
    # Write rides first so a status never references a missing ride.
    ride_log.append(fetched_rides)
    status_table.upsert(
        latest_attempts(
            classify_detail_status(responses).select(*TRIP_STATUS_SCHEMA.names)
        )
    )
    current_state = status_table.read().join(
        ride_log.read().hint("merge"), ["run_date", "fetch_id"], "left"
    )
    return current_state.select(*TRIP_STATUS_SCHEMA.names, "ride")


def settle_retry_rounds(responses: DataFrame, path: str) -> DataFrame:
    """Apply the retry rounds landed since the last call to each day's trips and return the updated state.

    Processes any number of rounds in one pass. Call it in round order as rounds finish; previously processed
    rounds may be included or omitted.
    """
    table = VersionedTable(
        responses.sparkSession, path, ROUND_STATE_SCHEMA, partition_by="run_date"
    )
    table.merge(classify_detail_status(responses), settle_rounds)
    return table.read()

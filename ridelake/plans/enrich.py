"""Second stage: reconcile each day's snapshots and join the worklist to the landed details and ratings."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators.bounded import build_range_filter
from ridelake.operators.keyed import union_by_name
from ridelake.operators.rides import (
    filter_worklist_responses,
    build_detail_attempts,
    unsettled_outcome,
    parse_final_attempts,
    with_attempt_counts,
    build_worklist_outcomes,
)
from ridelake.operators.searches import RUN_KEY
from ridelake.operators.snapshots import (
    SEQ_ORDER,
    build_daily_worklist,
    first_route_match,
)
from ridelake.operators.trips import SNAPSHOT_ROW_KEY
from ridelake.plans.outputs import DayOutputs
from ridelake.schemas import DATE, LONG, STRING, record
from ridelake.scratch import scratch_tables
from ridelake.sources.folders import Location
from ridelake.sources.formats import CSV, JSON_LINES
from ridelake.sources.publishing import run_concurrent_writes
from ridelake.sources.sinks import EVENING_RUN_TIME, AsOf
from ridelake.sources.tables import (
    check_tables,
    filter_by_days,
    read_detail_responses,
    read_table,
)

OUTCOMES_SCHEMA = record(
    poll_date=DATE,
    num_id=LONG,
    trip_id=STRING,
    attempts=LONG,
    fetch_id=LONG,
    outcome=STRING,
    driver_id=STRING,
    rating_count=LONG,
)


def reconcile_and_enrich(
    spark: SparkSession,
    landing: str,
    output: str,
    days: Sequence[dt.date] | None = None,
    as_of: AsOf = EVENING_RUN_TIME,
    snapshots: DataFrame | None = None,
) -> DataFrame:
    """Run the stage for all poll dates, optionally restricted to ``days``, and return their outcomes.

    ``snapshots`` defaults to the landed snapshots; pass it to use another source, such as the first stage's output.
    A day is reprocessed if it has new snapshots, attempts or rating pages since the last run with the same ``as_of``.
    """
    outputs = DayOutputs(Location(spark, output), as_of)
    return outputs.read(
        "outcomes", enrich_landed(landing, outputs, days, snapshots), OUTCOMES_SCHEMA
    )


def enrich_landed(
    landing: str,
    outputs: DayOutputs,
    days: Sequence[dt.date] | None,
    snapshots: DataFrame | None,
) -> list[dt.date]:
    """Validate the input tables, rebuild missing or stale outputs, and return the poll dates."""
    spark = outputs.root.spark
    check_tables(
        spark,
        landing,
        "detail_responses",
        "rating_pages",
        *["trip_snapshots"] * (snapshots is None),
    )
    if snapshots is None:
        snapshots = read_table(spark, landing, "trip_snapshots")
    days = outputs.begin(
        filter_by_days(snapshots, "poll_date", days),
        count_landed_details(spark, landing, days),
    )
    enrich_days(
        snapshots,
        landing,
        outputs,
        days,
        SEQ_ORDER if "seq" in snapshots.columns else SNAPSHOT_ROW_KEY,
    )
    return days


def count_landed_details(
    spark: SparkSession, landing: str, days: Sequence[dt.date] | None
) -> DataFrame:
    """Count the distinct landed attempts and rating pages per ``run_date``, reading only key columns."""
    attempts = filter_by_days(
        read_table(spark, landing, "detail_responses"), "run_date", days
    ).select("fetch_id", "run_date")
    pages = read_table(spark, landing, "rating_pages").select("fetch_id", "page_no")
    if days is not None:
        pages = pages.filter(build_range_filter(attempts, "fetch_id"))
    per_fetch = union_by_name([attempts, pages]).groupBy("fetch_id")
    per_fetch = per_fetch.agg(
        F.max("run_date").alias("run_date"),
        F.size(F.collect_set("page_no")).alias("pages"),
    )
    return per_fetch.groupBy("run_date").agg(F.count("*"), F.sum("pages"))


def enrich_days(
    snapshots: DataFrame,
    landing: str,
    outputs: DayOutputs,
    days: Sequence[dt.date],
    tie_break: Sequence[str] = SEQ_ORDER,
) -> None:
    """Write any of the following outputs that are missing, processing all days in one batch.

    * ``route_matches``: each trip's first observation per route, as CSV
    * ``detail_dumps``: every attempt for a worklist trip, including failures, as JSON Lines
    * ``parsed``: the flattened rides, with their passengers and ratings
    * ``next_round``: the trips that still need to be fetched
    * ``outcomes``: the outcome of each worklist trip
    """
    observations = snapshots.select(
        *RUN_KEY, *tie_break, "num_id", "trip_id", "start_date_time"
    )
    worklist = build_daily_worklist(observations, tie_break=tie_break).select(
        "poll_date", "num_id", "trip_id"
    )
    run_concurrent_writes(
        snapshots.sparkSession,
        partial(
            outputs.write,
            "route_matches",
            first_route_match(snapshots, tie_break),
            days,
            CSV,
        ),
        partial(_write_details, worklist, landing, outputs, days),
    )


def _write_details(
    worklist: DataFrame, landing: str, outputs: DayOutputs, days: Sequence[dt.date]
) -> None:
    output_names = ("detail_dumps", "parsed", "next_round", "outcomes")
    days = sorted(
        {day for name in output_names for day in outputs.unfinished(name, days)}
    )
    if not days:
        return
    spark = worklist.sparkSession
    statuses = filter_by_days(
        read_table(spark, landing, "detail_responses"), "run_date", days
    )

    with scratch_tables(spark) as materialize:
        worklist, responses, rating_pages = run_concurrent_writes(
            spark,
            partial(
                materialize,
                with_attempt_counts(
                    filter_by_days(worklist, "poll_date", days), statuses
                ),
            ),
            lambda: filter_by_days(
                read_detail_responses(spark, landing), "run_date", days
            ),
            # Rating pages have no date column, but fetch ids increase over time, so a range filter prunes other days' files.
            lambda: read_table(spark, landing, "rating_pages").filter(
                build_range_filter(statuses, "fetch_id")
            ),
        )
        # Join ratings last so they are shuffled only to assemble their pages.
        attempts = materialize(
            build_detail_attempts(
                filter_worklist_responses(responses, worklist),
                rating_pages,
                carry=["is_final"],
            )
        )
        final_attempts = attempts.filter("is_final")
        column_renames = {"run_date": "poll_date"}
        pending_trips = (
            worklist.filter(F.col("fetch_id").isNull())
            .drop("fetch_id")
            .withColumn("outcome", unsettled_outcome())
        )
        dump_records = attempts.drop("is_final").withColumnsRenamed(column_renames)
        run_concurrent_writes(
            spark,
            partial(outputs.write, "detail_dumps", dump_records, days, JSON_LINES),
            partial(
                outputs.write,
                "parsed",
                parse_final_attempts(final_attempts).withColumnsRenamed(column_renames),
                days,
            ),
            partial(outputs.write, "next_round", pending_trips, days),
            partial(
                outputs.write,
                "outcomes",
                build_worklist_outcomes(worklist, final_attempts),
                days,
            ),
        )

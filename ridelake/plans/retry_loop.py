"""Run the second stage in a retry loop with the collector: process each round and list the pending trips."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ridelake.operators.bounded import collect_small
from ridelake.operators.rounds import ROUND_KEY, get_round_results, round_states
from ridelake.plans.enrich import OUTCOMES_SCHEMA, enrich_landed
from ridelake.plans.outputs import DayOutputs
from ridelake.schemas import DATE, BOOLEAN, INT, LONG, RATING, RIDE, STRING, record
from ridelake.scratch import scratch_tables
from ridelake.sources.folders import Location
from ridelake.sources.formats import JSON_LINES
from ridelake.sources.sinks import EVENING_RUN_TIME, AsOf, sink_table
from ridelake.sources.tables import filter_by_days, read_table

ROUND_STATES_SCHEMA = record(
    poll_date=DATE,
    round_no=INT,
    num_id=LONG,
    trip_id=STRING,
    was_open=BOOLEAN,
    outcome=STRING,
    fetch_id=LONG,
    driver_id=STRING,
    rating_count=LONG,
    open_trips=LONG,
)

_RATING_PAGES_TYPE = ArrayType(ArrayType(RATING))
_DUMP_RECORD_SCHEMA = record(
    poll_date=DATE,
    trip_id=STRING,
    round_no=INT,
    fetch_id=LONG,
    status=STRING,
    ride=RIDE,
    rating=_RATING_PAGES_TYPE,
)


def reconcile_retry_rounds(
    spark: SparkSession,
    landing: str,
    output: str,
    days: Sequence[dt.date] | None = None,
    as_of: AsOf = EVENING_RUN_TIME,
    snapshots: DataFrame | None = None,
) -> DataFrame:
    """Refresh the second stage's outputs from the landed data and return the trip states after each round.

    Call it with the same arguments whenever a round lands; any number of new rounds is processed in one pass. Days
    with new attempts or rating pages are rebuilt with the same results as a fresh run, and their previous outputs are
    archived under ``_superseded``. Unchanged days are not rewritten.

    ``<output>/round_lists/after_round=<day>_<round>`` lists the trips pending after a round and is written even if empty.
    """
    outputs = DayOutputs(Location(spark, output), as_of)
    days = enrich_landed(landing, outputs, days, snapshots)
    if missing_days := outputs.unfinished("round_states", days):
        responses = filter_by_days(
            read_table(spark, landing, "detail_responses"), "run_date", missing_days
        )
        rounds = responses.select(
            F.col("run_date").alias("poll_date"), "round_no"
        ).distinct()
        worklist = outputs.read("outcomes", missing_days, OUTCOMES_SCHEMA).select(
            "poll_date", "num_id", "trip_id"
        )
        with scratch_tables(spark) as materialize:
            results = materialize(
                get_round_results(
                    outputs.read(
                        "detail_dumps", missing_days, _DUMP_RECORD_SCHEMA, JSON_LINES
                    )
                )
            )
            states = materialize(round_states(worklist, results, rounds))
            pending_trips = states.filter(F.col("fetch_id").isNull()).select(
                *ROUND_KEY, "num_id", "trip_id", "outcome"
            )
            round_lists = pending_trips.withColumn(
                "after_round", F.concat_ws("_", *ROUND_KEY)
            )
            partition_values = [
                f"{day}_{round_no}" for day, round_no in collect_small(rounds)
            ]
            sink_table(
                round_lists, f"{output}/round_lists", "after_round", partition_values
            )
            # Write the states last because they mark the day as complete.
            outputs.write("round_states", states, missing_days)
    return outputs.read("round_states", days, ROUND_STATES_SCHEMA)

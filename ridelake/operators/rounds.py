"""Compute the state of the daily worklist after each retry round."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.operators.attempts import is_settled
from ridelake.operators.bounded import broadcast_if_small
from ridelake.operators.keyed import filled, lookup_join, union_by_name
from ridelake.operators.rides import get_settled_outcomes

ROUND_KEY = ("poll_date", "round_no")

_TRIP_KEY = ("poll_date", "trip_id")


def get_round_results(attempts: DataFrame) -> DataFrame:
    """Return the latest settled attempt's ``result`` per trip and attempted round, or null if none settled."""
    outcomes = get_settled_outcomes(
        attempts, *_TRIP_KEY, "round_no", "fetch_id", "status"
    )
    result = F.when(
        is_settled(), F.struct("fetch_id", "outcome", "driver_id", "rating_count")
    )
    return outcomes.groupBy(*_TRIP_KEY, "round_no").agg(F.max(result).alias("result"))


def round_states(
    worklist: DataFrame, results: DataFrame, rounds: DataFrame
) -> DataFrame:
    """Return each trip's state after every round in which it started open or received a newer settled attempt.

    A trip is open until it has a settled attempt. ``was_open`` distinguishes the two cases, and ``open_trips`` counts
    the day's trips still open after the round. All rounds are computed together, and settled trips are not carried
    forward into later rounds.
    """
    prior_rounds = (
        Window.partitionBy(*_TRIP_KEY)
        .orderBy("round_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    settled = results.filter(filled("result")).withColumn(
        "before", F.max("result.fetch_id").over(prior_rounds)
    )
    newer_results = settled.filter(
        ~filled("before") | (F.col("result.fetch_id") > F.col("before"))
    )
    changes = newer_results.select(
        *_TRIP_KEY, "round_no", (~filled("before")).alias("was_open"), "result.*"
    )

    open_states = _explode_open_rounds(worklist, results, rounds)
    open_counts = open_states.groupBy(*ROUND_KEY).agg(F.count("*").alias("open_trips"))
    states = union_by_name([lookup_join(worklist, changes, _TRIP_KEY), open_states])
    return states.join(broadcast_if_small(open_counts), list(ROUND_KEY), "left").fillna(
        {"open_trips": 0}
    )


def _explode_open_rounds(
    worklist: DataFrame, results: DataFrame, rounds: DataFrame
) -> DataFrame:
    first_rounds = results.groupBy(*_TRIP_KEY).agg(
        F.min("round_no").alias("tried_in"),
        F.min(F.when(filled("result"), F.col("round_no"))).alias("settled_in"),
    )
    rounds_by_day = broadcast_if_small(
        rounds.groupBy("poll_date").agg(F.collect_set("round_no").alias("rounds"))
    )
    open_rounds = F.filter(
        "rounds",
        lambda round_no: ~filled("settled_in") | (round_no < F.col("settled_in")),
    )
    outcome = F.when(F.col("round_no") >= F.col("tried_in"), "pending").otherwise(
        "unfetched"
    )
    return (
        lookup_join(worklist, first_rounds, _TRIP_KEY, "left")
        .join(rounds_by_day, "poll_date")
        .withColumn("round_no", F.explode(open_rounds))
        .select(
            *worklist.columns,
            "round_no",
            F.lit(True).alias("was_open"),
            outcome.alias("outcome"),
        )
    )

"""Classify trip detail fetch attempts and track their state across retry rounds.

An attempt is ``ok``, ``deleted`` (the trip no longer exists) or ``retry``. The first two are terminal, or
*settled*. A higher ``fetch_id`` is newer, and rows with the same ``fetch_id`` are duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.operators.keyed import keep_first, keep_last, lookup_join

RUN_TRIP_KEY = ("run_date", "trip_id")

# HTTP status codes: the landing page request failed, the ride no longer exists, and the lowest error code.
LANDING_FAILURE_CODES = (403, 502)
HTTP_NOT_FOUND = 404
MIN_HTTP_ERROR_CODE = 400


def classify_detail_status(responses: DataFrame) -> DataFrame:
    """Add ``status`` and, for a ``retry``, its ``cause``: ``session``, ``landing``, ``ride`` or ``error``."""
    ride_code = F.col("ride_code")
    cause = (
        F.when(~F.col("session_ok"), "session")
        .when(F.col("landing_code").isin(*LANDING_FAILURE_CODES), "landing")
        .when(ride_code == HTTP_NOT_FOUND, None)
        .when(ride_code >= MIN_HTTP_ERROR_CODE, "ride")
        .when(F.col("raised") | ride_code.isNull(), "error")
    )
    status = (
        F.when(F.col("cause").isNotNull(), "retry")
        .when(ride_code == HTTP_NOT_FOUND, "deleted")
        .otherwise("ok")
    )
    return responses.withColumn("cause", cause).withColumn("status", status)


def is_settled() -> Column:
    """Return whether an attempt's ``status`` is terminal, so that its trip needs no more retries."""
    return F.col("status").isin("ok", "deleted")


def status_count(status: str) -> Column:
    """Count the attempts with the given status, aliased as ``<status>_count``."""
    return F.count_if(F.col("status") == status).alias(f"{status}_count")


def filter_settled_details(attempts: DataFrame) -> DataFrame:
    """Keep the attempts that fetched their trip or found it deleted."""
    return attempts.filter(is_settled())


def get_latest_settled_attempts(
    attempts: DataFrame,
    keys: Sequence[str] = RUN_TRIP_KEY,
    order: Sequence[str] = ("fetch_id",),
) -> DataFrame:
    """Return the latest settled attempt per trip, ignoring any later failures."""
    return keep_last(filter_settled_details(attempts), keys, order)


def latest_attempts(attempts: DataFrame) -> DataFrame:
    """Return the latest attempt per trip and day, regardless of status.

    Applied to the union of a stored result and new attempts, this acts as an idempotent, order-independent
    upsert.
    """
    return keep_last(attempts, RUN_TRIP_KEY, ["fetch_id"])


def get_attempt_outcomes(responses: DataFrame) -> DataFrame:
    """Return deduplicated attempts with only the columns needed for retry tracking, omitting the ride payload."""
    columns = (*RUN_TRIP_KEY, "fetch_id", "round_no", "status", "cause")
    return classify_detail_status(responses).select(*columns).distinct()


def summarise_trip_attempts(
    outcomes: DataFrame, keys: Sequence[str] = RUN_TRIP_KEY
) -> DataFrame:
    """Return each trip's latest attempt, with the day's number of ``attempts`` and ``failures``."""
    return keep_last(
        outcomes,
        keys,
        ["fetch_id"],
        attempts=F.count("*"),
        failures=F.count_if(~is_settled()),
    )


def filter_pending_trips(trip_summaries: DataFrame) -> DataFrame:
    """Filter the output of :func:`summarise_trip_attempts` to trips whose latest attempt failed."""
    return trip_summaries.filter(~is_settled()).drop("status")


def get_pending_trips(outcomes: DataFrame) -> DataFrame:
    """Return the trips whose latest attempt failed, with the day's number of ``attempts`` and ``failures``."""
    return filter_pending_trips(summarise_trip_attempts(outcomes))


def count_failures_by_cause(responses: DataFrame) -> DataFrame:
    """Count failed ``attempts`` and distinct affected ``trips`` per day, cause and HTTP code."""
    cause = F.col("cause")
    code = F.when(cause == "landing", F.col("landing_code")).when(
        cause == "ride", F.col("ride_code")
    )
    per_trip = (
        classify_detail_status(responses)
        .filter(cause.isNotNull())
        .groupBy(*RUN_TRIP_KEY, "cause", code.alias("http_code"))
        .agg(F.count_distinct("fetch_id").alias("attempts"))
    )
    by_cause = per_trip.groupBy("run_date", "cause", "http_code")
    return by_cause.agg(
        F.sum("attempts").alias("attempts"), F.count("*").alias("trips")
    )


def summarise_round_progress(outcomes: DataFrame) -> DataFrame:
    """Count total attempts, settled attempts and ``remaining`` trips per day and round.

    A trip is pending while its latest attempt so far is a failure. ``remaining`` is a running sum of deltas, +1
    when a trip becomes pending and -1 when it settles, so each window partition has one row per round.
    """
    per_round = outcomes.groupBy(*RUN_TRIP_KEY, "round_no").agg(
        F.count("*").alias("attempts"),
        status_count("ok"),
        status_count("deleted"),
        F.max("fetch_id").alias("newest"),
        F.max(F.when(~is_settled(), F.col("fetch_id"))).alias("newest_failure"),
    )
    trip_window = Window.partitionBy(*RUN_TRIP_KEY).orderBy("round_no")
    is_pending = (
        F.max("newest")
        .over(trip_window)
        .eqNullSafe(F.max("newest_failure").over(trip_window))
    )
    return (
        per_round.withColumn("open", is_pending.cast("long"))
        .withColumn(
            "opened", F.col("open") - F.lag("open", default=0).over(trip_window)
        )
        .groupBy("run_date", "round_no")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("attempts", "ok_count", "deleted_count", "opened")
            )
        )
        .withColumn(
            "remaining",
            F.sum("opened").over(Window.partitionBy("run_date").orderBy("round_no")),
        )
        .drop("opened")
    )


def settle_rounds(state: DataFrame, attempts: DataFrame) -> DataFrame:
    """Advance each trip's ``state`` through the rounds in ``attempts``, stopping at the first terminal status.

    A round's result is the trip's latest attempt in it. The state holds the last applied result and
    ``rounds_used``. Rounds that the state already covers are skipped, so replaying them is idempotent.
    """
    results = keep_last(
        attempts.select(*RUN_TRIP_KEY, "status", "round_no", "fetch_id"),
        [*RUN_TRIP_KEY, "round_no"],
        ["fetch_id"],
    )
    last_applied = state.select(*RUN_TRIP_KEY, F.col("round_no").alias("reached"))
    new_results = lookup_join(results, last_applied, RUN_TRIP_KEY, "left").filter(
        F.col("reached").isNull() | (F.col("round_no") > F.col("reached"))
    )
    history = state.unionByName(
        new_results.drop("reached").withColumn("rounds_used", F.lit(1).cast("long"))
    )
    rounds_used = F.sum("rounds_used").over(
        Window.partitionBy(*RUN_TRIP_KEY).orderBy("round_no")
    )
    # Select the earliest settled round, falling back to the latest round.
    rank = F.struct(
        ~is_settled(), F.when(is_settled(), rounds_used).otherwise(-rounds_used)
    )
    return keep_first(
        history.withColumns({"rank": rank, "rounds_used": rounds_used}),
        RUN_TRIP_KEY,
        ["rank"],
    ).drop("rank")

"""Deduplicate and reconcile repeated snapshots of a trip.

Snapshots are ordered by run, then by ``tie_break``: ``seq`` for landed snapshots, or the search ID and
trip number for snapshots built by this library. Rows that match on those columns are duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.operators.keyed import (
    drop_exact_duplicates,
    filled,
    keep_first,
    keep_last,
    lookup_join,
)
from ridelake.operators.ordering import number_rows
from ridelake.operators.places import ROUTE_KEY
from ridelake.operators.searches import RUN_KEY
from ridelake.schemas import require_columns

SEQ_ORDER = ("seq",)
DAILY_TRIP_KEY = ("poll_date", "num_id")
SIGHTING_ORDER = (*RUN_KEY, "seq")
DAY_WINDOW = "day_window"

QUALITY_FLAGS = ("no_trip_id", "no_num_id", "bad_times", "bad_price")
_VALIDATED_COLUMNS = (
    *SIGHTING_ORDER,
    "link",
    "trip_id",
    "num_id",
    "start_date_time",
    "end_date_time",
    "price_amount",
)


def drop_null_trips(snapshots: DataFrame) -> DataFrame:
    """Drop rows with a null ``trip_id``, such as placeholders for empty routes."""
    return snapshots.filter(F.col("trip_id").isNotNull())


def is_priced_in_euros() -> Column:
    """Check that a snapshot has a non-null price in EUR, so that prices are comparable."""
    return (F.col("price_currency") == "EUR") & F.col("price_amount").isNotNull()


def latest_snapshot(
    snapshots: DataFrame, tie_break: Sequence[str] = SEQ_ORDER
) -> DataFrame:
    """Return the latest snapshot per trip and day across all routes, with its first-seen run as ``iter_found``.

    Snapshots with a null ``num_id`` collapse into one row per day, with a null ``iter_found``.
    """
    first_run = F.when(F.col("num_id").isNotNull(), F.min("day_counter"))
    keys = _with_day_window(snapshots, DAILY_TRIP_KEY)
    return keep_last(
        drop_null_trips(snapshots),
        keys,
        ["day_counter", *tie_break],
        iter_found=first_run,
    )


def _with_day_window(snapshots: DataFrame, keys: Sequence[str]) -> list[str]:
    """Append the day window to ``keys`` if present. Spark needs it to evict state from a watermarked stream."""
    return [*keys, DAY_WINDOW] if DAY_WINDOW in snapshots.columns else list(keys)


def days_ahead() -> Column:
    """Return the number of calendar days from the poll date to departure."""
    return F.datediff(F.to_date("start_date_time"), "poll_date")


def filter_departure_day(snapshots: DataFrame, horizon_days: int = 0) -> DataFrame:
    """Keep trips that depart on their poll date or at most ``horizon_days`` later."""
    if horizon_days < 0:
        raise ValueError("horizon_days must not be negative")
    return snapshots.filter(days_ahead().between(0, horizon_days))


def build_daily_worklist(
    snapshots: DataFrame, horizon_days: int = 0, tie_break: Sequence[str] = SEQ_ORDER
) -> DataFrame:
    """Return the trips whose details should be fetched on each poll date.

    The departure time comes from the latest snapshot, so trips rescheduled beyond the horizon are excluded.
    """
    return filter_departure_day(latest_snapshot(snapshots, tie_break), horizon_days)


def get_worklist_changes(
    snapshots: DataFrame, tie_break: Sequence[str] = SEQ_ORDER
) -> DataFrame:
    """Return one row per run and trip whose worklist entry was ``added``, ``updated`` or ``removed``.

    An entry holds the trip ID, start time and price; removed entries retain their last values. Absence from a run
    does not remove a trip, and each day starts with an empty worklist.
    """
    tracked_cols = ("trip_id", "start_date_time", "price_amount")
    trip_snapshots = drop_null_trips(snapshots).select(
        *RUN_KEY, "num_id", *tie_break, *tracked_cols
    )
    entry = F.when(days_ahead() == 0, F.struct(*tracked_cols))
    # After deduplication, each window partition has at most one row per run of the day.
    prev_entry = F.lag(entry).over(
        Window.partitionBy(*DAILY_TRIP_KEY).orderBy("day_counter")
    )
    entry_pairs = keep_last(
        trip_snapshots, [*RUN_KEY, "num_id"], tie_break
    ).withColumns({"new": entry, "old": prev_entry})
    new, old = F.col("new"), F.col("old")
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("updated")
    )
    changes = entry_pairs.filter(~new.eqNullSafe(old)).withColumn(
        "entry", F.coalesce(new, old)
    )
    return changes.select(*RUN_KEY, "num_id", change_type.alias("change"), "entry.*")


def first_route_match(
    snapshots: DataFrame, tie_break: Sequence[str] = SEQ_ORDER
) -> DataFrame:
    """Return the earliest snapshot per day, trip and route, regardless of departure date."""
    keys = _with_day_window(snapshots, [*DAILY_TRIP_KEY, *ROUTE_KEY])
    return keep_first(drop_null_trips(snapshots), keys, ["day_counter", *tie_break])


def with_first_seen_run(snapshots: DataFrame) -> DataFrame:
    """Annotate each snapshot with its trip's first-seen run that day (``iter_found``) and an ``is_latest`` flag."""
    latest_per_trip = latest_snapshot(
        snapshots.select(*SIGHTING_ORDER, "num_id", "trip_id")
    ).select(*DAILY_TRIP_KEY, "iter_found", F.col("seq").alias("latest_seq"))
    trip_snapshots = (
        drop_null_trips(snapshots)
        .select("seq", *DAILY_TRIP_KEY, "day_counter")
        .distinct()
    )
    joined = lookup_join(trip_snapshots, latest_per_trip, DAILY_TRIP_KEY)
    return joined.withColumn("is_latest", F.col("seq") == F.col("latest_seq")).drop(
        "latest_seq"
    )


def sort_snapshots(snapshots: DataFrame) -> DataFrame:
    """Number each day's distinct snapshots as ``row_no``, ordered by trip and run with null IDs last."""
    return number_rows(
        snapshots, ["poll_date"], [F.asc_nulls_last("num_id"), "day_counter", "seq"]
    )


def with_quality_flags(snapshots: DataFrame) -> DataFrame:
    """Add ``is_placeholder``, one flag per name in :data:`QUALITY_FLAGS`, and ``is_faulty``.

    Placeholders represent empty routes and are exempt from the quality checks.
    """
    require_columns(snapshots, _VALIDATED_COLUMNS, "snapshots")
    is_placeholder = F.col("link").isNull() & F.col("trip_id").isNull()
    failure_conditions = (
        F.col("trip_id").isNull(),
        F.col("trip_id").isNotNull() & F.col("num_id").isNull(),
        F.coalesce(F.col("end_date_time") < F.col("start_date_time"), F.lit(True)),
        F.coalesce(F.col("price_amount") <= 0, F.lit(True)),
    )
    flags = {
        flag: cond & ~is_placeholder
        for flag, cond in zip(QUALITY_FLAGS, failure_conditions, strict=True)
    }
    flagged = snapshots.withColumns({"is_placeholder": is_placeholder, **flags})
    return flagged.withColumn("is_faulty", F.greatest(*QUALITY_FLAGS))


def get_invalid_rows(snapshots: DataFrame) -> DataFrame:
    """Return the distinct rows that fail a quality check, listing the failed checks in ``faults``."""
    failed_checks = F.array_compact(
        F.array(*(F.when(F.col(flag), flag) for flag in QUALITY_FLAGS))
    )
    invalid_rows = drop_exact_duplicates(
        with_quality_flags(snapshots).filter("is_faulty"), SEQ_ORDER
    )
    return invalid_rows.select(*snapshots.columns, failed_checks.alias("faults"))


def build_quality_report(snapshots: DataFrame) -> DataFrame:
    """Count distinct rows, duplicates, placeholders and failures of each quality check per run."""
    row_counts = (
        with_quality_flags(snapshots)
        .groupBy(*SIGHTING_ORDER, "is_placeholder", *QUALITY_FLAGS, "is_faulty")
        .count()
    )
    return row_counts.groupBy(*RUN_KEY).agg(
        F.count("*").alias("row_count"),
        F.sum(F.col("count") - 1).alias("repeats"),
        F.count_if("is_placeholder").alias("placeholders"),
        *(F.count_if(flag).alias(flag) for flag in QUALITY_FLAGS),
        F.count_if("is_faulty").alias("faulty"),
    )


def build_trip_master(snapshots: DataFrame) -> DataFrame:
    """Return one row per identified trip with its first and last run, latest state and snapshot count."""
    trip_snapshots = snapshots.filter(filled("trip_id", "num_id")).select(
        "num_id",
        F.col("poll_date").alias("first_date"),
        F.col("day_counter").alias("first_run"),
        F.col("poll_date").alias("last_date"),
        F.col("day_counter").alias("last_run"),
        F.col("seq").alias("last_seq"),
        "trip_id",
        "start_date_time",
        "price_amount",
    )
    # Duplicates affect only the count, so deduplication needs to shuffle just two numeric columns.
    counts = trip_snapshots.groupBy("num_id").agg(
        F.count_distinct("last_seq").alias("sightings")
    )
    return _merge_first_and_last_seen(trip_snapshots).join(counts, "num_id")


def fold_master_rows(rows: DataFrame) -> DataFrame:
    """Merge trip master rows covering different days into one row per trip."""
    return _merge_first_and_last_seen(rows, sightings=F.sum("sightings"))


def _merge_first_and_last_seen(rows: DataFrame, **extra_aggs: Column) -> DataFrame:
    first_seen = F.min(F.struct("first_date", "first_run"))
    order_cols = ["last_date", "last_run", "last_seq"]
    return keep_last(
        rows,
        ["num_id"],
        order_cols,
        first_date=first_seen["first_date"],
        first_run=first_seen["first_run"],
        **extra_aggs,
    )

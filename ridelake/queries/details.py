"""Queries for detail fetch attempts, rating pages, dump files and multi-stage jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.lists import filled_length, length
from ridelake.functions.times import fetch_times, run_stamps
from ridelake.operators import attempts, ratings
from ridelake.operators.attempts import RUN_TRIP_KEY, get_attempt_outcomes
from ridelake.operators.ratings import RATING_SET_KEY, flatten_rating_pages
from ridelake.operators.rides import (
    build_detail_attempts,
    parse_details,
    union_rides,
    unnest_keyed_records,
)
from ridelake.plans import daily, dumps, enrich, history, ledgers
from ridelake.schemas import BOOLEAN, LONG, STRING, record
from ridelake.scratch import scratch_path
from ridelake.sources.sinks import sink_detail_dump, sink_table
from ridelake.sources.tables import read_table, repartition_if_small

# Fields always selected from the wide ride table, even if no input ride contains them.
_DRIFTING_FIELDS = record(
    driver=record(id=STRING, checks=record(phone=BOOLEAN, level=LONG)),
    vehicle=record(make=STRING, color=STRING),
    booking_mode=STRING,
)


def _read_detail_responses(spark: SparkSession, landing: str) -> DataFrame:
    return read_table(spark, landing, "detail_responses")


def _read_detail_dumps(spark: SparkSession, landing: str) -> DataFrame:
    return repartition_if_small(read_table(spark, landing, "detail_dumps"))


def _array_size_columns() -> dict[str, Column]:
    return {
        "flag_count": length("flags"),
        "passenger_count": length("passengers"),
        "rating_count": length("ratings"),
    }


def reconcile_and_enrich(spark: SparkSession, landing: str) -> DataFrame:
    """Run the second stage for every poll date and return the outcome of each worklist trip."""
    return enrich.reconcile_and_enrich(spark, landing, scratch_path(spark, "enriched"))


def daily_run_end_to_end(spark: SparkSession, landing: str) -> DataFrame:
    """Run all three stages for every landed day and return each stage's output counts."""
    return daily.run_daily_pipeline(spark, landing, scratch_path(spark, "daily-run"))


def write_detail_dump(spark: SparkSession, landing: str) -> DataFrame:
    """Dump every attempt with its driver's rating pages, then read the dump back and summarise each record."""
    detail_attempts = build_detail_attempts(
        _read_detail_responses(spark, landing),
        read_table(spark, landing, "rating_pages"),
    )
    flat_ratings = flatten_rating_pages("rating")
    return sink_detail_dump(detail_attempts, scratch_path(spark, "detail-dump")).select(
        "fetch_id",
        *RUN_TRIP_KEY,
        "status",
        F.col("ride.driver.id").alias("driver_id"),
        length("rating").cast("long").alias("page_count"),
        length(flat_ratings).cast("long").alias("rating_count"),
        F.array_join(flat_ratings["sender_uuid"], ",").alias("senders"),
        "web_scrape_time",
    )


def parse_landed_details(spark: SparkSession, landing: str) -> DataFrame:
    """Return a flattened ride per fetched trip and day, including trips that are not on any worklist."""
    rides = parse_details(
        build_detail_attempts(
            _read_detail_responses(spark, landing),
            read_table(spark, landing, "rating_pages"),
        )
    )
    return rides.withColumns(_array_size_columns()).drop(
        "flags", "passengers", "ratings"
    )


def assemble_rating_pages(spark: SparkSession, landing: str) -> DataFrame:
    """Return the ordered rating senders per fetch and driver, and whether all expected pages were received."""
    senders = read_table(spark, landing, "rating_pages").withColumn(
        "ratings", F.col("ratings.sender_uuid")
    )
    sender_ids = flatten_rating_pages("rating")
    return ratings.assemble_rating_pages(senders).select(
        *RATING_SET_KEY,
        length("rating").cast("long").alias("page_count"),
        "expected_pages",
        "is_complete",
        length(sender_ids).cast("long").alias("rating_count"),
        F.array_join(sender_ids, ",").alias("senders"),
    )


def read_detail_dumps(spark: SparkSession, landing: str) -> DataFrame:
    """Return one row per attempt in the dump files, numbered in file order, plus one per unreadable file."""
    return unnest_keyed_records(
        _read_detail_dumps(spark, landing), record(driver=record(id=STRING))
    ).select(
        "file_path",
        "record_no",
        "trip_key",
        "status",
        F.col("ride.driver.id").alias("driver_id"),
        F.when(F.col("status") != "unreadable", filled_length("rating")).alias(
            "page_count"
        ),
        "web_scrape_time",
    )


def parse_detail_dumps(spark: SparkSession, landing: str) -> DataFrame:
    """Flatten the last non-retry record per trip and dump file into the ride table, and read it back."""
    return dumps.parse_detail_dumps(
        _read_detail_dumps(spark, landing), scratch_path(spark, "parsed-dumps")
    ).select(
        F.col("dump_path").alias("file_path"),
        "trip_key",
        "trip_id",
        "comment",
        "driver_id",
        "driver_display_name",
        "driver_gender",
        "driver_thumbnail",
        "vehicle_make",
        "seats_total",
        *(count_col.alias(name) for name, count_col in _array_size_columns().items()),
        "web_scrape_time",
    )


def rejected_rides(spark: SparkSession, landing: str) -> DataFrame:
    """Quarantine and return trips whose last non-retry record is marked deleted or lacks required fields."""
    rejected = dumps.quarantine_rides(
        _read_detail_dumps(spark, landing), scratch_path(spark, "rejected-rides")
    )
    return rejected.select(
        "file_path", "trip_key", "record_no", "reason", "missing_fields"
    )


def union_drifting_rides(spark: SparkSession, landing: str) -> DataFrame:
    """Write all fetched rides to one table with a merged schema and return a subset of its columns."""
    wide_rides = sink_table(
        union_rides(_read_detail_dumps(spark, landing), _DRIFTING_FIELDS),
        scratch_path(spark, "wide-rides"),
    )
    return wide_rides.select(
        "file_path",
        "record_no",
        "trip_key",
        "driver_id",
        "driver_checks_phone",
        "driver_checks_level",
        "vehicle_make",
        "vehicle_color",
        "booking_mode",
    )


def backfill_ride_history(spark: SparkSession, landing: str) -> DataFrame:
    """Return every ride version per trip, merged from the parsed files, dumps and landed responses."""
    ride_history = history.RideHistory(spark, scratch_path(spark, "ride-history"))
    ride_history.load(
        history.parsed_rides(read_table(spark, landing, "parsed_trips")),
        history.dumped_rides(_read_detail_dumps(spark, landing)),
        history.landed_rides(
            _read_detail_responses(spark, landing),
            read_table(spark, landing, "rating_pages"),
        ),
    )
    output_cols = ("source", "copies", "driver_id", "seats_free")
    count_cols = {
        name: _array_size_columns()[name]
        for name in ("passenger_count", "rating_count")
    }
    versions = ride_history.versions(
        *output_cols, *(count_col.alias(name) for name, count_col in count_cols.items())
    )
    return versions.select(
        *history.VERSION_KEY,
        F.col("version_no").cast("int"),
        "is_latest",
        *output_cols,
        *count_cols,
    )


def upsert_trip_status(spark: SparkSession, landing: str) -> DataFrame:
    """Store the initial attempts, upsert the retries and return the latest attempt per trip and day."""
    responses = _read_detail_responses(spark, landing)
    state_path = scratch_path(spark, "trip-status")
    ledgers.upsert_attempts(responses.filter(F.col("round_no") <= 1), state_path)
    merged = ledgers.upsert_attempts(
        responses.filter(F.col("round_no") > 1), state_path
    )
    return merged.select(
        *RUN_TRIP_KEY,
        "fetch_id",
        "round_no",
        "status",
        F.col("ride.driver.id").alias("driver_id"),
    )


def settle_retry_rounds(spark: SparkSession, landing: str) -> DataFrame:
    """Store the initial attempts, resume from that state with the retries and return each trip's final status."""
    responses = _read_detail_responses(spark, landing)
    state_path = scratch_path(spark, "retry-state")
    ledgers.settle_retry_rounds(responses.filter(F.col("round_no") <= 1), state_path)
    return ledgers.settle_retry_rounds(
        responses.filter(F.col("round_no") > 1), state_path
    )


def pending_trips(spark: SparkSession, landing: str) -> DataFrame:
    """Return trips whose latest attempt failed, with the failure cause and next retry round."""
    return attempts.get_pending_trips(
        get_attempt_outcomes(_read_detail_responses(spark, landing))
    ).select(
        *RUN_TRIP_KEY,
        "fetch_id",
        "cause",
        (F.col("round_no") + 1).alias("next_round"),
        "attempts",
    )


def fetch_failure_causes(spark: SparkSession, landing: str) -> DataFrame:
    """Count failed detail attempts by day, cause and HTTP status code."""
    return attempts.count_failures_by_cause(_read_detail_responses(spark, landing))


def retry_round_progress(spark: SparkSession, landing: str) -> DataFrame:
    """Count attempts with a terminal status and trips still pending, per day and retry round."""
    return attempts.summarise_round_progress(
        get_attempt_outcomes(_read_detail_responses(spark, landing))
    )


def fetch_time_stamps(spark: SparkSession, landing: str) -> DataFrame:
    """Convert each attempt's epoch timestamp to whole seconds, local time and the labels used in output names."""
    fetches = (
        _read_detail_responses(spark, landing)
        .select("fetch_id", "run_date", "fetched_epoch")
        .distinct()
    )
    return (
        fetches.withColumn("times", fetch_times("fetched_epoch"))
        .withColumn("stamps", run_stamps("times.local_time"))
        .withColumn("past_midnight", F.col("stamps.local_date") > F.col("run_date"))
        .select("fetch_id", "times.*", "stamps.*", "past_midnight")
    )

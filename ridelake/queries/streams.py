"""Queries that run each streaming job until it has processed all available data in the landing tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.lists import length
from ridelake.functions.paths import asset_name
from ridelake.operators.attempts import RUN_TRIP_KEY
from ridelake.operators.keyed import union_by_name
from ridelake.operators.places import ROUTE_KEY
from ridelake.operators.searches import RUN_KEY
from ridelake.operators.snapshots import DAILY_TRIP_KEY
from ridelake.plans.thumbnails import ThumbnailStore
from ridelake.scratch import scratch_path
from ridelake.sources.tables import read_table, stream_table, table_path
from ridelake.streaming.closing import ClosedDays
from ridelake.streaming.details import FetchHealth, RetryQueue, RideRatings
from ridelake.streaming.pictures import StreamingManifest, stream_downloads
from ridelake.streaming.searches import SearchAssembly
from ridelake.streaming.snapshots import (
    FirstRouteMatches,
    LatestSnapshots,
    SnapshotIngest,
)


def stream_snapshot_ingest(spark: SparkSession, landing: str) -> DataFrame:
    """Ingest each snapshot row exactly once and return per-run summary statistics."""
    job = SnapshotIngest(spark, scratch_path(spark, "ingest"))
    job.start(stream_table(spark, landing, "trip_snapshots")).awaitTermination()
    return (
        job.table.read()
        .groupBy(*RUN_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.count("trip_id").alias("trip_rows"),
            F.min("seq").alias("min_seq"),
            F.max("seq").alias("max_seq"),
        )
    )


def stream_latest_snapshot(spark: SparkSession, landing: str) -> DataFrame:
    """Return the latest snapshot and first-seen run per trip and day."""
    job = LatestSnapshots(spark, scratch_path(spark, "latest"))
    job.start(stream_table(spark, landing, "trip_snapshots")).awaitTermination()
    return job.table.read().select(
        *DAILY_TRIP_KEY,
        "seq",
        "day_counter",
        "iter_found",
        "trip_id",
        "start_date_time",
        "price_amount",
        "departs_today",
    )


def stream_first_route_match(spark: SparkSession, landing: str) -> DataFrame:
    """Return the first snapshot per trip, route and day."""
    job = FirstRouteMatches(spark, scratch_path(spark, "first-matches"))
    job.start(stream_table(spark, landing, "trip_snapshots")).awaitTermination()
    return job.table.read().select(
        *DAILY_TRIP_KEY, *ROUTE_KEY, "seq", "day_counter", "trip_id", "price_amount"
    )


def stream_closed_days(
    spark: SparkSession, landing: str, lateness: dt.timedelta = dt.timedelta(hours=6)
) -> DataFrame:
    """Return the final worklist for each closed day, plus the late rows that arrived after it closed."""
    job = ClosedDays(spark, scratch_path(spark, "closed-days"), lateness)
    job.start(stream_table(spark, landing, "trip_snapshots")).awaitTermination()
    dfs_by_kind = {"worklist": job.worklists(), "late": job.late.read()}
    return union_by_name(
        df.withColumn("kind", F.lit(kind)) for kind, df in dfs_by_kind.items()
    ).select(
        "poll_date",
        "seq",
        "kind",
        "closed_by",
        "num_id",
        "trip_id",
        "day_counter",
        "iter_found",
        *ROUTE_KEY,
        "start_date_time",
        "price_amount",
    )


def stream_search_assembly(spark: SparkSession, landing: str) -> DataFrame:
    """Return the searches whose pages have all arrived."""
    job = SearchAssembly(spark, scratch_path(spark, "searches"))
    job.start(stream_table(spark, landing, "search_pages")).awaitTermination()
    return job.searches()


def stream_retry_queue(spark: SparkSession, landing: str) -> DataFrame:
    """Return the trips whose detail fetch must be retried."""
    job = RetryQueue(spark, scratch_path(spark, "retry-queue"))
    job.start(stream_table(spark, landing, "detail_responses")).awaitTermination()
    return job.read().select(*RUN_TRIP_KEY, "fetch_id", "round_no", "failures")


def stream_fetch_health(spark: SparkSession, landing: str) -> DataFrame:
    """Count fetch attempts by status (ok, deleted or retry) over a one-hour sliding window."""
    job = FetchHealth(spark, scratch_path(spark, "fetch-health"))
    job.start(stream_table(spark, landing, "detail_responses")).awaitTermination()
    return job.table.read()


def stream_ride_ratings(spark: SparkSession, landing: str) -> DataFrame:
    """Join each rating page to the ride it was fetched for."""
    job = RideRatings(spark, scratch_path(spark, "ride-ratings"))
    responses_df, pages_df = (
        stream_table(spark, landing, name)
        for name in ("detail_responses", "rating_pages")
    )
    job.start(responses_df, pages_df).awaitTermination()
    return job.table.read().select(
        "fetch_id",
        "page_no",
        "trip_id",
        "driver_id",
        length("ratings.stars").alias("rating_count"),
    )


def stream_thumbnail_manifest(spark: SparkSession, landing: str) -> DataFrame:
    """Return the people in each parsed file whose thumbnail still needs to be downloaded."""
    job = StreamingManifest(spark, scratch_path(spark, "live-manifest"))
    job.start(
        stream_table(spark, landing, "parsed_trips"),
        pictures_path=table_path(landing, "asset_files"),
        blacklist_path=table_path(landing, "blacklist"),
    ).awaitTermination()
    return job.table.read().select("file_path", "role", "person_id", "thumbnail")


def stream_thumbnail_store(spark: SparkSession, landing: str) -> DataFrame:
    """Return the stored thumbnail's MD5 hash and the blacklist status for each person with a download response."""
    store = ThumbnailStore(spark, scratch_path(spark, "thumbnails"))
    store.adopt(landing)
    stream_downloads(
        stream_table(spark, landing, "asset_responses"), store
    ).awaitTermination()
    people_df = (
        read_table(spark, landing, "asset_responses")
        .select("person_id")
        .dropna()
        .distinct()
    )
    return (
        people_df.join(
            store.blacklist().withColumn("is_blocked", F.lit(True)), "person_id", "left"
        )
        .withColumn("file_name", asset_name("person_id"))
        .join(
            store.pictures.read(F.md5("content").alias("content_md5")),
            "file_name",
            "left",
        )
        .select(
            "person_id",
            "content_md5",
            F.col("is_blocked").isNotNull().alias("is_blocked"),
        )
    )

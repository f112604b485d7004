"""Analytical queries on routes, listings and bookings."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ridelake.analysis import bookings, listings, routes
from ridelake.scratch import scratch_path
from ridelake.sources.sinks import sink_table
from ridelake.sources.tables import filter_by_days, read_table


def _read_trip_snapshots(spark: SparkSession, landing: str) -> DataFrame:
    return read_table(spark, landing, "trip_snapshots")


def _read_parsed_trips(spark: SparkSession, landing: str) -> DataFrame:
    return read_table(
        spark, landing, "parsed_trips", passengers=["id", "gender"], ratings=["stars"]
    )


def fold_stop_names(spark: SparkSession, landing: str) -> DataFrame:
    """Count snapshots per stop, keyed by ASCII name and rounded coordinates."""
    return listings.count_snapshots_by_stop(_read_trip_snapshots(spark, landing))


def relabel_trip_variants(spark: SparkSession, landing: str) -> DataFrame:
    """Classify each trip's listed IDs and destinations relative to its main ID and destination."""
    return listings.classify_trip_variants(_read_trip_snapshots(spark, landing))


def trip_price_changes(spark: SparkSession, landing: str) -> DataFrame:
    """Return each listing's price changes between consecutive snapshots."""
    return listings.detect_price_changes(_read_trip_snapshots(spark, landing))


def search_lead_times(spark: SparkSession, landing: str) -> DataFrame:
    """Count trip snapshots by hours before departure, to measure the search horizon."""
    return listings.count_by_lead_time(_read_trip_snapshots(spark, landing))


def vanished_trips(spark: SparkSession, landing: str) -> DataFrame:
    """Return trips that stopped appearing in search results, with the reason."""
    responses = read_table(spark, landing, "detail_responses")
    return listings.vanished_trips(
        _read_trip_snapshots(spark, landing),
        responses,
        _read_parsed_trips(spark, landing),
    )


def nearest_prefecture(spark: SparkSession, landing: str) -> DataFrame:
    """Find the prefecture nearest to each listing's end point and flag mismatches with the searched destination."""
    return listings.find_nearest_prefecture(
        _read_trip_snapshots(spark, landing), read_table(spark, landing, "places")
    )


def run_to_run_changes(spark: SparkSession, landing: str) -> DataFrame:
    """Count the trips added, kept and dropped per route between consecutive runs."""
    return routes.run_to_run_changes(_read_trip_snapshots(spark, landing))


def listing_gaps(spark: SparkSession, landing: str) -> DataFrame:
    """Find trips that reappeared in search results after a gap, since absence does not always mean removal."""
    return routes.find_listing_gaps(_read_trip_snapshots(spark, landing))


def route_daily_supply(spark: SparkSession, landing: str) -> DataFrame:
    """Return trip counts and price statistics per route and departure date."""
    return routes.aggregate_daily_supply(_read_trip_snapshots(spark, landing))


def route_search_yield(spark: SparkSession, landing: str) -> DataFrame:
    """Rank routes by exclusive trip count, to choose which to drop when the request quota runs out."""
    return routes.rank_routes_by_exclusive_trips(_read_trip_snapshots(spark, landing))


def approx_price_quantiles(spark: SparkSession, landing: str) -> DataFrame:
    """Estimate the lower, median and upper price quantiles for each route."""
    return routes.estimate_price_quantiles(_read_trip_snapshots(spark, landing))


def approx_route_trip_counts(
    spark: SparkSession, landing: str, days: Sequence[dt.date] | None = None
) -> DataFrame:
    """Store a sketch per route and day, then estimate distinct trip counts for ``days`` from the sketches alone."""
    sketches = routes.build_daily_trip_sketches(_read_trip_snapshots(spark, landing))
    stored_sketches = sink_table(
        sketches, scratch_path(spark, "trip-sketches"), partition_by="poll_date"
    )
    return routes.estimate_trip_counts(
        filter_by_days(stored_sketches, "poll_date", days)
    )


def price_change_after_booking(spark: SparkSession, landing: str) -> DataFrame:
    """Check whether each trip's price changed after its first booking."""
    return bookings.price_change_after_booking(
        _read_parsed_trips(spark, landing), _read_trip_snapshots(spark, landing)
    )


def passenger_order_check(spark: SparkSession, landing: str) -> DataFrame:
    """Check whether each trip's passenger list is append-only between consecutive fetches."""
    return bookings.passenger_order_check(_read_parsed_trips(spark, landing))


def booking_timeline(spark: SparkSession, landing: str) -> DataFrame:
    """Return when each passenger was first and last seen on a trip, and whether they left it."""
    return bookings.build_booking_timeline(_read_parsed_trips(spark, landing))


def trip_research_table(spark: SparkSession, landing: str) -> DataFrame:
    """Build the analysis table by joining each fetched trip to its listed route and price as of the fetch time."""
    table = bookings.research_table(
        _read_parsed_trips(spark, landing), _read_trip_snapshots(spark, landing)
    )
    return sink_table(table, scratch_path(spark, "research-table"))


def worklist_coverage(spark: SparkSession, landing: str) -> DataFrame:
    """Count the worklist trips that appear in the parsed files, per day and origin."""
    return bookings.worklist_coverage(
        _read_trip_snapshots(spark, landing), _read_parsed_trips(spark, landing)
    )


def gender_mix(spark: SparkSession, landing: str) -> DataFrame:
    """Count bookings by the stated gender of driver and passenger."""
    return bookings.gender_mix(_read_parsed_trips(spark, landing))

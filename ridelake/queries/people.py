"""Queries over parsed trips and their drivers, passengers and reviewers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.analysis import people as profiles
from ridelake.functions.lists import length
from ridelake.operators import people
from ridelake.scratch import scratch_path
from ridelake.sources.scans import scan_parsed_trips
from ridelake.sources.sinks import sink_table
from ridelake.sources.tables import read_table, table_path


def _read_parsed_trips(spark: SparkSession, landing: str) -> DataFrame:
    return read_table(spark, landing, "parsed_trips")


def read_parsed_trip_files(spark: SparkSession, landing: str) -> DataFrame:
    """Read trips from parsed files with valid names, adding the file date and numeric trip ID."""
    return scan_parsed_trips(spark, table_path(landing, "parsed_trips")).select(
        "seq",
        "file_path",
        "file_wbs",
        "trip_id",
        "num_id",
        # Any nested field gives the array length, so read only the smallest to minimise I/O.
        length("passengers.gender").alias("passenger_count"),
        length("ratings.stars").alias("rating_count"),
    )


def distinct_drivers(spark: SparkSession, landing: str) -> DataFrame:
    """Return drivers deduplicated by parsed file, driver ID and thumbnail."""
    return people.get_distinct_drivers(_read_parsed_trips(spark, landing))


def trip_passengers(spark: SparkSession, landing: str) -> DataFrame:
    """Explode each trip into one row per passenger, in booking order."""
    return people.extract_passengers(
        people.with_file_keys(_read_parsed_trips(spark, landing)), ["num_id"]
    )


def trip_ratings(spark: SparkSession, landing: str) -> DataFrame:
    """Explode each trip into one row per rating."""
    return people.explode_ratings(
        people.with_file_keys(_read_parsed_trips(spark, landing)),
        ["num_id", "driver_id"],
    )


def distinct_reviewers(spark: SparkSession, landing: str) -> DataFrame:
    """Return the distinct reviewers in each parsed file, with their last seen name and thumbnail."""
    return people.get_distinct_reviewers(_read_parsed_trips(spark, landing)).drop(
        "seq", "pos"
    )


def driver_activity(spark: SparkSession, landing: str) -> DataFrame:
    """Aggregate trips, passengers, seat fill rate and current ratings per driver."""
    return profiles.driver_activity(
        read_table(spark, landing, "parsed_trips", passengers=["id"], ratings=["stars"])
    )


def people_directory(spark: SparkSession, landing: str) -> DataFrame:
    """Write each person's roles and latest known details to the people table and read it back."""
    return sink_table(
        profiles.people_directory(_read_parsed_trips(spark, landing)),
        scratch_path(spark, "people"),
    )


def rider_networks(spark: SparkSession, landing: str) -> DataFrame:
    """Find connected components of the shared-ride graph; observations within a component are not independent."""
    return profiles.find_rider_components(_read_parsed_trips(spark, landing))


def review_graph_rank(spark: SparkSession, landing: str) -> DataFrame:
    """Compute each person's PageRank in the review graph."""
    return profiles.compute_review_pagerank(_read_parsed_trips(spark, landing))


def approx_people_growth(spark: SparkSession, landing: str) -> DataFrame:
    """Estimate daily and cumulative counts of distinct people, for sizing the picture store."""
    return profiles.estimate_user_growth(_read_parsed_trips(spark, landing))

"""Queries over places, search pages and response logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.ids import (
    num_id_before_dash,
    num_id_first_digits,
    trip_id_from_link,
)
from ridelake.operators import searches
from ridelake.operators.cursors import follow_cursors
from ridelake.operators.digests import assemble_searches_with_digests
from ridelake.operators.drift import detect_schema_drift
from ridelake.operators.logs import with_page_metadata, split_logs, find_unsaved_trips
from ridelake.operators.places import clean_places
from ridelake.operators.searches import (
    RUN_KEY,
    assemble_search_pages,
    decode_pages,
    get_distinct_runs,
    filter_route_results,
)
from ridelake.operators.trips import (
    infer_trip_schema,
    summarise_field_usage,
    flatten_page_trips,
    project_legacy_trip,
)
from ridelake.plans.search import (
    write_retry_requests,
    write_search_requests,
    write_snapshots,
)
from ridelake.scratch import scratch_path
from ridelake.sources.scans import scan_snapshots
from ridelake.sources.sinks import sink_response_log, sink_table
from ridelake.sources.tables import read_table, repartition_if_small


def plan_search_requests(spark: SparkSession, landing: str) -> DataFrame:
    """Generate search requests from each origin city to every other mainland place for each poll date."""
    dates = read_table(spark, landing, "search_pages").select("poll_date")
    return write_search_requests(
        read_table(spark, landing, "places"), dates, scratch_path(spark, "requests")
    )


def build_snapshots(spark: SparkSession, landing: str) -> DataFrame:
    """Write a flattened CSV snapshot of each landed run and read it back."""
    output_path = scratch_path(spark, "snapshots")
    write_snapshots(spark, landing, output_path)
    return scan_snapshots(spark, output_path).select(
        "search_id",
        "trip_no",
        *RUN_KEY,
        "dept_num",
        "commune",
        "destination",
        "api_scrape_time",
        "trip_id",
        "num_id",
        "start_date_time",
        "end_date_time",
        "price_amount",
    )


def assemble_searches(spark: SparkSession, landing: str) -> DataFrame:
    """Return each search's outcome, with an MD5 of its ordered links for detecting identical results."""
    assembled = assemble_searches_with_digests(
        repartition_if_small(read_table(spark, landing, "search_pages"))
    )
    return assembled.select(
        "search_id",
        "outcome",
        "page_count",
        "api_scrape_time",
        "trip_count",
        "links_md5",
    )


def nest_route_results(spark: SparkSession, landing: str) -> DataFrame:
    """List results per run and origin as ``<destination>:<trips>``, with a ``null`` count for failed searches."""
    results = filter_route_results(
        assemble_search_pages(read_table(spark, landing, "search_pages"))
    )

    def format_result(result: Column) -> Column:
        return F.format_string("%s:%s", result["destination"], result["trip_count"])

    trip_counts = F.array_compact("results.trip_count")
    return searches.nest_route_results(results).select(
        *RUN_KEY,
        "dept_num",
        F.array_size("results").cast("long").alias("result_count"),
        F.aggregate(
            trip_counts, F.lit(0).cast("long"), lambda total, count: total + count
        ).alias("trip_count"),
        F.array_join(F.transform("results", format_result), ",").alias("results"),
    )


def _load_search_inputs(
    spark: SparkSession, landing: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    pages = read_table(spark, landing, "search_pages")
    return (
        get_distinct_runs(pages),
        clean_places(read_table(spark, landing, "places")),
        assemble_search_pages(repartition_if_small(pages)),
    )


def explode_route_results(spark: SparkSession, landing: str) -> DataFrame:
    """Return one row per run, origin city and result; origins without results get null result columns."""
    runs, places, assembled = _load_search_inputs(spark, landing)
    return searches.attach_route_results(runs, places, filter_route_results(assembled))


def pending_origins(spark: SparkSession, landing: str) -> DataFrame:
    """Return each run's origin cities that have no successful search yet, with the run's progress."""
    return searches.pending_origins(*_load_search_inputs(spark, landing))


def lost_routes(spark: SparkSession, landing: str) -> DataFrame:
    """Find each run's planned routes that need a retry because they failed or were never searched."""
    return searches.lost_routes(*_load_search_inputs(spark, landing)).drop(
        "from_coordinate", "to_coordinate"
    )


def retry_search_requests(spark: SparkSession, landing: str) -> DataFrame:
    """Build retry requests for each run's missing routes, ranked by the number of trips unique to the route."""
    return write_retry_requests(spark, landing, scratch_path(spark, "retry-requests"))


def search_request_budget(spark: SparkSession, landing: str) -> DataFrame:
    """Summarise each run's usage of the daily request quota, including wasted requests."""
    return searches.summarise_request_usage(read_table(spark, landing, "search_pages"))


def follow_cursor_chains(spark: SparkSession, landing: str) -> DataFrame:
    """Count each page's cursor hops from the start of its search to detect pagination gaps and cycles."""
    return follow_cursors(read_table(spark, landing, "search_pages"))


def flatten_trip_fields(spark: SparkSession, landing: str) -> DataFrame:
    """Flatten all listed trips using an inferred schema and report daily non-null counts per field."""
    pages = read_table(spark, landing, "search_pages")
    flat_trips = flatten_page_trips(
        pages, infer_trip_schema(repartition_if_small(pages))
    )
    return summarise_field_usage(
        sink_table(flat_trips, scratch_path(spark, "flat-trips"))
    )


def trip_field_drift(spark: SparkSession, landing: str) -> DataFrame:
    """Report daily schema drift in listed trips: types per JSON path, and added, retyped or removed fields."""
    return detect_schema_drift(
        repartition_if_small(read_table(spark, landing, "search_pages"))
    )


def flatten_legacy_trips(spark: SparkSession, landing: str) -> DataFrame:
    """Flatten trips in the search service's legacy format into twelve scalar fields."""
    return project_legacy_trip(read_table(spark, landing, "legacy_trips"))


def trip_keys_from_links(spark: SparkSession, landing: str) -> DataFrame:
    """Extract the trip ID and both numeric ID variants from each listing URL and flag whether the variants match."""
    trips = read_table(spark, landing, "legacy_trips")
    return (
        trips.select("seq", trip_id_from_link("links._front").alias("trip_id"))
        .withColumns(
            {
                "num_id": num_id_first_digits("trip_id"),
                "dash_num_id": num_id_before_dash("trip_id"),
            }
        )
        .withColumn(
            "ids_agree",
            F.coalesce(F.col("num_id") == F.col("dash_num_id"), F.lit(False)),
        )
    )


def append_response_log(spark: SparkSession, landing: str) -> DataFrame:
    """Append all landed responses to the log, then count its pages, failure markers and trips per run."""
    response_log = sink_response_log(
        read_table(spark, landing, "search_pages"), scratch_path(spark, "response-log")
    )
    return (
        decode_pages(response_log)
        .groupBy(*RUN_KEY)
        .agg(
            F.count_if(F.col("kind") == "page").alias("page_count"),
            F.count_if(F.col("kind") == "marker").alias("marker_count"),
            F.sum("trip_count").alias("trip_count"),
        )
    )


def split_search_logs(spark: SparkSession, landing: str) -> DataFrame:
    """Split undelimited logs into pages, failure markers and truncated records, partitioned by ``kind``."""
    records = split_logs(
        repartition_if_small(read_table(spark, landing, "search_logs"))
    )
    stored_records = sink_table(
        records, scratch_path(spark, "log-records"), partition_by="kind"
    )
    return with_page_metadata(stored_records).select(
        "file_path", "record_no", "kind", "trip_count", "first_link", "next_cursor"
    )


def recover_trips_from_logs(spark: SparkSession, landing: str) -> DataFrame:
    """Recover trips that appear in the response logs but are missing from that day's snapshots."""
    logs = repartition_if_small(read_table(spark, landing, "search_logs"))
    recovered = find_unsaved_trips(logs, read_table(spark, landing, "trip_snapshots"))
    return sink_table(
        recovered, scratch_path(spark, "recovered-trips"), partition_by="poll_date"
    )

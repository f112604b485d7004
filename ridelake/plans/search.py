"""First stage: generate search requests and flatten the landed pages into one snapshot per run."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.analysis.routes import exclusive_trips
from ridelake.operators.bounded import collect_small, build_range_filter
from ridelake.operators.keyed import lookup_join
from ridelake.operators.places import (
    ORIGIN_CITIES,
    ROUTE_KEY,
    build_search_requests,
    clean_places,
)
from ridelake.operators.searches import (
    PAGE_METADATA_COLUMNS,
    RUN_KEY,
    assemble_search_pages,
    decode_pages,
    get_distinct_runs,
    lost_routes,
)
from ridelake.operators.trips import infer_trip_schema, build_snapshots_from_decoded
from ridelake.schemas import TRIP
from ridelake.scratch import scratch_tables
from ridelake.sources.folders import Location
from ridelake.sources.sinks import sink_snapshots, sink_table
from ridelake.sources.tables import (
    check_tables,
    filter_by_days,
    read_table,
    repartition_if_small,
)


def write_search_requests(
    places: DataFrame,
    dates: DataFrame,
    output: str,
    origin_cities: Sequence[str] = ORIGIN_CITIES,
    currency: str = "EUR",
) -> DataFrame:
    """Write the collector's search requests for each date in ``dates`` and return the request table."""
    requests = build_search_requests(
        dates, clean_places(places, origin_cities), currency
    )
    return sink_table(requests, output, partition_by="start_local_date")


def write_snapshots(
    spark: SparkSession,
    landing: str,
    output: str,
    days: Sequence[dt.date] | None = None,
    origin_cities: Sequence[str] = ORIGIN_CITIES,
) -> None:
    """Write a snapshot for each landed run missing from ``output``, optionally restricted to ``days``.

    Snapshots are immutable once written, so call this only after the collector has finished the run.
    """
    check_tables(spark, landing, "places", "search_pages")
    pages = read_table(spark, landing, "search_pages")
    existing_runs = set(Location(spark, output).partitions(RUN_KEY))
    landed_runs = collect_small(
        get_distinct_runs(filter_by_days(pages, "poll_date", days))
    )
    missing_runs = [
        run for run in landed_runs if tuple(map(str, run)) not in existing_runs
    ]
    if not missing_runs:
        return

    cleaned_places = clean_places(read_table(spark, landing, "places"), origin_cities)
    selected_pages = repartition_if_small(pages)
    if existing_runs or days is not None:
        # Include every page of a search, even those in another day's partition.
        search_ids = filter_by_days(
            pages, "poll_date", {run.poll_date for run in missing_runs}
        ).select("search_id")
        selected_pages = lookup_join(
            pages.filter(build_range_filter(search_ids, "search_id")),
            search_ids.distinct(),
            ["search_id"],
            "left_semi",
        )
    is_missing_run = F.concat_ws("/", *RUN_KEY).isin(
        [f"{day}/{run_no}" for day, run_no in missing_runs]
    )
    with scratch_tables(spark) as materialize:
        decoded_pages = materialize(
            decode_pages(
                selected_pages, infer_trip_schema(selected_pages, TRIP)
            ).select(*PAGE_METADATA_COLUMNS, "trips")
        )
        sink_snapshots(
            build_snapshots_from_decoded(cleaned_places, decoded_pages).filter(
                is_missing_run
            ),
            output,
            missing_runs,
        )


def write_retry_requests(
    spark: SparkSession,
    landing: str,
    output: str,
    days: Sequence[dt.date] | None = None,
    origin_cities: Sequence[str] = ORIGIN_CITIES,
    currency: str = "EUR",
) -> DataFrame:
    """Write retry requests for each run's lost routes, optionally restricted to ``days``, and return the request table.

    ``send_order`` ranks routes by descending ``exclusive_trips``, the number of trips no other route has ever returned.
    Requests are partitioned by ``run``, and a rerun overwrites a run's partition even if no requests remain.
    """
    check_tables(spark, landing, "places", "search_pages", "trip_snapshots")
    pages = read_table(spark, landing, "search_pages")
    selected_pages = filter_by_days(pages, "poll_date", days)
    runs = get_distinct_runs(selected_pages)
    cleaned_places = clean_places(read_table(spark, landing, "places"), origin_cities)
    retry_routes = lost_routes(
        runs,
        cleaned_places,
        assemble_search_pages(
            pages.filter(build_range_filter(selected_pages, "search_id"))
        ),
    )
    exclusive_trip_counts = exclusive_trips(
        read_table(spark, landing, "trip_snapshots")
    )
    # A run has fewer than 100 x 100 routes, so a single task can sort them.
    priority_window = Window.partitionBy(*RUN_KEY).orderBy(
        F.desc("exclusive_trips"), *ROUTE_KEY
    )
    requests = lookup_join(
        retry_routes, exclusive_trip_counts, ROUTE_KEY, "left"
    ).fillna(0, ["exclusive_trips"])
    requests = requests.select(
        *RUN_KEY,
        *ROUTE_KEY,
        "reason",
        F.col("poll_date").alias("start_local_date"),
        "from_coordinate",
        "to_coordinate",
        F.lit(currency).alias("currency"),
        "exclusive_trips",
        F.row_number().over(priority_window).alias("send_order"),
        F.concat_ws("_", *RUN_KEY).alias("run"),
    )
    partition_values = [f"{day}_{run_no}" for day, run_no in collect_small(runs)]
    return sink_table(
        requests, output, partition_by="run", partitions=partition_values
    ).drop("run")

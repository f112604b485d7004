"""Listing-level analyses: id variants, stops, price changes, lead times and delistings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.geo import coord_key, great_circle_km, unit_vector
from ridelake.functions.lists import array_literal
from ridelake.functions.text import ascii_fold
from ridelake.functions.times import hours_between
from ridelake.operators.attempts import HTTP_NOT_FOUND
from ridelake.operators.bounded import collect_small
from ridelake.operators.keyed import (
    filled,
    keep_first,
    keep_last,
    lookup_join,
    union_by_name,
)
from ridelake.operators.nearest import with_nearest
from ridelake.operators.ordering import with_previous
from ridelake.operators.places import (
    MAINLAND_CODE_LIMIT,
    ROUTE_KEY,
    filter_mainland_places,
)
from ridelake.operators.searches import RUN_KEY
from ridelake.operators.snapshots import SIGHTING_ORDER, is_priced_in_euros


def count_snapshots_by_stop(snapshots: DataFrame) -> DataFrame:
    """Count the snapshots that start and end at each stop, keyed by ASCII-folded city and rounded coordinates."""
    fields = ("city", "latitude", "longitude")

    def build_stop_struct(prefix: str) -> Column:
        return F.struct(
            F.lit(prefix).alias("end"),
            *(F.col(f"{prefix}_{field}").alias(field) for field in fields),
        )

    prefixes = ("start", "end")
    deduplicated = snapshots.select(
        "seq", *(f"{prefix}_{field}" for prefix in prefixes for field in fields)
    ).distinct()
    # Pre-aggregate on the raw values so ASCII folding and rounding run on few rows.
    raw_counts = (
        deduplicated.select(F.inline(F.array(*map(build_stop_struct, prefixes))))
        .filter(filled(*fields))
        .groupBy(*fields)
        .agg(
            *(
                F.count_if(F.col("end") == prefix).alias(f"{prefix}_count")
                for prefix in prefixes
            )
        )
    )
    stops = raw_counts.groupBy(
        ascii_fold("city").alias("city"),
        coord_key("latitude", "longitude").alias("coord"),
    )
    return stops.agg(
        *(F.sum(f"{prefix}_count").alias(f"{prefix}_count") for prefix in prefixes)
    )


def classify_trip_variants(snapshots: DataFrame) -> DataFrame:
    """Classify each (id, destination) variant of a trip relative to the trip's first snapshot.

    ``label`` is ``approximate`` if the destination differs, ``renamed`` if only the id differs, and ``main`` otherwise.
    """
    variant_key = ("num_id", "trip_id", "destination")
    valid_snapshots = snapshots.filter(filled(*variant_key)).select(
        *variant_key, *SIGHTING_ORDER
    )
    variants = valid_snapshots.groupBy(*variant_key).agg(
        F.count_distinct("seq").alias("sightings")
    )
    main_variants = keep_first(valid_snapshots, ["num_id"], SIGHTING_ORDER).select(
        "num_id",
        F.col("trip_id").alias("main_trip_id"),
        F.col("destination").alias("main_destination"),
    )
    label = (
        F.when(F.col("destination") != F.col("main_destination"), "approximate")
        .when(F.col("trip_id") != F.col("main_trip_id"), "renamed")
        .otherwise("main")
    )
    return lookup_join(variants, main_variants, ["num_id"]).withColumn("label", label)


def detect_price_changes(snapshots: DataFrame) -> DataFrame:
    """Return every change in a listing's euro price between consecutive runs, skipping runs without a price.

    Listings are deduplicated to one price per run first, so each window partition has at most one row per run.
    """
    listing_key = ("trip_id", *ROUTE_KEY)
    priced = snapshots.filter(filled(*listing_key) & is_priced_in_euros())
    run_prices = keep_last(
        priced.select(
            *listing_key, *SIGHTING_ORDER, F.col("price_amount").alias("new_price")
        ),
        [*listing_key, *RUN_KEY],
        ["seq"],
    )
    window = Window.partitionBy(*listing_key).orderBy(*RUN_KEY)
    return (
        run_prices.withColumn("old_price", F.lag("new_price").over(window))
        .filter(F.col("new_price") != F.col("old_price"))
        .select(
            *listing_key,
            F.row_number().over(window).alias("change_no"),
            *RUN_KEY,
            "old_price",
            "new_price",
        )
    )


def count_by_lead_time(snapshots: DataFrame) -> DataFrame:
    """Count all snapshots and each trip's first snapshot, by origin and whole hours before departure."""
    lead_times = snapshots.filter(
        filled("num_id", "api_scrape_time", "start_date_time")
    ).select(
        "num_id",
        "api_scrape_time",
        "seq",
        "dept_num",
        hours_between(F.col("api_scrape_time"), F.col("start_date_time")).alias(
            "lead_hours"
        ),
    )
    group_key = ["dept_num", "lead_hours"]
    total_counts = lead_times.groupBy(*group_key).agg(
        F.count_distinct("seq").alias("sightings")
    )
    first_snapshots = keep_first(lead_times, ["num_id"], ["api_scrape_time", "seq"])
    first_counts = first_snapshots.groupBy(*group_key).agg(
        F.count("*").alias("first_sightings")
    )
    return total_counts.join(first_counts, group_key, "left").fillna(
        {"first_sightings": 0}
    )


def vanished_trips(
    snapshots: DataFrame, responses: DataFrame, parsed: DataFrame
) -> DataFrame:
    """Classify each trip missing from the latest run as ``departed``, ``deleted``, ``no_seats`` or ``unknown``.

    ``missed_at`` is the start time of the first run after the trip's last snapshot.
    """
    runs = snapshots.groupBy(*RUN_KEY).agg(F.min("api_scrape_time").alias("missed_at"))
    next_runs = with_previous(runs, [], RUN_KEY).select(
        "previous.poll_date", "previous.day_counter", "missed_at"
    )
    valid_snapshots = snapshots.filter(filled("trip_id", "num_id"))
    last_seen = keep_last(
        valid_snapshots.select("num_id", "trip_id", *SIGHTING_ORDER, "start_date_time"),
        ["num_id"],
        SIGHTING_ORDER,
    )

    response_flags = responses.select(
        "trip_id",
        (F.col("ride_code") == HTTP_NOT_FOUND).alias("is_gone"),
        (F.col("ride.seats.free") == 0).alias("is_full"),
    )
    trip_statuses = (
        union_by_name(
            [
                response_flags,
                parsed.select("trip_id", (F.col("seats_free") == 0).alias("is_full")),
            ]
        )
        .filter(F.col("is_gone") | F.col("is_full"))
        .groupBy("trip_id")
        .agg(
            F.when(F.bool_or("is_gone"), "deleted").otherwise("no_seats").alias("fate")
        )
    )
    departed = F.when(F.col("start_date_time") <= F.col("missed_at"), "departed")
    return lookup_join(
        last_seen.join(next_runs, list(RUN_KEY)), trip_statuses, ["trip_id"], "left"
    ).select(
        "num_id",
        "trip_id",
        *RUN_KEY,
        "missed_at",
        F.coalesce(departed, "fate", F.lit("unknown")).alias("reason"),
    )


def find_nearest_prefecture(snapshots: DataFrame, places: DataFrame) -> DataFrame:
    """Find the mainland place nearest to each listing's end coordinates, breaking ties by lowest department code."""
    geocoded_places = filter_mainland_places(places).filter(filled("lat_dd", "lon_dd"))
    candidates = geocoded_places.select(
        "dept_num", unit_vector("lat_dd", "lon_dd").alias("at")
    )
    sorted_candidates = sorted(collect_small(candidates, MAINLAND_CODE_LIMIT))

    keys = ("trip_id", "destination")
    coord_cols = ("end_latitude", "end_longitude")
    listings = snapshots.filter(filled(*keys, *coord_cols)).select(
        *keys, *coord_cols, *SIGHTING_ORDER
    )
    endpoints = (
        keep_last(listings, keys, SIGHTING_ORDER)
        .withColumn("end", unit_vector(*coord_cols))
        .select(*keys, "end.*")
    )
    nearest = F.get(array_literal(sorted_candidates, candidates.schema), "index")
    return with_nearest(
        endpoints, "xyz", [place.at for place in sorted_candidates], "index"
    ).select(
        *keys,
        nearest["dept_num"].alias("nearest_dept"),
        great_circle_km(nearest["at"], F.struct(*"xyz")).alias("distance_km"),
        (nearest["dept_num"] != F.col("destination")).alias("is_misfiled"),
    )

"""Analyze fetched rides and their bookings, and compare them with search snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.lists import filled_length, length, or_empty
from ridelake.functions.paths import dates_in_name
from ridelake.functions.text import stated_gender
from ridelake.functions.times import local_time
from ridelake.operators.keyed import filled, keep_last, lookup_join, salted_lookup_join
from ridelake.operators.ordering import with_previous
from ridelake.operators.people import RIDE_ORDER, get_latest_rides, filter_result_files
from ridelake.operators.places import ROUTE_KEY
from ridelake.operators.snapshots import (
    SIGHTING_ORDER,
    build_daily_worklist,
    is_priced_in_euros,
)


def price_change_after_booking(parsed: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Flag whether each booked trip's euro price changed after the first fetch that showed a passenger.

    ``changed_after`` is null unless the trip has priced snapshots both before and after that fetch.
    """
    booked_trips = (
        parsed.filter(filled("trip_id") & (filled_length("passengers") > 0))
        .groupBy("trip_id")
        .agg(local_time(F.min("web_scrape_time")).alias("booked_by"))
    )
    priced = snapshots.filter(
        filled("trip_id", "api_scrape_time") & is_priced_in_euros()
    )
    is_later = F.col("is_later")
    prices = (
        salted_lookup_join(
            priced.select("trip_id", "api_scrape_time", "seq", "price_amount"),
            booked_trips,
            ["trip_id"],
        )
        .distinct()
        .groupBy(
            "trip_id",
            (F.col("api_scrape_time") > F.col("booked_by")).alias("is_later"),
            "price_amount",
        )
        .agg(
            F.count("*").alias("sightings"),
            F.max(F.struct("api_scrape_time", "seq")).alias("last_seen"),
        )
    )
    booked_price = F.max_by("price_amount", F.when(~is_later, F.col("last_seen")))
    later_price = F.when(is_later, F.col("price_amount"))
    trip_stats = prices.groupBy("trip_id").agg(
        F.count_if(~is_later).alias("prices_before"),
        booked_price.alias("booked_price"),
        F.sum(F.when(is_later, F.col("sightings"))).alias("sightings_after"),
        (
            (F.min(later_price) != booked_price) | (F.max(later_price) != booked_price)
        ).alias("changed_after"),
    )
    return booked_trips.join(trip_stats, "trip_id", "left").fillna(
        0, ["prices_before", "sightings_after"]
    )


def passenger_order_check(parsed: DataFrame) -> DataFrame:
    """Classify each passenger list as ``same``, ``appended`` or ``changed`` relative to the trip's previous fetch."""
    rides = parsed.filter(filled("trip_id")).select(
        "trip_id", *RIDE_ORDER, or_empty(F.array_compact("passengers.id")).alias("ids")
    )
    old, new = F.col("previous.ids"), F.col("ids")
    change_type = (
        F.when(new == old, "same")
        .when(F.slice(new, 1, length(old)) == old, "appended")
        .otherwise("changed")
    )
    return with_previous(rides, ["trip_id"], RIDE_ORDER).select(
        "seq",
        F.col("previous.seq").alias("previous_seq"),
        "trip_id",
        length(old).alias("old_count"),
        length(new).alias("new_count"),
        change_type.alias("verdict"),
    )


def build_booking_timeline(parsed: DataFrame) -> DataFrame:
    """Return when each passenger was first and last seen on a trip, since the site does not expose booking times.

    ``joined_later`` flags passengers missing from the trip's first fetch; ``has_left``, those missing from its last.
    """
    rides = parsed.filter(filled("trip_id"))
    sort_key = F.struct(*RIDE_ORDER)
    trip_bounds = rides.groupBy("trip_id").agg(
        F.min(sort_key).alias("first_fetch"), F.max(sort_key).alias("last_fetch")
    )
    passenger_bounds = (
        rides.select(
            "trip_id", *RIDE_ORDER, F.explode("passengers.id").alias("person_id")
        )
        .filter(filled("person_id"))
        .groupBy("trip_id", "person_id")
        .agg(F.min(sort_key).alias("first"), F.max(sort_key).alias("last"))
    )
    return lookup_join(passenger_bounds, trip_bounds, ["trip_id"]).select(
        "trip_id",
        "person_id",
        local_time("first.web_scrape_time").alias("first_seen"),
        local_time("last.web_scrape_time").alias("last_seen"),
        (F.col("first") > F.col("first_fetch")).alias("joined_later"),
        (F.col("last") < F.col("last_fetch")).alias("has_left"),
    )


def research_table(parsed: DataFrame, snapshots: DataFrame) -> DataFrame:
    """As-of join each trip's latest ride to its last snapshot at or before that fetch, with nulls if there is none."""
    rides = get_latest_rides(
        parsed.select(
            "trip_id",
            *RIDE_ORDER,
            local_time("web_scrape_time").alias("fetched_at"),
            "driver_id",
            "seats_total",
            filled_length("passengers").alias("passenger_count"),
            filled_length("ratings").alias("rating_count"),
        )
    )
    # Compute the cutoffs from two scalar columns so the array columns are scanned only once.
    cutoffs = (
        parsed.filter(filled("trip_id"))
        .groupBy("trip_id")
        .agg(local_time(F.max("web_scrape_time")).alias("cut_off"))
    )
    prior_snapshots = salted_lookup_join(
        snapshots.filter(filled("trip_id")), cutoffs, ["trip_id"]
    ).filter(F.col("api_scrape_time") <= F.col("cut_off"))
    listings = prior_snapshots.select(
        "trip_id",
        "api_scrape_time",
        F.col("seq").alias("snapshot_seq"),
        *ROUTE_KEY,
        "start_date_time",
        "price_amount",
        "price_currency",
    )
    latest_listings = keep_last(
        listings, ["trip_id"], ["api_scrape_time", "snapshot_seq"]
    )
    return rides.join(latest_listings, "trip_id", "left").drop(
        *RIDE_ORDER, "api_scrape_time"
    )


def worklist_coverage(snapshots: DataFrame, parsed: DataFrame) -> DataFrame:
    """Compute, per day and origin, the fraction of worklist trips found in a parsed file with that date in its name."""
    worklist = build_daily_worklist(
        snapshots.select(
            *SIGHTING_ORDER, "num_id", "trip_id", "dept_num", "start_date_time"
        )
    )
    covered_trips = filter_result_files(parsed).select(
        "trip_id",
        F.explode_outer(dates_in_name("file_path")).alias("day"),
        F.lit(True).alias("is_covered"),
    )
    worklist_with_day = worklist.withColumn("day", F.col("poll_date").cast("string"))
    return (
        lookup_join(
            worklist_with_day, covered_trips.distinct(), ["trip_id", "day"], "left"
        )
        .groupBy("poll_date", "dept_num")
        .agg(
            F.count("*").alias("worklist_trips"),
            F.count("is_covered").alias("covered_trips"),
        )
        .withColumn("coverage", F.col("covered_trips") / F.col("worklist_trips"))
    )


def gender_mix(parsed: DataFrame) -> DataFrame:
    """Count bookings on each trip's latest ride by stated gender, with their ``share`` within each driver gender."""
    genders = F.array_compact("passengers")["gender"].alias("genders")
    counts = (
        get_latest_rides(
            parsed.select("trip_id", *RIDE_ORDER, "driver_gender", genders)
        )
        .select("driver_gender", F.explode("genders").alias("passenger_gender"))
        .groupBy(
            *(
                stated_gender(name).alias(name)
                for name in ("driver_gender", "passenger_gender")
            )
        )
        .agg(F.count("*").alias("bookings"))
    )
    return counts.withColumn(
        "share",
        F.col("bookings") / F.sum("bookings").over(Window.partitionBy("driver_gender")),
    )

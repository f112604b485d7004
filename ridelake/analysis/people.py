"""Profiles and graph analyses of drivers, passengers and reviewers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.analysis.routes import HLL_PRECISION
from ridelake.functions.lists import filled_length, mean, or_empty
from ridelake.functions.times import local_time
from ridelake.operators.graphs import connected_components, page_rank
from ridelake.operators.keyed import filled
from ridelake.operators.people import (
    APPEARANCE_ORDER,
    RIDE_ORDER,
    appearances,
    get_latest_rides,
)


def driver_activity(parsed: DataFrame) -> DataFrame:
    """Aggregate trips, bookings, seat fill rate and latest ratings per driver, using each trip's latest ride."""
    ratings = F.struct(
        filled_length("ratings").cast("long").alias("rating_count"),
        mean("ratings.stars").alias("mean_stars"),
    )
    rides = get_latest_rides(
        parsed.select(
            "trip_id",
            *RIDE_ORDER,
            "driver_id",
            "seats_total",
            F.col("passengers.id").alias("passenger_ids"),
            filled_length("passengers").alias("bookings"),
            ratings.alias("ratings"),
        )
    ).filter(filled("driver_id"))

    def sum_if_has_seats(col_name: str) -> Column:
        return F.sum(F.when(F.col("seats_total") > 0, F.col(col_name)))

    totals = rides.groupBy("driver_id").agg(
        F.count("*").alias("trips"),
        F.sum("bookings").alias("bookings"),
        (sum_if_has_seats("bookings") / sum_if_has_seats("seats_total")).alias(
            "fill_rate"
        ),
        F.max_by("ratings", F.struct(*RIDE_ORDER)).alias("ratings"),
    )
    passenger_counts = (
        rides.select(
            "driver_id", F.explode_outer("passenger_ids").alias("passenger_id")
        )
        .groupBy("driver_id")
        .agg(F.count_distinct("passenger_id").alias("distinct_passengers"))
    )
    return totals.join(passenger_counts, "driver_id").select(
        "driver_id",
        "trips",
        "bookings",
        "distinct_passengers",
        "fill_rate",
        "ratings.*",
    )


def people_directory(parsed: DataFrame) -> DataFrame:
    """Return one row per person with appearance counts by role and the latest non-null value of each profile field."""
    role_by_column = {
        "as_driver": "drivers",
        "as_passenger": "passengers",
        "as_reviewer": "ratings",
    }

    def get_latest_non_null(col_name: str) -> Column:
        return F.max_by(
            col_name, F.when(filled(col_name), F.struct(*APPEARANCE_ORDER))
        ).alias(col_name)

    return (
        appearances(parsed)
        .groupBy("person_id")
        .agg(
            *(
                F.count_if(F.col("role") == role).alias(name)
                for name, role in role_by_column.items()
            ),
            *map(get_latest_non_null, ("display_name", "gender", "thumbnail")),
            F.min("web_scrape_time").alias("first_seen"),
            F.max("web_scrape_time").alias("last_seen"),
        )
    )


def _participant_ids() -> Column:
    return F.concat(F.array("driver_id"), or_empty("passengers.id"))


def find_rider_components(parsed: DataFrame) -> DataFrame:
    """Find the connected components of drivers and passengers linked by shared rides.

    Linking every participant of a ride to one of them yields the same components as linking all pairs.
    """
    rides = parsed.select(
        F.array_compact(_participant_ids()).alias("people")
    ).withColumn("source", F.get("people", 0))
    edges = rides.select("source", F.explode("people").alias("target"))
    return connected_components(edges).toDF("person_id", "network_id", "network_size")


def compute_review_pagerank(
    parsed: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank on the reviewer-to-driver graph, giving more weight to reviews from well-reviewed people."""
    reviews = parsed.select(
        F.explode("ratings.sender_uuid").alias("source"),
        F.col("driver_id").alias("target"),
    )
    edges = reviews.filter(F.col("source") != F.col("target")).distinct()
    return page_rank(edges, iterations, damping).toDF("person_id", "reviewers", "score")


def estimate_user_growth(parsed: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct user counts by fetch date."""
    person_ids = F.concat(_participant_ids(), or_empty("ratings.sender_uuid"))
    daily_sketches = (
        parsed.select(
            F.to_date(local_time("web_scrape_time")).alias("fetch_date"),
            person_ids.alias("people"),
        )
        .select("fetch_date", F.posexplode_outer("people").alias("pos", "person_id"))
        .groupBy("fetch_date")
        .agg(
            # Position 0 always holds the driver id, even if null, so this counts each ride once.
            F.count_if(F.col("pos") == 0).alias("rides"),
            F.hll_sketch_agg(
                F.when(filled("person_id"), F.xxhash64("person_id")), HLL_PRECISION
            ).alias("sketch"),
        )
    )
    # This unpartitioned window holds only one sketch per day, regardless of the number of rides.
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("fetch_date"))
    return daily_sketches.select(
        "fetch_date",
        "rides",
        F.hll_sketch_estimate("sketch").alias("approx_people"),
        F.hll_sketch_estimate(cumulative_sketch).alias("approx_people_so_far"),
    )

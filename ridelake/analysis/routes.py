"""Route-level metrics from search results: listing churn, supply, prices and trip counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.operators.keyed import filled, keep_last, union_by_name, summarise_values
from ridelake.operators.ordering import with_position
from ridelake.operators.places import ROUTE_KEY
from ridelake.operators.searches import RUN_KEY, get_distinct_runs
from ridelake.operators.snapshots import SIGHTING_ORDER, is_priced_in_euros

# HyperLogLog with 2**14 registers takes at most 16 KB and has a standard error of 0.8%.
HLL_PRECISION = 14


def _collect_runs_by_key(
    snapshots: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return all runs with a sequential ``run`` index, and the set of ``runs`` in which each key appears.

    Each set is bounded by the total number of runs, regardless of how many snapshots the key has.
    """
    indexed_runs = with_position(get_distinct_runs(snapshots), RUN_KEY, "run")
    indexed_snapshots = snapshots.filter(filled(*keys)).join(
        indexed_runs, list(RUN_KEY)
    )
    return indexed_runs, indexed_snapshots.groupBy(*keys).agg(
        F.collect_set("run").alias("runs")
    )


def run_to_run_changes(snapshots: DataFrame) -> DataFrame:
    """Count trips ``added``, ``kept`` and ``dropped`` per route and run, relative to the previous run."""
    indexed_runs, runs_by_trip = _collect_runs_by_key(snapshots, [*ROUTE_KEY, "num_id"])
    affected_runs = F.array_union("runs", F.transform("runs", lambda run: run + 1))
    in_current, in_previous = (
        F.array_contains("runs", F.col("run") - offset) for offset in (0, 1)
    )
    changes = {
        "added": in_current & ~in_previous,
        "kept": in_current & in_previous,
        "dropped": ~in_current & in_previous,
    }
    return (
        runs_by_trip.withColumn("run", F.explode_outer(affected_runs))
        .filter(F.col("run") > 0)
        .groupBy("run", *ROUTE_KEY)
        .agg(
            *(F.count_if(condition).alias(name) for name, condition in changes.items())
        )
        .join(indexed_runs, "run")
        .select(*RUN_KEY, *ROUTE_KEY, *changes)
    )


def find_listing_gaps(snapshots: DataFrame) -> DataFrame:
    """Find gaps where a trip was missing from all routes for one or more runs, with the run in which it reappeared."""
    indexed_runs, runs_by_trip = _collect_runs_by_key(snapshots, ["num_id"])
    runs = F.col("runs")
    gaps = F.transform(
        runs,
        lambda run, index: F.struct(
            run.alias("run"), (run - F.get(runs, index - 1) - 1).alias("runs_missed")
        ),
    )
    return (
        runs_by_trip.withColumn("runs", F.sort_array(runs))
        .select("num_id", F.inline_outer(gaps))
        .filter(F.col("runs_missed") > 0)
        .join(indexed_runs, "run")
        .select("num_id", *RUN_KEY, "runs_missed")
    )


def aggregate_daily_supply(snapshots: DataFrame) -> DataFrame:
    """Aggregate trip counts and positive euro prices per route and departure date, using the latest snapshots."""
    price = F.when(
        is_priced_in_euros() & (F.col("price_amount") > 0), F.col("price_amount")
    )
    valid_snapshots = snapshots.filter(
        filled("trip_id", "num_id", "destination")
    ).select(
        "num_id",
        *ROUTE_KEY,
        *SIGHTING_ORDER,
        F.to_date("start_date_time").alias("departure_date"),
        price.alias("price"),
    )
    latest_listings = keep_last(
        valid_snapshots, ["num_id", *ROUTE_KEY], SIGHTING_ORDER
    ).filter(filled("departure_date"))
    return summarise_values(
        latest_listings, [*ROUTE_KEY, "departure_date"], "price"
    ).withColumnsRenamed(
        {
            "rows": "trips",
            "filled": "priced_trips",
            "lowest": "min_price",
            "median": "median_price",
            "highest": "max_price",
        }
    )


def exclusive_trips(snapshots: DataFrame) -> DataFrame:
    """Count each route's ``exclusive_trips``: trips that appear on no other route. Routes with none are omitted."""
    route_cols = [F.min(name).alias(name) for name in ROUTE_KEY]
    is_exclusive = (F.min("dept_num") == F.max("dept_num")) & (
        F.min("destination") == F.max("destination")
    )
    trips = (
        snapshots.filter(filled("destination", "num_id"))
        .groupBy("num_id")
        .agg(*route_cols, is_exclusive.alias("alone"))
    )
    return (
        trips.filter("alone")
        .groupBy(*ROUTE_KEY)
        .agg(F.count("*").alias("exclusive_trips"))
    )


def rank_routes_by_exclusive_trips(snapshots: DataFrame) -> DataFrame:
    """Rank routes by descending exclusive trip count; dropping the lowest-ranked route loses the fewest trips."""
    route_snapshots = snapshots.filter(filled("destination"))
    route_runs = route_snapshots.groupBy(*ROUTE_KEY, *RUN_KEY).agg(
        (F.count("trip_id") == 0).alias("is_empty")
    )
    route_trips = (
        route_snapshots.filter(filled("num_id")).select(*ROUTE_KEY, "num_id").distinct()
    )
    counts = (
        union_by_name([route_runs, route_trips, exclusive_trips(snapshots)])
        .groupBy(*ROUTE_KEY)
        .agg(
            F.count("is_empty").alias("runs_seen"),
            F.count_if("is_empty").alias("empty_runs"),
            F.count("num_id").alias("trips"),
            F.coalesce(F.sum("exclusive_trips"), F.lit(0)).alias("exclusive_trips"),
        )
    )
    ranked = with_position(
        counts, [F.desc("exclusive_trips"), *ROUTE_KEY], "yield_rank"
    )
    return ranked.withColumn("yield_rank", (F.col("yield_rank") + 1).cast("int"))


def estimate_price_quantiles(
    snapshots: DataFrame,
    percentiles: Sequence[int] = (10, 50, 90),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate quantiles of each route's positive euro prices over all snapshots, as ``p<percentile>`` columns."""
    priced = snapshots.filter(
        filled("trip_id", "destination")
        & is_priced_in_euros()
        & (F.col("price_amount") > 0)
    )
    quantiles = F.percentile_approx(
        "price_amount", [p / 100 for p in percentiles], round(1 / rank_error)
    )
    return (
        priced.select(*ROUTE_KEY, "seq", "price_amount")
        .distinct()
        .groupBy(*ROUTE_KEY)
        .agg(
            F.count("*").alias("sightings"),
            *(quantiles[i].alias(f"p{p}") for i, p in enumerate(percentiles)),
        )
    )


def build_daily_trip_sketches(snapshots: DataFrame) -> DataFrame:
    """Build a fixed-size HyperLogLog ``sketch`` of the distinct trips per route and poll date."""
    valid_snapshots = snapshots.filter(filled("num_id", "destination"))
    return valid_snapshots.groupBy("poll_date", *ROUTE_KEY).agg(
        F.hll_sketch_agg("num_id", HLL_PRECISION).alias("sketch")
    )


def estimate_trip_counts(sketches: DataFrame) -> DataFrame:
    """Merge any set of daily sketches to estimate distinct trips at the ``route``, ``origin`` and ``all`` levels."""
    level = F.array(F.lit("route"), F.lit("origin"), F.lit("all"))[
        F.bit_count(F.grouping_id())
    ]
    estimates = sketches.rollup(*ROUTE_KEY).agg(
        level.alias("level"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_trips"),
    )
    return estimates.select("level", *ROUTE_KEY, "approx_trips")

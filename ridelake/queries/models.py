"""Queries that train models with the most recent days held out, then score all days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.models.deletion import (
    label_listings,
    score_deletion_risk,
    train_deletion_model,
)
from ridelake.models.features import is_holdout_day
from ridelake.models.price import get_first_offers, score_prices, train_price_model
from ridelake.models.zones import assign_pickup_zones
from ridelake.scratch import materialize, scratch_path
from ridelake.sources.tables import read_table


def price_model(spark: SparkSession, landing: str, held_out_days: int = 5) -> DataFrame:
    """Return each listing's first price and the price predicted from its distance, route and departure time."""
    snapshots = read_table(spark, landing, "trip_snapshots")
    is_holdout = is_holdout_day(snapshots, "poll_date", held_out_days)
    offers = materialize(get_first_offers(snapshots))
    model_path = scratch_path(spark, "price-model")
    train_price_model(offers.filter(~is_holdout), model_path)
    return score_prices(offers, model_path).select(
        "trip_id", is_holdout.alias("held_out"), "price_amount", "predicted_price"
    )


def trip_deletion_model(
    spark: SparkSession, landing: str, held_out_days: int = 2
) -> DataFrame:
    """Return each requested trip's deletion label and the risk predicted from search data alone."""
    listings = materialize(
        label_listings(
            read_table(spark, landing, "trip_snapshots"),
            read_table(spark, landing, "detail_responses"),
        )
    )
    is_holdout = is_holdout_day(listings, "run_date", held_out_days)
    model_path = scratch_path(spark, "deletion-model")
    train_deletion_model(listings.filter(~is_holdout), model_path)
    return score_deletion_risk(listings, model_path).select(
        "run_date", "trip_id", is_holdout.alias("held_out"), "was_deleted", "risk"
    )


def pickup_clusters(spark: SparkSession, landing: str) -> DataFrame:
    """Assign each departure point to a pickup zone."""
    return assign_pickup_zones(read_table(spark, landing, "trip_snapshots"))

"""Predict the expected price of a listing, as a baseline for later offers.

A linear model regresses log price per kilometre on distance, weekday and time of day. Each route's mean
residual is shrunk towards zero and stored as that route's premium.
"""

from __future__ import annotations

import math

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.models.features import (
    TYPICAL_EUR_PER_KM,
    FeatureScale,
    assemble_feature_vector,
    one_hot_encode,
    distance_km,
    fit_scales,
    load_model_params,
    save_model_params,
    encode_time_of_day,
    add_prior_examples,
)
from ridelake.operators.keyed import filled, keep_first, lookup_join
from ridelake.operators.places import ROUTE_KEY
from ridelake.operators.snapshots import SIGHTING_ORDER, is_priced_in_euros
from ridelake.schemas import DOUBLE, INT, record

# A price per kilometre that differs from the median by more than this factor is treated as a data entry error.
OUTLIER_FACTOR = 10

# Shrinkage pseudo-count: a route's premium is computed as if it had this many extra listings with zero residual.
ROUTE_PRIOR_LISTINGS = 50

_ROUTE_PREMIUMS_SCHEMA = record(dept_num=INT, destination=INT, premium=DOUBLE)


def get_first_offers(snapshots: DataFrame) -> DataFrame:
    """Return the earliest snapshot per ``trip_id`` that has a start time and a positive distance and euro price."""
    valid_snapshots = snapshots.filter(
        filled("trip_id", "start_date_time")
        & is_priced_in_euros()
        & (F.col("price_amount") > 0)
        & (F.col("distance_in_meters") > 0)
    )
    offers = valid_snapshots.select(
        "trip_id",
        *SIGHTING_ORDER,
        *ROUTE_KEY,
        "start_date_time",
        "distance_in_meters",
        "price_amount",
    )
    return keep_first(offers, ["trip_id"], SIGHTING_ORDER)


def _build_features(distance_scale: FeatureScale) -> list[Column]:
    log_distance = distance_scale.centre(F.log(distance_km()))
    return [
        log_distance,
        log_distance**2,
        *one_hot_encode(F.weekday("start_date_time"), range(1, 7)),
        *encode_time_of_day(),
    ]


def train_price_model(offers: DataFrame, path: str) -> None:
    """Fit the price model to the offers and save it under ``path``, which must not exist yet."""
    (distance_scale,) = fit_scales(offers, F.log(distance_km()))
    save_model_params(offers.sparkSession, path, *distance_scale)
    features = _build_features(distance_scale)
    examples = offers.withColumns(
        {
            "label": F.log(F.col("price_amount") / distance_km()),
            "features": assemble_feature_vector(features),
        }
    )
    # Rounded log values have low cardinality, which keeps the exact median cheap at any row count.
    median = examples.agg(F.median(F.rint(F.col("label") * 100)) / 100).first()[0]
    baseline = math.log(TYPICAL_EUR_PER_KM) if median is None else median
    inliers = examples.filter(
        F.abs(F.col("label") - baseline) <= math.log(OUTLIER_FACTOR)
    )

    model = LinearRegression(solver="normal", regParam=0.005).fit(
        add_prior_examples(inliers, len(features), [baseline])
    )
    residual_sum = F.sum(F.col("label") - F.col("prediction"))
    premium = (residual_sum / (F.count("*") + ROUTE_PRIOR_LISTINGS)).alias("premium")
    model.transform(inliers).groupBy(*ROUTE_KEY).agg(premium).write.parquet(
        f"{path}/route_premiums"
    )
    model.save(f"{path}/regression")


def score_prices(offers: DataFrame, path: str) -> DataFrame:
    """Add ``predicted_price`` from the model saved under ``path``. The offers' actual prices are not used."""
    model = LinearRegressionModel.load(f"{path}/regression")
    premiums = offers.sparkSession.read.schema(_ROUTE_PREMIUMS_SCHEMA).parquet(
        f"{path}/route_premiums"
    )
    features = assemble_feature_vector(
        _build_features(FeatureScale(*load_model_params(offers.sparkSession, path)))
    )
    scored = model.transform(
        lookup_join(offers, premiums, ROUTE_KEY, "left").withColumn(
            "features", features
        )
    )
    price = distance_km() * F.exp(
        F.col("prediction") + F.coalesce("premium", F.lit(0.0))
    )
    return scored.select(*offers.columns, F.round(price, 2).alias("predicted_price"))

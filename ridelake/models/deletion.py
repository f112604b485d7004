"""Predict whether a trip will be deleted before its details are fetched, to prioritise high-risk trips."""

from __future__ import annotations

from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.models.features import (
    FeatureScale,
    assemble_feature_vector,
    distance_km,
    fit_scales,
    load_model_params,
    save_model_params,
    encode_time_of_day,
    add_prior_examples,
)
from ridelake.operators.attempts import (
    MIN_HTTP_ERROR_CODE,
    HTTP_NOT_FOUND,
    RUN_TRIP_KEY,
)
from ridelake.operators.bounded import build_range_filter
from ridelake.operators.keyed import keep_last
from ridelake.operators.snapshots import drop_null_trips


def get_daily_listings(snapshots: DataFrame) -> DataFrame:
    """Return the latest snapshot per ``trip_id`` and day, which is the model's only source of features."""
    listings = drop_null_trips(snapshots).select(
        F.col("poll_date").alias("run_date"),
        "trip_id",
        "day_counter",
        "seq",
        "start_date_time",
        "distance_in_meters",
        "price_amount",
    )
    return keep_last(listings, RUN_TRIP_KEY, ["day_counter", "seq"])


def label_listings(snapshots: DataFrame, responses: DataFrame) -> DataFrame:
    """Return listings whose ride request succeeded or returned 404 that day, labelled with ``was_deleted``."""
    code = F.col("ride_code")
    conclusive = responses.filter(
        (code == HTTP_NOT_FOUND) | (code < MIN_HTTP_ERROR_CODE)
    )
    labels = conclusive.groupBy(*RUN_TRIP_KEY).agg(
        F.bool_or(code == HTTP_NOT_FOUND).alias("was_deleted")
    )
    in_date_range = snapshots.filter(
        build_range_filter(
            conclusive.select(F.col("run_date").alias("poll_date")), "poll_date"
        )
    )
    return get_daily_listings(in_date_range).join(labels, list(RUN_TRIP_KEY))


def _log_price_residual(distance_scale: FeatureScale, slope: float) -> Column:
    """Return the log price minus the component explained by log distance."""
    return F.log("price_amount") - slope * (F.log(distance_km()) - distance_scale.usual)


def _build_features(
    distance_scale: FeatureScale, slope: float, residual_scale: FeatureScale
) -> list[Column]:
    return [
        residual_scale.centre(_log_price_residual(distance_scale, slope)),
        distance_scale.centre(F.log(distance_km())),
        *encode_time_of_day(),
    ]


def train_deletion_model(listings: DataFrame, path: str) -> None:
    """Fit a logistic regression to labelled listings and save it under ``path``, which must not exist yet.

    The price-distance slope and the feature scales are fitted on the same listings.
    """
    log_price = F.log("price_amount")
    log_distance = F.log(distance_km())
    distance_scale, rate_scale = fit_scales(
        listings, log_distance, log_price - log_distance
    )
    inliers = listings.filter(
        (log_price - log_distance).between(rate_scale.lowest, rate_scale.highest)
    )
    slope = round(
        inliers.agg(F.regr_slope(log_price, log_distance)).first()[0] or 0.0, 6
    )
    (residual_scale,) = fit_scales(listings, _log_price_residual(distance_scale, slope))
    save_model_params(
        listings.sparkSession, path, distance_scale, slope, residual_scale
    )

    features = _build_features(distance_scale, slope, residual_scale)
    examples = listings.withColumns(
        {
            "label": F.col("was_deleted").cast("double"),
            "features": assemble_feature_vector(features),
        }
    )
    train_df = add_prior_examples(examples, len(features), [0.0, 1.0]).persist()
    try:
        GeneralizedLinearRegression(family="binomial", regParam=0.01).fit(
            train_df
        ).save(f"{path}/regression")
    finally:
        train_df.unpersist()


def score_deletion_risk(listings: DataFrame, path: str) -> DataFrame:
    """Add ``risk``, the probability of deletion, from the model saved under ``path``."""
    distance_params, slope, residual_params = load_model_params(
        listings.sparkSession, path
    )
    features = assemble_feature_vector(
        _build_features(
            FeatureScale(*distance_params), slope, FeatureScale(*residual_params)
        )
    )
    model = GeneralizedLinearRegressionModel.load(f"{path}/regression")
    scored = model.transform(listings.withColumn("features", features))
    return scored.select(*listings.columns, F.round("prediction", 6).alias("risk"))

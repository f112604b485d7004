"""Feature engineering helpers shared by the listing models."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators.bounded import distinct_values
from ridelake.sources.folders import Location

# Approximate fare used as a fallback when there is no training data.
TYPICAL_EUR_PER_KM = 0.06


class FeatureScale(NamedTuple):
    """A feature's median and clipping bounds (Tukey's outer fences), fitted on the training data."""

    lowest: float
    usual: float
    highest: float

    def centre(self, value: Column) -> Column:
        """Clip the value so that outliers cannot dominate, then subtract the median. Nulls are preserved."""
        clipped = (
            F.when(value < self.lowest, self.lowest)
            .when(value > self.highest, self.highest)
            .otherwise(value)
        )
        return clipped - self.usual


def fit_scales(train_df: DataFrame, *log_features: Column) -> list[FeatureScale]:
    """Fit a scale per feature. Rounded log values have low cardinality, so exact quartiles stay cheap at any size."""
    stats = train_df.agg(
        *(
            F.percentile(F.rint(value * 100) / 100, [0.25, 0.5, 0.75])
            for value in log_features
        )
    ).first()
    quartiles = (values or (0.0, 0.0, 0.0) for values in stats)
    return [
        FeatureScale(q1 - 3 * (q3 - q1), median, q3 + 3 * (q3 - q1))
        for q1, median, q3 in quartiles
    ]


def save_model_params(spark: SparkSession, path: str, *params: object) -> None:
    """Save fitted parameters as JSON alongside the model under ``path``."""
    (Location(spark, path) / "settings.json").write_text(json.dumps(params))


def load_model_params(spark: SparkSession, path: str) -> list:
    """Load the parameters written by :func:`save_model_params`."""
    with (Location(spark, path) / "settings.json").lines() as lines:
        return json.loads("".join(lines))


def is_holdout_day(df: DataFrame, day_column: str, holdout_days: int) -> Column:
    """Return whether a row falls on one of the latest ``holdout_days`` dates in ``df``, held out from training."""
    return F.col(day_column).isin(distinct_values(df, day_column)[::-1][:holdout_days])


def distance_km() -> Column:
    """Return a listing's distance in kilometres, or null if it is not positive."""
    return F.when(F.col("distance_in_meters") > 0, F.col("distance_in_meters") / 1000)


def one_hot_encode(value: Column, levels: Iterable[int]) -> list[Column]:
    """Return one boolean indicator column per level."""
    return [value == level for level in levels]


def encode_time_of_day() -> list[Column]:
    """One-hot encode the departure time in three-hour buckets, with 00:00-06:00 as the reference category."""
    return one_hot_encode(F.floor(F.hour("start_date_time") / 3), range(2, 8))


def assemble_feature_vector(features: Sequence[Column]) -> Column:
    """Assemble the features into a Spark ML vector, imputing nulls with zero (the baseline value)."""
    return array_to_vector(
        F.array(*(F.coalesce(value.cast("double"), F.lit(0.0)) for value in features))
    )


def add_prior_examples(
    train_df: DataFrame, num_features: int, labels: Sequence[float]
) -> DataFrame:
    """Add one zero-vector example per label, so that fitting succeeds even on empty or single-class data."""
    single_row = train_df.sparkSession.range(1, numPartitions=1)
    prior = single_row.select(
        assemble_feature_vector([F.lit(0)] * num_features),
        F.explode(F.lit(list(labels))),
    )
    return train_df.select("features", "label").union(prior)

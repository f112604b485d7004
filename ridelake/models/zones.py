"""Cluster departure points into pickup zones by coordinates, regardless of city name."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ridelake.functions.lists import array_literal
from ridelake.models.features import assemble_feature_vector
from ridelake.operators.bounded import collect_small
from ridelake.operators.keyed import filled
from ridelake.operators.nearest import with_nearest
from ridelake.schemas import DOUBLE
from ridelake.scratch import materialize

COORDINATE_COLUMNS = ("latitude", "longitude")

_POINTS_PER_TASK = 500_000
_MIN_TASKS = 4


def assign_pickup_zones(
    snapshots: DataFrame, max_zones: int = 20, seed: int = 42
) -> DataFrame:
    """Cluster departure points, weighted by distinct ``trips``, and assign each to the nearest zone centroid."""
    points = materialize(
        snapshots.filter(filled("trip_id", "start_latitude", "start_longitude"))
        .groupBy(*(F.col(f"start_{axis}").alias(axis) for axis in COORDINATE_COLUMNS))
        .agg(F.count_distinct("trip_id").alias("trips"))
    )
    point_count = points.count()
    if point_count <= max_zones:
        centroids = sorted(
            map(tuple, collect_small(points.select(*COORDINATE_COLUMNS), max_zones))
        )
    else:
        fitted_centroids = _fit_centroids(points, point_count, max_zones, seed)
        # K-means can produce empty clusters; drop them to keep the zone ids contiguous.
        assigned_ids = collect_small(
            with_nearest(points, COORDINATE_COLUMNS, fitted_centroids, "zone_id")
            .select("zone_id")
            .distinct(),
            max_zones,
        )
        centroids = sorted(fitted_centroids[index] for (index,) in assigned_ids)
    centroid = array_literal(centroids, ArrayType(DOUBLE))[F.col("zone_id")]
    assignments = with_nearest(points, COORDINATE_COLUMNS, centroids, "zone_id")
    return assignments.withColumns(
        {
            f"centre_{axis}": centroid[index]
            for index, axis in enumerate(COORDINATE_COLUMNS)
        }
    )


def _fit_centroids(
    points: DataFrame, point_count: int, num_zones: int, seed: int
) -> list[tuple[float, float]]:
    # K-means initialisation samples each partition. Partition and sort deterministically for reproducible results.
    num_partitions = _MIN_TASKS + point_count // _POINTS_PER_TASK
    partitioned = (
        points.dropna()
        .repartition(num_partitions, *COORDINATE_COLUMNS)
        .sortWithinPartitions(*COORDINATE_COLUMNS)
    )
    train_df = partitioned.withColumn(
        "features",
        assemble_feature_vector([F.col(axis) for axis in COORDINATE_COLUMNS]),
    )
    model = KMeans(k=num_zones, seed=seed, weightCol="trips", tol=1e-3).fit(train_df)
    return sorted(
        (round(float(lat), 6), round(float(lon), 6))
        for lat, lon in model.clusterCenters()
    )

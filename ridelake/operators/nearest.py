"""Nearest-neighbour search over a small, fixed set of points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.lists import array_literal
from ridelake.schemas import DOUBLE, record


def with_nearest(
    df: DataFrame,
    axes: Sequence[str],
    candidates: Sequence[Sequence[float]],
    output_col: str,
) -> DataFrame:
    """Add the index of each row's nearest candidate by Euclidean distance, breaking ties by lowest index.

    Candidates are inlined as literals, which avoids a join and row fan-out.
    """
    point_type = record(**dict.fromkeys(axes, DOUBLE))
    points = array_literal(
        (
            dict(zip(axes, map(float, candidate), strict=True))
            for candidate in candidates
        ),
        point_type,
    )

    def squared_distance(point: Column) -> Column:
        return sum(
            (F.col(axis) - point[axis]) * (F.col(axis) - point[axis]) for axis in axes
        )

    nearest_index = F.array_position("_distances", F.array_min("_distances")) - 1
    with_distances = df.withColumn("_distances", F.transform(points, squared_distance))
    return with_distances.withColumn(output_col, nearest_index.cast("int")).drop(
        "_distances"
    )

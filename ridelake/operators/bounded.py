"""Bounded collect helpers. All collection to the driver goes through these; they check size and never truncate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

# Enough for five runs a day over five centuries, or for one row per task of a very large shuffle.
MAX_SMALL_ROWS = 1_000_000
MAX_BROADCAST_ROWS = 100_000


def collect_small(frame: DataFrame, max_rows: int = MAX_SMALL_ROWS) -> list[Row]:
    """Collect a DataFrame expected to be small, such as a list of dates; raise if it exceeds ``max_rows``."""
    rows = frame.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(
            f"expected at most {max_rows} rows of {', '.join(frame.columns)}"
        )
    return rows


def distinct_values(frame: DataFrame, column: str) -> list:
    """Return the sorted distinct non-null values of a low-cardinality column, such as a date."""
    return sorted(
        row[0] for row in collect_small(frame.select(column).dropna().distinct())
    )


def get_column_bounds(frame: DataFrame, column: str) -> tuple | None:
    """Return a column's minimum and maximum, or ``None`` if it has no non-null values."""
    min_value, max_value = frame.agg(F.min(column), F.max(column)).first()
    return None if min_value is None else (min_value, max_value)


def build_range_filter(frame: DataFrame, column: str) -> Column:
    """Build a predicate from a column's min/max range in ``frame``, so that scans can skip files outside it."""
    bounds = get_column_bounds(frame, column)
    return F.col(column).between(*bounds) if bounds else F.lit(False)


def broadcast_if_small(
    frame: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Mark a narrow DataFrame for broadcast if it has at most ``max_rows`` rows; otherwise return it unchanged."""
    head = frame.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows:
        return frame
    return F.broadcast(frame.sparkSession.createDataFrame(head, frame.schema))


def filter_by_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Semi-join a wide DataFrame against the single-column DataFrame ``ids``.

    Up to a million ids are broadcast to avoid shuffling ``df``. Beyond that, a range filter on the ids
    still lets the scan skip older files.
    """
    (id_column,) = ids.columns
    ids = broadcast_if_small(ids, MAX_SMALL_ROWS)
    return df.filter(build_range_filter(ids, id_column)).join(
        ids, id_column, "left_semi"
    )

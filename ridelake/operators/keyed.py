"""Skew-tolerant deduplication, joins and aggregations by key."""

from __future__ import annotations

import functools
import operator
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def column(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def filled(*names: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this predicate is pushed down to the Parquet scan."""
    return functools.reduce(operator.and_, (F.col(name).isNotNull() for name in names))


def keep_last(
    frame: DataFrame, keys: Sequence[str], order: Sequence[str], **totals: Column
) -> DataFrame:
    """Deduplicate by key, keeping the entire last row, including nulls. Null keys form one group.

    ``order`` must break ties between distinct rows of a key. ``totals`` are per-key aggregates that add or
    replace columns. Map-side partial aggregation means at most one row per key and task is shuffled.
    Select the columns you need beforehand: Spark does not prune columns inside the aggregated struct.
    """
    return _keep_one_per_key(F.max_by, frame, keys, order, totals)


def keep_first(
    frame: DataFrame, keys: Sequence[str], order: Sequence[str], **totals: Column
) -> DataFrame:
    """Like :func:`keep_last`, but keep the first row."""
    return _keep_one_per_key(F.min_by, frame, keys, order, totals)


def _keep_one_per_key(
    agg_func: Callable[[Column, Column], Column],
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    totals: dict[str, Column],
) -> DataFrame:
    value_cols = [
        name for name in frame.columns if name not in keys and name not in totals
    ]
    aggregated = frame.groupBy(*keys).agg(
        agg_func(F.struct(*map(column, value_cols)), F.struct(*order)).alias("_row"),
        *(agg_expr.alias(name) for name, agg_expr in totals.items()),
    )
    return aggregated.select("*", "_row.*").select(
        *map(column, dict.fromkeys([*frame.columns, *totals]))
    )


def drop_exact_duplicates(frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by ``keys``. Rows that share a key must be exact duplicates.

    Spark applies a per-task group limit of one row per key before the shuffle. On wide rows this takes
    half the time of ``dropDuplicates``, which maintains an aggregate for every column.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*keys))
    return (
        frame.withColumn("_copy_no", row_number)
        .filter(F.col("_copy_no") == 1)
        .drop("_copy_no")
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with one row per key, using null-safe equality.

    Adaptive query execution (AQE) splits a skewed partition only if both sides read directly from a shuffle and
    no downstream operator reuses the join's partitioning. A plain join adjacent to an aggregation on the same
    keys does not qualify. Null-safe keys are partitioned differently from plain ones, so this join always does.
    """
    key_aliases = {key: f"_{key}_looked_up" for key in keys}
    join_condition = functools.reduce(
        operator.and_, (F.col(a).eqNullSafe(F.col(b)) for a, b in key_aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], ways: int = 8
) -> DataFrame:
    """Run an inner :func:`lookup_join` with ``ways`` salt buckets per key, for data with far more rows than keys.

    AQE detects skew by compressed size, so it can miss a hot key whose rows are all duplicates.
    The salt is derived from the input partition ID, which is stable across task retries.
    """
    salted = df.withColumn("_salt", F.pmod(F.spark_partition_id(), F.lit(ways)))
    replicated = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(ways - 1)))
    )
    return lookup_join(salted, replicated, [*keys, "_salt"]).drop("_salt")


def split_by_group_size(
    frame: DataFrame, key: str, max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows in groups of at most ``max_rows``, and the rows in larger groups (``None`` if none exist)."""
    hot_keys = frame.groupBy(key).count().filter(F.col("count") > max_rows)
    if hot_keys.isEmpty():
        return frame, None
    return lookup_join(frame, hot_keys, [key], "left_anti"), lookup_join(
        frame, hot_keys, [key], "left_semi"
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by name, filling missing columns and nested fields with null."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )


def summarise_values(
    frame: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute ``rows``, ``filled`` (non-null count), ``lowest``, the exact ``median`` and ``highest`` per key.

    The median is computed from a histogram, so a hot key needs one row per distinct value and no raw rows are buffered.
    """
    histogram = frame.groupBy(*keys, value_col).agg(
        F.count("*").alias("rows"), F.count(value_col).alias("filled")
    )
    window = Window.partitionBy(*keys)
    cumulative_count = F.sum("filled").over(
        window.orderBy(value_col).rowsBetween(Window.unboundedPreceding, 0)
    )
    total_count = F.sum("filled").over(window)
    is_middle = total_count.between(
        2 * (cumulative_count - F.col("filled")), 2 * cumulative_count
    )
    return (
        histogram.withColumn("middle", F.when(is_middle, F.col(value_col)))
        .groupBy(*keys)
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("filled").alias("filled"),
            F.min(value_col).alias("lowest"),
            ((F.min("middle") + F.max("middle")) / 2).cast("double").alias("median"),
            F.max(value_col).alias("highest"),
        )
    )

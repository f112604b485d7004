"""Row numbering and lag without window functions.

A window sorts each group in a single task. These operators use a range-partitioned sort instead, which
distributes even a single large group across all tasks, and then compute each partition's starting offset.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.lists import array_literal
from ridelake.operators.bounded import broadcast_if_small, collect_small
from ridelake.operators.keyed import lookup_join
from ridelake.schemas import LONG
from ridelake.scratch import Materialize, materialize

# monotonically_increasing_id stores the row index in this many low bits and the partition ID in the upper bits.
_ROW_BITS = 33


def with_position(
    df: DataFrame,
    order: Sequence[Column | str],
    output_col: str = "position",
    checkpoint: Materialize = materialize,
) -> DataFrame:
    """Add each row's zero-based position in the given total order. ``checkpoint`` materializes the sorted rows."""
    indexed = checkpoint(
        df.orderBy(*order).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _ROW_BITS).cast("int")
    partition_sizes = dict(collect_small(indexed.groupBy(partition_id).count()))
    offsets = itertools.accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=0,
    )
    partition_offset = array_literal(offsets, LONG)[partition_id]
    return indexed.withColumn(
        output_col, partition_offset + F.col(output_col).bitwiseAND(2**_ROW_BITS - 1)
    )


def number_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    output_col: str = "row_no",
    checkpoint: Materialize = materialize,
) -> DataFrame:
    """Number each group's rows from 1 in the given total order."""
    indexed = with_position(df, [*group_cols, *order], output_col, checkpoint)
    group_offsets = broadcast_if_small(
        indexed.groupBy(*group_cols).agg(F.min(output_col).alias("_start"))
    )
    return (
        lookup_join(indexed, group_offsets, group_cols)
        .withColumn(output_col, F.col(output_col) - F.col("_start") + 1)
        .drop("_start")
    )


def with_previous(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add the preceding row in each group as the struct ``previous``, dropping each group's first row."""
    indexed = with_position(df, [*group_cols, *order], "_position")
    lagged = indexed.select(
        (F.col("_position") + 1).alias("_position"),
        F.struct(*df.columns).alias("previous"),
    )
    same_group = F.struct(*group_cols) == F.struct(
        *(f"previous.{col_name}" for col_name in group_cols)
    )
    return indexed.join(lagged, "_position").filter(same_group).drop("_position")


def random_order(keys: Sequence[str], seed: int) -> list[Column]:
    """Return sort columns for a pseudorandom order that depends only on the seed and the row keys."""
    return [F.xxhash64(F.lit(seed), *keys), *map(F.col, keys)]


def shuffle_rows(
    df: DataFrame, group_cols: Sequence[str], keys: Sequence[str], seed: int
) -> DataFrame:
    """Add ``row_no``, a reproducible random permutation of each group. ``keys`` must uniquely identify a row."""
    return number_rows(df, group_cols, random_order(keys, seed))

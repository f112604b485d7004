"""Helpers for array columns, where both the array and its elements may be null."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType


def length(items: Column | str) -> Column:
    """Count the elements, including nulls; 0 for a null array."""
    return F.coalesce(F.array_size(items), F.lit(0))


def filled_length(items: Column | str) -> Column:
    """Count the non-null elements; 0 for a null array."""
    return length(F.array_compact(items))


def or_empty(items: Column | str) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(items, F.array())


def mean(numbers: Column | str) -> Column:
    """Return the mean of the non-null elements; null if there are none."""
    non_null = F.array_compact(numbers)
    return F.try_divide(
        F.aggregate(non_null, F.lit(0.0), lambda acc, x: acc + x), length(non_null)
    )


def collect_sorted_list(value: Column | str, *order: Column | str) -> Column:
    """Collect values, including nulls, into an array sorted by ``order`` and deduplicated on ``(order, value)``."""
    value = F.col(value) if isinstance(value, str) else value
    return F.sort_array(F.collect_set(F.struct(*order, value.alias("value"))))["value"]


def array_literal(values: Iterable[object], element_type: DataType) -> Column:
    """Build an array literal from primitives, dates or rows. ``lit`` would make several JVM calls per element."""
    elements = [
        value.asDict(recursive=True) if isinstance(value, Row) else value
        for value in values
    ]
    return F.from_json(
        F.lit(json.dumps(elements, default=str)), ArrayType(element_type)
    )

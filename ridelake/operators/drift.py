"""Detect schema drift in the search service's responses: added fields, removed fields and type changes.

A new field becomes a column automatically, but a dropped or retyped field silently turns into nulls. This report
shows the date on which each change began.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.operators.bounded import distinct_values
from ridelake.operators.discovery import ENTRIES, count_value_kinds
from ridelake.operators.keyed import filled
from ridelake.operators.searches import PAGE_KEY


def detect_schema_drift(pages: DataFrame) -> DataFrame:
    """Report ``occurrences`` and ``change`` per ``poll_date``, ``field`` and value ``kind`` in the listed trips.

    Fields are paths like ``waypoints[].place.city``, and all numeric values have the kind ``number``. On the first day
    with trips, everything is ``baseline``. Later, a field is ``new`` on its first day and ``retyped`` on the first day
    of each additional kind; otherwise it is ``known``. A kind that never reappears is ``gone``, with zero occurrences,
    on the next day with trips. Duplicate pages are counted once, and malformed pages are ignored.
    """
    kinds = count_value_kinds(
        pages, "body", ["poll_date"], ["trips", ENTRIES], PAGE_KEY
    )
    days = F.lit(sorted(distinct_values(kinds, "poll_date"))).cast("array<date>")
    counts = (
        kinds.replace(["whole", "fraction"], "number", "kind")
        .groupBy("poll_date", _format_field_path("path").alias("field"), "kind")
        .agg(F.sum("occurrences").alias("occurrences"))
    )
    # Partitions of both windows stay small, with only a few rows per day.
    day = F.col("poll_date")
    field_window = Window.partitionBy("field")
    kind_window = Window.partitionBy("field", "kind")
    change = (
        F.when(day == F.get(days, 0), "baseline")
        .when(day == F.min(day).over(field_window), "new")
        .when(day == F.min(day).over(kind_window), "retyped")
        .otherwise("known")
    )
    next_day = F.get(days, F.array_position(days, F.max(day)).cast("int"))
    removed = (
        counts.groupBy("field", "kind")
        .agg(next_day.alias("poll_date"))
        .filter(filled("poll_date"))
    )
    removed = removed.withColumns({"occurrences": F.lit(0), "change": F.lit("gone")})
    return counts.withColumn("change", change).unionByName(removed)


def _format_field_path(path_column: str) -> Column:
    segments = F.transform(
        path_column,
        lambda segment: F.coalesce(F.concat(F.lit("."), segment), F.lit("[]")),
    )
    return F.substr(F.array_join(segments, ""), F.lit(2))

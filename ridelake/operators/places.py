"""Clean the prefecture list and generate the search routes between its places."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.geo import coord_key
from ridelake.functions.lists import array_literal
from ridelake.functions.text import ascii_fold, coerce_code
from ridelake.operators.bounded import collect_small

# ASCII-folded names of the cities used as search origins.
ORIGIN_CITIES = (
    "Paris",
    "Marseille",
    "Lyon",
    "Toulouse",
    "Nice",
    "Rennes",
    "Lille",
    "Bordeaux",
    "Strasbourg",
    "Limoges",
)

# Exclusive upper bound on mainland department codes, which also bounds the number of places.
MAINLAND_CODE_LIMIT = 100

ROUTE_KEY = ("dept_num", "destination")


def filter_mainland_places(places: DataFrame) -> DataFrame:
    """Cast ``dept_num`` to a number and keep the places with a mainland code."""
    return places.withColumn("dept_num", coerce_code("dept_num")).filter(
        F.col("dept_num") < MAINLAND_CODE_LIMIT
    )


def clean_places(
    places: DataFrame, origin_cities: Sequence[str] = ORIGIN_CITIES
) -> DataFrame:
    """Return mainland places as ``dept_num, commune, coord, is_origin``, with ASCII-folded names.

    ``is_origin`` requires the folded name to match an origin city exactly, including case and whitespace.
    """
    cleaned_places = filter_mainland_places(places).select(
        "dept_num",
        ascii_fold("commune").alias("commune"),
        coord_key("lat_dd", "lon_dd").alias("coord"),
    )
    return cleaned_places.withColumn(
        "is_origin", F.col("commune").isin(list(origin_cities)).eqNullSafe(True)
    )


def filter_major_cities(cleaned_places: DataFrame) -> DataFrame:
    """Filter the cleaned places to origin cities."""
    return cleaned_places.filter("is_origin").drop("is_origin")


def _build_places_literal(places: DataFrame) -> Column:
    """Collect mainland places into an array literal. Raises if the row count exceeds ``MAINLAND_CODE_LIMIT``."""
    return array_literal(collect_small(places, MAINLAND_CODE_LIMIT), places.schema)


def with_origins(calendar: DataFrame, cleaned_places: DataFrame) -> DataFrame:
    """Explode each calendar row into one row per origin, adding its ``dept_num`` and ``commune``."""
    origins = _build_places_literal(
        filter_major_cities(cleaned_places).select("dept_num", "commune")
    )
    return calendar.select("*", F.inline(origins))


def with_route_pairs(
    calendar: DataFrame, cleaned_places: DataFrame, include_self: bool = False
) -> DataFrame:
    """Explode each calendar row into one row per planned route, pairing each origin with every other place."""
    places = _build_places_literal(
        cleaned_places.select("dept_num", "coord", "is_origin")
    )
    routes = calendar.withColumn(
        "start", F.explode(F.filter(places, lambda place: place["is_origin"]))
    )
    routes = routes.withColumn("end", F.explode(places)).select(
        *calendar.columns,
        F.col("start.dept_num").alias("dept_num"),
        F.col("end.dept_num").alias("destination"),
        F.col("start.coord").alias("from_coordinate"),
        F.col("end.coord").alias("to_coordinate"),
    )
    return (
        routes
        if include_self
        else routes.filter(F.col("dept_num") != F.col("destination"))
    )


def build_search_requests(
    dates: DataFrame,
    cleaned_places: DataFrame,
    currency: str = "EUR",
    include_self: bool = False,
) -> DataFrame:
    """Build one request per route and distinct date in the single-column DataFrame ``dates``.

    Requests contain no credentials; the collector that sends them adds its own.
    """
    calendar = dates.toDF("start_local_date").distinct()
    return with_route_pairs(calendar, cleaned_places, include_self).withColumn(
        "currency", F.lit(currency)
    )

"""Extract trips from search pages and flatten them into snapshot rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridelake.functions.ids import num_id_first_digits, trip_id_from_link
from ridelake.functions.times import parse_trip_time
from ridelake.operators.bounded import broadcast_if_small
from ridelake.operators.discovery import ENTRIES, infer_json_schema
from ridelake.operators.keyed import column, drop_exact_duplicates
from ridelake.operators.nested import field_name, iter_flattened_names, flatten_struct
from ridelake.operators.places import ROUTE_KEY, filter_major_cities
from ridelake.operators.searches import (
    PAGE_METADATA_COLUMNS,
    PAGE_KEY,
    RUN_KEY,
    decode_pages,
    search_outcome,
)
from ridelake.schemas import TRIP

# Indexes of a trip's start and end waypoints. The end is the second waypoint, not the last.
WAYPOINT_INDEXES = {"start": 0, "end": 1}

# Shorter snapshot column names for flattened waypoint fields.
COLUMN_ALIASES = {
    f"{prefix}_place_{field}": f"{prefix}_{field}"
    for prefix in WAYPOINT_INDEXES
    for field in ("city", "latitude", "longitude")
}

# Unique key of a newly built snapshot row, and its sort key within a run.
SNAPSHOT_ROW_KEY = ("search_id", "trip_no")

# Lineage columns that trace a flattened trip back to its source listing.
LISTING_SOURCE_COLUMNS = (*PAGE_KEY, *RUN_KEY, *ROUTE_KEY, "trip_pos")

_PAGES_PER_BLOCK = 4096


def infer_trip_schema(
    pages: DataFrame, declared_schema: StructType | None = None
) -> StructType:
    """Infer a schema covering every trip field found in the pages."""
    return infer_json_schema(pages, "body", declared_schema, within=["trips", ENTRIES])


def explode_trips(df: DataFrame) -> DataFrame:
    """Explode ``trips`` into ``trip_pos`` and ``trip``. A null or empty array produces one row with both null."""
    return df.select("*", F.posexplode_outer("trips").alias("trip_pos", "trip")).drop(
        "trips"
    )


def split_waypoints(df: DataFrame) -> DataFrame:
    """Flatten ``waypoints`` into ``start_`` and ``end_`` columns, which are null for a missing waypoint."""
    for prefix, index in WAYPOINT_INDEXES.items():
        with_waypoint = df.withColumn("_stop", F.get("waypoints", index))
        df = flatten_struct(
            with_waypoint, "_stop", f"{prefix}_", reserved=COLUMN_ALIASES.values()
        )
        df = df.withColumn(
            f"{prefix}_date_time", parse_trip_time(F.col(f"{prefix}_date_time"))
        )
    return df.drop("waypoints").withColumnsRenamed(COLUMN_ALIASES)


def build_snapshots(
    cleaned_places: DataFrame, pages: DataFrame, trip_schema: StructType | None = None
) -> DataFrame:
    """Build one row per trip returned by each origin's searches, numbered by ``trip_no`` within the search.

    A broken or empty search produces one placeholder row with ``trip_no`` 0, and a refused search produces
    no rows. Every trip field becomes a column. Pass ``trip_schema`` to skip the schema inference scan for
    undeclared fields.
    """
    return build_snapshots_from_decoded(
        cleaned_places,
        decode_pages(pages, trip_schema or infer_trip_schema(pages, TRIP)),
    )


def build_snapshots_from_decoded(
    cleaned_places: DataFrame, decoded_pages: DataFrame
) -> DataFrame:
    """Like :func:`build_snapshots`, for decoded pages. Scans them twice, the first time for metadata only."""
    offsets = _compute_page_offsets(decoded_pages).join(
        broadcast_if_small(filter_major_cities(cleaned_places)), "dept_num"
    )
    # Force a sort-merge join: trips compress so well that Spark might broadcast them based on file size.
    page_trips = drop_exact_duplicates(
        decoded_pages.select(*PAGE_KEY, "trips"), PAGE_KEY
    ).hint("merge")
    # For a search with no usable trips, the last page becomes the placeholder row.
    joined = page_trips.join(offsets, list(PAGE_KEY)).withColumn(
        "trips", F.when(F.col("has_yield"), F.col("trips"))
    )
    trips = explode_trips(joined).select(
        "search_id",
        F.coalesce(F.col("trips_before") + F.col("trip_pos") + 1, F.lit(0))
        .cast("int")
        .alias("trip_no"),
        *RUN_KEY,
        "dept_num",
        "commune",
        "coord",
        "destination",
        F.col("fetched_at").alias("api_scrape_time"),
        "trip",
    )
    return finalize_snapshot(trips)


def finalize_snapshot(trips: DataFrame) -> DataFrame:
    """Flatten the ``trip`` struct and derive ``trip_id`` and ``num_id``."""
    waypoint_schema = trips.schema["trip"].dataType["waypoints"].dataType.elementType
    waypoint_cols = [
        f"{prefix}_{name}"
        for prefix in WAYPOINT_INDEXES
        for name in iter_flattened_names(waypoint_schema)
    ]
    reserved_cols = [
        "trip_id",
        "num_id",
        "seq",
        "_stop",
        *waypoint_cols,
        *COLUMN_ALIASES.values(),
    ]
    flat = flatten_struct(trips, "trip", reserved=reserved_cols)
    with_ids = flat.withColumn("trip_id", trip_id_from_link("link")).withColumn(
        "num_id", num_id_first_digits("trip_id")
    )
    return split_waypoints(with_ids)


def _compute_page_offsets(decoded_pages: DataFrame) -> DataFrame:
    """Return the search's run and route and the preceding trip count for each page that produces snapshot rows.

    The running total is computed in two stages, across blocks of pages and then within each block, so that no
    single task has to sort all the pages of a very long search.
    """
    page_metadata = decoded_pages.select(*PAGE_METADATA_COLUMNS).distinct()
    blocks = page_metadata.groupBy(
        "search_id", F.floor(F.col("page_no") / _PAGES_PER_BLOCK).alias("block")
    ).agg(
        F.collect_list(F.struct("page_no", "trip_count")).alias("pages"),
        F.sum("trip_count").alias("trips"),
        F.bool_or("is_broken").alias("is_broken"),
        F.bool_and("has_trips").alias("has_trips"),
        F.max(
            F.struct(
                F.col("page_no").alias("last_page"), *RUN_KEY, *ROUTE_KEY, "fetched_at"
            )
        ).alias("last"),
    )
    search_window = Window.partitionBy("search_id")
    outcome = search_outcome(
        F.bool_or("is_broken").over(search_window),
        F.bool_and("has_trips").over(search_window),
    )
    blocks = blocks.select(
        "search_id",
        "block",
        "pages",
        outcome.alias("outcome"),
        ((outcome == "ok") & (F.sum("trips").over(search_window) > 0)).alias(
            "has_yield"
        ),
        F.max("last").over(search_window).alias("last"),
        (F.sum("trips").over(search_window.orderBy("block")) - F.col("trips")).alias(
            "before_block"
        ),
    )
    block_running_total = F.sum("trip_count").over(
        Window.partitionBy("search_id", "block").orderBy("page_no")
    )
    is_last_page = F.col("page_no") == F.col("last_page")
    return (
        blocks.filter(F.col("outcome") != "refused")
        .repartition("search_id", "block")
        .select(
            "search_id",
            "block",
            "has_yield",
            "before_block",
            "last.*",
            F.inline("pages"),
        )
        .filter(
            F.when(F.col("has_yield"), F.col("trip_count") > 0).otherwise(is_last_page)
        )
        .withColumn(
            "trips_before",
            F.col("before_block") + block_running_total - F.col("trip_count"),
        )
        .select(
            *PAGE_KEY, *RUN_KEY, *ROUTE_KEY, "fetched_at", "has_yield", "trips_before"
        )
    )


def flatten_page_trips(pages: DataFrame, trip_schema: StructType) -> DataFrame:
    """Flatten the trips on all parseable pages to one column per schema field, regardless of search outcome."""
    trips = explode_trips(
        decode_pages(drop_exact_duplicates(pages, PAGE_KEY), trip_schema)
    )
    return flatten_struct(
        trips.filter(F.col("trip").isNotNull()).select(*LISTING_SOURCE_COLUMNS, "trip"),
        "trip",
    )


def summarise_field_usage(flat_trips: DataFrame) -> DataFrame:
    """Return the non-null count per day and trip field, and the first date on which each field was populated."""
    trip_cols = [
        name for name in flat_trips.columns if name not in LISTING_SOURCE_COLUMNS
    ]
    non_null_counts = [
        F.struct(F.lit(field_name(name)), F.count(column(name))) for name in trip_cols
    ]
    field_stats = F.array(*non_null_counts).cast(
        "array<struct<field_name: string, filled_trips: bigint>>"
    )
    return (
        flat_trips.groupBy("poll_date")
        .agg(field_stats.alias("fields"), F.count("*").alias("day_trips"))
        .select("poll_date", F.inline("fields"), "day_trips")
        .filter(F.col("filled_trips") > 0)
        .withColumn(
            "first_date", F.min("poll_date").over(Window.partitionBy("field_name"))
        )
    )


def project_legacy_trip(trips: DataFrame) -> DataFrame:
    """Project legacy nested trips to ``seq`` and twelve flat fields. A null ``car`` yields empty-string car fields."""

    def get_car_field(field: str) -> Column:
        return F.when(F.col("car").isNull(), "").otherwise(
            F.col("car")[field].cast("string")
        )

    return trips.select(
        "seq",
        F.col("links._front").alias("url"),
        F.col("departure_place.latitude").alias("from_lat"),
        F.col("departure_place.longitude").alias("from_lon"),
        F.col("arrival_place.latitude").alias("to_lat"),
        F.col("arrival_place.longitude").alias("to_lon"),
        get_car_field("comfort_nb_star").alias("car_comfort"),
        get_car_field("make").alias("car_maker"),
        F.col("departure_date").alias("dep_date"),
        F.col("distance.value").alias("distance"),
        F.col("duration.value").alias("duration"),
        F.col("price_with_commission.value").alias("price"),
        "seats",
    )

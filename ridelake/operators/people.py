"""Extract drivers, passengers and driver reviewers from parsed rides."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.ids import num_id_before_dash
from ridelake.functions.paths import base_name, file_date
from ridelake.operators.keyed import keep_first, keep_last, union_by_name

# File name substring that distinguishes parsed outputs from unrelated files.
PARSED_FILE_MARKER = "trip_results"

# Roles in ascending order of precedence as a source of a person's details within a ride.
ROLES = ("ratings", "passengers", "drivers")

APPEARANCE_ORDER = ("web_scrape_time", "seq", "role_no", "pos")
RIDE_ORDER = ("web_scrape_time", "seq")


def validate_roles(roles: Sequence[str] | str) -> list[str]:
    """Return the requested roles, deduplicated. Raises ``ValueError`` if none are given or any is unknown."""
    requested = {roles} if isinstance(roles, str) else set(roles)
    if not requested or requested.difference(ROLES):
        raise ValueError(
            f"roles must be among {', '.join(ROLES)}, got {sorted(requested)}"
        )
    return [role for role in ROLES if role in requested]


def filter_result_files(rides: DataFrame) -> DataFrame:
    """Keep rides from parsed output files, matching on the file name and ignoring the directory."""
    return rides.filter(base_name("file_path").contains(PARSED_FILE_MARKER))


def with_file_keys(rides: DataFrame) -> DataFrame:
    """Add ``file_wbs`` (the date string in the file path) and the trip's ``num_id``."""
    return rides.withColumns(
        {"file_wbs": file_date("file_path"), "num_id": num_id_before_dash("trip_id")}
    )


def get_latest_rides(rides: DataFrame) -> DataFrame:
    """Return the most recently fetched ride for each ``trip_id``."""
    return keep_last(
        rides.filter(F.col("trip_id").isNotNull()), ["trip_id"], RIDE_ORDER
    )


def _explode_entries(
    rides: DataFrame, array_col: str, passthrough_cols: Sequence[str]
) -> DataFrame:
    entries = rides.select(
        "seq", *passthrough_cols, F.posexplode(array_col).alias("pos", "entry")
    )
    return entries.filter(F.col("entry").isNotNull()).select(
        "seq", "pos", *passthrough_cols, "entry.*"
    )


def extract_passengers(
    rides: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per non-null passenger with ``seq``, ``passthrough_cols`` and ``pos`` (booking order)."""
    return _explode_entries(rides, "passengers", passthrough_cols).withColumnRenamed(
        "id", "person_id"
    )


def explode_ratings(
    rides: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per non-null rating with ``seq``, ``passthrough_cols`` and ``pos`` (array index)."""
    return _explode_entries(rides, "ratings", passthrough_cols)


def get_distinct_drivers(
    rides: DataFrame, scope: Sequence[str] = ("file_path",)
) -> DataFrame:
    """Return the first ride per driver and thumbnail within ``scope``, so a new thumbnail adds another row."""
    drivers = rides.select(
        *scope,
        F.col("driver_id").alias("person_id"),
        F.col("driver_thumbnail").alias("thumbnail"),
        "seq",
        num_id_before_dash("trip_id").alias("num_id"),
        "driver_display_name",
        "driver_gender",
    )
    return keep_first(drivers, [*scope, "person_id", "thumbnail"], ["seq"])


def get_distinct_reviewers(
    rides: DataFrame, scope: Sequence[str] = ("file_path",)
) -> DataFrame:
    """Return one row per reviewer within ``scope``, with the name and thumbnail from their last rating."""
    reviewers = explode_ratings(rides, scope).select(
        *scope,
        F.col("sender_uuid").alias("person_id"),
        "sender_display_name",
        F.col("sender_profil_picture").alias("thumbnail"),
        "seq",
        "pos",
    )
    return keep_last(reviewers, [*scope, "person_id"], ["seq", "pos"])


def appearances(rides: DataFrame, roles: Sequence[str] = ROLES) -> DataFrame:
    """Return one row per occurrence of a non-null person ID on a ride, with a common schema for all roles.

    :data:`APPEARANCE_ORDER` sorts a person's appearances from oldest to newest.
    """
    ride_cols = ("file_path", "seq", "web_scrape_time")
    driver_pos = F.lit(0)
    null_gender = F.lit(None).cast("string")
    sources = {
        "ratings": (
            rides.select(*ride_cols, F.posexplode("ratings")),
            [
                "pos",
                "col.sender_uuid",
                "col.sender_display_name",
                null_gender,
                "col.sender_profil_picture",
            ],
        ),
        "passengers": (
            rides.select(*ride_cols, F.posexplode("passengers")),
            ["pos", "col.id", "col.display_name", "col.gender", "col.thumbnail"],
        ),
        "drivers": (
            rides,
            [
                driver_pos,
                "driver_id",
                "driver_display_name",
                "driver_gender",
                "driver_thumbnail",
            ],
        ),
    }
    output_cols = (
        *ride_cols,
        "role",
        "role_no",
        "pos",
        "person_id",
        "display_name",
        "gender",
        "thumbnail",
    )

    def select_role(role: str) -> DataFrame:
        source, fields = sources[role]
        return source.select(
            *ride_cols, F.lit(role), F.lit(ROLES.index(role)), *fields
        ).toDF(*output_cols)

    return union_by_name(map(select_role, validate_roles(roles))).filter(
        F.col("person_id").isNotNull()
    )

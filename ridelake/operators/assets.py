"""Identify missing profile pictures and route their download responses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.paths import asset_name, asset_owner, file_date
from ridelake.operators.keyed import filled, keep_last, lookup_join, union_by_name
from ridelake.operators.people import (
    APPEARANCE_ORDER,
    ROLES,
    appearances,
    validate_roles,
    get_distinct_drivers,
    get_distinct_reviewers,
    extract_passengers,
)

# HTTP status codes for a successful download and a permanently denied one.
HTTP_OK = 200
HTTP_FORBIDDEN = 403

# A file counts as a stored picture if its name contains this substring.
IMAGE_MARKER = "jpeg"


def asset_inventory(files: DataFrame) -> DataFrame:
    """Filter to stored pictures, including corrupt ones, and add the owner's ``person_id``."""
    pictures = files.filter(F.col("file_name").contains(IMAGE_MARKER))
    return pictures.withColumn("person_id", asset_owner("file_name"))


def exclude_people(people: DataFrame, *exclusions: DataFrame) -> DataFrame:
    """Drop people whose id is in any of ``exclusions``, using a single anti join. Null exclusion ids are ignored."""
    excluded_ids = (
        union_by_name(df.select("person_id") for df in exclusions).dropna().distinct()
    )
    return lookup_join(people, excluded_ids, ["person_id"], "left_anti")


def with_asset_status(
    people: DataFrame, inventory: DataFrame, blacklist: DataFrame
) -> DataFrame:
    """Add ``is_stored`` and ``is_blocked`` flags for each person with an id."""
    stored = inventory.select("person_id", F.lit(True).alias("is_stored"))
    blocked = blacklist.select("person_id", F.lit(True).alias("is_blocked"))
    flags = ["is_stored", "is_blocked"]
    statuses = (
        union_by_name([stored, blocked])
        .groupBy("person_id")
        .agg(*(F.max(f).alias(f) for f in flags))
    )
    return lookup_join(people, statuses, ["person_id"], "left").fillna(False, flags)


def build_asset_manifest(
    parsed: DataFrame,
    inventory: DataFrame,
    blacklist: DataFrame,
    roles: Sequence[str] = ROLES,
) -> DataFrame:
    """List the pictures to download for each parsed file, excluding stored pictures and blocked people.

    A person may be listed in several files and roles. ``seq`` and ``pos`` identify where each URL was found.
    """
    candidates_by_role = {
        "drivers": get_distinct_drivers(parsed).withColumn("pos", F.lit(0)),
        "passengers": extract_passengers(parsed, ["file_path"]),
        "ratings": get_distinct_reviewers(parsed),
    }
    candidates = union_by_name(
        candidates_by_role[role].select(
            "file_path",
            F.lit(role).alias("role"),
            "seq",
            "pos",
            "person_id",
            "thumbnail",
        )
        for role in validate_roles(roles)
    )
    downloadable = candidates.filter(
        F.col("person_id").isNotNull() & F.col("thumbnail").isNotNull()
    )
    return exclude_people(downloadable, inventory, blacklist)


def route_asset_responses(responses: DataFrame) -> DataFrame:
    """Add each download's ``action``: ``store``, ``blacklist``, ``pending``, or ``discard`` if the id is null."""
    action = (
        F.when(F.col("person_id").isNull(), "discard")
        .when(F.col("status_code") == HTTP_OK, "store")
        .when(F.col("status_code") == HTTP_FORBIDDEN, "blacklist")
        .otherwise("pending")
    )
    return responses.withColumn("action", action)


def get_downloaded_files(responses: DataFrame) -> DataFrame:
    """Return one file record per successful download, with the ``seq`` of its response."""
    successes = route_asset_responses(responses).filter(F.col("action") == "store")
    return successes.select(
        asset_name("person_id").alias("file_name"),
        F.col("fetched_at").alias("modified_at"),
        F.coalesce("content", F.lit(b"")).alias("content"),
        "seq",
    )


def get_forbidden_person_ids(responses: DataFrame) -> DataFrame:
    """Return the person ids with a 403 response, even if an earlier or later download succeeded."""
    return (
        route_asset_responses(responses)
        .filter(F.col("action") == "blacklist")
        .select("person_id")
    )


def build_sync_decisions(
    parsed: DataFrame,
    inventory: DataFrame,
    blacklist: DataFrame,
    responses: DataFrame,
    roles: Sequence[str] = ROLES,
) -> DataFrame:
    """Derive the sync state of each person on the rides from the landed download responses.

    People in state ``kept``, ``blocked`` or ``no_picture`` are not eligible, so their downloads are ignored.
    The others become ``stored``, ``newly_blocked`` or ``pending``. ``to_block`` flags every eligible person
    with a 403 response, even if another download succeeded.
    """
    people = (
        appearances(parsed, roles)
        .groupBy("person_id")
        .agg(F.count("thumbnail").alias("urls"))
    )
    downloads = route_asset_responses(responses).groupBy("person_id")
    downloads = downloads.agg(
        F.bool_or(F.col("action") == "store").alias("was_served"),
        F.bool_or(F.col("action") == "blacklist").alias("was_refused"),
    )
    skip_state = (
        F.when(F.col("is_stored"), "kept")
        .when(F.col("is_blocked"), "blocked")
        .when(F.col("urls") == 0, "no_picture")
    )
    download_state = F.when(F.col("was_served"), "stored").when(
        F.col("was_refused"), "newly_blocked"
    )
    return with_asset_status(
        people.join(downloads, "person_id", "left"), inventory, blacklist
    ).select(
        "person_id",
        F.coalesce(skip_state, download_state, F.lit("pending")).alias("state"),
        (skip_state.isNull() & F.col("was_refused").eqNullSafe(True)).alias("to_block"),
    )


def with_sync_date(parsed: DataFrame) -> DataFrame:
    """Add ``sync_date`` from the file path, dropping rows whose path has no valid date."""
    return parsed.withColumn(
        "sync_date", file_date("file_path").try_cast("date")
    ).filter(filled("sync_date"))


def build_daily_sync_decisions(
    dated_rides: DataFrame,
    inventory: DataFrame,
    blacklist: DataFrame,
    responses: DataFrame,
    roles: Sequence[str] = ROLES,
) -> DataFrame:
    """Return the eligible people and their cumulative outcome per ``sync_date``, as if days were synced in order.

    ``outcome`` is ``stored``, with the ``seq`` of the download, ``blocked`` or ``pending``; ``to_block`` flags
    everyone with a 403 response. People are independent of each other, so all days are computed at once, in a
    window partitioned by person and ordered by day.
    """
    thumbnails = with_sync_date(appearances(dated_rides, roles)).filter(
        filled("thumbnail")
    )
    thumbnails = thumbnails.select(
        "sync_date", "person_id", "thumbnail", *APPEARANCE_ORDER
    )
    eligible = exclude_people(
        keep_last(thumbnails, ["sync_date", "person_id"], APPEARANCE_ORDER),
        inventory,
        blacklist,
    )
    downloads = route_asset_responses(responses).filter(
        F.col("action").isin("store", "blacklist")
    )
    downloads = downloads.groupBy(
        F.to_date("fetched_at").alias("sync_date"), "person_id"
    ).agg(
        F.max(F.when(F.col("action") == "store", F.col("seq"))).alias("seq"),
        F.bool_or(F.col("action") == "blacklist").alias("to_block"),
    )
    person_window = Window.partitionBy("person_id").orderBy("sync_date")
    outcome = (
        F.when(filled("seq"), "stored")
        .when(F.col("to_block"), "blocked")
        .otherwise("pending")
    )
    return (
        union_by_name([eligible.drop(*APPEARANCE_ORDER), downloads])
        .withColumn("seq", F.max("seq").over(person_window))
        .withColumn(
            "to_block", F.bool_or("to_block").over(person_window).eqNullSafe(True)
        )
        .filter(filled("thumbnail"))
        .withColumn("outcome", outcome)
        .withColumn("before", F.lag("outcome", default="pending").over(person_window))
        .filter(F.col("before") == "pending")
        .drop("before")
    )

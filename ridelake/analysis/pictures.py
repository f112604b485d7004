"""Coverage, freshness and integrity checks for the picture store."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.paths import ASSET_EXTENSION, asset_owner
from ridelake.operators.assets import HTTP_OK, with_asset_status
from ridelake.operators.bounded import broadcast_if_small, collect_small
from ridelake.operators.keyed import filled, keep_last, lookup_join, union_by_name
from ridelake.operators.ordering import random_order
from ridelake.operators.people import APPEARANCE_ORDER, ROLES, appearances
from ridelake.scratch import materialize

# Magic bytes at the start and end of every JPEG file.
JPEG_START = bytes.fromhex("ffd8ff")
JPEG_END = bytes.fromhex("ffd9")


def filter_canonical_pictures(files: DataFrame) -> DataFrame:
    """Keep files named exactly ``<person_id>.jpeg`` and add a ``person_id`` column."""
    pictures = files.filter(F.col("file_name").endswith(ASSET_EXTENSION))
    return pictures.withColumn("person_id", asset_owner("file_name"))


def thumbnail_coverage(
    parsed: DataFrame, inventory: DataFrame, blacklist: DataFrame
) -> DataFrame:
    """Count people per file and role by thumbnail status: ``stored``, ``blocked``, ``no_picture`` or ``wanted``."""
    people = (
        appearances(parsed)
        .groupBy("file_path", "role", "person_id")
        .agg(F.count("thumbnail").alias("urls"))
    )
    status = (
        F.when(F.col("is_stored"), "stored")
        .when(F.col("is_blocked"), "blocked")
        .when(F.col("urls") == 0, "no_picture")
        .otherwise("wanted")
    )
    counts = (
        F.count_if(status == s).alias(f"{s}_count")
        for s in ("stored", "blocked", "no_picture", "wanted")
    )
    groups = with_asset_status(people, inventory, blacklist).groupBy(
        "file_path", "role"
    )
    return groups.agg(F.count("*").alias("people"), *counts)


def stale_thumbnails(parsed: DataFrame, responses: DataFrame) -> DataFrame:
    """Return people whose latest profile thumbnail URL differs from that of their last successful download."""
    profiles = appearances(parsed).filter(F.col("thumbnail") != "")
    current_thumbnails = keep_last(
        profiles.select(
            "person_id",
            F.col("thumbnail").alias("current_thumbnail"),
            *APPEARANCE_ORDER,
        ),
        ["person_id"],
        APPEARANCE_ORDER,
    )
    successful_downloads = responses.filter(
        (F.col("status_code") == HTTP_OK) & filled("person_id", "thumbnail")
    )
    fetched_thumbnails = keep_last(
        successful_downloads.select(
            "person_id",
            F.col("thumbnail").alias("fetched_thumbnail"),
            "fetched_at",
            "seq",
        ),
        ["person_id"],
        ["seq"],
    )
    return (
        current_thumbnails.join(fetched_thumbnails, "person_id")
        .filter(F.col("current_thumbnail") != F.col("fetched_thumbnail"))
        .select("person_id", "current_thumbnail", "fetched_thumbnail", "fetched_at")
    )


def audit_pictures(files: DataFrame) -> DataFrame:
    """Validate each picture's JPEG start and end markers, and count files with identical content as ``copies``.

    File content is read once and never shuffled; duplicates are detected by SHA-256 digest.
    """
    content = F.col("content")
    status = (
        F.when(F.octet_length(content) == 0, "empty")
        .when(~F.startswith(content, F.lit(JPEG_START)), "not_jpeg")
        .when(~F.endswith(content, F.lit(JPEG_END)), "cut_off")
        .otherwise("whole")
    )
    digest = F.unhex(F.sha2(content, 256)).alias("digest")
    audit_results = materialize(
        filter_canonical_pictures(files).select(
            "person_id", status.alias("verdict"), digest
        )
    )
    duplicate_counts = (
        audit_results.groupBy("digest")
        .agg(F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    return (
        lookup_join(audit_results, duplicate_counts, ["digest"], "left")
        .fillna({"copies": 1})
        .drop("digest")
    )


def coding_sample(
    parsed: DataFrame, files: DataFrame, size: int = 100, seed: int = 42
) -> DataFrame:
    """Uniformly sample up to ``size`` people with a stored picture per role, deterministically for a given ``seed``.

    Each person is assigned the highest-priority role they ever appeared in: driver, then passenger, then reviewer.
    """
    people = materialize(
        appearances(parsed)
        .groupBy("person_id")
        .agg(F.lit(list(ROLES))[F.max("role_no")].alias("role"))
        .join(filter_canonical_pictures(files), "person_id", "left_semi")
    )
    population_by_role = dict(collect_small(people.groupBy("role").count(), len(ROLES)))
    sort_keys = random_order(["person_id"], seed)

    def sample_role(role: str) -> DataFrame:
        sample = people.filter(F.col("role") == role).orderBy(*sort_keys).limit(size)
        return sample.withColumn(
            "population", F.lit(population_by_role.get(role, 0)).cast("long")
        )

    sample_no = F.row_number().over(Window.partitionBy("role").orderBy(*sort_keys))
    return union_by_name(map(sample_role, ROLES)).select(
        "role", sample_no.alias("sample_no"), "person_id", "population"
    )


def join_pictures(sample: DataFrame, files: DataFrame) -> DataFrame:
    """Join each sampled person to their picture. Small samples are broadcast to avoid shuffling file content."""
    return broadcast_if_small(sample).join(
        filter_canonical_pictures(files), "person_id"
    )

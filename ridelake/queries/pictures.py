"""Queries over the picture store, the blacklist and thumbnail downloads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.analysis import pictures
from ridelake.functions.paths import asset_name, asset_owner
from ridelake.operators.assets import (
    asset_inventory,
    build_asset_manifest,
    get_forbidden_person_ids,
    route_asset_responses,
)
from ridelake.operators.keyed import drop_exact_duplicates
from ridelake.operators.people import ROLES
from ridelake.plans import thumbnails
from ridelake.scratch import scratch_path
from ridelake.sources.pictures import PictureStore, blacklist_add
from ridelake.sources.scans import scan_blacklist, scan_parsed_trips
from ridelake.sources.sinks import sink_table
from ridelake.sources.tables import read_table, table_path


def _read_parsed_trips(spark: SparkSession, landing: str) -> DataFrame:
    return read_table(spark, landing, "parsed_trips")


def _files(spark: SparkSession, landing: str) -> DataFrame:
    return read_table(spark, landing, "asset_files")


def _read_asset_responses(spark: SparkSession, landing: str) -> DataFrame:
    return read_table(spark, landing, "asset_responses")


def _read_blacklist(spark: SparkSession, landing: str) -> DataFrame:
    return scan_blacklist(spark, table_path(landing, "blacklist"))


def list_stored_images(spark: SparkSession, landing: str) -> DataFrame:
    """List stored pictures with their owner, their size and whether they follow the naming convention."""
    return asset_inventory(_files(spark, landing)).select(
        "file_name",
        "person_id",
        (asset_name("person_id") == F.col("file_name")).alias("is_regular"),
        F.octet_length("content").cast("long").alias("size_bytes"),
    )


def thumbnail_manifest(
    spark: SparkSession, landing: str, roles: Sequence[str] = ROLES
) -> DataFrame:
    """Build the download manifest of thumbnails in the parsed files that are neither stored nor blacklisted."""
    parsed_trips = scan_parsed_trips(spark, table_path(landing, "parsed_trips"))
    manifest = build_asset_manifest(
        parsed_trips,
        asset_inventory(_files(spark, landing)),
        _read_blacklist(spark, landing),
        roles,
    )
    return sink_table(manifest, scratch_path(spark, "manifest"))


def route_thumbnail_responses(spark: SparkSession, landing: str) -> DataFrame:
    """Write download responses partitioned by ``action`` and read back their metadata."""
    routed = route_asset_responses(
        drop_exact_duplicates(_read_asset_responses(spark, landing), ["seq"])
    )
    should_store = F.col("action") == "store"
    return sink_table(
        routed, scratch_path(spark, "downloads"), partition_by="action"
    ).select(
        "seq",
        "person_id",
        "action",
        F.when(should_store, asset_name("person_id")).alias("file_name"),
        F.when(should_store, F.coalesce(F.octet_length("content"), F.lit(0)))
        .cast("long")
        .alias("size_bytes"),
    )


def upsert_thumbnails(spark: SparkSession, landing: str) -> DataFrame:
    """Upsert successful downloads into the store and label each file ``added``, ``replaced`` or ``kept``."""
    store = PictureStore(spark, scratch_path(spark, "pictures"))
    store.adopt(_files(spark, landing))
    store.upsert(_read_asset_responses(spark, landing))
    merged = store.read(
        F.octet_length("content").cast("long").alias("size_bytes"),
        F.md5("content").alias("content_md5"),
    )
    action = (
        F.when(F.col("seq").isNull(), "kept")
        .when(F.col("versions") > 1, "replaced")
        .otherwise("added")
    )
    return merged.select(
        "file_name", action.alias("action"), "size_bytes", "content_md5"
    )


def merge_blacklist(spark: SparkSession, landing: str) -> DataFrame:
    """Merge people whose download returned HTTP 403 into the blacklist and flag the new entries."""
    path = scratch_path(spark, "blacklist")
    initial_blacklist = _read_blacklist(spark, landing)
    blacklist_add(initial_blacklist, path)
    blacklist_add(get_forbidden_person_ids(_read_asset_responses(spark, landing)), path)
    existing_ids = initial_blacklist.distinct().withColumn("is_new", F.lit(False))
    return (
        scan_blacklist(spark, path)
        .join(existing_ids, "person_id", "left")
        .fillna({"is_new": True})
    )


def sync_thumbnail_store(spark: SparkSession, landing: str) -> DataFrame:
    """Run the thumbnail sync (stage 3) and return each person's state and the MD5 of any newly stored picture."""
    store = thumbnails.ThumbnailStore(spark, scratch_path(spark, "thumbnails"))
    store.adopt(landing)
    states = thumbnails.sync_thumbnail_store(
        table_path(landing, "parsed_trips"),
        _read_asset_responses(spark, landing),
        store,
    )
    digests = store.pictures.read(
        F.when(F.col("seq").isNotNull(), F.md5("content")).alias("content_md5")
    )
    new_digests = digests.filter(F.col("seq").isNotNull()).select(
        asset_owner("file_name").alias("person_id"), "content_md5"
    )
    return states.join(new_digests, "person_id", "left")


def sync_thumbnails_day_by_day(spark: SparkSession, landing: str) -> DataFrame:
    """Sync thumbnails in date order and return each day's requests, their outcomes and the MD5 of new pictures."""
    store = thumbnails.ThumbnailStore(
        spark, scratch_path(spark, "thumbnails"), indexed=True
    )
    store.adopt(landing)
    outcomes = thumbnails.sync_day_by_day(
        table_path(landing, "parsed_trips"),
        _read_asset_responses(spark, landing),
        store,
    )
    digests = store.pictures.read(
        F.when(F.col("seq").isNotNull(), F.md5("content")).alias("content_md5")
    )
    with_digests = outcomes.withColumn("file_name", asset_name("person_id")).join(
        digests, ["file_name", "seq"], "left"
    )
    return with_digests.select("sync_date", "person_id", "outcome", "content_md5")


def thumbnail_coverage(spark: SparkSession, landing: str) -> DataFrame:
    """Count people per parsed file and role by thumbnail status: stored, blacklisted, no picture or pending."""
    inventory = asset_inventory(_files(spark, landing))
    return pictures.thumbnail_coverage(
        _read_parsed_trips(spark, landing), inventory, _read_blacklist(spark, landing)
    )


def stale_thumbnails(spark: SparkSession, landing: str) -> DataFrame:
    """Find people with a stale thumbnail; the sync skips stored IDs, so it never refreshes these."""
    return pictures.stale_thumbnails(
        _read_parsed_trips(spark, landing), _read_asset_responses(spark, landing)
    )


def audit_stored_images(spark: SparkSession, landing: str) -> DataFrame:
    """Flag empty, non-JPEG or truncated pictures and count how many people share each picture."""
    return pictures.audit_pictures(_files(spark, landing))


def thumbnail_coding_sample(spark: SparkSession, landing: str) -> DataFrame:
    """Export a reproducible sample of stored pictures per role, with their bytes, for manual labelling."""
    files = _files(spark, landing)
    sample = pictures.coding_sample(_read_parsed_trips(spark, landing), files)
    exported = sink_table(
        pictures.join_pictures(sample, files), scratch_path(spark, "coding-sample")
    )
    return exported.select(*sample.columns)

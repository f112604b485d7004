"""Third stage: apply the landed picture downloads to the store and the blacklist."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators.assets import (
    asset_inventory,
    build_daily_sync_decisions,
    build_sync_decisions,
    with_sync_date,
)
from ridelake.operators.bounded import distinct_values, filter_by_ids
from ridelake.operators.people import ROLES, appearances, validate_roles
from ridelake.schemas import DATE, BOOLEAN, LONG, STRING, record
from ridelake.scratch import Materialize, scratch_tables
from ridelake.sources.folders import Location
from ridelake.sources.id_index import IdIndex
from ridelake.sources.pictures import PictureStore, blacklist_add
from ridelake.sources.publishing import publish, run_concurrent_writes
from ridelake.sources.scans import blocked_ids, scan_blacklist, scan_parsed_trips
from ridelake.sources.stores import VersionedTable, read_partitions
from ridelake.sources.tables import filter_by_days, read_table, table_path

DECISIONS_SCHEMA = record(person_id=STRING, state=STRING, to_block=BOOLEAN)
DAILY_DECISIONS_SCHEMA = record(
    sync_date=DATE,
    person_id=STRING,
    thumbnail=STRING,
    seq=LONG,
    to_block=BOOLEAN,
    outcome=STRING,
)

_APPLIED_MARKER = "_APPLIED"


class ThumbnailStore:
    """Storage for pictures, the blacklist and sync decisions under one root directory.

    An ``indexed`` store also maintains bucketed indexes of stored and blacklisted IDs, so a sync shuffles only the IDs
    in its batch. This helps when the store is much larger than a batch. The setting does not affect results and may
    change between runs.
    """

    def __init__(self, spark: SparkSession, path: str, indexed: bool = False) -> None:
        self.spark = spark
        self.path = path
        self.indexed = indexed
        self.picture_index = IdIndex(spark, f"{path}/picture_index", "person_id")
        self.blacklist_index = IdIndex(spark, f"{path}/blacklist_index", "person_id")
        self.pictures_path = f"{path}/pictures"
        self.blacklist_path = f"{path}/blacklist"
        self.pictures = PictureStore(spark, self.pictures_path)
        self.decisions = VersionedTable(spark, f"{path}/decisions", DECISIONS_SCHEMA)
        self.daily_decisions = VersionedTable(
            spark, f"{path}/daily_decisions", DAILY_DECISIONS_SCHEMA
        )
        self.manifests = Location(spark, path) / "manifests"

    def blacklist(self) -> DataFrame:
        """Return the currently blacklisted person IDs."""
        return scan_blacklist(self.spark, self.blacklist_path)

    def known(
        self, parsed_trips: DataFrame, roles: Sequence[str], materialize: Materialize
    ) -> tuple[DataFrame, DataFrame]:
        """Return the stored and blacklisted IDs, covering at least the people with a given role in ``parsed_trips``."""
        if not self.indexed:
            return self.pictures.inventory().select("person_id"), self.blacklist()
        person_ids, *_ = run_concurrent_writes(
            self.spark,
            partial(
                materialize,
                appearances(parsed_trips, roles).select("person_id").distinct(),
            ),
            partial(self.picture_index.follow, {self.pictures_path: asset_inventory}),
            partial(self.blacklist_index.follow, {self.blacklist_path: blocked_ids}),
        )
        return self.picture_index.among(person_ids), self.blacklist_index.among(
            person_ids
        )

    def adopt(self, landing: str) -> None:
        """Import records missing from the store from the ``asset_files`` and ``blacklist`` landing tables."""
        blacklisted_ids = scan_blacklist(self.spark, table_path(landing, "blacklist"))
        run_concurrent_writes(
            self.spark,
            partial(
                self.pictures.adopt, read_table(self.spark, landing, "asset_files")
            ),
            partial(blacklist_add, blacklisted_ids, self.blacklist_path),
        )

    def apply(
        self,
        responses: DataFrame,
        to_block: DataFrame,
        to_store: DataFrame | None = None,
        blacklist_index: IdIndex | None = None,
    ) -> None:
        """Idempotently upsert the downloads for ``to_store`` (default: everyone) and blacklist ``to_block``."""
        blacklist_index = self.blacklist_index if self.indexed else blacklist_index
        run_concurrent_writes(
            self.spark,
            partial(self.pictures.upsert, responses, to_store),
            partial(blacklist_add, to_block, self.blacklist_path, blacklist_index),
        )


def sync_thumbnail_store(
    parsed_files: str | Sequence[str],
    responses: DataFrame,
    store: ThumbnailStore,
    roles: Sequence[str] = ROLES,
) -> DataFrame:
    """Store a picture for, or blacklist, the people in the parsed files who lack one. Return each person's ``state``.

    Both writes change who still needs a picture, so the decisions are persisted before either one runs.
    If the previous sync was interrupted, its pending decisions are applied first.
    """
    roles = validate_roles(roles)
    _apply_pending_decisions(store, responses)
    parsed_trips = scan_parsed_trips(store.spark, parsed_files)
    with scratch_tables(store.spark) as materialize:
        store.decisions.replace(
            build_sync_decisions(
                parsed_trips,
                *store.known(parsed_trips, roles, materialize),
                responses,
                roles,
            )
        )
    _apply_pending_decisions(store, responses)
    return store.decisions.read().drop("to_block")


def _apply_pending_decisions(store: ThumbnailStore, responses: DataFrame) -> None:
    for version_dir in store.decisions.current_folders():
        if not (version_dir / _APPLIED_MARKER).exists():
            decisions = store.decisions.read()
            store.apply(
                responses,
                decisions.filter("to_block"),
                decisions.filter(F.col("state") == "stored"),
            )
            (version_dir / _APPLIED_MARKER).write_text("")


def sync_day_by_day(
    parsed_files: str | Sequence[str],
    responses: DataFrame,
    store: ThumbnailStore,
    days: Sequence[dt.date] | None = None,
    roles: Sequence[str] = ROLES,
) -> DataFrame:
    """Sync the parsed files in date order, optionally limited to ``days``, and return the daily manifests.

    Each day processes only the people left unresolved by earlier days, using only the downloads up to that
    date. Days that already have a manifest are skipped. As in :func:`sync_thumbnail_store`, decisions are
    persisted before they are applied, and pending decisions from an interrupted run are applied first.
    """
    roles = validate_roles(roles)
    _apply_pending_daily_decisions(store, responses)
    parsed_trips = filter_by_days(
        with_sync_date(scan_parsed_trips(store.spark, parsed_files)), "sync_date", days
    )
    synced_partitions = set(store.manifests.partitions(["sync_date"]))
    if pending_days := [
        day
        for day in distinct_values(parsed_trips, "sync_date")
        if (str(day),) not in synced_partitions
    ]:
        rides = filter_by_days(parsed_trips, "sync_date", pending_days)
        with scratch_tables(store.spark) as materialize:
            decisions = build_daily_sync_decisions(
                rides, *store.known(rides, roles, materialize), responses, roles
            )
            store.daily_decisions.replace(
                decisions, note=" ".join(map(str, pending_days))
            )
        _apply_pending_daily_decisions(store, responses)
    return filter_by_days(
        read_partitions(store.manifests, DAILY_DECISIONS_SCHEMA), "sync_date", days
    )


def _apply_pending_daily_decisions(store: ThumbnailStore, responses: DataFrame) -> None:
    for version_dir in store.daily_decisions.current_folders():
        if not (version_dir / _APPLIED_MARKER).exists():
            decisions, days = (
                store.daily_decisions.read(),
                store.daily_decisions.note().split(),
            )
            store.apply(
                filter_by_ids(responses, decisions.select("seq").dropna()),
                decisions.filter("to_block"),
            )
            publish(
                decisions,
                store.manifests,
                ["sync_date"],
                expected=[[day] for day in days],
            )
            (version_dir / _APPLIED_MARKER).write_text("")

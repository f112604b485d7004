"""Incrementally update the picture manifest and picture store as rides and downloads arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ridelake.functions.paths import file_day
from ridelake.operators.assets import asset_inventory, get_forbidden_person_ids
from ridelake.operators.keyed import filled, keep_last
from ridelake.operators.people import ROLES, appearances, filter_result_files
from ridelake.plans.thumbnails import ThumbnailStore
from ridelake.schemas import INT, LONG, STRING, record
from ridelake.scratch import scratch_tables
from ridelake.sources.id_index import IdIndex
from ridelake.sources.scans import blocked_ids
from ridelake.sources.stores import UpsertTable
from ridelake.streaming.runner import apply_batches

_MANIFEST_SCHEMA = record(
    file_day=STRING,
    file_path=STRING,
    role=STRING,
    person_id=STRING,
    thumbnail=STRING,
    seq=LONG,
    pos=INT,
)


class StreamingManifest:
    """Track people with no stored picture at ingestion time, keeping their last URL per parsed file and role.

    Stored and blocked person IDs are held in a bucketed index that loads only new files from its source tables. Each
    batch is shuffled to match the index, which is never shuffled itself, and writes only its own rows.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self.table = UpsertTable(
            spark,
            f"{folder}/table",
            _MANIFEST_SCHEMA,
            partition_by="file_day",
            combine=_keep_last_appearance,
        )
        self.settled = IdIndex(spark, f"{folder}/settled", "person_id")

    def start(
        self,
        parsed_rides: DataFrame,
        pictures_path: str,
        blacklist_path: str,
        roles: Sequence[str] = ROLES,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start consuming parsed rides, checking each batch against the current pictures and blacklist.

        ``pictures_path`` is a picture store or any Parquet table with a ``file_name``. Either table may be missing.
        """

        def upsert_manifest(shown: DataFrame) -> None:
            self.settled.follow(
                {pictures_path: asset_inventory, blacklist_path: blocked_ids}
            )
            with scratch_tables(shown.sparkSession) as save:
                self.table.upsert(
                    save(self.settled.exclude(_keep_last_appearance(shown)))
                )

        with_thumbnails = appearances(filter_result_files(parsed_rides), roles).filter(
            filled("thumbnail")
        )
        candidates = with_thumbnails.withColumn(
            "file_day", file_day("file_path")
        ).select(*_MANIFEST_SCHEMA.names)
        return apply_batches(candidates, upsert_manifest, self.folder, every)

    def still_wanted(self) -> DataFrame:
        """Return the manifest, excluding people who had a stored picture or were blocked as of the last batch."""
        return self.settled.exclude(self.table.read())


def _keep_last_appearance(shown: DataFrame) -> DataFrame:
    return keep_last(
        shown, ["file_day", "file_path", "role", "person_id"], ["seq", "pos"]
    )


def stream_downloads(
    responses: DataFrame,
    store: ThumbnailStore,
    every: str | None = None,
    compact_after: int | None = None,
) -> StreamingQuery:
    """Apply a stream of download results to the store, keeping the highest ``seq`` regardless of arrival order.

    Forbidden responses are checked against a bucketed blacklist index. With ``compact_after``, the stream compacts the
    pictures once at least that many parts would benefit, and deletes the superseded parts that it wrote itself.
    Enable compaction only when no other job is reading the store.
    """

    def process_batch(batch: DataFrame) -> None:
        store.apply(
            batch,
            get_forbidden_person_ids(batch),
            blacklist_index=store.blacklist_index,
        )
        if compact_after and store.pictures.is_worth_compacting(compact_after):
            store.pictures.compact()

    return apply_batches(responses, process_batch, store.path, every)

"""The picture store and the blacklist."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridelake.functions.paths import asset_name
from ridelake.operators.assets import (
    asset_inventory,
    get_downloaded_files,
    exclude_people,
)
from ridelake.operators.bounded import distinct_values, filter_by_ids, get_column_bounds
from ridelake.operators.keyed import (
    drop_exact_duplicates,
    keep_last,
    lookup_join,
    union_by_name,
)
from ridelake.schemas import BLACKLIST, BINARY, TIMESTAMP_NTZ, INT, LONG, STRING, record
from ridelake.sources.folders import Location
from ridelake.sources.id_index import IdIndex
from ridelake.sources.plain_files import write_files
from ridelake.sources.scans import blocked_ids, scan_blacklist
from ridelake.sources.stores import AppendLog, VersionedTable

NAME_BUCKETS = 64

# seq is the download's sequence number, or null for a pre-existing file.
_STORED_FILES_SCHEMA = record(
    file_name=STRING, modified_at=TIMESTAMP_NTZ, content=BINARY, seq=LONG
)
_DROPPED_STATS_SCHEMA = record(dropped_versions=LONG, dropped_bytes=LONG)
_COMPACTED_FILES_SCHEMA = StructType(
    [*_STORED_FILES_SCHEMA, *_DROPPED_STATS_SCHEMA, *record(bucket=INT)]
)


class PictureStore:
    """Stores pictures as table rows, because billions of small files would overwhelm a file system.

    A newer download of a file is appended as a ``part`` and supersedes the older one, so a sync never rewrites stored
    data. :meth:`compact` later merges the parts into buckets by file name, keeping only the latest versions.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._log = AppendLog(
            spark, path, _STORED_FILES_SCHEMA, keys=("file_name", "seq")
        )
        # A bucket's version is the last part merged into it, and its note stores the bucket count.
        self._buckets = VersionedTable(
            spark, f"{path}/compacted", _COMPACTED_FILES_SCHEMA, partition_by="bucket"
        )
        self._finished = Location(spark, path) / "_compactions"

    def read(self, *columns: Column | str) -> DataFrame:
        """Return ``file_name``, ``seq`` and ``columns`` for each file's latest version, plus a ``versions`` count.

        The columns are computed before the shuffle, so selecting a digest does not shuffle the file content.
        """
        files = self._every().select(
            "file_name",
            "seq",
            *columns,
            (F.col("dropped_versions") + 1).alias("versions"),
        )
        return keep_last(files, ["file_name"], ["seq"], versions=F.sum("versions"))

    def compacted(self) -> DataFrame:
        """Return the files as of the last compaction, each with its ``dropped_versions`` and ``dropped_bytes``."""
        return self._buckets.read().drop("bucket")

    def inventory(self) -> DataFrame:
        """Return people with a stored picture, possibly with duplicates. The scan is distributed and skips content."""
        return asset_inventory(self._every().select("file_name"))

    def adopt(self, files: DataFrame) -> None:
        """Import files from an existing picture folder, skipping names already in the store."""
        new_files = files.join(self._every(), "file_name", "left_anti")
        self._append(new_files.withColumn("seq", F.lit(None).cast(LONG)))

    def upsert(self, responses: DataFrame, people: DataFrame | None = None) -> None:
        """Upsert each person's latest successful download, optionally restricted to ``people``.

        A download is skipped if the store already has the same or a newer version.
        """
        seq_bounds = get_column_bounds(responses, "seq")
        if seq_bounds is None:
            return
        latest = (
            get_downloaded_files(responses)
            .groupBy("file_name")
            .agg(F.max("seq").alias("seq"))
        )
        if people is not None:
            latest = latest.join(
                people.select(asset_name("person_id").alias("file_name")),
                "file_name",
                "left_semi",
            )
        # Select downloads by metadata first, so content is loaded only for the rows being stored.
        new_seqs = (
            latest.join(self._held_since(seq_bounds[0]), "file_name", "left")
            .filter(_is_newer())
            .select("seq")
        )
        self._append(
            drop_exact_duplicates(
                filter_by_ids(get_downloaded_files(responses), new_seqs), ["seq"]
            )
        )

    def add_versions(self, responses: DataFrame) -> None:
        """Like :meth:`upsert`, but keep every new download until compaction counts and drops superseded versions."""
        if seq_bounds := get_column_bounds(responses, "seq"):
            downloads = drop_exact_duplicates(get_downloaded_files(responses), ["seq"])
            self._append(
                lookup_join(
                    downloads, self._held_since(seq_bounds[0]), ["file_name"], "left"
                ).filter(_is_newer())
            )

    def compact(self, buckets: int = NAME_BUCKETS) -> list[Location]:
        """Keep only the latest version of each file, rewriting only the buckets that have new files.

        The first compaction fixes the number of ``buckets``. Buckets are committed one at a time, and every picture
        is still read exactly once after an interruption. Obsolete folders written by this instance are deleted, which
        invalidates previously read DataFrames. Obsolete folders from earlier runs are returned for a retention job.
        """
        if parts := self._open_parts():
            buckets = self._bucket_count() or buckets
            uncompacted = self._recent(parts).withColumn(
                "bucket", _file_name_bucket(buckets)
            )
            all_versions = self._buckets.read(
                distinct_values(uncompacted, "bucket")
            ).unionByName(uncompacted)
            size = F.octet_length("content")
            latest = keep_last(
                all_versions,
                ["bucket", "file_name"],
                ["seq"],
                dropped_versions=F.sum(F.col("dropped_versions") + 1) - 1,
                dropped_bytes=F.sum(F.col("dropped_bytes") + size),
            ).withColumn("dropped_bytes", F.col("dropped_bytes") - size)
            self._buckets.replace(
                latest, note=str(buckets), version=lambda _: parts[-1]
            )
            self._finished.partition(["through"], parts[-1:]).write_text("")
        compacted_parts = [
            ((), part)
            for part in set(self._log.numbers().get((), [])).difference(
                self._open_parts()
            )
        ]
        return [
            *self._log.remove_own(compacted_parts),
            *self._buckets.remove_own(self._buckets.superseded()),
        ]

    def is_worth_compacting(self, min_parts: int) -> bool:
        """Return whether ``min_parts`` or more parts are uncompacted and hold at least as many files as the buckets.

        This bounds write amplification to two rewritten files per added file, regardless of store size.
        """
        parts = self._open_parts()
        return (
            len(parts) >= min_parts
            and self._recent(parts).count() >= self.compacted().count()
        )

    def _append(self, files: DataFrame) -> None:
        self._log.append_unchecked(
            files, part=max(self._open_parts(), default=self._compacted_through()) + 1
        )

    def _every(self) -> DataFrame:
        uncompacted = self._recent(self._open_parts())
        return (
            uncompacted.unionByName(self.compacted())
            if self._buckets.root.exists()
            else uncompacted
        )

    def _held_since(self, min_seq: int) -> DataFrame:
        """Return each file's latest ``seq`` as ``held``. Ignoring rows below ``min_seq`` skips most data files."""
        return (
            self._every()
            .filter(F.col("seq") >= min_seq)
            .groupBy("file_name")
            .agg(F.max("seq").alias("held"))
        )

    def _recent(self, parts: list[int]) -> DataFrame:
        """Read the files in ``parts``, excluding those already merged by an interrupted compaction."""
        versions = {
            int(bucket): history[-1]
            for (bucket,), history in self._buckets.numbers().items()
        }
        part_dfs = []
        for merged, group in itertools.groupby(
            parts, lambda part: [b for b, last in versions.items() if last >= part]
        ):
            files = self._log.read_parts(((), part) for part in group)
            part_dfs.append(
                files.filter(~_file_name_bucket(self._bucket_count()).isin(merged))
                if merged
                else files
            )
        files = union_by_name(part_dfs or [self._log.read_parts([])])
        return files.withColumns(dict.fromkeys(_DROPPED_STATS_SCHEMA.names, F.lit(0)))

    def _open_parts(self) -> list[int]:
        last_compacted_part = self._compacted_through()
        return [
            part
            for part in self._log.numbers().get((), [])
            if part > last_compacted_part
        ]

    def _compacted_through(self) -> int:
        return max(
            (int(part) for (part,) in self._finished.partitions(["through"])),
            default=-1,
        )

    def _bucket_count(self) -> int:
        return int(self._buckets.note() or 0)


def _file_name_bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("file_name"), F.lit(buckets)).cast("int")


def _is_newer() -> Column:
    return F.col("held").isNull() | (F.col("seq") > F.col("held"))


def blacklist_add(people: DataFrame, path: str, index: IdIndex | None = None) -> None:
    """Append distinct IDs that are not already in the blacklist, creating it if needed.

    Jobs that call this often should pass an ``index`` to avoid rescanning and shuffling the blacklist.
    """
    spark = people.sparkSession
    ids = people.select("person_id").dropna().distinct()
    if index is None:
        new_ids = exclude_people(ids, scan_blacklist(spark, path))
    else:
        index.follow({path: blocked_ids})
        new_ids = index.exclude(ids)
    AppendLog(spark, path, BLACKLIST, keys=BLACKLIST.names).append_unchecked(new_ids)


def export_pictures(files: DataFrame, folder: str, shards: int | None = None) -> None:
    """Export each row's ``content`` as ``file_name`` in a folder accessible to every executor.

    A flat folder is listed by a single task, so set ``shards`` for more than a few million pictures.
    """
    write_files(files, folder, "file_name", shards=shards)

"""Incrementally written tables. Each write creates a new numbered folder, and files are immutable."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Sequence
from dataclasses import KW_ONLY, dataclass, field
from functools import cached_property
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegralType, StructType

from ridelake.functions.lists import array_literal
from ridelake.operators.bounded import collect_small, distinct_values
from ridelake.operators.keyed import drop_exact_duplicates
from ridelake.schemas import INT, LONG, STRING, record
from ridelake.sources.folders import (
    Location,
    Partition,
    map_in_parallel,
    read_published,
)
from ridelake.sources.formats import PARQUET, FileFormat
from ridelake.sources.publishing import publish, read_note

_BATCHES_PER_COMPACTION = 8
_BUCKET_BITS = 20

# Identifies a numbered folder within a partition.
NumberedPartition = tuple[Partition, int]

_KEY_RANGE_SCHEMA = record(number=INT, lowest=LONG, highest=LONG)
_FULL_KEY_RANGE = (-(2**63), 2**63 - 1)


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a typed DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return (
        spark.range(1)
        .select(F.inline(F.lit(None).cast(ArrayType(schema.toNullable()))))
        .limit(0)
    )


def read_partitions(root: Location, schema: StructType) -> DataFrame:
    """Read a Parquet table with write-once partitions, or return an empty DataFrame if none exist yet."""
    if not any(root.children()):
        return empty_frame(root.spark, schema)
    reader = PARQUET.reader(root.spark).schema(schema).option("basePath", root.path)
    return read_published(root.spark, [root.path], reader.load).select(*schema.names)


@dataclass(frozen=True)
class _NumberedFolders:
    """Base for tables stored as ``path/[<partition_by>=<value>/]<number_name>=<n>``. Partition values are never null."""

    number_name: ClassVar[str]

    spark: SparkSession
    path: str
    schema: StructType
    _: KW_ONLY
    partition_by: str | None = None
    file_format: FileFormat = PARQUET
    _written: set[NumberedPartition] = field(
        default_factory=set, init=False, compare=False
    )

    @cached_property
    def root(self) -> Location:
        return Location(self.spark, self.path)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self.numbers())

    @property
    def _columns(self) -> list[str]:
        return [self.partition_by] if self.partition_by else []

    def numbers(
        self, partitions: Iterable[object] | None = None
    ) -> dict[Partition, list[int]]:
        """Return the sorted folder numbers for each of the given partitions (all by default)."""
        if partitions is not None:
            selected = [(str(value),) for value in partitions]
            return {
                partition: used
                for partition, used in zip(
                    selected, map_in_parallel(self._used, selected)
                )
                if used
            }
        numbers = {}
        for *partition, number in self.root.partitions(
            [*self._columns, self.number_name]
        ):
            numbers.setdefault(tuple(partition), []).append(int(number))
        return {partition: sorted(used) for partition, used in numbers.items()}

    def _used(self, partition: Partition) -> list[int]:
        folder = self.root.partition(self._columns, partition)
        return sorted(
            int(number) for (number,) in folder.partitions([self.number_name])
        )

    def _folder(self, partition: Partition, number: int) -> Location:
        return self.root.partition(
            [*self._columns, self.number_name], [*partition, number]
        )

    def _load(self, paths: list[str]) -> DataFrame:
        if not paths:
            return empty_frame(self.spark, self.schema)
        options = (
            {"basePath": self.path}
            if self.partition_by
            else {"recursiveFileLookup": True}
        )
        df = (
            self.file_format.reader(self.spark)
            .schema(self.schema)
            .options(**options)
            .load(paths)
        )
        return df.to(self.schema.toNullable())

    def _read(self, folders: Iterable[NumberedPartition]) -> DataFrame:
        return self._load([self._folder(*folder_key).path for folder_key in folders])

    def _touched(self, df: DataFrame) -> list | None:
        return distinct_values(df, self.partition_by) if self.partition_by else None

    def _publish(
        self,
        df: DataFrame,
        get_number: Callable[[Partition], int] | None = None,
        **options,
    ) -> None:
        is_new_table = not self.root.exists()

        def get_next_number(partition: Partition) -> int:
            return 0 if is_new_table else max(self._used(partition), default=-1) + 1

        def get_target_folder(partition: Partition) -> Location:
            return self._folder(partition, (get_number or get_next_number)(partition))

        published = publish(
            df,
            self.root,
            self._columns,
            self.file_format,
            target=get_target_folder,
            **options,
        )
        self._written.update(
            (partition, int(folder.name.partition("=")[2]))
            for partition, folder in published.items()
        )

    def remove_own(self, folders: Iterable[NumberedPartition]) -> list[Location]:
        """Delete the given folders that this instance wrote, and return the locations of the rest."""
        folders = set(folders)
        owned_folders = folders & self._written
        map_in_parallel(
            lambda folder_key: self._folder(*folder_key).remove(), owned_folders
        )
        self._written.difference_update(owned_folders)
        return [
            self._folder(*folder_key) for folder_key in sorted(folders - owned_folders)
        ]

    def _expire_own(self, get_retained: Callable[[int], Iterable[int]]) -> None:
        """Delete this instance's folders, except those ``get_retained`` returns for its latest write to each partition."""
        latest = dict(sorted(self._written))
        self.remove_own(
            (partition, n)
            for partition, n in self._written
            if n not in get_retained(latest[partition])
        )


@dataclass(frozen=True)
class VersionedTable(_NumberedFolders):
    """A table whose partitions are replaced in full. The highest ``version`` of each partition is current."""

    number_name = "version"

    def current_folders(
        self, partitions: Iterable[object] | None = None
    ) -> list[Location]:
        """Return the current version's folder for each of the given partitions (all by default)."""
        return [
            self._folder(partition, versions[-1])
            for partition, versions in self.numbers(partitions).items()
        ]

    def superseded(self) -> list[NumberedPartition]:
        """Return the old versions that new readers no longer use."""
        return [
            (partition, number)
            for partition, versions in self.numbers().items()
            for number in versions[:-1]
        ]

    def superseded_folders(self) -> list[Location]:
        """Return the folders of the :meth:`superseded` versions, for a retention job to expire."""
        return [self._folder(*folder_key) for folder_key in self.superseded()]

    def retire_superseded(self) -> None:
        """Hide superseded versions so that any reader of the table folder sees each row once."""
        map_in_parallel(
            lambda folder: folder.retire(self.root), self.superseded_folders()
        )

    def expire_own_versions(self) -> None:
        """Delete versions this instance wrote and has since replaced twice. Long-running jobs call this periodically."""
        self._expire_own(lambda latest: (latest - 1, latest))

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read a snapshot of the current rows. It stays valid until their version is retired or expired."""
        return self._load([folder.path for folder in self.current_folders(partitions)])

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[object] = (),
        note: str | None = None,
        version: Callable[[Partition], int] | None = None,
    ) -> None:
        """Replace the partitions present in ``df``, plus the listed ``partitions`` even if it has no rows for them.

        ``version`` optionally supplies each partition's new, higher version, such as the number of its latest input.
        """
        self._publish(
            df, version, expected=[[value] for value in partitions], note=note
        )

    def merge(
        self, batch: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Replace the partitions affected by ``batch`` with ``combine(existing rows, batch)``.

        Partitions are committed one at a time. After a partial failure, retry the batch: ``combine``
        must be idempotent.
        """
        affected_partitions = self._touched(batch) if self.root.exists() else None
        if affected_partitions != []:
            self.replace(
                combine(self.read(affected_partitions), batch),
                affected_partitions or (),
            )
            self.expire_own_versions()

    def note(self) -> str:
        """Return the current version's commit note, using the first partition if there are several."""
        return "".join(map(read_note, self.current_folders()[:1]))


@dataclass(frozen=True, kw_only=True)
class AppendLog(_NumberedFolders):
    """An append-only table with one ``part`` per write. Rows with equal, non-null ``keys`` are duplicates.

    If the first key is an integer, :meth:`append` stores its min/max statistics with each part. These keys increase
    over time, so a batch of new rows can be deduplicated without reading any existing part.
    """

    number_name = "part"

    keys: Sequence[str]
    _spans: dict[NumberedPartition, tuple[int, ...]] = field(
        default_factory=dict, init=False, compare=False
    )

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the given partitions (all by default) without listing any others."""
        folders = (
            [self.root]
            if partitions is None
            else [self.root.partition(self._columns, [v]) for v in partitions]
        )
        return read_published(
            self.spark,
            [folder.path for folder in folders if any(folder.children())],
            self._load,
        )

    def read_parts(self, parts: Iterable[NumberedPartition]) -> DataFrame:
        """Read a subset of the parts listed by :meth:`numbers`."""
        return self._read(parts)

    def append(self, df: DataFrame, may_repeat: bool = True) -> None:
        """Append rows with new keys. Only parts that may contain an incoming key are read."""
        new_df = drop_exact_duplicates(df, self.keys) if may_repeat else df
        if self.root.exists():
            new_df = new_df.join(
                self._read(self.parts_that_may_hold(df)), list(self.keys), "left_anti"
            )
        self._publish(
            new_df.select(*self.schema.names),
            note=self._note_spans if self._has_spans else None,
        )

    def append_unchecked(self, df: DataFrame, part: int | None = None) -> None:
        """Append rows as the next part or a given unused ``part``. The caller guarantees they are distinct and new."""
        self._publish(
            df.select(*self.schema.names), None if part is None else lambda _: part
        )

    def parts_that_may_hold(self, df: DataFrame) -> list[NumberedPartition]:
        """Return the parts in the partitions affected by ``df``, pruned by min/max statistics on the first key."""
        parts = [
            (partition, n)
            for partition, used in self.numbers(self._touched(df)).items()
            for n in used
        ]
        if not (parts and self._has_spans):
            return parts
        key_ranges = zip(parts, map_in_parallel(self._span, parts))
        entries = [
            {
                "label": "".join(partition),
                "spans": [
                    dict(zip(_KEY_RANGE_SCHEMA.names, (n, *bounds)))
                    for (_, n), bounds in group
                ],
            }
            for partition, group in itertools.groupby(
                key_ranges, key=lambda item: item[0][0]
            )
        ]
        ranges_by_label = F.map_from_entries(
            array_literal(
                entries, record(label=STRING, spans=ArrayType(_KEY_RANGE_SCHEMA))
            )
        )
        key = F.col(self.keys[0])
        label = F.concat_ws("", *self._columns)
        matching_ranges = F.filter(
            F.try_element_at(ranges_by_label, label),
            lambda r: key.between(r["lowest"], r["highest"]),
        )
        candidate_parts = collect_small(
            df.select(*self._columns, F.explode(matching_ranges["number"])).distinct()
        )
        return sorted(
            (tuple(map(str, partition)), number)
            for *partition, number in candidate_parts
        )

    @property
    def _has_spans(self) -> bool:
        return isinstance(self.schema[self.keys[0]].dataType, IntegralType)

    def _span(self, part: NumberedPartition) -> tuple[int, ...]:
        if part not in self._spans:
            self._spans[part] = (
                tuple(map(int, read_note(self._folder(*part)).split()))
                or _FULL_KEY_RANGE
            )
        return self._spans[part]

    def _note_spans(self, staging_folder: Location) -> dict[Partition, str]:
        staged_df = (
            self.file_format.reader(self.spark)
            .schema(self.schema)
            .load(staging_folder.path)
        )
        key_ranges = collect_small(
            staged_df.groupBy(*self._columns)
            .agg(F.min(self.keys[0]), F.max(self.keys[0]))
            .dropna()
        )
        return {
            tuple(map(str, partition)): f"{min_key} {max_key}"
            for *partition, min_key, max_key in key_ranges
        }


@dataclass(frozen=True, kw_only=True)
class UpsertTable(_NumberedFolders):
    """A merge-on-read table. Each batch writes only its own rows, and ``combine`` resolves the current row per key.

    Every eighth ``change`` in a partition compacts the previous seven, every 64th the previous 63, and so on. Both
    write amplification and the number of changes opened per read are therefore logarithmic.
    """

    number_name = "change"

    combine: Callable[[DataFrame], DataFrame]

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the current rows of the given partitions (all by default)."""
        changes = self._live_changes(partitions)
        return (
            self._read(changes)
            if len(changes) == len(dict(changes))
            else self.combine(self._read(changes))
        )

    def note(self) -> str:
        """Return the commit note of the latest change to an unpartitioned table."""
        return "".join(
            read_note(self._folder(*change)) for change in self._live_changes()[:1]
        )

    def upsert(self, updates_df: DataFrame, note: str | None = None) -> None:
        """Upsert a batch that has already been reduced by ``combine``.

        Partitions are committed one at a time. If a partial failure is possible, ``combine`` must be idempotent so
        that the batch can be retried.
        """
        df = updates_df.select(*self.schema.names)
        if self.root.exists():
            changes = self._live_changes(self._touched(updates_df))
            latest = dict(sorted(changes))
            if to_compact := [
                (partition, n)
                for partition, n in changes
                if n not in _get_active_changes(latest[partition] + 1)
            ]:
                df = self.combine(self._read(to_compact).unionByName(df))
        self._publish(df, note=note)
        self._expire_own(
            lambda latest: [
                *_get_active_changes(latest),
                *_get_active_changes(latest - 1),
            ]
        )

    def _live_changes(
        self, partitions: Iterable[object] | None = None
    ) -> list[NumberedPartition]:
        return [
            (partition, n)
            for partition, used in self.numbers(partitions).items()
            for n in _get_active_changes(used[-1])
        ]


def _get_active_changes(latest: int) -> list[int]:
    """Return the change numbers, in descending order, that cover every batch up to ``latest`` exactly once."""
    active_changes = []
    while latest >= 0:
        active_changes.append(latest)
        num_batches = 1
        while (latest + 1) % (num_batches * _BATCHES_PER_COMPACTION) == 0:
            num_batches *= _BATCHES_PER_COMPACTION
        latest -= num_batches
    return active_changes


def id_bucket(id_column: str) -> Column:
    """Return an ID's fixed-width range bucket. IDs increase over time, so rows without a date are partitioned by it."""
    return F.shiftright(id_column, _BUCKET_BITS)

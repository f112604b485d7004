"""An ID index stored as a bucketed table, so joining a batch against it never shuffles the index."""

from __future__ import annotations

import contextlib
import json
import uuid
from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators.bounded import collect_small
from ridelake.operators.keyed import union_by_name
from ridelake.schemas import STRING, record
from ridelake.sources.folders import (
    Location,
    escape_glob,
    map_in_parallel,
    read_published,
)
from ridelake.sources.formats import PARQUET
from ridelake.sources.publishing import NOTE_FILE, read_note
from ridelake.sources.stores import empty_frame

# Maps each source Parquet table's path to a function that extracts its IDs.
Sources = Mapping[str, Callable[[DataFrame], DataFrame]]

# (source path, file path, file size, modification time)
_File = tuple[str, str, int, int]

_LAYOUT_COLUMNS = ("generation", "buckets", "part")
_MIN_BUCKETS = 8
_PARTS_PER_GENERATION = 256
# Maximum number of IDs to push down as an IN filter. More would scan most of the index anyway.
_MAX_LOOKUP_IDS = 1_000


class IdIndex:
    """An index of the distinct string IDs in a set of Parquet tables, bucketed by ID.

    Each ``part`` records its source files, so updates read only new files. If a file was modified or deleted, or
    there are too many parts, the index is rebuilt as the next ``generation``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        id_name: str,
        ids_per_bucket: int = 4_000_000,
    ) -> None:
        self.spark = spark
        self.root = Location(spark, path)
        self.id_name = id_name
        self.ids_per_bucket = ids_per_bucket

    def follow(self, sources: Sources) -> None:
        """Sync the index with the current state of the source tables. Missing tables are treated as empty."""
        files = {file for source in sources for file in self._files_of(source)}
        generation, buckets, parts = self._current()
        indexed_files = {
            tuple(file)
            for manifest in map_in_parallel(read_note, parts)
            for file in json.loads(manifest)
        }
        if files == indexed_files:
            return
        if (
            not parts
            or not indexed_files <= files
            or len(parts) >= _PARTS_PER_GENERATION
        ):
            generation, parts, indexed_files = generation + 1, [], set()
            buckets = max(
                _MIN_BUCKETS,
                self._ids_in(files, sources).count() // self.ids_per_bucket,
            )

        ids = (
            self._ids_in(files - indexed_files, sources)
            .distinct()
            .repartition(buckets, self.id_name)
        )
        with self.root.staging() as staging_dir, self._table_name() as table:
            writer = (
                PARQUET.writer(ids).bucketBy(buckets, self.id_name).sortBy(self.id_name)
            )
            writer.saveAsTable(table, path=staging_dir.full_path)
            (staging_dir / NOTE_FILE).write_text(
                json.dumps(sorted(files - indexed_files))
            )
            staging_dir.move_to(
                self.root.partition(_LAYOUT_COLUMNS, [generation, buckets, len(parts)])
            )

    def read(self) -> DataFrame:
        """Return the indexed IDs, possibly with duplicates. Joining on them shuffles only the other side."""
        generation, buckets, parts = self._current()
        if not parts:
            return empty_frame(self.spark, record(**{self.id_name: STRING}))
        # Spark reads bucketing metadata only from the catalog. The DataFrame stays valid after the table is dropped.
        folder = self.root.partition(_LAYOUT_COLUMNS[:2], [generation, buckets])
        with self._table_name() as table:
            self.spark.sql(
                f"CREATE TABLE {table} ({self.id_name} string) USING parquet OPTIONS (recursiveFileLookup true)"
                f" CLUSTERED BY ({self.id_name}) INTO {buckets} BUCKETS LOCATION {{location}}",
                location=folder.full_path,
            )
            return self.spark.table(table)

    def exclude(self, df: DataFrame) -> DataFrame:
        """Return rows whose ID is not in the index. Pre-aggregate skewed IDs, since a bucket is never split.

        If the index is large and ``df`` has few IDs, only the buckets and pages that could contain them are read.
        """
        return self._join(df, "left_anti")

    def among(self, df: DataFrame) -> DataFrame:
        """Return rows whose ID is in the index, at the same cost as :meth:`exclude`."""
        return self._join(df, "left_semi")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        indexed_ids = self.read()
        if self._current()[1] > _MIN_BUCKETS:
            lookup_ids = (
                df.select(self.id_name).dropna().distinct().take(_MAX_LOOKUP_IDS + 1)
            )
            if len(lookup_ids) <= _MAX_LOOKUP_IDS:
                indexed_ids = indexed_ids.filter(
                    F.col(self.id_name).isin([value for (value,) in lookup_ids])
                )
        return df.join(indexed_ids, self.id_name, how).select(*df.columns)

    def _current(self) -> tuple[int, int, list[Location]]:
        partitions = sorted(
            tuple(map(int, values)) for values in self.root.partitions(_LAYOUT_COLUMNS)
        )
        latest = partitions[-1][:2] if partitions else (-1, 0)
        return *latest, [
            self.root.partition(_LAYOUT_COLUMNS, values)
            for values in partitions
            if values[:2] == latest
        ]

    def _files_of(self, source: str) -> list[_File]:
        if not Location(self.spark, source).exists():
            return []
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files = read_published(self.spark, [source], reader.load)
        metadata = files.select("path", "length", F.unix_millis("modificationTime"))
        return [(source, *file) for file in collect_small(metadata)]

    def _ids_in(self, files: set[_File], sources: Sources) -> DataFrame:
        id_dfs = [empty_frame(self.spark, record(**{self.id_name: STRING}))]
        for source, extract_ids in sources.items():
            if paths := [
                escape_glob(path)
                for file_source, path, *_ in files
                if file_source == source
            ]:
                id_dfs.append(
                    extract_ids(self.spark.read.parquet(*paths)).select(self.id_name)
                )
        return union_by_name(id_dfs).dropna()

    @contextlib.contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a unique name for an external table and drop the table on exit, leaving its files in place."""
        name = f"ridelake_ids_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

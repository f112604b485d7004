"""Incrementally ingest response logs that collectors are still appending to."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ridelake.operators.keyed import union_by_name
from ridelake.schemas import INT, LONG, STRING, record
from ridelake.scratch import scratch_tables
from ridelake.sources.folders import Location
from ridelake.sources.formats import PARQUET
from ridelake.sources.growing_files import stream_file_growth
from ridelake.sources.json_scanner import GAP, INTERRUPTED_LOG, MARKER, RESPONSE_LOG
from ridelake.sources.record_files import locate_records
from ridelake.sources.scans import log_records
from ridelake.sources.stores import read_partitions
from ridelake.sources.tables import BYTES_PER_BATCH
from ridelake.streaming.runner import apply_listed_batches

_RECORD_POSITION_SCHEMA = record(
    file_path=STRING, record_no=LONG, byte_offset=LONG, byte_length=LONG
)
_INGESTED_RECORDS_SCHEMA = StructType(
    [*_RECORD_POSITION_SCHEMA, *record(body=STRING, part=INT, kind=STRING)]
)

# Each log has one row of this kind that marks where its unconsumed remainder starts, even if the remainder is empty.
_REMAINDER_KIND = "rest"


class LogIngest:
    """Ingest each page and failure marker in a folder of logs exactly once, as soon as it is complete.

    Each batch resumes after the last complete record of every log, splitting the read across tasks as needed.
    New records and updated log offsets are committed together as one ``part``, so replaying a batch is idempotent.
    A backlog is committed in parts of about ``bytes_per_part`` new bytes; an interruption loses only the current part.

    A partial page left by a killed collector blocks everything appended after it. With ``skip_damage``, it is
    recorded as a gap once a complete page with a trip list is found starting anywhere after its first byte.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        range_bytes: int | None = None,
        bytes_per_part: int = BYTES_PER_BATCH,
        skip_damage: bool = False,
    ) -> None:
        if bytes_per_part < 1:
            raise ValueError("bytes_per_part must be at least 1")
        self.spark = spark
        self.folder = folder
        self.range_bytes = range_bytes
        self.bytes_per_part = bytes_per_part
        self._root = Location(spark, folder) / "records"
        self._layout = INTERRUPTED_LOG if skip_damage else RESPONSE_LOG

    def start(self, log_dir: str, every: str | None = None) -> StreamingQuery:
        """Start ingesting all files under ``log_dir``."""
        return apply_listed_batches(
            stream_file_growth(self.spark, log_dir),
            partial(self._take, log_dir),
            self.folder,
            every,
        )

    def parts(self) -> int:
        """Return the number of committed parts. Parts are numbered from 0."""
        return len(self._root.partitions(["part"]))

    def pages(self) -> DataFrame:
        """Return the ingested pages with their raw JSON ``body``, log position and ``part``."""
        return read_partitions(self._root, _INGESTED_RECORDS_SCHEMA).filter(
            F.col("kind") == "page"
        )

    def markers(self) -> DataFrame:
        """Return the markers for undecodable responses. They share record numbering with the pages."""
        return read_partitions(self._root, _INGESTED_RECORDS_SCHEMA).filter(
            F.col("kind") == MARKER
        )

    def gaps(self) -> DataFrame:
        """Return the corrupt byte ranges skipped by ``skip_damage``. They share record numbering with the pages."""
        return (
            read_partitions(self._root, _INGESTED_RECORDS_SCHEMA)
            .filter(F.col("kind") == GAP)
            .drop("body")
        )

    def held(self) -> DataFrame:
        """Return the offset and length of the unparsed tail of each log that does not end with a complete record."""
        return (
            self._rests(self.parts())
            .filter(F.col("byte_length") > 0)
            .withColumn("kind", F.lit("held"))
        )

    def _rests(self, part_count: int) -> DataFrame:
        return read_partitions(
            self._root.partition(["part", "kind"], [part_count - 1, _REMAINDER_KIND]),
            _RECORD_POSITION_SCHEMA,
        )

    def _take(self, log_dir: str, file_sizes: DataFrame) -> None:
        has_backlog = True
        while has_backlog:
            has_backlog = self._take_part(log_dir, file_sizes)

    def _take_part(self, log_dir: str, file_sizes: DataFrame) -> bool:
        """Ingest the same fraction of each log's new bytes and return whether a backlog remains."""
        part = self.parts()
        offsets = self._rests(part)
        files = file_sizes.join(
            offsets.withColumnRenamed("file_path", "name"), "name", "left"
        )
        files = files.fillna({"record_no": 1, "byte_offset": 0, "byte_length": 0})
        with scratch_tables(self.spark) as save:
            new_bytes = F.col("size") - F.col("byte_offset") - F.col("byte_length")
            changed_files = save(files.filter(new_bytes > 0))
            if not (backlog_bytes := changed_files.agg(F.sum(new_bytes)).first()[0]):
                return False
            deferred_bytes = F.floor(
                new_bytes * max(0.0, 1 - self.bytes_per_part / backlog_bytes)
            )
            files_to_scan = changed_files.withColumn(
                "size", F.col("size") - deferred_bytes
            ).withColumnRenamed("byte_offset", "origin")
            located = locate_records(
                files_to_scan, log_dir, self._layout, self.range_bytes, save
            )
            counters = changed_files.selectExpr(
                "name AS file_path", "record_no - 1 AS records_taken", "0 AS keys_taken"
            )
            next_record_no = F.col("records_taken") + F.col("records") + 1
            next_offset = F.coalesce("torn_at", "size")
            scan_results = located.summaries().join(counters, "file_path")
            new_offsets = scan_results.select(
                "file_path", next_record_no, next_offset, F.col("size") - next_offset
            ).toDF(*_RECORD_POSITION_SCHEMA.names)
            unchanged = offsets.join(counters, "file_path", "left_anti")
            rows = union_by_name(
                [log_records(located.after(counters)), new_offsets, unchanged]
            ).fillna({"kind": _REMAINDER_KIND})
            with self._root.staging() as staging_dir:
                PARQUET.writer(rows).partitionBy("kind").save(staging_dir.path)
                staging_dir.move_to(self._root.partition(["part"], [part]))
        return backlog_bytes > self.bytes_per_part

"""Incrementally ingest dump files that collectors are still rewriting.

A collector saves its full list of attempts on every crash and again on completion. Each save overwrites the file with
the existing elements followed by new ones, so the file is briefly empty or truncated, and its closing bracket moves.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, StructType

from ridelake.operators.keyed import filled, keep_last, union_by_name
from ridelake.operators.rides import parse_dump_elements, parse_record_payloads
from ridelake.schemas import BINARY, INT, LONG, RIDE, STRING, record
from ridelake.scratch import scratch_tables
from ridelake.sources.folders import Location
from ridelake.sources.formats import PARQUET
from ridelake.sources.growing_files import stream_file_changes, with_file_fingerprint
from ridelake.sources.json_scanner import JSON_LIST, OBJECT, TORN
from ridelake.sources.record_files import locate_records
from ridelake.sources.stores import read_partitions
from ridelake.sources.tables import BYTES_PER_BATCH
from ridelake.streaming.runner import apply_listed_batches

WHOLE = "whole"
EMPTY = "empty"
SHORTER = "shorter"
BEHIND = "behind"

_RECORD, _PLACE = "record", "place"
_RECORDS_SCHEMA = StructType(
    [
        *record(
            file_path=STRING,
            edition=INT,
            record_no=INT,
            row_no=LONG,
            byte_offset=LONG,
            byte_length=LONG,
        ),
        *record(
            trip_key=STRING,
            status=STRING,
            web_scrape_time=LONG,
            ride=STRING,
            rating=ArrayType(STRING),
        ),
        *record(part=INT, kind=STRING),
    ]
)
_INGESTED_COUNTS_SCHEMA = record(bytes_taken=LONG, records_taken=LONG, keys_taken=LONG)
_FILE_OFFSETS_SCHEMA = StructType(
    [
        *record(file_path=STRING, edition=INT, state=STRING, size=LONG),
        *_INGESTED_COUNTS_SCHEMA,
        *record(stamp=STRING, head=BINARY, tail=BINARY),
    ]
)


class DumpIngest:
    """Ingest each attempt in a folder of dumps exactly once, however often its file is rewritten.

    Each batch resumes after the last complete object of every changed file, splitting the read across tasks as needed.
    New records and updated file offsets are committed together as one ``part``, so replaying a batch is idempotent.
    A backlog is committed in parts of about ``bytes_per_part`` new bytes; an interruption loses only the current part.

    Ingested bytes are fingerprinted by their head and tail, so a same-length change in between is not detected.
    A file with a different fingerprint, or with a complete but shorter list, is treated as a new dump of the same name.
    It is read from the start as the next ``edition``, and records from earlier editions are retained.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        range_bytes: int | None = None,
        bytes_per_part: int = BYTES_PER_BATCH,
    ) -> None:
        if bytes_per_part < 1:
            raise ValueError("bytes_per_part must be at least 1")
        self.spark = spark
        self.folder = folder
        self.range_bytes = range_bytes
        self.bytes_per_part = bytes_per_part
        self._root = Location(spark, folder) / "records"

    def start(self, dump_dir: str, every: str | None = None) -> StreamingQuery:
        """Start ingesting all files under ``dump_dir``. If a file shrinks mid-read, the query fails; restart it."""
        return apply_listed_batches(
            stream_file_changes(self.spark, dump_dir),
            partial(self._take, dump_dir),
            self.folder,
            every,
        )

    def parts(self) -> int:
        """Return the number of committed parts. Parts are numbered from 0."""
        return len(self._root.partitions(["part"]))

    def records(self) -> DataFrame:
        """Return the records of all editions with their ``part``, leaving rides and ratings as raw JSON."""
        return (
            read_partitions(self._root, _RECORDS_SCHEMA)
            .filter(F.col("kind") == _RECORD)
            .drop("kind")
        )

    def attempts(self, ride_type: StructType = RIDE) -> DataFrame:
        """Return :meth:`records` with the JSON payloads parsed into typed columns."""
        return parse_record_payloads(self.records(), ride_type)

    def open_trips(self) -> DataFrame:
        """Return, per file, the trips whose latest attempt failed and that a crashed collector must retry."""
        statuses = self.records().select(
            "file_path", "trip_key", "edition", "row_no", "status"
        )
        latest = keep_last(statuses, ["file_path", "trip_key"], ["edition", "row_no"])
        return latest.filter(F.col("status") == "retry").select("file_path", "trip_key")

    def files(self) -> DataFrame:
        """Return each file's ``edition``, ``state``, ``size`` and ``bytes_taken`` as of its last scan.

        The state is ``whole``, ``torn``, ``empty``, or ``shorter`` (smaller than the ingested bytes, e.g. mid-rewrite).
        While a backlog remains, the state is ``behind`` and ``size`` is the offset scanned so far.
        """
        return self._places(self.parts()).select(
            "file_path", "edition", "state", "size", "bytes_taken"
        )

    def _places(self, part_count: int) -> DataFrame:
        return read_partitions(
            self._root.partition(["part", "kind"], [part_count - 1, _PLACE]),
            _FILE_OFFSETS_SCHEMA,
        )

    def _take(self, dump_dir: str, changes: DataFrame) -> None:
        has_backlog = True
        while has_backlog:
            has_backlog = self._take_part(dump_dir, changes)

    def _take_part(self, dump_dir: str, changes: DataFrame) -> bool:
        """Ingest the same fraction of each changed file's new bytes and return whether a backlog remains."""
        part = self.parts()
        offsets = self._places(part)
        with scratch_tables(self.spark) as save:
            changed_files = save(_resolve_resume_offsets(changes, offsets, dump_dir))
            if (backlog_bytes := changed_files.agg(F.sum("growth")).first()[0]) is None:
                return False
            files = _limit_file_growth(
                changed_files,
                self.bytes_per_part / max(backlog_bytes, self.bytes_per_part),
            )
            files_to_scan = files.withColumnRenamed("file_path", "name")
            located = locate_records(
                files_to_scan, dump_dir, JSON_LIST, self.range_bytes, save
            )
            scan_results = save(
                files.join(located.summaries().drop("size"), "file_path")
            )
            is_being_rewritten = F.col("is_shorter") & filled("torn_at")
            ready_files = _assign_editions(scan_results.filter(~is_being_rewritten))

            numbered = located.after(
                ready_files.select(
                    "file_path", "edition", *_INGESTED_COUNTS_SCHEMA.names
                )
            )
            records = parse_dump_elements(
                numbered.records("edition").filter(F.col("kind") == OBJECT),
                carry=["edition"],
            )
            new_offsets = (
                _advance_offsets(ready_files, dump_dir),
                scan_results.filter(is_being_rewritten).withColumn(
                    "state", F.lit(SHORTER)
                ),
                offsets.join(files, "file_path", "left_anti"),
            )
            offset_rows = union_by_name(
                df.to(_FILE_OFFSETS_SCHEMA) for df in new_offsets
            ).withColumn("kind", F.lit(_PLACE))
            rows = union_by_name(
                [records.withColumn("kind", F.lit(_RECORD)), offset_rows]
            )
            with self._root.staging() as staging_dir:
                PARQUET.writer(rows).partitionBy("kind").save(staging_dir.path)
                staging_dir.move_to(self._root.partition(["part"], [part]))
        return backlog_bytes > self.bytes_per_part


def _resolve_resume_offsets(
    changes: DataFrame, offsets: DataFrame, dump_dir: str
) -> DataFrame:
    """Return the changed files with their current ``size`` and resume offset ``origin`` (0 if resuming is unsafe).

    ``growth`` excludes bytes scanned by earlier parts of a backlog, so an oversized record cannot stall ingestion.
    """
    files = changes.withColumnRenamed("name", "file_path")
    joined = files.join(
        offsets.withColumnsRenamed({"stamp": "seen", "size": "seen_size"}),
        "file_path",
        "left",
    )
    modified = (
        joined.filter(~F.col("stamp").eqNullSafe(F.col("seen")))
        .fillna(0, _INGESTED_COUNTS_SCHEMA.names)
        .fillna({"edition": 1})
    )
    head_matches, tail_matches = (
        F.startswith(name, f"found.{name}") for name in ("head", "tail")
    )
    is_same_dump = (head_matches & tail_matches).eqNullSafe(True)
    is_truncated = F.col("found.size") < F.col("bytes_taken")
    resume_columns = {
        "size": F.col("found.size"),
        "is_shorter": is_same_dump & is_truncated,
        "origin": F.when(is_same_dump & ~is_truncated, F.col("bytes_taken")).otherwise(
            0
        ),
    }
    resolved = (
        with_file_fingerprint(modified, dump_dir, "bytes_taken")
        .filter(filled("found"))
        .withColumns(resume_columns)
        .drop("found")
    )
    is_catching_up = (F.col("state") == BEHIND) & (
        F.col("origin") == F.col("bytes_taken")
    )
    scanned_bytes = F.when(is_catching_up, F.least("seen_size", "size")).otherwise(
        F.col("origin")
    )
    return resolved.withColumn("growth", F.col("size") - scanned_bytes)


def _limit_file_growth(files: DataFrame, fraction: float) -> DataFrame:
    """Cap each file's read at a fraction of its growth, clearing ``stamp`` on capped files so they are read again.

    Truncated files are never capped, because only the end of the file shows whether a rewrite is still in progress.
    """
    deferred_bytes = F.when(F.col("is_shorter"), 0).otherwise(
        F.floor(F.col("growth") * (1 - fraction))
    )
    return files.withColumns(
        {
            "size": F.col("size") - deferred_bytes,
            "stamp": F.when(deferred_bytes == 0, F.col("stamp")),
        }
    )


def _assign_editions(scan_results: DataFrame) -> DataFrame:
    """Increment ``edition`` and reset the ingestion counters for files that were reread from the start."""
    is_replaced = F.col("origin") < F.col("bytes_taken")
    counters = {
        name: F.when(is_replaced, 0).otherwise(F.col(name))
        for name in _INGESTED_COUNTS_SCHEMA.names
    }
    return scan_results.withColumns(
        {**counters, "edition": F.col("edition") + is_replaced.cast("int")}
    )


def _advance_offsets(scan_results: DataFrame, dump_dir: str) -> DataFrame:
    """Advance offsets past each file's last complete object. Later values may be truncated numbers, so are reread."""
    final_state = (
        F.when(F.col("size") == 0, EMPTY).when(filled("torn_at"), TORN).otherwise(WHOLE)
    )
    offsets = scan_results.withColumns(
        {
            "state": F.when(filled("stamp"), final_state).otherwise(BEHIND),
            "bytes_taken": F.coalesce("objects_end", "bytes_taken"),
            "records_taken": F.col("records_taken")
            + F.coalesce("last_object", F.lit(0)),
            "keys_taken": F.col("keys_taken") + F.col("keys"),
        }
    )
    is_offset_valid = F.col("found.size") >= F.col("bytes_taken")
    truncation_error = F.raise_error(
        F.concat("file_path", F.lit(" has shrunk while it was read"))
    )
    fingerprint = {
        name: F.when(is_offset_valid, F.col(f"found.{name}")).otherwise(
            truncation_error
        )
        for name in ("head", "tail")
    }
    return with_file_fingerprint(offsets, dump_dir, "bytes_taken").withColumns(
        fingerprint
    )

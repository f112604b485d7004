"""Readers for raw collector files and job outputs."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridelake.functions.paths import DATE_PATTERN, base_name
from ridelake.operators.assets import asset_inventory
from ridelake.operators.keyed import filled, union_by_name
from ridelake.operators.people import filter_result_files, with_file_keys
from ridelake.operators.rides import parse_dump_elements, parse_record_payloads
from ridelake.operators.searches import RUN_KEY
from ridelake.operators.trips import COLUMN_ALIASES
from ridelake.schemas import (
    BLACKLIST,
    INT,
    LONG,
    PARSED_TRIPS,
    PLACES,
    TRIP_SNAPSHOTS,
    record,
    require_schema,
)
from ridelake.sources.csv_files import SOURCE_FILE, read_by_header
from ridelake.sources.folders import Location, read_published
from ridelake.sources.formats import (
    CSV,
    EXTERNAL_CSV,
    PARQUET,
    SEMICOLON_CSV,
    SINGLE_LINE_CSV,
)
from ridelake.sources.json_scanner import (
    INTERRUPTED_LOG,
    JSON_LIST,
    OBJECT,
    RESPONSE_LOG,
    TORN,
    RecordLayout,
)
from ridelake.sources.plain_files import list_files, read_files
from ridelake.sources.record_files import RecordFiles, locate_records
from ridelake.sources.stores import VersionedTable, empty_frame

# File name suffix patterns for response logs and dump files.
LOG_FILE_PATTERN = r"_JSON\.txt\z"
DUMP_FILE_PATTERN = r"_trips.*\.txt\z"

# Snapshots built from search pages are keyed by search and trip number instead of an ingestion sequence number.
BUILT_SNAPSHOTS_SCHEMA = StructType(
    [
        *record(search_id=LONG, trip_no=INT),
        *(field for field in TRIP_SNAPSHOTS if field.name != "seq"),
    ]
)


def scan_places(spark: SparkSession, path: str) -> DataFrame:
    """Read the semicolon-delimited prefecture file. Codes are kept as strings because some contain letters."""
    return read_by_header(spark, [Location(spark, path)], PLACES, SEMICOLON_CSV).select(
        *PLACES.names
    )


def scan_day_snapshots(
    spark: SparkSession,
    folder: str,
    days: Iterable[dt.date] | None = None,
    single_line: bool = False,
) -> DataFrame:
    """Read the ``<date>_trips_<run>.csv`` snapshots in a folder for the given days (all by default).

    The date and run are parsed from the file name, and columns are resolved from each file's header. A missing
    ``seq`` is filled with a hash of the row so that tie-breaking is deterministic.

    Each file is read by one task. Set ``single_line`` if no value contains a newline, which allows large files to
    be split across tasks.
    """
    selected_days = None if days is None else set(map(str, days))

    def is_selected_snapshot(name: str) -> bool:
        date_match = re.search(DATE_PATTERN, name)
        return (
            name.endswith(".csv")
            and date_match is not None
            and (selected_days is None or date_match[0] in selected_days)
        )

    def extract_from_file_name(group: int) -> Column:
        pattern = rf"({DATE_PATTERN})[^/]*?(?:_([0-9]+))?\.csv(?:/[^/]*)?\z"
        return F.nullif(
            F.regexp_extract(F.substring_index(SOURCE_FILE, "/", -2), pattern, group),
            F.lit(""),
        )

    locations = (
        child
        for child in Location(spark, folder).children()
        if is_selected_snapshot(child.name)
    )
    df = read_by_header(
        spark,
        locations,
        TRIP_SNAPSHOTS,
        SINGLE_LINE_CSV if single_line else EXTERNAL_CSV,
        COLUMN_ALIASES,
    )
    run_columns = {
        "poll_date": extract_from_file_name(1).try_cast("date"),
        "day_counter": F.coalesce(
            extract_from_file_name(2).try_cast("int"), "day_counter"
        ),
    }
    return (
        df.withColumns(run_columns)
        .drop(SOURCE_FILE)
        .withColumn("seq", F.coalesce("seq", F.xxhash64("*")))
    )


def scan_snapshots(
    spark: SparkSession, path: str, days: Iterable[dt.date] | None = None
) -> DataFrame:
    """Read the runs written by :func:`ridelake.sources.sinks.sink_snapshots` for the given days (all by default)."""
    root = Location(spark, path)
    selected_days = None if days is None else set(map(str, days))
    runs = [
        run
        for run in root.partitions(RUN_KEY)
        if selected_days is None or run[0] in selected_days
    ]
    df = read_by_header(
        spark,
        (root.partition(RUN_KEY, run) for run in runs),
        BUILT_SNAPSHOTS_SCHEMA,
        CSV,
    )
    run_columns = {
        name: _extract_partition_value(name).cast(BUILT_SNAPSHOTS_SCHEMA[name].dataType)
        for name in RUN_KEY
    }
    return df.withColumns(run_columns).drop(SOURCE_FILE)


def scan_route_matches(
    spark: SparkSession, path: str, schema: StructType = TRIP_SNAPSHOTS
) -> DataFrame:
    """Read the current version of each hourly export written by :func:`ridelake.sources.sinks.sink_route_matches`."""
    exports = VersionedTable(
        spark, path, schema, partition_by="run_hour", file_format=CSV
    )
    df = read_by_header(spark, exports.current_folders(), schema, CSV)
    return df.withColumn("run_hour", _extract_partition_value("run_hour")).drop(
        SOURCE_FILE
    )


def _extract_partition_value(name: str) -> Column:
    return F.substring_index(F.substring_index(SOURCE_FILE, f"/{name}=", -1), "/", 1)


def locate_files(
    spark: SparkSession,
    folder: str,
    layout: RecordLayout,
    names: str = "",
    range_bytes: int | None = None,
) -> RecordFiles:
    """Locate records in the files under a folder whose base names match the ``names`` regex, including empty files."""
    return locate_records(
        list_files(spark, folder).filter(base_name("name").rlike(names)),
        folder,
        layout,
        range_bytes,
    )


def log_records(logs: RecordFiles) -> DataFrame:
    """Return the complete ``page`` and ``marker`` records from response logs, and any ``gap`` between them."""
    return (
        logs.records().drop("keys_before", "key_count").replace(OBJECT, "page", "kind")
    )


def scan_search_log(
    spark: SparkSession,
    path: str,
    range_bytes: int | None = None,
    skip_damage: bool = False,
    names: str = LOG_FILE_PATTERN,
) -> DataFrame:
    """Read records from the undelimited ``<date>_JSON.txt`` response logs under a folder, regardless of file size.

    Trailing data after a log's last complete record is returned as a ``torn`` record with a position but no ``body``.
    With ``skip_damage``, parsing resumes at the next complete page with a trips array; the skipped bytes form a ``gap``.
    """
    logs = locate_files(
        spark,
        path,
        INTERRUPTED_LOG if skip_damage else RESPONSE_LOG,
        names,
        range_bytes,
    )
    corrupt_tails = (
        logs.summaries()
        .filter(filled("torn_at"))
        .select(
            "file_path",
            (F.col("records") + 1).alias("record_no"),
            F.lit(TORN).alias("kind"),
            F.col("torn_at").alias("byte_offset"),
            (F.col("size") - F.col("torn_at")).alias("byte_length"),
        )
    )
    return union_by_name([log_records(logs), corrupt_tails])


def read_complete_dump_records(dumps: RecordFiles) -> DataFrame:
    """Return untyped records from dumps that are complete JSON arrays, and one ``unreadable`` row per other file."""
    unreadable_files = dumps.summaries().filter(filled("torn_at")).select("file_path")
    elements = dumps.without(unreadable_files).records().filter(F.col("kind") == OBJECT)
    error_rows = unreadable_files.withColumns(
        {"record_no": F.lit(0), "status": F.lit("unreadable")}
    )
    return union_by_name([parse_dump_elements(elements), error_rows])


def scan_detail_dump(
    spark: SparkSession, path: str, range_bytes: int | None = None
) -> DataFrame:
    """Read fetch attempts from the ``<date>_trips[_<n>].txt`` dumps under a folder, regardless of file size."""
    return parse_record_payloads(
        read_complete_dump_records(
            locate_files(spark, path, JSON_LIST, DUMP_FILE_PATTERN, range_bytes)
        )
    )


def scan_parsed_trips(
    spark: SparkSession, paths: str | Sequence[str], schema: StructType = PARSED_TRIPS
) -> DataFrame:
    """Read one or more parsed outputs, or a folder of them, keeping those that follow the naming convention.

    A null ``file_path`` defaults to the path of the output containing the row.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    if not paths:
        return with_file_keys(empty_frame(spark, schema))
    df = read_published(
        spark,
        paths,
        PARQUET.reader(spark).schema(schema).option("recursiveFileLookup", True).load,
    )
    output_path = F.regexp_replace("_metadata.file_path", r"/part-[^/]*\z", "")
    return with_file_keys(
        filter_result_files(
            df.withColumn("file_path", F.coalesce("file_path", output_path))
        )
    )


def scan_asset_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read an image folder with the ``asset_files`` schema, including empty and hidden files."""
    return read_files(list_files(spark, folder), folder).withColumnRenamed(
        "name", "file_name"
    )


def scan_asset_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """List the owners of the images in a folder. File names are listed by one task per subfolder; no file is opened."""
    return asset_inventory(
        list_files(spark, folder).select(F.col("name").alias("file_name"))
    )


def scan_blacklist(spark: SparkSession, path: str) -> DataFrame:
    """Read the blocked IDs. A missing blacklist is treated as empty, but a schema mismatch raises an error."""
    if not Location(spark, path).has_data():
        return empty_frame(spark, BLACKLIST)
    return blocked_ids(
        read_published(
            spark,
            [path],
            PARQUET.reader(spark).option("recursiveFileLookup", True).load,
        )
    )


def blocked_ids(stored: DataFrame) -> DataFrame:
    """Validate the blacklist schema and return its IDs."""
    require_schema(stored, BLACKLIST, "blacklist")
    return stored.select(*BLACKLIST.names)

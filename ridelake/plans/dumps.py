"""Parse detail dump files into daily ride tables and recover records from corrupt dumps."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.paths import UNDATED, file_day, file_sort_keys
from ridelake.operators.attempts import filter_settled_details
from ridelake.operators.bounded import broadcast_if_small, distinct_values
from ridelake.operators.discovery import infer_json_schema
from ridelake.operators.keyed import filled, keep_last
from ridelake.operators.ordering import with_position
from ridelake.operators.rides import (
    REQUIRED_RIDE_FIELDS,
    parse_dump_records,
    parse_dump_elements,
    filter_complete_rides,
    flatten_ride,
    parse_record_payloads,
)
from ridelake.schemas import RIDE, STRING, record, widen_schema
from ridelake.scratch import scratch_tables
from ridelake.sources.json_scanner import JSON_LIST, OBJECT, TORN
from ridelake.sources.publishing import run_concurrent_writes
from ridelake.sources.scans import (
    DUMP_FILE_PATTERN,
    locate_files,
    read_complete_dump_records,
)
from ridelake.sources.sinks import sink_parsed_trips, sink_table

# Row numbers within a file are 32-bit integers.
_ROWS_PER_DUMP = 1 << 31


def parse_detail_dumps(
    dumps: DataFrame, output: str, required_fields: Sequence[str] = REQUIRED_RIDE_FIELDS
) -> DataFrame:
    """Flatten and write the last settled record per trip and dump, and return the rides written by this run.

    Each date in the dump paths gets a new output under ``<output>/parsed``, even if it has no valid rides. ``seq``
    is unique and ordered by dump, then by record. Unreadable files are listed
    under ``<output>/unreadable``.
    """
    return _write_rides(
        parse_dump_records(dumps, last_settled=True), dumps, output, required_fields
    )


def parse_dump_folder(
    spark: SparkSession,
    folder: str,
    output: str,
    required_fields: Sequence[str] = REQUIRED_RIDE_FIELDS,
    range_bytes: int | None = None,
) -> DataFrame:
    """Like :func:`parse_detail_dumps`, but read dump files of any size directly from a folder."""
    dumps = locate_files(spark, folder, JSON_LIST, DUMP_FILE_PATTERN, range_bytes)
    records = read_complete_dump_records(dumps).filter(F.col("status") != "retry")
    return _write_rides(
        keep_last(records, ["file_path", "trip_key"], ["row_no"]),
        dumps.summaries(),
        output,
        required_fields,
    )


def salvage_dumps(
    spark: SparkSession, folder: str, output: str, range_bytes: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Recover the complete records before the first corruption in each file under a folder. Return two tables.

    ``<output>/records`` has one row per raw record, with the byte range of its JSON array element.
    ``<output>/damaged`` lists each file that is ``empty`` or ``torn``, with the byte range after its last object.
    """
    dumps = locate_files(spark, folder, JSON_LIST, range_bytes=range_bytes)
    records = parse_dump_elements(
        dumps.records().filter(F.col("kind") == OBJECT), with_json=True
    )
    corrupt_offset = F.coalesce("objects_end", F.lit(0))
    corrupt_files = (
        dumps.summaries()
        .filter(filled("torn_at"))
        .select(
            "file_path",
            F.when(F.col("size") == 0, "empty").otherwise(TORN).alias("status"),
            corrupt_offset.alias("byte_offset"),
            (F.col("size") - corrupt_offset).alias("byte_length"),
        )
    )
    tables = {
        "records": records.drop("row_no", "ride", "rating"),
        "damaged": corrupt_files,
    }
    return tuple(
        run_concurrent_writes(
            spark,
            *(partial(sink_table, tables[name], f"{output}/{name}") for name in tables),
        )
    )


def _write_rides(
    last_settled: DataFrame,
    dumps: DataFrame,
    output: str,
    required_fields: Sequence[str],
) -> DataFrame:
    spark = dumps.sparkSession
    with scratch_tables(spark) as materialize:
        records, (files, days) = run_concurrent_writes(
            spark, partial(materialize, last_settled), partial(_number_files, dumps)
        )
        unreadable_files = records.filter(F.col("status") == "unreadable").select(
            "file_path"
        )

        def write_rides() -> DataFrame:
            parsed_records = parse_record_payloads(
                filter_settled_details(records),
                infer_json_schema(records, "ride", RIDE),
            )
            seq = (
                F.col("dump_no") * _ROWS_PER_DUMP + F.col("row_no").cast("int")
            ).alias("seq")
            complete_rides = filter_complete_rides(parsed_records, required_fields)[
                0
            ].join(files, "file_path")
            sequenced_rides = complete_rides.select(
                "*", seq, F.col("file_path").alias("dump_path")
            )
            rides = flatten_ride(
                sequenced_rides, ["run_date", "seq", "dump_path", "trip_key"]
            )
            written_paths = sink_parsed_trips(rides, f"{output}/parsed", days)
            return spark.read.schema(rides.drop("run_date").schema).parquet(
                *written_paths
            )

        return run_concurrent_writes(
            spark,
            write_rides,
            partial(sink_table, unreadable_files, f"{output}/unreadable"),
        )[0]


def _number_files(dumps: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return the files with their ``run_date`` and ``dump_no`` (in write order), and the distinct dates."""
    dated_files = dumps.select("file_path", file_day("file_path").alias("run_date"))
    files = broadcast_if_small(
        with_position(dated_files, file_sort_keys("file_path"), "dump_no")
    )
    return files, distinct_values(files, "run_date") or [UNDATED]


def quarantine_rides(
    dumps: DataFrame, output: str, required_fields: Sequence[str] = REQUIRED_RIDE_FIELDS
) -> DataFrame:
    """Write the settled records that :func:`parse_detail_dumps` rejects, with their raw JSON and rejection reason."""
    ride_schema = widen_schema(RIDE, record(**dict.fromkeys(required_fields, STRING)))
    settled_records = filter_settled_details(
        parse_dump_records(dumps, last_settled=True, with_json=True)
    )
    _, rejected_records = filter_complete_rides(
        parse_record_payloads(settled_records, ride_schema), required_fields
    )
    return sink_table(rejected_records.drop("row_no", "ride", "rating"), output)

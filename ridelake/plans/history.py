"""Consolidate parsed files, raw dumps and landed responses into a single ride history."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridelake.functions.paths import UNDATED
from ridelake.functions.times import local_time
from ridelake.operators.attempts import filter_settled_details
from ridelake.operators.keyed import keep_first, lookup_join, union_by_name
from ridelake.operators.ordering import number_rows
from ridelake.operators.rides import (
    build_detail_attempts,
    parse_dump_records,
    filter_complete_rides,
    flatten_ride,
    parse_final_attempts,
    parse_record_payloads,
)
from ridelake.schemas import LONG, PARSED_TRIPS, STRING, record
from ridelake.scratch import scratch_tables
from ridelake.sources.publishing import run_concurrent_writes
from ridelake.sources.sinks import parsed_output_name
from ridelake.sources.stores import AppendLog, VersionedTable

# Source precedence for deduplication, highest priority first.
SOURCES = ("parsed", "dump", "landed")
VERSION_KEY = ("trip_id", "web_scrape_time")

# Ride lineage: seq or fetch id, source file, and dump key. Missing values default to 0 or an empty string.
_LINEAGE_SCHEMA = record(
    source=STRING, source_no=LONG, source_file=STRING, source_key=STRING
)
_RIDE_FIELDS = [
    field for field in PARSED_TRIPS if field.name not in ("seq", "file_path")
]
_LOADED_SCHEMA = StructType(
    [*_RIDE_FIELDS, *_LINEAGE_SCHEMA, *record(fetch_day=STRING)]
)
_QUARANTINE_SCHEMA = StructType(
    [*_RIDE_FIELDS, *_LINEAGE_SCHEMA, *record(reason=STRING)]
)
_HISTORY_SCHEMA = StructType(
    [*PARSED_TRIPS, *_LINEAGE_SCHEMA, *record(copies=LONG, fetch_day=STRING)]
)

# The epoch range that maps to dates with four-digit years, and the number of seq values reserved per day.
_VALID_EPOCH_RANGE = (0, 253_402_000_000)
_RIDES_PER_DAY = 1 << 40


class RideHistory:
    """Ride history with one row per trip and fetch time, partitioned by fetch day.

    Each loaded ride is appended once to ``<path>/loaded``, so load order does not matter. Partitions with
    new rides are then rebuilt under ``<path>/rides``. That folder follows the parsed output format, with
    a chronological ``seq``, so the people and picture jobs can read it directly.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.rides = VersionedTable(
            spark, f"{path}/rides", _HISTORY_SCHEMA, partition_by="fetch_day"
        )
        self.set_aside = AppendLog(
            spark,
            f"{path}/set_aside",
            _QUARANTINE_SCHEMA,
            partition_by="reason",
            keys=_LINEAGE_SCHEMA.names,
        )
        self._loaded = AppendLog(
            spark,
            f"{path}/loaded",
            _LOADED_SCHEMA,
            partition_by="fetch_day",
            keys=_LINEAGE_SCHEMA.names,
        )

    def load(self, *sources: DataFrame) -> None:
        """Merge rides from :func:`parsed_rides`, :func:`dumped_rides` or :func:`landed_rides` into the history.

        Rides without a trip id or fetch time are quarantined. Loading is idempotent, and an interrupted
        load is completed by the next one.
        """
        quarantine_reason = F.coalesce(
            *(F.when(F.col(name).isNull(), f"no_{name}") for name in VERSION_KEY)
        )
        with scratch_tables(self.spark) as materialize:
            rides = materialize(
                union_by_name(sources).withColumns(
                    {"reason": quarantine_reason, "fetch_day": _fetch_day()}
                )
            )
            run_concurrent_writes(
                self.spark,
                partial(self._loaded.append, rides.filter(F.col("reason").isNull())),
                partial(
                    self.set_aside.append, rides.filter(F.col("reason").isNotNull())
                ),
            )
        self._refresh()

    def versions(self, *columns: Column | str) -> DataFrame:
        """Return the given columns with each row's per-trip ``version_no`` and an ``is_latest`` flag."""
        rides = self.rides.read()
        latest_times = rides.groupBy("trip_id").agg(
            F.max("web_scrape_time").alias("latest")
        )
        versioned_rides = number_rows(
            rides.select(*VERSION_KEY, *columns),
            ["trip_id"],
            ["web_scrape_time"],
            "version_no",
        )
        is_latest = F.col("web_scrape_time") == F.col("latest")
        return (
            lookup_join(versioned_rides, latest_times, ["trip_id"])
            .withColumn("is_latest", is_latest)
            .drop("latest")
        )

    def _refresh(self) -> None:
        """Rebuild partitions that lag behind the append log. A partition's version is the last log part it includes."""
        log_parts = self._loaded.numbers()
        built_versions = self.rides.numbers()
        if stale_days := [
            day
            for (day,), parts in log_parts.items()
            if parts[-1] not in built_versions.get((day,), ())
        ]:
            source_rank = F.array_position(F.lit(list(SOURCES)), F.col("source"))
            ranked_rides = self._loaded.read(stale_days).withColumn("rank", source_rank)
            deduplicated_rides = keep_first(
                ranked_rides,
                ["fetch_day", *VERSION_KEY],
                ["rank", *_LINEAGE_SCHEMA.names],
                copies=F.count("*"),
            )
            epoch_day = F.coalesce(
                F.unix_date(F.col("fetch_day").try_cast("date")), F.lit(-1)
            )
            with scratch_tables(self.spark) as materialize:
                rides = number_rows(
                    deduplicated_rides,
                    ["fetch_day"],
                    VERSION_KEY[::-1],
                    "seq",
                    materialize,
                ).withColumns(
                    {
                        "seq": epoch_day * _RIDES_PER_DAY + F.col("seq"),
                        "file_path": F.format_string(
                            parsed_output_name("%s", "history"), "fetch_day"
                        ),
                    }
                )
                self.rides.replace(
                    rides.select(*_HISTORY_SCHEMA.names),
                    version=lambda partition: log_parts[partition][-1],
                )
        self.rides.retire_superseded()


def parsed_rides(parsed: DataFrame) -> DataFrame:
    """Build a history source from all rows of the parsed files."""
    return _with_lineage(parsed, "parsed", source_no="seq", source_file="file_path")


def dumped_rides(dumps: DataFrame) -> DataFrame:
    """Build a history source from the last settled record per trip and dump file, keeping only complete rides."""
    settled_records = parse_record_payloads(
        filter_settled_details(parse_dump_records(dumps, last_settled=True))
    )
    rides = flatten_ride(
        filter_complete_rides(settled_records)[0], ["file_path", "trip_key"]
    )
    return _with_lineage(rides, "dump", source_file="file_path", source_key="trip_key")


def landed_rides(responses: DataFrame, rating_pages: DataFrame) -> DataFrame:
    """Build a history source from the complete rides of all successful attempts, including their ratings."""
    return _with_lineage(
        parse_final_attempts(build_detail_attempts(responses, rating_pages)),
        "landed",
        source_no="seq",
    )


def _with_lineage(rides: DataFrame, source: str, **column_mapping: str) -> DataFrame:
    defaults = {
        "source_no": F.lit(0).cast(LONG),
        "source_file": F.lit(""),
        "source_key": F.lit(""),
    }
    lineage_columns = (
        F.coalesce(column_mapping.get(name, F.lit(None)), default).alias(name)
        for name, default in defaults.items()
    )
    return rides.select(
        *(field.name for field in _RIDE_FIELDS),
        F.lit(source).alias("source"),
        *lineage_columns,
    )


def _fetch_day() -> Column:
    is_valid_epoch = F.col("web_scrape_time").between(*_VALID_EPOCH_RANGE)
    return F.when(
        is_valid_epoch, F.to_date(local_time("web_scrape_time")).cast("string")
    ).otherwise(UNDATED)

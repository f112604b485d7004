"""Recover records from corrupt response logs.

A collector appends to one log per day. If it is killed while writing a page, it appends directly after the truncated
page on restart, and the interrupted run never gets a snapshot. The log is then the only record of those trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators.logs import find_unsaved_trips_in_records
from ridelake.sources.json_scanner import GAP, TORN
from ridelake.sources.scans import scan_search_log
from ridelake.sources.sinks import sink_table


def salvage_logs(
    spark: SparkSession, folder: str, output: str, range_bytes: int | None = None
) -> DataFrame:
    """Recover pages and failure markers from every file under a folder, continuing past corrupt sections.

    Writes and returns a table at ``output``, partitioned by ``kind``. A ``gap`` extends from the corruption to the next
    complete page with a trip list, including any markers or error responses in between. If no such page follows, the
    section is ``torn``. The rows cover each file except for whitespace between records; empty files produce no rows.
    """
    records = scan_search_log(spark, folder, range_bytes, skip_damage=True, names="")
    return sink_table(
        records, output, partition_by="kind", partitions=("page", "marker", GAP, TORN)
    )


def summarise_log_corruption(records: DataFrame) -> DataFrame:
    """Return the page count, corrupt section count, first corrupt offset and bytes lost for each corrupt log."""
    is_corrupt = F.col("kind").isin(GAP, TORN)
    log_stats = records.groupBy("file_path").agg(
        F.count_if(F.col("kind") == "page").alias("pages"),
        F.count_if(is_corrupt).alias("tears"),
        F.min(F.when(is_corrupt, F.col("byte_offset"))).alias("first_tear_at"),
        F.sum(F.when(is_corrupt, F.col("byte_length"))).alias("lost_bytes"),
    )
    return log_stats.filter(F.col("tears") > 0)


def recover_trips(
    folder: str, snapshots: DataFrame, output: str, range_bytes: int | None = None
) -> DataFrame:
    """Write the trips found in a folder's logs but missing from that day's snapshots, skipping corrupt sections."""
    records = scan_search_log(
        snapshots.sparkSession, folder, range_bytes, skip_damage=True
    )
    return sink_table(find_unsaved_trips_in_records(records, snapshots), output)

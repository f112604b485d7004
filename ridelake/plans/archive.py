"""Ingest an archive of raw files into the landing tables read by the batch jobs."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.schemas import TABLES
from ridelake.sources.plain_files import list_files, read_files
from ridelake.sources.publishing import run_concurrent_writes
from ridelake.sources.scans import scan_places
from ridelake.sources.stores import AppendLog
from ridelake.sources.tables import table_path


def import_archive(
    spark: SparkSession,
    places_path: str,
    logs_dir: str,
    dumps_dir: str,
    images_dir: str,
    landing_dir: str,
    paths: Mapping[str, DataFrame] | None = None,
) -> None:
    """Load the ``places``, ``search_logs``, ``detail_dumps`` and ``asset_files`` landing tables.

    The sources are the ``;``-delimited prefecture file and three directories, none of which are modified. Every file
    is imported regardless of name or content, keyed by its path relative to its source directory. Imports are
    incremental: only files missing from the tables are read, and each table's append is atomic.

    ``paths`` optionally maps table names to the ``stored`` paths of the files to import, which avoids listing the
    source directory.
    """

    def open_table(name: str) -> AppendLog:
        return AppendLog(
            spark,
            table_path(landing_dir, name),
            TABLES[name],
            keys=TABLES[name].names[:1],
        )

    def filter_new_rows(df: DataFrame, join_key: str, log: AppendLog) -> DataFrame:
        return df.join(
            log.read().select(F.col(*log.keys).alias(join_key)), join_key, "left_anti"
        )

    def import_places(log: AppendLog) -> None:
        new_places = filter_new_rows(scan_places(spark, places_path), "dept_num", log)
        if not log.exists() or not new_places.isEmpty():
            log.append_unchecked(new_places)

    def import_dir(
        log: AppendLog, source_dir: str, file_paths: DataFrame | None
    ) -> None:
        new_files = filter_new_rows(
            list_files(spark, source_dir, file_paths), "name", log
        )
        if not log.exists() or not new_files.isEmpty():
            files = read_files(new_files, source_dir).withColumnRenamed(
                "name", *log.keys
            )
            log.append_unchecked(
                files.withColumn(
                    "content", F.col("content").cast(log.schema["content"].dataType)
                )
            )

    source_dirs = {
        "search_logs": logs_dir,
        "detail_dumps": dumps_dir,
        "asset_files": images_dir,
    }
    run_concurrent_writes(
        spark,
        partial(import_places, open_table("places")),
        *(
            partial(import_dir, open_table(name), path, (paths or {}).get(name))
            for name, path in source_dirs.items()
        ),
    )

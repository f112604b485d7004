"""Publish each search run's snapshot once all of its data has arrived."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ridelake.operators.bounded import collect_small
from ridelake.operators.keyed import filled, union_by_name
from ridelake.operators.places import ORIGIN_CITIES, clean_places
from ridelake.operators.searches import (
    PAGE_METADATA_COLUMNS,
    PAGE_KEY,
    RUN_KEY,
    decode_pages,
)
from ridelake.operators.trips import infer_trip_schema, build_snapshots_from_decoded
from ridelake.schemas import FINISH_MARKS, SEARCH_PAGES, STRING, TRIP, record
from ridelake.scratch import scratch_tables
from ridelake.sources.folders import Location
from ridelake.sources.publishing import run_concurrent_writes
from ridelake.sources.scans import scan_snapshots
from ridelake.sources.sinks import sink_snapshots
from ridelake.sources.stores import AppendLog, VersionedTable
from ridelake.streaming.runner import apply_batches

_STORED_PAGES_SCHEMA = StructType([*SEARCH_PAGES, *record(run=STRING)])


class FinishedRuns:
    """Publish a run's snapshot once its completion marker and the declared number of distinct pages have arrived.

    Pages and markers may be duplicated or out of order. They are buffered in tables, so they survive restarts. Each
    snapshot is written once, atomically, under ``<folder>/snapshots``.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        self.snapshot_path = f"{folder}/snapshots"
        self._pages = AppendLog(
            spark,
            f"{folder}/pages",
            _STORED_PAGES_SCHEMA,
            partition_by="run",
            keys=PAGE_KEY,
        )
        self._marks = VersionedTable(spark, f"{folder}/marks", FINISH_MARKS)

    def start(
        self,
        places: DataFrame,
        pages: DataFrame,
        markers: DataFrame,
        origin_cities: Sequence[str] = ORIGIN_CITIES,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start consuming search pages and completion markers."""
        process_batch = partial(self._take, clean_places(places, origin_cities))
        return apply_batches(
            union_by_name([pages, markers]), process_batch, self.folder, every
        )

    def report(self) -> DataFrame:
        """Return each run's ``page_count`` and ``is_published`` flag, with snapshot counts for published runs."""
        stats = scan_snapshots(self.spark, self.snapshot_path).groupBy(*RUN_KEY)
        stats = stats.agg(
            F.count("*").alias("snapshot_rows"),
            F.count("trip_id").alias("trip_rows"),
            F.count_distinct("num_id").alias("distinct_trips"),
        )
        received = union_by_name(
            [
                self._pages.read().select(*RUN_KEY, "page_no"),
                self._marks.read().select(*RUN_KEY),
            ]
        )
        runs = received.groupBy(*RUN_KEY).agg(F.count("page_no").alias("page_count"))
        is_published = F.concat_ws("_", *RUN_KEY).isin(self._published())
        counts = (
            F.when(is_published, F.coalesce(name, F.lit(0))).alias(name)
            for name in stats.columns[len(RUN_KEY) :]
        )
        return runs.join(stats, list(RUN_KEY), "left").select(
            *runs.columns, is_published.alias("is_published"), *counts
        )

    def _take(self, cleaned_places: DataFrame, batch: DataFrame) -> None:
        def merge_markers(stored: DataFrame, new: DataFrame) -> DataFrame:
            return (
                stored.union(new)
                .groupBy(*RUN_KEY)
                .agg(F.max("page_count").alias("page_count"))
            )

        run_concurrent_writes(
            self.spark,
            partial(
                self._pages.append,
                batch.filter(filled(*PAGE_KEY)).withColumn(
                    "run", F.concat_ws("_", *RUN_KEY)
                ),
            ),
            partial(
                self._marks.merge,
                batch.select(*FINISH_MARKS.names).dropna(),
                merge_markers,
            ),
        )
        if ready_runs := self._finished_but_unpublished():
            # Scope search_id by run so that a search spanning two runs uses only each run's own pages.
            pages = self._pages.read(ready_runs).withColumn(
                "search_id", F.struct("search_id", "run")
            )
            with scratch_tables(self.spark) as save:
                decoded = save(
                    decode_pages(pages, infer_trip_schema(pages, TRIP)).select(
                        *PAGE_METADATA_COLUMNS, "trips"
                    )
                )
                snapshots = build_snapshots_from_decoded(
                    cleaned_places, decoded
                ).withColumn("search_id", F.col("search_id.search_id"))
                sink_snapshots(
                    snapshots,
                    self.snapshot_path,
                    [run.split("_") for run in ready_runs],
                )

    def _finished_but_unpublished(self) -> list[str]:
        published = self._published()
        markers = collect_small(
            self._marks.read().select(F.concat_ws("_", *RUN_KEY), "page_count")
        )
        expected_counts = {
            run: page_count for run, page_count in markers if run not in published
        }
        received_counts = dict(
            collect_small(self._pages.read(expected_counts).groupBy("run").count())
        )
        return [
            run
            for run, page_count in expected_counts.items()
            if received_counts.get(run, 0) >= page_count
        ]

    def _published(self) -> set[str]:
        return set(
            map("_".join, Location(self.spark, self.snapshot_path).partitions(RUN_KEY))
        )

"""Publish each search as soon as all of its pages have arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, StructType

from ridelake.operators.bounded import distinct_values
from ridelake.operators.keyed import drop_exact_duplicates, lookup_join
from ridelake.operators.searches import (
    PAGE_KEY,
    decode_pages,
    summarise_completed_searches,
)
from ridelake.schemas import INT, LONG, SEARCH_PAGES, STRING, record
from ridelake.scratch import scratch_tables
from ridelake.sources.stores import AppendLog, VersionedTable, id_bucket
from ridelake.streaming.runner import apply_batches

_PENDING_PAGES_SCHEMA = StructType([*SEARCH_PAGES, *record(bucket=LONG)])
_FINISHED_PAGES_SCHEMA = StructType(
    [
        *(field for field in _PENDING_PAGES_SCHEMA if field.name != "body"),
        *record(
            page_count=INT, outcome=STRING, trip_count=LONG, trips=ArrayType(STRING)
        ),
    ]
)


class SearchAssembly:
    """Write each completed search exactly once, buffering the pages of incomplete searches in ``waiting``.

    ``finished`` stores one row per page, so a search never has to fit in a single row. Each row holds the
    search's ``page_count``, ``outcome`` and ``trip_count``, and the page's ``trips`` as JSON strings.
    Each batch reads only the buckets that contain its search IDs.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self.finished = AppendLog(
            spark,
            f"{folder}/finished",
            _FINISHED_PAGES_SCHEMA,
            partition_by="bucket",
            keys=PAGE_KEY,
        )
        self.waiting = VersionedTable(
            spark, f"{folder}/waiting", _PENDING_PAGES_SCHEMA, partition_by="bucket"
        )

    def start(self, pages: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start consuming search pages."""
        return apply_batches(
            pages.withColumn("bucket", id_bucket("search_id")),
            self._release,
            self.folder,
            every,
        )

    def searches(self) -> DataFrame:
        """Return one row per completed search."""
        first_pages = self.finished.read().filter(F.col("page_no") == 1)
        return first_pages.select("search_id", "page_count", "outcome", "trip_count")

    def _release(self, batch: DataFrame) -> None:
        if not (buckets := distinct_values(batch, "bucket")):
            return
        published_ids = (
            self.finished.read(buckets)
            .filter(F.col("page_no") == 1)
            .select("search_id")
        )
        pages = lookup_join(
            batch.unionByName(self.waiting.read(buckets)),
            published_ids,
            ["search_id"],
            "left_anti",
        )
        page_metadata = decode_pages(pages).select(
            *PAGE_KEY, "trip_count", "next_cursor", "is_broken", "has_trips"
        )
        with scratch_tables(batch.sparkSession) as save:
            completed = save(
                summarise_completed_searches(save(page_metadata.distinct()))
            )
            deduplicated = drop_exact_duplicates(pages, PAGE_KEY)
            completed_pages = (
                lookup_join(
                    decode_pages(deduplicated, STRING).drop("body", "trip_count"),
                    completed,
                    ["search_id"],
                )
                .filter(F.col("page_no").between(1, F.col("page_count")))
                .withColumn("trips", F.when(F.col("outcome") == "ok", F.col("trips")))
            )
            self.finished.append_unchecked(completed_pages)
            # Remove pages from the buffer only after their search is committed.
            self.waiting.replace(
                lookup_join(deduplicated, completed, ["search_id"], "left_anti"),
                buckets,
            )
        self.waiting.expire_own_versions()

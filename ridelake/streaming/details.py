"""Streaming tables built from detail fetch attempts and rating pages."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, StructType, TimestampType

from ridelake.functions.times import SECONDS_PER_DAY, day_start
from ridelake.operators.attempts import (
    RUN_TRIP_KEY,
    classify_detail_status,
    status_count,
    filter_pending_trips,
    summarise_trip_attempts,
)
from ridelake.operators.bounded import distinct_values
from ridelake.operators.keyed import (
    drop_exact_duplicates,
    filled,
    keep_last,
    lookup_join,
    union_by_name,
)
from ridelake.operators.ratings import RATING_PAGE_KEY, RATING_SET_KEY, is_valid_page
from ridelake.schemas import DATE, DOUBLE, INT, LONG, RATING, STRING, record
from ridelake.sources.publishing import run_concurrent_writes
from ridelake.sources.stores import AppendLog, UpsertTable, VersionedTable, id_bucket
from ridelake.streaming.runner import apply_batches, apply_updates

_OUTCOME_SCHEMA = record(
    run_date=DATE,
    trip_id=STRING,
    fetch_id=LONG,
    round_no=INT,
    status=STRING,
    cause=STRING,
)
_RETRY_STATE_SCHEMA = StructType(
    [*_OUTCOME_SCHEMA, *record(attempts=LONG, failures=LONG)]
)
_TIMED_ATTEMPT_SCHEMA = record(
    fetch_id=LONG, status=STRING, fetched_at=TimestampType(), epoch_day=LONG
)
_COUNT_COLUMNS = ("ok_count", "deleted_count", "retry_count")
_HEALTH_SCHEMA = record(
    window_start=LONG, **dict.fromkeys(_COUNT_COLUMNS, LONG), retry_share=DOUBLE
)
_RIDE_KEY_SCHEMA = record(bucket=LONG, fetch_id=LONG, driver_id=STRING, trip_id=STRING)
_RATING_PAGE_SCHEMA = record(
    bucket=LONG, fetch_id=LONG, driver_id=STRING, page_no=INT, ratings=ArrayType(RATING)
)


class RetryQueue:
    """Track trips whose latest attempt failed, partitioned by ``run_date``.

    Spark's state store holds every attempt ID and one narrow row per trip, so duplicates and out-of-order failures
    cannot requeue a resolved trip. Each batch reads and writes state only for the trips it contains.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        # A trip's attempt count increases monotonically, so the row with the highest count is the latest.
        keep_latest = partial(keep_last, keys=RUN_TRIP_KEY, order=["attempts"])
        self.standings = UpsertTable(
            spark,
            f"{folder}/standings",
            _RETRY_STATE_SCHEMA,
            partition_by="run_date",
            combine=keep_latest,
        )

    def start(
        self,
        responses: DataFrame,
        lateness: str | None = None,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start consuming detail responses.

        Without ``lateness``, late attempts are always accepted and state grows without bound. With it, days behind
        the watermark are closed and their state is evicted.
        """
        outcomes = classify_detail_status(responses).select(
            *_OUTCOME_SCHEMA.names, day_start("run_date").alias("day")
        )
        if lateness is not None:
            outcomes = outcomes.withWatermark("day", lateness)
        retry_states = summarise_trip_attempts(
            outcomes.dropDuplicates(["fetch_id", "day"]), [*RUN_TRIP_KEY, "day"]
        )
        return apply_updates(
            retry_states.drop("day"), self.standings.upsert, self.folder, every
        )

    def read(self, days: Iterable[dt.date] | None = None) -> DataFrame:
        """Return the trips pending retry for the given days, or for all days by default."""
        return filter_pending_trips(self.standings.read(days))


class FetchHealth:
    """Count attempts by status in one-hour windows that slide every 15 minutes."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self.ledger = AppendLog(
            spark,
            f"{folder}/ledger",
            _TIMED_ATTEMPT_SCHEMA,
            partition_by="epoch_day",
            keys=["fetch_id"],
        )
        self.table = VersionedTable(spark, f"{folder}/table", _HEALTH_SCHEMA)

    def start(
        self,
        responses: DataFrame,
        lateness: str | None = None,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start consuming detail responses.

        With ``lateness``, attempts behind the watermark are dropped and counts for open windows are held in Spark's
        state store. Without it, the windows affected by each batch are recomputed from the attempt log.
        """
        attempts = classify_detail_status(responses).select(
            "fetch_id",
            "status",
            F.timestamp_seconds(F.floor("fetched_epoch")).alias("fetched_at"),
            F.floor(F.col("fetched_epoch") / SECONDS_PER_DAY).alias("epoch_day"),
        )
        if lateness is None:
            return apply_batches(attempts, self._recount, self.folder, every)
        deduplicated = attempts.withWatermark("fetched_at", lateness).dropDuplicates(
            ["fetch_id", "fetched_at"]
        )
        return apply_updates(
            _count_by_window(deduplicated), self._upsert, self.folder, every
        )

    def _recount(self, attempts: DataFrame) -> None:
        self.ledger.append(attempts)
        # Include both adjacent days because windows can span midnight.
        days = {
            day + offset
            for day in distinct_values(attempts, "epoch_day")
            for offset in (-1, 0, 1)
        }
        counts = _count_by_window(self.ledger.read(days))
        self._upsert(
            counts.join(_count_by_window(attempts), "window_start", "left_semi")
        )

    def _upsert(self, updates: DataFrame) -> None:
        # A window's counts never decrease, so the row with the highest counts is the latest.
        self.table.merge(
            updates,
            lambda *dfs: keep_last(
                union_by_name(dfs), ["window_start"], _COUNT_COLUMNS
            ),
        )


def _count_by_window(attempts: DataFrame) -> DataFrame:
    counts = attempts.groupBy(F.window("fetched_at", "1 hour", "15 minutes")).agg(
        *map(status_count, ("ok", "deleted", "retry")),
        (F.count_if(F.col("status") == "retry") / F.count("*")).alias("retry_share"),
    )
    return counts.select(
        F.unix_seconds("window.start").alias("window_start"),
        *_COUNT_COLUMNS,
        "retry_share",
    )


class RideRatings:
    """Join each valid rating page, exactly once, to the ride it was fetched for.

    An unbounded stream-stream join would keep every page in state indefinitely. Instead, the join state holds only
    ride keys and pages whose ride has not arrived yet. Each batch reads only the buckets that contain its
    fetch IDs.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self.rides = AppendLog(
            spark,
            f"{folder}/rides",
            _RIDE_KEY_SCHEMA,
            partition_by="bucket",
            keys=["fetch_id"],
        )
        self.early_pages = VersionedTable(
            spark, f"{folder}/early_pages", _RATING_PAGE_SCHEMA, partition_by="bucket"
        )
        joined_schema = StructType([*_RATING_PAGE_SCHEMA, _RIDE_KEY_SCHEMA["trip_id"]])
        self.table = AppendLog(
            spark,
            f"{folder}/table",
            joined_schema,
            partition_by="bucket",
            keys=RATING_PAGE_KEY,
        )

    def start(
        self, responses: DataFrame, pages: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start consuming detail responses and rating pages."""
        rides = responses.select(
            "fetch_id", F.col("ride.driver.id").alias("driver_id"), "trip_id"
        )
        combined = union_by_name(
            [
                rides,
                pages.filter(is_valid_page()).select(
                    *RATING_SET_KEY, "page_no", "ratings"
                ),
            ]
        )
        bucketed = combined.filter(filled("driver_id")).withColumn(
            "bucket", id_bucket("fetch_id")
        )
        return apply_batches(bucketed, self._pair, self.folder, every)

    def _pair(self, batch: DataFrame) -> None:
        if not (buckets := distinct_values(batch, "bucket")):
            return
        new_rides = batch.filter(~filled("page_no")).select(*_RIDE_KEY_SCHEMA.names)
        new_pages = batch.filter(filled("page_no")).select(*_RATING_PAGE_SCHEMA.names)
        rides = (
            self.rides.read(buckets).unionByName(new_rides).drop("bucket").distinct()
        )
        pages = drop_exact_duplicates(
            self.early_pages.read(buckets).unionByName(new_pages), RATING_PAGE_KEY
        )
        run_concurrent_writes(
            batch.sparkSession,
            partial(
                self.table.append,
                lookup_join(pages, rides, RATING_SET_KEY),
                may_repeat=False,
            ),
            partial(self.rides.append, new_rides),
        )
        # Remove matched pages from the buffer only after the joined rows are committed.
        self.early_pages.replace(
            lookup_join(pages, rides, RATING_SET_KEY, "left_anti"), buckets
        )
        self.early_pages.expire_own_versions()

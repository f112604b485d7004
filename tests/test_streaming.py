"""Streaming results match the reference SQL despite out-of-order input, duplicates and restarts."""

import datetime as dt
import os
import random
from unittest import mock

import pytest
from pyspark.sql.streaming import DataStreamWriter

from ridelake.queries import streams
from ridelake.queries.catalog import all_queries
from ridelake.sources.pictures import blacklist_add
from ridelake.sources.tables import stream_table
from ridelake.streaming.closing import ClosedDays
from ridelake.streaming.details import FetchHealth, RetryQueue, RideRatings
from ridelake.streaming.pictures import StreamingManifest
from ridelake.streaming.searches import SearchAssembly
from ridelake.streaming.snapshots import (
    FirstRouteMatches,
    LatestSnapshots,
    SnapshotIngest,
)
from tests.odd_rows import EDGE_CASE_TABLES
from tests.rows import (
    DAY,
    NEXT_DAY,
    NOON,
    at,
    body,
    page,
    make_parsed_ride,
    make_rating_page,
    make_response,
    make_offer_observation,
)
from tests.support import (
    Stopped,
    assert_matches_sql,
    append_and_run_stream,
    create_dataframe,
    append_to_landing_table,
    collect_sorted_rows,
    get_reference_sql,
    stop_before_publishing,
    collect_column_values,
    write_landing,
)

STATIC_TABLES = ("asset_files", "blacklist")
# Exclude stream_closed_days: which rows count as late inherently depends on arrival order.
ORDER_INDEPENDENT_STREAMS = [
    name
    for name in all_queries()
    if name.startswith("stream_") and name != "stream_closed_days"
]


@pytest.mark.parametrize("name", ORDER_INDEPENDENT_STREAMS)
def test_final_state_is_unaffected_by_order_duplicates_and_restarts(
    spark, tmp_path, name
):
    query, rng = all_queries()[name], random.Random(5)
    landing = write_landing(
        tmp_path / "in", **{table: EDGE_CASE_TABLES[table] for table in STATIC_TABLES}
    )
    shuffled_tables = {
        table: rng.sample(rows, len(rows))
        for table, rows in EDGE_CASE_TABLES.items()
        if table not in STATIC_TABLES
    }

    def failing_foreach_batch(writer, process_batch):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise Stopped("stopped before the commit")

        return original_foreach_batch(writer, process_then_fail)

    original_foreach_batch = DataStreamWriter.foreachBatch
    with mock.patch.object(streams, "scratch_path", return_value=str(tmp_path / "job")):
        for table, rows in shuffled_tables.items():
            append_to_landing_table(tmp_path / "in", table, rows[::2])
        with mock.patch.object(DataStreamWriter, "foreachBatch", failing_foreach_batch):
            with pytest.raises(Exception, match="stopped before the commit"):
                query(spark, landing)
        for table, rows in shuffled_tables.items():
            append_to_landing_table(tmp_path / "in", table, rows[1::2] + rows[::6])
        assert_matches_sql(query(spark, landing), get_reference_sql(query), landing)


def test_resolved_trip_is_never_requeued(spark, tmp_path):
    job = RetryQueue(spark, str(tmp_path / "job"))
    for fetch_id, status_code, expected_queue in (
        (2, 500, ["1-a"]),
        (3, 200, []),
        (1, 500, []),
    ):
        append_and_run_stream(
            spark,
            job,
            tmp_path,
            "detail_responses",
            [make_response(fetch_id, "1-a", status_code)],
        )
        assert collect_column_values(job.read(), "trip_id") == expected_queue


def test_running_stream_ingests_file_with_old_modification_time(spark, tmp_path):
    job = SnapshotIngest(spark, str(tmp_path / "job"))
    append_to_landing_table(tmp_path, "trip_snapshots", [make_offer_observation(1, 1)])
    append_to_landing_table(
        tmp_path / "attic",
        "trip_snapshots",
        [make_offer_observation(1, 1), make_offer_observation(2, 2)],
    )
    (old_file,) = (tmp_path / "attic" / "trip_snapshots.parquet").iterdir()
    os.utime(old_file, (NOON, NOON))
    streaming_query = job.start(
        stream_table(spark, str(tmp_path), "trip_snapshots"), every="200 milliseconds"
    )
    try:
        streaming_query.processAllAvailable()
        os.link(old_file, tmp_path / "trip_snapshots.parquet" / "old.parquet")
        streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    assert collect_column_values(job.table.read(), "seq") == [1, 2]


def test_search_is_emitted_when_last_missing_page_arrives(spark, tmp_path):
    job = SearchAssembly(spark, str(tmp_path / "job"))
    append_and_run_stream(
        spark,
        job,
        tmp_path,
        "search_pages",
        [page(1, 2, body({"n": 3})), page(1, 3, "ignored")],
    )
    assert job.searches().collect() == []
    append_and_run_stream(
        spark,
        job,
        tmp_path,
        "search_pages",
        [page(1, 1, body({"n": 1}, {"n": 2}, cursor="a"))],
    )
    assert collect_sorted_rows(job.searches()) == [(1, 2, "ok", 3)]
    assert collect_sorted_rows(job.finished.read(), "page_no", "trips") == [
        (1, ['{"n":1}', '{"n":2}']),
        (2, ['{"n":3}']),
    ]


def test_rides_join_rating_pages_regardless_of_arrival_order(spark, tmp_path):
    job = RideRatings(spark, str(tmp_path / "job"))
    for ride_id, page_id in ((1, 2), (2, 1)):
        append_to_landing_table(
            tmp_path, "rating_pages", [make_rating_page(page_id, 1, f"r{page_id}")]
        )
        pages_df = stream_table(spark, str(tmp_path), "rating_pages")
        append_and_run_stream(
            spark,
            job,
            tmp_path,
            "detail_responses",
            [make_response(ride_id, f"{ride_id}-a")],
            pages_df,
        )
    assert collect_sorted_rows(job.table.read(), "trip_id", "ratings.sender_uuid") == [
        ("1-a", ["r1"]),
        ("2-a", ["r2"]),
    ]


def test_manifest_reloads_blacklist_for_each_batch(spark, tmp_path):
    job = StreamingManifest(spark, str(tmp_path / "job"))
    blacklist_path = str(tmp_path / "blacklist")
    lookup_paths = (str(tmp_path / "pictures"), blacklist_path)
    append_and_run_stream(
        spark,
        job,
        tmp_path,
        "parsed_trips",
        [make_parsed_ride(1, "1-a", "d1")],
        *lookup_paths,
    )
    blacklist_add(create_dataframe(spark, "blacklist", [("d2",)]), blacklist_path)
    append_and_run_stream(
        spark,
        job,
        tmp_path,
        "parsed_trips",
        [make_parsed_ride(2, "2-a", "d2"), make_parsed_ride(3, "3-a", "d3")],
        *lookup_paths,
    )
    assert collect_column_values(job.table.read(), "person_id") == ["d1", "d3"]


@pytest.mark.parametrize(
    ("job_type", "kept"), [(LatestSnapshots, [1, 2]), (FirstRouteMatches, [1, 4])]
)
def test_watermark_drops_late_rows_for_old_days_only(spark, tmp_path, job_type, kept):
    job = job_type(spark, str(tmp_path / "job"))
    later_date = DAY + dt.timedelta(days=5)
    append_and_run_stream(
        spark,
        job,
        tmp_path,
        "trip_snapshots",
        [
            make_offer_observation(1, 1),
            make_offer_observation(2, 2, run=2, poll_date=later_date),
        ],
        "1 day",
    )
    append_and_run_stream(
        spark,
        job,
        tmp_path,
        "trip_snapshots",
        [
            make_offer_observation(3, 3),
            make_offer_observation(4, 2, run=0, poll_date=later_date),
        ],
        "1 day",
    )
    assert collect_column_values(job.table.read(), "seq") == kept


def test_fetch_health_excludes_attempts_older_than_watermark(spark, tmp_path):
    job = FetchHealth(spark, str(tmp_path / "job"))
    append_and_run_stream(
        spark, job, tmp_path, "detail_responses", [make_response(1, "1-a")], "2 hours"
    )
    late_responses = [
        make_response(2, "2-a", 500),
        make_response(3, "3-a", fetched_epoch=NOON - 86_400.0),
    ]
    append_and_run_stream(
        spark, job, tmp_path, "detail_responses", late_responses, "2 hours"
    )
    assert collect_sorted_rows(job.table.read()) == [
        (NOON - 900 * offset, 1, 0, 1, 0.5) for offset in (3, 2, 1, 0)
    ]


@pytest.mark.parametrize("rows_per_batch", [2, 7])
def test_day_closes_at_same_row_regardless_of_batch_size(
    spark, tmp_path, rows_per_batch
):
    def make_next_day_row(seq, scrape_time):
        return make_offer_observation(
            seq, 9, poll_date=NEXT_DAY, api_scrape_time=at(scrape_time, NEXT_DAY)
        )

    previous_day = DAY - dt.timedelta(days=1)
    rows = [
        make_offer_observation(1, 1),
        make_next_day_row(2, "01:59"),
        make_offer_observation(3, 1, run=1),
        make_next_day_row(4, "02:00"),
        make_offer_observation(5, 1, run=2),
    ]
    rows += [
        make_offer_observation(1, 1),
        make_offer_observation(6, 2, poll_date=previous_day),
    ]
    for batch_start in range(0, len(rows), rows_per_batch):
        job = ClosedDays(spark, str(tmp_path / "job"), dt.timedelta(hours=2))
        append_and_run_stream(
            spark,
            job,
            tmp_path,
            "trip_snapshots",
            rows[batch_start : batch_start + rows_per_batch][::-1],
        )
    assert collect_sorted_rows(
        job.worklists(), "poll_date", "seq", "iter_found", "closed_by"
    ) == [(DAY, 3, 0, 4)]
    assert collect_sorted_rows(job.late.read(), "poll_date", "seq", "closed_by") == [
        (previous_day, 6, 1),
        (DAY, 5, 4),
    ]


def test_failure_while_closing_day_does_not_lose_or_duplicate_rows(spark, tmp_path):
    job = ClosedDays(spark, str(tmp_path / "job"))
    rows = [
        make_offer_observation(1, 1),
        make_offer_observation(2, 2, poll_date=NEXT_DAY),
        make_offer_observation(3, 3),
    ]
    with stop_before_publishing("worklists"):
        append_and_run_stream(spark, job, tmp_path, "trip_snapshots", rows)
    append_and_run_stream(spark, job, tmp_path, "trip_snapshots", [])
    assert (
        collect_column_values(job.worklists(), "seq"),
        collect_column_values(job.late.read(), "seq"),
    ) == ([1], [3])


def test_very_late_page_skips_intermediate_buckets_and_is_evicted_from_buffer(
    spark, tmp_path
):
    job = SearchAssembly(spark, str(tmp_path / "job"))
    bucket_size = 1 << 20
    append_and_run_stream(
        spark,
        job,
        tmp_path,
        "search_pages",
        [page(1, 2, body()), *(page(n * bucket_size, 1, body()) for n in range(1, 20))],
    )
    # Deliberately corrupt these files so that any attempt to read them fails the test.
    for file in (tmp_path / "job" / "finished").rglob("*.parquet"):
        file.write_bytes(b"unreadable")
    for search_id in range(20 * bucket_size, 20 * bucket_size + 3):
        append_and_run_stream(
            spark,
            job,
            tmp_path,
            "search_pages",
            [page(1, 1, body(cursor="a")), page(search_id, 1, body())],
        )
    assert job.finished.read([0, 20]).count() == 5
    assert job.waiting.read().collect() == []
    assert len(job.waiting.superseded_folders()) == 2

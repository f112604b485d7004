"""Tests for incremental jobs: the retry loop, the ride history and the publishing of finished runs."""

import json

from ridelake.operators.people import get_distinct_drivers
from ridelake.plans import daily, history
from ridelake.plans.retry_loop import reconcile_retry_rounds
from ridelake.schemas import FINISH_MARKS
from ridelake.sources.scans import scan_parsed_trips, scan_snapshots
from ridelake.sources.tables import stream_files, stream_table
from ridelake.streaming.runs import FinishedRuns
from tests.rows import (
    DAY,
    NEXT_DAY,
    NOON,
    body,
    make_dump_entry,
    page,
    make_parsed_ride,
    place,
    rating,
    make_rating_page,
    make_response,
    ride,
    make_offer_observation,
    make_text_file,
    trip,
)
from tests.support import (
    get_file_mtimes,
    create_dataframe,
    append_to_landing_table,
    collect_sorted_rows,
    stop_before_publishing,
    collect_column_values,
    write_landing,
)


def test_the_retry_loop_takes_in_each_round_and_ends_like_a_fresh_run(spark, tmp_path):
    output_dir = tmp_path / "out"
    first_round = [make_response(1, "1-a-b"), make_response(2, "2-a-b", 500)]
    landing = write_landing(
        tmp_path,
        trip_snapshots=[make_offer_observation(n, n) for n in (1, 2, 3)],
        detail_responses=first_round,
    )
    reconcile_retry_rounds(spark, landing, str(output_dir))
    (first_dump,) = (
        path.read_text() for path in output_dir.glob("detail_dumps/*/*/*.json")
    )

    append_to_landing_table(tmp_path, "rating_pages", [make_rating_page(1, 1, "late")])
    later_rounds = [
        make_response(3, "2-a-b", 404, 2),
        make_response(4, "3-a-b", round_no=5),
        make_response(5, "2-a-b", round_no=5),
    ]
    append_to_landing_table(tmp_path, "detail_responses", later_rounds)
    with stop_before_publishing("round_states/poll_date"):
        reconcile_retry_rounds(spark, landing, str(output_dir))
    states_df = reconcile_retry_rounds(spark, landing, str(output_dir))
    assert collect_sorted_rows(
        states_df,
        "round_no",
        "num_id",
        "was_open",
        "outcome",
        "rating_count",
        "open_trips",
    ) == [
        (1, 1, True, "parsed", 1, 2),
        (1, 2, True, "pending", None, 2),
        (1, 3, True, "unfetched", None, 2),
        (2, 2, True, "deleted", None, 1),
        (2, 3, True, "unfetched", None, 1),
        (5, 2, False, "parsed", 0, 0),
        (5, 3, True, "parsed", 0, 0),
    ]
    round_lists_df = spark.read.parquet(str(output_dir / "round_lists"))
    assert collect_sorted_rows(round_lists_df, "round_no", "num_id") == [
        (1, 2),
        (1, 3),
        (2, 3),
    ]
    assert (output_dir / "round_lists" / f"after_round={DAY}_5").is_dir()
    parsed_df = scan_parsed_trips(spark, str(output_dir / "parsed"))
    assert collect_sorted_rows(parsed_df, "seq", "ratings.sender_uuid") == [
        (1, ["late"]),
        (4, []),
        (5, []),
    ]
    assert [
        path.read_text()
        for path in output_dir.glob("_superseded/detail_dumps/*/*/*.json")
    ] == [first_dump]

    mtimes_before = get_file_mtimes(output_dir)
    append_to_landing_table(tmp_path, "detail_responses", later_rounds)
    reconcile_retry_rounds(spark, landing, str(output_dir))
    assert get_file_mtimes(output_dir) == mtimes_before


def test_daily_rerun_ingests_late_arriving_rating_page(spark, tmp_path):
    tables = {
        "search_pages": [page(1, 1, body(trip("1-a")))],
        "detail_responses": [make_response(1, "1-a")],
    }
    landing = write_landing(tmp_path, places=[place("75", "Paris")], **tables)
    assert collect_column_values(
        daily.run_daily_pipeline(spark, landing, str(tmp_path / "out")), "wanted_people"
    ) == [2]
    append_to_landing_table(tmp_path, "rating_pages", [make_rating_page(1, 1, "r1")])
    assert collect_column_values(
        daily.run_daily_pipeline(spark, landing, str(tmp_path / "out")), "wanted_people"
    ) == [3]


def test_history_is_independent_of_load_order_and_readable_by_people_jobs(
    spark, tmp_path
):
    parsed_rows = [
        make_parsed_ride(2, "1-a", "second"),
        make_parsed_ride(1, "1-a", "first"),
        make_parsed_ride(3, None),
    ]
    parsed_rows.append(make_parsed_ride(4, "9-a", web_scrape_time=2**62))
    rated_entry = make_dump_entry(
        "x",
        ride=ride("1-a"),
        web_scrape_time=NOON + 9,
        rating=[[rating("r2"), rating("r1")]],
    )
    dump_entries = [
        make_dump_entry("1-a"),
        rated_entry,
        make_dump_entry("2-a", web_scrape_time=None),
    ]
    responses = [
        make_response(9, "1-a"),
        *[make_response(86_400, "1-a", ride=ride("1-a", "newest"))] * 2,
        make_response(10, "1-a", 500),
    ]
    parsed_df = history.parsed_rides(
        create_dataframe(spark, "parsed_trips", parsed_rows)
    )
    dumped_df = history.dumped_rides(
        create_dataframe(
            spark, "detail_dumps", [make_text_file("dump", json.dumps(dump_entries))]
        )
    )
    landed_df = history.landed_rides(
        create_dataframe(spark, "detail_responses", responses),
        create_dataframe(spark, "rating_pages", []),
    )

    ride_history = history.RideHistory(spark, str(tmp_path))
    ride_history.load(landed_df)
    with stop_before_publishing(f"rides/fetch_day={DAY}"):
        ride_history.load(dumped_df, parsed_df)
    assert collect_column_values(
        ride_history.rides.read([DAY, NEXT_DAY]), "source"
    ) == ["landed", "landed"]
    ride_history.load(landed_df)
    assert collect_sorted_rows(
        ride_history.versions(
            "source", "source_no", "copies", "driver_id", "ratings.sender_uuid"
        )
    ) == [
        ("1-a", NOON, "parsed", 1, 3, "first", [], 1, False),
        ("1-a", NOON + 9, "dump", 0, 2, "d1", ["r2", "r1"], 2, False),
        ("1-a", NOON + 86_400, "landed", 86_400, 1, "newest", [], 3, True),
        ("9-a", 2**62, "parsed", 4, 1, "d1", [], 1, True),
    ]
    quarantined_df = ride_history.set_aside.read()
    assert collect_sorted_rows(quarantined_df, "reason", "source") == [
        ("no_trip_id", "parsed"),
        ("no_web_scrape_time", "dump"),
    ]
    history_df = scan_parsed_trips(spark, ride_history.rides.path)
    assert [row.driver_id for row in history_df.orderBy("seq").collect()] == [
        "d1",
        "first",
        "d1",
        "newest",
    ]
    assert get_distinct_drivers(history_df).count() == 4

    mtimes_before = get_file_mtimes(tmp_path)
    ride_history.load(parsed_df, dumped_df)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_a_run_is_published_once_its_mark_and_all_its_pages_are_there(spark, tmp_path):
    def ingest_batch(pages, finish_markers):
        append_to_landing_table(tmp_path, "search_pages", pages)
        spark.createDataFrame(finish_markers, FINISH_MARKS).coalesce(1).write.parquet(
            str(tmp_path / "marks"), mode="append"
        )
        job = FinishedRuns(spark, str(tmp_path / "job"))
        places_df = create_dataframe(spark, "places", [place("75", "Paris")])
        marker_stream = stream_files(spark, str(tmp_path / "marks"), FINISH_MARKS)
        job.start(
            places_df, stream_table(spark, str(tmp_path), "search_pages"), marker_stream
        ).awaitTermination()
        return job

    first_page = page(1, 1, body(trip("1-a", extra=5)))
    next_run_page = page(1, 3, "broken", day_counter=1)
    job = ingest_batch(
        [first_page, first_page, next_run_page], [(DAY, 0, 2), (DAY, 7, 0)]
    )
    assert collect_sorted_rows(
        job.report(), "day_counter", "page_count", "is_published", "snapshot_rows"
    ) == [
        (0, 1, False, None),
        (1, 1, False, None),
        (7, 0, True, 0),
    ]
    with stop_before_publishing("day_counter=0"):
        ingest_batch([first_page, page(1, 2, body(trip("2-a")))], [(DAY, 1, 1)])
    snapshots_df = scan_snapshots(spark, ingest_batch([], [(DAY, 0, 2)]).snapshot_path)
    assert collect_sorted_rows(
        snapshots_df, "day_counter", "search_id", "trip_no", "trip_id", "extra"
    ) == [
        (0, 1, 1, "1-a", "5"),
        (0, 1, 2, "2-a", None),
        (1, 1, 0, None, None),
    ]

"""Tests for batch job outputs, including that a resumed job matches an uninterrupted run."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from ridelake.operators.people import get_distinct_reviewers
from ridelake.plans import daily, dumps, enrich, ledgers, search, worklists
from ridelake.plans.thumbnails import (
    ThumbnailStore,
    sync_day_by_day,
    sync_thumbnail_store,
)
from ridelake.queries.details_sql import (
    DAILY_RUN_END_TO_END_SQL,
    SETTLE_RETRY_ROUNDS_SQL,
    UPSERT_TRIP_STATUS_SQL,
)
from ridelake.queries.search_sql import BUILD_SNAPSHOTS_SQL
from ridelake.queries.snapshots_sql import MERGE_TRIP_MASTER_SQL
from ridelake.schemas import SchemaError
from ridelake.sources.scans import scan_parsed_trips, scan_snapshots
from ridelake.sources.tables import read_table, table_path
from tests.rows import (
    DAY,
    JPEG,
    NEXT_DAY,
    at,
    body,
    make_download,
    make_dump_entry,
    page,
    make_parsed_ride,
    make_person,
    place,
    rating,
    make_rating_page,
    make_response,
    ride,
    make_offer_observation,
    make_text_file,
    trip,
    make_waypoint,
)
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    get_file_mtimes,
    create_dataframe,
    append_to_landing_table,
    collect_sorted_rows,
    stop_before_publishing,
    collect_column_values,
    write_landing,
)


def test_incremental_snapshots_match_full_build(spark, handmade, tmp_path):
    search.write_snapshots(spark, handmade, str(tmp_path), [NEXT_DAY])
    assert collect_column_values(scan_snapshots(spark, str(tmp_path)), "trip_id") == [
        "12-a-b"
    ]
    mtimes_before = get_file_mtimes(tmp_path)
    search.write_snapshots(spark, handmade, str(tmp_path))
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    columns = connect_duckdb(handmade).sql(BUILD_SNAPSHOTS_SQL).columns
    assert_matches_sql(
        scan_snapshots(spark, str(tmp_path)).select(*columns),
        BUILD_SNAPSHOTS_SQL,
        handmade,
    )


def test_rerunning_a_day_replaces_only_its_worklist(spark, tmp_path):
    next_day_offer = make_offer_observation(
        2, 2, poll_date=NEXT_DAY, start_date_time=at("09:00", NEXT_DAY)
    )
    landing = write_landing(
        tmp_path / "in", trip_snapshots=[make_offer_observation(1, 1), next_day_offer]
    )
    assert collect_column_values(
        worklists.write_worklist(spark, landing, str(tmp_path / "out")), "seq"
    ) == [1, 2]
    postponed_offer = make_offer_observation(
        3, 1, run=1, start_date_time=at("09:00", NEXT_DAY)
    )
    append_to_landing_table(
        tmp_path / "in",
        "trip_snapshots",
        [postponed_offer, {**next_day_offer, "seq": 4}],
    )
    assert collect_column_values(
        worklists.write_worklist(spark, landing, str(tmp_path / "out"), [DAY]), "seq"
    ) == [2]


def test_a_rerun_of_all_days_empties_a_day_and_leaves_each_row_in_sight_once(
    spark, tmp_path
):
    next_day_offer = make_offer_observation(
        2, 2, poll_date=NEXT_DAY, start_date_time=at("09:00", NEXT_DAY)
    )
    landing = write_landing(
        tmp_path / "in", trip_snapshots=[make_offer_observation(1, 1), next_day_offer]
    )
    output_dir = str(tmp_path / "out")
    worklists.write_worklist(spark, landing, output_dir)
    append_to_landing_table(
        tmp_path / "in",
        "trip_snapshots",
        [make_offer_observation(3, 1, run=1, start_date_time=at("09:00", NEXT_DAY))],
    )
    assert collect_column_values(
        worklists.write_worklist(spark, landing, output_dir), "seq"
    ) == [2]
    assert collect_column_values(spark.read.parquet(output_dir), "seq") == [2]


def test_incremental_and_batch_worklist_refresh_report_same_changes(spark, tmp_path):
    postponed_fields = {"waypoints": [make_waypoint(day=NEXT_DAY)]}
    polls = [
        body(trip("1-a"), trip("2-a")),
        body(trip("1-a", price={"amount": 9}), trip("2-a", distance_in_meters=1)),
        body(trip("1-a", **postponed_fields), trip("2-a", **postponed_fields)),
    ]
    landing = write_landing(tmp_path / "in", places=[place("75", "Paris")])
    snapshots_dir = str(tmp_path / "snapshots")
    for run, page_body in enumerate(polls):
        append_to_landing_table(
            tmp_path / "in", "search_pages", [page(run, 1, page_body, day_counter=run)]
        )
        search.write_snapshots(spark, landing, snapshots_dir)
        incremental_df = worklists.refresh_worklist(
            spark, snapshots_dir, str(tmp_path / "singly")
        )
        assert (
            spark.read.schema("num_id long")
            .parquet(str(tmp_path / "singly" / "worklist"))
            .count()
            == (2, 2, 0)[run]
        )
    assert collect_sorted_rows(
        incremental_df, "day_counter", "num_id", "change", "price_amount"
    ) == [
        (0, 1, "added", 30.5),
        (0, 2, "added", 30.5),
        (1, 1, "updated", 9),
        (2, 1, "removed", 9),
        (2, 2, "removed", 30.5),
    ]
    for _ in range(2):
        assert collect_sorted_rows(
            worklists.refresh_worklist(spark, snapshots_dir, str(tmp_path / "together"))
        ) == collect_sorted_rows(incremental_df)


def test_retry_requests_are_ranked_by_exclusive_trips_and_cleared_on_success(
    spark, tmp_path
):
    places = [
        place("75", "Paris"),
        place("21", "Dijon", None),
        place("30", "Nîmes", 43.83, 4.36),
    ]
    observations = [
        make_offer_observation(1, 1, destination=30),
        make_offer_observation(2, 2, destination=21),
        make_offer_observation(3, 2, destination=30),
    ]
    landing = write_landing(
        tmp_path,
        places=places,
        trip_snapshots=observations,
        search_pages=[page(1, 1, "{}", destination=21)],
    )
    requests_df = search.write_retry_requests(spark, landing, str(tmp_path / "out"))
    assert collect_sorted_rows(
        requests_df,
        "send_order",
        "destination",
        "reason",
        "to_coordinate",
        "exclusive_trips",
    ) == [
        (1, 30, "unsearched", "43.83,4.36", 1),
        (2, 21, "failed", None, 0),
    ]
    append_to_landing_table(
        tmp_path,
        "search_pages",
        [page(2, 1, body(), destination=21), page(3, 1, body(), destination=30)],
    )
    assert (
        search.write_retry_requests(
            spark, landing, str(tmp_path / "out"), [DAY]
        ).collect()
        == []
    )


def test_enrichment_writes_all_outputs_and_later_run_preserves_them(spark, tmp_path):
    landing = tmp_path / "in"
    output_dir = tmp_path / "out"
    write_landing(
        landing,
        trip_snapshots=[make_offer_observation(number, number) for number in (1, 2, 3)],
        detail_responses=[
            make_response(1, "1-a-b"),
            make_response(2, "2-a-b", 500),
            make_response(3, "unlisted"),
        ],
        rating_pages=[make_rating_page(1, 2, "r2"), make_rating_page(1, 1, "r1")],
    )
    enrich.reconcile_and_enrich(spark, str(landing), str(output_dir), [DAY], dt.time(9))
    assert spark.read.csv(str(output_dir / "route_matches"), header=True).count() == 3
    assert collect_sorted_rows(
        spark.read.json(str(output_dir / "detail_dumps")), "fetch_id", "status"
    ) == [(1, "ok"), (2, "retry")]
    parsed_df = scan_parsed_trips(spark, str(output_dir / "parsed"))
    assert collect_sorted_rows(
        parsed_df, "trip_id", "passengers.id", "ratings.sender_uuid"
    ) == [("1-a-b", ["p1"], ["r1", "r2"])]
    assert collect_column_values(
        spark.read.parquet(str(output_dir / "next_round")), "trip_id"
    ) == ["2-a-b", "3-a-b"]

    mtimes_before = get_file_mtimes(output_dir)
    append_to_landing_table(
        landing, "detail_responses", [make_response(4, "2-a-b", 404, round_no=2)]
    )
    outcomes_df = enrich.reconcile_and_enrich(
        spark, str(landing), str(output_dir), [DAY], at("01:00", NEXT_DAY)
    )
    assert collect_sorted_rows(outcomes_df, "num_id", "outcome") == [
        (1, "parsed"),
        (2, "deleted"),
        (3, "unfetched"),
    ]
    assert mtimes_before.items() <= get_file_mtimes(output_dir).items()


def test_daily_run_recovers_from_interruption_in_each_stage(spark, handmade, tmp_path):
    mtimes_before = {}
    for folder in (
        f"snapshots/poll_date={NEXT_DAY}",
        f"parsed/{DAY}",
        f"manifest/poll_date={DAY}",
    ):
        with stop_before_publishing(folder):
            daily.run_daily_pipeline(spark, handmade, str(tmp_path))
        assert mtimes_before.items() < get_file_mtimes(tmp_path).items()
        mtimes_before = get_file_mtimes(tmp_path)
    assert_matches_sql(
        daily.run_daily_pipeline(spark, handmade, str(tmp_path)),
        DAILY_RUN_END_TO_END_SQL,
        handmade,
    )
    assert mtimes_before.items() < get_file_mtimes(tmp_path).items()

    mtimes_before = get_file_mtimes(tmp_path)
    assert collect_column_values(
        daily.run_daily_pipeline(spark, handmade, str(tmp_path), [DAY]), "poll_date"
    ) == [DAY]
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_second_poll_reprocesses_day_and_excludes_synced_people(spark, tmp_path):
    landing = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    responses = [
        make_response(1, "1-a"),
        make_response(2, "2-a", ride=ride("2-a", "d2")),
    ]
    write_landing(
        landing,
        places=[place("75", "Paris")],
        search_pages=[page(1, 1, body(trip("1-a")))],
        detail_responses=responses,
    )
    store = ThumbnailStore(spark, str(tmp_path / "store"))
    assert collect_sorted_rows(
        daily.run_daily_pipeline(spark, str(landing), output_dir, store=store)
    ) == [(DAY, 1, 1, 1, 2)]

    sync_thumbnail_store(
        f"{output_dir}/parsed",
        create_dataframe(
            spark,
            "asset_responses",
            [make_download(1, "d1"), make_download(2, "p1", 403)],
        ),
        store,
    )
    append_to_landing_table(
        landing, "search_pages", [page(2, 1, body(trip("2-a")), day_counter=1)]
    )
    assert collect_sorted_rows(
        daily.run_daily_pipeline(spark, str(landing), output_dir, store=store)
    ) == [(DAY, 2, 2, 2, 1)]
    assert collect_column_values(
        scan_parsed_trips(spark, f"{output_dir}/parsed"), "trip_id"
    ) == ["1-a", "2-a"]


def test_new_source_fields_propagate_to_parsed_rides(spark, tmp_path):
    landing = write_landing(tmp_path, trip_snapshots=[make_offer_observation(1, 1)])
    ride_with_color = F.col("ride").withField("vehicle.color", F.lit("red"))
    responses_df = create_dataframe(
        spark, "detail_responses", [make_response(1, "1-a-b")]
    ).withColumn("ride", ride_with_color)
    responses_df.write.mode("append").parquet(table_path(landing, "detail_responses"))
    enrich.reconcile_and_enrich(spark, landing, str(tmp_path / "out"))
    parsed_df = spark.read.parquet(
        str(tmp_path / "out" / "parsed"), recursiveFileLookup=True
    )
    assert collect_sorted_rows(parsed_df, "vehicle_make", "vehicle_color") == [
        ("Velmora", "red")
    ]


def test_day_without_input_is_not_marked_complete(spark, handmade, tmp_path):
    future_days = [dt.date(2030, 1, 1)]
    assert (
        daily.run_daily_pipeline(spark, handmade, str(tmp_path), future_days).collect()
        == []
    )
    assert (
        enrich.reconcile_and_enrich(
            spark, handmade, str(tmp_path), future_days
        ).collect()
        == []
    )
    assert list(tmp_path.iterdir()) == []


def test_daily_run_validates_input_schemas_before_writing(spark, tmp_path):
    for name in ("places", "search_pages", "detail_responses", "asset_files"):
        append_to_landing_table(tmp_path, name, [])
    spark.range(1).write.parquet(table_path(str(tmp_path), "rating_pages"))
    with pytest.raises(SchemaError, match="rating_pages"):
        daily.run_daily_pipeline(spark, str(tmp_path), str(tmp_path / "out"), [DAY])
    assert not (tmp_path / "out").exists()


def test_parsing_dumps_reports_unreadable_files_and_handles_schema_drift(
    spark, handmade, tmp_path
):
    rides_df = dumps.parse_detail_dumps(
        read_table(spark, handmade, "detail_dumps"), str(tmp_path)
    )
    assert {"vehicle_color", "driver_checks_level"} <= set(rides_df.columns)
    assert "booking_mode" not in rides_df.columns
    unreadable_paths = collect_column_values(
        spark.read.parquet(str(tmp_path / "unreadable")), "file_path"
    )
    assert [path.split("/")[1] for path in unreadable_paths] == ["e", "f", "g", "h"]
    assert (
        scan_parsed_trips(spark, str(tmp_path / "parsed"))
        .select("seq")
        .distinct()
        .count()
        == rides_df.count()
    )


def test_ride_sequence_numbers_follow_dump_order(spark, tmp_path):
    paths = [
        f"dumps/m1458740/{DAY}_trips.txt",
        *(
            f"dumps/m803929/{DAY}_trips{suffix}.txt"
            for suffix in ("", "_1", "_2", "_10")
        ),
    ]
    rated_entries = {
        path: make_dump_entry("1-a", rating=[[rating("r1", sender_display_name=path)]])
        for path in paths
    }
    files = [
        make_text_file(path, [rated_entries[path] | make_dump_entry("2-a")])
        for path in paths
    ]
    rides_df = dumps.parse_detail_dumps(
        create_dataframe(spark, "detail_dumps", files[::-1]), str(tmp_path)
    )
    ordered_rows = rides_df.orderBy("seq").collect()
    assert [(row.dump_path, row.trip_key) for row in ordered_rows] == [
        (path, key) for path in paths for key in ("1-a", "2-a")
    ]
    assert len({row.seq for row in ordered_rows}) == 10
    reviewers_df = get_distinct_reviewers(
        scan_parsed_trips(spark, str(tmp_path / "parsed"))
    )
    assert collect_column_values(reviewers_df, "sender_display_name") == paths[-1:]


def test_parsing_dumps_tolerates_duplicate_keys_and_conflicting_field_names(
    spark, tmp_path
):
    conflicting_ride = ride("1-a", seq=5, Comment="other", Driver=1, a_b=1, a={"b": 2})
    # The duplicate key is synthetic test data.
    content = json.dumps(
        [make_dump_entry("1-a", ride=conflicting_ride, rating=[[rating("r1")]])]
    ).replace('"stars"', '"stars": 1, "stars"')
    rides_df = dumps.parse_detail_dumps(
        create_dataframe(spark, "detail_dumps", [make_text_file("f", content)]),
        str(tmp_path),
    )
    assert collect_sorted_rows(rides_df, "seq", "comment", "ratings.stars") == [
        (0, "No pets", [4])
    ]
    assert spark.read.parquet(str(tmp_path / "unreadable")).collect() == []


def test_quarantined_records_keep_every_field(spark, tmp_path):
    rejected_entry = make_dump_entry(
        "1-a", ride=ride("1-a", vehicle=None, booking_mode="auto"), note="as written"
    )
    quarantined_df = dumps.quarantine_rides(
        create_dataframe(
            spark,
            "detail_dumps",
            [make_text_file("f", [make_dump_entry("2-a"), rejected_entry])],
        ),
        str(tmp_path),
    )
    assert list(
        map(json.loads, collect_column_values(quarantined_df, "record_json"))
    ) == [rejected_entry["1-a"]]


def test_parsing_dumps_without_rides_writes_empty_table_with_schema(spark, tmp_path):
    deleted_only_df = create_dataframe(
        spark,
        "detail_dumps",
        [make_text_file(f"{DAY}_trips.txt", [make_dump_entry("1-a", "Deleted")])],
    )
    assert dumps.parse_detail_dumps(deleted_only_df, str(tmp_path)).collect() == []
    assert (
        "driver_id"
        in spark.read.parquet(
            str(tmp_path / "parsed" / f"{DAY}_parsed_trip_results_0")
        ).columns
    )


def test_trip_master_merge_is_order_independent_and_idempotent(
    spark, handmade, tmp_path
):
    snapshots_df = read_table(spark, handmade, "trip_snapshots")
    ledgers.merge_trip_master(
        snapshots_df.filter(F.col("poll_date") == NEXT_DAY), str(tmp_path)
    )
    with stop_before_publishing("change=1"):
        ledgers.merge_trip_master(snapshots_df, str(tmp_path))
    ledgers.merge_trip_master(snapshots_df, str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path)
    master_df = ledgers.merge_trip_master(snapshots_df, str(tmp_path))
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert_matches_sql(master_df.drop("last_seq"), MERGE_TRIP_MASTER_SQL, handmade)


def test_attempt_upsert_is_order_independent_and_idempotent(spark, handmade, tmp_path):
    responses_df = read_table(spark, handmade, "detail_responses")
    for predicate in ("round_no > 1", "round_no = 1", "round_no = 2"):
        state_df = ledgers.upsert_attempts(
            responses_df.filter(predicate), str(tmp_path)
        )
    actual_df = state_df.withColumn("driver_id", F.col("ride.driver.id")).drop("ride")
    assert_matches_sql(actual_df, UPSERT_TRIP_STATUS_SQL, handmade)


def test_settle_retry_rounds_resumes_after_interruption(spark, handmade, tmp_path):
    responses_df = read_table(spark, handmade, "detail_responses")
    ledgers.settle_retry_rounds(responses_df.filter("round_no <= 2"), str(tmp_path))
    with stop_before_publishing(f"run_date={NEXT_DAY}"):
        ledgers.settle_retry_rounds(responses_df, str(tmp_path))
    assert_matches_sql(
        ledgers.settle_retry_rounds(responses_df, str(tmp_path)),
        SETTLE_RETRY_ROUNDS_SQL,
        handmade,
    )


@pytest.mark.parametrize("unfinished", ["/pictures/part=1", "/blacklist/part=1"])
def test_resumed_sync_produces_same_store_and_blacklist(
    spark, handmade, tmp_path, unfinished
):
    store = ThumbnailStore(spark, str(tmp_path))
    store.adopt(handmade)
    sync_args = (
        table_path(handmade, "parsed_trips"),
        read_table(spark, handmade, "asset_responses"),
        store,
    )
    with stop_before_publishing(unfinished):
        sync_thumbnail_store(*sync_args)
    sync_thumbnail_store(*sync_args)
    added_df = store.pictures.read("content").filter("seq IS NOT NULL")
    assert collect_sorted_rows(added_df, "file_name", "content") == [
        ("both.jpeg", JPEG),
        ("d1.jpeg", b"newer"),
    ]
    assert collect_column_values(store.blacklist(), "person_id") == [
        "Refused ",
        "blocked",
        "both",
        "p1",
        "refused",
    ]


def test_sync_creates_store_and_filters_by_role(spark, handmade, tmp_path):
    store = ThumbnailStore(spark, str(tmp_path))
    sync_args = (
        table_path(handmade, "parsed_trips"),
        read_table(spark, handmade, "asset_responses"),
        store,
    )
    with pytest.raises(ValueError, match="roles"):
        sync_thumbnail_store(*sync_args, roles=["owners"])
    sync_thumbnail_store(*sync_args, roles=["passengers"])
    assert collect_column_values(store.pictures.inventory(), "person_id") == [
        "both",
        "p1",
    ]
    assert collect_column_values(store.blacklist(), "person_id") == ["both"]


@pytest.mark.parametrize(
    "calls", [[None], [[DAY], [NEXT_DAY], None]], ids=["together", "singly"]
)
def test_sequential_daily_sync_retries_only_pending_people(spark, tmp_path, calls):
    people = [make_person(name) for name in ("early", "late", "refused", "never")]
    paths = (f"parsed/{day}_parsed_trip_results" for day in (DAY, NEXT_DAY))
    landing = write_landing(
        tmp_path,
        parsed_trips=[
            make_parsed_ride(n, "1-a", None, passengers=people, file_path=path)
            for n, path in enumerate(paths)
        ],
    )
    next_day_fields = {"fetched_at": at("08:00", NEXT_DAY), "content": b"tomorrow"}
    responses = [
        make_download(1, "early"),
        make_download(2, "early", **next_day_fields),
        make_download(3, "late", **next_day_fields),
        make_download(4, "refused", 403),
    ]
    store = ThumbnailStore(spark, str(tmp_path / "store"))
    sync_args = (
        table_path(landing, "parsed_trips"),
        create_dataframe(spark, "asset_responses", responses),
        store,
    )
    with stop_before_publishing("/blacklist/"):
        sync_day_by_day(*sync_args, calls[0])
    for days in calls:
        outcomes_df = sync_day_by_day(*sync_args, days)
    assert collect_sorted_rows(outcomes_df, "sync_date", "person_id", "outcome") == [
        (DAY, "early", "stored"),
        (DAY, "late", "pending"),
        (DAY, "never", "pending"),
        (DAY, "refused", "blocked"),
        (NEXT_DAY, "late", "stored"),
        (NEXT_DAY, "never", "pending"),
    ]
    assert collect_sorted_rows(
        store.pictures.read("content"), "file_name", "content"
    ) == [
        ("early.jpeg", JPEG),
        ("late.jpeg", b"tomorrow"),
    ]
    assert collect_column_values(store.blacklist(), "person_id") == ["refused"]

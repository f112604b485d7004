"""Tests that batch cost scales with the data changed. Unneeded stored files are corrupted to prove they are not read."""

import datetime as dt
import os
import re
from unittest import mock

import pytest
from pyspark.sql import functions as F

from ridelake.operators.assets import asset_inventory
from ridelake.operators.people import ROLES
from ridelake.plans import ledgers
from ridelake.plans.thumbnails import ThumbnailStore, sync_thumbnail_store
from ridelake.scratch import materialize
from ridelake.sources.id_index import IdIndex
from ridelake.sources.pictures import PictureStore, blacklist_add
from ridelake.sources.scans import blocked_ids, scan_parsed_trips
from ridelake.sources.stores import UpsertTable, _get_active_changes
from ridelake.sources.tables import stream_table
from ridelake.streaming.details import RetryQueue
from ridelake.streaming.logs import LogIngest
from ridelake.streaming.pictures import StreamingManifest, stream_downloads
from ridelake.streaming.snapshots import SnapshotIngest
from tests.rows import (
    DAY,
    NEXT_DAY,
    body,
    make_download,
    make_parsed_ride,
    make_picture_file,
    make_response,
    ride,
    make_offer_observation,
    trip,
)
from tests.support import (
    Stopped,
    append_and_run_stream,
    get_file_mtimes,
    create_dataframe,
    append_to_landing_table,
    corrupt_parquet_files,
    physical_plan,
    collect_sorted_rows,
    settings,
    collect_column_values,
)


def test_id_index_is_not_shuffled_in_join(spark, tmp_path):
    spark.range(3000).selectExpr("string(id * 2) AS person_id").write.parquet(
        str(tmp_path / "ids")
    )
    index = IdIndex(
        spark, str(tmp_path / "it's an index"), "person_id", ids_per_bucket=250
    )
    index.follow({str(tmp_path / "ids"): blocked_ids})
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "50",
        },
    ):
        unmatched_df = index.exclude(
            spark.range(200).selectExpr("string(id) AS person_id")
        )
        plan = physical_plan(unmatched_df)
        assert sorted(
            map(int, collect_column_values(unmatched_df, "person_id"))
        ) == list(range(1, 200, 2))
    assert re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", plan) == ["12"]
    assert "Exchange" not in plan.partition("Range")[2] and "Bucketed: true" in plan
    assert spark.catalog.listTables() == []


def test_small_id_lookup_uses_bucket_pruning(spark, tmp_path):
    spark.range(3000).selectExpr("string(id * 2) AS person_id").write.parquet(
        str(tmp_path / "ids")
    )
    index = IdIndex(spark, str(tmp_path / "index"), "person_id", ids_per_bucket=250)
    index.follow({str(tmp_path / "ids"): blocked_ids})
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        unmatched_df = index.exclude(
            create_dataframe(spark, "blacklist", [("4",), ("5",), ("5",), (None,)])
        )
        assert re.search(
            r"SelectedBucketsCount: [12] out of 12", physical_plan(unmatched_df)
        )
        assert sorted(collect_column_values(unmatched_df, "person_id"), key=str) == [
            "5",
            "5",
            None,
        ]
    assert (
        index.exclude(spark.range(4000).selectExpr("string(id) AS person_id")).count()
        == 2000
    )
    assert index.exclude(create_dataframe(spark, "blacklist", [(None,)])).count() == 1


def test_batch_of_forbidden_downloads_does_not_reread_blacklist(spark, tmp_path):
    store = ThumbnailStore(spark, str(tmp_path / "store"))
    blacklist_add(
        create_dataframe(spark, "blacklist", [("old",)]), store.blacklist_path
    )
    for part, forbidden_ids in enumerate(
        (["old", "first"], ["old", "first", "second", "second"]), start=1
    ):
        append_to_landing_table(
            tmp_path,
            "asset_responses",
            [
                make_download(10 * part + n, person_id, 403)
                for n, person_id in enumerate(forbidden_ids)
            ],
        )
        stream_downloads(
            stream_table(spark, str(tmp_path), "asset_responses"), store
        ).awaitTermination()
        assert (
            collect_column_values(
                spark.read.parquet(f"{store.blacklist_path}/part={part}"), "person_id"
            )
            == forbidden_ids[-1:]
        )
        corrupt_parquet_files(f"{store.blacklist_path}/part=0")


def test_indexed_sync_does_not_reread_or_shuffle_store(spark, tmp_path):
    unindexed_store, indexed_store = (
        ThumbnailStore(spark, str(tmp_path / "store"), indexed)
        for indexed in (False, True)
    )
    parsed_trips_path = str(tmp_path / "parsed_trips.parquet")
    append_to_landing_table(
        tmp_path,
        "parsed_trips",
        [make_parsed_ride(n, "1-a", f"d{n}") for n in range(5)],
    )
    unindexed_store.apply(
        create_dataframe(spark, "asset_responses", [make_download(1, "d0")]),
        create_dataframe(spark, "blacklist", [("d1",), ("other",)]),
    )
    responses_df = create_dataframe(
        spark,
        "asset_responses",
        [make_download(2, "d1"), make_download(3, "d2"), make_download(4, "d3", 403)],
    )
    states = dict(
        collect_sorted_rows(
            sync_thumbnail_store(parsed_trips_path, responses_df, indexed_store)
        )
    )
    assert states == {
        "d0": "kept",
        "d1": "blocked",
        "d2": "stored",
        "d3": "newly_blocked",
        "d4": "pending",
    }

    for path in (indexed_store.pictures_path, indexed_store.blacklist_path):
        corrupt_parquet_files(f"{path}/part=0")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        known_id_dfs = indexed_store.known(
            scan_parsed_trips(spark, parsed_trips_path), ROLES, materialize
        )
        plans = list(map(physical_plan, known_id_dfs))
        assert [
            collect_column_values(ids_df, "person_id") for ids_df in known_id_dfs
        ] == [["d0", "d2"], ["d1", "d3"]]
    assert all(
        plan.count("Exchange") == 1 and "Bucketed: true" in plan for plan in plans
    )


def test_download_stream_deletes_superseded_pictures(spark, tmp_path):
    store = ThumbnailStore(spark, str(tmp_path / "store"))
    for seq in range(4):
        append_to_landing_table(
            tmp_path, "asset_responses", [make_download(seq, "p", content=bytes([seq]))]
        )
        # Backdate the files: the stream orders them by modification time, and they land within one clock tick.
        for path in (tmp_path / "asset_responses.parquet").iterdir():
            os.utime(path, (path.stat().st_mtime - 60,) * 2)
    responses_df = stream_table(
        spark, str(tmp_path), "asset_responses", bytes_per_batch=1
    )
    stream_downloads(responses_df, store, compact_after=2).awaitTermination()
    assert collect_sorted_rows(store.pictures.read("content")) == [
        ("p.jpeg", 3, b"\x03", 4)
    ]
    assert (
        sum(
            path.endswith(".parquet")
            for path in get_file_mtimes(tmp_path / "store" / "pictures")
        )
        == 1
    )


def test_log_backlog_is_ingested_in_parts_and_resumes_after_restart(spark, tmp_path):
    pages = {
        name: [body(trip(f"{n}-é")) for n in range(count)]
        for name, count in (("long", 9), ("short", 1))
    }
    (log_dir := tmp_path / "logs").mkdir()
    total_size = sum(
        (log_dir / name).write_text("ValueError".join(texts))
        for name, texts in pages.items()
    )
    job = LogIngest(spark, str(tmp_path / "job"), bytes_per_part=total_size * 2 // 5)

    def stop_after_one_part(*args):
        LogIngest._take_part(job, *args)
        raise Stopped

    with mock.patch.object(job, "_take_part", stop_after_one_part), pytest.raises(
        Exception, match="Stopped"
    ):
        job.start(str(log_dir)).awaitTermination()
    assert job.parts() == 1 and job.pages().count() == 3
    job.start(str(log_dir)).awaitTermination()
    expected = [
        (name, 2 * n + 1, text)
        for name, texts in pages.items()
        for n, text in enumerate(texts)
    ]
    assert (
        sorted(collect_sorted_rows(job.pages(), "file_path", "record_no", "body"))
        == expected
    )
    assert job.parts() == 3 and job.held().isEmpty()


def test_id_index_drops_ids_from_overwritten_files(spark, tmp_path):
    index = IdIndex(spark, str(tmp_path / "index"), "person_id")
    store = PictureStore(spark, str(tmp_path / "store"))
    sources = {
        str(tmp_path / "blocked"): blocked_ids,
        str(tmp_path / "store"): asset_inventory,
    }
    store.adopt(
        create_dataframe(
            spark,
            "asset_files",
            [make_picture_file("kept.jpeg"), make_picture_file("other.png")],
        )
    )
    for blocked_id in ("first", "second"):
        create_dataframe(spark, "blacklist", [(blocked_id,), (None,)]).write.parquet(
            str(tmp_path / "blocked"), mode="overwrite"
        )
        index.follow(sources)
        assert set(collect_column_values(index.read(), "person_id")) == {
            blocked_id,
            "kept",
        }
        store.compact(buckets=2)


def test_manifest_batch_reads_only_new_pictures_and_writes_only_its_own_rows(
    spark, tmp_path
):
    job = StreamingManifest(spark, str(tmp_path / "job"))
    lookup_paths = (str(tmp_path / "store"), str(tmp_path / "blacklist"))
    PictureStore(spark, lookup_paths[0]).upsert(
        create_dataframe(spark, "asset_responses", [make_download(1, "d1")])
    )
    append_and_run_stream(
        spark,
        job,
        tmp_path,
        "parsed_trips",
        [make_parsed_ride(n, "1-a", f"d{n}") for n in (1, 2, 3)],
        *lookup_paths,
    )
    corrupt_parquet_files(lookup_paths[0])
    blacklist_add(create_dataframe(spark, "blacklist", [("d2",)]), lookup_paths[1])
    append_and_run_stream(
        spark,
        job,
        tmp_path,
        "parsed_trips",
        [make_parsed_ride(n + 10, "2-a", f"d{n}") for n in (1, 2, 4)],
        *lookup_paths,
    )
    second_batch_df = spark.read.parquet(
        str(tmp_path / "job" / "table" / f"file_day={DAY}" / "change=1")
    )
    assert collect_column_values(second_batch_df, "person_id") == ["d4"]
    assert collect_column_values(job.still_wanted(), "person_id") == ["d3", "d4"]


def test_retry_batch_counts_late_failure_without_reading_stored_rows(spark, tmp_path):
    job = RetryQueue(spark, str(tmp_path / "job"))
    append_and_run_stream(
        spark,
        job,
        tmp_path,
        "detail_responses",
        [make_response(n, f"{n}-a", 500) for n in range(10, 60)],
    )
    corrupt_parquet_files(tmp_path / "job")
    append_and_run_stream(
        spark,
        job,
        tmp_path,
        "detail_responses",
        [make_response(1, "10-a", 500), make_response(10, "10-a", 500)],
    )
    second_batch_df = spark.read.parquet(
        str(tmp_path / "job" / "standings" / f"run_date={DAY}" / "change=1")
    )
    assert collect_sorted_rows(second_batch_df, "trip_id", "fetch_id", "failures") == [
        ("10-a", 10, 2)
    ]


def test_retry_queue_drops_responses_beyond_allowed_lateness(spark, tmp_path):
    job = RetryQueue(spark, str(tmp_path / "job"))
    later_date = DAY + dt.timedelta(days=5)
    for first_fetch_id in (1, 3):
        failures = [
            make_response(first_fetch_id, "1-a", 500),
            make_response(first_fetch_id + 1, "1-a", 500, run_date=later_date),
        ]
        append_and_run_stream(
            spark, job, tmp_path, "detail_responses", failures, "2 days"
        )
    assert collect_sorted_rows(job.read(), "run_date", "failures") == [
        (DAY, 1),
        (later_date, 2),
    ]


def test_upserting_one_attempt_does_not_rewrite_existing_rides(spark, tmp_path):
    first_batch = [make_response(n, f"{n}-a") for n in range(1, 30)]
    ledgers.upsert_attempts(
        create_dataframe(spark, "detail_responses", first_batch), str(tmp_path)
    )
    mtimes_before = get_file_mtimes(tmp_path)
    second_batch = [
        first_batch[0],
        make_response(40, "1-a", round_no=2, ride=ride("1-a", "d2")),
    ]
    state_df = ledgers.upsert_attempts(
        create_dataframe(spark, "detail_responses", second_batch), str(tmp_path)
    )
    assert collect_sorted_rows(
        state_df.filter("trip_id IN ('1-a', '2-a')"), "fetch_id", "ride.driver.id"
    ) == [(2, "d1"), (40, "d2")]
    assert mtimes_before.items() < get_file_mtimes(tmp_path).items()
    new_files = [
        path
        for path in get_file_mtimes(tmp_path).keys() - mtimes_before.keys()
        if path.endswith(".parquet")
    ]
    assert collect_column_values(spark.read.parquet(*new_files), "fetch_id") == [40, 40]


def test_daily_trip_master_merge_writes_only_incoming_trips(spark, tmp_path):
    ledgers.merge_trip_master(
        create_dataframe(
            spark, "trip_snapshots", [make_offer_observation(n, n) for n in range(9)]
        ),
        str(tmp_path),
    )
    next_day_df = create_dataframe(
        spark, "trip_snapshots", [make_offer_observation(9, 1, poll_date=NEXT_DAY)]
    )
    master_df = ledgers.merge_trip_master(next_day_df, str(tmp_path))
    assert collect_column_values(
        spark.read.parquet(str(tmp_path / "change=1")), "num_id"
    ) == [1]
    assert collect_sorted_rows(
        master_df.filter("num_id = 1"), "first_date", "last_date", "sightings"
    ) == [(DAY, NEXT_DAY, 2)]


def test_compacted_changes_include_each_batch_exactly_once(spark, tmp_path):
    batches_by_change = {}
    for batch_id in range(700):
        compacted_changes = set(_get_active_changes(batch_id - 1)) - set(
            _get_active_changes(batch_id)
        )
        batches_by_change[batch_id] = [
            batch_id,
            *(
                batch
                for change in compacted_changes
                for batch in batches_by_change[change]
            ),
        ]
        assert sorted(
            batch
            for change in _get_active_changes(batch_id)
            for batch in batches_by_change[change]
        ) == list(range(batch_id + 1))
    assert (
        sum(map(len, batches_by_change.values())) < 4 * 700
        and len(_get_active_changes(510)) == 21
    )

    increment_df = create_dataframe(spark, "n long", [(1,)])
    table = UpsertTable(
        spark,
        str(tmp_path),
        increment_df.schema,
        combine=lambda df: df.agg(F.sum("n").alias("n")),
    )
    for _ in range(10):
        table.upsert(increment_df)
    assert collect_sorted_rows(table.read()) == [(10,)]


def test_backlog_is_batched_and_deduplication_reads_only_overlapping_parts(
    spark, tmp_path
):
    job = SnapshotIngest(spark, str(tmp_path / "job"))
    partition_dir = tmp_path / "job" / "table" / f"poll_date={DAY}"
    for first_seq in (0, 100, 200):
        append_to_landing_table(
            tmp_path,
            "trip_snapshots",
            [
                make_offer_observation(seq, 1)
                for seq in range(first_seq, first_seq + 50, 2)
            ],
        )
    max_file_bytes = max(
        path.stat().st_size for path in (tmp_path / "trip_snapshots.parquet").iterdir()
    )
    job.start(
        stream_table(
            spark, str(tmp_path), "trip_snapshots", bytes_per_batch=max_file_bytes + 1
        )
    ).awaitTermination()
    parts_by_seq_range = {
        (part / "_NOTE").read_text(): part for part in partition_dir.iterdir()
    }
    assert set(parts_by_seq_range) == {"0 48", "100 148", "200 248"}

    corrupt_parquet_files(parts_by_seq_range["100 148"])
    append_and_run_stream(
        spark,
        job,
        tmp_path,
        "trip_snapshots",
        [make_offer_observation(seq, 1) for seq in (2, 3, 60, 248, 300)],
    )
    assert collect_column_values(
        spark.read.parquet(str(partition_dir / "part=3")), "seq"
    ) == [3, 300, 60]

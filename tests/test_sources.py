"""Tests for readers, writers and stores: round trips, idempotency and interrupted writes."""

import datetime as dt
import json
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from ridelake.operators.keyed import keep_last
from ridelake.operators.rides import build_detail_attempts
from ridelake.schemas import TRIP_SNAPSHOTS, SchemaError
from ridelake.scratch import CHECKPOINT_DIR_SETTING, scratch_path
from ridelake.sources import scans, sinks
from ridelake.sources.pictures import PictureStore, blacklist_add, export_pictures
from ridelake.sources.stores import UpsertTable, VersionedTable
from ridelake.sources.tables import check_tables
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
    make_picture_file,
    make_response,
    make_offer_observation,
)
from tests.support import (
    get_file_mtimes,
    create_dataframe,
    collect_sorted_rows,
    settings,
    stop_before_publishing,
    collect_column_values,
)


def test_scratch_path_requires_shared_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    configured_session = make_cluster_session(
        {CHECKPOINT_DIR_SETTING: "hdfs:///shared/"}
    )
    assert scratch_path(configured_session, "a").startswith(
        "hdfs:///shared/ridelake/a-"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        scratch_path(make_cluster_session({}), "a")


def test_check_tables_rejects_missing_or_mistyped_fields(spark, tmp_path):
    schema = "fetch_id string, page_no int, driver_id string, status_code int, pager struct<count: int>"
    create_dataframe(spark, schema, []).write.parquet(
        str(tmp_path / "rating_pages.parquet")
    )
    with pytest.raises(
        SchemaError,
        match="fetch_id is string, not bigint; missing ratings; missing pager.pages",
    ):
        check_tables(spark, str(tmp_path), "rating_pages")


def test_scan_places_maps_columns_by_header(spark, tmp_path):
    lines = [
        "Commune;DeptNum;Phone;Nom;LatDD;LonDD",
        'Nîmes ;06;1;"Aile; ""B""";43.5;',
        "Ajaccio;2A;2;;x;8.7",
    ]
    lines.append('"";3;3;;;')
    (tmp_path / "places.csv").write_text("\r\n".join(lines), encoding="utf-8-sig")
    assert collect_sorted_rows(
        scans.scan_places(spark, str(tmp_path / "places.csv"))
    ) == [
        ("06", None, 'Aile; "B"', "Nîmes ", 43.5, None),
        ("2A", None, None, "Ajaccio", None, 8.7),
        ("3", None, None, "", None, None),
    ]


def test_scan_day_snapshots_aligns_columns_by_name_and_filters_by_date(spark, tmp_path):
    files = {
        f"{DAY}_trips_0.csv": ',DeptNum,trip_id,start.place.city,price.amount\n0,75.0,1-a,"a, ""b"" ",9.5\n',
        f"{DAY}_trips_3.csv": ",trip_id,car.make,DeptNum\n0,2-a,Velmora,69\n",
        f"{DAY}_trips_4.csv": "",
        f"{NEXT_DAY}_trips_0.csv": ",trip_id\n0,3-a\n",
        f"{DAY}_notes.txt": "not a snapshot",
    }
    for name, content in files.items():
        (tmp_path / name).write_text(content)
    snapshots_df = scans.scan_day_snapshots(spark, str(tmp_path), [DAY])
    columns = (
        "trip_id",
        "poll_date",
        "day_counter",
        "dept_num",
        "start_city",
        "price_amount",
        "car_make",
    )
    assert collect_sorted_rows(snapshots_df, *columns) == [
        ("1-a", DAY, 0, 75, 'a, "b" ', Decimal("9.50"), None),
        ("2-a", DAY, 3, 69, None, None, "Velmora"),
    ]


def test_undeclared_column_does_not_collide_with_similar_declared_column(
    spark, tmp_path
):
    (tmp_path / f"{DAY}_trips_0.csv").write_text("tripId,trip_id\nother,1-a\n")
    assert collect_sorted_rows(
        scans.scan_day_snapshots(spark, str(tmp_path)), "trip_id", "tripId"
    ) == [("1-a", "other")]


def test_reads_search_logs_and_detail_dumps_from_disk(spark, tmp_path):
    machine_dir = tmp_path / "machine"
    machine_dir.mkdir()
    (machine_dir / f"{DAY}_JSON.txt").write_text('{"trips":[]}ValueError\n{"trips":[]}')
    (machine_dir / f"{DAY}_trips_1.txt").write_text(
        json.dumps([make_dump_entry("1-a"), make_dump_entry("2-a", False)], indent=1)
    )
    assert collect_column_values(
        scans.scan_search_log(spark, str(tmp_path)), "kind"
    ) == ["marker", "page", "page"]
    attempts_df = scans.scan_detail_dump(spark, str(tmp_path))
    assert collect_sorted_rows(attempts_df, "trip_key", "status") == [
        ("1-a", "ok"),
        ("2-a", "retry"),
    ]


def test_snapshot_files_are_shuffled_and_keep_every_value(spark, tmp_path):
    texts = [
        None,
        "",
        " a ",
        'a,"b"',
        "x\ny",
        "x\r\ny",
        "\\",
        'a\\"',
        "#x",
        '""',
        "e\N{COMBINING ACUTE ACCENT}",
    ]
    rows = [
        (1, number, DAY, 0, text, at("06:00:00.000001"), [1, 2])
        for number, text in enumerate(texts * 3)
    ]
    base_schema = (
        "search_id long, trip_no int, poll_date date, day_counter int, trip_id string"
    )
    input_df = create_dataframe(
        spark, f"{base_schema}, api_scrape_time timestamp_ntz, tags array<int>", rows
    )
    sinks.sink_snapshots(input_df, str(tmp_path), runs=[(DAY, 1)])
    result_df = scans.scan_snapshots(spark, str(tmp_path))
    assert collect_sorted_rows(result_df, *input_df.columns) == collect_sorted_rows(
        input_df.withColumn("tags", F.lit("[1,2]"))
    )
    trip_numbers = [row.trip_no for row in result_df.collect()]
    assert trip_numbers != sorted(trip_numbers)
    assert (tmp_path / f"poll_date={DAY}" / "day_counter=1").is_dir()


def test_sink_versioned_publishes_atomically_to_first_unused_run_number(
    spark, tmp_path
):
    existing_df = create_dataframe(
        spark,
        "trip_snapshots",
        [make_offer_observation(1, 1, run=0), make_offer_observation(2, 2, run=2)],
    )
    existing_df.write.mode("append").partitionBy("poll_date", "day_counter").parquet(
        str(tmp_path)
    )
    mtimes_before = get_file_mtimes(tmp_path)
    batch_df = create_dataframe(
        spark,
        "trip_snapshots",
        [
            make_offer_observation(3, 3, run=9),
            make_offer_observation(4, 4, poll_date=NEXT_DAY),
        ],
    )
    with stop_before_publishing("day_counter"):
        sinks.sink_versioned(batch_df, str(tmp_path))
    assert get_file_mtimes(tmp_path) == mtimes_before

    assert sinks.sink_versioned(batch_df, str(tmp_path)) == {DAY: 1, NEXT_DAY: 0}
    stored_df = spark.read.schema(TRIP_SNAPSHOTS).parquet(str(tmp_path))
    assert collect_sorted_rows(stored_df, "seq", "day_counter") == [
        (1, 0),
        (2, 2),
        (3, 1),
        (4, 0),
    ]
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()


def test_an_export_replaces_its_own_hour_only(spark, tmp_path):
    for seq, run_time in enumerate(("09:10", "21:05", "21:55")):
        sinks.sink_route_matches(
            create_dataframe(spark, "trip_snapshots", [make_offer_observation(seq, 1)]),
            str(tmp_path),
            at(run_time),
        )
    assert collect_sorted_rows(
        scans.scan_route_matches(spark, str(tmp_path)), "run_hour", "seq"
    ) == [
        ("20231028_09", 0),
        ("20231028_21", 2),
    ]
    assert collect_column_values(spark.read.csv(str(tmp_path), header=True), "seq") == [
        "0",
        "2",
    ]
    sinks.sink_route_matches(
        create_dataframe(spark, "trip_snapshots", []), str(tmp_path), dt.time(21), [DAY]
    )
    assert collect_column_values(spark.read.csv(str(tmp_path), header=True), "seq") == [
        "0"
    ]


def test_versioned_table_preserves_rows_when_write_fails(spark, tmp_path):
    input_df = create_dataframe(spark, "day date, n int", [(DAY, 1), (NEXT_DAY, 2)])
    table = VersionedTable(spark, str(tmp_path), input_df.schema, partition_by="day")
    table.replace(input_df)
    with pytest.raises(Exception, match="lost executor"):
        table.replace(
            input_df.repartition(2).withColumn(
                "n", F.raise_error("lost executor").cast("int")
            )
        )
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(input_df)

    table.replace(input_df.limit(0), partitions=[DAY])
    assert collect_sorted_rows(table.read()) == [(NEXT_DAY, 2)]
    assert [folder.path for folder in table.superseded_folders()] == [
        f"{tmp_path}/day={DAY}/version=0"
    ]


def test_upsert_table_writes_only_changes_and_compacts_them(spark, tmp_path):
    def create_state_df(*rows):
        return create_dataframe(spark, "day date, key int, n int", list(rows))

    def get_latest_records(df):
        return keep_last(df, ["day", "key"], ["n"])

    table = UpsertTable(
        spark,
        str(tmp_path),
        create_state_df().schema,
        partition_by="day",
        combine=get_latest_records,
    )
    table.upsert(
        create_state_df((NEXT_DAY, 0, 0), *((DAY, key, 0) for key in range(5)))
    )
    next_day_mtimes = get_file_mtimes(tmp_path / f"day={NEXT_DAY}")
    for n in range(1, 21):
        table.upsert(create_state_df((DAY, n % 2, n)))
    assert collect_sorted_rows(table.read([DAY]), "key", "n") == [
        (0, 20),
        (1, 19),
        (2, 0),
        (3, 0),
        (4, 0),
    ]
    assert spark.read.parquet(str(tmp_path / f"day={DAY}" / "change=20")).count() == 1
    assert len(list((tmp_path / f"day={DAY}").iterdir())) < 10
    assert get_file_mtimes(tmp_path / f"day={NEXT_DAY}") == next_day_mtimes


def test_sink_response_log_is_idempotent(spark, tmp_path):
    first_run_df = create_dataframe(
        spark, "search_pages", [page(1, 1, body()), page(2, 1, None), page(3, 1, "{}")]
    )
    sinks.sink_response_log(first_run_df, str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path)
    sinks.sink_response_log(first_run_df, str(tmp_path))
    assert get_file_mtimes(tmp_path) == mtimes_before

    both_runs_df = first_run_df.union(
        create_dataframe(spark, "search_pages", [page(4, 1, body(), day_counter=1)])
    )
    log_df = sinks.sink_response_log(both_runs_df, str(tmp_path))
    assert collect_sorted_rows(log_df, "search_id", "kind", "body") == [
        (1, "page", body()),
        (2, "marker", None),
        (4, "page", body()),
    ]
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()


def test_sink_detail_dump_resumes_without_rewriting_published_files(spark, tmp_path):
    def write_dump(*responses):
        attempts_df = build_detail_attempts(
            create_dataframe(spark, "detail_responses", list(responses)),
            create_dataframe(spark, "rating_pages", []),
        )
        return sinks.sink_detail_dump(attempts_df, str(tmp_path))

    initial_responses = [
        make_response(1, "1-a"),
        make_response(1, "1-a"),
        make_response(2, "2-a", 500, run_date=NEXT_DAY),
    ]
    with stop_before_publishing(f"run_date={NEXT_DAY}"):
        write_dump(*initial_responses)
    published_mtimes = get_file_mtimes(tmp_path)
    assert published_mtimes
    assert collect_column_values(
        write_dump(*initial_responses, make_response(3, "3-a")), "fetch_id"
    ) == [1, 2, 3]
    assert published_mtimes.items() < get_file_mtimes(tmp_path).items()


def test_parsed_outputs_are_numbered_and_typed_even_when_empty(spark, tmp_path):
    parsed_df = create_dataframe(
        spark,
        "parsed_trips",
        [make_parsed_ride(1, "7-a", passengers=[make_person("p1"), None])],
    )
    rides_df = parsed_df.drop("file_path").withColumn("run_date", F.lit(DAY))
    (first_path,) = sinks.sink_parsed_trips(rides_df, str(tmp_path))
    second_path, empty_output_path = sinks.sink_parsed_trips(
        rides_df, str(tmp_path), [DAY, NEXT_DAY]
    )
    assert (Path(first_path).name, Path(second_path).name) == (
        f"{DAY}_parsed_trip_results_0",
        f"{DAY}_parsed_trip_results_1",
    )
    assert (
        spark.read.parquet(empty_output_path).schema
        == spark.read.parquet(first_path).schema
    )

    rides_df.write.parquet(str(tmp_path / "old_trip_results" / "scratch"))
    for paths, expected_count in (
        (first_path, 1),
        ([first_path, second_path, empty_output_path], 2),
        (str(tmp_path), 2),
    ):
        result_df = scans.scan_parsed_trips(spark, paths)
        assert (
            collect_sorted_rows(result_df, "file_wbs", "num_id", "passengers.id")
            == [(str(DAY), 7, ["p1", None])] * expected_count
        )


def test_the_blacklist_is_created_and_holds_each_id_once(spark, tmp_path):
    path = str(tmp_path / "blacklist")
    assert scans.scan_blacklist(spark, path).collect() == []
    blacklist_add(create_dataframe(spark, "blacklist", [("a",), ("a",), (None,)]), path)
    with stop_before_publishing("part=1"):
        blacklist_add(create_dataframe(spark, "blacklist", [("lost",)]), path)
    blacklist_add(create_dataframe(spark, "blacklist", [("a",), ("A ",)]), path)
    assert collect_column_values(scans.scan_blacklist(spark, path), "person_id") == [
        "A ",
        "a",
    ]


def test_blacklist_add_rejects_incompatible_existing_schema(spark, tmp_path):
    spark.range(1).toDF("person_id").write.mode("append").parquet(str(tmp_path))
    with pytest.raises(SchemaError, match="person_id is bigint"):
        blacklist_add(create_dataframe(spark, "blacklist", [("a",)]), str(tmp_path))


def test_the_newest_download_wins_whenever_it_arrives(spark, tmp_path):
    store = PictureStore(spark, str(tmp_path))

    def upsert(*responses):
        store.upsert(create_dataframe(spark, "asset_responses", list(responses)))

    existing_df = create_dataframe(
        spark, "asset_files", [make_picture_file("a.jpeg"), make_picture_file("b.jpeg")]
    )
    store.adopt(existing_df)
    with stop_before_publishing("part=1"):
        upsert(make_download(9, "b", content=b"lost"))
    upsert(make_download(5, "a", content=b"new"))
    upsert(make_download(4, "a", content=b"old"), make_download(6, "c", content=None))
    store.adopt(existing_df)
    assert collect_sorted_rows(
        store.read("content"), "file_name", "content", "versions"
    ) == [
        ("a.jpeg", b"new", 2),
        ("b.jpeg", JPEG, 1),
        ("c.jpeg", b"", 1),
    ]


def test_export_pictures_prevents_path_traversal_and_round_trips_files(spark, tmp_path):
    export_dir = tmp_path / "export"
    person_ids = [
        "a",
        "é 1",
        "_u",
        ".h",
        "up/../../b",
        "50%2F",
        "nul\0",
        "e",
        "長" * 200,
    ]
    contents = {
        **{f"{person_id}.jpeg": JPEG for person_id in person_ids},
        "e.jpeg": b"",
        "c.gz": JPEG,
        "..": JPEG,
        "": JPEG,
    }
    export_pictures(
        create_dataframe(
            spark,
            "asset_files",
            [make_picture_file(*file) for file in contents.items()],
        ),
        str(export_dir),
    )
    assert (
        list(tmp_path.iterdir()) == [export_dir] and (export_dir / "é 1.jpeg").exists()
    )
    files_df = scans.scan_asset_files(spark, str(export_dir))
    assert dict(collect_sorted_rows(files_df, "file_name", "content")) == contents
    assert isinstance(files_df.first().modified_at, dt.datetime)
    assert sorted(
        collect_column_values(
            scans.scan_asset_inventory(spark, str(export_dir)), "person_id"
        )
    ) == sorted(person_ids)


def test_single_line_csv_scan_splits_file_across_partitions(spark, tmp_path):
    (tmp_path / f"{DAY}_trips_0.csv").write_text(
        "seq,trip_id\n" + "".join(f"{n},{n}-a\n" for n in range(20_000))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "64k"}):
        partitioned_df = scans.scan_day_snapshots(
            spark, str(tmp_path), single_line=True
        )
        assert partitioned_df.select(F.spark_partition_id()).distinct().count() > 1
        assert collect_sorted_rows(partitioned_df) == collect_sorted_rows(
            scans.scan_day_snapshots(spark, str(tmp_path))
        )

"""Tests that CLI commands dispatch to their jobs with the correct arguments."""

import datetime as dt
import json

import pytest

from ridelake.cli import build_parser, main
from ridelake.schemas import FINISH_MARKS
from ridelake.sources.scans import scan_parsed_trips, scan_snapshots
from ridelake.streaming.details import RetryQueue
from ridelake.streaming.pictures import StreamingManifest
from tests.rows import DAY, NEXT_DAY, at, make_dump_entry
from tests.support import collect_sorted_rows, collect_column_values


def test_parses_date_and_time_arguments():
    base_args = ["daily", "--landing", "in", "--output", "out"]
    args = build_parser().parse_args(
        [*base_args, "--days", f"{DAY}..{NEXT_DAY}", "--as-of", f"{DAY}T09:15"]
    )
    assert (args.days, args.as_of) == ([DAY, NEXT_DAY], at("09:15"))
    args = build_parser().parse_args(
        [*base_args, "--days", str(DAY), "--as-of", "09:15"]
    )
    assert (args.days, args.as_of) == ([DAY], dt.time(9, 15))


@pytest.mark.parametrize(
    "wrong",
    [["--days", f"{NEXT_DAY}..{DAY}"], ["--days", "today"], ["--roles", "owners"]],
)
def test_rejects_invalid_arguments_before_spark_starts(wrong):
    with pytest.raises(SystemExit):
        main(["daily", "--landing", "in", "--output", "out", *wrong])


def test_plans_requests_from_prefecture_csv(spark, tmp_path):
    places_path = tmp_path / "places.csv"
    output_dir = str(tmp_path / "requests")
    places_path.write_text(
        "DeptNum;Commune;LatDD;LonDD\n30;Nîmes;43.83;4.36\n75;Paris;48.85;2.35\n"
    )
    main(
        [
            "plan-requests",
            str(DAY),
            "--places",
            str(places_path),
            "--output",
            output_dir,
            "--origins",
            "Nimes",
        ]
    )
    requests_df = spark.read.parquet(output_dir)
    assert collect_sorted_rows(
        requests_df, "start_local_date", "from_coordinate", "destination"
    ) == [(DAY, "43.83,4.36", 75)]


def test_parses_dumps_and_syncs_thumbnails(spark, handmade, tmp_path, capsys):
    (tmp_path / "dumps").mkdir()
    (tmp_path / "dumps" / f"{DAY}_trips.txt").write_text(
        json.dumps([make_dump_entry("1-a")])
    )
    main(["parse-dumps", "--dumps", str(tmp_path / "dumps"), "--output", str(tmp_path)])
    parsed_dir = str(tmp_path / "parsed")
    assert collect_column_values(scan_parsed_trips(spark, parsed_dir), "trip_id") == [
        "1-a"
    ]
    main(
        [
            "thumbnails",
            "--landing",
            handmade,
            "--parsed",
            parsed_dir,
            "--store",
            str(tmp_path / "store"),
        ]
    )
    assert "|stored|    2|" in capsys.readouterr().out


def test_saves_query_result(spark, handmade, tmp_path):
    main(["query", "gender_mix", "--landing", handmade, "--save", str(tmp_path)])
    assert "share" in spark.read.parquet(str(tmp_path)).columns


def test_enrich_accepts_daily_csv_files_instead_of_landed_snapshots(
    spark, handmade, tmp_path, capsys
):
    (tmp_path / "csv").mkdir()
    lines = [
        ",DeptNum,trip_id,num_id,start.date_time",
        f"0,75,3-a-b,3.0,{DAY}T18:00:00",
        "1,75,,,",
    ]
    (tmp_path / "csv" / f"{DAY}_trips_0.csv").write_text("\n".join(lines))
    main(
        [
            "enrich",
            "--landing",
            handmade,
            "--day-files",
            str(tmp_path / "csv"),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert "|deleted|    1|" in capsys.readouterr().out


def test_streams_process_available_data_and_picture_store_can_be_exported(
    spark, handmade, tmp_path
):
    queue_dir, store_dir, manifest_dir, export_dir = (
        str(tmp_path / name) for name in ("queue", "store", "manifest", "files")
    )
    main(["stream", "retry-queue", "--landing", handmade, "--output", queue_dir])
    assert "10-a-b" in collect_column_values(
        RetryQueue(spark, queue_dir).read(), "trip_id"
    )

    main(
        [
            "stream-pictures",
            "--landing",
            handmade,
            "--store",
            store_dir,
            "--output",
            manifest_dir,
        ]
    )
    manifest_ids = set(
        collect_column_values(
            StreamingManifest(spark, manifest_dir).table.read(), "person_id"
        )
    )
    assert manifest_ids & {"d1", "refused", "waiting"} == {"waiting"}
    main(["export-pictures", "--store", store_dir, "--output", export_dir])
    assert (tmp_path / "files" / "d1.jpeg").read_bytes() == b"newer"


def test_coding_sample_writes_picture_files(spark, handmade, tmp_path):
    main(["coding-sample", "--landing", handmade, "--output", str(tmp_path)])
    assert sorted(path.name for path in (tmp_path / "pictures").iterdir()) == [
        "d2.jpeg",
        "p1.jpeg",
        "r2.jpeg",
    ]


def test_running_steps_sequentially_matches_daily_pipeline(spark, handmade, tmp_path):
    snapshots_dir, worklist_dir, steps_dir, daily_dir = (
        str(tmp_path / name) for name in ("snapshots", "worklist", "steps", "daily")
    )
    main(["snapshots", "--landing", handmade, "--output", snapshots_dir])
    main(["refresh-worklist", snapshots_dir, "--output", worklist_dir])
    main(
        [
            "enrich",
            "--landing",
            handmade,
            "--snapshots",
            snapshots_dir,
            "--output",
            steps_dir,
        ]
    )
    main(["daily", "--landing", handmade, "--output", daily_dir])
    outcomes_df = spark.read.parquet(f"{steps_dir}/outcomes")
    assert (
        collect_sorted_rows(outcomes_df)
        == collect_sorted_rows(spark.read.parquet(f"{daily_dir}/outcomes"))
        != []
    )
    assert collect_column_values(
        spark.read.parquet(f"{worklist_dir}/worklist"), "trip_id"
    ) == collect_column_values(outcomes_df, "trip_id")


def test_pictures_in_existing_directory_count_as_stored(spark, handmade, tmp_path):
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "d1.jpeg").touch()
    options = [
        "--landing",
        handmade,
        "--parsed",
        f"{handmade}/parsed_trips.parquet",
        "--store",
        str(tmp_path / "store"),
    ]
    main(["thumbnails-by-day", *options, "--adopt-folder", str(tmp_path / "files")])
    manifest_ids = collect_column_values(
        spark.read.parquet(str(tmp_path / "store" / "manifests")), "person_id"
    )
    assert "d2" in manifest_ids and "d1" not in manifest_ids


def test_reports_corrupt_dumps_and_partially_written_logs(spark, tmp_path, capsys):
    # The truncated files are synthetic test data.
    for command, option, content in (
        ("salvage-dumps", "dumps", "[{}, {"),
        ("follow-logs", "logs", "{}{"),
    ):
        (tmp_path / option).mkdir()
        (tmp_path / option / f"cut-{option}").write_text(content)
        main(
            [
                command,
                f"--{option}",
                str(tmp_path / option),
                "--output",
                str(tmp_path / command),
            ]
        )
        assert f"|cut-{option}" in capsys.readouterr().out


def test_follow_dumps_reports_only_incomplete_files(spark, tmp_path, capsys):
    (tmp_path / "dumps").mkdir()
    # The truncated file is synthetic test data.
    for name, content in (("cut", "[{}, {"), ("sound", "[{}]")):
        (tmp_path / "dumps" / name).write_text(content)
    main(
        [
            "follow-dumps",
            "--dumps",
            str(tmp_path / "dumps"),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    stdout = capsys.readouterr().out
    assert "|cut" in stdout and "|sound" not in stdout


def test_imports_picture_directory_and_compacts_store(spark, tmp_path, capsys):
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "d1.jpeg").touch()
    main(
        [
            "adopt-pictures",
            "--pictures",
            str(tmp_path / "files"),
            "--store",
            str(tmp_path / "store"),
        ]
    )
    main(["compact-pictures", "--store", str(tmp_path / "store"), "--buckets", "2"])
    assert capsys.readouterr().out == f"{tmp_path}/store/pictures/part=0\n"


def test_dispatches_retry_loop_backfill_and_publish_runs(spark, handmade, tmp_path):
    main(
        [
            "retry-loop",
            "--landing",
            handmade,
            "--output",
            str(tmp_path),
            "--days",
            str(NEXT_DAY),
        ]
    )
    main(
        [
            "backfill",
            "--landing",
            handmade,
            "--output",
            str(tmp_path),
            "--sources",
            "dump",
        ]
    )
    spark.createDataFrame([(NEXT_DAY, 1, 1)], FINISH_MARKS).write.parquet(
        str(tmp_path / "finished")
    )
    main(
        [
            "publish-runs",
            "--landing",
            handmade,
            "--marks",
            str(tmp_path / "finished"),
            "--output",
            str(tmp_path),
        ]
    )
    assert collect_column_values(
        spark.read.parquet(str(tmp_path / "round_states")), "outcome"
    ) == ["parsed"]
    assert set(
        collect_column_values(spark.read.parquet(str(tmp_path / "rides")), "source")
    ) == {"dump"}
    assert collect_column_values(
        scan_snapshots(spark, str(tmp_path / "snapshots")), "search_id"
    ) == [17]

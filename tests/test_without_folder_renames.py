"""Jobs recover from partial writes on storage that does not support directory renames."""

import contextlib
from unittest import mock

import pytest
from pyspark.sql import functions as F

from ridelake.schemas import TRIP_SNAPSHOTS
from ridelake.sources import scans, sinks
from ridelake.sources.folders import COMMITTED, RENAME_SETTING, Location
from ridelake.sources.stores import read_partitions
from tests import (
    test_archives,
    test_arrivals,
    test_picture_store,
    test_plans,
    test_record_files,
    test_sources,
)
from tests.rows import DAY, make_parsed_ride, make_offer_observation
from tests.support import (
    Stopped,
    create_dataframe,
    collect_sorted_rows,
    settings,
    collect_column_values,
)


@pytest.fixture(autouse=True)
def folder_renames_fail():
    original_rename = Location.rename

    def rename_files_only(source, target):
        if not source.is_file():
            raise OSError("folders cannot be renamed here")
        original_rename(source, target)

    with mock.patch.object(
        Location, "rename", autospec=True, side_effect=rename_files_only
    ) as mock_rename:
        yield mock_rename


@contextlib.contextmanager
def stop_before_committing(path_part):
    """Inject and expect a failure after the data files but before the commit marker, for paths containing `path_part`."""
    original_write_text = Location.write_text

    def write_or_fail(file, text):
        if file.name == COMMITTED and path_part in file.path:
            raise Stopped(f"stopped before {file.path}")
        original_write_text(file, text)

    with mock.patch.object(Location, "write_text", write_or_fail), pytest.raises(
        Exception, match="stopped before"
    ):
        yield


@pytest.mark.parametrize(
    "scenario",
    [
        test_sources.test_snapshot_files_are_shuffled_and_keep_every_value,
        test_sources.test_an_export_replaces_its_own_hour_only,
        test_sources.test_parsed_outputs_are_numbered_and_typed_even_when_empty,
        test_sources.test_the_blacklist_is_created_and_holds_each_id_once,
        test_sources.test_the_newest_download_wins_whenever_it_arrives,
        test_archives.test_every_file_is_imported_once_and_a_stopped_import_changes_nothing,
        test_arrivals.test_the_retry_loop_takes_in_each_round_and_ends_like_a_fresh_run,
        test_arrivals.test_a_run_is_published_once_its_mark_and_all_its_pages_are_there,
        test_picture_store.test_a_compaction_that_stops_half_way_loses_and_doubles_no_picture,
        test_plans.test_a_rerun_of_all_days_empties_a_day_and_leaves_each_row_in_sight_once,
        test_record_files.test_a_growing_log_gives_each_record_once_across_stops,
    ],
    ids=lambda scenario: scenario.__name__,
)
def test_scenario_passes_with_commit_markers(spark, tmp_path, scenario):
    with mock.patch.dict(
        scenario.__globals__, stop_before_publishing=stop_before_committing
    ):
        scenario(spark, tmp_path)


def test_uncommitted_run_is_ignored_and_run_number_is_reused(spark, tmp_path):
    def read_committed_rows():
        return collect_sorted_rows(
            read_partitions(Location(spark, tmp_path), TRIP_SNAPSHOTS),
            "day_counter",
            "seq",
        )

    with stop_before_committing("day_counter=0"):
        sinks.sink_versioned(
            create_dataframe(spark, "trip_snapshots", [make_offer_observation(1, 1)]),
            str(tmp_path),
        )
    assert list(tmp_path.rglob("*.parquet")) and read_committed_rows() == []
    for run, seq in enumerate((2, 3)):
        assert sinks.sink_versioned(
            create_dataframe(spark, "trip_snapshots", [make_offer_observation(seq, 1)]),
            str(tmp_path),
        ) == {DAY: run}
    assert read_committed_rows() == [(0, 2), (1, 3)]


def test_uncommitted_dumps_and_parsed_outputs_are_ignored(spark, tmp_path):
    def make_rides_df(seq):
        parsed_df = create_dataframe(
            spark, "parsed_trips", [make_parsed_ride(seq, "1-a")]
        )
        return parsed_df.drop("file_path").withColumn("run_date", F.lit(DAY))

    parsed_path = str(tmp_path / "a b%20" / "parsed")
    dumps_path = str(tmp_path / "dumps")
    sinks.sink_parsed_trips(make_rides_df(1), parsed_path)
    with stop_before_committing("results_1"):
        sinks.sink_parsed_trips(make_rides_df(2), parsed_path)
    assert collect_column_values(
        scans.scan_parsed_trips(spark, parsed_path), "seq"
    ) == [1]

    with stop_before_committing("part=0"):
        sinks.sink_detail_dump(
            make_rides_df(1).withColumnRenamed("seq", "fetch_id"), dumps_path
        )
    combined_df = (
        make_rides_df(1).union(make_rides_df(2)).withColumnRenamed("seq", "fetch_id")
    )
    assert collect_column_values(
        sinks.sink_detail_dump(combined_df, dumps_path), "fetch_id"
    ) == [1, 2]


def test_folder_rename_is_not_attempted_when_disabled(
    spark, tmp_path, folder_renames_fail
):
    with settings(spark, {RENAME_SETTING: "false"}):
        assert collect_sorted_rows(
            sinks.sink_table(spark.range(1, numPartitions=1), str(tmp_path))
        ) == [(0,)]
    assert [call.args[1].name[:5] for call in folder_renames_fail.call_args_list] == [
        "part-"
    ]

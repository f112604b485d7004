"""Tests for incremental ingestion of repeatedly rewritten dump files. All corruption is synthetic."""

import json
import random

import pytest

from ridelake.sources.growing_files import FINGERPRINT_BYTES
from ridelake.sources.scans import scan_detail_dump
from ridelake.streaming.dumps import DumpIngest
from tests.plain_readers import parse_dump_elements
from tests.rows import DAY, make_dump_entry, ride
from tests.support import (
    get_file_mtimes,
    create_dataframe,
    sort_rows,
    collect_sorted_rows,
    stop_before_publishing,
    collect_column_values,
)
from tests.test_record_files import random_edge_case_json, lay_out

NAME = f"m/{DAY}_trips.txt"


@pytest.fixture
def catch_up(spark, tmp_path):
    def write_and_ingest(files, range_bytes=None, **options):
        job = DumpIngest(spark, str(tmp_path / "job"), range_bytes, **options)
        job.start(lay_out(tmp_path / "dumps", files)).awaitTermination()
        return job

    return write_and_ingest


def serialize_dump(*elements):
    return json.dumps(elements, ensure_ascii=False).encode()


def long_attempt(trip_id):
    return make_dump_entry(trip_id, ride=ride(trip_id, comment="é" * FINGERPRINT_BYTES))


def test_attempts_are_ingested_exactly_once_across_rewrites_and_restarts(
    spark, tmp_path, catch_up
):
    attempts = [
        long_attempt("1-a") | make_dump_entry("2-a", False),
        make_dump_entry("3-a", None),
    ]
    initial_dump = serialize_dump(*attempts)
    final_dump = serialize_dump(
        *attempts, make_dump_entry("2-a"), make_dump_entry("4-a", "Deleted")
    )
    job = catch_up({NAME: initial_dump, "empty": b""})
    assert collect_sorted_rows(job.files()) == [
        ("empty", 1, "empty", 0, 0),
        (NAME, 1, "whole", len(initial_dump), len(initial_dump) - 1),
    ]
    assert collect_column_values(job.open_trips(), "trip_key") == ["2-a", "3-a"]

    assert collect_column_values(catch_up({NAME: b""}).files(), "state") == [
        "empty",
        "shorter",
    ]
    with stop_before_publishing("part=2"):
        catch_up({NAME: final_dump[:-5]})
    job = catch_up({NAME: final_dump}, range_bytes=90)
    full_scan_df = scan_detail_dump(spark, str(tmp_path / "dumps"))
    assert collect_sorted_rows(
        job.attempts(), *full_scan_df.columns
    ) == collect_sorted_rows(full_scan_df)
    assert collect_column_values(job.open_trips(), "trip_key") == ["3-a"]

    mtimes_before = get_file_mtimes(tmp_path / "job" / "records")
    catch_up({})
    assert get_file_mtimes(tmp_path / "job" / "records") == mtimes_before


def test_ingested_records_are_not_reread(catch_up):
    attempts = [long_attempt(f"{index}-a") for index in range(3)]
    initial_dump = serialize_dump(*attempts[:2])
    final_dump = bytearray(serialize_dump(*attempts))
    catch_up({NAME: initial_dump})
    zeroed_range = slice(FINGERPRINT_BYTES, len(initial_dump) - 1 - FINGERPRINT_BYTES)
    final_dump[zeroed_range] = bytes(len(final_dump[zeroed_range]))
    job = catch_up({NAME: final_dump})
    assert collect_sorted_rows(job.records(), "record_no", "trip_key", "part") == [
        (1, "0-a", 0),
        (2, "1-a", 0),
        (3, "2-a", 1),
    ]


def test_replaced_dump_is_ingested_as_new_version(catch_up):
    first_attempt, second_attempt, other_attempt = map(
        long_attempt, ("1-a", "2-a", "9-a")
    )
    replacements = {
        "as long": [other_attempt, second_attempt],
        "longer": [first_attempt, make_dump_entry("9-a", False), second_attempt],
        "shorter": [first_attempt],
    }
    catch_up(
        dict.fromkeys(
            [*replacements, "same"], serialize_dump(first_attempt, second_attempt)
        )
    )
    job = catch_up(
        {
            "same": serialize_dump(first_attempt, second_attempt),
            **{
                name: serialize_dump(*elements)
                for name, elements in replacements.items()
            },
        }
    )
    assert collect_sorted_rows(
        job.records().filter("part = 1"),
        "file_path",
        "edition",
        "record_no",
        "trip_key",
    ) == [
        (name, 2, record_no, *element)
        for name, elements in replacements.items()
        for record_no, element in enumerate(elements, start=1)
    ]
    assert job.records().filter("edition = 1").count() == 8
    assert set(collect_column_values(job.files(), "state")) == {"whole"}


@pytest.mark.parametrize("range_bytes", [1, 41])
def test_records_are_independent_of_partial_write_boundaries(catch_up, range_bytes):
    rng = random.Random(range_bytes)

    def make_random_dump():
        values = (
            rng.choice([random_edge_case_json(rng)] * 3 + ["12345", '"a,"', "[1,{}]"])
            for _ in range(6)
        )
        return f"[{rng.choice([',', '  , ']).join(values)} ]".encode()

    files = {str(index): make_random_dump() for index in range(60)}
    for _ in range(2):
        catch_up(
            {
                name: content[: rng.randrange(len(content))]
                for name, content in files.items()
            },
            range_bytes,
        )
    job = catch_up(files, range_bytes)
    assert collect_sorted_rows(
        job.records(), "file_path", "edition", "record_no", "byte_offset", "byte_length"
    ) == sort_rows(
        (name, 1, record_no, offset, len(text))
        for name, content in files.items()
        for record_no, (offset, text) in enumerate(
            parse_dump_elements(content)[0], start=1
        )
        if text.startswith(b"{")
    )
    assert set(collect_column_values(job.files(), "state")) == {"whole"}


def test_replayed_batch_and_missing_file_are_ignored(spark, tmp_path):
    job = DumpIngest(spark, str(tmp_path / "job"))
    dump_dir = lay_out(
        tmp_path / "dumps", {"a": serialize_dump(make_dump_entry("1-a"))}
    )
    changes_df = create_dataframe(
        spark,
        "name string, stored string, stamp string",
        [("a", "a", "1 1"), ("gone", "gone", "1 1")],
    )
    for _ in range(2):
        job._take(dump_dir, changes_df)
    assert job.parts() == 1 and collect_column_values(job.files(), "file_path") == ["a"]


def test_backlog_is_published_in_bounded_parts_and_resumes_after_interruption(
    spark, tmp_path, catch_up
):
    oversized_entry = make_dump_entry("9-a", ride=ride("9-a", comment="x" * 5000))
    files = {
        NAME: serialize_dump(*(long_attempt(f"{index}-a") for index in range(8))),
        f"n/{DAY}_trips.txt": serialize_dump(oversized_entry, make_dump_entry("10-a")),
    }
    bytes_per_part = sum(map(len, files.values())) // 4 + 1
    with stop_before_publishing("part=2"):
        catch_up(files, bytes_per_part=bytes_per_part)
    interrupted_job = DumpIngest(spark, str(tmp_path / "job"))
    assert collect_column_values(interrupted_job.files(), "state") == [
        "behind",
        "behind",
    ]

    job = catch_up({}, range_bytes=700, bytes_per_part=bytes_per_part)
    full_scan_df = scan_detail_dump(spark, str(tmp_path / "dumps"))
    assert collect_sorted_rows(
        job.attempts(), *full_scan_df.columns
    ) == collect_sorted_rows(full_scan_df)
    assert collect_sorted_rows(job.records().groupBy("part").count()) == [
        (0, 2),
        (1, 2),
        (2, 2),
        (3, 4),
    ]
    assert collect_sorted_rows(job.files(), "edition", "state", "size") == sort_rows(
        (1, "whole", len(content)) for content in files.values()
    )


def test_dump_replaced_during_backlog_creates_one_new_version(catch_up):
    initial_dump, replacement_dump = (
        serialize_dump(*(long_attempt(f"{index}-{slug}") for index in range(4)))
        for slug in "ab"
    )
    with stop_before_publishing("part=1"):
        catch_up({NAME: initial_dump}, bytes_per_part=len(initial_dump) // 2 + 1)
    job = catch_up(
        {NAME: replacement_dump}, bytes_per_part=len(replacement_dump) // 2 + 1
    )
    assert collect_sorted_rows(job.records(), "edition", "record_no", "trip_key") == [
        *((1, index + 1, f"{index}-a") for index in range(2)),
        *((2, index + 1, f"{index}-b") for index in range(4)),
    ]
    assert collect_sorted_rows(job.files(), "edition", "state") == [(2, "whole")]

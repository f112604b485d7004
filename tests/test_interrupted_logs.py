"""Tests for logs that continue after a corrupt section. All corruption is synthetic."""

import json
import random
from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ridelake.cli import main
from ridelake.plans import logs
from ridelake.sources import json_scanner
from ridelake.sources.json_scanner import INTERRUPTED_LOG, Cursor
from ridelake.sources.scans import scan_search_log
from ridelake.streaming.logs import LogIngest
from tests.plain_readers import log_records
from tests.rows import DAY, trip
from tests.support import (
    create_dataframe,
    sort_rows,
    collect_sorted_rows,
    stop_before_publishing,
)
from tests.test_record_files import random_edge_case_json, damaged, lay_out

NAME = f"m/{DAY}_JSON.txt"
RECORD_POSITION_COLUMNS = (
    "file_path",
    "record_no",
    "kind",
    "byte_offset",
    "byte_length",
)


def page(*trip_ids):
    return json.dumps({"trips": list(map(trip, trip_ids))}, ensure_ascii=False).encode()


def random_edge_case_log(rng):
    def generate_entry():
        page_json = f'{{"a": {random_edge_case_json(rng)}, "trips": [{{}}]}}'
        nested_json = (
            f'{{"{rng.choice(["trips", "other"])}": [{page_json}, {{"trips": []}}]}}'
        )
        text = rng.choice(
            [
                page_json,
                page_json,
                nested_json,
                '{"trips": 1}',
                random_edge_case_json(rng),
                "ValueError",
                " \n",
            ]
        )
        return damaged(rng, text.encode()) if rng.random() < 0.4 else text.encode()

    return b"".join(generate_entry() for _ in range(8))


def expected_records(files):
    return sort_rows(
        (name, record_no, kind, offset, len(text))
        for name, content in files.items()
        for record_no, (kind, offset, text) in enumerate(
            log_records(content, skip_damage=True), start=1
        )
    )


@settings(deadline=None)
@given(st.integers(), st.integers(1, 9))
def test_cursor_gap_detection_is_independent_of_buffer_size(seed, read_bytes):
    content = random_edge_case_log(random.Random(seed))
    with mock.patch.object(json_scanner, "_READ_BYTES", read_bytes):
        cursor = Cursor(
            pa.BufferReader(content + page()), 0, len(content), INTERRUPTED_LOG.blanks
        )
        actual = [
            (record.offset, record.skipped)
            for record in INTERRUPTED_LOG.records(cursor, True, len(content))
        ]
    assert actual == [
        (offset, len(text) * (kind == "gap"))
        for kind, offset, text in log_records(content, True)
    ]


def test_truncation_at_any_offset_loses_only_the_truncated_page(spark, tmp_path):
    first_page = page("1-a")
    middle_page = page("2-é")
    last_page = page("3-a", "4-a")
    files = {
        f"{offset}/{NAME}": first_page
        + middle_page[:offset]
        + last_page
        + b"ValueError"
        for offset in range(1, len(middle_page))
    }
    records_df = scan_search_log(
        spark, lay_out(tmp_path, files), range_bytes=500, skip_damage=True
    )
    assert collect_sorted_rows(
        records_df, "file_path", "record_no", "kind", "byte_length"
    ) == sort_rows(
        (f"{offset}/{NAME}", record_no, *entry)
        for offset in range(1, len(middle_page))
        for record_no, entry in enumerate(
            [
                ("page", len(first_page)),
                ("gap", offset),
                ("page", len(last_page)),
                ("marker", 10),
            ],
            1,
        )
    )


@pytest.mark.parametrize("range_bytes", [3, 70, None])
def test_records_and_gaps_are_independent_of_range_size(spark, tmp_path, range_bytes):
    rng = random.Random(range_bytes or 0)
    # If parsing starts at the brace inside the string, this log looks like one page enclosing the real page.
    ambiguous_log = b'{"a":"{"}":1,"trips":[{"trips":[]}]}'
    edge_cases = [
        b"",
        b" ",
        b"{",
        b"<html>",
        bytes(200) + page(),
        b"\xff" + page() + b"\xff",
        ambiguous_log,
    ]
    files = {
        f"{n}/{NAME}": content
        for n, content in enumerate(
            [*edge_cases, *(random_edge_case_log(rng) for _ in range(80))]
        )
    }
    records_df = scan_search_log(
        spark, lay_out(tmp_path, files), range_bytes, skip_damage=True
    )
    assert collect_sorted_rows(
        records_df, *RECORD_POSITION_COLUMNS
    ) == expected_records(files)


def test_salvage_reports_corruption_and_rerun_overwrites_output(
    spark, tmp_path, capsys
):
    valid_page = page("1-a")
    output_path = str(tmp_path / "out")
    log_dir = lay_out(
        tmp_path / "in",
        {
            "cut": valid_page + valid_page[:20] + valid_page + valid_page[:5],
            "sound": valid_page,
            "empty": b"",
        },
    )
    main(["salvage-logs", "--logs", log_dir, "--output", output_path])
    stdout = capsys.readouterr().out
    assert "|cut" in stdout and "|sound" not in stdout
    assert collect_sorted_rows(
        logs.summarise_log_corruption(spark.read.parquet(output_path))
    ) == [("cut", 2, 2, len(valid_page), 25)]

    repaired_df = logs.salvage_logs(
        spark, lay_out(tmp_path / "in", {"cut": valid_page}), output_path
    )
    assert collect_sorted_rows(repaired_df, "file_path", "kind", "body") == [
        (name, "page", valid_page.decode()) for name in ("cut", "sound")
    ]


def test_recovers_trips_before_and_after_truncated_page(spark, tmp_path):
    content = page("1-a", "2-a") + page("3-a")[:-3] + page("2-a", "4-a")
    log_dir = lay_out(tmp_path / "in", {NAME: content, "undated_JSON.txt": page("5-a")})
    snapshots_df = create_dataframe(
        spark, "poll_date date, trip_id string", [(DAY, "1-a")]
    )
    recovered_df = logs.recover_trips(log_dir, snapshots_df, str(tmp_path / "out"))
    assert collect_sorted_rows(recovered_df, "poll_date", "trip_id", "mentions") == [
        (DAY, "2-a", 2),
        (DAY, "4-a", 1),
    ]


def test_log_ingest_defers_truncated_page_until_complete_page_follows(spark, tmp_path):
    first_page = page("1-a")
    truncated_page = page("2-a")[:60]
    content = first_page + truncated_page + page("3-a") + page("4-a")

    def ingest_prefix(length):
        job = LogIngest(spark, str(tmp_path / "job"), range_bytes=150, skip_damage=True)
        job.start(
            lay_out(tmp_path / "logs", {NAME: content[:length]})
        ).awaitTermination()
        return job

    job = ingest_prefix(len(first_page + truncated_page) + 30)
    assert (
        collect_sorted_rows(job.held(), "byte_offset", "byte_length")
        == [(len(first_page), 90)]
        and job.gaps().isEmpty()
    )
    with stop_before_publishing("part=1"):
        ingest_prefix(len(content) - 1)
    job = ingest_prefix(len(content))
    assert collect_sorted_rows(
        job.pages().drop("body").union(job.gaps()), *RECORD_POSITION_COLUMNS
    ) == expected_records({NAME: content})
    assert job.held().isEmpty()

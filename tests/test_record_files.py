"""Tests for byte-range reads of dumps and logs, and incremental log ingestion. All corruption is synthetic."""

import json
import random
from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ridelake.plans import dumps
from ridelake.sources import json_scanner, scans
from ridelake.sources.json_scanner import JSON_LIST, TORN, Cursor
from ridelake.streaming.logs import LogIngest
from tests.plain_readers import parse_dump_elements, log_records
from tests.rows import DAY, body, make_dump_entry, ride, make_text_file, trip
from tests.support import (
    get_file_mtimes,
    create_dataframe,
    sort_rows,
    collect_sorted_rows,
    stop_before_publishing,
    collect_column_values,
)

EDGE_CASE_STRINGS = [
    "",
    "\\",
    '\\"',
    "\\" * 21,
    '"},{"',
    "],[",
    "ValueError",
    "é🚗",
    "{" * 9,
]


def random_edge_case_json(rng):
    value = {
        rng.choice(EDGE_CASE_STRINGS): [
            rng.choice([*EDGE_CASE_STRINGS, -1.5e10, None, {}]) for _ in range(3)
        ]
    }
    return json.dumps(
        value, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )


def damaged(rng, content):
    offset = rng.randrange(len(content) + 1)
    inserted_bytes = rng.choice([b'"', b"\\", b"]", b"}", b",", b"{", b"NaN", b"\0"])
    return rng.choice(
        [
            content,
            content[:offset],
            content[:offset] + inserted_bytes + content[offset:],
            content[:offset] + content[offset + 1 :],
        ]
    )


def lay_out(folder, files):
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


@given(st.randoms(), st.integers(1, 9))
def test_cursor_output_is_independent_of_buffer_size(rng, read_bytes):
    values = [
        random_edge_case_json(rng),
        "123456789012345678901234567890.5e+10",
        "false",
        random_edge_case_json(rng),
    ]
    content = damaged(rng, f" [{' , '.join(values)}]{' ' * 40}".encode())
    with mock.patch.object(json_scanner, "_READ_BYTES", read_bytes):
        cursor = Cursor(
            pa.BufferReader(content + b"]"), 0, len(content), JSON_LIST.blanks
        )
        records = list(JSON_LIST.records(cursor, True, len(content)))
    complete_records = [
        (record.offset, record.data) for record in records if record.kind != TORN
    ]
    assert (
        complete_records,
        len(complete_records) == len(records),
    ) == parse_dump_elements(content)


@pytest.mark.parametrize("range_bytes", [1, 37, None])
def test_dump_elements_are_independent_of_split_size(spark, tmp_path, range_bytes):
    rng = random.Random(6)

    def make_random_dump():
        values = (
            rng.choice([random_edge_case_json(rng)] * 3 + ["7", '"a,"', "[1,{}]"])
            for _ in range(5)
        )
        return damaged(rng, f"[{rng.choice([',', ' , ']).join(values)}]".encode())

    edge_cases = [
        b"",
        b" ",
        b"[]",
        b" [ ] \n",
        b"]",
        b"[",
        b"[,]",
        b"[{},]",
        b"[{}],{}",
        b"[{} {}]",
        b"{}",
        b"[{}][{},{}]",
    ]
    files = {
        f"{number}.txt": content
        for number, content in enumerate(
            [*edge_cases, *(make_random_dump() for _ in range(80))]
        )
    }
    located_files = scans.locate_files(
        spark, lay_out(tmp_path, files), JSON_LIST, range_bytes=range_bytes
    )
    assert collect_sorted_rows(
        located_files.records(), "file_path", "record_no", "byte_offset", "byte_length"
    ) == sort_rows(
        (name, number, offset, len(text))
        for name, content in files.items()
        for number, (offset, text) in enumerate(
            parse_dump_elements(content)[0], start=1
        )
    )
    is_valid_by_path = {
        row.file_path: row.torn_at is None
        for row in located_files.summaries().collect()
    }
    assert is_valid_by_path == {
        name: parse_dump_elements(content)[1] for name, content in files.items()
    }


@pytest.mark.parametrize("range_bytes", [3, None])
def test_log_records_are_independent_of_split_size(spark, tmp_path, range_bytes):
    rng = random.Random(7)

    def make_random_log():
        fragments = (
            rng.choice([random_edge_case_json(rng)] * 2 + ["ValueError", " \f\n"])
            for _ in range(7)
        )
        return damaged(rng, "".join(fragments).encode())

    files = {f"m{number}/{DAY}_JSON.txt": make_random_log() for number in range(80)}
    records_df = scans.scan_search_log(spark, lay_out(tmp_path, files), range_bytes)
    assert collect_sorted_rows(
        records_df, "file_path", "record_no", "kind", "byte_offset", "byte_length"
    ) == sort_rows(
        (name, number, kind, offset, len(text))
        for name, content in files.items()
        for number, (kind, offset, text) in enumerate(log_records(content), start=1)
    )


def test_large_dump_is_read_by_multiple_tasks(spark, tmp_path):
    elements = [
        make_dump_entry(f"{number}-a", ride=ride("x", comment="é" * (number % 500)))
        for number in range(1, 3001)
    ]
    folder = lay_out(
        tmp_path, {"large": json.dumps(elements, ensure_ascii=False).encode()}
    )
    rows = (
        scans.locate_files(spark, folder, JSON_LIST)
        .records()
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert [
        json.loads(row.body) for row in sorted(rows, key=lambda row: row.record_no)
    ] == elements
    assert len({row.task for row in rows}) >= min(
        spark.sparkContext.defaultParallelism, 4
    )


def test_salvage_recovers_truncated_dump_and_reports_empty_file(spark, tmp_path):
    first_element = json.dumps(
        make_dump_entry("1-a") | make_dump_entry("2-a", "Deleted")
    )
    truncated_dump = f'[{first_element}, 5, {{"3-a": {{"ride'.encode()
    folder = lay_out(
        tmp_path / "in",
        {"m/50%-cut": truncated_dump, "_empty": b"", "none": b"[]", "other": b"<html>"},
    )
    mtimes_before = get_file_mtimes(folder)
    records_df, corruption_df = dumps.salvage_dumps(
        spark, folder, str(tmp_path / "out"), range_bytes=100
    )
    assert collect_sorted_rows(
        records_df, "record_no", "trip_key", "status", "byte_offset", "byte_length"
    ) == [
        (1, "1-a", "ok", 1, len(first_element)),
        (1, "2-a", "deleted", 1, len(first_element)),
    ]
    assert {
        key: json.loads(text)
        for key, text in collect_sorted_rows(records_df, "trip_key", "record_json")
    } == json.loads(first_element)
    assert collect_sorted_rows(corruption_df) == [
        ("_empty", "empty", 0, 0),
        (
            "m/50%-cut",
            "torn",
            1 + len(first_element),
            len(truncated_dump) - 1 - len(first_element),
        ),
        ("other", "torn", 0, 6),
    ]
    assert get_file_mtimes(folder) == mtimes_before


def test_salvaged_record_preserves_raw_json(spark, tmp_path):
    raw_json = '{ "status": true,\n "price": 1.10, "name": "\\u00e9" }'
    folder = lay_out(
        tmp_path / "in", {"dump": f'[{{ "a\\":b" : {raw_json} }}]'.encode()}
    )
    records_df, _ = dumps.salvage_dumps(spark, folder, str(tmp_path / "out"))
    assert collect_sorted_rows(records_df, "trip_key", "record_json") == [
        ('a":b', raw_json)
    ]


def test_parsing_dump_directory_matches_parsing_dump_table(spark, tmp_path):
    entries = [
        make_dump_entry("1-a"),
        make_dump_entry("2-a") | make_dump_entry("3-a"),
        make_dump_entry("1-a", "Deleted"),
    ]
    entries += [make_dump_entry("2-a", False), make_dump_entry("4-a")]
    contents = {
        "": json.dumps(entries),
        "_1": json.dumps(entries)[:-1],
        "_2": "",
        "_3": "[]",
    }
    files = {
        f"m/{DAY}_trips{suffix}.txt": content for suffix, content in contents.items()
    }
    folder = lay_out(
        tmp_path / "in", {name: content.encode() for name, content in files.items()}
    )
    from_files_df = dumps.parse_dump_folder(
        spark, folder, str(tmp_path / "files"), range_bytes=300
    )
    dumps_df = create_dataframe(
        spark, "detail_dumps", [make_text_file(*file) for file in files.items()]
    )
    assert collect_sorted_rows(from_files_df) == collect_sorted_rows(
        dumps.parse_detail_dumps(dumps_df, str(tmp_path / "table"))
    )
    assert collect_column_values(from_files_df, "trip_id") == ["2-a", "3-a", "4-a"]
    assert (
        collect_column_values(
            spark.read.parquet(str(tmp_path / "files" / "unreadable")), "file_path"
        )
        == list(files)[1:3]
    )


def test_a_growing_log_gives_each_record_once_across_stops(spark, tmp_path):
    pages = [
        json.dumps({"trips": [trip(f"{number}-é")]}, ensure_ascii=False)
        for number in range(4)
    ]
    content = (
        f"{pages[0]}ValueError \n{pages[1]}{pages[2]}ValueError{pages[3]}".encode()
    )
    end_offsets = [offset + len(text) for _, offset, text in log_records(content)]

    def ingest_logs(files):
        job = LogIngest(spark, str(tmp_path / "job"), range_bytes=150)
        job.start(lay_out(tmp_path / "logs", files)).awaitTermination()
        return job

    mid_character_offset = content.index("1-é".encode()) + 3
    job = ingest_logs({"a": content[:mid_character_offset], "b": b"ValueErr"})
    assert collect_sorted_rows(job.held(), "file_path", "record_no", "byte_offset") == [
        ("a", 3, end_offsets[1] + 2),
        ("b", 1, 0),
    ]

    # Zero out the bytes already ingested so the test detects any reread.
    zeroed_content = b"\0" * end_offsets[1] + content[end_offsets[1] :]
    with stop_before_publishing("part=1"):
        ingest_logs({"a": zeroed_content[: end_offsets[4] - 1]})
    job = ingest_logs({"a": zeroed_content, "new/c": body().encode()})
    assert collect_sorted_rows(job.pages(), "file_path", "record_no", "body") == [
        *(("a", *numbered_page) for numbered_page in zip((1, 3, 4, 6), pages)),
        ("new/c", 1, body()),
    ]
    assert collect_sorted_rows(job.markers(), "record_no", "byte_offset") == [
        (2, end_offsets[0]),
        (5, end_offsets[3]),
    ]
    assert collect_sorted_rows(job.held(), "file_path", "byte_length") == [("b", 8)]

    mtimes_before = get_file_mtimes(tmp_path / "job" / "records")
    ingest_logs({})
    assert get_file_mtimes(tmp_path / "job" / "records") == mtimes_before
    with pytest.raises(Exception, match="become shorter"):
        ingest_logs({"b": b"V"})

"""Tests that task memory does not grow with file size. All file contents and corruption are synthetic."""

import json
import random
import tracemalloc
from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from ridelake.sources import record_files, scans
from ridelake.sources.contents import ContentStream, for_each_content
from ridelake.sources.json_scanner import JSON_LIST, StructuralIndex
from ridelake.sources.plain_files import write_files
from tests.support import create_dataframe, settings
from tests.test_record_files import random_edge_case_json, damaged, lay_out


@pytest.fixture
def batch_sizes(spark, tmp_path):
    """Yield a function returning the byte size of every mapInArrow input and output batch so far."""
    dataframe_cls = type(spark.range(0))
    log_path = tmp_path / "batch-sizes"
    map_in_arrow = dataframe_cls.mapInArrow

    def log_batch_sizes(batches):
        for batch in batches:
            with log_path.open("a") as log_file:
                log_file.write(f"{batch.nbytes}\n")
            yield batch

    def map_with_logging(df, func, schema):
        return map_in_arrow(
            df, lambda batches: log_batch_sizes(func(log_batch_sizes(batches))), schema
        )

    log_path.touch()
    with mock.patch.object(dataframe_cls, "mapInArrow", map_with_logging):
        yield lambda: list(map(int, log_path.read_text().split()))


def test_large_file_is_written_in_small_batches(spark, tmp_path, batch_sizes):
    files_df = spark.range(1).select(
        F.lit("long").alias("name"),
        F.expr("repeat('abcdé', 4000000 + int(id)) AS content"),
    )
    write_files(files_df, str(tmp_path / "files"), "name")
    assert (tmp_path / "files" / "long").read_bytes() == "abcdé".encode() * 4_000_000
    assert sum(batch_sizes()) > 24_000_000 and max(batch_sizes()) < 3 << 20


def test_large_range_is_read_in_small_batches(spark, tmp_path, batch_sizes):
    input_dir = lay_out(
        tmp_path / "files", {"long": json.dumps([{"a": "x" * 3000}] * 4000).encode()}
    )
    assert (
        scans.locate_files(spark, input_dir, JSON_LIST, range_bytes=16 << 20)
        .records()
        .count()
        == 4000
    )
    assert sum(batch_sizes()) > 12_000_000 and max(batch_sizes()) < 2 << 20


def test_large_range_is_indexed_with_bounded_memory():
    element = b'{"a":["b","c",{"d":"' + b"e" * 75 + b'"}]},'
    content = b"[" + element * 170_000 + b"{}]"
    byte_range = record_files._Range(
        "long", len(content), 0, start=1, end=16_000_001, in_string=False, depth=1
    )
    tracemalloc.start()
    try:
        assert list(
            record_files._count_delimiters(pa.BufferReader(content), byte_range)
        ) == [(1_600_000, 0, 0)]
        assert record_files._find_first_record(
            JSON_LIST, pa.BufferReader(content), byte_range
        ) == len(element)
        assert tracemalloc.get_traced_memory()[1] < 4 << 20
    finally:
        tracemalloc.stop()


@given(st.randoms(), st.integers(1, 9), st.booleans(), st.integers(0, 3))
def test_chunked_structural_index_matches_full_range_index(
    rng, chunk_bytes, in_string, depth
):
    content = (
        damaged(
            rng, f"[{','.join(random_edge_case_json(rng) for _ in range(4))}]".encode()
        )
        + b" "
    )
    start, end = sorted(rng.randrange(len(content)) for _ in range(2))
    file = pa.BufferReader(content)
    byte_range = record_files._Range("a", len(content), 0, start, end, in_string, depth)
    full_index = StructuralIndex(file, start, end)
    with mock.patch.object(record_files, "_BYTES_PER_OUTLINE", chunk_bytes):
        assert list(record_files._count_delimiters(file, byte_range)) == [
            (full_index.quotes(), *map(full_index.depth_change, (False, True)))
        ]
        assert record_files._find_first_boundary(
            JSON_LIST, file, byte_range
        ) == full_index.first_boundary(JSON_LIST, in_string, depth)


@pytest.mark.parametrize(
    "rows_per_batch, large_types", [("1", "false"), ("7", "true"), ("10000", "false")]
)
def test_files_are_written_intact_across_batch_boundaries(
    spark, tmp_path, rows_per_batch, large_types
):
    rng = random.Random(3)
    sizes = (0, 1, 255, 256, 257, 512, 5000)
    rows = [(str(size), rng.randbytes(size)) for size in sizes for _ in range(2)]
    arrow_conf = {"maxRecordsPerBatch": rows_per_batch, "useLargeVarTypes": large_types}
    with settings(
        spark,
        {
            f"spark.sql.execution.arrow.{name}": value
            for name, value in arrow_conf.items()
        },
    ):
        write_files(
            create_dataframe(spark, "name string, content binary", rows).coalesce(1),
            str(tmp_path),
            "name",
        )
    assert {path.name: path.read_bytes() for path in tmp_path.iterdir()} == dict(
        rows[::2]
    )


def test_null_content_is_not_treated_as_empty(spark):
    def copy_contents(contents):
        for content in contents:
            content.copy_to(pa.BufferOutputStream())

    with pytest.raises(PythonException, match="TypeError"):
        for_each_content(
            create_dataframe(spark, "name string, content binary", [("a", None)]),
            "name",
            copy_contents,
        )


@given(
    st.lists(st.binary(max_size=5)), st.integers(0, 20), st.none() | st.integers(0, 20)
)
def test_content_stream_copies_any_byte_range(chunks, start, end):
    content = b"".join(chunks)
    stream = pa.BufferOutputStream()
    ContentStream("a", len(content), iter(chunks)).copy_to(stream, start, end)
    assert stream.getvalue().to_pybytes() == content[start:end]

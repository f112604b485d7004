"""Parallel reader for JSON record files that have no newline delimiters to split on.

Each file is split into byte ranges, one DataFrame row per range, and read in three passes:

1. Count the quotes and brackets in each range. Prefix sums give the parser state at the start of the range: whether
   it is inside a string, and its nesting depth. Single-range files skip this pass.
2. Use that state to find the first record in each range, then validate and count records up to the next range.
   Prefix sums assign record numbers and drop the ranges after the first corrupt record.
3. Emit the records in each range.

The prefix sums are exact up to the first corrupt record, so the output does not depend on how a file is split. Only
one small row per range is shuffled, and a task buffers little more than a megabyte of a file plus one record.

Layouts that skip corrupt data omit the first pass. Each range speculatively infers its first record from the content,
and that offset is validated against where the preceding ranges stopped. Only misaligned ranges are recounted.
"""

from __future__ import annotations

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import pyarrow as pa
from pyarrow import NativeFile
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ridelake.schemas import BINARY, LONG, STRING, record
from ridelake.scratch import Materialize, materialize
from ridelake.sources.folders import Location
from ridelake.sources.json_scanner import (
    OBJECT,
    TORN,
    Cursor,
    RecordLayout,
    StructuralIndex,
)
from ridelake.sources.plain_files import estimate_task_count

# Minimum and maximum range size. The maximum is used unless smaller ranges are needed to keep every core busy.
_RANGE_BYTES = (64 << 10, 16 << 20)
_RANGES_PER_CORE = 4
# Limit memory use: a task holds several copies of a batch, and a structural index is many times the size of its input.
_BYTES_PER_BATCH = 1 << 20
_BYTES_PER_OUTLINE = 256 << 10
_BYTES_PER_ROW = 200

_BALANCE = record(quotes=LONG, change_outside=LONG, change_inside=LONG)
_TALLY = record(
    first=LONG,
    records=LONG,
    keys=LONG,
    last_object=LONG,
    objects_end=LONG,
    torn_at=LONG,
    stop=LONG,
)
_FOUND = record(
    record_no=LONG,
    keys_before=LONG,
    key_count=LONG,
    kind=STRING,
    byte_offset=LONG,
    skipped=LONG,
    data=BINARY,
)

_Range = namedtuple(
    "_Range",
    "stored size origin start end in_string depth handover first",
    defaults=[None] * 4,
)


@dataclass(frozen=True)
class RecordFiles:
    """Files whose records have been located by :func:`locate_records`."""

    ranges: DataFrame
    uri: str
    layout: RecordLayout
    tasks: int

    def records(self, *carry: str) -> DataFrame:
        """Read complete records up to each file's first corruption, or all records and gaps if the layout skips it.

        Returns ``file_path``, a 1-based ``record_no``, ``keys_before`` (key count of all preceding objects),
        ``key_count``, ``kind``, ``byte_offset``, ``byte_length`` and the record text as ``body``, followed by the
        passthrough columns in ``carry``.
        """
        non_empty_ranges = self.ranges.where(F.col("records") > 0).repartition(
            self.tasks
        )
        return _flat_map_ranges(
            non_empty_ranges,
            self.uri,
            partial(_read_range_records, self.layout),
            _FOUND,
        ).select(
            "file_path",
            (F.col("earlier_records") + F.col("record_no")).alias("record_no"),
            (F.col("earlier_keys") + F.col("keys_before")).alias("keys_before"),
            "key_count",
            "kind",
            "byte_offset",
            (F.length("data") + F.col("skipped")).alias("byte_length"),
            F.make_valid_utf8(F.col("data").cast("string")).alias("body"),
            *carry,
        )

    def after(self, progress_df: DataFrame) -> RecordFiles:
        """Filter to the files in ``progress_df`` and resume numbering from their ``records_taken`` and ``keys_taken``.

        The join is on ranges only, never on records. Additional columns can be passed through :meth:`records`.
        """
        totals = {
            f"earlier_{name}": F.col(f"earlier_{name}") + F.col(f"{name}_taken")
            for name in ("records", "keys")
        }
        return replace(
            self, ranges=self.ranges.join(progress_df, "file_path").withColumns(totals)
        )

    def without(self, files: DataFrame) -> RecordFiles:
        """Exclude the given files by ``file_path`` so that they are not reopened."""
        return replace(self, ranges=self.ranges.join(files, "file_path", "left_anti"))

    def summaries(self) -> DataFrame:
        """Return one row per file with its ``size``, ``records`` and ``keys`` counts, and three nullable positions.

        ``last_object`` is the record number of the last complete object and ``objects_end`` is its exclusive end
        offset. ``torn_at`` is the offset at which parsing failed.
        """
        return self.ranges.groupBy("file_path", "size").agg(
            *(F.sum(name).alias(name) for name in ("records", "keys")),
            F.max(F.col("earlier_records") + F.col("last_object")).alias("last_object"),
            *(F.max(name).alias(name) for name in ("objects_end", "torn_at")),
        )


def locate_records(
    files: DataFrame,
    folder: str,
    layout: RecordLayout,
    range_bytes: int | None = None,
    save: Materialize = materialize,
) -> RecordFiles:
    """Validate and count the records in files listed by ``name``, ``stored`` (path relative to ``folder``) and ``size``.

    Bytes beyond ``size`` are not read. An optional ``origin`` column gives a start offset on a record boundary.
    ``range_bytes`` sets the split size and does not affect the result.
    """
    spark = files.sparkSession
    origin = F.col("origin") if "origin" in files.columns else F.lit(0).cast("long")
    files = files.select(
        F.col("name").alias("file_path"), "stored", "size", origin.alias("origin")
    )
    num_files, total_bytes, max_bytes = (
        files.selectExpr("count(*)", "sum(size - origin)", "max(size - origin)")
        .fillna(0)
        .first()
    )
    target_range_bytes = total_bytes // (
        _RANGES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    range_bytes = range_bytes or sorted([*_RANGE_BYTES, target_range_bytes])[1]
    start_offsets = F.sequence(
        "origin", F.greatest("origin", F.col("size") - 1), F.lit(range_bytes)
    )
    ranges = files.withColumn("start", F.explode(start_offsets))
    ranges = ranges.withColumn("end", F.least(F.col("start") + range_bytes, "size"))

    uri = Location(spark, folder).uri
    num_tasks = estimate_task_count(
        spark, num_files + total_bytes // range_bytes, total_bytes
    )
    if max_bytes > range_bytes and not layout.seek:
        delimiter_counts = _flat_map_ranges(
            ranges.repartition(num_tasks), uri, _count_delimiters, _BALANCE
        )
        depth_change = F.when(F.col("in_string"), F.col("change_inside")).otherwise(
            F.col("change_outside")
        )
        depth = _aggregate_preceding_ranges(depth_change) + F.when(
            F.col("origin") > 0, layout.depth
        ).otherwise(0)
        ranges = delimiter_counts.withColumn(
            "in_string", _aggregate_preceding_ranges("quotes") % 2 == 1
        ).withColumn("depth", depth)

    def count_records(df: DataFrame) -> DataFrame:
        return _flat_map_ranges(
            df.repartition(num_tasks),
            uri,
            partial(_count_range_records, layout),
            _TALLY,
        )

    counts = (
        _count_records_speculatively(ranges, count_records, save)
        if max_bytes > range_bytes and layout.seek
        else count_records(ranges)
    )
    metrics = {
        "records": "records",
        "keys": "keys",
        "tears": F.col("torn_at").isNotNull().cast("int"),
    }
    numbered_ranges = counts.withColumns(
        {
            f"earlier_{name}": _aggregate_preceding_ranges(col)
            for name, col in metrics.items()
        }
    )
    return RecordFiles(
        save(numbered_ranges.where(F.col("earlier_tears") == 0)), uri, layout, num_tasks
    )


def _count_records_speculatively(
    ranges: DataFrame,
    count_records: Callable[[DataFrame], DataFrame],
    save: Materialize,
) -> DataFrame:
    """Recount until each range starts at ``handover``, where the preceding ranges stopped, or is empty if that is past its end.

    Only a nested record can misalign a range. Each iteration corrects at least the first misaligned range per file.
    """
    expected_offset = F.when(F.col("handover") < F.col("end"), F.col("handover"))
    is_misaligned = (F.col("start") > F.col("origin")) & ~F.col("first").eqNullSafe(
        expected_offset
    )
    counts = count_records(ranges)
    while True:
        counts = save(
            counts.withColumn("handover", _aggregate_preceding_ranges("stop", F.max))
        )
        if (misaligned_ranges := counts.where(is_misaligned)).isEmpty():
            return counts
        counts = counts.where(~is_misaligned).unionByName(
            count_records(misaligned_ranges.drop(*_TALLY.names))
        )


def _aggregate_preceding_ranges(
    amount: Column | str, total: Callable[[Column | str], Column] = F.sum
) -> Column:
    """Aggregate over a file's preceding ranges. Even a terabyte file has only tens of thousands of ranges."""
    window = (
        Window.partitionBy("stored")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(total(amount).over(window), F.lit(0))


def _iter_structural_indexes(
    file: NativeFile, part: _Range
) -> Iterator[StructuralIndex]:
    for start in range(part.start, part.end, _BYTES_PER_OUTLINE):
        yield StructuralIndex(file, start, min(start + _BYTES_PER_OUTLINE, part.end))


def _count_delimiters(file: NativeFile, part: _Range) -> Iterator[tuple]:
    quote_count = 0
    change_outside = 0
    change_inside = 0
    if part.end < part.size:
        for index in _iter_structural_indexes(file, part):
            change_outside += index.depth_change(in_string=quote_count % 2 == 1)
            change_inside += index.depth_change(in_string=quote_count % 2 == 0)
            quote_count += index.quotes()
    yield quote_count, change_outside, change_inside


def _find_first_boundary(
    layout: RecordLayout, file: NativeFile, part: _Range
) -> int | None:
    in_string, depth = part.in_string, part.depth
    for index in _iter_structural_indexes(file, part):
        if (boundary := index.first_boundary(layout, in_string, depth)) is not None:
            return boundary
        depth += index.depth_change(in_string)
        in_string ^= index.quotes() % 2 == 1
    return None


def _find_first_record(
    layout: RecordLayout, file: NativeFile, part: _Range
) -> int | None:
    if part.start == part.origin:
        return part.start
    if not layout.seek:
        return _find_first_boundary(layout, file, part)
    if part.handover is not None:
        return part.handover if part.handover < part.end else None
    cursor = Cursor(file, part.start, part.size, layout.blanks)
    return cursor.offset if layout.seek(cursor, part.end) else None


def _count_range_records(
    layout: RecordLayout, file: NativeFile, part: _Range
) -> Iterator[tuple]:
    if (first_offset := _find_first_record(layout, file, part)) is None:
        yield None, 0, 0, None, None, None, None
        return
    cursor = Cursor(file, first_offset, part.size, layout.blanks)
    record_count = 0
    key_count = 0
    last_object = None
    objects_end = None
    corrupt_offset = None
    for raw_record in layout.records(cursor, part.start == 0, part.end):
        if raw_record.kind == TORN:
            corrupt_offset = raw_record.offset
        else:
            record_count = record_count + 1
            key_count = key_count + raw_record.keys
        if raw_record.kind == OBJECT:
            last_object = record_count
            objects_end = raw_record.offset + len(raw_record.data)
    yield first_offset, record_count, key_count, last_object, objects_end, corrupt_offset, cursor.offset


def _read_range_records(
    layout: RecordLayout, file: NativeFile, part: _Range
) -> Iterator[tuple]:
    cursor = Cursor(file, part.first, part.size, layout.blanks)
    keys_before = 0
    for record_no, raw_record in enumerate(
        layout.records(cursor, part.start == 0, part.end), start=1
    ):
        if raw_record.kind != TORN:
            yield record_no, keys_before, raw_record.keys, raw_record.kind, raw_record.offset, raw_record.skipped, raw_record.data
            keys_before += raw_record.keys


def _flat_map_ranges(
    ranges: DataFrame,
    uri: str,
    read_range: Callable[[NativeFile, _Range], Iterable[tuple]],
    found: StructType,
) -> DataFrame:
    """Apply ``read_range`` to each range and prepend the range's columns to every row it yields."""
    schema = to_arrow_schema(found)
    range_columns = [name for name in _Range._fields if name in ranges.columns]

    def build_record_batch(batch: pa.RecordBatch, rows: list[tuple]) -> pa.RecordBatch:
        row_indices, *columns = zip(*rows)
        arrays = [
            *batch.take(pa.array(row_indices)).columns,
            *map(pa.array, columns, schema.types),
        ]
        return pa.record_batch(arrays, [*batch.column_names, *schema.names])

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = FileSystem.from_uri(uri)
        for batch in batches:
            rows, buffered_bytes = [], 0
            for row_index, values in enumerate(batch.select(range_columns).to_pylist()):
                with filesystem.open_input_file(
                    f"{base_path}/{values['stored']}"
                ) as file:
                    for row in read_range(file, _Range(**values)):
                        rows.append((row_index, *row))
                        buffered_bytes += _BYTES_PER_ROW + (
                            len(row[-1]) if isinstance(row[-1], bytes) else 0
                        )
                        if buffered_bytes >= _BYTES_PER_BATCH:
                            yield build_record_batch(batch, rows)
                            rows, buffered_bytes = [], 0
            if rows:
                yield build_record_batch(batch, rows)

    return ranges.mapInArrow(
        read_partition, StructType([*ranges.schema.toNullable(), *found])
    )

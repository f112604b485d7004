"""Build response log entries and parse legacy logs that have no record delimiters."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.ids import trip_id_from_link
from ridelake.functions.paths import file_date
from ridelake.operators.places import ROUTE_KEY
from ridelake.operators.searches import PAGE_KEY, RUN_KEY, decode_pages
from ridelake.schemas import INT, MONEY, STRING, record

# Unquoted sentinel logged in place of a response that could not be decoded.
FAILURE_MARKER = "ValueError"

LOG_RECORDS_SCHEMA = record(file_path=STRING, record_no=INT, kind=STRING, body=STRING)

_CHARACTERS_PER_BATCH = 8_000_000
_WHITESPACE_PATTERN = re.compile(r"\s*", re.ASCII)


def build_response_log_entries(pages: DataFrame) -> DataFrame:
    """Build a log entry per response: a ``page`` with its body, or a ``marker`` if decoding fails.

    Error responses that decode successfully but contain no trips array are not logged.
    """
    loggable_pages = decode_pages(pages).filter(F.col("is_broken") | F.col("has_trips"))
    return loggable_pages.select(
        *RUN_KEY,
        *ROUTE_KEY,
        *PAGE_KEY,
        "fetched_at",
        F.when(F.col("is_broken"), "marker").otherwise("page").alias("kind"),
        F.when(F.col("has_trips"), F.col("body")).alias("body"),
    )


def split_logs(logs: DataFrame) -> DataFrame:
    """Split each log's ``content`` into numbered records, preserving the raw text in ``body``.

    ``kind`` is ``page`` for a JSON object and ``marker`` for the failure marker. On any other input, such as a
    truncated page, the rest of the file becomes a single ``torn`` record.
    """
    return logs.select("file_path", "content").mapInArrow(
        _split_batches, LOG_RECORDS_SCHEMA
    )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    arrow_types = (pa.string(), pa.int32(), pa.string(), pa.string())

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            list(map(pa.array, zip(*rows), arrow_types)), names=LOG_RECORDS_SCHEMA.names
        )

    rows, char_count = [], 0
    for batch in batches:
        for path, content in zip(batch["file_path"].to_pylist(), batch["content"]):
            for record_no, (kind, text) in enumerate(
                _iter_log_records(content.as_py() or ""), start=1
            ):
                rows.append((path, record_no, kind, text))
                char_count += len(text)
                if char_count >= _CHARACTERS_PER_BATCH:
                    yield to_record_batch(rows)
                    rows, char_count = [], 0
    if rows:
        yield to_record_batch(rows)


def _iter_log_records(content: str) -> Iterator[tuple[str, str]]:
    """Yield ``(kind, text)`` records using Python's JSON parser, as Spark's parsers do not report end offsets."""
    # NaN and Infinity are invalid JSON; parse_constant=int rejects them.
    decoder = json.JSONDecoder(object_pairs_hook=len, parse_int=len, parse_constant=int)
    end = 0
    while (start := _WHITESPACE_PATTERN.match(content, end).end()) < len(content):
        kind, end = "torn", len(content)
        if content.startswith(FAILURE_MARKER, start):
            kind, end = "marker", start + len(FAILURE_MARKER)
        elif content[start] == "{":
            try:
                kind, end = "page", decoder.raw_decode(content, start)[1]
            except (ValueError, RecursionError):
                pass
        yield kind, content[start:end]


def with_page_metadata(records: DataFrame) -> DataFrame:
    """Add each logged page's ``trip_count``, ``first_link`` and ``next_cursor``; other records get nulls."""
    pages = records.withColumn("body", F.when(F.col("kind") == "page", F.col("body")))
    return decode_pages(pages, record(link=STRING)).select(
        *records.columns,
        F.array_size("trips").alias("trip_count"),
        F.get("trips", 0)["link"].alias("first_link"),
        "next_cursor",
    )


def find_unsaved_trips(logs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Find logged trips missing from the same day's snapshots. The log date is parsed from the file path."""
    return find_unsaved_trips_in_records(
        split_logs(logs.filter(_log_day().isNotNull())), snapshots
    )


def find_unsaved_trips_in_records(
    records: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Like :func:`find_unsaved_trips`, but for logs already split into records."""
    pages = records.filter(_log_day().isNotNull() & (F.col("kind") == "page"))
    logged_trips = (
        decode_pages(
            pages.withColumn("poll_date", _log_day()),
            record(link=STRING, price=record(amount=MONEY)),
        )
        .select("poll_date", F.inline("trips"))
        .groupBy("poll_date", trip_id_from_link("link").alias("trip_id"))
        .agg(F.count("*").alias("mentions"), F.min("price.amount").alias("min_price"))
        .filter(F.col("trip_id").isNotNull())
    )
    join_keys = ["poll_date", "trip_id"]
    return logged_trips.join(
        snapshots.select(*join_keys).distinct(), join_keys, "left_anti"
    )


def _log_day() -> Column:
    return file_date("file_path").try_cast("date")

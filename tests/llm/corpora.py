"""Helpers for small synthetic corpora, and edge-case rows that every operator must handle."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_dataframe

# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "count",
    "size",
    "node",
    "text_hash",
    "score",
    "found",
    "place",
    "left",
    "start",
    "a.b",
)

LONG_TEXT = " ".join(f"long{i}" for i in range(150_000))
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r"),
    (9004, "one"),
    (9004, "one"),
    (None, "a row without an id"),
    (None, None),
    (9005, "nul\x00byte, no break, ÉTÉ été 漢字 😀"),
    (9006, "x" * 70_000),
    (9007, LONG_TEXT),
]


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns to expose column name collisions."""
    return (
        create_dataframe(spark, schema, rows)
        .repartition(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))
    )


def random_words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")

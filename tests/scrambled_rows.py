"""Fuzzed tables generated from the handwritten edge cases, to cover unanticipated value combinations."""

from __future__ import annotations

import random

from ridelake.schemas import TABLES
from tests.odd_rows import EDGE_CASE_TABLES

# Per table: the key columns, the other non-nullable columns, and whether duplicate rows are allowed.
TABLE_CONSTRAINTS = {
    "search_pages": (
        ("search_id", "page_no"),
        "poll_date day_counter dept_num destination attempt fetched_at",
        True,
    ),
    "legacy_trips": (("seq",), "", False),
    "trip_snapshots": (("seq",), "poll_date day_counter dept_num", True),
    "detail_responses": (
        ("fetch_id",),
        "run_date round_no trip_id session_ok raised fetched_epoch",
        True,
    ),
    "rating_pages": (("fetch_id", "page_no"), "status_code", True),
    "parsed_trips": (("seq",), "file_path web_scrape_time", False),
    "asset_responses": (("seq",), "fetched_at", True),
}


def generate_fuzzed_tables(seed: int, sample_size: int = 150) -> dict[str, list]:
    """Build rows by sampling each column independently from the edge cases and injecting nulls at any depth."""
    rng = random.Random(seed)

    def inject_nulls(value):
        if rng.random() < 0.04:
            return None
        if isinstance(value, dict):
            return {name: inject_nulls(entry) for name, entry in value.items()}
        return list(map(inject_nulls, value)) if isinstance(value, list) else value

    tables = dict(EDGE_CASE_TABLES)
    for table, (key_cols, non_null_cols, allow_duplicates) in TABLE_CONSTRAINTS.items():
        rows_by_key = {}
        for _ in range(sample_size):
            row = {
                name: rng.choice(EDGE_CASE_TABLES[table]).get(name)
                for name in TABLES[table].names
            }
            row = {
                name: value if name in non_null_cols.split() else inject_nulls(value)
                for name, value in row.items()
            }
            key_values = (
                rng.randrange(sample_size // len(key_cols) ** 2),
                rng.randint(1, 4),
            )[: len(key_cols)]
            rows_by_key[key_values] = row | dict(zip(key_cols, key_values, strict=True))
        unique_rows = list(rows_by_key.values())
        tables[table] = unique_rows + (
            rng.choices(unique_rows, k=sample_size // 5) if allow_duplicates else []
        )
    return tables

"""Test helpers for building DataFrames and landing directories, comparing results and simulating job failures."""

from __future__ import annotations

import contextlib
import importlib
import importlib.util
import os
from collections.abc import Iterator
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ridelake.queries.catalog import Query
from ridelake.schemas import TABLES
from ridelake.sources.folders import Location
from ridelake.sources.tables import stream_table


def create_arrow_table(schema: StructType, rows: list) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_dataframe(spark: SparkSession, table_or_ddl: str, rows: list) -> DataFrame:
    """Create a DataFrame from dicts or tuples. ``table_or_ddl`` is a landing table name or a DDL schema string."""
    schema = TABLES.get(table_or_ddl) or StructType.fromDDL(table_or_ddl)
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def append_to_landing_table(landing_dir: Path, table_name: str, rows: list) -> None:
    """Append rows to a landing table as a new Parquet file."""
    table_dir = landing_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(TABLES[table_name], rows),
        table_dir / f"{len(list(table_dir.iterdir())):03}.parquet",
    )


def append_and_run_stream(
    spark: SparkSession, job, landing_dir: Path, table_name: str, rows: list, *job_args
) -> None:
    """Append rows to a landing table, then run a streaming job until it has processed all available data."""
    append_to_landing_table(landing_dir, table_name, rows)
    job.start(
        stream_table(spark, str(landing_dir), table_name), *job_args
    ).awaitTermination()


def write_landing(landing_dir: Path, **tables: list) -> str:
    """Write all landing tables and return the directory path. Omitted tables are written empty."""
    for table_name in TABLES:
        append_to_landing_table(landing_dir, table_name, tables.get(table_name, []))
    return str(landing_dir)


def sort_rows(rows) -> list[tuple]:
    def sort_key(row: tuple) -> list[str]:
        return [
            f"{value:.6f}" if isinstance(value, float) else repr(value) for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted_rows(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted by the string representation of their values."""
    return sort_rows((result.select(*columns) if columns else result).collect())


def collect_column_values(result: DataFrame, column: str) -> list:
    return [row[0] for row in collect_sorted_rows(result, column)]


def connect_duckdb(landing_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each landing table."""
    connection = duckdb.connect()
    for table_path in Path(landing_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.read_parquet(str(file_pattern)).create_view(table_path.stem)
    return connection


def get_reference_sql(query: Query) -> str | None:
    """Return the reference SQL from the query's companion ``_sql`` module, or None if there is none."""
    module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(
        importlib.import_module(module_name), f"{query.__name__.upper()}_SQL", None
    )


def assert_matches_sql(result: DataFrame, sql: str, landing_dir: str) -> None:
    expected = connect_duckdb(landing_dir).sql(sql)
    assert result.columns == expected.columns
    approx_rows = [
        tuple(
            (
                pytest.approx(value, rel=1e-9, abs=1e-9)
                if isinstance(value, float)
                else value
            )
            for value in row
        )
        for row in sort_rows(expected.fetchall())
    ]
    assert collect_sorted_rows(result) == approx_rows


def get_file_mtimes(directory: Path) -> dict[str, int]:
    """Map each file under the directory to its modification time in nanoseconds."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def physical_plan(result: DataFrame) -> str:
    return result._jdf.queryExecution().executedPlan().toString()


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextlib.contextmanager
def stop_before_publishing(path_part: str) -> Iterator[None]:
    """Inject and expect a failure just before the job publishes a directory whose path contains ``path_part``."""
    original_move_to = Location.move_to

    def move_or_raise(source: Location, target: Location) -> None:
        if path_part in target.path:
            raise Stopped(f"stopped before {target.path}")
        original_move_to(source, target)

    with mock.patch.object(Location, "move_to", move_or_raise), pytest.raises(
        Exception, match="stopped before"
    ):
        yield


@contextlib.contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def corrupt_parquet_files(directory: Path) -> None:
    """Zero out the Parquet files under a test's own directory so that any step that still reads them fails."""
    for file in Path(directory).rglob("*.parquet"):
        original_stat = file.stat()
        file.write_bytes(bytes(original_stat.st_size))
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))

"""Readers for landing tables, each stored as a Parquet file or folder at ``<root>/<name>.parquet``."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from ridelake.functions.lists import array_literal
from ridelake.operators.bounded import distinct_values
from ridelake.schemas import DATE, TABLES, record, require_schema, widen_schema
from ridelake.sources.folders import Location, map_in_parallel, read_published

# Landing tables that a raw file import may be writing to concurrently.
IMPORTED_TABLES = ("places", "search_logs", "detail_dumps", "asset_files")

# Maximum micro-batch size regardless of backlog. Only a single oversized file can exceed it.
BYTES_PER_BATCH = 64 << 30


def table_path(root: str, name: str) -> str:
    """Return the path of a landing table."""
    return f"{str(root).rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, root: str, name: str, **nested_fields: Sequence[str]
) -> DataFrame:
    """Read a landing table with its declared schema.

    A null check on array elements makes Spark read all of their struct fields. To prune the nested schema,
    list the required fields explicitly, e.g. ``ratings=["stars"]``.
    """
    types = {field.name: field.dataType for field in TABLES[name]}
    for column, fields in nested_fields.items():
        types[column] = ArrayType(
            StructType([types[column].elementType[field] for field in fields])
        )
    load = spark.read.format("parquet").schema(record(**types)).load
    paths = [table_path(root, name)]
    return (
        read_published(spark, paths, load) if name in IMPORTED_TABLES else load(paths)
    ).select(*types)


def read_detail_responses(spark: SparkSession, root: str) -> DataFrame:
    """Read the landed detail responses, merging schemas to keep ride fields present in any file."""
    path = table_path(root, "detail_responses")
    declared_schema = TABLES["detail_responses"]
    merged_schema = spark.read.parquet(path, mergeSchema=True).schema
    return (
        spark.read.schema(widen_schema(declared_schema, merged_schema))
        .parquet(path)
        .select(*declared_schema.names)
    )


def check_tables(spark: SparkSession, root: str, *names: str) -> None:
    """Raise unless the files have the declared fields; a read would silently fill missing ones with null."""
    map_in_parallel(
        lambda name: require_schema(
            spark.read.parquet(table_path(root, name)), TABLES[name], name
        ),
        names,
    )


def stream_table(
    spark: SparkSession, root: str, name: str, **batch_limits: int | None
) -> DataFrame:
    """Read a landing table as a stream; see :func:`stream_files`."""
    # The file stream source requires a folder or glob, so pass a single file as a glob that matches only that file.
    is_file = Location(spark, table_path(root, name)).is_file()
    return stream_files(
        spark,
        table_path(root, f"{{{name}}}" if is_file else name),
        TABLES[name],
        **batch_limits,
    )


def stream_files(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Create a stream that processes each Parquet file in a folder once.

    A backlog is split into micro-batches limited by ``files_per_batch`` if set, otherwise by ``bytes_per_batch``.
    """
    rate_limit = (
        ("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else ("maxBytesPerTrigger", bytes_per_batch)
    )
    # By default, Spark would skip a file that is moved in with a modification time more than a week old.
    reader = (
        spark.readStream.schema(schema)
        .option("maxFileAge", "36500d")
        .option(*rate_limit)
    )
    return reader.parquet(folder).select(*schema.names)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it would use at most half of them; larger scans are unchanged.

    Useful before parsing JSON, which compresses so well that even a small file can be expensive to process.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if 2 * df.rdd.getNumPartitions() <= num_cores else df
    )


def filter_by_days(
    df: DataFrame, day_column: str, days: Iterable[dt.date] | None
) -> DataFrame:
    """Filter to the given days, or keep all rows if ``days`` is ``None``. The predicate is pushed down to the scan."""
    if days is None:
        return df
    date_literals = ", ".join(f"DATE '{day:%Y-%m-%d}'" for day in days)
    return df.filter(f"{day_column} IN ({date_literals})" if date_literals else "false")


def get_landed_days(df: DataFrame, days: Iterable[dt.date] | None) -> list[dt.date]:
    """Return the poll dates with data, limited to ``days`` if given. Jobs must not mark a day complete before it lands."""
    return distinct_values(filter_by_days(df, "poll_date", days), "poll_date")


def day_frame(spark: SparkSession, days: Iterable[dt.date], name: str) -> DataFrame:
    """Create a DataFrame with a single date column containing the given days."""
    return spark.range(1, numPartitions=1).select(
        F.explode(array_literal(days, DATE)).alias(name)
    )

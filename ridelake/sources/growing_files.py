"""Streaming sources for appended or rewritten files, which Spark's built-in file source would read only once."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ridelake.schemas import BINARY, LONG, record
from ridelake.sources.folders import Location
from ridelake.sources.plain_files import TEMP_FILE_PREFIX, true_name

# Each offset lists every file, so cap the files per stream. Above this limit, start one stream per subfolder.
MAX_FILES = 1_000_000

_FILES_PER_TASK = 10_000

# Number of bytes read from each end of a byte range to fingerprint it.
FINGERPRINT_BYTES = 256

_FINGERPRINT_SCHEMA = record(size=LONG, head=BINARY, tail=BINARY)

# Maps each file's relative path to its size or modification stamp.
Offset = dict[str, int | str]


def stream_file_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Stream a row with ``name``, ``stored`` path and ``size`` whenever a file under the folder grows.

    Rows contain no file content, so reading one file's new bytes can be split across many tasks. Files may be
    deleted, but a truncated file fails the stream.
    """
    spark.dataSource.register(_FileGrowthDataSource)
    return (
        spark.readStream.format(_FileGrowthDataSource.name())
        .option("uri", Location(spark, folder).uri)
        .load()
    )


def stream_file_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Stream a row whenever a file under the folder is created or modified, including empty files.

    Each row has the file's ``name``, its ``stored`` path and a ``stamp`` of its size and modification time.
    """
    spark.dataSource.register(_FileChangeDataSource)
    return (
        spark.readStream.format(_FileChangeDataSource.name())
        .option("uri", Location(spark, folder).uri)
        .load()
    )


def with_file_fingerprint(files: DataFrame, folder: str, length_col: str) -> DataFrame:
    """Add a ``found`` struct with each ``stored`` file's current ``size`` and the ``head`` and ``tail`` of its prefix.

    ``length_col`` holds the prefix length. Shorter files return the available bytes, and missing files return null.
    """
    uri = Location(files.sparkSession, folder).uri
    arrow_type = to_arrow_type(_FINGERPRINT_SCHEMA)

    def read_fingerprints(paths: pa.Array, lengths: pa.Array) -> pa.Array:
        fs, base = FileSystem.from_uri(uri)
        ranges = zip(paths.to_pylist(), lengths.to_pylist())
        return pa.array(
            [_read_fingerprint(fs, f"{base}/{path}", end) for path, end in ranges],
            arrow_type,
        )

    repartitioned = files.repartition(
        files.sparkSession.sparkContext.defaultParallelism
    )
    return repartitioned.withColumn(
        "found",
        F.arrow_udf(read_fingerprints, _FINGERPRINT_SCHEMA).asNondeterministic()(
            "stored", length_col
        ),
    )


def _read_fingerprint(
    fs: FileSystem, path: str, end: int
) -> tuple[int, bytes, bytes] | None:
    length = min(end, FINGERPRINT_BYTES)
    try:
        with fs.open_input_file(path) as file:
            return file.size(), *(
                file.read_at(length, pos) if pos < file.size() else b""
                for pos in (0, end - length)
            )
    except FileNotFoundError:
        return None


class _FileGrowthDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "growing_files"

    def schema(self) -> str:
        return "name string, stored string, size long"

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _FileGrowthStreamReader(self.options["uri"])


class _FileChangeDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "changing_files"

    def schema(self) -> str:
        return "name string, stored string, stamp string"

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _FileChangeStreamReader(self.options["uri"])


class _FolderStreamReader(DataSourceStreamReader):
    def __init__(self, uri: str) -> None:
        self.uri = uri

    def initialOffset(self) -> Offset:
        return {}

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        return ((true_name(path), path, state) for path, state in partition.value)

    def _files(self) -> dict[str, FileInfo]:
        fs, base = FileSystem.from_uri(self.uri)
        entries = fs.get_file_info(
            FileSelector(base, allow_not_found=True, recursive=True)
        )
        files = {
            entry.path[len(base) + 1 :]: entry for entry in entries if entry.is_file
        }
        if len(files) > MAX_FILES:
            raise ValueError(f"{self.uri} holds more than {MAX_FILES} files")
        # Sort the paths because Spark compares offsets in serialized form.
        return {
            path: files[path]
            for path in sorted(files)
            if not path.startswith(TEMP_FILE_PREFIX)
        }


class _FileGrowthStreamReader(_FolderStreamReader):
    def latestOffset(self) -> Offset:
        return {path: file.size for path, file in self._files().items() if file.size}

    def partitions(self, start: Offset, end: Offset) -> Sequence[InputPartition]:
        if truncated := [
            path for path, size in end.items() if size < start.get(path, 0)
        ]:
            raise ValueError(f"{truncated[0]} under {self.uri} has become shorter")
        return _to_input_partitions(
            [(path, size) for path, size in end.items() if size > start.get(path, 0)]
        )


class _FileChangeStreamReader(_FolderStreamReader):
    def latestOffset(self) -> Offset:
        return {
            path: f"{file.size} {file.mtime_ns}" for path, file in self._files().items()
        }

    def partitions(self, start: Offset, end: Offset) -> Sequence[InputPartition]:
        return _to_input_partitions(
            [(path, stamp) for path, stamp in end.items() if stamp != start.get(path)]
        )


def _to_input_partitions(files: list[tuple]) -> list[InputPartition]:
    return [
        InputPartition(files[i : i + _FILES_PER_TASK])
        for i in range(0, len(files) + 1, _FILES_PER_TASK)
    ]

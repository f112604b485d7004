"""Distributed listing, reading and writing of plain files.

Spark's built-in readers skip empty files and names starting with ``_`` or ``.``, and collect every path on the
driver. Here each folder is listed by one task, and the files are then distributed across all tasks.

File names are used verbatim, except under the ``_escaped_names`` subfolder, which only this module writes to. It
holds files whose names the file system cannot store, and all files of a sharded folder. There, ``%``, slashes,
NUL and the dots of ``.`` and ``..`` are percent-encoded, an empty name becomes ``%-``, and an overlong name
continues in a subfolder after ``%/``.
"""

from __future__ import annotations

import itertools
import os
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.times import local_time
from ridelake.operators.keyed import union_by_name
from ridelake.scratch import materialize
from ridelake.sources.contents import ContentStream, for_each_content
from ridelake.sources.folders import Location

ESCAPED_FOLDER = "_escaped_names"
TEMP_FILE_PREFIX = f"{ESCAPED_FOLDER}.unfinished-"

_LISTING_SCHEMA = "stored string, name string, size long, ns long"
# The typical file name length limit, and the number of four-byte characters that fit within it.
_MAX_NAME_BYTES = 255
_MAX_NAME_CHARS = 63
_BYTES_PER_TASK = 64 << 20
_BYTES_PER_BATCH = 8 << 20
_ENTRIES_PER_BATCH = 4096
# Opening a file takes about as long as reading this many bytes.
_OPEN_COST_BYTES = 16 << 10


def escape_name(name: str) -> str:
    """Escape a file name for storage under :data:`ESCAPED_FOLDER`."""
    if name in ("", ".", ".."):
        return name.replace(".", "%2E") or "%-"
    escaped = re.sub("[%/\0]", lambda match: f"%{ord(match[0]):02X}", name)
    if len(escaped.encode()) <= _MAX_NAME_BYTES:
        return escaped
    return (
        f"{escape_name(name[:_MAX_NAME_CHARS])}%/{escape_name(name[_MAX_NAME_CHARS:])}"
    )


def true_name(stored: str) -> str:
    """Return the original, unescaped file name for a stored relative path."""
    if not stored.startswith(f"{ESCAPED_FOLDER}/"):
        return stored
    escaped = stored.split("/", 2)[-1]
    return re.sub(
        "%(?:(25|2F|2E|00)|[-/])",
        lambda match: chr(int(match[1], 16)) if match[1] else "",
        escaped,
    )


def list_files(
    spark: SparkSession, folder: str, paths: DataFrame | None = None
) -> DataFrame:
    """List files recursively, with their unescaped relative ``name``, ``modified_at``, ``size`` and ``stored`` path.

    Each folder is listed by one task: lazily if it is local or mounted, otherwise in a single call. For a very large
    flat folder, pass ``paths``, a DataFrame of relative ``stored`` paths. This skips the listing and distributes the
    metadata lookups across all tasks; a missing file raises an error.
    """
    uri = Location(spark, folder).uri
    num_tasks = spark.sparkContext.defaultParallelism
    get_entries = _folder_entries if paths is None else _file_entry

    def stat_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = FileSystem.from_uri(uri)
        stored_paths = (
            path for batch in batches for path in batch["stored"].to_pylist()
        )
        return _to_record_batches(
            entry for stored in stored_paths for entry in get_entries(fs, base, stored)
        )

    levels = []
    is_folder = F.col("stored").endswith("/")
    if paths is None:
        parents = spark.range(1, numPartitions=1).select(F.lit("").alias("stored"))
        while count := parents.count():
            levels.append(
                materialize(
                    parents.repartition(min(count, num_tasks)).mapInArrow(
                        stat_files, _LISTING_SCHEMA
                    )
                )
            )
            parents = levels[-1].filter(is_folder).select("stored")
    else:
        levels.append(
            materialize(
                paths.select("stored")
                .distinct()
                .repartition(num_tasks)
                .mapInArrow(stat_files, _LISTING_SCHEMA)
            )
        )
    files = union_by_name(levels).filter(
        ~is_folder & ~F.col("stored").startswith(TEMP_FILE_PREFIX)
    )
    return files.select(
        "name",
        local_time(F.expr("ns div 1000000000")).alias("modified_at"),
        "size",
        "stored",
    )


def _folder_entries(
    system: FileSystem, base: str, parent: str
) -> Iterator[tuple[str, FileInfo]]:
    for entry in _scan_folder(system, f"{base}/{parent}"):
        if entry.type != FileType.NotFound:
            yield parent + entry.base_name + "/" * (
                entry.type == FileType.Directory
            ), entry


def _scan_folder(system: FileSystem, folder: str) -> Iterator[FileInfo]:
    """Yield a folder's entries, using ``os.scandir`` where possible because PyArrow loads the whole listing at once."""
    if isinstance(system, LocalFileSystem):
        with os.scandir(folder) as entries:
            yield from (system.get_file_info(entry.path) for entry in entries)
    else:
        yield from system.get_file_info(FileSelector(folder))


def _file_entry(
    system: FileSystem, base: str, stored: str
) -> Iterator[tuple[str, FileInfo]]:
    if (
        not stored
        or ".." in stored.split("/")
        or not (entry := system.get_file_info(f"{base}/{stored}")).is_file
    ):
        raise FileNotFoundError(f"{stored!r} is not a file under {base}")
    yield stored, entry


def _to_record_batches(
    entries: Iterator[tuple[str, FileInfo]],
) -> Iterator[pa.RecordBatch]:
    while batch := list(itertools.islice(entries, _ENTRIES_PER_BATCH)):
        stored_paths, infos = map(list, zip(*batch))
        metadata = {
            "size": [entry.size or 0 for entry in infos],
            "ns": [entry.mtime_ns or 0 for entry in infos],
        }
        yield pa.record_batch(
            {
                "stored": stored_paths,
                "name": list(map(true_name, stored_paths)),
                **metadata,
            }
        )


def read_files(listing: DataFrame, folder: str) -> DataFrame:
    """Read the files found by :func:`list_files`, returning ``name``, ``modified_at`` and binary ``content``."""
    spark = listing.sparkSession
    uri = Location(spark, folder).uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = FileSystem.from_uri(uri)
        for batch in batches:
            contents, buffered_bytes = [], 0
            for end, stored in enumerate(batch["stored"].to_pylist(), start=1):
                with fs.open_input_file(f"{base}/{stored}") as file:
                    contents.append(file.read())
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= _BYTES_PER_BATCH or end == len(batch):
                    metadata = batch[end - len(contents) : end].select(
                        ["name", "modified_at"]
                    )
                    yield metadata.append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    num_tasks = estimate_task_count(
        spark, *listing.agg(F.count("*"), F.sum("size")).first()
    )
    return listing.repartition(num_tasks).mapInArrow(
        read_partition, "name string, modified_at timestamp_ntz, content binary"
    )


def estimate_task_count(
    spark: SparkSession, num_reads: int, total_bytes: int | None
) -> int:
    """Estimate how many tasks to use, given the number of reads and their total size."""
    cost_bytes = (total_bytes or 0) + num_reads * _OPEN_COST_BYTES
    return max(
        1,
        min(
            num_reads,
            max(cost_bytes // _BYTES_PER_TASK, spark.sparkContext.defaultParallelism),
        ),
    )


def write_files(
    files: DataFrame,
    folder: str,
    name_col: Column | str,
    make_folders: bool = False,
    shards: int | None = None,
) -> None:
    """Write each row's ``content`` as a file, skipping files that already exist.

    Each file is written to a temporary path and renamed once complete. Slashes in a name create subfolders only if
    ``make_folders`` is set; either way, path traversal outside the folder is not possible.

    With ``shards``, files are hash-partitioned by name into that many subfolders, which can then be listed in
    parallel. The shard count must not change for a given folder.
    """
    root = Location(files.sparkSession, folder)
    root.make_folder()
    uri = root.uri

    def write_partition(contents: Iterator[ContentStream]) -> None:
        fs, base = FileSystem.from_uri(uri)
        temp_path = f"{base}/{TEMP_FILE_PREFIX}{uuid.uuid4().hex}"

        def commit_file(destination: str) -> None:
            fs.create_dir(destination.rpartition("/")[0])
            fs.move(temp_path, destination)

        for content in contents:
            path = content.name
            escaped_path = f"{base}/{ESCAPED_FOLDER}/{zlib.crc32(path.encode()) % (shards or 1)}/{escape_name(path)}"
            target_path = (
                f"{base}/{path}"
                if not shards and _is_storable_path(path, make_folders)
                else escaped_path
            )
            if not any(
                entry.is_file for entry in fs.get_file_info([target_path, escaped_path])
            ):
                with fs.open_output_stream(temp_path) as stream:
                    content.copy_to(stream)
                try:
                    commit_file(target_path)
                except (FileExistsError, IsADirectoryError, NotADirectoryError):
                    # A path cannot be both a file and a folder, so fall back to the escaped path.
                    commit_file(escaped_path)

    for_each_content(files, name_col, write_partition)


def _is_storable_path(path: str, make_folders: bool) -> bool:
    names = path.split("/") if make_folders else [path]
    return not path.startswith(TEMP_FILE_PREFIX) and not any(
        name in ("", ".", "..", ESCAPED_FOLDER)
        or re.search("[/\0]", name)
        or len(name.encode()) > _MAX_NAME_BYTES
        for name in names
    )

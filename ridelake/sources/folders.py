"""Path utilities and atomic directory commits for any file system that Spark can read.

Directories are published by atomic rename where supported. Otherwise, as on most object stores, the writer creates
a ``_STARTED`` marker, moves the files individually, and creates ``_COMMITTED`` last. A directory with only the first
marker is *uncommitted*: readers skip it, and the next write replaces it.
"""

from __future__ import annotations

import contextlib
import copy
import functools
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote, urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

# Partition column values as they appear in directory names.
Partition = tuple[str, ...]

SUPERSEDED = "_superseded"
STARTED = "_STARTED"
COMMITTED = "_COMMITTED"

# "true" or "false". If unset, directories are renamed only on file systems known to support atomic renames.
RENAME_SETTING = "spark.ridelake.renameFolders"
_RENAME_CAPABLE_SCHEMES = ("file", "hdfs", "viewfs", "webhdfs", "swebhdfs")

# Glob prefixes for published directories: the table root and up to three partition levels.
_PARTITION_GLOBS = ("", "*/", "*/*/", "*/*/*/")

# Write option that disables the _SUCCESS marker, which is redundant because directories are published atomically.
NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

_MAX_PARALLEL_CALLS = 8


def map_in_parallel(file_operation: Callable, items: Iterable) -> list:
    """Apply a small, I/O-bound file operation to each item using a bounded thread pool."""
    with ThreadPoolExecutor(_MAX_PARALLEL_CALLS) as pool:
        return list(pool.map(file_operation, items))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters for readers that treat every path as a pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def read_published(
    spark: SparkSession, paths: list[str], load: Callable[[list[str]], DataFrame]
) -> DataFrame:
    """Read ``paths`` with ``load``, excluding files in uncommitted directories."""

    def find_dirs_with(marker: str) -> set[str]:
        pattern = "{" + ",".join(level + marker for level in _PARTITION_GLOBS) + "}"
        glob_results = map_in_parallel(
            lambda path: Location(spark, path).glob(pattern), paths
        )
        return {
            path.removesuffix(marker) for matches in glob_results for path in matches
        }

    df = load(paths)
    if not find_dirs_with(STARTED):
        return df
    # A directory's file listing is guaranteed to be complete only if it was committed before the listing.
    committed = find_dirs_with(COMMITTED)
    files = load(paths).inputFiles()
    uncommitted = tuple(
        _uri_to_path(Location(spark, path).uri) + "/"
        for path in find_dirs_with(STARTED) - committed
    )
    published_files = [
        escape_glob(unquote(uri))
        for uri in files
        if not _uri_to_path(uri).startswith(uncommitted)
    ]
    return load(published_files) if published_files else df.filter("false")


def _uri_to_path(uri: str) -> str:
    return unquote(urlsplit(uri).path)


class Location:
    """A file or directory accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._new_path = self._java("org.apache.hadoop.fs.Path")
        self._system = self._java_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        child = copy.copy(self)
        child.path = f"{self.path}/{name}".rstrip("/")
        vars(child).pop("_java_path", None)
        return child

    def __repr__(self) -> str:
        return f"Location({self.path!r})"

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified URI, which tasks can open with another file system client."""
        return self._system.makeQualified(self._java_path).toUri().toASCIIString()

    @property
    def full_path(self) -> str:
        """The fully qualified path, independent of the working directory."""
        return self._system.makeQualified(self._java_path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._java_path)

    def is_file(self) -> bool:
        return self._system.getFileStatus(self._java_path).isFile()

    def is_complete(self) -> bool:
        """Return whether the directory exists and has no uncommitted write."""
        return self.exists() and not self._is_unfinished()

    def has_data(self) -> bool:
        """Return whether the directory has an entry that is neither hidden nor uncommitted."""
        return not all(child._is_unfinished() for child in self.children())

    def children(self) -> list[Location]:
        """List the entries that Spark does not treat as hidden. Return an empty list if the directory is missing."""
        return [
            entry for entry in self._entries() if not entry.name.startswith(("_", "."))
        ]

    def glob(self, pattern: str) -> list[str]:
        """Return the fully qualified paths matching ``pattern`` under this directory."""
        return self._paths(
            self._system.globStatus(
                self._new_path(f"{escape_glob(self.path)}/{pattern}")
            )
        )

    def partition(self, columns: Sequence[str], values: Sequence[object]) -> Location:
        """Return the partition directory ``<column>=<value>/...``."""
        return self / "/".join(
            f"{name}={value}" for name, value in zip(columns, values, strict=True)
        )

    def partitions(self, columns: Sequence[str]) -> list[Partition]:
        """List the values of all ``<column>=<value>/...`` partitions, excluding uncommitted ones."""
        pattern = "/".join(f"{name}=*" for name in columns)

        def find_dirs_with(marker: str) -> set[str]:
            return {
                path.rpartition("/")[0] for path in self.glob(f"{pattern}/{marker}")
            }

        if (paths := self.glob(pattern)) and (started := find_dirs_with(STARTED)):
            paths = sorted(set(paths) - (started - find_dirs_with(COMMITTED)))
        return [
            tuple(level.partition("=")[2] for level in path.split("/")[-len(columns) :])
            for path in paths
        ]

    def make_folder(self) -> None:
        self._system.mkdirs(self._java_path)

    def move_to(self, target: Location) -> None:
        """Atomically publish this directory's files to ``target``, which must be absent or uncommitted."""
        if target.exists():
            if not target._is_unfinished():
                raise FileExistsError(f"{target.path} is already published")
            target._move_files(target / SUPERSEDED / uuid.uuid4().hex)
        elif self._rename_folder(target):
            return
        else:
            (target / STARTED).write_text("")
        self._move_files(target)
        (target / COMMITTED).write_text("")

    def retire(self, root: Location) -> None:
        """Hide a superseded directory from readers and archive its files under ``<root>/_superseded``."""
        archive_dir = (
            root
            / SUPERSEDED
            / f"{self.path.removeprefix(root.path).lstrip('/')}-{uuid.uuid4().hex}"
        )
        if self._rename_folder(archive_dir):
            return
        if not (self / STARTED).exists():
            (self / STARTED).write_text("")
        if (self / COMMITTED).exists():
            (self / COMMITTED).rename(archive_dir / COMMITTED)
        self._move_files(archive_dir)

    def rename(self, target: Location) -> None:
        """Rename this path to ``target``, which must not already exist."""
        self._system.mkdirs(target._java_path.getParent())
        if not self._system.rename(self._java_path, target._java_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def write_text(self, text: str) -> None:
        """Write a small text file, which must not already exist."""
        with contextlib.closing(self._system.create(self._java_path, False)) as stream:
            stream.write(text.encode())

    def read_text(self) -> str:
        """Read the entire contents of a small UTF-8 file."""
        with contextlib.closing(self._system.open(self._java_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    @contextlib.contextmanager
    def lines(self) -> Iterator[Iterator[str]]:
        """Open a UTF-8 file to read a few lines, such as a header."""
        stream = self._java("java.io.InputStreamReader")(
            self._system.open(self._java_path), "UTF-8"
        )
        with contextlib.closing(self._java("java.io.BufferedReader")(stream)) as reader:
            yield iter(reader.readLine, None)

    @contextlib.contextmanager
    def staging(self) -> Iterator[Location]:
        """Yield a unique hidden staging subdirectory, then delete it and any remaining contents on exit."""
        staging_dir = self / f"_staging-{uuid.uuid4().hex}"
        try:
            yield staging_dir
        finally:
            staging_dir.remove()

    def remove(self) -> None:
        """Delete this directory recursively. Use only on directories that the caller created."""
        self._system.delete(self._java_path, True)

    def _is_unfinished(self) -> bool:
        return (self / STARTED).exists() and not (self / COMMITTED).exists()

    def _entries(self) -> list[Location]:
        paths = (
            self._paths(self._system.listStatus(self._java_path))
            if self.exists()
            else []
        )
        return [self / path.rpartition("/")[2] for path in paths]

    def _rename_folder(self, target: Location) -> bool:
        """Try an atomic directory rename. Return False if renaming is disabled or fails without moving anything."""
        supports_rename = self._system.getUri().getScheme() in _RENAME_CAPABLE_SCHEMES
        if self.spark.conf.get(RENAME_SETTING, str(supports_rename)).lower() != "true":
            return False
        try:
            self.rename(target)
        except (OSError, Py4JJavaError):
            if target.exists() or not self.exists():
                raise
            return False
        return True

    def _move_files(self, target: Location) -> None:
        def move_entry(entry: Location) -> None:
            (entry.rename if entry.is_file() else entry._move_files)(
                target / entry.name
            )

        map_in_parallel(
            move_entry,
            (
                entry
                for entry in self._entries()
                if entry.name not in (STARTED, SUPERSEDED)
            ),
        )

    @functools.cached_property
    def _java_path(self):
        return self._new_path(self.path)

    def _paths(self, statuses) -> list[str]:
        """Return the sorted paths of ``statuses``, joining them in the JVM to transfer them in one Py4J call."""
        if statuses is None:
            return []
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined = self._java("scala.Predef").genericWrapArray(paths).mkString("\0")
        return sorted(joined.split("\0")) if joined else []

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

"""Atomic partition writes.

Spark writes to a hidden staging folder, and each partition is then committed: by a single rename, or file by file
with a marker written last. Any folder visible to readers is therefore complete, which is how restarted jobs detect
finished work. This requires a single writer per table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

from ridelake.sources.folders import Location, Partition, map_in_parallel
from ridelake.sources.formats import PARQUET, FileFormat

NOTE_FILE = "_NOTE"

# Sidecar metadata: one string for all partitions, or a function of the staging folder that returns one per partition.
Note = str | Callable[[Location], Mapping[Partition, str]]


def publish(
    df: DataFrame,
    root: Location,
    partition_by: Sequence[str],
    file_format: FileFormat = PARQUET,
    *,
    target: Callable[[Partition], Location] | None = None,
    expected: Iterable[Sequence[object]] = (),
    sort_by: Sequence[Column | str] = (),
    note: Note | None = None,
) -> dict[Partition, Location]:
    """Stage all partitions in one Spark job, commit each one, and return the newly committed locations.

    ``target`` maps a partition to its folder under ``root``; folders that are already complete are skipped.
    Without partition columns, the whole DataFrame is the single partition ``()``. The ``expected`` partitions get a
    folder even if they are empty. ``sort_by`` sorts the rows within each file, and ``note`` is written to a
    sidecar file that is committed together with each partition's data.
    """
    if partition_by:
        # Rebalance for even file sizes: skewed partitions are split and small ones coalesced.
        df = df.hint("rebalance", *partition_by)
    if sort_by:
        df = df.sortWithinPartitions(*partition_by, *sort_by)

    with root.staging() as staging_dir:

        def commit_partition(partition: Partition) -> Location | None:
            folder = (
                target(partition) if target else root.partition(partition_by, partition)
            )
            if folder.is_complete():
                return None
            staged = staging_dir.partition(partition_by, partition)
            if partition not in written_partitions:
                staged.make_folder()
            if notes.get(partition) is not None:
                (staged / NOTE_FILE).write_text(notes[partition])
            staged.move_to(folder)
            return folder

        file_format.writer(df).partitionBy(list(partition_by)).save(staging_dir.path)
        written_partitions = set(
            staging_dir.partitions(partition_by) if partition_by else [()]
        )
        partitions = sorted(
            {*written_partitions, *(tuple(map(str, values)) for values in expected)}
        )
        notes = note(staging_dir) if callable(note) else dict.fromkeys(partitions, note)
        folders = map_in_parallel(commit_partition, partitions)
    return {
        partition: folder
        for partition, folder in zip(partitions, folders, strict=True)
        if folder
    }


def read_note(folder: Location) -> str:
    """Read a published folder's sidecar note, or return an empty string if it has none."""
    return (folder / NOTE_FILE).read_text() if (folder / NOTE_FILE).exists() else ""


def run_concurrent_writes(spark: SparkSession, *writes: Callable[[], object]) -> list:
    """Run independent jobs concurrently so straggler tasks do not leave the cluster idle, and return their results."""
    with ThreadPoolExecutor(len(writes)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write)) for write in writes
        ]
        return [future.result() for future in futures]

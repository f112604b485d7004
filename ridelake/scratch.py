"""Scratch storage for intermediate results that must survive executor loss.

Results are stored under the shared directory set in ``spark.checkpoint.dir``. Only a local session may leave
it unset, in which case a temporary directory is used and deleted when Python exits.
"""

from __future__ import annotations

import atexit
import contextlib
import functools
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

from ridelake.sources.folders import NO_SUCCESS_FILE, Location

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

Materialize = Callable[[DataFrame], DataFrame]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path accessible to all executors."""
    return f"{_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to a scratch table and read it back, so it is computed only once.

    This truncates the lineage, freezes partition-dependent values and gives the optimizer accurate size statistics.
    """
    return _materialize_to_parquet(frame, scratch_path(frame.sparkSession, "step"))


def scratch_folder(spark: SparkSession) -> contextlib.AbstractContextManager[Location]:
    """Return a context manager for a new directory that is shared by all executors and deleted on exit."""
    return Location(spark, _scratch_root(spark)).staging()


@contextlib.contextmanager
def scratch_tables(
    spark: SparkSession, compression: str | None = None
) -> Iterator[Materialize]:
    """Yield a variant of :func:`materialize` whose tables are deleted when the context exits."""
    with scratch_folder(spark) as scratch_dir:
        yield lambda frame: _materialize_to_parquet(
            frame, (scratch_dir / uuid.uuid4().hex).path, compression
        )


def _materialize_to_parquet(
    frame: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    frame.write.options(**NO_SUCCESS_FILE).parquet(path, compression=compression)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _scratch_root(spark: SparkSession) -> str:
    return f"{_shared_folder(spark).rstrip('/')}/ridelake"


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    return _local_folder()


@functools.cache
def _local_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="ridelake-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file:{temp_dir}"

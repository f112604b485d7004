"""Stream a column of file contents to writer tasks in chunks.

Spark sends whole values to Python in batches, so a task would hold several copies of the largest file in memory,
plus the rest of its batch. Instead, the JVM splits each file into small rows, and Python reads one batch at a time.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import NativeFile
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Limits Spark's default Arrow batch of 10,000 rows to about 2.5 MB.
_BYTES_PER_ROW = 256


class ContentStream(NamedTuple):
    """A file's bytes as ordered chunks. ``pieces`` can be consumed once, and only before advancing to the next file."""

    name: str
    size: int
    pieces: Iterator[bytes]

    def copy_to(
        self, stream: NativeFile, start: int = 0, end: int | None = None
    ) -> None:
        """Write the byte range ``[start, end)`` to ``stream``. Defaults to the entire file."""
        offset, end = 0, self.size if end is None else end
        for chunk in self.pieces:
            stream.write(chunk[max(start - offset, 0) : max(end - offset, 0)])
            offset += len(chunk)


def for_each_content(
    df: DataFrame,
    name_col: Column | str,
    handler: Callable[[Iterator[ContentStream]], None],
) -> None:
    """Call ``handler`` on each partition with one :class:`ContentStream` per row, in order and without a shuffle."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks_by_file = itertools.groupby(_iter_chunks(batches), itemgetter(0))
        handler(
            ContentStream(path, size, map(itemgetter(1), chunks))
            for (_, path, size), chunks in chunks_by_file
        )
        yield from ()

    files_df = df.select(name_col, F.col("content").cast("binary")).toDF(
        "name", "content"
    )
    # Bind the content to a lambda argument; a column reference would copy the full value for every chunk.
    chunks_col = F.flatten(F.transform(F.array("content"), _split_into_chunks))
    chunks_df = files_df.withColumn("size", F.length("content")).select(
        "name", "size", F.posexplode(chunks_col).alias("no", "data")
    )
    chunks_df.mapInArrow(process_partition, "name string").write.format("noop").mode(
        "append"
    ).save()


def _split_into_chunks(content: Column) -> Column:
    starts = F.sequence(
        F.lit(1), F.greatest(F.length(content), F.lit(1)), F.lit(_BYTES_PER_ROW)
    )
    return F.transform(
        starts, lambda start: F.substring(content, start, _BYTES_PER_ROW)
    )


def _iter_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, str, int], bytes]]:
    """Yield ``((file_index, name, size), chunk)`` per file in each batch. The index distinguishes duplicate names."""
    file_index = 0
    for batch in filter(len, batches):
        is_first_chunk = batch["no"].to_numpy() == 0
        starts = np.union1d(0, np.flatnonzero(is_first_chunk))
        chunks_by_file = pa.ListArray.from_arrays(
            np.append(starts, len(batch)), batch["data"]
        )
        for start, chunk in zip(
            starts, pc.binary_join(chunks_by_file, pa.scalar(b"", batch["data"].type))
        ):
            file_index += int(is_first_chunk[start])
            yield (
                file_index,
                batch["name"][start].as_py(),
                batch["size"][start].as_py(),
            ), chunk.as_py()

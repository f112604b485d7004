"""Corpus-wide aggregates that are pre-aggregated within each task before the shuffle."""

from __future__ import annotations

import functools
import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Batches = Iterator[pa.RecordBatch]

_KEYS_PER_FLUSH = 2_000_000
_CELLS_PER_ROW = 1 << 16
_ARRAYS_PER_SUM = 32

# Each key sets bits in a single 64-bit word. The 6-bit hash fields at these offsets select the bits.
_BIT_INDEX_SHIFTS = (0, 6, 12, 18)
_WORD_INDEX_SHIFT = 24
MAX_FILTER_WORDS = 1 << 22


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size model along with its code, so executors do not need this package installed."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    def __init__(self, value: object) -> None:
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def count_keys(
    df: DataFrame, extract_keys: Callable[[Batches], Iterable[np.ndarray]]
) -> DataFrame:
    """Return each distinct 64-bit ``key`` produced by ``extract_keys`` with its exact ``count``."""

    def count_buffered_keys(buffer: list[np.ndarray]) -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(buffer), return_counts=True)
        return pa.record_batch({"key": keys.view(np.int64), "count": counts})

    def count_partition(batches: Batches) -> Batches:
        buffer, n_buffered = [], 0
        for keys in extract_keys(batches):
            buffer.append(keys)
            n_buffered += len(keys)
            if n_buffered >= _KEYS_PER_FLUSH:
                yield count_buffered_keys(buffer)
                buffer, n_buffered = [], 0
        if buffer:
            yield count_buffered_keys(buffer)

    return (
        df.mapInArrow(count_partition, "key long, count long")
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
    )


def sum_arrays(
    df: DataFrame,
    build_array: Callable[[Batches], np.ndarray],
    size: int,
    dtype: np.dtype,
    tasks: int | None = None,
) -> np.ndarray:
    """Build one array per partition and return their element-wise sum.

    Pass the partition count as ``tasks`` unless ``df`` is a plain scan. Executors tree-reduce the arrays chunk by
    chunk, using 64-bit accumulators so that merge order does not affect the result. Only the total is collected.
    """
    schema = "first_cell long, cells binary"
    acc_dtype = np.promote_types(dtype, np.int64)

    def to_batch(chunks: dict[int, np.ndarray]) -> pa.RecordBatch:
        cells = pa.array(
            [chunk.astype(dtype).tobytes() for chunk in chunks.values()], pa.binary()
        )
        return pa.record_batch(
            {"first_cell": pa.array(list(chunks), pa.int64()), "cells": cells}
        )

    def build_chunks(batches: Batches) -> Batches:
        array = build_array(batches).astype(dtype, copy=False)
        chunks = {
            offset: array[offset : offset + _CELLS_PER_ROW]
            for offset in range(0, size, _CELLS_PER_ROW)
        }
        yield to_batch(
            {offset: chunk for offset, chunk in chunks.items() if chunk.any()}
        )

    def sum_chunks(batches: Batches) -> Batches:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for offset, cells in zip(batch["first_cell"].to_pylist(), batch["cells"]):
                totals[offset] = totals.get(offset, 0) + np.frombuffer(
                    cells.as_buffer(), dtype
                ).astype(acc_dtype)
        yield to_batch(totals)

    partials = df.mapInArrow(build_chunks, schema)
    total = np.zeros(size, dtype)
    tasks = tasks or df.rdd.getNumPartitions()
    while tasks > 1:
        tasks = -(-tasks // _ARRAYS_PER_SUM)
        partials = partials.withColumn(
            "branch", F.spark_partition_id() % tasks
        ).repartitionById(tasks, "branch")
        partials = partials.mapInArrow(sum_chunks, schema)
    for offset, cells in partials.collect():
        total[offset : offset + _CELLS_PER_ROW] += np.frombuffer(cells, dtype)
    return total


class BloomFilter:
    """A blocked Bloom filter for well-mixed 64-bit keys that needs one memory access per lookup."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = words

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership. False positives are possible, but false negatives are not."""
        word = self.words.take(
            ((keys >> _WORD_INDEX_SHIFT) & (len(self.words) - 1)).view(np.int64)
        )
        bits = (word >> ((keys >> shift) & 63) for shift in _BIT_INDEX_SHIFTS)
        return (functools.reduce(np.bitwise_and, bits) & 1).astype(bool)


def build_bloom_filter(keys: DataFrame, keys_per_word: float = 4) -> BloomFilter:
    """Build a Bloom filter of at most 32 MB from the ``key`` column. Excess keys only raise the false positive rate."""
    n_words = min(MAX_FILTER_WORDS, 1 << int(keys.count() / keys_per_word).bit_length())
    bits = (
        F.expr(f"shiftleft(1L, int(shiftright(key, {shift}) & 63))")
        for shift in _BIT_INDEX_SHIFTS
    )
    nonzero_words = (
        keys.groupBy(
            F.shiftright("key", _WORD_INDEX_SHIFT)
            .bitwiseAND(n_words - 1)
            .cast("int")
            .alias("place")
        )
        .agg(F.bit_or(functools.reduce(Column.bitwiseOR, bits)).alias("word"))
        .toArrow()
    )
    words = np.zeros(n_words, np.int64)
    words[nonzero_words["place"].to_numpy()] = nonzero_words["word"].to_numpy()
    return BloomFilter(words.view(np.uint64))

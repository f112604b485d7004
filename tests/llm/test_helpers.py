"""Tests for the word splitting, hashing and corpus aggregation helpers."""

import importlib
import pkgutil
import subprocess
import sys
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from ridelake import llm
from ridelake.llm.arrays import mix64
from ridelake.llm.summaries import count_keys, build_bloom_filter, sum_arrays
from ridelake.llm.text import Words, normalize_words, folding_table, iter_row_slices
from tests.llm.corpora import words_of


def decode_words(words: Words) -> list[list[str]]:
    flat_words = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    return [
        flat_words[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ]


@settings(deadline=None)
@given(st.lists(st.none() | st.text("ab é\n\x00\x1f ", max_size=40), min_size=1))
def test_words_split_on_ascii_whitespace_and_hash_without_collisions(texts):
    words = Words(pa.array(["sliced off", *texts], pa.string())[1:])
    assert decode_words(words) == list(map(words_of, texts))
    flat_words = sum(decode_words(words), [])
    hashes = words.hashes().tolist()
    assert len(set(flat_words)) == len(set(hashes)) == len(set(zip(flat_words, hashes)))


def test_normalize_words_lowercases_and_strips_punctuation_across_scripts():
    texts = pa.array(["“Été”—À 9h!", None, "ΑΒΓ,где"])
    assert decode_words(normalize_words(texts, folding_table("LMN"))) == [
        ["été", "à", "9h"],
        [],
        ["αβγ", "где"],
    ]


def test_row_slices_limit_size_without_splitting_values():
    column = pa.array(["aa", None, "bb", "c" * 9, "d"])
    assert list(iter_row_slices(column, 4)) == [slice(0, 3), slice(3, 4), slice(4, 5)]


def test_counts_and_sums_aggregate_across_partitions(spark):
    numbers_df = spark.range(1000, numPartitions=5)
    counts_df = count_keys(
        numbers_df, lambda batches: (batch["id"].to_numpy() % 7 for batch in batches)
    )
    assert dict(counts_df.collect()) == Counter(i % 7 for i in range(1000))

    def build_histogram(batches):
        return sum(
            np.bincount(batch["id"].to_numpy() * 100, minlength=100_000)
            for batch in batches
        )

    totals = sum_arrays(numbers_df, build_histogram, 100_000, np.int64, tasks=5)
    assert np.flatnonzero(totals).tolist() == list(range(0, 100_000, 100))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = mix64(np.arange(20_000, dtype=np.uint64))
    bloom_filter = build_bloom_filter(
        spark.createDataFrame(pa.table({"key": keys[:5000].view(np.int64)}))
    )
    assert bloom_filter.may_contain(keys[:5000]).all()
    assert bloom_filter.may_contain(keys[5000:]).mean() < 0.02


def test_model_classes_unpickle_without_package_installed():
    modules = [
        importlib.import_module(f"{llm.__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(llm.__path__)
    ]
    classes = {
        obj
        for module in modules
        for obj in vars(module).values()
        if isinstance(obj, type)
    }
    executor_classes = [
        cls
        for cls in classes
        if cls.__module__.startswith(llm.__name__) and cls.__name__ != "_Join"
    ]
    unpickle_script = "import pickle, sys; sys.modules['ridelake'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps(executor_classes),
        check=True,
    )

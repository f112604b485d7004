"""Tests for temperature-based source mixing: the exponent solver, token budgets and block ordering."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from ridelake.llm.mixing import MixTarget, mix_sources, resample_sources, solve_exponent
from tests.llm.corpora import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, documents, words_of
from tests.support import (
    create_dataframe,
    sort_rows,
    physical_plan,
    collect_sorted_rows,
)

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
SIZES = np.array([9000, 900, 100])


def weights(sizes, exponent):
    return sizes**exponent / (sizes**exponent).sum()


def solve_for_target(spark, target):
    return solve_exponent(
        create_dataframe(spark, "size long", SIZES[:, None].tolist()), target
    )


def test_exponent_meets_target_entropy(spark):
    source_weights = weights(
        SIZES, solve_for_target(spark, MixTarget(entropy=0.8, max_epochs=100))
    )
    assert -(source_weights * np.log(source_weights)).sum() / np.log(
        3
    ) == pytest.approx(0.8)


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    source_weights = weights(
        SIZES, solve_for_target(spark, MixTarget(budget=2, entropy=1, max_epochs=5))
    )
    assert (source_weights * 20_000 / SIZES).max() == pytest.approx(5)


def test_exponent_is_one_when_target_entropy_is_already_met(spark):
    assert solve_for_target(spark, MixTarget(entropy=0.1)) == 1


def test_rejects_budget_above_max_epochs():
    with pytest.raises(ValueError):
        MixTarget(budget=3, max_epochs=2)


def test_each_source_fills_budget_with_full_epochs_then_leading_blocks(spark):
    rng = random.Random(0)
    sources = rng.choices(["hot", "middle", None], [20, 4, 1], k=1500)
    rows = [
        (doc_id, "word\n" * rng.randint(1, 20), source)
        for doc_id, source in enumerate(sources)
    ]
    docs_df = documents(spark, rows, DOCUMENT_SCHEMA)
    target = MixTarget(budget=0.9, entropy=0.9, max_epochs=3.5)
    mixture_df = mix_sources(docs_df, target, block_tokens=100)
    sampled_rows = mixture_df.collect()

    token_counts = Counter()
    for _, text, source in rows:
        token_counts[source] += len(words_of(text))
    source_weights = dict(
        zip(
            token_counts,
            weights(np.array(list(token_counts.values())), sampled_rows[0].exponent),
        )
    )
    assert 0 < sampled_rows[0].exponent < 1
    for source, weight in source_weights.items():
        source_rows, budget = [
            row for row in sampled_rows if row.source == source
        ], weight * 0.9 * token_counts.total()
        assert budget - 21 < sum(row.n_tokens for row in source_rows) <= budget + 0.5
        last_epoch = int(budget // token_counts[source])
        assert sum(
            row.epoch < last_epoch for row in source_rows
        ) == last_epoch * sources.count(source)
        if last_epoch:
            block_sizes = Counter(row.block for row in source_rows if row.epoch == 0)
            last_epoch_blocks = sorted(
                Counter(
                    (row.block_order, row.block)
                    for row in source_rows
                    if row.epoch == last_epoch
                ).items()
            )
            assert all(
                count == block_sizes[block]
                for (_, block), count in last_epoch_blocks[:-1]
            )
    assert len({(row.doc_id, row.epoch) for row in sampled_rows}) == len(sampled_rows)
    assert sort_rows(sampled_rows) == collect_sorted_rows(
        mix_sources(docs_df.repartition(7), target, block_tokens=100)
    )
    assert not any(
        name in physical_plan(mixture_df) for name in ("Python", "Arrow", "Pandas")
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [(*row, source) for row in EDGE_CASE_ROWS for source in ("web", None)]
    docs_df = documents(spark, rows, DOCUMENT_SCHEMA).selectExpr("*", "'old' AS Epoch")
    two_epoch_target = MixTarget(budget=2, entropy=0)
    resampled_df = resample_sources(docs_df, two_epoch_target)
    assert resampled_df.columns == docs_df.columns
    assert collect_sorted_rows(resampled_df, "doc_id", "text", "source") == sort_rows(
        2 * [row for row in rows if words_of(row[1])]
    )
    mixture_df = mix_sources(docs_df, two_epoch_target)
    assert set(CONFLICTING_COLUMNS) < set(mixture_df.columns)
    assert set(collect_sorted_rows(mixture_df, "epoch")) == {(0,), (1,)}


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(documents(spark, [], DOCUMENT_SCHEMA)).collect() == []


def test_sample_matches_sequential_scan_with_more_blocks_than_bands(spark):
    rows = [(doc_id, "word " * (150 + doc_id), "web") for doc_id in range(300)]
    docs_df = documents(spark, rows, DOCUMENT_SCHEMA)
    total_tokens = sum(len(words_of(text)) for _, text, _ in rows)
    hashed_df = docs_df.selectExpr(
        "doc_id", "source", "xxhash64(0, doc_id, octet_length(text)) AS place"
    )
    ordered_rows = sorted(
        hashed_df.selectExpr(
            f"xxhash64(0, source, 1, int(pmod(place, {total_tokens})))",
            "place",
            "doc_id",
        ).collect()
    )
    running_totals = itertools.accumulate(150 + row.doc_id for row in ordered_rows)
    second_epoch_rows = [
        (row.doc_id, 1)
        for row, running_total in zip(ordered_rows, running_totals)
        if total_tokens + running_total <= round(1.4 * total_tokens)
    ]
    mixture_df = mix_sources(docs_df, MixTarget(budget=1.4), block_tokens=1)
    assert total_tokens > 1 << 16
    assert collect_sorted_rows(mixture_df, "doc_id", "epoch") == sort_rows(
        [*((doc_id, 0) for doc_id in range(300)), *second_epoch_rows]
    )

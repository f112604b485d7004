"""Test the top-k threshold algorithm against brute-force vector search."""

from unittest import mock

import numpy as np
import pytest

from ridelake.llm import top_k
from ridelake.llm.top_k import SortedLists, quantize, top_k_search
from tests.llm.corpora import documents
from tests.support import create_dataframe, sort_rows, collect_sorted_rows

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force(queries, vectors, k):
    def drop_nulls(rows):
        return [
            (i, vector)
            for i, vector in rows
            if i is not None and vector is not None and None not in vector
        ]

    results = []
    for query_id, query in dict(drop_nulls(queries)).items():
        scores = [
            (-sum(map(int.__mul__, query, vector)), i)
            for i, vector in drop_nulls(vectors)
            if i != query_id
        ]
        results += [
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(sorted(scores)[:k], 1)
        ]
    return sort_rows(results)


@pytest.mark.parametrize("dimensions, largest", [(3, 2), (16, 1000)])
def test_matches_brute_force_with_ties_and_edge_cases(spark, dimensions, largest):
    rows = list(
        enumerate(
            np.random.default_rng(0)
            .integers(-largest, largest + 1, (600, dimensions))
            .tolist()
        )
    )
    outlier = (706, [largest * 9] * dimensions)
    edge_cases = [
        (700, None),
        (701, [1, None]),
        (None, [5]),
        (702, []),
        (703, [0] * dimensions),
        (704, [7]),
        *[outlier] * 12,
    ]
    queries = [*rows[::20], *edge_cases]
    vectors = [*rows, *edge_cases]
    results = top_k_search(
        documents(spark, queries, VECTOR_SCHEMA),
        documents(spark, vectors, VECTOR_SCHEMA),
        10,
        150,
        16,
    )
    assert collect_sorted_rows(results) == brute_force(queries, vectors, 10)


def test_searches_multiple_block_pairs_per_task(spark):
    rows = list(enumerate(np.random.default_rng(2).integers(-9, 10, (200, 4)).tolist()))
    with mock.patch.object(top_k, "_MAX_TASKS", 3):
        results = top_k_search(
            documents(spark, rows[::10], VECTOR_SCHEMA),
            documents(spark, rows, VECTOR_SCHEMA),
            5,
            20,
            4,
        )
    assert collect_sorted_rows(results) == brute_force(rows[::10], rows, 5)


def test_scan_terminates_early_at_score_threshold():
    vectors = np.random.default_rng(1).integers(-1000, 1000, (20_000, 3))
    query = np.array([5, -3, 0])
    rows, scores, depth = SortedLists(np.arange(20_000), vectors).top(query, 10)
    assert rows.tolist() == np.argsort(-vectors @ query, kind="stable")[:10].tolist()
    assert scores.tolist() == (vectors[rows] @ query).tolist()
    assert depth <= 512


def test_returns_all_candidates_when_fewer_than_k_and_clamps_overflowing_scores(spark):
    vectors = documents(
        spark, [(1, [2**62, 1]), (2, [4, 0]), (3, [-4, 0]), (4, [1, 1])], VECTOR_SCHEMA
    )
    results = top_k_search(vectors.filter("vec_id = 1"), vectors)
    assert collect_sorted_rows(results) == [
        (1, 1, 2, 2**63 - 1),
        (1, 2, 4, 2**62 + 1),
        (1, 3, 3, -(2**63)),
    ]


def test_quantize_floors_values_and_returns_null_for_non_finite_vectors(spark):
    embeddings = [
        [0.5, -0.0001],
        [float("nan")],
        [float("-inf")],
        [1.0, None],
        None,
        [],
    ]
    df = create_dataframe(
        spark, "embedding array<float>", [(vector,) for vector in embeddings]
    )
    assert [row[0] for row in df.select(quantize("embedding", 1024)).collect()] == [
        [512, -1],
        *[None] * 4,
        [],
    ]


def test_empty_tables(spark):
    empty = documents(spark, [], VECTOR_SCHEMA)
    single_row = documents(spark, [(1, [1])], VECTOR_SCHEMA)
    assert [
        top_k_search(*inputs).count()
        for inputs in (
            (empty, single_row),
            (single_row, empty),
            (single_row, single_row),
        )
    ] == [0, 0, 0]

"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
import random
from fractions import Fraction

import pytest

from ridelake.llm.jaccard import drop_near_duplicates, jaccard_components, jaccard_edges
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_words, words_of
from tests.support import sort_rows, collect_sorted_rows


def shingles(text, n):
    words = [word.encode().lower() for word in words_of(text)]
    return frozenset(
        tuple(words[start : start + n])
        for start in range(max(len(words) - n + 1, bool(words)))
    )


def brute_force_links(rows, n, threshold):
    min_doc_ids = {}
    for doc_id, text in rows:
        if doc_id is not None and (shingle_set := shingles(text, n)):
            min_doc_ids[shingle_set] = min(doc_id, min_doc_ids.get(shingle_set, doc_id))
    edges = []
    for left, right in itertools.combinations(min_doc_ids, 2):
        overlap = len(left & right)
        if (
            similarity := Fraction(overlap, len(left) + len(right) - overlap)
        ) >= Fraction(str(threshold)):
            edges.append((left, right, similarity))
    return min_doc_ids, edges


def brute_force(rows, n, threshold):
    min_doc_ids, edges = brute_force_links(rows, n, threshold)
    component_ids = dict(min_doc_ids)
    while any(component_ids[left] != component_ids[right] for left, right, _ in edges):
        for left, right, _ in edges:
            component_ids[left] = component_ids[right] = min(
                component_ids[left], component_ids[right]
            )
    return sort_rows(
        (
            doc_id,
            len(shingle_set),
            *(
                (component_ids[shingle_set], min_doc_ids[shingle_set])
                if shingle_set and doc_id is not None
                else [doc_id] * 2
            ),
        )
        for doc_id, shingle_set in (
            (doc_id, shingles(text, n)) for doc_id, text in rows
        )
    )


def make_near_duplicate_corpus(seed):
    """Generate clusters of edited copies near the threshold, a chain of prefixes, and texts sharing a passage."""
    rng, texts = random.Random(seed), []
    for cluster_size in (2, 2, 3, 5, 120):
        original = random_words(rng, rng.randint(40, 160))
        for _ in range(cluster_size):
            variant = list(original)
            for _ in range(rng.randint(0, 5)):
                position = rng.randrange(len(variant))
                variant[position : position + rng.randint(0, 2)] = random_words(
                    rng, rng.randint(0, 2), 3
                )
            texts.append(variant)
    chain_words = random_words(rng, 300)
    shared_passage = random_words(rng, 60)
    texts += [chain_words[:length] for length in range(20, 300, 4)]
    texts += [shared_passage + random_words(rng, rng.randint(0, 20)) for _ in range(40)]
    texts += [random_words(rng, rng.randint(1, 8), 2) for _ in range(60)]
    rng.shuffle(texts)
    return [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]


@pytest.mark.parametrize("n, threshold, fragments", [(3, 0.9, 8), (5, 0.8, 3)])
def test_components_match_brute_force(spark, n, threshold, fragments):
    rows = make_near_duplicate_corpus(n)
    rows += [
        *EDGE_CASE_ROWS,
        (9010, "ONE"),
        (9011, "É"),
        (9012, "é"),
        (None, rows[0][1]),
        (9013, rows[1][1]),
        (9013, rows[2][1]),
    ]
    components_df = jaccard_components(documents(spark, rows), n, threshold, fragments)
    assert collect_sorted_rows(components_df) == brute_force(rows, n, threshold)


@pytest.mark.parametrize("n, threshold, length", [(3, 0.9, 65), (5, 0.8, 49)])
def test_components_include_edges_with_minimum_overlap(spark, n, threshold, length):
    """Each text has a borderline near-duplicate and a closer one, and the two copies do not match each other."""
    rows, expected = [], []
    for group in range(600):
        words = [f"g{group}w{position}" for position in range(length)]
        texts = (
            words,
            [*words[:30], f"g{group}middle", *words[31:]],
            [*words[:-1], f"g{group}last"],
        )
        group_rows = [(3 * group + i, " ".join(text)) for i, text in enumerate(texts)]
        rows += group_rows
        # Groups have disjoint vocabularies, so the expected result can be computed per group.
        expected += brute_force(group_rows, n, threshold)
    assert len({component_id for _, _, component_id, _ in expected}) == 600
    docs_df = documents(spark, rows)
    assert collect_sorted_rows(jaccard_components(docs_df, n, threshold)) == sort_rows(
        expected
    )
    assert drop_near_duplicates(docs_df, n, threshold).count() == 600


def test_edges_match_brute_force_and_threshold_is_inclusive(spark):
    rows = [
        *make_near_duplicate_corpus(1),
        (1000, "a b c d e f g h i j k l"),
        (1001, "a b c d e f g h i j k"),
    ]
    min_doc_ids, edges = brute_force_links(rows, 3, 0.9)
    expected = [
        (*sorted([min_doc_ids[left], min_doc_ids[right]]), float(similarity))
        for left, right, similarity in edges
    ]
    assert (1000, 1001, 0.9) in expected
    assert collect_sorted_rows(
        jaccard_edges(documents(spark, rows), 3, 0.9)
    ) == sort_rows(expected)


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    text = " ".join(random_words(random.Random(0), 100))
    docs_df = documents(
        spark,
        [
            (3, text),
            (2, f"{text} more"),
            (2, f"{text} more"),
            (4, None),
            (5, None),
            (None, text),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [(2,), (4,), (5,), (None,)]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(documents(spark, [])).collect() == []

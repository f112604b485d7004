"""Test the FM-index against naive search, and passage deduplication against a brute-force n-gram lookup."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ridelake.llm.arrays import lengths_to_offsets
from ridelake.llm.fm_index import FMIndex
from ridelake.llm.substrings import remove_repeated_passages
from tests import support
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    random_words,
    words_of,
)
from tests.support import sort_rows, collect_sorted_rows


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.lists(st.integers(0, 3), min_size=1, max_size=70), st.integers(0, 4)
        ),
        min_size=1,
        max_size=6,
    ),
    st.lists(st.integers(0, 9), max_size=20),
    st.integers(0, 5),
)
def test_matching_statistics_match_naive_search(passages_with_ids, query, query_doc_id):
    passages, doc_ids = zip(*passages_with_ids)
    index = FMIndex(
        np.concatenate(passages),
        lengths_to_offsets(np.array(list(map(len, passages)))),
        np.array(doc_ids),
    )
    query = [*passages[0][:9], *query]
    candidates = [
        bytes(passage) for passage, doc_id in passages_with_ids if doc_id < query_doc_id
    ]
    ends = np.arange(len(query) + 1)
    expected = [
        max(
            end - start
            for start in range(end + 1)
            if any(bytes(query[start:end]) in text for text in [b"", *candidates])
        )
        for end in ends
    ]
    actual = index.matching_statistics(
        np.array(query), np.zeros_like(ends), ends, np.full_like(ends, query_doc_id)
    )
    assert actual.tolist() == expected


def brute_force(rows, min_words):
    def enumerate_ngrams(words):
        return enumerate(zip(*(words[offset:] for offset in range(min_words))))

    min_doc_id_by_ngram = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for _, ngram in enumerate_ngrams(words_of(text)):
            min_doc_id_by_ngram.setdefault(ngram, doc_id)
    results = []
    for doc_id, text in rows:
        words = words_of(text)
        starts = [
            start
            for start, ngram in enumerate_ngrams(words)
            if doc_id is not None and min_doc_id_by_ngram[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(min_words)
        }
        deduplicated_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        results.append((doc_id, deduplicated_text, len(words), len(removed_positions)))
    return sort_rows(results)


def make_overlapping_corpus():
    rng = random.Random(1)
    texts = [random_words(rng, 200)]
    for _ in range(150):
        words = []
        for _ in range(rng.randint(1, 4)):
            start = rng.randrange(len(source := rng.choice(texts[:5])) + 1)
            words += source[
                start : start + rng.choice([6, 12, 13, 14, 60])
            ] + random_words(rng, rng.randint(0, 9))
        texts.append(words)
    texts += (
        [random_words(rng, 300, 2) for _ in range(8)]
        + [["same"] * 200] * 3
        + [texts[1]] * 30
    )
    rng.shuffle(texts)
    return [
        (doc_id, rng.choice([" ", " ", "\n", " \t"]).join(words))
        for doc_id, words in enumerate(texts)
    ]


@pytest.mark.parametrize(
    "min_words, hot_passages, shard_rows",
    [(13, 4096, 10_000), (13, 20, 23), (1, 50, 10_000)],
)
def test_passage_deduplication_matches_brute_force(
    spark, min_words, hot_passages, shard_rows
):
    rows = make_overlapping_corpus()
    rows += [
        *EDGE_CASE_ROWS,
        (9010, LONG_TEXT[-300:]),
        (None, rows[0][1]),
        (0, rows[0][1]),
        (7, rows[3][1]),
    ]
    with support.settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(shard_rows)}
    ):
        deduplicated = remove_repeated_passages(
            documents(spark, rows), min_words, hot_passages
        )
    assert collect_sorted_rows(
        deduplicated, "doc_id", "text", "n_words", "n_removed"
    ) == brute_force(rows, min_words)


def test_merges_overlapping_repeats_into_one_interval(spark):
    docs = documents(spark, [(1, "a b c"), (2, "b c d"), (3, "x a b c d y a b c")])
    removed = {
        row.doc_id: list(map(tuple, row.removed))
        for row in remove_repeated_passages(docs, 3).collect()
    }
    assert removed == {1: [], 2: [], 3: [(1, 5), (6, 9)]}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []

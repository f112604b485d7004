"""Test greedy string tiling against a reference implementation, and decontamination against all-pairs tiling."""

import itertools
import random
import re
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ridelake.llm import tiling
from ridelake.llm.arrays import mix64
from ridelake.llm.tiling import (
    find_benchmark_matches,
    contamination_report,
    drop_contaminated,
    greedy_string_tiling,
    build_seed_index,
)
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, documents, random_words
from tests.support import create_dataframe, sort_rows, collect_sorted_rows

ITEM_SCHEMA = "item_id long, text string"


def reference_greedy_tiling(item, doc, min_match):
    item, doc, tiles = list(item), list(doc), []
    while True:
        best = (0, 0, 0)
        for i, j in itertools.product(range(len(item)), range(len(doc))):
            length = 0
            while (
                i + length < len(item)
                and j + length < len(doc)
                and item[i + length] == doc[j + length]
            ):
                length += 1
            best = max(best, (length, -i, -j)) if length else best
        length, i, j = map(abs, best)
        if length < min_match:
            return tiles
        tiles.append((i, j, length))
        item[i : i + length], doc[j : j + length] = [-1] * length, [-2] * length


def assert_matches_all_pairs_tiling(spark, texts, items):
    expected = [
        (doc_id, item_id, coverage)
        for (doc_id, words), (item_id, item) in itertools.product(
            enumerate(texts), enumerate(items)
        )
        if (
            coverage := sum(tile[2] for tile in reference_greedy_tiling(item, words, 4))
            / len(item)
        )
        >= 0.5
    ]
    docs, benchmark = (
        list(enumerate(map(" ".join, word_lists))) for word_lists in (texts, items)
    )
    matches = find_benchmark_matches(
        documents(spark, docs), documents(spark, benchmark, ITEM_SCHEMA)
    )
    assert len(expected) > 15
    assert collect_sorted_rows(matches, "doc_id", "item_id", "coverage") == sort_rows(
        expected
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(0, 2), max_size=50),
    st.lists(st.integers(0, 2), max_size=30),
    st.integers(0, 50),
    st.integers(1, 5),
)
def test_tiling_matches_reference_implementation(item, filler, split_index, min_match):
    doc = item[split_index:] + filler + item[: split_index // 2]
    word_hashes = [mix64(np.array(words, np.uint64) + 1) for words in (item, doc)]
    assert greedy_string_tiling(*word_hashes, min_match) == reference_greedy_tiling(
        item, doc, min_match
    )


def test_seed_join_finds_all_matches(spark):
    rng = random.Random(0)
    items = [random_words(rng, rng.randint(8, 24), 12) for _ in range(6)]
    texts = []
    for _ in range(80):
        item, words = rng.choice(items), []
        for _ in range(rng.randint(0, 4)):
            start = rng.randrange(len(item))
            words += item[start : start + rng.randint(3, 9)] + random_words(rng, 2)
        texts.append(words)
    assert_matches_all_pairs_tiling(spark, texts, items)


def test_shared_prompt_counts_towards_coverage(spark):
    rng = random.Random(1)
    prompt = random_words(rng, 9)
    suffix = random_words(rng, 4)
    questions = [random_words(rng, length) for length in range(2, 42)]
    items = [
        prompt + question + suffix * (i % 2) for i, question in enumerate(questions)
    ]
    texts = [
        question[: rng.randint(3, 12)] + ["gap"] + prompt[rng.randint(0, 4) :]
        for question in questions
    ]
    assert_matches_all_pairs_tiling(
        spark, [*texts, prompt, suffix + prompt, *questions[::4]], items
    )


def test_shared_prompt_is_excluded_from_join_keys(spark):
    prompt_seeds = [-1, -2, -3, -4, -5]
    rows = [
        (item_no, [0] * 20, [*prompt_seeds, *range(12 * item_no, 12 * item_no + 12)])
        for item_no in range(50)
    ]
    index = build_seed_index(
        create_dataframe(
            spark, "item_no long, words array<long>, seeds array<long>", rows
        ),
        4,
        0.5,
    )
    assert collect_sorted_rows(index, "key", "conceded") == sort_rows(
        (key, 8) for key in range(600)
    )


def test_detects_reordered_and_reformatted_items_among_edge_case_rows(spark):
    item = "Which river flows through the old town? It is the one that rises in the hills. Ask the ferry man."
    reordered = " filler ".join(reversed(re.split(r"[?.] ", item))).upper()
    rows = [
        (1, reordered),
        (2, f"{LONG_TEXT} {item}"),
        (3, "Which river flows through"),
        (None, item),
        *[(4, item)] * 2,
    ]
    docs = documents(spark, [*rows, *EDGE_CASE_ROWS])
    benchmark = documents(
        spark,
        [(8, item), (7, item), (7, item), (9, None), (10, "row"), (None, "")],
        ITEM_SCHEMA,
    )

    report = contamination_report(docs, benchmark)
    assert report.count() == docs.count()
    assert collect_sorted_rows(
        report.filter("contaminated"),
        "doc_id",
        "n_items",
        "item_id",
        "coverage",
        "n_tiles",
    ) == [
        (1, 2, 7, 1.0, 3),
        (2, 2, 7, 1.0, 1),
        (4, 2, 7, 1.0, 1),
        (4, 2, 7, 1.0, 1),
        (None, 2, 7, 1.0, 1),
    ]
    decontaminated = drop_contaminated(docs, benchmark)
    assert decontaminated.columns == docs.columns
    assert collect_sorted_rows(decontaminated, "doc_id", "text") == sort_rows(
        [rows[2], *EDGE_CASE_ROWS]
    )


@pytest.mark.parametrize(
    "rows, items", [([], [(1, "a b c d")]), ([(1, "a b c d")], [])]
)
def test_empty_tables(spark, rows, items):
    report = contamination_report(
        documents(spark, rows), documents(spark, items, ITEM_SCHEMA)
    )
    assert collect_sorted_rows(report) == [(1, False, 0, None, 0.0, 0)] * len(rows)


def test_detects_short_items_and_items_without_spaces(spark):
    rng = random.Random(2)
    han, han_filler = (
        "".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(size))
        for size in (40, 500)
    )
    thai, thai_filler = (
        "".join(chr(0x0E01 + rng.randrange(9)) for _ in range(size))
        for size in (60, 20_000)
    )
    expected_item_by_text = {
        "What is photosynthesis?": 1,
        "She asked: what is Photosynthesis, and why does it matter?": 1,
        "Photosynthesis is what plants do, and yes indeed it matters.": None,
        "Yes, indeed!": 2,
        han: 3,
        f"{han_filler}{han[20:]}。{han_filler}{han[:20]}": 3,
        han_filler: None,
        thai_filler + thai: 4,
        thai_filler: None,
    }
    benchmark = documents(
        spark,
        [(1, "What is photosynthesis?"), (2, "yes indeed"), (3, han), (4, thai)],
        ITEM_SCHEMA,
    )
    report = contamination_report(
        documents(spark, list(enumerate(expected_item_by_text))), benchmark
    )
    assert collect_sorted_rows(report, "doc_id", "item_id") == list(
        enumerate(expected_item_by_text.values())
    )


def test_document_matching_many_items_is_tiled_in_groups(spark):
    items = [
        [f"item{item_id}word{position}" for position in range(30)]
        for item_id in range(600)
    ]
    docs = documents(
        spark, [(1, " ".join(word for item in items for word in item[10:] + item[:10]))]
    )
    with mock.patch.object(tiling, "_ITEM_WORDS_PER_GROUP", 5000):
        matches = find_benchmark_matches(
            docs, documents(spark, list(enumerate(map(" ".join, items))), ITEM_SCHEMA)
        )
    expected = [
        (item_id, [(10, 30 * item_id, 20), (0, 30 * item_id + 20, 10)])
        for item_id in range(600)
    ]
    assert collect_sorted_rows(matches, "item_id", "tiles") == sort_rows(expected)

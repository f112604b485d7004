"""Test ordinal toxicity regression on held-out texts, using synthetic nonsense words as toxic terms."""

import dataclasses
import math
import random
import string

import numpy as np
import pyarrow as pa
import pytest

from ridelake.llm.ordinal import loss_and_gradients
from ridelake.llm.toxicity import (
    PASSAGE_WORDS,
    FeatureOccurrences,
    grade_toxicity,
    train_severity_model,
)
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, documents, random_words
from tests.support import collect_sorted_rows

LABEL_SCHEMA = "doc_id long, grade int"
STEMS = {1: "blurg", 2: "snarf", 5: "grokk"}


def make_graded_texts(seed, count):
    """Generate labelled texts whose toxic terms combine a grade-specific stem with a random suffix."""
    rng, rows = random.Random(seed), []
    for doc_id, grade in enumerate(rng.choices([0, *STEMS], [6, 2, 1, 1], k=count)):
        words = random_words(rng, 40) + [
            f"{STEMS[grade]}0{rng.randrange(10**5):05}" for _ in range(2) if grade
        ]
        rows.append((doc_id, " ".join(rng.sample(words, len(words))), grade))
    return rows


def train(spark, rows, **options):
    docs = [row[:2] for row in rows]
    labels = [row[::2] for row in rows]
    return train_severity_model(
        documents(spark, docs), documents(spark, labels, LABEL_SCHEMA), **options
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = make_graded_texts(0, 1200)
    return train(
        spark,
        [
            *rows,
            *rows[:9],
            (None, "x", 5),
            (2000, None, 5),
            (2001, "y", None),
            (2002, "", 0),
        ],
        max_examples=1000,
    )


def test_predicts_grades_for_held_out_texts(spark, model):
    rows = make_graded_texts(1, 300)
    predictions = (
        grade_toxicity(documents(spark, [row[:2] for row in rows]), model)
        .orderBy("doc_id")
        .collect()
    )
    labels = np.array([row[2] for row in rows])
    assert (
        model.grades.tolist() == [0, 1, 2, 5] and (np.diff(model.thresholds) > 0).all()
    )
    assert np.mean([row.grade for row in predictions] == labels) > 0.98
    assert np.abs([row.expected_severity for row in predictions] - labels).mean() < 0.1
    assert [row.toxic for row in predictions] == [row.grade > 0 for row in predictions]


def test_edge_cases_are_non_toxic_and_padding_does_not_mask_toxicity(spark, model):
    predictions = grade_toxicity(
        documents(spark, [*EDGE_CASE_ROWS, (1, f"{LONG_TEXT} GROKK01, grokk02!")]),
        model,
    )
    assert predictions.count() == len(EDGE_CASE_ROWS) + 1
    assert collect_sorted_rows(predictions.filter("toxic"), "doc_id", "grade") == [
        (1, 5)
    ]


def test_training_is_robust_to_large_near_duplicate_cluster(spark):
    shared_text = " ".join(f"{i}rant" for i in range(600))
    near_duplicates = [
        (5000 + i, f"{shared_text} grokk01 grokk02 copy{i}", 5) for i in range(400)
    ]
    trained_model = train(spark, [*make_graded_texts(0, 800), *near_duplicates])
    rows = make_graded_texts(1, 200)
    predictions = (
        grade_toxicity(documents(spark, [row[:2] for row in rows]), trained_model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.toxic for row in predictions] == [grade > 0 for *_, grade in rows]


def test_splits_binary_labels_into_severity_grades_by_score(spark):
    rng = random.Random(2)
    toxic_term_counts = rng.choices(
        [0, 1, 2, 3, 5, 8, 20], [18, 1, 1, 1, 1, 1, 1], k=900
    )
    rows = [
        (i, " ".join(random_words(rng, 30) + ["blurg"] * n), min(n, 1))
        for i, n in enumerate(toxic_term_counts)
    ]
    trained_model = train(spark, rows, split_top_grade=3)
    predictions = grade_toxicity(
        documents(spark, [(n, "blurg " * n) for n in (0, 1, 4, 30)]), trained_model
    ).orderBy("doc_id")
    assert [row.grade for row in predictions.collect()] == [0, 1, 2, 3]


@pytest.mark.parametrize(
    "rows, grade", [([], 0), ([(1, "same", 1), (2, "same", 3)], 3)]
)
def test_predictions_are_constant_with_fewer_than_two_grades(spark, rows, grade):
    constant_model = train(spark, rows)
    assert collect_sorted_rows(
        grade_toxicity(documents(spark, [(1, "any")]), constant_model)
    ) == [(1, grade, grade, 0.0, False)]
    assert grade_toxicity(documents(spark, []), constant_model).collect() == []


def test_learns_thousands_of_terms_from_ten_examples_each_without_length_bias(spark):
    rng = random.Random(3)
    toxic_terms = [
        "".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(2000)
    ]

    def make_rows(count):
        texts = (
            [*random_words(rng, 20), *rng.sample(toxic_terms, doc_id % 2)]
            for doc_id in range(count)
        )
        return [
            (doc_id, " ".join(rng.sample(words, len(words))), doc_id % 2)
            for doc_id, words in enumerate(texts)
        ]

    trained_model = train(spark, make_rows(40_000))
    held_out = [text for _, text, _ in make_rows(6000)]
    is_toxic = trained_model.exceedance(pa.array(held_out))[:, 0] > 0.5
    assert is_toxic[1::2].mean() > 0.95 and is_toxic[::2].mean() < 0.01
    clean_text = " ".join(held_out[::2])
    assert (
        trained_model.exceedance(
            pa.array([clean_text, f"{clean_text} {held_out[1]} {clean_text}"])
        )
        > 0.5
    ).tolist() == [[False], [True]]


def max_passage_score(position_weights):
    return max(
        sum(
            weight
            for pos, weight in position_weights
            if 0 <= pos - start < PASSAGE_WORDS
        )
        for start in range(400)
    )


def grade_probabilities(score, thresholds):
    return np.diff(
        [0, *(1 / (1 + math.exp(score - threshold)) for threshold in thresholds), 1]
    )


def test_likelihood_and_gradient_match_brute_force():
    rng = np.random.default_rng(0)
    thresholds = np.array([1.0, 2.5, 4.0])
    texts = [
        sorted(zip(rng.integers(0, 400, size), rng.integers(0, 6, size)))
        for size in (0, 1, 9, 20, 0, 30)
    ]
    weights = rng.random(6)
    levels = np.array([0, 1, 2, 3, 1, 2])

    def reference_loss(weights, thresholds):
        scores = (
            max_passage_score([(pos, weights[feature]) for pos, feature in text])
            for text in texts
        )
        return -sum(
            math.log(grade_probabilities(score, thresholds)[level])
            for score, level in zip(scores, levels)
        )

    positions, feature_ids = np.array([entry for text in texts for entry in text]).T
    occurrences = FeatureOccurrences(
        feature_ids, positions, np.cumsum([0, *map(len, texts)])
    )
    scores, weight_grad = occurrences.scores_and_gradient(weights, thresholds, levels)
    loss, _, threshold_grad = loss_and_gradients(scores, levels, thresholds)
    assert loss == pytest.approx(reference_loss(weights, thresholds))
    numerical_grad = [
        (reference_loss(weights + delta[:6], thresholds + delta[6:]) - loss) / 1e-6
        for delta in np.eye(9) * 1e-6
    ]
    assert [*weight_grad, *threshold_grad] == pytest.approx(numerical_grad, abs=1e-4)


def test_expected_severity_matches_brute_force_and_ties_resolve_to_lower_grade(
    spark, model
):
    text = f"snarf01 {'calm ' * 70} blurg01 snarf02 {'calm ' * 70} blurg02"
    occurrences = model.features.find(pa.array([text]))
    score = max_passage_score(
        list(zip(occurrences.word, model.weights[occurrences.feature]))
    )
    (prediction,) = grade_toxicity(documents(spark, [(1, text)]), model).collect()
    assert prediction.expected_severity == pytest.approx(
        grade_probabilities(score, model.thresholds) @ model.grades
    )
    boundary_model = dataclasses.replace(model, thresholds=np.array([0.0, 1, 2]))
    assert collect_sorted_rows(
        grade_toxicity(documents(spark, [(1, "")]), boundary_model),
        "grade",
        "p_toxic",
        "toxic",
    ) == [(0, 0.5, False)]

"""Tests for the masked language model: gradients, probability normalisation, training and scoring."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ridelake.llm.pseudo_likelihood import score_pseudo_likelihood, train_masked_model
from ridelake.llm.text import Words
from ridelake.llm.window_network import NetworkShape, WindowNetwork
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_words, words_of
from tests.support import sort_rows, collect_sorted_rows

SMALL_NETWORK_SHAPE = NetworkShape(groups=4, reach=2, embedding=3, hidden=5)


def random_network():
    n_weights = len(
        WindowNetwork.from_counts(SMALL_NETWORK_SHAPE, np.ones(16), 0).weights
    )
    return WindowNetwork(
        SMALL_NETWORK_SHAPE, np.random.default_rng(0).normal(0, 0.5, n_weights)
    )


@pytest.mark.parametrize("sharpness", [1, 2000])
def test_probabilities_sum_to_one(sharpness):
    contexts = np.tile([1, 16, 3, 0], (16, 1))
    network = random_network()
    SMALL_NETWORK_SHAPE.split(network.weights)["member"] *= sharpness
    assert np.exp(
        network.log_probabilities(contexts, np.arange(16)[::-1])
    ).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences():
    network = random_network()
    rng = np.random.default_rng(1)
    contexts = rng.integers(0, 17, (30, 4))
    targets = rng.integers(0, 16, 30)
    gradient = np.empty_like(network.weights)
    network.log_probabilities(contexts, targets, gradient)

    def compute_loss(weights):
        return (
            -WindowNetwork(SMALL_NETWORK_SHAPE, weights)
            .log_probabilities(contexts, targets)
            .mean()
        )

    perturbations = np.eye(len(gradient)) * 1e-6
    numerical_gradient = [
        (compute_loss(network.weights + delta) - compute_loss(network.weights - delta))
        / 2e-6
        for delta in perturbations
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)


@pytest.mark.parametrize("listed_words", [40, 1 << 19])
def test_untrained_model_matches_unigram_likelihood(spark, listed_words):
    rng = random.Random(0)
    rows = [
        *(
            (doc_id, " ".join(random_words(rng, 80, 5 + doc_id * 10)))
            for doc_id in range(40)
        ),
        *EDGE_CASE_ROWS,
    ]
    docs_df = documents(spark, rows)
    scored_df = score_pseudo_likelihood(
        docs_df,
        train_masked_model(
            docs_df, SMALL_NETWORK_SHAPE, averagings=0, listed_words=listed_words
        ),
    )
    word_counts = Counter(word for _, text in rows for word in words_of(text))
    total_words = word_counts.total()
    expected = sort_rows(
        (
            doc_id,
            len(words_of(text)),
            sum(math.log(word_counts[word] / total_words) for word in words_of(text)),
        )
        for doc_id, text in rows
    )
    assert collect_sorted_rows(scored_df, "doc_id", "n_words", "log_likelihood") == [
        (doc_id, n_words, pytest.approx(log_likelihood, rel=1e-5))
        for doc_id, n_words, log_likelihood in expected
    ]
    assert (
        collect_sorted_rows(scored_df.filter("pseudo_perplexity IS NULL"), "n_words")
        == [(0,)] * 4
    )


def test_held_out_text_has_lower_perplexity_than_shuffled_text(spark):
    rng = random.Random(0)

    def generate_word_pairs():
        """Generate pairs whose first word is predictable only from right context and second only from left context."""
        return [
            f"{prefix}{pair_id}"
            for pair_id in rng.choices(range(25), k=150)
            for prefix in ("open", "close")
        ]

    docs_df = documents(
        spark, [(doc_id, " ".join(generate_word_pairs())) for doc_id in range(6000)]
    )
    model = train_masked_model(docs_df, NetworkShape(groups=8), mask_rate=1.0)
    words = generate_word_pairs()
    held_out_df = documents(
        spark,
        [
            (1, " ".join(words)),
            (2, " ".join(rng.sample(words, len(words)))),
            (3, "unseen"),
        ],
    )
    (_, ordered_perplexity), (_, shuffled_perplexity), (_, unseen_perplexity) = (
        collect_sorted_rows(
            score_pseudo_likelihood(held_out_df, model), "doc_id", "pseudo_perplexity"
        )
    )
    # With one-sided context, every second word would have probability 1/25, giving a perplexity of 5.
    assert (
        ordered_perplexity < 1.5
        and shuffled_perplexity > 50
        and math.isfinite(unseen_perplexity)
    )


@pytest.mark.parametrize("listed_words", [70, 1 << 19])
def test_rare_words_without_dedicated_ids_are_scored_using_context(spark, listed_words):
    rng = random.Random(0)
    frequent_word_texts = [" ".join(random_words(rng, 300, 70)) for _ in range(1500)]
    rare_word_texts = [f"open{pair_id} close{pair_id}" for pair_id in range(4)] * 4000
    docs_df = documents(spark, list(enumerate(frequent_word_texts + rare_word_texts)))
    model = train_masked_model(
        docs_df, NetworkShape(groups=8), mask_rate=1.0, listed_words=listed_words
    )
    held_out_df = documents(spark, [(1, "open0 close0"), (2, "close0 open0")])
    (_, ordered_score), (_, swapped_score) = collect_sorted_rows(
        score_pseudo_likelihood(held_out_df, model), "doc_id", "log_likelihood"
    )
    assert ordered_score > swapped_score + 1


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert (
        score_pseudo_likelihood(
            docs_df, train_masked_model(docs_df, SMALL_NETWORK_SHAPE)
        ).collect()
        == []
    )


def reference_pseudo_likelihood(model, word_counts, text):
    shape = model.network.shape
    layers = model.network.shape.split(model.network.weights.astype(float))
    hashes = Words(pa.array([" ".join(word_counts)])).hashes()
    word_to_id = dict(
        zip(word_counts, model.vocabulary.ids(hashes, model.vocabulary.places(hashes)))
    )
    padding = [shape.vocabulary] * shape.reach
    ids = [*padding, *map(word_to_id.get, text.split()), *padding]
    log_likelihood = 0
    for position, word in enumerate(text.split(), start=shape.reach):
        context_ids = (
            ids[position - shape.reach : position]
            + ids[position + 1 : position + 1 + shape.reach]
        )
        hidden = np.tanh(
            layers["hidden"] @ layers["embeddings"][context_ids].ravel()
            + layers["hidden_bias"][:, 0]
        )
        group, member = divmod(ids[position], shape.groups)
        group_scores = np.exp(layers["group"] @ hidden + layers["group_bias"][:, 0])
        member_scores = np.exp(
            layers["member"][group] @ hidden + layers["member_bias"][group, :, 0]
        )
        prob_in_class = word_counts[word] / sum(
            word_counts[other]
            for other in word_counts
            if word_to_id[other] == ids[position]
        )
        log_likelihood += math.log(
            group_scores[group]
            / group_scores.sum()
            * member_scores[member]
            / member_scores.sum()
            * prob_in_class
        )
    return log_likelihood


def test_trained_scores_match_reference_regardless_of_partitioning(spark):
    rng = random.Random(1)
    texts = [
        " ".join(
            f"open{pair_id} close{pair_id}" for pair_id in rng.choices(range(30), k=100)
        )
        for _ in range(3000)
    ]
    docs_df = documents(spark, list(enumerate(texts)))
    word_counts = Counter(" ".join(texts).split())
    few_partitions_model, many_partitions_model = (
        train_masked_model(
            docs_df.repartition(n_partitions), NetworkShape(groups=6), 1.0
        )
        for n_partitions in (2, 24)
    )
    actual = collect_sorted_rows(
        score_pseudo_likelihood(docs_df.filter("doc_id < 3"), many_partitions_model),
        "doc_id",
        "log_likelihood",
    )
    assert actual == [
        (
            doc_id,
            pytest.approx(
                reference_pseudo_likelihood(
                    few_partitions_model, word_counts, texts[doc_id]
                ),
                rel=1e-4,
            ),
        )
        for doc_id in range(3)
    ]
    unigram_baseline = 200 * math.log(1 / 60)
    assert all(log_likelihood > unigram_baseline + 200 for _, log_likelihood in actual)

"""Grade toxicity with cumulative-link ordinal regression on sparse text features.

Each text has one latent score. All grades share the same weights and differ only in their ordered thresholds.

Features are words and their prefixes of four to nine bytes, which capture inflections. The score is the maximum
weighted feature sum over a fixed-length sliding window of words. Weights are non-negative, so benign content can
neither mask abuse nor accumulate into a toxic score in a long text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.arrays import (
    bytes_array,
    flatten_bytes,
    owners,
    ranges,
    run_start_mask,
    sorted_unique_per_list,
)
from ridelake.llm.ordinal import calibrate, exceedance, loss_and_gradients
from ridelake.llm.summaries import Batches, share
from ridelake.llm.text import UNSPACED_SCRIPTS, normalize_words, folding_table, sliced
from ridelake.operators.bounded import broadcast_if_small
from ridelake.scratch import Materialize, scratch_tables

PASSAGE_WORDS = 64

_STEM_BYTES = range(4, 10)
_FEATURES_PER_WORD = 1 + len(_STEM_BYTES)
# L1 penalty, in log-likelihood per unit of weight. It drives the weights of spurious features to zero.
_WEIGHT_PENALTY = 0.5
_TRAINING_PASSES = 50
_ENTRIES_PER_TASK = 2_000_000
_MAX_TRAINING_TASKS = 32

# Maps (weights, thresholds, example levels) to (example scores, gradient with respect to the weights).
_TrainingPass = Callable[
    [np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]
]


class FeatureOccurrences(NamedTuple):
    """Feature occurrences in CSR layout: text ``t`` spans ``offsets[t]:offsets[t + 1]``, sorted by ``word``."""

    feature: np.ndarray
    word: np.ndarray
    offsets: np.ndarray

    def worst_passages(
        self, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the score, start index and entry count of each text's highest-scoring window."""
        text_indices = owners(self.offsets)
        positions = (text_indices << 32) + self.word
        window_ends = np.searchsorted(positions, positions + PASSAGE_WORDS)
        prefix_sums = np.cumulative_sum(
            weights[self.feature], dtype=np.float64, include_initial=True
        )
        window_sums = prefix_sums[window_ends] - prefix_sums[:-1]
        scores, starts, lengths = np.zeros(len(self.offsets) - 1), *np.zeros(
            (2, len(self.offsets) - 1), np.int64
        )
        np.maximum.at(scores, text_indices, window_sums)
        argmax = np.flatnonzero(window_sums == scores[text_indices])
        argmax = argmax[run_start_mask(text_indices[argmax])]
        starts[text_indices[argmax]], lengths[text_indices[argmax]] = (
            argmax,
            window_ends[argmax] - argmax,
        )
        return scores, starts, lengths

    def scores_and_gradient(
        self, weights: np.ndarray, thresholds: np.ndarray, levels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the text scores and the gradient of the negative log-likelihood with respect to the weights."""
        scores, starts, lengths = self.worst_passages(weights)
        _, score_grad, _ = loss_and_gradients(scores, levels, thresholds)
        return scores, np.bincount(
            self.feature[ranges(starts, lengths)],
            np.repeat(score_grad, lengths),
            len(weights),
        )


class FeatureIndex:
    """Lookup from feature hash to feature id, which is the position in ``hashes``."""

    def __init__(self, hashes: np.ndarray, fold_table: np.ndarray) -> None:
        self.index = pd.Index(hashes)
        self.table = fold_table

    def find(self, texts: pa.Array) -> FeatureOccurrences:
        hashes, offsets = _feature_hashes(texts, self.table)
        feature_ids = self.index.get_indexer(hashes)
        match_indices = np.flatnonzero(feature_ids >= 0)
        entry_offsets = np.searchsorted(match_indices, offsets)
        positions = (
            match_indices - offsets[owners(entry_offsets)]
        ) // _FEATURES_PER_WORD
        return FeatureOccurrences(
            feature_ids[match_indices].astype(np.int32),
            positions.astype(np.int32),
            entry_offsets,
        )


@dataclass(frozen=True)
class SeverityModel:
    """Fitted model: ascending ``grades``, the ``thresholds`` between them and the features with non-zero weights."""

    features: FeatureIndex
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def exceedance(self, texts: pa.Array) -> np.ndarray:
        """Return each text's probability of exceeding each threshold."""
        return exceedance(
            self.features.find(texts).worst_passages(self.weights)[0], self.thresholds
        )


def train_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 40_000,
    split_top_grade: int = 1,
) -> SeverityModel:
    """Fit a model to the texts in ``docs`` and the integer ``grade`` in ``labels``, joined on ``doc_id``.

    At most ``max_examples`` labelled ids are sampled by hash. The number of features is unbounded. The examples
    stay on the executors, which aggregate the gradient in each pass. Rows with a null id, grade or text are dropped.
    Examples are deduplicated by id and by text, keeping the highest grade.

    Binary labels carry no severity information. If ``split_top_grade`` is above 1, the examples in the highest grade
    are scored by an initial fit and split into that many quantile grades, whose thresholds are then fitted.
    """
    fold_table = folding_table("LMN", UNSPACED_SCRIPTS)
    with scratch_tables(docs.sparkSession) as materialize:
        examples_df = _sample_training_examples(docs, labels, max_examples, materialize)
        ids, grades = (
            np.array(sorted(examples_df.select("doc_id", "grade").collect()), np.int64)
            .reshape(-1, 2)
            .T
        )
        if len(set(grades)) < 2:
            return SeverityModel(
                FeatureIndex(ids[:0], fold_table),
                np.empty(0),
                np.empty(0),
                np.append(grades, 0)[:1],
            )
        features = FeatureIndex(
            _select_toxicity_features(examples_df, int(grades.min()), fold_table),
            fold_table,
        )
        run_pass = partial(
            _run_training_pass,
            _store_feature_occurrences(examples_df, features, materialize),
            ids,
        )
        weights, thresholds, grades = _fit_ordinal_model(
            run_pass, len(features.index), grades, split_top_grade
        )
    nonzero = np.flatnonzero(weights)
    return SeverityModel(
        FeatureIndex(features.index[nonzero], fold_table),
        weights[nonzero],
        thresholds,
        np.unique(grades),
    )


def grade_toxicity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Return ``doc_id``, ``expected_severity``, the median ``grade``, ``p_toxic`` and ``toxic`` for each row.

    ``p_toxic`` is the probability of any grade above the lowest, and ``toxic`` is true when it exceeds 0.5. An exact
    tie resolves to the lower grade. Texts are scored in full, without truncation. A null or empty text has no
    features and gets the minimum score. A model trained on a single grade always predicts that grade, and one trained
    on no examples predicts 0. Null ids and duplicate rows are preserved. Other columns are ignored, and empty input
    produces an empty result.
    """
    broadcast_model = share(docs.sparkSession, model)
    grades = model.grades

    def grade_batches(batches: Batches) -> Batches:
        for batch in sliced(batches):
            exceedance_probs = broadcast_model.value.exceedance(batch["text"])
            p_toxic = exceedance_probs.max(axis=1, initial=0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "expected_severity": grades[0] + exceedance_probs @ np.diff(grades),
                    "grade": grades[(exceedance_probs > 0.5).sum(axis=1)].astype(
                        np.int32
                    ),
                    "p_toxic": p_toxic,
                    "toxic": p_toxic > 0.5,
                }
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        grade_batches,
        "doc_id long, expected_severity double, grade int, p_toxic double, toxic boolean",
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, materialize: Materialize
) -> DataFrame:
    labels_by_id = (
        labels.select(F.col("doc_id").cast("long"), F.col("grade").cast("int"))
        .dropna()
        .groupBy("doc_id")
    )
    sample_df = materialize(
        labels_by_id.agg(F.max("grade").alias("grade"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    texts_df = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .dropna()
        .join(broadcast_if_small(sample_df), "doc_id")
    )
    examples_df = materialize(
        texts_df.groupBy("text").agg(
            F.max("grade").alias("grade"), F.min("doc_id").alias("doc_id")
        )
    )
    # Keep one text per id, so that max_examples holds even when ids are not unique.
    min_hash_df = examples_df.groupBy("doc_id").agg(
        F.min(F.xxhash64("text")).alias("text_hash")
    )
    hashed_df = examples_df.withColumn("text_hash", F.xxhash64("text"))
    return hashed_df.join(
        broadcast_if_small(min_hash_df), ["doc_id", "text_hash"]
    ).drop("text_hash")


def _feature_hashes(
    texts: pa.Array, fold_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    words = normalize_words(texts, fold_table)
    hash_arrays = [
        words.hashes(),
        *(words.hashes(size) + np.uint64(size) for size in _STEM_BYTES),
    ]
    return (
        np.stack(hash_arrays, axis=1).ravel().view(np.int64),
        words.offsets * _FEATURES_PER_WORD,
    )


def _select_toxicity_features(
    examples_df: DataFrame, lowest_grade: int, fold_table: np.ndarray
) -> np.ndarray:
    """Select features that occur in at least two toxic examples, at no less than twice their rate in clean ones.

    Any other feature would need a negative weight or would overfit to a single example.
    """

    def count_features(batches: Batches) -> Batches:
        for batch in sliced(batches, max_bytes=2 << 20):
            hashes, offsets = sorted_unique_per_list(
                *_feature_hashes(batch["text"], fold_table)
            )
            codes, uniques = pd.factorize(hashes)
            is_toxic = np.asarray(batch["is_toxic"])[owners(offsets)]
            n_toxic, n_clean = (
                np.bincount(codes[mask], minlength=len(uniques))
                for mask in (is_toxic, ~is_toxic)
            )
            yield pa.record_batch(
                {"feature": uniques, "toxic": n_toxic, "clean": n_clean}
            )

    labelled_df = examples_df.select(
        "text", (F.col("grade") > lowest_grade).alias("is_toxic")
    )
    totals = dict(labelled_df.groupBy("is_toxic").count().collect())
    grouped = labelled_df.mapInArrow(
        count_features, "feature long, toxic long, clean long"
    ).groupBy("feature")
    is_predictive = (F.sum("toxic") > 1) & (
        F.sum("toxic") / totals[True] >= 2 * F.sum("clean") / totals[False]
    )
    return np.sort(
        grouped.agg(is_predictive.alias("speaks"))
        .where("speaks")
        .select("feature")
        .toArrow()["feature"]
    )


def _store_feature_occurrences(
    examples_df: DataFrame, features: FeatureIndex, materialize: Materialize
) -> DataFrame:
    broadcast_features = share(examples_df.sparkSession, features)

    def extract_features(batches: Batches) -> Batches:
        for batch in sliced(batches):
            feature, word, offsets = broadcast_features.value.find(batch["text"])
            columns = [
                batch["doc_id"],
                bytes_array(feature, offsets),
                bytes_array(word, offsets),
                np.diff(offsets),
            ]
            yield pa.record_batch(columns, ["doc_id", "feature", "word", "entries"])

    schema = "doc_id long, feature binary, word binary, entries long"
    occurrences_df = materialize(
        examples_df.select("doc_id", "text").mapInArrow(extract_features, schema)
    )
    n_partitions = (
        1 + occurrences_df.agg(F.sum("entries")).first()[0] // _ENTRIES_PER_TASK
    )
    return occurrences_df.coalesce(min(n_partitions, _MAX_TRAINING_TASKS))


def _run_training_pass(
    stored: DataFrame,
    ids: np.ndarray,
    weights: np.ndarray,
    thresholds: np.ndarray,
    levels: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    def aggregate_partition(batches: Batches) -> Batches:
        scores = np.zeros(len(ids))
        gradient = np.zeros(len(weights))
        for batch in sliced(batches, "feature"):
            (feature, offsets), (word, _) = (
                flatten_bytes(batch[name], np.int32) for name in ("feature", "word")
            )
            rows = np.searchsorted(ids, batch["doc_id"])
            occurrences = FeatureOccurrences(feature, word, offsets)
            scores[rows], batch_gradient = occurrences.scores_and_gradient(
                weights, thresholds, levels[rows]
            )
            gradient += batch_gradient
        indices = np.flatnonzero(combined := np.concatenate([scores, gradient]))
        yield pa.record_batch(
            {
                "cells": [indices.astype(np.int32).tobytes()],
                "sums": [combined[indices].tobytes()],
            }
        )

    total = np.zeros(len(ids) + len(weights))
    for indices, partial_sums in stored.mapInArrow(
        aggregate_partition, "cells binary, sums binary"
    ).collect():
        total[np.frombuffer(indices, np.int32)] += np.frombuffer(partial_sums)
    return total[: len(ids)], total[len(ids) :]


def _fit_ordinal_model(
    run_pass: _TrainingPass, n_features: int, grades: np.ndarray, split_top_grade: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Optimise the penalised likelihood and return the weights, thresholds and example grades after the split.

    Uses Rprop (Riedmiller and Braun, 1993): each weight has its own step size, which grows while its gradient keeps
    the same sign, so rare words are learned as quickly as common ones. The thresholds and the overall scale are
    recalibrated after each pass.
    """
    levels = np.unique(grades, return_inverse=True)[1]
    weights = np.full(n_features, 0.01)
    step_sizes = np.full(n_features, 0.05)
    prev_signs = np.zeros(n_features)
    scores, gradient = run_pass(
        weights, calibrate(np.zeros(len(levels)), levels, 0)[1], levels
    )
    for _ in range(_TRAINING_PASSES):
        scale, thresholds = calibrate(scores, levels, _WEIGHT_PENALTY * weights.sum())
        signs = np.sign(gradient + _WEIGHT_PENALTY)
        signs[(weights == 0) & (signs > 0)] = 0
        sign_agreement = signs * prev_signs
        step_sizes = np.minimum(
            step_sizes
            * np.select([sign_agreement > 0, sign_agreement < 0], [1.2, 0.5], 1),
            1,
        )
        prev_signs = np.where(sign_agreement < 0, 0, signs)
        weights = np.maximum(scale * weights - step_sizes * prev_signs, 0)
        scores, gradient = run_pass(weights, thresholds, levels)

    is_top_grade = grades == grades.max()
    quantiles = np.quantile(
        scores[is_top_grade], np.arange(1, split_top_grade) / split_top_grade
    )
    # The tolerance keeps scores that differ only by rounding error in the same grade.
    grades = grades + is_top_grade * np.searchsorted(quantiles + 1e-6, scores)
    scale, thresholds = calibrate(
        scores,
        np.unique(grades, return_inverse=True)[1],
        _WEIGHT_PENALTY * weights.sum(),
    )
    return scale * weights, thresholds, grades

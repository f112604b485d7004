"""Score documents by masked pseudo-log-likelihood (Salazar et al., 2020) using a model trained on the same corpus.

Each word is masked in turn and predicted from its left and right context by a :mod:`~ridelake.llm.window_network`.
Half of the network's ids are reserved for the most frequent words. All other words are hashed into classes that
use the other half, each with its own embedding and output. A class's probability is split among its words in
proportion to their exact corpus counts, so the prediction is a proper distribution over the full vocabulary.

Words are split on ASCII whitespace, lowercased (A-Z only) and identified by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.arrays import (
    bytes_array,
    flatten_bytes,
    list_array,
    list_sums,
    mix64,
    lengths_to_offsets,
    owners,
)
from ridelake.llm.optimisers import Adam
from ridelake.llm.summaries import Batches, count_keys, share, sum_arrays
from ridelake.llm.text import Words, sliced
from ridelake.llm.window_network import NetworkShape, WindowNetwork
from ridelake.operators.bounded import collect_small
from ridelake.operators.keyed import lookup_join
from ridelake.scratch import materialize, scratch_folder, scratch_tables

_TRAINING_BATCH_SIZE = 2048
_SCORING_BATCH_SIZE = 32_768
_TRAINING_SLICE_BYTES = 4 << 20
_LEARNING_RATE = 0.01
_EXAMPLES_PER_SHARD = 1 << 17
_MAX_AVERAGING_ROUNDS = 128


class Vocabulary:
    """The broadcast subset of the word counts: a list of the most frequent words, by descending count.

    ``unlisted`` holds the total count per hash class of the words that are not in this list.
    """

    def __init__(
        self,
        hashes: np.ndarray,
        counts: np.ndarray,
        unlisted: np.ndarray,
        shape: NetworkShape,
    ) -> None:
        self.index = pd.Index(hashes)
        self.shape = shape
        self.classes = len(unlisted)
        # Append a sentinel entry for unlisted words, which are looked up at index -1.
        self.log_counts = np.append(np.log(counts), 0)
        listed = np.bincount(
            self.ids(hashes, np.arange(len(counts))), counts, shape.vocabulary
        )
        self.id_counts = listed + np.pad(unlisted, (shape.vocabulary - self.classes, 0))

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Return each word's zero-based frequency rank, or -1 if it is unlisted."""
        return self.index.get_indexer(hashes.view(np.int64))

    def ids(self, hashes: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Return each word's id: its rank if it is frequent enough for a dedicated id, otherwise its hash class."""
        top_k = self.shape.vocabulary - self.classes
        return np.where(
            (0 <= ranks) & (ranks < top_k),
            ranks,
            top_k + hashes.view(np.int64) % self.classes,
        )

    def contexts(
        self, ids: np.ndarray, offsets: np.ndarray, targets: np.ndarray | slice
    ) -> np.ndarray:
        """Return the ids in each target word's context window, using the padding id beyond text boundaries."""
        radius = self.shape.reach
        padded_positions = np.arange(len(ids)) + (owners(offsets) + 1) * radius
        padded_ids = np.full(len(ids) + len(offsets) * radius, self.shape.vocabulary)
        padded_ids[padded_positions] = ids
        return padded_ids[
            padded_positions[targets, None] + np.r_[-radius:0, 1 : radius + 1]
        ]


@dataclass(frozen=True)
class MaskedModel:
    """A trained network, its broadcast vocabulary, and a DataFrame of counts for the remaining words."""

    network: WindowNetwork
    vocabulary: Vocabulary
    unlisted_counts: DataFrame


def train_masked_model(
    docs: DataFrame,
    shape: NetworkShape = NetworkShape(),
    mask_rate: float = 0.15,
    averagings: int | None = None,
    listed_words: int = 1 << 19,
    seed: int = 0,
) -> MaskedModel:
    """Count the words in the corpus, then train a masked language model on it for one epoch.

    A ``mask_rate`` fraction of each text's words is masked, sampled using a hash of its id and content. The same
    hash assigns texts to fixed-size shards. The epoch is split into ``averagings`` rounds, a number that by default
    grows with the corpus. In each round, every shard trains a replica of the network, and the replicas are averaged,
    weighted by example count. The weights therefore depend on the rows and the seed, but not on input partitioning.

    At most ``listed_words`` counts are broadcast; the rest stay in a DataFrame.
    """
    spark = docs.sparkSession
    texts = docs.select("text")

    def hash_words(batches: Batches) -> Iterator[np.ndarray]:
        return (
            Words(batch["text"], lower_ascii=True).hashes() for batch in sliced(batches)
        )

    counts = materialize(count_keys(texts, hash_words))
    # Safe to collect: a corpus of N words has fewer than sqrt(2 N) distinct counts.
    histogram = sorted(
        collect_small(counts.groupBy(F.col("count").alias("times")).count()),
        reverse=True,
    )
    frequencies, n_words = np.array(histogram, np.int64).reshape(-1, 2).T
    is_listed = F.col("count") > int(
        frequencies[np.cumsum(n_words) > listed_words].max(initial=0)
    )
    listed = (
        counts.where(is_listed)
        .toArrow()
        .sort_by([("count", "descending"), ("key", "ascending")])
    )
    unlisted = np.zeros(shape.vocabulary - shape.vocabulary // 2)
    for class_id, total in (
        counts.where(~is_listed)
        .groupBy(F.pmod("key", F.lit(len(unlisted))))
        .sum("count")
        .collect()
    ):
        unlisted[class_id] = total
    vocabulary = Vocabulary(
        listed["key"].to_numpy(), listed["count"].to_numpy(), unlisted, shape
    )

    network = WindowNetwork.from_counts(shape, vocabulary.id_counts, seed)
    n_shards = math.ceil(mask_rate * vocabulary.id_counts.sum() / _EXAMPLES_PER_SHARD)
    if averagings is None:
        averagings = min(n_shards, 2 * math.isqrt(n_shards), _MAX_AVERAGING_ROUNDS)
    if n_shards and averagings:
        n_replicas = math.ceil(n_shards / averagings)
        keyed_docs = docs.select(
            F.xxhash64(F.lit(seed), "doc_id", "text").alias("key"), "text"
        )
        examples = _build_masked_examples(
            keyed_docs, share(spark, vocabulary), mask_rate
        )
        examples_by_round = examples.withColumn(
            "part", F.pmod(F.shiftright("key", 32), F.lit(averagings))
        )
        with scratch_folder(spark) as folder:
            examples_by_round.hint("rebalance", "part").write.partitionBy(
                "part"
            ).parquet(folder.path)
            staged = spark.read.schema(examples_by_round.schema).parquet(folder.path)
            for round_idx in range(averagings):
                lr = _LEARNING_RATE * (1 - round_idx / averagings)
                network = _train_and_average(
                    staged.where(F.col("part") == round_idx), network, n_replicas, lr
                )
    return MaskedModel(network, vocabulary, counts.where(~is_listed))


def _build_masked_examples(
    keyed_docs: DataFrame, broadcast_vocab: Broadcast, mask_rate: float
) -> DataFrame:
    """Return each text's ``key`` and ``examples``: the packed context ids and target id of every masked word."""

    def mask_batches(batches: Batches) -> Batches:
        vocab = broadcast_vocab.value
        for batch in sliced(batches):
            words = Words(batch["text"], lower_ascii=True)
            ids, text_idx = vocab.ids(
                hashes := words.hashes(), vocab.places(hashes)
            ), owners(words.offsets)
            draws = mix64(
                (
                    batch["key"].to_numpy()[text_idx]
                    + np.arange(len(ids))
                    - words.offsets[text_idx]
                ).view(np.uint64)
            )
            masked = np.flatnonzero(draws <= mask_rate * 2.0**64)
            rows = np.column_stack(
                [vocab.contexts(ids, words.offsets, masked), ids[masked]]
            )
            offsets = np.searchsorted(masked, words.offsets) * rows.shape[1]
            packed = bytes_array(rows.astype(vocab.shape.id_type).ravel(), offsets)
            yield pa.record_batch({"key": batch["key"], "examples": packed})

    return keyed_docs.mapInArrow(mask_batches, "key long, examples binary")


def _train_and_average(
    examples: DataFrame, initial: WindowNetwork, n_replicas: int, lr: float
) -> WindowNetwork:
    """Train ``n_replicas`` replicas of the network, one task per shard, and return their weighted average."""

    def train_replica(batches: Batches) -> np.ndarray:
        network = WindowNetwork(initial.shape, initial.weights.copy())
        rng = np.random.default_rng(0)
        optimiser = Adam(network.weights)
        gradient = np.empty_like(network.weights)
        n_examples = 0
        for batch in sliced(batches, "examples", _TRAINING_SLICE_BYTES):
            rows = flatten_bytes(batch["examples"], initial.shape.id_type)[0].reshape(
                -1, 2 * initial.shape.reach + 1
            )
            order = rng.permutation(len(rows))
            for start in range(0, len(rows), _TRAINING_BATCH_SIZE):
                minibatch = rows[order[start : start + _TRAINING_BATCH_SIZE]].astype(
                    np.int64
                )
                network.log_probabilities(minibatch[:, :-1], minibatch[:, -1], gradient)
                gradient *= len(minibatch) / _TRAINING_BATCH_SIZE
                optimiser.step(gradient, lr)
            n_examples += len(rows)
        return np.append(network.weights, 1) * n_examples

    shards = examples.repartitionById(
        n_replicas, F.pmod("key", F.lit(n_replicas)).cast("int")
    ).sortWithinPartitions("key")
    totals = sum_arrays(
        shards.select("examples"),
        train_replica,
        len(initial.weights) + 1,
        np.float32,
        tasks=n_replicas,
    )
    return (
        WindowNetwork(initial.shape, totals[:-1] / totals[-1])
        if totals[-1]
        else initial
    )


def score_pseudo_likelihood(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``log_likelihood`` and ``pseudo_perplexity`` for each row of ``docs``.

    ``log_likelihood`` is the sum, over the whole text, of the natural log of each word's probability given its
    context. Words unseen in training are scored as if they occurred once. A null or blank text has a log-likelihood
    of 0 and a null perplexity. Null ids and duplicate rows are preserved, and identical texts get the same score up
    to rounding. Other columns are ignored, and empty input produces empty output.
    """
    broadcast_model = share(docs.sparkSession, (model.network, model.vocabulary))
    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: (
            _score_batch(batch, *broadcast_model.value) for batch in sliced(batches)
        ),
        "doc_id long, n_words long, log_likelihood double, unlisted array<long>",
    )
    with scratch_tables(docs.sparkSession) as materialize_temp:
        scored = materialize_temp(
            scored.withColumn("row_no", F.monotonically_increasing_id())
        )
        # Unlisted words were scored with a count of 1. Join their actual counts to correct the log-likelihood.
        unlisted = scored.select("row_no", F.explode("unlisted").alias("key"))
        with_counts = lookup_join(
            unlisted, model.unlisted_counts.where(F.col("count") > 1), ["key"]
        )
        corrections = with_counts.groupBy("row_no").agg(
            F.sum(F.log("count")).alias("addition")
        )
        total = F.col("log_likelihood") + F.coalesce("addition", F.lit(0.0))
        perplexity = F.exp(F.try_divide(-total, "n_words"))
        columns = (
            "doc_id",
            "n_words",
            total.alias("log_likelihood"),
            perplexity.alias("pseudo_perplexity"),
        )
        return materialize(scored.join(corrections, "row_no", "left").select(*columns))


def _score_batch(
    batch: pa.RecordBatch, network: WindowNetwork, vocabulary: Vocabulary
) -> pa.RecordBatch:
    words = Words(batch["text"], lower_ascii=True)
    hashes = words.hashes()
    ranks = vocabulary.places(hashes)
    ids = vocabulary.ids(hashes, ranks)
    contexts = vocabulary.contexts(ids, words.offsets, slice(None))
    scores = (
        vocabulary.log_counts[ranks] - np.log(np.maximum(vocabulary.id_counts, 1))[ids]
    )
    for start in range(0, len(ids), _SCORING_BATCH_SIZE):
        rows = slice(start, start + _SCORING_BATCH_SIZE)
        scores[rows] += network.log_probabilities(contexts[rows], ids[rows])
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_words": np.diff(words.offsets),
            "log_likelihood": list_sums(scores, words.offsets),
            "unlisted": list_array(
                hashes[ranks < 0].view(np.int64),
                lengths_to_offsets(list_sums(ranks < 0, words.offsets)),
            ),
        }
    )

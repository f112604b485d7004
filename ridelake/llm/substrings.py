"""Exact substring deduplication against earlier documents, using one FM-index per shard.

Searching every shard for every document would take quadratic time, so the data is sharded by content. Each
sliding window of words is keyed by its *anchor* (minimizer), the smallest hash among its shorter n-grams. Identical
windows have the same anchor and are therefore co-located. Adjacent windows usually share an anchor and are
shuffled together as one *passage*.

Each shard indexes its distinct passages and queries the index with all of them. Backward search computes their
matching statistics against earlier documents, and intervals that meet the length threshold are reported. Hashes
are only used for partitioning; duplicates are identified by comparing the actual words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.arrays import (
    bytes_array,
    ngram_hashes,
    list_array,
    list_sums,
    mix64,
    lengths_to_offsets,
    owners,
    ranges,
    run_start_mask,
)
from ridelake.llm.fm_index import FMIndex
from ridelake.llm.summaries import (
    Batches,
    BloomFilter,
    count_keys,
    build_bloom_filter,
    share,
)
from ridelake.llm.text import Words, sliced
from ridelake.operators.keyed import lookup_join
from ridelake.scratch import materialize, scratch_tables

_ROW_KEY = ["doc_id", "text_hash"]
_INTERVAL_COLUMNS = [*_ROW_KEY, "start", "end"]
_INTERVAL_SCHEMA = "doc_id long, text_hash long, start int, end int"
_SHARD_BYTES = 4 << 20


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 13, skew_threshold: int = 4096
) -> DataFrame:
    """Deduplicate passages, returning ``doc_id``, ``text``, ``n_words``, ``n_removed`` and ``removed`` per input row.

    A word is removed if it is in a span of ``min_words`` words that also occurs in an input document with a smaller
    id. Words are split on ASCII whitespace and compared exactly. ``text`` holds the remaining words joined by single
    spaces, and ``removed`` lists the removed word ranges as ``start`` and exclusive ``end``.

    Null texts are treated as empty, and long texts are never truncated. Repeats within a document are kept. Rows
    that share an id do not affect each other, and each gets its own result. Rows with a null id are excluded from
    matching but still returned. Other columns are ignored, and empty input produces empty output.

    An anchor with more than ``skew_threshold`` passages is treated as a hot key: its windows are partitioned
    individually by their own hashes. This affects performance but never the result.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    keyed_docs = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text"
    )
    intervals = _find_repeated_intervals(
        keyed_docs.filter(F.col("doc_id").isNotNull()), min_words, skew_threshold
    )
    repeats = materialize(
        intervals.groupBy(*_ROW_KEY).agg(
            F.collect_set(F.struct("start", "end")).alias("repeats")
        )
    )
    return lookup_join(keyed_docs, repeats, _ROW_KEY, "left").mapInArrow(
        lambda batches: map(_remove_intervals, sliced(batches)),
        "doc_id long, text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>",
    )


def _find_repeated_intervals(
    docs: DataFrame, min_words: int, skew_threshold: int
) -> DataFrame:
    def extract_anchors(batches: Batches) -> Iterator[np.ndarray]:
        return (_Windows(batch["text"], min_words).anchors for batch in sliced(batches))

    with scratch_tables(docs.sparkSession) as materialize_temp:
        repeated_anchors = materialize_temp(
            count_keys(docs.select("text"), extract_anchors).filter(F.col("count") > 1)
        )
        hot_anchors = repeated_anchors.filter(F.col("count") > skew_threshold)
        bloom_filters = share(
            docs.sparkSession,
            (build_bloom_filter(repeated_anchors), build_bloom_filter(hot_anchors)),
        )

    def route_passages(batches: Batches) -> Batches:
        for batch in sliced(batches):
            yield from _deduplicate_within_batch(
                _extract_candidate_passages(batch, min_words, *bloom_filters.value)
            )

    return (
        docs.mapInArrow(
            route_passages, f"{_INTERVAL_SCHEMA}, route long, passage string"
        )
        .repartition("route")
        .sortWithinPartitions("route", "doc_id")
        .mapInArrow(
            lambda batches: _search_shards(batches, min_words), _INTERVAL_SCHEMA
        )
    )


class _Windows:
    """A batch's sliding windows grouped into passages, each with a ``first`` word, window ``count`` and anchor."""

    def __init__(self, texts: pa.Array, size: int) -> None:
        self.words = Words(texts)
        self.hashes = self.words.hashes()
        ngram_size = max(1, size // 2)
        ngrams_per_window = size - ngram_size + 1
        ngrams = ngram_hashes(self.hashes, ngram_size)
        minimizers = ngrams.copy()
        for shift in range(1, ngrams_per_window):
            np.minimum(minimizers[:-shift], ngrams[shift:], out=minimizers[:-shift])

        n_windows = np.maximum(np.diff(self.words.offsets) - size + 1, 0)
        window_starts = ranges(self.words.offsets[:-1], n_windows)
        text_idx = owners(lengths_to_offsets(n_windows))
        minimizers = minimizers[window_starts]
        is_passage_start = run_start_mask(minimizers, text_idx)
        # Also end a passage when its anchor leaves the window, to bound passage length in repetitive text.
        is_passage_start[1:] |= (ngrams[window_starts] == minimizers)[:-1]
        passage_starts = np.flatnonzero(is_passage_start)
        self.first = window_starts[passage_starts]
        self.text_no = text_idx[passage_starts]
        self.count = np.diff(passage_starts, append=len(window_starts))
        self.anchors = mix64(minimizers[passage_starts])


def _extract_candidate_passages(
    batch: pa.RecordBatch, min_words: int, repeated: BloomFilter, hot: BloomFilter
) -> pa.RecordBatch:
    """Return the passages whose anchor may occur more than once, with ``route`` as their partition key."""
    windows = _Windows(batch["text"], min_words)
    words = windows.words
    candidates = np.flatnonzero(repeated.may_contain(windows.anchors))
    is_hot = hot.may_contain(windows.anchors[candidates])
    regular_idx = candidates[~is_hot]
    hot_idx = candidates[is_hot]
    hot_starts = ranges(windows.first[hot_idx], windows.count[hot_idx])
    hot_routes = (
        ngram_hashes(windows.hashes, min_words)[hot_starts]
        if len(hot_starts)
        else windows.anchors[:0]
    )

    start = np.concatenate([windows.first[regular_idx], hot_starts])
    end = (
        np.concatenate(
            [windows.first[regular_idx] + windows.count[regular_idx] - 1, hot_starts]
        )
        + min_words
    )
    text_idx = windows.text_no[
        np.concatenate([regular_idx, np.repeat(hot_idx, windows.count[hot_idx])])
    ]
    sizes = words.ends[end - 1] - words.starts[start]
    return pa.record_batch(
        {
            **{name: batch[name].take(text_idx) for name in _ROW_KEY},
            "start": (start - words.offsets[text_idx]).astype(np.int32),
            "end": (end - words.offsets[text_idx]).astype(np.int32),
            "route": np.concatenate([windows.anchors[regular_idx], hot_routes]).view(
                np.int64
            ),
            "passage": bytes_array(
                words.data[ranges(words.starts[start], sizes)],
                lengths_to_offsets(sizes),
                pa.string(),
            ),
        }
    )


def _distinct_passages(
    passages: pa.RecordBatch,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct passages, the minimum ``doc_id`` of each, and each row's dictionary code."""
    encoded = passages["passage"].dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64)
    min_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, passages["doc_id"].to_numpy())
    return encoded.dictionary, min_doc_ids, codes


def _deduplicate_within_batch(passages: pa.RecordBatch) -> Batches:
    """Shuffle a passage's text only for its earliest document in the batch, so frequent passages cannot skew a shard.

    Copies in later documents are known duplicates. They are emitted with null text and partitioned by ``doc_id``.
    """
    _, min_doc_ids, codes = _distinct_passages(passages)
    is_duplicate = passages["doc_id"].to_numpy() > min_doc_ids[codes]
    yield passages.filter(~is_duplicate)
    duplicates = passages.select(_INTERVAL_COLUMNS).filter(is_duplicate)
    null_passages = pa.nulls(len(duplicates), pa.string())
    yield duplicates.append_column("route", duplicates["doc_id"]).append_column(
        "passage", null_passages
    )


def _search_shards(batches: Batches, min_words: int) -> Batches:
    """Split passages sorted by ``route`` and ``doc_id`` into size-bounded shards and search each for duplicates."""
    carryover = []
    for batch in sliced(batches, "passage", _SHARD_BYTES):
        yield batch.select(_INTERVAL_COLUMNS).filter(batch["passage"].is_null())
        shard = pa.concat_batches(
            [*carryover, batch.filter(batch["passage"].is_valid())]
        )
        if len(shard):
            yield _search_shard(shard, min_words)
            # The last partition key may continue into the next shard, so carry over its distinct passages.
            last_group = shard.filter(pc.equal(shard["route"], shard["route"][-1]))
            carryover = [
                last_group.take(
                    np.unique(_distinct_passages(last_group)[2], return_index=True)[1]
                )
            ]


def _search_shard(shard: pa.RecordBatch, min_words: int) -> pa.RecordBatch:
    distinct, min_doc_ids, codes = _distinct_passages(shard)
    words = pc.ascii_split_whitespace(distinct)
    symbols = words.flatten().dictionary_encode().indices.to_numpy()
    offsets = words.offsets.to_numpy().astype(np.int64)
    doc_ranks = np.unique(min_doc_ids, return_inverse=True)[1]
    index = FMIndex(symbols, offsets, doc_ranks)

    # All documents after the earliest one containing a passage get the same result, so they share one query.
    queries, query_by_row = np.unique(
        2 * codes + (shard["doc_id"].to_numpy() > min_doc_ids[codes]),
        return_inverse=True,
    )
    passage_idx, is_duplicate = np.divmod(queries, 2)
    query_starts = offsets[passage_idx]
    query_idx, start, end = index.long_matches(
        symbols,
        query_starts,
        offsets[passage_idx + 1],
        doc_ranks[passage_idx] + is_duplicate,
        min_words,
    )

    match_offsets = np.searchsorted(query_idx, np.arange(len(queries) + 1))
    n_matches = np.diff(match_offsets)[query_by_row]
    row_idx = owners(lengths_to_offsets(n_matches))
    match_idx = ranges(match_offsets[query_by_row], n_matches)
    shift = shard["start"].to_numpy()[row_idx] - query_starts[query_idx[match_idx]]
    return pa.record_batch(
        {
            **{name: shard[name].take(row_idx) for name in _ROW_KEY},
            "start": (start[match_idx] + shift).astype(np.int32),
            "end": (end[match_idx] + shift).astype(np.int32),
        }
    )


def _remove_intervals(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = Words(batch["text"])
    n_words = len(words.starts)
    text_idx = owners(words.offsets)
    repeats = batch["repeats"].flatten()
    first_word = np.repeat(
        words.offsets[:-1], batch["repeats"].value_lengths().fill_null(0).to_numpy()
    )
    start_counts, end_counts = (
        np.bincount(first_word + repeats.field(bound).to_numpy(), minlength=n_words + 1)
        for bound in ("start", "end")
    )
    is_removed = np.cumsum(start_counts - end_counts)[:n_words] > 0

    run_starts = np.flatnonzero(run_start_mask(is_removed, text_idx))
    span_starts = run_starts[is_removed[run_starts]]
    span_ends = np.append(run_starts, n_words)[1:][is_removed[run_starts]]
    text_starts = words.offsets[text_idx[span_starts]]
    removed_spans = pa.StructArray.from_arrays(
        [span_starts - text_starts, span_ends - text_starts], ["start", "end"]
    )

    retained_idx = np.flatnonzero(~is_removed)
    # Copy each retained word, except a text's first, with its preceding byte, then overwrite that byte with a space.
    has_separator = ~run_start_mask(text_idx[retained_idx])
    starts = words.starts[retained_idx] - has_separator
    sizes = words.ends[retained_idx] - starts
    data = words.data[ranges(starts, sizes)]
    word_offsets = lengths_to_offsets(sizes)
    data[word_offsets[:-1][has_separator]] = ord(" ")
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "text": bytes_array(
                data,
                word_offsets[np.searchsorted(retained_idx, words.offsets)],
                pa.string(),
            ),
            "n_words": np.diff(words.offsets),
            "n_removed": list_sums(is_removed, words.offsets),
            "removed": list_array(
                removed_spans, np.searchsorted(span_starts, words.offsets)
            ),
        }
    )

"""Byte-level BPE that encodes each distinct word in the corpus exactly once.

Words are counted in a single shuffle and encoded, then their token ids are joined back with a skew-aware join.
Frequent words, which would be hot keys, are broadcast. The remaining words are exploded with their positions,
shuffle-joined to their ids, and reinserted into their documents. Both paths produce the same ids.
"""

from __future__ import annotations

import base64
import heapq
import itertools
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ridelake.llm import stream_vbyte
from ridelake.llm.arrays import (
    bytes_array,
    flatten_bytes,
    list_array,
    list_sums,
    lengths_to_offsets,
    owners,
    ranges,
)
from ridelake.llm.pretokens import character_classes, pretokenize
from ridelake.llm.summaries import Batches, share
from ridelake.llm.text import sliced, iter_row_slices
from ridelake.operators.bounded import collect_small
from ridelake.operators.keyed import lookup_join
from ridelake.schemas import BINARY, INT, LONG, record
from ridelake.scratch import materialize

# Maps token bytes to token id. The id is also the merge priority: the pair with the lowest id merges first.
Ranks = Mapping[bytes, int]

_ID = np.dtype("<i4")
# Document join key: doc_id (0 if null) plus a text hash, which distinguishes different texts with the same id.
_DOCUMENT = ("number", "text_hash")

# Memory overhead per vocabulary entry, and the maximum length of a broadcast word.
_ENTRY_BYTES = 20
_LONGEST_BROADCAST = 1024
_COUNTER_BYTES = 20 << 20
_BANDS_PER_DOUBLING = 8
# Merging uses about 200 bytes of memory per input byte, so longer words are encoded in chunks of this size.
_STEP_BYTES = 4096


def read_ranks(path: str) -> dict[bytes, int]:
    """Read BPE ranks from a ``.tiktoken`` file, which has one Base64-encoded token and its id per line."""
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode_texts(
    docs: DataFrame,
    ranks: Ranks,
    broadcast_bytes: int = 32 << 20,
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize the full text of each row, returning ``doc_id``, ``n_tokens`` and ``ids`` that match tiktoken.

    ``broadcast_bytes`` caps the memory used by frequent words on each worker. ``packed`` returns the ids as
    little-endian 32-bit integers instead of a list. ``round_trip`` adds the same column as :func:`decode_ids`,
    computed within the same tasks.

    Null or empty text produces no ids, and special token names are treated as ordinary text. Ties between pairs
    merge leftmost first, and word length is unlimited. Null document ids and duplicate rows are preserved, other
    columns are ignored, and empty input produces empty output.
    """
    if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
        raise ValueError(f"the ranks lack a token for the byte {missing[0]}")
    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    vocabulary = materialize(encode_words(count_words(texts), ranks))
    frequent_vocab, rare_vocab = _split_vocabulary(
        vocabulary, _token_id_dtype(ranks), broadcast_bytes
    )
    vocab_bc = share(docs.sparkSession, frequent_vocab)

    keyed_docs = texts.withColumns(
        {"number": F.coalesce("doc_id", F.lit(0)), "text_hash": F.xxhash64("text")}
    )
    # Both sides of both joins scale with the corpus, so neither should be planned as a broadcast join.
    rare_word_ids = lookup_join(
        _explode_rare_words(keyed_docs, vocab_bc), rare_vocab.hint("merge"), ["word"]
    )
    # A document's rare words are spread across tasks, so map-side aggregation would only increase shuffle size.
    gaps = F.sort_array(F.collect_set(F.struct("position", "ids"))).alias("gaps")
    rare_ids_by_doc = (
        rare_word_ids.repartition(*_DOCUMENT).groupBy(*_DOCUMENT).agg(gaps)
    )
    encoded_docs = _dictionary_encode_docs(keyed_docs, vocab_bc).join(
        rare_ids_by_doc.hint("merge"), list(_DOCUMENT), "left"
    )
    return _assemble_token_ids(
        encoded_docs,
        vocab_bc,
        packed,
        share(docs.sparkSession, _TokenBytesLookup(ranks)) if round_trip else None,
    )


def decode_ids(encoded: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode each row's ``ids`` into a binary ``decoded`` column, replacing any existing column of that name.

    Each task looks up the ids in a broadcast table of token bytes, so there is no shuffle. The result is null if
    the list is null or contains a null or unknown id. It is not guaranteed to be valid UTF-8.
    """
    token_lookup_bc = share(encoded.sparkSession, _TokenBytesLookup(ranks))

    def decode(id_lists: pa.Array) -> pa.Array:
        packed = bytes_array(
            id_lists.flatten().fill_null(-1).to_numpy().astype(_ID),
            _list_offsets(id_lists),
        )
        texts = [
            token_lookup_bc.value.join(*flatten_bytes(packed[rows], _ID))
            for rows in iter_row_slices(packed)
        ]
        return pc.if_else(id_lists.is_null(), None, pa.concat_arrays(texts))

    return encoded.withColumn(
        "decoded", F.arrow_udf(decode, "binary")(F.col("ids").cast("array<int>"))
    )


def count_words(texts: DataFrame) -> DataFrame:
    """Count the pre-tokens in the ``text`` column, returning each distinct binary ``word`` and its ``count``."""
    char_classes_bc = share(texts.sparkSession, character_classes())

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        sums = (
            pa.concat_tables(tables)
            .group_by("word", use_threads=False)
            .aggregate([("count", "sum")])
        )
        return sums.rename_columns({"count_sum": "count"})

    def to_sorted_batches(counts: pa.Table) -> list[pa.RecordBatch]:
        """Sort similar rows together to improve shuffle compression."""
        keys = pa.table(
            [counts["count"], pc.binary_length(counts["word"]), counts["word"]],
            ["count", "size", "word"],
        )
        return counts.take(
            pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
        ).to_batches()

    def count_partition(batches: Batches) -> Batches:
        buffer = []
        for batch in sliced(batches):
            words, _ = pretokenize(batch["text"], char_classes_bc.value)
            buffer.append(pa.table(words.value_counts().flatten(), ["word", "count"]))
            if sum(table.nbytes for table in buffer) > _COUNTER_BYTES:
                buffer = [merge_counts(buffer)]
                if buffer[0].nbytes > _COUNTER_BYTES // 2:
                    yield from to_sorted_batches(buffer.pop())
        if buffer:
            yield from to_sorted_batches(merge_counts(buffer))

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "word binary, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def encode_words(word_counts: DataFrame, ranks: Ranks) -> DataFrame:
    """Add ``ids`` to the output of :func:`count_words`, packed using the smallest dtype that fits every id."""
    ranks_bc = share(word_counts.sparkSession, dict(ranks))
    id_type = _token_id_dtype(ranks)

    def encode_partition(batches: Batches) -> Batches:
        for batch in sliced(batches, "word"):
            ids = [
                bpe_encode_word(word, ranks_bc.value)
                for word in _as_bytes(batch["word"])
            ]
            flat_ids = np.fromiter(itertools.chain.from_iterable(ids), id_type)
            yield batch.append_column(
                "ids",
                bytes_array(
                    flat_ids, lengths_to_offsets(np.fromiter(map(len, ids), np.int64))
                ),
            )

    return word_counts.select("word", "count").mapInArrow(
        encode_partition, "word binary, count long, ids binary"
    )


def bpe_encode_word(word: bytes, ranks: Ranks) -> list[int]:
    """Encode a word as token ids by merging adjacent parts, lowest rank first, until no pair forms a token."""
    if word in ranks:
        return [ranks[word]]
    if len(word) > _STEP_BYTES:
        return _bpe_encode_incrementally(word, ranks)
    return [ranks[token] for token in _apply_bpe_merges(word, ranks)]


def _bpe_encode_incrementally(word: bytes, ranks: Ranks) -> list[int]:
    """Encode a long word in chunks, re-encoding the trailing tokens together with each new chunk.

    Whether a merge crosses a token boundary depends only on the two adjacent tokens. If the first re-encoded token
    is unchanged, all earlier tokens are therefore unchanged too. The overlap doubles until that holds.
    """
    ids, token_lengths = [], []
    for start in range(0, len(word), _STEP_BYTES):
        for exponent in itertools.count(2):
            overlap_start = max(len(ids) - (1 << exponent), 0)
            tokens = _apply_bpe_merges(
                word[start - sum(token_lengths[overlap_start:]) : start + _STEP_BYTES],
                ranks,
            )
            if not overlap_start or ranks[tokens[0]] == ids[overlap_start]:
                break
        ids[overlap_start:], token_lengths[overlap_start:] = (
            ranks[token] for token in tokens
        ), map(len, tokens)
    return ids


def _apply_bpe_merges(word: bytes, ranks: Ranks) -> list[bytes]:
    size = len(word)
    # Parts form a linked list indexed by start offset. An end offset of 0 marks a part merged into its neighbour.
    ends = [*range(1, size + 1), 0]
    prev_starts = list(range(-1, size))
    heap = [
        (ranks[pair], start, start + 2)
        for start in range(size - 1)
        if (pair := word[start : start + 2]) in ranks
    ]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = ends[start]
        if middle and ends[middle] == end:
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            if start and (pair := word[prev_starts[start] : end]) in ranks:
                heapq.heappush(heap, (ranks[pair], prev_starts[start], end))
            if end < size and (pair := word[start : ends[end]]) in ranks:
                heapq.heappush(heap, (ranks[pair], start, ends[end]))
    return [word[start:end] for start, end in enumerate(ends) if end]


class _TokenBytesLookup:
    """Lookup table from token id to bytes. Out-of-range ids map to a trailing null entry."""

    def __init__(self, ranks: Ranks) -> None:
        tokens_by_id = dict(zip(ranks.values(), ranks))
        self.table = pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 2)), pa.binary()
        )

    def join(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Concatenate the token bytes for each list of ids."""
        tokens = self.table.take(np.minimum(ids.view(np.uint32), len(self.table) - 1))
        data, byte_offsets = flatten_bytes(tokens.fill_null(b""))
        has_unknown_id = list_sums(np.asarray(tokens.is_null()), offsets) > 0
        return pc.if_else(
            has_unknown_id, None, bytes_array(data, byte_offsets[offsets])
        )


class _BroadcastVocabulary:
    """The broadcast side of the join. A word's code is its 1-based frequency rank; 0 marks a lookup miss."""

    def __init__(
        self, table: pa.Table, id_type: np.dtype, char_classes: np.ndarray
    ) -> None:
        sorted_table = table.sort_by([("count", "descending")])
        self.words, self.ids = (
            pa.concat_arrays(
                [pa.array([b""]), *sorted_table[name].cast(pa.binary()).chunks]
            )
            for name in ("word", "ids")
        )
        self.hashes, codes = np.unique(_hash_words(self.words), return_index=True)
        self.codes = codes.astype(np.uint32)
        self.classes = char_classes
        self.id_type = id_type

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Pre-tokenize the texts and return the words, their dictionary codes and each text's word offset."""
        words, offsets = pretokenize(texts, self.classes)
        dict_encoded = words.dictionary_encode()
        codes = self.codes.take(
            np.searchsorted(self.hashes, _hash_words(dict_encoded.dictionary)),
            mode="clip",
        )
        codes *= np.asarray(pc.equal(self.words.take(codes), dict_encoded.dictionary))
        return words, codes.take(dict_encoded.indices.to_numpy()), offsets


def _split_vocabulary(
    vocabulary: DataFrame, id_type: np.dtype, broadcast_bytes: int
) -> tuple[_BroadcastVocabulary, DataFrame]:
    """Split the vocabulary into frequent words to broadcast and a DataFrame of the remaining words.

    Repeated words are bucketed by frequency, and the top buckets that together fit ``broadcast_bytes`` are selected.
    """
    can_broadcast = (F.col("count") > 1) & (F.length("word") <= _LONGEST_BROADCAST)
    bucket = F.when(
        can_broadcast, F.ceil(F.log2("count") * _BANDS_PER_DOUBLING)
    ).otherwise(0)
    size_bytes = F.sum(F.length("word") + F.length("ids") + _ENTRY_BYTES)
    buckets = sorted(
        collect_small(vocabulary.filter(can_broadcast).groupBy(bucket).agg(size_bytes)),
        reverse=True,
    )
    running_totals = itertools.accumulate(size for _, size in buckets)
    is_frequent = bucket > next(
        (
            bucket_id
            for (bucket_id, _), total in zip(buckets, running_totals)
            if total > broadcast_bytes
        ),
        0,
    )
    frequent_vocab = _BroadcastVocabulary(
        vocabulary.filter(is_frequent).toArrow(), id_type, character_classes()
    )
    # On a hash collision only the first frequent word is found, so the other must fall back to the shuffle join.
    is_collision_free = len(frequent_vocab.hashes) == len(frequent_vocab.words)
    return frequent_vocab, vocabulary.filter(
        ~(is_frequent & F.lit(is_collision_free))
    ).drop("count")


def _explode_rare_words(keyed_docs: DataFrame, vocab_bc: Broadcast) -> DataFrame:
    """Return one row per occurrence of a non-broadcast word, with its ``position`` in the document."""

    def explode_partition(batches: Batches) -> Batches:
        for batch in sliced(batches):
            words, codes, offsets = vocab_bc.value.split(batch["text"])
            rare_indices = np.flatnonzero(codes == 0)
            row_indices = owners(offsets)[rare_indices]
            occurrences = (
                batch.select(_DOCUMENT)
                .take(row_indices)
                .append_column(
                    "position", pa.array(rare_indices - offsets[row_indices])
                )
            )
            yield occurrences.append_column("word", words.take(rare_indices))

    return keyed_docs.mapInArrow(
        explode_partition, "number long, text_hash long, position long, word binary"
    )


def _dictionary_encode_docs(keyed_docs: DataFrame, vocab_bc: Broadcast) -> DataFrame:
    """Dictionary-encode each document at under two bytes per word, so codes are shuffled instead of text."""

    def encode_partition(batches: Batches) -> Batches:
        for batch in sliced(batches):
            _, codes, offsets = vocab_bc.value.split(batch["text"])
            group_offsets = lengths_to_offsets(
                -(-np.diff(offsets) // stream_vbyte.GROUP)
            )
            padded = np.zeros(group_offsets[-1] * stream_vbyte.GROUP, np.uint32)
            padded[
                ranges(group_offsets[:-1] * stream_vbyte.GROUP, np.diff(offsets))
            ] = codes
            control, data = stream_vbyte.encode(padded)
            data_offsets = lengths_to_offsets(stream_vbyte.GROUP_BYTES.take(control))[
                group_offsets
            ]
            with_control = batch.select(["doc_id", *_DOCUMENT]).append_column(
                "control", bytes_array(control, group_offsets)
            )
            yield with_control.append_column("codes", bytes_array(data, data_offsets))

    return keyed_docs.mapInArrow(
        encode_partition,
        "doc_id long, number long, text_hash long, control binary, codes binary",
    )


def _assemble_token_ids(
    encoded_docs: DataFrame,
    vocab_bc: Broadcast,
    packed: bool,
    token_lookup_bc: Broadcast | None,
) -> DataFrame:
    def assemble_partition(batches: Batches) -> Batches:
        for batch in sliced(batches, "codes"):
            control, group_offsets = flatten_bytes(batch["control"])
            codes = stream_vbyte.decode(control, flatten_bytes(batch["codes"])[0])
            offsets = group_offsets * stream_vbyte.GROUP
            positions, rare_ids = batch["gaps"].flatten().flatten()
            is_rare = np.zeros(len(codes), bool)
            is_rare[
                offsets[owners(_list_offsets(batch["gaps"]))] + positions.to_numpy()
            ] = True
            ids_per_word = pc.replace_with_mask(
                vocab_bc.value.ids.take(codes), is_rare, rare_ids
            )
            ids, id_offsets = flatten_bytes(ids_per_word, vocab_bc.value.id_type)
            ids = ids.astype(_ID)
            doc_offsets = id_offsets[offsets]
            ids_per_doc = (bytes_array if packed else list_array)(ids, doc_offsets)
            encoded = pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(doc_offsets),
                    "ids": ids_per_doc,
                }
            )
            yield (
                encoded.append_column(
                    "decoded", token_lookup_bc.value.join(ids, doc_offsets)
                )
                if token_lookup_bc
                else encoded
            )

    schema = record(
        doc_id=LONG, n_tokens=LONG, ids=BINARY if packed else ArrayType(INT)
    )
    return encoded_docs.drop(*_DOCUMENT).mapInArrow(
        assemble_partition, schema.add("decoded", BINARY) if token_lookup_bc else schema
    )


def _token_id_dtype(ranks: Ranks) -> np.dtype:
    return np.min_scalar_type(max(ranks.values()))


def _as_bytes(words: pa.Array) -> list[bytes]:
    return words.to_numpy(zero_copy_only=False).tolist()


def _hash_words(words: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, _as_bytes(words)), np.uint64, len(words)
    )


def _list_offsets(lists: pa.Array) -> np.ndarray:
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())

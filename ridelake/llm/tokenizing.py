"""Encode full texts as token ids with a pretrained tokenizer from the ``tokenizers`` library."""

from __future__ import annotations

import itertools
import json
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ridelake.llm.arrays import bytes_array, flatten_bytes, lengths_to_offsets
from ridelake.llm.summaries import Batches, share
from ridelake.llm.text import sliced

_CACHE_BYTES = 32 << 20
_CACHE_SLOTS = 1 << 22
_PIECES_PER_TEXT = 256
_TEXTS_PER_CALL = 256
_SLICE_BYTES = 2 << 20


def _byte_class(members: bytes, inverted: bool = False) -> bytes:
    return bytes((byte in members) != inverted for byte in range(256))


_WHITESPACE = _byte_class(b" \n")
_PUNCTUATION = _byte_class(b".,")
_LETTER = _byte_class(bytes(range(ord("a"), ord("z") + 1)))
# In UTF-8, whitespace starts with a control character, a space or one of these four lead bytes.
_WHITESPACE_LEAD_BYTES = bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"


def _token_boundary_mask(
    data: np.ndarray, text_offsets: np.ndarray, word_start_table: bytes
) -> np.ndarray:
    """Return a mask of guaranteed byte-level BPE token boundaries, with one entry per byte plus one for the end.

    A token always starts at the last space or newline before a word, and at a full stop or comma after a letter.
    Special tokens and the start of the next text do not count as words, so whitespace before them is not split.
    """
    masks = map(
        data.tobytes().translate, (_WHITESPACE, word_start_table, _LETTER, _PUNCTUATION)
    )
    is_whitespace, is_word_start, is_letter, is_punctuation = (
        np.frombuffer(mask, bool) for mask in masks
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = is_whitespace[:-1] & is_word_start[1:]
    is_boundary[text_offsets - 1] = False
    is_boundary[1:-1] |= is_letter[:-1] & is_punctuation[1:]
    return is_boundary


class _TokenCache:
    """Size-bounded cache from text pieces to token ids, with no eviction. Hash slots index into flat arrays."""

    def __init__(self) -> None:
        self.slots = np.zeros(_CACHE_SLOTS, np.int32)
        self.pieces = self.ids = pa.array([b""])

    def ids_of(
        self, pieces: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        slot_indices = (
            np.fromiter(map(hash, pieces.to_numpy(zero_copy_only=False)), np.int64)
            % _CACHE_SLOTS
        )
        entry_indices = self.slots[slot_indices]
        is_miss = np.asarray(pc.not_equal(self.pieces.take(entry_indices), pieces))
        ids = pc.replace_with_mask(
            self.ids.take(entry_indices), is_miss, encode(pieces.filter(is_miss))
        )
        if self.pieces.nbytes + self.ids.nbytes < _CACHE_BYTES:
            insert_indices = np.flatnonzero(entry_indices == 0)
            self.slots[slot_indices[insert_indices]] = len(self.pieces) + np.arange(
                len(insert_indices)
            )
            self.pieces = pa.concat_arrays([self.pieces, pieces.take(insert_indices)])
            self.ids = pa.concat_arrays([self.ids, ids.take(insert_indices)])
        return ids


class Encoder:
    """Tokenizer wrapper that caches the ids of distinct text pieces and matches the underlying tokenizer's output.

    Texts are split into pieces only for byte-level BPE, whose tokens never span words. Other tokenizers receive
    whole texts.
    """

    def __init__(self, tokenizer_file: str, end_id: int) -> None:
        self.definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self.end_id = end_id
        vocabulary = Tokenizer.from_str(self.definition).get_vocab()
        self.id_count = max(end_id, *vocabulary.values()) + 1
        self.dtype = np.dtype("<u2" if self.id_count <= 1 << 16 else "<u4")
        config = json.loads(self.definition)
        self.may_cut = self._tokens_end_at_cuts(config)
        special_lead_bytes = b"".join(
            token["content"].encode()[:1] for token in config.get("added_tokens", [])
        )
        self._begins_word = _byte_class(
            _WHITESPACE_LEAD_BYTES + special_lead_bytes, inverted=True
        )
        self._token_sizes = (
            self._sizes_of_tokens(config, vocabulary) if self.may_cut else None
        )
        self._tokenizer: Tokenizer | None = None
        self._memo: _TokenCache | None = None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets, with ``end_id`` appended to each text."""
        if self._tokenizer is None:
            self._tokenizer, self._memo = (
                Tokenizer.from_str(self.definition),
                _TokenCache(),
            )
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        data, text_offsets = flatten_bytes(texts.fill_null(""))
        is_boundary = (
            _token_boundary_mask(data, text_offsets, self._begins_word)
            if self.may_cut
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        pieces = bytes_array(data, piece_offsets).dictionary_encode()
        encoded_pieces = self._memo.ids_of(pieces.dictionary, self._tokenize)
        ids, id_offsets = flatten_bytes(encoded_pieces.take(pieces.indices), self.dtype)
        offsets = id_offsets[np.searchsorted(piece_offsets, text_offsets)]
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    def _tokenize(self, pieces: pa.Array) -> pa.Array:
        """Return each piece's token ids. Pieces that meet at a token boundary are encoded together for speed."""
        if self._token_sizes is None:
            return bytes_array(*self._library_ids(pieces))
        data, offsets = flatten_bytes(pieces)
        needs_split = ~_token_boundary_mask(data, offsets[-1:], self._begins_word)[
            offsets
        ]
        needs_split[::_PIECES_PER_TEXT] = True
        ids, _ = self._library_ids(bytes_array(data, offsets[needs_split]))
        return bytes_array(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_sizes.take(ids)), offsets),
        )

    def _library_ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = texts.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        ids = []
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts[start : start + _TEXTS_PER_CALL]
            ids += [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
        flat_ids = np.fromiter(itertools.chain.from_iterable(ids), self.dtype)
        return flat_ids, lengths_to_offsets(np.fromiter(map(len, ids), np.int64))

    def _sizes_of_tokens(
        self, config: dict, vocabulary: dict[str, int]
    ) -> np.ndarray | None:
        """Return each token's byte length, indexed by id, or None if the tokens may not cover the input exactly."""
        model = config["model"]
        has_affix = model.get("continuing_subword_prefix") or model.get(
            "end_of_word_suffix"
        )
        if (
            model.get("type") != "BPE"
            or has_affix
            or not set(ByteLevel.alphabet()) <= model["vocab"].keys()
        ):
            return None
        byte_lengths = np.zeros(self.id_count, np.int32)
        byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        # Regular tokens use one character per byte. Special tokens are stored as plain text, so they must be ASCII.
        return (
            byte_lengths
            if all(
                token["content"].isascii() for token in config.get("added_tokens", [])
            )
            else None
        )

    @staticmethod
    def _tokens_end_at_cuts(config: dict) -> bool:
        pre_tokenizer = config.get("pre_tokenizer") or {}
        return (
            config.get("normalizer") is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space")
            and not any(
                token["lstrip"]
                or token["rstrip"]
                or token["single_word"]
                or set(token["content"]) & set(" \n.,")
                for token in config.get("added_tokens", [])
            )
        )


def tokenize(docs: DataFrame, encoder: Encoder) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``ids`` (packed as ``encoder.dtype``) per row. Null text counts as empty."""
    # Workers reuse broadcast values across tasks, which preserves the encoder's token cache.
    broadcast_encoder = share(docs.sparkSession, encoder)

    def encode_batches(batches: Batches) -> Batches:
        for batch in sliced(batches, max_bytes=_SLICE_BYTES):
            ids, offsets = broadcast_encoder.value.encode(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(offsets),
                    "ids": bytes_array(ids, offsets),
                }
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode_batches, "doc_id long, n_tokens long, ids binary"
    )

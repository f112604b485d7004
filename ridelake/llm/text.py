"""Vectorized tokenization and normalization of text batches, for use inside tasks. Nulls are treated as empty."""

from __future__ import annotations

import functools
import sys
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ridelake.llm.arrays import (
    GOLDEN_RATIO_64,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    ranges,
)

# Intermediate arrays take tens of bytes per byte of text, so tasks process rows in slices to limit memory use.
SLICE_BYTES = 1 << 20

# Unicode blocks: Chinese characters and the Japanese and Yi syllabaries; Thai, Lao, Burmese and Khmer; and Korean.
IDEOGRAPHIC = (
    range(0x3005, 0x3100),
    range(0x3400, 0xA4D0),
    range(0xF900, 0xFB00),
    range(0x20000, 0x40000),
)
SOUTH_EAST_ASIAN = (range(0x0E00, 0x0F00), range(0x1000, 0x10A0), range(0x1780, 0x1800))
HANGUL = (range(0xAC00, 0xD7B0),)
# Scripts written without spaces between words.
UNSPACED_SCRIPTS = (*IDEOGRAPHIC, *SOUTH_EAST_ASIAN)

# In a folding table, this bit marks a character that is tokenized as a separate word.
_SINGLE_CHAR_WORD_FLAG = np.uint32(1 << 31)

_CHUNK_BYTES = 8
_CHUNK_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(_CHUNK_BYTES + 1)], np.uint64
)


def iter_row_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive rows totalling at most ``max_bytes``. A larger value gets its own slice, unsplit."""
    offsets = lengths_to_offsets(pc.binary_length(column).fill_null(0).to_numpy())
    start = 0
    while start < len(column):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def sliced(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of ``column``, using :func:`iter_row_slices`."""
    return (
        batch[rows]
        for batch in batches
        for rows in iter_row_slices(batch[column], max_bytes)
    )


class Words:
    """A batch of texts tokenized on ASCII whitespace. Word ``i`` is ``data[starts[i]:ends[i]]``.

    Text ``t`` spans the word indices from ``offsets[t]`` up to, but excluding, ``offsets[t + 1]``.
    """

    def __init__(self, texts: pa.Array, lower_ascii: bool = False) -> None:
        # Pad with spaces to separate adjacent texts and allow any word to be read in full chunks.
        padded = pc.binary_join_element_wise(
            texts.cast(pa.string()), "", " " * _CHUNK_BYTES, null_handling="replace"
        )
        self.data, text_offsets = flatten_bytes(
            pc.ascii_lower(padded) if lower_ascii else padded
        )
        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        self.starts, self.ends = (
            np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
        )
        self.offsets = np.searchsorted(self.starts, text_offsets)

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix_bytes`` bytes if given."""
        sizes = self.ends - self.starts
        if prefix_bytes is not None:
            sizes = np.minimum(sizes, prefix_bytes)
        hashes = mix64(self._chunks(self.starts, sizes))
        hashes += sizes.view(np.uint64) * GOLDEN_RATIO_64
        long_idx = np.flatnonzero(sizes > _CHUNK_BYTES)
        n_extra_chunks = (sizes[long_idx] - 1) // _CHUNK_BYTES
        word_idx = np.repeat(long_idx, n_extra_chunks)
        byte_offsets = ranges(np.ones_like(long_idx), n_extra_chunks) * _CHUNK_BYTES
        chunks = self._chunks(
            self.starts[word_idx] + byte_offsets, sizes[word_idx] - byte_offsets
        )
        hashes[long_idx] += np.add.reduceat(
            mix64(chunks + byte_offsets.view(np.uint64) * GOLDEN_RATIO_64),
            lengths_to_offsets(n_extra_chunks)[:-1],
        )
        return hashes

    def _chunks(self, positions: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        sliding_view = np.ndarray(
            len(self.data) - _CHUNK_BYTES + 1, "<u8", self.data, strides=1
        )
        return sliding_view[positions] & _CHUNK_MASKS.take(sizes, mode="clip")


@functools.cache
def folding_table(categories: str, alone: tuple[range, ...] = ()) -> np.ndarray:
    """Build a lookup table that lowercases code points in the given Unicode categories and maps the rest to a space.

    ``categories`` lists the first letter of each category to keep. Characters in the ``alone`` blocks are flagged
    to be surrounded by spaces during normalization.
    """
    characters = map(chr, range(sys.maxunicode + 1))
    folded = "".join(
        char.lower()[0] if unicodedata.category(char)[0] in categories else " "
        for char in characters
    )
    table = np.frombuffer(folded.encode("utf-32-le"), "<u4").copy()
    for block in alone:
        table[block.start : block.stop] |= _SINGLE_CHAR_WORD_FLAG
    return table


def normalize_code_points(
    texts: pa.Array, table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with a space on both sides, apply a :func:`folding_table`, and return code points and offsets."""
    padded = [f" {text or ''} " for text in texts.to_pylist()]
    code_points = table.take(np.frombuffer("".join(padded).encode("utf-32-le"), "<u4"))
    offsets = lengths_to_offsets(np.fromiter(map(len, padded), np.int64))
    if len(flagged := np.flatnonzero(code_points >= _SINGLE_CHAR_WORD_FLAG)):
        code_points = np.insert(
            code_points & ~_SINGLE_CHAR_WORD_FLAG,
            np.concatenate([flagged, flagged + 1]),
            ord(" "),
        )
        offsets += 2 * np.searchsorted(flagged, offsets)
    return code_points, offsets


def normalize_words(texts: pa.Array, table: np.ndarray) -> Words:
    """Tokenize texts after applying a folding table to normalize case and remove punctuation."""
    code_points, offsets = normalize_code_points(texts, table)
    normalized = str(code_points.data, "utf-32-le")
    bounds = offsets.tolist()
    return Words(
        pa.array(
            [normalized[start:end] for start, end in zip(bounds, bounds[1:])],
            pa.string(),
        )
    )

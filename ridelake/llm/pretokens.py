r"""The pieces into which byte-level BPE cuts a text before it merges bytes, for whole batches inside tasks.

The pieces are the matches of :data:`PATTERN`. Where one begins depends only on the neighbouring characters, so a
few array operations find all of them, several times faster than a regular expression engine does.
"""

from __future__ import annotations

import functools
import sys

import numpy as np
import pyarrow as pa
import tiktoken

from ridelake.llm.arrays import bytes_array, flatten_bytes, run_start_mask

# The split pattern of GPT-2, which the rank files assume, and the word endings that it names.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")

_SPACE = 1
_CLASSES = {r"\s": _SPACE, r"\p{L}": 2, r"\p{N}": 3}

# Working arrays take some tens of bytes per byte of text, so even one long text is split in steps of this size.
_STEP_BYTES = 1 << 20
# Each step also looks at eight characters or more on either side, which is further than any beginning depends on.
_CONTEXT_BYTES = 36


@functools.cache
def character_classes() -> np.ndarray:
    """For each code point whether it is white space, a letter, a number or none of these.

    Every Unicode version adds letters, so the table is read off tiktoken's own expression engine.
    """
    characters = _text(np.r_[:0xD800, 0xE000 : sys.maxunicode + 1])
    single_bytes = {bytes([byte]): byte for byte in range(256)}
    classes = np.zeros(sys.maxunicode + 1, np.uint8)
    for pattern, number in _CLASSES.items():
        matcher = tiktoken.Encoding(
            "class", pat_str=pattern, mergeable_ranks=single_bytes, special_tokens={}
        )
        classes[_decode_code_points(bytes(matcher.encode_ordinary(characters)))] = (
            number
        )
    return classes


def pretokenize(texts: pa.Array, classes: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The pieces of all texts, as UTF-8 bytes, and each text's offset among them. A null text has none."""
    data, text_offsets = flatten_bytes(texts.fill_null(""))
    steps = (
        _word_offsets_in_chunk(data, text_offsets, start, classes)
        for start in range(0, len(data), _STEP_BYTES)
    )
    word_offsets = np.concatenate([*steps, [len(data)]])
    return bytes_array(data, word_offsets), np.searchsorted(word_offsets, text_offsets)


def _word_offsets_in_chunk(
    data: np.ndarray, text_offsets: np.ndarray, start: int, classes: np.ndarray
) -> np.ndarray:
    end = start + _STEP_BYTES
    low = _find_char_start(data, start - _CONTEXT_BYTES)
    high = _find_char_start(data, end + _CONTEXT_BYTES)
    first_bytes = np.flatnonzero(data[low:high] & 0xC0 != 0x80)
    edges = np.searchsorted(first_bytes, text_offsets - low)
    offsets = (
        first_bytes[
            _find_word_starts(_decode_code_points(data[low:high].data), edges, classes)
        ]
        + low
    )
    return offsets[slice(*np.searchsorted(offsets, [start, end]))]


def _find_char_start(data: np.ndarray, offset: int) -> int:
    """Where the character that holds a byte begins; the nearer end of the data for a byte outside."""
    offset = min(max(offset, 0), len(data))
    while offset < len(data) and data[offset] & 0xC0 == 0x80:
        offset -= 1
    return offset


def _find_word_starts(
    points: np.ndarray, text_offsets: np.ndarray, classes: np.ndarray
) -> np.ndarray:
    kinds = classes.take(points)
    is_text_edge = np.zeros(len(points) + 1, bool)
    is_text_edge[text_offsets] = True
    begins = is_text_edge | np.append(run_start_mask(kinds), True)

    # The last white space before a word leaves its run; if it is a blank, it goes with the word.
    is_space = kinds == _SPACE
    last_spaces = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_text_edge[1:-1])
    begins[last_spaces] = True
    begins[last_spaces + 1] = points[last_spaces] != ord(" ")

    apostrophes = np.flatnonzero(begins[:-1] & (points == ord("'")))
    for ending in _ENDINGS:
        found = apostrophes
        for step, letter in enumerate(ending, start=1):
            found = found[~is_text_edge[found + step]]
            found = found[points[found + step] == ord(letter)]
        begins[found + 1] = False
        begins[found + 1 + len(ending)] = True
    return begins[:-1]


def _decode_code_points(utf8: bytes | memoryview) -> np.ndarray:
    return np.frombuffer(str(utf8, "utf-8").encode("utf-32-le"), "<u4")


def _text(points: np.ndarray) -> str:
    return points.astype("<u4").tobytes().decode("utf-32-le")

"""Apply and undo the fill-in-the-middle (FIM) transform (Bavarian et al., 2022) using in-place byte rotation.

Three sentinels are inserted in document order: ``<P>prefix<M>middle<S>suffix``. A single rotation then moves the
suffix before the middle (``psm``) or to the start (``spm``). Rotation uses the three-reversal algorithm, and the
inverse rotation restores the text. Rows are processed independently, so there is no shuffle.
"""

from __future__ import annotations

import itertools
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.arrays import bytes_array, flatten_bytes
from ridelake.llm.summaries import Batches
from ridelake.llm.text import sliced

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"

# Chunk size for scans and reversals, regardless of text length.
_STEP_BYTES = 1 << 20


@dataclass(frozen=True)
class Sentinels:
    """Sentinel tokens that mark the start of the prefix, middle and suffix.

    They must be unambiguous in any surrounding text, so no sentinel may be a prefix of another, and no sentinel's
    first byte may appear at a later position in any sentinel.
    """

    prefix: bytes = b"<P>"
    middle: bytes = b"<M>"
    suffix: bytes = b"<S>"

    def __post_init__(self) -> None:
        tokens = astuple(self)
        is_prefix_free = not any(
            token.startswith(other)
            for token, other in itertools.permutations(tokens, 2)
        )
        if not is_prefix_free or any(
            token[0] in other[1:]
            for token, other in itertools.product(tokens, repeat=2)
        ):
            raise ValueError(
                f"the sentinels {tokens} could be mistaken for each other or run into a text"
            )


def fill_in_middle(
    docs: DataFrame,
    seed: int,
    percent: int = 50,
    spm_percent: int = 50,
    sentinels: Sentinels = Sentinels(),
) -> DataFrame:
    """Apply FIM to ``percent`` of the texts, using the suffix-first format for ``spm_percent`` of those.

    Returns ``doc_id``, the segment count ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and the transformed
    ``output`` for each row. A segment is a word with its leading ASCII whitespace, or a text's trailing whitespace.
    Both split points fall on segment boundaries. The split points and format are derived from the SHA-256 of
    ``<seed>:<doc_id>``, so reruns and duplicate rows give the same result. Equal split points leave the middle empty.

    A text stays ``plain``, with null lengths, if it is not sampled, is empty or null (returned as empty), contains a
    sentinel, or has a null id. Texts are never truncated. Other columns are ignored, and empty input produces empty
    output.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    split_hash_a, split_hash_b, sample_hash, form_hash = (
        F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)
    )
    text = F.make_valid_utf8(F.coalesce("text", F.lit("")))
    has_sentinel = F.greatest(
        *(text.contains(sentinel.decode()) for sentinel in astuple(sentinels))
    )
    is_sampled = (sample_hash % 100 < percent) & (text != "") & ~has_sentinel
    form = F.when(
        is_sampled,
        F.when(form_hash % 100 < spm_percent, SUFFIX_FIRST).otherwise(PREFIX_FIRST),
    ).otherwise(PLAIN)

    def transform_partition(batches: Batches) -> Batches:
        return (_transform_batch(batch, sentinels) for batch in sliced(batches))

    prepared_docs = docs.select(
        F.col("doc_id").cast("long"),
        text.alias("text"),
        form.alias("form"),
        F.array(split_hash_a, split_hash_b).alias("draws"),
    )
    return prepared_docs.mapInArrow(
        transform_partition,
        "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string",
    )


def restore_texts(examples: DataFrame, sentinels: Sentinels = Sentinels()) -> DataFrame:
    """Add a ``restored`` column with the exact original text, reconstructed from ``output`` and ``form`` alone.

    The result is null if either input is null, the format is unknown, or the output lacks the expected sentinels.
    """

    def restore_batch(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        texts = (
            (
                undo_fim_in_place(bytearray(output.as_buffer()), form, sentinels)
                if output.is_valid
                else None
            )
            for output, form in zip(outputs, forms.to_pylist())
        )
        return pa.array(texts, pa.binary(), size=len(outputs)).cast(pa.string())

    return examples.withColumn(
        "restored", F.arrow_udf(restore_batch, "string")("output", "form")
    )


def apply_fim_in_place(
    text: bytearray, prefix_end: int, middle_end: int, form: str, sentinels: Sentinels
) -> bytearray:
    """Convert a text to the given FIM format in place. The split points are byte offsets."""
    if form != PLAIN:
        text[middle_end:middle_end] = sentinels.suffix
        text[prefix_end:prefix_end] = sentinels.middle
        text[:0] = sentinels.prefix
        middle_start = len(sentinels.prefix) + prefix_end
        suffix_start = len(sentinels.prefix) + len(sentinels.middle) + middle_end
        rotate(text, 0 if form == SUFFIX_FIRST else middle_start, suffix_start)
    return text


def undo_fim_in_place(
    text: bytearray, form: str | None, sentinels: Sentinels
) -> bytearray | None:
    """Undo :func:`apply_fim_in_place`, modifying ``text`` in place."""
    if form == PLAIN:
        return text
    prefix_start, middle_start, suffix_start = map(
        text.find, (sentinels.prefix, sentinels.middle, sentinels.suffix)
    )
    if form == SUFFIX_FIRST and 0 == suffix_start < prefix_start < middle_start:
        rotate(text, suffix_start, prefix_start)
    elif form == PREFIX_FIRST and 0 == prefix_start < suffix_start < middle_start:
        rotate(text, suffix_start, middle_start)
    else:
        return None
    for sentinel in (sentinels.suffix, sentinels.middle, sentinels.prefix):
        offset = text.index(sentinel)
        del text[offset : offset + len(sentinel)]
    return text


def rotate(text: bytearray, start: int, split: int) -> None:
    """Swap ``text[start:split]`` and ``text[split:]`` by reversing each block and then the combined range."""
    _reverse(text, start, split)
    _reverse(text, split, len(text))
    _reverse(text, start, len(text))


def _reverse(text: bytearray, start: int, end: int) -> None:
    while size := min(_STEP_BYTES, (end - start) // 2):
        left = slice(start, start + size)
        right = slice(end - size, end)
        text[left], text[right] = text[right][::-1], text[left][::-1]
        start, end = left.stop, right.start


def _transform_batch(batch: pa.RecordBatch, sentinels: Sentinels) -> pa.RecordBatch:
    data, offsets = flatten_bytes(batch["text"])
    boundaries = _find_split_boundaries(data, offsets)
    segment_offsets = np.searchsorted(boundaries, offsets)
    segment_counts = np.diff(segment_offsets)
    split_hashes = batch["draws"].flatten().fill_null(0).to_numpy().reshape(-1, 2)
    split_points = boundaries[
        segment_offsets[:-1, None]
        + np.sort(split_hashes % (segment_counts[:, None] + 1))
    ]

    parts = bytes_array(
        data,
        np.append(np.column_stack([offsets[:-1], split_points]), len(data)),
        pa.string(),
    )
    char_counts = pc.utf8_length(parts).to_numpy().reshape(-1, 3)
    is_plain = np.asarray(pc.equal(batch["form"], PLAIN))
    outputs = [
        apply_fim_in_place(bytearray(text.as_buffer()), *ends, form, sentinels)
        for text, ends, form in zip(
            batch["text"],
            (split_points - offsets[:-1, None]).tolist(),
            batch["form"].to_pylist(),
        )
    ]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n": segment_counts,
            "form": batch["form"],
            "prefix_chars": pa.array(char_counts[:, 0], pa.int64(), mask=is_plain),
            "middle_chars": pa.array(char_counts[:, 1], pa.int64(), mask=is_plain),
            "output": pa.array(outputs, pa.binary()).cast(pa.string()),
        }
    )


def _find_split_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the sorted byte offsets of valid split points: each text's start and end, and the end of each word."""
    boundaries = [text_offsets]
    for start in range(0, len(data), _STEP_BYTES):
        chunk = data[start : start + _STEP_BYTES + 1]
        is_whitespace = (chunk == 0x20) | ((chunk >= 0x09) & (chunk <= 0x0D))
        boundaries.append(
            np.flatnonzero(is_whitespace[1:] & ~is_whitespace[:-1]) + start + 1
        )
    sorted_boundaries = np.sort(np.concatenate(boundaries), kind="stable")
    return sorted_boundaries[np.diff(sorted_boundaries, prepend=-1) > 0]

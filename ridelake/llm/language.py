"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share hash functions and are packed
with one bit per language in every cell, so a single lookup returns a bitmask of all languages that contain an
n-gram. A text's hits are counted per language and corrected for each filter's false positive rate. In scripts
with thousands of characters, each character is treated as a word because longer sequences rarely repeat.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.lists import array_literal
from ridelake.llm.arrays import (
    ngram_hashes,
    list_sums,
    lengths_to_offsets,
    owners,
    ranges,
)
from ridelake.llm.summaries import Batches, share
from ridelake.llm.text import (
    HANGUL,
    IDEOGRAPHIC,
    normalize_code_points,
    folding_table,
    sliced,
    iter_row_slices,
)
from ridelake.operators.bounded import collect_small
from ridelake.schemas import DOUBLE, STRING, record
from ridelake.scratch import scratch_tables

UNDETERMINED = "und"
MAX_LANGUAGES = 512

_NUM_HASHES = 3
# Cells per n-gram of the language with the most n-grams, chosen for a false positive rate of about 1%.
_CELLS_PER_NGRAM = 12
_MIN_CELLS = 1 << 20
# Broadcast size limit. Filters capped at this size still hold every n-gram, at a higher false positive rate.
_MAX_FILTER_BYTES = 256 << 20
_CELLS_PER_ROW = 1 << 16
# A language's filter includes an n-gram if its rate is at least this fraction of its highest rate in any language.
_MIN_RELATIVE_RATE = 0.3
_THRESHOLD_SCHEMA = record(lang=STRING, bar=DOUBLE)
_SLICE_BYTES = 1 << 17
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


class LanguageFilters:
    """Bloom filters for ``languages``, where language ``i`` uses bit ``i % 8`` of the cells in ``planes[i // 8]``.

    ``expected_scores`` gives the expected score of an unseen text in each language and defaults to 1.
    """

    def __init__(
        self,
        languages: Sequence[str],
        planes: np.ndarray,
        ngram_orders: Sequence[int],
        char_table: np.ndarray,
        expected_scores: Sequence[float] | None = None,
    ) -> None:
        self.usual_scores = dict(
            zip(languages, expected_scores or [1.0] * len(languages))
        )
        self.languages = list(languages)
        self.planes = planes
        self.orders = tuple(ngram_orders)
        self.table = char_table
        set_bits = np.concatenate(
            [
                [np.count_nonzero(plane & 1 << bit) for bit in range(8)]
                for plane in planes
            ]
        )
        self.false_positive_rates = (set_bits / (planes.shape[1] + 1)) ** _NUM_HASHES

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Return an unbiased estimate of the fraction of each text's n-grams in each language, indexed by bit."""
        hits = np.zeros((len(texts), len(self.planes), 8))
        totals = np.zeros((len(texts), 1))
        for ngrams, offsets in _char_ngram_hashes(texts, self.orders, self.table):
            cells, bin_offsets = (
                _bloom_indices(ngrams, self.planes.shape[1]),
                owners(offsets) << 8,
            )
            totals[:, 0] += np.diff(offsets)
            for plane_idx, plane in enumerate(self.planes):
                masks = np.bitwise_and.reduce([plane.take(probe) for probe in cells])
                mask_counts = np.bincount(
                    bin_offsets + masks, minlength=len(texts) << 8
                ).reshape(-1, 256)
                hits[:, plane_idx] += mask_counts @ _BITS_OF_BYTE
        hit_rates = hits.reshape(len(texts), -1) / np.maximum(totals, 1)
        return (hit_rates - self.false_positive_rates) / (1 - self.false_positive_rates)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return ``lang_pred`` and ``score`` for each text."""
        best_idx = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = np.asarray(
                pc.match_substring_regex(texts, r"\pL").fill_null(False)
            )
            for rows in iter_row_slices(texts, _SLICE_BYTES):
                hit_rates = self.shares(texts[rows])[:, : len(self.languages)]
                best_idx[rows], scores[rows] = hit_rates.argmax(axis=1), hit_rates.max(
                    axis=1
                ).clip(0, 1)
            best_idx[~has_letter], scores[~has_letter] = len(self.languages), 0
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_idx)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "score"]
        )


def train_language_filters(
    labelled_docs: DataFrame,
    ngram_orders: Sequence[int] = (3, 4),
    texts_per_language: int = 5_000,
) -> LanguageFilters:
    """Train filters on ``text`` and ``lang``. Rows where either is null are dropped; duplicates count once.

    Languages with more than ``texts_per_language`` rows are downsampled to about that many by text hash. Each
    filter holds all of its language's characteristic n-grams in the sample for the given ``ngram_orders``, and
    is sized from the n-gram count. Raises if there are more than :data:`MAX_LANGUAGES` labels.
    """
    char_table = folding_table("LM", (*IDEOGRAPHIC, *HANGUL))
    examples = labelled_docs.select("lang", "text").dropna()
    lang_counts = sorted(
        collect_small(examples.groupBy("lang").count(), MAX_LANGUAGES),
        key=lambda row: (-row[1], row[0]),
    )
    if not lang_counts:
        return LanguageFilters([], np.zeros((1, 1), np.uint8), ngram_orders, char_table)

    languages, row_counts = map(list, zip(*lang_counts))
    bit_col = (F.array_position(F.lit(languages), F.col("lang")) - 1).cast("int")
    is_sampled = (
        F.pmod(F.xxhash64("text"), F.lit(row_counts)[bit_col]) < texts_per_language
    )

    def count_ngrams(batches: Batches) -> Batches:
        for batch in sliced(batches):
            for lang_bit in batch["bit"].unique():
                texts = batch["text"].filter(pc.equal(batch["bit"], lang_bit))
                for ngrams, _ in _char_ngram_hashes(texts, ngram_orders, char_table):
                    ngrams, counts = np.unique(
                        ngrams.view(np.int64), return_counts=True
                    )
                    yield pa.record_batch(
                        {
                            "bit": pa.repeat(lang_bit, len(ngrams)),
                            "gram": ngrams,
                            "count": counts,
                        }
                    )

    sample = examples.filter(is_sampled).select(bit_col.alias("bit"), "text").distinct()
    grouped_counts = sample.mapInArrow(
        count_ngrams, "bit int, gram long, count long"
    ).groupBy("bit", "gram")
    with scratch_tables(labelled_docs.sparkSession) as checkpoint:
        frequencies = checkpoint(grouped_counts.agg(F.sum("count").alias("times")))
        lang_ngrams = checkpoint(_select_language_ngrams(frequencies, len(languages)))
        # Good-Turing estimate: an n-gram in a new text is as likely to be known as a training n-gram is to repeat.
        expected_score = F.sum(F.when(F.col("times") > 1, F.col("rate")).otherwise(0.0))
        ngram_counts, expected_scores = _collect_language_totals(
            lang_ngrams, len(languages), F.count("*"), expected_score
        )
        return LanguageFilters(
            languages,
            _build_bit_planes(lang_ngrams, len(languages), max(ngram_counts)),
            ngram_orders,
            char_table,
            expected_scores,
        )


def _collect_language_totals(
    df: DataFrame, n_languages: int, *agg_exprs: Column
) -> list[list]:
    totals_by_bit = {
        bit: values
        for bit, *values in collect_small(
            df.groupBy("bit").agg(*agg_exprs), MAX_LANGUAGES
        )
    }
    return list(
        map(
            list,
            zip(
                *(
                    totals_by_bit.get(bit, [0] * len(agg_exprs))
                    for bit in range(n_languages)
                )
            ),
        )
    )


def _select_language_ngrams(frequencies: DataFrame, n_languages: int) -> DataFrame:
    """Select the n-grams for each language's filter, with their relative frequency in that language as ``rate``."""
    (totals,) = _collect_language_totals(frequencies, n_languages, F.sum("times"))
    rates = frequencies.withColumn("rate", F.col("times") / F.lit(totals)[F.col("bit")])
    max_rate = F.max("rate").over(Window.partitionBy("gram"))
    return (
        rates.withColumn("highest", max_rate)
        .filter(F.col("rate") >= _MIN_RELATIVE_RATE * F.col("highest"))
        .drop("highest")
    )


def _build_bit_planes(
    lang_ngrams: DataFrame, n_languages: int, max_ngrams: int
) -> np.ndarray:
    """Build the bit planes. Executors fill the cells in chunks, so no n-grams are collected to the driver."""
    n_planes = -(-n_languages // 8)
    target_width = max(_MIN_CELLS, 1 << (max_ngrams * _CELLS_PER_NGRAM).bit_length())
    width = min(target_width, 1 << (_MAX_FILTER_BYTES // n_planes).bit_length() - 1)
    low_bits = F.col("gram").bitwiseAND(width - 1)
    high_bits = F.shiftrightunsigned("gram", 32)
    cell = F.explode(
        F.array(
            *((low_bits + probe * high_bits) % width for probe in range(_NUM_HASHES))
        )
    )
    chunks = (
        lang_ngrams.select("bit", cell.alias("cell"))
        .groupBy((F.shiftright("bit", 3) * width + F.col("cell")).alias("cell"))
        .agg(F.expr("bit_or(shiftleft(1, bit % 8))").alias("mask"))
        .withColumn("first", F.col("cell") - F.col("cell") % _CELLS_PER_ROW)
        .groupBy("first")
    )

    def fill_chunk(key: tuple[pa.Scalar], cells: pa.Table) -> pa.Table:
        masks = np.zeros(_CELLS_PER_ROW, np.uint8)
        masks[cells["cell"].to_numpy() % _CELLS_PER_ROW] = cells["mask"].to_numpy()
        return pa.table({"first": list(key), "masks": [masks.tobytes()]})

    planes = np.zeros(n_planes * width, np.uint8)
    for offset, masks in chunks.applyInArrow(
        fill_chunk, "first long, masks binary"
    ).collect():
        planes[offset : offset + _CELLS_PER_ROW] = np.frombuffer(masks, np.uint8)
    return planes.reshape(n_planes, width)


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Predict each row's language from its full text alone, returning ``doc_id``, ``lang_pred`` and ``score``.

    The score, from 0 to 1, is the fraction of the text's n-grams found in the language, corrected for false
    positives. Ties are broken by most training rows, then by language name. Null texts and texts with no letters
    get ``und`` with score 0, as do all texts if the filters have no languages. Null ids and duplicate rows pass
    through. Other columns are ignored, and empty input gives empty output.
    """
    return docs.select(
        "doc_id", _predict_language(docs, filters).alias("found")
    ).select("doc_id", "found.*")


def filter_by_language(
    docs: DataFrame,
    filters: LanguageFilters,
    min_score: float = 0.3,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows whose full text is classified as one of ``languages`` (default: any trained language).

    The inclusive threshold is ``min_score`` times the language's expected score, which avoids penalising languages
    whose training sample covers few of their n-grams. Null texts and texts with no letters are dropped; the rows
    that pass are unchanged. Null ids and duplicate rows get no special handling, and empty input gives empty output.
    """
    allowed_langs = [
        lang for lang in filters.languages if languages is None or lang in languages
    ]
    thresholds = array_literal(
        [
            {"lang": lang, "bar": min_score * filters.usual_scores[lang]}
            for lang in allowed_langs
        ],
        _THRESHOLD_SCHEMA,
    )
    scored = docs.select(
        F.struct("*").alias("row"), _predict_language(docs, filters).alias("found")
    )
    threshold = F.try_element_at(F.map_from_entries(thresholds), "found.lang_pred")
    return scored.filter(F.col("found.score") >= threshold).select("row.*")


def _predict_language(docs: DataFrame, filters: LanguageFilters) -> Column:
    broadcast_filters = share(docs.sparkSession, filters)

    def predict(texts: pa.Array) -> pa.Array:
        return broadcast_filters.value.predict(texts)

    return F.arrow_udf(predict, "lang_pred string, score double")("text")


def _char_ngram_hashes(
    texts: pa.Array, ngram_orders: Sequence[int], char_table: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram hashes and their offsets for each order. Runs of non-letters collapse to a single space."""
    code_points, offsets = normalize_code_points(texts, char_table)
    is_letter = code_points != ord(" ")
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[offsets[:-1]] = True
    code_points = code_points[keep_mask]
    lengths = list_sums(keep_mask, offsets)
    for order in ngram_orders:
        counts = np.maximum(lengths - order + 1, 0)
        yield ngram_hashes(code_points, order).take(
            ranges(lengths_to_offsets(lengths)[:-1], counts)
        ), lengths_to_offsets(counts)


def _bloom_indices(ngrams: np.ndarray, width: int) -> list[np.ndarray]:
    """Compute each n-gram's Bloom filter indices by double hashing. ``width`` must be a power of two."""
    return [
        (ngrams + probe * (ngrams >> 32)).view(np.int64) & width - 1
        for probe in range(_NUM_HASHES)
    ]

"""Benchmark decontamination by greedy string tiling with running Karp-Rabin matching (Wise, 1993).

Documents and benchmark items are joined on *seeds*, their shared n-grams of ``min_match`` words. Candidate pairs
with enough seeds are tiled: the longest common run is marked in both texts, then the longest among the unmarked
words, and so on. Tiles may appear in any order, so an item is detected even if its parts were rearranged.
"""

from __future__ import annotations

import functools
import heapq
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import ArrayType

from ridelake.llm.arrays import (
    GOLDEN_RATIO_64,
    ngram_hashes,
    list_array,
    lengths_to_offsets,
    ranges,
)
from ridelake.llm.summaries import Batches, build_bloom_filter, share
from ridelake.llm.text import (
    IDEOGRAPHIC,
    SOUTH_EAST_ASIAN,
    UNSPACED_SCRIPTS,
    normalize_words,
    folding_table,
    sliced,
)
from ridelake.operators.bounded import broadcast_if_small, distinct_values
from ridelake.operators.keyed import lookup_join
from ridelake.schemas import LONG, record
from ridelake.scratch import materialize, scratch_tables

_ROW_KEY = ["doc_id", "text_hash"]
_FIRST_SEARCH_LENGTH = 32
# Seeds that occur in more items than this count as frequent. The threshold affects performance, never the result.
_ITEMS_PER_SEED = 16
_INVERSE_BASE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))
# A document is replicated once per group of candidate items, with about this many item words in each group.
_ITEM_WORDS_PER_GROUP = 1 << 17
# Items with at most this many words occur in any long text by chance.
_TINY_ITEM_WORDS = 2
# Typical word length in scripts written without spaces.
_CHARACTERS_PER_WORD = {IDEOGRAPHIC: 2, SOUTH_EAST_ASIAN: 4}


class Tile(NamedTuple):
    """A run of words that an item and a document have in common."""

    item_start: int
    doc_start: int
    length: int


_TILES = pa.list_(pa.struct([(name, pa.int32()) for name in Tile._fields]))
_TILED = pa.struct(
    [("item_id", pa.int64()), ("coverage", pa.float64()), ("tiles", _TILES)]
)


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 4, min_coverage: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``coverage`` and ``tiles`` for each matching document-item pair.

    Coverage is the fraction of the item's words covered by tiles of at least ``min_match`` words, and must reach
    ``min_coverage``. Words are lowercased runs of letters and digits, and positions are word offsets. In scripts
    without spaces, positions are character offsets and the minimum tile length is scaled by the typical word length.

    Items with fewer than ``min_match`` words must match in full. Items of one or two words must also make up
    ``min_coverage`` of the document. Texts are never truncated. Documents and items without words never match.
    Null IDs are preserved, and duplicate rows count once. Ties between equally long runs are broken by the earliest
    position in the item, then in the document. Other columns are ignored. If either input is empty, so is the
    result.
    """
    return _compute_matches(docs, benchmark, min_match, min_coverage).drop("text_hash")


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 4, min_coverage: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and the matched item count (``n_items``) for each row of ``docs``.

    ``item_id``, ``coverage`` and ``n_tiles`` describe the best match from :func:`find_benchmark_matches`, with ties
    broken by the lowest item ID. For clean rows they are null, 0 and 0.
    """
    sort_key = F.struct(
        (-F.col("coverage")).alias("lack"),
        "item_id",
        "coverage",
        F.size("tiles").alias("n_tiles"),
    )
    best_matches = (
        _compute_matches(docs, benchmark, min_match, min_coverage)
        .groupBy(*_ROW_KEY)
        .agg(F.count("*").alias("n_items"), F.min(sort_key).alias("best"))
        .select(*_ROW_KEY, "n_items", "best.item_id", "best.coverage", "best.n_tiles")
    )
    report = lookup_join(
        docs.select("doc_id", F.xxhash64("text").alias("text_hash")),
        best_matches,
        _ROW_KEY,
        "left",
    )
    return report.fillna(0, ["n_items", "coverage", "n_tiles"]).select(
        "doc_id",
        (F.col("n_items") > 0).alias("contaminated"),
        "n_items",
        "item_id",
        "coverage",
        "n_tiles",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 4, min_coverage: float = 0.5
) -> DataFrame:
    """Drop the rows matched by :func:`find_benchmark_matches` and return the rest unchanged."""
    matched = broadcast_if_small(
        _compute_matches(docs, benchmark, min_match, min_coverage)
        .select(*_ROW_KEY)
        .distinct()
    )
    rows = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row")
    )
    return lookup_join(rows, matched, _ROW_KEY, "left_anti").select("row.*")


def _compute_matches(
    docs: DataFrame, benchmark: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be positive, and min_coverage above 0 and at most 1"
        )
    spark = docs.sparkSession
    fold_table = share(spark, folding_table("LMN", UNSPACED_SCRIPTS))
    rows = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text"
    )

    def tokenize_items(batches: Batches) -> Batches:
        for batch in sliced(batches):
            words = normalize_words(batch["text"], fold_table.value)
            hashes = words.hashes()
            token_counts = np.diff(words.offsets)
            tokens_per_word = _characters_per_word(batch["text"], token_counts)
            item_seed_lengths = np.minimum(token_counts, min_match * tokens_per_word)
            for seed_length in np.unique(
                item_seed_lengths[item_seed_lengths > 0]
            ).tolist():
                seeds, seed_offsets = _seed_hashes(hashes, words.offsets, seed_length)
                columns = {
                    "item_id": batch["item_id"],
                    "words": list_array(hashes.view(np.int64), words.offsets),
                    "seeds": list_array(seeds.view(np.int64), seed_offsets),
                    "run": item_seed_lengths.astype(np.int32),
                    "is_tiny": token_counts <= _TINY_ITEM_WORDS * tokens_per_word,
                }
                yield pa.record_batch(columns).filter(item_seed_lengths == seed_length)

    def find_seeds(batches: Batches) -> Batches:
        for batch in sliced(batches):
            words = normalize_words(batch["text"], fold_table.value)
            hashes = words.hashes()
            doc_lengths = batch.select(["text_hash"]).append_column(
                "doc_words", pa.array(np.diff(words.offsets))
            )
            for seed_length in seed_lengths:
                seeds, offsets = _seed_hashes(hashes, words.offsets, seed_length)
                hits = np.flatnonzero(seed_filter.value.may_contain(seeds))
                row_ids = np.searchsorted(offsets, hits, "right") - 1
                yield doc_lengths.take(row_ids).append_column(
                    "key", pa.array(seeds[hits].view(np.int64))
                )

    def tile_groups(batches: Batches) -> Batches:
        for batch in sliced(batches):
            words = normalize_words(batch["text"], fold_table.value)
            hashed_docs = np.split(words.hashes(), words.offsets[1:-1])
            results = [
                list(_tile_items(doc, items.values))
                for doc, items in zip(hashed_docs, batch["items"])
            ]
            yield batch.select(_ROW_KEY).append_column(
                "found", pa.array(results, pa.list_(_TILED))
            )

    with scratch_tables(spark) as checkpoint:
        items = checkpoint(
            benchmark.select(F.col("item_id").cast("long"), "text")
            .distinct()
            .mapInArrow(
                tokenize_items,
                "item_id long, words array<long>, seeds array<long>, run int, is_tiny boolean",
            )
            .withColumn("item_no", F.monotonically_increasing_id())
        )
        seed_index = checkpoint(
            build_seed_index(items, F.col("run"), min_coverage, carry=["is_tiny"])
        )
        seed_lengths = distinct_values(items, "run")
        postings = broadcast_if_small(seed_index)
        seed_filter = share(spark, build_bloom_filter(seed_index, keys_per_word=0.25))
        # Every tiled word belongs to a shared seed, so the seeds give an upper bound on coverage.
        candidates = checkpoint(
            lookup_join(
                rows.mapInArrow(
                    find_seeds, "text_hash long, doc_words long, key long"
                ).distinct(),
                postings,
                ["key"],
            )
            .where(
                ~F.col("is_tiny")
                | (F.col("n_words") / F.col("doc_words") >= min_coverage)
            )
            .groupBy("text_hash", "item_no", "n_words", "run", "conceded")
            .agg(F.sum("count").alias("shared"))
            .where(
                (F.col("conceded") + F.col("shared") * F.col("run")) / F.col("n_words")
                >= min_coverage
            )
            .select("text_hash", "item_no", "n_words")
        )
        n_groups = F.ceil(F.sum("n_words") / _ITEM_WORDS_PER_GROUP).alias("groups")
        candidate_docs = broadcast_if_small(
            candidates.groupBy("text_hash").agg(n_groups)
        )
        item_groups = (
            lookup_join(candidates, candidate_docs, ["text_hash"])
            .join(items, "item_no")
            .groupBy("text_hash", F.pmod(F.xxhash64("item_no"), "groups"))
            .agg(F.collect_list(F.struct("item_id", "words", "run")).alias("items"))
            .select("text_hash", "items")
        )
        tiled = lookup_join(
            rows.join(candidate_docs, "text_hash", "left_semi"),
            item_groups,
            ["text_hash"],
        ).mapInArrow(
            tile_groups,
            record(
                doc_id=LONG, text_hash=LONG, found=ArrayType(from_arrow_type(_TILED))
            ),
        )
        matches = tiled.select(*_ROW_KEY, F.inline("found"))
        return materialize(matches.where(F.col("coverage") >= min_coverage).distinct())


def _characters_per_word(texts: pa.Array, token_counts: np.ndarray) -> np.ndarray:
    """Estimate the tokens per word for each text: 1 unless the text is mostly in an unspaced script."""
    tokens_per_word = np.ones(len(texts), np.int64)
    for blocks, n_chars in _CHARACTERS_PER_WORD.items():
        pattern = (
            "["
            + "".join(rf"\x{{{block[0]:x}}}-\x{{{block[-1]:x}}}" for block in blocks)
            + "]"
        )
        tokens_per_word[
            2 * pc.count_substring_regex(texts, pattern).fill_null(0).to_numpy()
            > token_counts
        ] = n_chars
    return tokens_per_word


def _tile_items(
    doc: np.ndarray, items: pa.StructArray
) -> Iterator[tuple[int | None, float, list[Tile]]]:
    """Yield each item's ID, coverage and tiles.

    The document is indexed once per seed length, and each item is compared only with the spans that share its seeds.
    """

    @functools.cache
    def get_doc_index(seed_length: int) -> tuple[np.ndarray, np.ndarray]:
        starts = np.argsort(
            seeds := _seed_hashes(doc, np.array([0, len(doc)]), seed_length)[0]
        )
        return seeds[starts], starts

    for item in items:
        words, seed_length = (
            item["words"].values.to_numpy().view(np.uint64),
            item["run"].as_py(),
        )
        (seeds, starts), item_seeds = get_doc_index(seed_length), np.unique(
            _seed_hashes(words, np.array([0, len(words)]), seed_length)[0]
        )
        low, high = (
            np.searchsorted(seeds, item_seeds, side) for side in ("left", "right")
        )
        positions = np.unique(
            starts[ranges(low, high - low), None] + np.arange(seed_length)
        )
        # Replace each skipped span with a sentinel word that occurs in no text.
        gaps = np.flatnonzero(np.diff(positions) > 1) + 1
        tiles, positions = greedy_string_tiling(
            words, np.insert(doc[positions], gaps, 0), seed_length
        ), np.insert(positions, gaps, -1)
        coverage = sum(tile.length for tile in tiles) / len(words)
        yield item["item_id"].as_py(), coverage, [
            tile._replace(doc_start=positions[tile.doc_start]) for tile in tiles
        ]


def build_seed_index(
    items: DataFrame,
    min_match: int | Column,
    min_coverage: float,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Build the inverted seed index: ``key``, ``item_no``, ``n_words``, ``run``, ``count`` and ``conceded``.

    Documents are joined on ``key``, so a phrase shared by many items, such as a prompt, would pair all of them with
    every document that contains it. These frequent seeds are pruned, and the words they cover are assumed to match
    every document (counted in ``conceded``). No match is lost, because those words alone never reach
    ``min_coverage``: where they would, only the most frequent seeds are pruned, up to half of that threshold.
    """
    sized_items = items.withColumns(
        {"n_words": F.size("words"), "run": F.lit(min_match)}
    )
    seeds = sized_items.select(
        "item_no", "n_words", "run", *carry, F.posexplode("seeds").alias("start", "key")
    )
    postings = seeds.groupBy("key", "item_no", "n_words", "run", *carry).count()
    frequent = (
        postings.groupBy("key")
        .agg(F.count("*").alias("holders"))
        .where(F.col("holders") > _ITEMS_PER_SEED)
    )

    item_window = Window.partitionBy("item_no")
    frequency_order = (F.desc("holders"), "key")
    pruned = (
        lookup_join(seeds, frequent, ["key"])
        .withColumn(
            "word", F.explode(F.sequence("start", F.col("start") + F.col("run") - 1))
        )
        .withColumn(
            "is_new",
            F.row_number().over(
                Window.partitionBy("item_no", "word").orderBy(*frequency_order)
            )
            == 1,
        )
        .withColumn(
            "words_so_far",
            F.count_if("is_new").over(item_window.orderBy(*frequency_order)),
        )
        .withColumn("words_in_all", F.count_if("is_new").over(item_window))
        .where(
            F.least("words_in_all", 2 * F.col("words_so_far")) / F.col("n_words")
            < min_coverage
        )
    )
    pruned_word_counts = pruned.groupBy("item_no").agg(
        F.max("words_so_far").alias("conceded")
    )
    retained = postings.join(pruned, ["key", "item_no"], "left_anti")
    return retained.join(pruned_word_counts, "item_no", "left").fillna(0, ["conceded"])


def _seed_hashes(
    hashes: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    counts = np.maximum(np.diff(offsets) - length + 1, 0)
    return ngram_hashes(hashes, length)[
        ranges(offsets[:-1], counts)
    ], lengths_to_offsets(counts)


class _MarkableSequence:
    """A sequence of word hashes that tracks which words are covered by tiles."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        self.marked = np.zeros(len(words), bool)
        self._sums = np.cumulative_sum(
            words * np.cumprod(np.full(len(words), GOLDEN_RATIO_64)),
            include_initial=True,
        )
        self._unshift = np.cumprod(np.full(len(words), _INVERSE_BASE))

    def open_runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and Karp-Rabin hash of every unmarked run of ``length`` words."""
        marked_cumsum = lengths_to_offsets(self.marked)
        starts = np.flatnonzero(marked_cumsum[length:] == marked_cumsum[:-length])
        return (
            starts,
            (self._sums[starts + length] - self._sums[starts]) * self._unshift[starts],
        )


def greedy_string_tiling(
    item_words: np.ndarray, doc_words: np.ndarray, min_match: int
) -> list[Tile]:
    """Return the tiles of two word hash sequences, longest first, halving the search length down to ``min_match``."""
    item = _MarkableSequence(item_words)
    doc = _MarkableSequence(doc_words)
    tiles = []
    search_length = max(_FIRST_SEARCH_LENGTH, min_match)
    while True:
        queue = sorted(
            (-match.length, match)
            for match in _find_maximal_matches(item, doc, search_length)
        )
        while queue:
            match = heapq.heappop(queue)[1]
            item_span = slice(match.item_start, match.item_start + match.length)
            doc_span = slice(match.doc_start, match.doc_start + match.length)
            usable = (
                ~item.marked[item_span]
                & ~doc.marked[doc_span]
                & (item.words[item_span] == doc.words[doc_span])
            )
            if usable.all():
                item.marked[item_span] = doc.marked[doc_span] = True
                tiles.append(match)
                continue
            # A longer tile overlaps this match. Requeue the remaining segments that are long enough.
            for start, end in (
                np.flatnonzero(np.diff(usable, prepend=False, append=False))
                .reshape(-1, 2)
                .tolist()
            ):
                if end - start >= search_length:
                    remainder = Tile(
                        match.item_start + start, match.doc_start + start, end - start
                    )
                    heapq.heappush(queue, (-remainder.length, remainder))
        if search_length == min_match or item.marked.all():
            return tiles
        search_length = max(search_length // 2, min_match)


def _find_maximal_matches(
    item: _MarkableSequence, doc: _MarkableSequence, length: int
) -> Iterator[Tile]:
    """Yield the unmarked common runs of at least ``length`` words that cannot be extended.

    Item runs are looked up one at a time, so memory use stays linear even if both texts repeat a single word.
    """
    (item_starts, item_hashes), (doc_starts, doc_hashes) = item.open_runs(
        length
    ), doc.open_runs(length)
    hash_order = np.argsort(doc_hashes, kind="stable")
    low, high = (
        np.searchsorted(doc_hashes[hash_order], item_hashes, side)
        for side in ("left", "right")
    )
    # A diagonal is an offset between the texts. For each one, track the start of its latest match and latest run.
    match_starts, last_run_starts = np.full((2, len(item.words) + len(doc.words)), -2)

    def emit_matches(diagonals: np.ndarray) -> Iterator[Tile]:
        for diagonal in diagonals[match_starts[diagonals] >= 0].tolist():
            start = int(match_starts[diagonal])
            yield Tile(
                start,
                start + diagonal - len(item.words),
                int(last_run_starts[diagonal]) - start + length,
            )

    for run_idx in np.flatnonzero(low < high):
        start = item_starts[run_idx]
        diagonals = (
            doc_starts[hash_order[low[run_idx] : high[run_idx]]]
            - start
            + len(item.words)
        )
        new_match_diagonals = diagonals[last_run_starts[diagonals] != start - 1]
        yield from emit_matches(new_match_diagonals)
        match_starts[new_match_diagonals], last_run_starts[diagonals] = start, start
    yield from emit_matches(np.arange(len(match_starts)))

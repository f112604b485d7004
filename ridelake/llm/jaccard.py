"""An exact n-gram Jaccard self-join by vertical partitioning (Rong et al., ICDE 2017).

N-grams are globally ordered by hash, and the hash range is partitioned into equal fragments. This splits each
document's shingle set into one segment per fragment. The overlap of two sets is computed per fragment, and the
partial overlaps are summed per pair.

Five optimisations keep the number of candidate pairs close to the number of documents, with no false negatives:

* Documents are prefiltered on the first fragments. Most have so many unique n-grams there that they cannot reach
  the threshold, whatever their overlap in the other fragments.
* Documents with identical sets are deduplicated into one equivalence class.
* Similar sets must share some of their rarest n-grams, so only those are indexed (prefix filtering).
* Each segment has a 64-bit parity bitmap. The Hamming distance between two bitmaps is a lower bound on the number
  of n-grams in which the segments differ.
* Each class is first verified against a single pivot. Pairs that end up in the same connected component are
  skipped; all remaining candidates are verified.

N-grams are compared by 64-bit hashes and sets by 128-bit digests.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.arrays import (
    ngram_hashes,
    list_array,
    lengths_to_offsets,
    owners,
    ranges,
    sorted_unique_per_list,
)
from ridelake.llm.summaries import Batches
from ridelake.llm.text import Words, sliced
from ridelake.operators.bounded import broadcast_if_small
from ridelake.operators.graphs import find_component_representatives
from ridelake.operators.keyed import drop_exact_duplicates, lookup_join, union_by_name
from ridelake.scratch import Materialize, materialize, scratch_tables

_ROW_KEY = ["doc_id", "text_hash"]
_SET_SIZE_SCHEMA = "doc_id long, text_hash long, size long"
_SEGMENTS_SCHEMA = f"{_SET_SIZE_SCHEMA}, digest binary, segments array<array<long>>, parities array<long>"
_ENTRY_COLUMNS = ["node", "size", "room", "parities", "component"]
# The fraction of fragments used by the prefilter, as a multiple of (1 - threshold).
_FIRST_FRAGMENTS_MARGIN = 1.75
# Prefixes are extended so that similar sets share this many indexed n-grams, which unrelated sets rarely do.
_MIN_SIGNATURE_MATCHES = 2
# Run more pivot passes while the index would generate more than this many candidate pairs per entry.
_PAIRS_PER_ENTRY = 8
_PIVOT_PASSES = 3
_ENTRIES_PER_BLOCK = 1024
_NGRAMS_PER_TASK = 2_000_000


def jaccard_components(
    docs: DataFrame, n: int = 5, threshold: float = 0.8, n_fragments: int = 16
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``class_id`` per row.

    A text's shingle set holds its distinct word n-grams, with A-Z lower-cased; a text with fewer than ``n`` words
    is a single shingle. Two documents match if the Jaccard similarity of their sets is at least ``threshold``
    (inclusive). ``component_id`` is the minimum id in the connected component, and ``class_id`` is the minimum id
    among documents with an identical set.

    Null, empty and blank texts have no shingles and never match. Rows with a null id never match either, and get
    null output ids. Texts are not truncated. Duplicate rows each get a result, and rows that share an id are
    evaluated on their own texts. Other columns are ignored, and empty input gives empty output. ``n_fragments``
    affects performance only.
    """
    with scratch_tables(docs.sparkSession) as checkpoint:
        join = _Join(docs, n, threshold, n_fragments, checkpoint)
        labelled = lookup_join(
            join.rows, broadcast_if_small(join.labels()), _ROW_KEY, "left"
        )
        id_cols = (
            F.coalesce(name, "doc_id").alias(name)
            for name in ("component_id", "class_id")
        )
        return materialize(
            labelled.select("doc_id", F.col("size").alias("n_shingles"), *id_cols)
        )


def drop_near_duplicates(
    docs: DataFrame, n: int = 5, threshold: float = 0.8, n_fragments: int = 16
) -> DataFrame:
    """Deduplicate ``docs``, keeping one full row with the minimum id per :func:`jaccard_components` component.

    All unmatched rows are kept.
    """
    with scratch_tables(docs.sparkSession) as checkpoint:
        labels = materialize(
            _Join(docs, n, threshold, n_fragments, checkpoint).labels()
        )
    rows = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row")
    )
    labelled = lookup_join(rows, broadcast_if_small(labels), _ROW_KEY, "left")
    representatives = drop_exact_duplicates(
        labelled.filter(F.col("doc_id") == F.col("component_id")), _ROW_KEY
    )
    return (
        labelled.filter(F.col("component_id").isNull())
        .union(representatives)
        .select("row.*")
    )


def jaccard_edges(
    docs: DataFrame, n: int = 5, threshold: float = 0.8, n_fragments: int = 16
) -> DataFrame:
    """Return ``class_id``, ``other_id`` and ``jaccard`` for every edge between :func:`jaccard_components` classes.

    Unlike the component labels, the output is quadratic in the size of a near-duplicate cluster.
    """
    with scratch_tables(docs.sparkSession) as checkpoint:
        join = _Join(docs, n, threshold, n_fragments, checkpoint)
        edges = join.links_among(join.open_pairs(join.spanning(join.entries)))
        for endpoint in ("source", "target"):
            edges = edges.join(
                join.classes.select("node", "class_id").toDF(
                    endpoint, f"{endpoint}_id"
                ),
                endpoint,
            )
        id_cols = ("source_id", "target_id")
        return materialize(
            edges.select(
                F.least(*id_cols).alias("class_id"),
                F.greatest(*id_cols).alias("other_id"),
                "jaccard",
            )
        )


class _Join:
    """The intermediate tables of one self-join. A ``node`` is a class of documents with identical shingle sets."""

    def __init__(
        self,
        docs: DataFrame,
        n: int,
        threshold: float,
        n_fragments: int,
        checkpoint: Materialize,
    ) -> None:
        if n < 1 or n_fragments < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "n and fragments must be positive, and the threshold above 0 and at most 1"
            )
        self.threshold = Fraction(threshold).limit_denominator(10_000)
        self._fragments = n_fragments
        self._step_table = checkpoint
        shingle_sets = _ShingleSets(n, n_fragments)
        texts = docs.select(
            F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text"
        )
        self.rows = checkpoint(texts.mapInArrow(shingle_sets.sizes, _SET_SIZE_SCHEMA))

        candidate_docs = texts.join(
            broadcast_if_small(self._hopeful_ids(texts, shingle_sets)),
            "doc_id",
            "left_semi",
        )
        self.members = checkpoint(
            candidate_docs.mapInArrow(shingle_sets.segments, _SEGMENTS_SCHEMA)
        )
        total_ngrams = self.members.agg(F.sum("size")).first()[0] or 0
        self._tasks = max(
            docs.sparkSession.sparkContext.defaultParallelism,
            total_ngrams // _NGRAMS_PER_TASK,
        )
        self.classes = self._save(
            self.members.groupBy("digest", "size")
            .agg(
                F.min("doc_id").alias("class_id"),
                *(F.first(name).alias(name) for name in ("segments", "parities")),
            )
            .coalesce(self._tasks)
            .withColumn("node", F.monotonically_increasing_id())
        )
        self.entries = self._save(self._index())

    def labels(self) -> DataFrame:
        """Return ``class_id`` and ``component_id`` for each distinct row that passed the prefilter."""
        classes = _assign_components(
            self.classes.select("node", "digest", "class_id"), self._leaders()
        )
        component_ids = classes.groupBy("component").agg(
            F.min("class_id").alias("component_id")
        )
        members = self.members.select(*_ROW_KEY, "digest").distinct()
        labelled = lookup_join(
            members, lookup_join(classes, component_ids, ["component"]), ["digest"]
        )
        return self._save(labelled.select(*_ROW_KEY, "class_id", "component_id"))

    def spanning(self, entries: DataFrame) -> DataFrame:
        """Return the index entries of n-grams that occur in multiple components.

        ``inside`` flags the component with the most entries for each n-gram.
        """
        ngram_stats = (
            entries.groupBy("gram", "component")
            .count()
            .groupBy("gram")
            .agg(
                F.sum("count").alias("members"),
                F.max(F.struct("count", "component")).alias("largest"),
            )
            .withColumn("outsiders", F.col("members") - F.col("largest.count"))
            .filter(F.col("outsiders") > 0)
        )
        in_largest = F.col("component") == F.col("largest.component")
        return self._save(
            lookup_join(entries, ngram_stats, ["gram"])
            .withColumn("inside", in_largest)
            .drop("largest")
        )

    def open_pairs(self, spanning_entries: DataFrame) -> DataFrame:
        """Generate all cross-component candidate pairs. Long posting lists are split into blocks to limit skew."""
        n_blocks = F.ceil(F.col("members") / _ENTRIES_PER_BLOCK)
        block_id = F.pmod(F.xxhash64("node"), n_blocks)
        all_block_ids = F.explode(F.sequence(F.lit(0), n_blocks - 1))
        replicated = spanning_entries.filter(~F.col("inside")).select(
            "gram", all_block_ids.alias("block"), _entry_struct().alias("a")
        )
        salted = spanning_entries.select(
            "gram", block_id.alias("block"), "inside", _entry_struct().alias("b")
        )
        is_canonical_pair = F.col("inside") | (F.col("a.node") < F.col("b.node"))
        # A node's side of the join varies by n-gram, so order the endpoints to count matches per undirected pair.
        endpoints = ("a.node", "b.node")
        matches = replicated.join(salted, ["gram", "block"]).filter(is_canonical_pair)
        return self._candidates(matches, F.least(*endpoints), F.greatest(*endpoints))

    def links_among(self, pairs: DataFrame) -> DataFrame:
        """Verify candidate pairs, keeping those whose summed per-fragment overlap meets the threshold."""
        pairs = self._save(pairs)
        nodes = broadcast_if_small(
            pairs.select(F.explode(F.array("source", "target")).alias("node"))
        )
        candidate_classes = self.classes.join(nodes, "node", "left_semi")
        segments = (
            candidate_classes.select("node", F.posexplode("segments"))
            .filter(F.size("col") > 0)
            .hint("merge")
        )
        partial_overlaps = (
            pairs.join(segments.toDF("source", "fragment", "source_grams"), "source")
            .join(
                segments.toDF("target", "fragment", "target_grams"),
                ["target", "fragment"],
            )
            .withColumn(
                "overlap", F.size(F.array_intersect("source_grams", "target_grams"))
            )
        )
        overlap = F.col("overlap")
        size_sum = F.col("sizes")
        return self._save(
            partial_overlaps.groupBy("source", "target", "sizes")
            .agg(F.sum(overlap).alias("overlap"))
            .filter(self._suffices(overlap, size_sum))
            .select(
                "source", "target", (overlap / (size_sum - overlap)).alias("jaccard")
            )
        )

    def _save(self, df: DataFrame) -> DataFrame:
        """Coalesce and materialise ``df``. Little of the corpus passes the prefilter, so fewer files are needed."""
        return self._step_table(df.coalesce(self._tasks))

    def _suffices(self, overlap: Column, size_sum: Column) -> Column:
        """Check whether two sets with this overlap and combined size meet the threshold, using integer arithmetic."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return overlap * (numerator + denominator) >= size_sum * numerator

    def _hopeful_ids(self, texts: DataFrame, shingle_sets: _ShingleSets) -> DataFrame:
        """Prefilter documents, returning the ids that could still meet the threshold.

        A document's overlap is at most its set size minus the n-grams unique to it in the first fragments.
        """
        n_first_fragments = math.ceil(
            shingle_sets.fragments * (1 - self.threshold) * _FIRST_FRAGMENTS_MARGIN
        )
        unique_ngrams = (
            texts.select("doc_id", "text")
            .mapInArrow(
                lambda batches: shingle_sets.first_grams(batches, n_first_fragments),
                "gram long, doc_id long",
            )
            .groupBy("gram")
            .agg(F.count("*").alias("holders"), F.min("doc_id").alias("doc_id"))
            .filter(F.col("holders") == 1)
        )
        max_overlap = F.max("size") - F.count("holders")
        # Counts are aggregated by id and cannot be attributed to a row, so rows with a duplicate id always pass.
        is_candidate = self._suffices(max_overlap, F.max("size") + max_overlap) | (
            F.count("size") > 1
        )
        combined = union_by_name(
            [self.rows.filter(F.col("size") > 0), unique_ngrams]
        ).filter(F.col("doc_id").isNotNull())
        flagged = combined.groupBy("doc_id").agg(is_candidate.alias("is_hopeful"))
        return self._step_table(flagged.filter("is_hopeful").select("doc_id"))

    def _index(self) -> DataFrame:
        """Build an inverted index of each node's rarest shared n-grams.

        ``room`` is an upper bound on the overlap of two sets whose first match is at that entry.
        """
        postings = self.classes.select(
            "node", "size", F.explode(F.flatten("segments")).alias("gram")
        )
        shared_ngrams = (
            postings.groupBy("gram")
            .agg(F.count("*").alias("frequency"), F.min("size").alias("smallest"))
            .filter(F.col("frequency") > 1)
        )
        # Ranking by descending frequency gives the number of n-grams remaining in rarest-first order, inclusive.
        n_remaining = F.row_number().over(
            Window.partitionBy("node").orderBy(F.desc("frequency"), F.desc("gram"))
        )
        return (
            lookup_join(postings, shared_ngrams, ["gram"])
            .withColumn(
                "room", F.least("size", n_remaining + _MIN_SIGNATURE_MATCHES - 1)
            )
            .filter(self._suffices(F.col("room"), F.col("size") + F.col("smallest")))
            .filter(self._suffices(F.col("room"), F.col("size") + F.col("room")))
            .join(
                self.classes.select(
                    "node", "parities", F.col("node").alias("component")
                ),
                "node",
            )
            .select("gram", *_ENTRY_COLUMNS)
        )

    def _leaders(self) -> DataFrame:
        """Return the component representative (``leader``) of every ``node`` that has an edge."""
        spanning_entries = self.entries
        edges = self.links_among(self._pivot_pairs(spanning_entries, 0))
        for pass_idx in range(1, _PIVOT_PASSES + 1):
            representatives = find_component_representatives(edges)
            spanning_entries = self.spanning(
                self._save(
                    _assign_components(
                        spanning_entries.select("gram", *_ENTRY_COLUMNS),
                        representatives,
                    )
                )
            )
            exceeds_pair_limit = (
                spanning_entries.agg(F.avg("outsiders")).first()[0] or 0
            ) > _PAIRS_PER_ENTRY
            if pass_idx == _PIVOT_PASSES or not exceeds_pair_limit:
                break
            if (
                new_edges := self.links_among(
                    self._pivot_pairs(spanning_entries, pass_idx)
                )
            ).isEmpty():
                break
            edges = edges.union(new_edges)
        remaining_edges = self.links_among(self.open_pairs(spanning_entries))
        return (
            representatives
            if remaining_edges.isEmpty()
            else find_component_representatives(edges.union(remaining_edges))
        )

    def _pivot_pairs(self, entries: DataFrame, pass_idx: int) -> DataFrame:
        """Pair each node with its best-matching pivot. Pivots are the most central nodes in each size band.

        Band boundaries shift on each pass so that adjacent bands also get connected.
        """
        band_width = max(float(1 - self.threshold), 0.01)
        banded = entries.withColumn(
            "band", F.floor(F.log("size") / band_width + pass_idx / _PIVOT_PASSES)
        )
        pivot_sort_key = F.struct(
            F.col("size") - F.col("room"), F.xxhash64("node", F.lit(pass_idx))
        )
        pivots = banded.groupBy("gram", "band").agg(
            F.min_by(_entry_struct(), pivot_sort_key).alias("b")
        )
        matches = lookup_join(
            banded.withColumn("a", _entry_struct()), pivots, ["gram", "band"]
        )
        pairs = self._candidates(matches, F.col("a.node"), F.col("b.node"))
        best_pairs = pairs.groupBy("source").agg(
            F.max(F.struct("meetings", "target", "sizes")).alias("best")
        )
        return best_pairs.select("source", "best.*")

    def _candidates(
        self, matches: DataFrame, source: Column, target: Column
    ) -> DataFrame:
        """Group matched entries ``a`` and ``b`` into pairs that pass the positional, bitmap and count filters."""
        size_sum = F.col("a.size") + F.col("b.size")
        passes_position = self._suffices(F.least("a.room", "b.room"), size_sum)
        hamming_distance = F.expr(
            " + ".join(
                f"bit_count(a.parities[{n}] ^ b.parities[{n}])"
                for n in range(self._fragments)
            )
        )
        passes_bitmap = self._suffices(
            F.shiftright(size_sum - hamming_distance, 1), size_sum
        )
        return (
            matches.filter(
                passes_position
                & (F.col("a.component") != F.col("b.component"))
                & passes_bitmap
            )
            .groupBy(
                source.alias("source"), target.alias("target"), size_sum.alias("sizes")
            )
            .agg(F.count("*").alias("meetings"))
            .filter(
                (F.col("meetings") >= _MIN_SIGNATURE_MATCHES)
                | self._suffices(F.col("meetings"), F.col("sizes"))
            )
        )


def _entry_struct() -> Column:
    return F.struct(*_ENTRY_COLUMNS)


def _assign_components(nodes: DataFrame, representatives: DataFrame) -> DataFrame:
    joined = nodes.join(broadcast_if_small(representatives), "node", "left")
    return joined.withColumn("component", F.coalesce("leader", "node")).drop("leader")


class _ShingleSets:
    """Arrow batch transforms over shingle sets. Recomputing a set is cheaper than storing all of them."""

    def __init__(self, n: int, n_fragments: int) -> None:
        self.n, self.fragments = n, n_fragments

    def sizes(self, batches: Batches) -> Batches:
        for batch in sliced(batches):
            yield batch.select(_ROW_KEY).append_column(
                "size", pa.array(np.diff(self._of(batch["text"])[1]))
            )

    def first_grams(self, batches: Batches, n_first_fragments: int) -> Batches:
        for batch in sliced(batches):
            ngrams, offsets = self._of(batch["text"])
            keep_mask = self._fragment(ngrams) < n_first_fragments
            doc_ids = batch["doc_id"].take(owners(offsets)[keep_mask])
            yield pa.record_batch(
                {"gram": ngrams[keep_mask].view(np.int64), "doc_id": doc_ids}
            )

    def segments(self, batches: Batches) -> Batches:
        for batch in sliced(batches):
            ngrams, offsets = self._of(batch["text"])
            segment_ids = owners(offsets) * self.fragments + self._fragment(ngrams)
            lengths = np.bincount(segment_ids, minlength=len(batch) * self.fragments)
            segments = list_array(ngrams.view(np.int64), lengths_to_offsets(lengths))
            parities = np.zeros(len(lengths), np.uint64)
            set_offsets = np.arange(len(batch) + 1) * self.fragments
            np.bitwise_xor.at(parities, segment_ids, 1 << (ngrams & 63))
            columns = {
                **{name: batch[name] for name in _ROW_KEY},
                "size": np.diff(offsets),
                "digest": [
                    xxhash.xxh3_128_digest(doc_ngrams)
                    for doc_ngrams in np.split(ngrams, offsets[1:-1])
                ],
                "segments": list_array(segments, set_offsets),
                "parities": list_array(parities.view(np.int64), set_offsets),
            }
            yield pa.record_batch(columns).filter(columns["size"] > 0)

    def _fragment(self, ngrams: np.ndarray) -> np.ndarray:
        return (ngrams >> 32).view(np.int64) * self.fragments >> 32

    def _of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct n-gram hashes of each text and their offsets."""
        words = Words(texts, lower_ascii=True)
        hashes = words.hashes()
        lengths = np.diff(words.offsets)
        counts = np.maximum(lengths - self.n + 1, lengths > 0)
        ngrams = ngram_hashes(hashes, self.n)[ranges(words.offsets[:-1], counts)]
        offsets = lengths_to_offsets(counts)
        for length in range(1, self.n):
            short_idx = np.flatnonzero(lengths == length)
            ngrams[offsets[short_idx]] = ngram_hashes(
                hashes[ranges(words.offsets[short_idx], lengths[short_idx])], length
            )[::length]
        return sorted_unique_per_list(ngrams, offsets)

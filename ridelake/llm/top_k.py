"""Exact top-k search by inner product with the threshold algorithm (Fagin, Lotem and Naor, 2001).

Vectors and queries are hash-partitioned into blocks, and each (vector block, query block) pair is searched
independently. The search builds one sorted list per dimension and scans it in descending order if the query
component is positive, or ascending if negative. A vector is fully scored when first seen. The values at the current
depth give an upper bound on the score of any unseen vector, and the scan stops once that bound cannot beat the k-th
result. The per-block results are then merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.arrays import lengths_to_offsets, owners, ranges

_LONG = np.iinfo(np.int64)
_FIRST_DEPTH = 8
# Above this number of block pairs, each task searches several pairs sequentially.
_MAX_TASKS = 32_768


def quantize(vector: Column | str, scale: int) -> Column:
    """Apply ``floor(scale * x)`` to each component. Return null for a null vector or a null or non-finite component."""
    is_finite = F.forall(
        vector,
        lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)),
    )
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_k_search(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    vectors_per_block: int = 8192,
    queries_per_block: int = 16384,
) -> DataFrame:
    """Return the top ``k`` vectors for each query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer array ``vector``. The score is the inner product, with ties broken by
    ascending id. Vectors with the query's own id are excluded. If fewer than ``k`` remain, all are returned.

    Rows with a null id, vector or component are dropped. Shorter vectors, including empty ones, are zero-padded.
    Duplicate vectors are separate candidates, queries are deduplicated, and distinct queries with the same id share
    one ranking. Scores are clamped to the int64 range. Other columns are ignored, and the result is empty if either
    input is. The block sizes limit per-task memory and do not affect the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _filter_valid_vectors(queries).distinct()
    # Collapse duplicates into one row with a count to reduce the shuffle. At most k copies can appear in a ranking.
    vectors = (
        _filter_valid_vectors(vectors)
        .groupBy("vec_id", "vector")
        .agg(F.least(F.count("*"), F.lit(k)).alias("copies"))
    )
    n_query_blocks = max(1, -(-queries.count() // queries_per_block))
    n_vector_blocks = max(1, -(-vectors.count() // vectors_per_block))

    def assign_block(n_blocks: int, alias: str) -> Column:
        return F.pmod(F.hash("vec_id", "vector"), F.lit(n_blocks)).alias(alias)

    def replicate(n_blocks: int, alias: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias(alias)

    def search_block_pair(block: pa.Table) -> pa.Table:
        return _search_block(
            block.filter(pc.is_null(block["copies"])),
            block.filter(pc.is_valid(block["copies"])),
            k,
        )

    blocked_vectors_df = vectors.select(
        "*",
        assign_block(n_vector_blocks, "vector_block"),
        replicate(n_query_blocks, "query_block"),
    )
    blocked_queries_df = queries.select(
        "*",
        replicate(n_vector_blocks, "vector_block"),
        assign_block(n_query_blocks, "query_block"),
    )
    candidates_df = (
        blocked_vectors_df.unionByName(blocked_queries_df, allowMissingColumns=True)
        .repartition(
            min(n_vector_blocks * n_query_blocks, _MAX_TASKS),
            "vector_block",
            "query_block",
        )
        .groupBy("vector_block", "query_block")
        .applyInArrow(search_block_pair, "query_id long, vec_id long, score long")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    typed_df = rows.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return typed_df.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )


class SortedLists:
    """Index over a block of vectors that holds, for each dimension, the row indices sorted by ascending value."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        self.lists = np.argsort(vectors.T, axis=1)
        self.largest = np.abs(vectors.astype(float)).max(axis=0)

    def top(
        self, query: np.ndarray, k: int, exclude_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top ``k`` row indices, their scores and the scan depth reached."""
        n_rows = len(self.ids)
        dimensions = np.flatnonzero(query) if query.any() else np.array([0])
        if self.largest @ np.abs(query.astype(float)) >= _LONG.max / 2:
            query = query.astype(object)
        weights = query[dimensions]
        is_descending = (weights > 0)[:, None]
        unseen = self.ids != exclude_id
        rows = np.empty(0, np.int64)
        scores = np.empty(0, np.int64)
        depth = 0
        while unseen.any():
            positions = np.arange(
                depth, depth := min(n_rows, max(_FIRST_DEPTH, 2 * depth))
            )
            scanned_rows = self.lists[
                dimensions[:, None],
                np.where(is_descending, n_rows - 1 - positions, positions),
            ]
            new_rows = np.flatnonzero(
                unseen & (np.bincount(scanned_rows.ravel(), minlength=n_rows) > 0)
            )
            unseen[new_rows] = False
            new_scores = np.clip(
                self.vectors[new_rows] @ query, _LONG.min, _LONG.max
            ).astype(np.int64)
            rows, scores = self._best(
                np.concatenate([rows, new_rows]),
                np.concatenate([scores, new_scores]),
                k,
            )
            # Compare strictly: an unseen row that ties the k-th score could still win the tiebreak on id.
            upper_bound = self.vectors[scanned_rows[:, -1], dimensions] @ weights
            if len(rows) == k and int(scores[-1]) > max(upper_bound, _LONG.min):
                break
        return rows, scores, depth

    def _best(
        self, rows: np.ndarray, scores: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        if len(rows) > k:
            is_candidate = scores >= np.partition(scores, -k)[-k]
            rows = rows[is_candidate]
            scores = scores[is_candidate]
        order = np.lexsort([self.ids[rows], ~scores])[:k]
        return rows[order], scores[order]


def _search_block(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(queries) and len(vectors):
        n_dims = max(
            1,
            *(
                pc.max(pc.list_value_length(table["vector"])).as_py()
                for table in (queries, vectors)
            ),
        )
        index = SortedLists(vectors["vec_id"].to_numpy(), _to_matrix(vectors, n_dims))
        copies = vectors["copies"].to_numpy()
        for query_id, query in zip(
            queries["vec_id"].to_pylist(), _to_matrix(queries, n_dims)
        ):
            rows, scores, _ = index.top(query, k, query_id)
            columns = [np.full(len(rows), query_id), index.ids[rows], scores]
            results.append(np.repeat(columns, copies[rows], axis=1)[:, :k])
    return pa.table(
        list(np.concatenate(results, axis=1)), names=["query_id", "vec_id", "score"]
    )


def _to_matrix(rows: pa.Table, n_dims: int) -> np.ndarray:
    lengths = pc.list_value_length(rows["vector"]).to_numpy()
    matrix = np.zeros((len(rows), n_dims), np.int64)
    column_indices = ranges(np.zeros(len(rows), np.int64), lengths)
    matrix[owners(lengths_to_offsets(lengths)), column_indices] = pc.list_flatten(
        rows["vector"]
    ).to_numpy()
    return matrix

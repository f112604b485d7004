"""Graph algorithms implemented as iterative joins. State is materialized to shared storage to truncate lineage."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.operators.keyed import lookup_join, union_by_name
from ridelake.scratch import Materialize, materialize, scratch_tables

_LINKS_PER_CHUNK = 1_000_000
_RANK_STEPS_PER_WRITE = 4


def connected_components(
    links: DataFrame, links_per_chunk: int = _LINKS_PER_CHUNK
) -> DataFrame:
    """Label each ``node`` with its ``component`` (the minimum node ID in it) and the component's ``size``.

    ``links`` holds undirected ``source``/``target`` edges. A self-loop can represent an isolated node.
    """
    nodes = links.select(
        F.explode(F.array("source", "target")).alias("node")
    ).distinct()
    members = _replace_with_representatives(
        nodes.withColumn("root", F.col("node")),
        "root",
        find_component_representatives(links, links_per_chunk),
    )
    component_stats = members.groupBy("root").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(members, component_stats, ["root"]).drop("root")


def find_component_representatives(
    links: DataFrame, links_per_chunk: int = _LINKS_PER_CHUNK
) -> DataFrame:
    """Map each non-isolated ``node`` to ``leader``, an arbitrary representative of its component.

    Each iteration contracts nodes into randomly ranked neighbours and relabels the edges. This shrinks the graph
    by a constant factor, so even a long chain fits into one chunk after O(log n) iterations.
    """
    with scratch_tables(links.sparkSession) as checkpoint:
        contractions = []
        remaining_links = checkpoint(_normalise_links(links))
        while remaining_links.count() > links_per_chunk:
            candidates = _find_candidate_representatives(
                remaining_links, len(contractions), links_per_chunk
            ).groupBy("node")
            representatives = checkpoint(
                candidates.agg(
                    F.min(F.struct("rank", "leader"))["leader"].alias("leader")
                )
            )
            contractions.append(representatives)
            remaining_links = checkpoint(
                _normalise_links(
                    _replace_with_representatives(
                        _replace_with_representatives(
                            remaining_links, "source", representatives
                        ),
                        "target",
                        representatives,
                    )
                )
            )

        representatives = _find_candidate_representatives(
            remaining_links.coalesce(1), len(contractions), links_per_chunk
        ).drop("rank")
        # Later mappings are smaller, so composing them in reverse order joins the fewest rows.
        while contractions:
            representatives = _replace_with_representatives(
                contractions.pop(), "leader", representatives
            )
        return materialize(representatives)


def _normalise_links(links: DataFrame) -> DataFrame:
    ordered = links.select(
        F.least("source", "target").alias("source"),
        F.greatest("source", "target").alias("target"),
    )
    return ordered.filter(F.col("source") != F.col("target")).distinct()


def _replace_with_representatives(
    df: DataFrame, name: str, representatives: DataFrame
) -> DataFrame:
    """Replace the node IDs in a column with their representatives, leaving unmapped nodes unchanged."""
    mapping = representatives.select(
        F.col("node").alias(name), F.col("leader").alias("_moved_to")
    )
    return (
        lookup_join(df, mapping, [name], "left")
        .withColumn(name, F.coalesce("_moved_to", name))
        .drop("_moved_to")
    )


def _find_candidate_representatives(
    links: DataFrame, iteration: int, links_per_chunk: int
) -> DataFrame:
    """Find the minimum-rank node reachable from each node within each bounded chunk of edges."""
    rank_cols = (
        F.xxhash64(F.lit(iteration), endpoint).alias(f"{endpoint}_rank")
        for endpoint in ("source", "target")
    )
    id_type = links.schema["source"].dataType.simpleString()
    return links.select("source", "target", *rank_cols).mapInArrow(
        lambda batches: map(
            _find_chunk_representatives, _chunks(batches, links_per_chunk)
        ),
        f"node {id_type}, leader {id_type}, rank long",
    )


def _chunks(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.RecordBatch]:
    buffer, row_count = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            buffer.append(batch.slice(start, chunk_size))
            row_count += buffer[-1].num_rows
            if row_count >= chunk_size:
                yield pa.concat_batches(buffer)
                buffer, row_count = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _find_chunk_representatives(links: pa.RecordBatch) -> pa.RecordBatch:
    endpoints = pa.concat_arrays([links["source"], links["target"]]).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    rank = np.empty(len(endpoints.dictionary), np.int64)
    rank[codes] = np.concatenate(
        [links["source_rank"].to_numpy(), links["target_rank"].to_numpy()]
    )
    # Index the nodes by rank so that the lowest index in a component is its representative.
    rank_order = np.argsort(rank, kind="stable")
    source, target = np.split(np.argsort(rank_order)[codes], 2)
    parent = np.arange(len(rank_order))
    while not np.array_equal(
        source_root := parent[source], target_root := parent[target]
    ):
        np.minimum.at(
            parent,
            np.maximum(source_root, target_root),
            np.minimum(source_root, target_root),
        )
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
    nodes = endpoints.dictionary.take(rank_order)
    return pa.record_batch(
        {"node": nodes, "leader": nodes.take(parent), "rank": rank[rank_order][parent]}
    )


def page_rank(edges: DataFrame, steps: int = 20, damping: float = 0.85) -> DataFrame:
    """Return each ``node`` with its ``in_degree`` and PageRank ``score`` after ``steps`` iterations.

    ``edges`` must be distinct directed pairs of non-null ``source`` and ``target``. Scores are initialised
    uniformly and sum to 1. A dangling node (no outgoing edges) distributes its score across all nodes.

    A score is a base score common to all nodes, plus earlier base scores propagated over one or more hops. Spark
    propagates a unit score through those hops, while the base scores are scalars computed on the driver.
    """
    if steps < 1:
        raise ValueError("steps must be at least 1")
    source_weights = edges.groupBy("source").agg(
        (damping / F.count("*")).alias("weight")
    )
    endpoints = F.array(
        F.struct(
            F.col("source").alias("node"), F.lit(None).cast("double").alias("weight")
        ),
        F.struct(F.col("target").alias("node"), "weight"),
    )
    with scratch_tables(edges.sparkSession) as checkpoint:
        weighted_edges = checkpoint(lookup_join(edges, source_weights, ["source"]))
        nodes = checkpoint(
            weighted_edges.select(F.inline(endpoints))
            .groupBy("node")
            .agg(
                F.count("weight").alias("in_degree"),
                F.sum("weight").alias("amount"),
                F.when(F.count("*") > F.count("weight"), 1 - damping)
                .otherwise(1.0)
                .alias("shared"),
            )
        )
        contributions = _propagate_rank(weighted_edges, nodes, steps, checkpoint)
        by_hops = lookup_join(contributions, nodes.drop("amount"), ["node"]).groupBy(
            "hops"
        )
        teleport_mass = dict(
            by_hops.agg(F.sum(F.col("amount") * F.col("shared"))).collect()
        )
        node_count = max(1, nodes.count())
        # Keep base scores newest first, so each one's index is the number of hops it has propagated.
        base_scores = [1 / node_count]
        for _ in range(steps):
            base_scores.insert(
                0,
                sum(
                    base_score * teleport_mass.get(hops, 0.0)
                    for hops, base_score in enumerate(base_scores)
                )
                / node_count,
            )
        scores = contributions.groupBy("node").agg(
            F.sum(F.col("amount") * F.lit(base_scores)[F.col("hops")]).alias("score")
        )
        return materialize(
            nodes.join(scores, "node").select("node", "in_degree", "score")
        )


def _propagate_rank(
    weighted_edges: DataFrame, nodes: DataFrame, steps: int, checkpoint: Materialize
) -> DataFrame:
    """Compute the rank ``amount`` at each ``node`` after 0 to ``steps`` ``hops``, starting from 1 per node."""
    ranks = nodes.filter(F.col("in_degree") > 0).select("node", "amount")
    # Edges from nodes with zero in-degree contribute nothing after the first hop.
    active_edges = checkpoint(
        lookup_join(
            weighted_edges.withColumnRenamed("source", "node"),
            ranks,
            ["node"],
            "left_semi",
        )
    )
    results = [nodes.select("node", F.lit(1.0).alias("amount"), F.lit(0).alias("hops"))]
    pending = []
    for hops in range(1, steps + 1):
        pending.append(ranks.withColumn("hops", F.lit(hops)))
        if hops % _RANK_STEPS_PER_WRITE == 0 or hops == steps:
            results.append(checkpoint(union_by_name(pending)))
            ranks = results[-1].filter(F.col("hops") == hops).drop("hops")
            pending = []
        by_target = lookup_join(active_edges, ranks, ["node"]).groupBy(
            F.col("target").alias("node")
        )
        ranks = by_target.agg(F.sum(F.col("weight") * F.col("amount")).alias("amount"))
    return union_by_name(results)


def compute_shortest_path_lengths(
    start_nodes: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return the minimum ``hops`` to each ``node`` reachable from ``start_nodes`` along directed ``edges``.

    Each iteration relaxes the edges, then applies pointer jumping to bypass sources with an in-degree of 1.
    Edges along a chain therefore double in length each iteration, while the edge count never grows.
    """
    with scratch_tables(start_nodes.sparkSession) as checkpoint:
        distances = checkpoint(
            start_nodes.groupBy("node").agg(F.min("hops").alias("hops"))
        )
        edges = edges.withColumn("length", F.lit(1).cast("long"))
        while True:
            non_loop_edges = edges.filter(F.col("source") != F.col("target"))
            edges = checkpoint(
                non_loop_edges.groupBy("source", "target").agg(
                    F.min("length").alias("length")
                )
            )
            candidates = lookup_join(
                edges, distances.withColumnRenamed("node", "source"), ["source"]
            ).select(
                F.col("target").alias("node"),
                (F.col("hops") + F.col("length")).alias("offer"),
            )
            updated_distances = checkpoint(
                distances.unionByName(candidates, allowMissingColumns=True)
                .groupBy("node")
                .agg(
                    F.min("hops").alias("before"),
                    F.least(F.min("hops"), F.min("offer")).alias("hops"),
                )
            )
            distances = updated_distances.select("node", "hops")
            if updated_distances.filter(
                ~F.col("hops").eqNullSafe(F.col("before"))
            ).isEmpty():
                return materialize(distances)
            edges = _compress_paths(edges)


def _compress_paths(edges: DataFrame) -> DataFrame:
    """Bypass sources with in-degree 1. Drop edges from sources with in-degree 0, which are already fully relaxed."""
    incoming_stats = edges.groupBy(F.col("target").alias("entered")).agg(
        F.count("*").alias("ways"),
        F.min("source").alias("earlier"),
        F.min("length").alias("lead"),
    )
    has_single_predecessor = F.col("ways") == 1
    return lookup_join(
        edges, incoming_stats.withColumnRenamed("entered", "source"), ["source"]
    ).select(
        F.when(has_single_predecessor, F.col("earlier"))
        .otherwise(F.col("source"))
        .alias("source"),
        "target",
        F.when(has_single_predecessor, F.try_add("length", "lead"))
        .otherwise(F.col("length"))
        .alias("length"),
    )

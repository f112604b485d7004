"""Reconstruct the page order of each search using only its pagination cursors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.operators.graphs import compute_shortest_path_lengths
from ridelake.operators.keyed import lookup_join, split_by_group_size
from ridelake.operators.searches import MAX_PAGES_IN_ROW, PAGE_KEY, decode_pages
from ridelake.scratch import materialize


def follow_cursors(
    pages: DataFrame, max_pages_in_row: int = MAX_PAGES_IN_ROW
) -> DataFrame:
    """Compute each page's minimum number of ``hops`` from a page requested without a cursor.

    A page links to every page of the same search requested with its ``next_cursor``. ``hops`` is null for
    unreachable pages, and ``is_dangling`` flags pages whose ``next_cursor`` matches no page.

    Searches of up to ``max_pages_in_row`` pages are traversed within a single row. Longer ones are never
    collected into an array; iterative joins produce the same result.
    """
    links = materialize(
        decode_pages(pages).select(*PAGE_KEY, "from_cursor", "next_cursor").distinct()
    )
    small_groups, large_groups = split_by_group_size(
        links, "search_id", max_pages_in_row
    )
    traversed = _traverse_in_row(small_groups)
    return (
        traversed
        if large_groups is None
        else traversed.unionByName(_traverse_with_joins(materialize(large_groups)))
    )


def _traverse_in_row(links: DataFrame) -> DataFrame:
    pages = F.col("pages")

    def get_next_cursors(source_pages: Column) -> Column:
        return F.array_distinct(F.array_compact(source_pages["next_cursor"])).cast(
            "array<string>"
        )

    def build_bfs_state(frontier: Column, visited: Column) -> Column:
        return F.struct(frontier.alias("frontier"), visited.alias("reached"))

    def expand_frontier(state: Column, hops: Column) -> Column:
        frontier = state["frontier"]
        visited = F.map_concat(
            state["reached"],
            F.map_from_arrays(frontier, F.array_repeat(hops, F.array_size(frontier))),
        )
        frontier_pages = F.filter(
            pages, lambda page: F.array_contains(frontier, page["from_cursor"])
        )
        return build_bfs_state(
            F.array_except(get_next_cursors(frontier_pages), F.map_keys(visited)),
            visited,
        )

    first_pages = F.filter(pages, lambda page: page["from_cursor"].isNull())
    initial_state = build_bfs_state(
        get_next_cursors(first_pages), F.create_map().cast("map<string, int>")
    )
    searches = links.groupBy("search_id").agg(
        F.collect_list(F.struct("page_no", "from_cursor", "next_cursor")).alias("pages")
    )
    traversed = searches.select(
        "search_id",
        "pages",
        F.array_compact("pages.from_cursor").alias("asked"),
        F.aggregate(
            F.sequence(F.lit(1), F.array_size(pages)), initial_state, expand_frontier
        )["reached"].alias("reached"),
    )
    return traversed.select("search_id", "asked", "reached", F.inline("pages")).select(
        *PAGE_KEY,
        _hop_count(F.try_element_at("reached", F.col("from_cursor"))),
        _is_dangling(F.array_contains("asked", F.col("next_cursor"))),
    )


def _traverse_with_joins(links: DataFrame) -> DataFrame:
    def build_node_id(cursor_column: str) -> Column:
        return F.concat(F.col("search_id").cast("string"), F.lit(":"), cursor_column)

    edges = links.withColumns(
        {"source": build_node_id("from_cursor"), "target": build_node_id("next_cursor")}
    )
    outgoing_edges = edges.filter(F.col("target").isNotNull())
    start_nodes = outgoing_edges.filter(F.col("source").isNull()).select(
        F.col("target").alias("node"), F.lit(1).alias("hops")
    )
    distances = compute_shortest_path_lengths(
        start_nodes, outgoing_edges.select("source", "target")
    ).withColumnRenamed("node", "source")
    requested = edges.select(
        F.col("source").alias("target"), F.lit(True).alias("was_asked")
    ).distinct()
    return lookup_join(
        lookup_join(edges, distances, ["source"], "left"), requested, ["target"], "left"
    ).select(
        *PAGE_KEY,
        _hop_count(F.col("hops").cast("int")),
        _is_dangling(F.col("was_asked").isNotNull()),
    )


def _hop_count(cursor_hops: Column) -> Column:
    return F.when(F.col("from_cursor").isNull(), 0).otherwise(cursor_hops).alias("hops")


def _is_dangling(has_next_page: Column) -> Column:
    return (F.col("next_cursor").isNotNull() & ~has_next_page).alias("is_dangling")

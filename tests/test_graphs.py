"""Tests for connected components, PageRank and cursor chains against brute-force implementations."""

import random
from collections import defaultdict

import pytest

from ridelake.operators.cursors import follow_cursors
from ridelake.operators.graphs import connected_components, page_rank
from ridelake.queries.people import review_graph_rank, rider_networks
from tests.rows import body, page
from tests.support import (
    connect_duckdb,
    create_dataframe,
    sort_rows,
    collect_sorted_rows,
)


def brute_force_components(groups) -> list[tuple]:
    component_by_node = {}
    for group in groups:
        merged = set(group).union(*(component_by_node.get(node, ()) for node in group))
        component_by_node.update(dict.fromkeys(merged, merged))
    return sort_rows(
        (node, min(members), len(members))
        for node, members in component_by_node.items()
    )


def brute_force_rank(edges) -> dict:
    nodes = {node for edge in edges for node in edge}
    adjacency = defaultdict(list)
    for source, target in edges:
        adjacency[source].append(target)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(20):
        contributions = dict.fromkeys(
            nodes, sum(scores[node] for node in nodes - set(adjacency)) / len(nodes)
        )
        for source, target in edges:
            contributions[target] += scores[source] / len(adjacency[source])
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores


def brute_force_hops(search_id, cursors) -> list[tuple]:
    hops = {
        page_no: 0
        for page_no, (from_cursor, _) in enumerate(cursors)
        if from_cursor is None
    }
    for distance in range(1, len(cursors)):
        reachable_cursors = {cursors[page_no][1] for page_no in hops}
        hops = {
            page_no: distance
            for page_no, (from_cursor, _) in enumerate(cursors)
            if from_cursor in reachable_cursors
        } | hops
    requested_cursors = {from_cursor for from_cursor, _ in cursors} | {None}
    return [
        (search_id, page_no, hops.get(page_no), next_cursor not in requested_cursors)
        for page_no, (_, next_cursor) in enumerate(cursors)
    ]


@pytest.mark.parametrize("tables", ["handmade", "generated"])
def test_rider_components_match_brute_force(spark, request, tables):
    landing = request.getfixturevalue(tables)
    rides = (
        connect_duckdb(landing)
        .sql("SELECT driver_id, [p.id FOR p IN passengers] FROM parsed_trips")
        .fetchall()
    )
    groups = [{driver, *(passengers or [])} - {None} for driver, passengers in rides]
    assert collect_sorted_rows(
        rider_networks(spark, landing)
    ) == brute_force_components(groups)


def test_connected_components_merges_chain_spanning_many_chunks(spark):
    chain = [(f"n{index:03}", f"n{index + 1:03}") for index in range(150)]
    star = [("hub", f"spoke{index}") for index in range(80)]
    edges = random.Random(3).sample([*chain, *star, ("alone", "alone")], 231)
    components_df = connected_components(
        create_dataframe(spark, "source string, target string", edges),
        links_per_chunk=8,
    )
    assert collect_sorted_rows(components_df) == brute_force_components(edges)


@pytest.mark.parametrize("tables", ["handmade", "generated"])
def test_review_graph_pagerank_matches_brute_force(spark, request, tables):
    landing = request.getfixturevalue(tables)
    pairs = (
        connect_duckdb(landing)
        .sql("SELECT DISTINCT unnest(ratings).sender_uuid, driver_id FROM parsed_trips")
        .fetchall()
    )
    edges = [
        (reviewer, driver)
        for reviewer, driver in pairs
        if None not in (reviewer, driver) and reviewer != driver
    ]
    actual = review_graph_rank(spark, landing).collect()
    assert {row.person_id: row.score for row in actual} == pytest.approx(
        brute_force_rank(edges), rel=1e-9
    )
    assert all(
        row.reviewers == sum(driver == row.person_id for _, driver in edges)
        for row in actual
    )


def test_empty_graphs_have_no_nodes(spark):
    empty_df = create_dataframe(spark, "source string, target string", [])
    assert (
        connected_components(empty_df).collect() == page_rank(empty_df).collect() == []
    )


@pytest.mark.parametrize("max_pages_in_row", [5, 256])
def test_follow_cursors_handles_long_branching_and_cyclic_chains(
    spark, max_pages_in_row
):
    rng = random.Random(4)
    cursor_values = [None, *"abcdefg"]
    searches = [
        [
            (rng.choice(cursor_values), rng.choice(cursor_values))
            for _ in range(1 + n % 14)
        ]
        for n in range(70)
    ]
    chain = [(None, "0"), *((str(index), str(index + 1)) for index in range(40))]
    searches += [chain, [*chain, ("40", "3")], [*chain[1:], ("40", "0")]]
    pages = [
        page(search_id, page_no, body(cursor=next_cursor), from_cursor=from_cursor)
        for search_id, cursors in enumerate(searches)
        for page_no, (from_cursor, next_cursor) in enumerate(cursors)
    ]
    expected = sort_rows(
        row for search in enumerate(searches) for row in brute_force_hops(*search)
    )
    assert (
        collect_sorted_rows(
            follow_cursors(
                create_dataframe(spark, "search_pages", pages), max_pages_in_row
            )
        )
        == expected
    )

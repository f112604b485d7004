"""Check that query plans scale to large and skewed inputs."""

import re

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from ridelake.operators import snapshots
from ridelake.operators.bounded import filter_by_ids
from ridelake.operators.keyed import drop_exact_duplicates
from ridelake.operators.logs import build_response_log_entries
from ridelake.operators.ordering import with_position
from ridelake.operators.places import clean_places
from ridelake.operators.rides import (
    filter_worklist_responses,
    build_detail_attempts,
    parse_dump_records,
    parse_final_attempts,
    with_attempt_counts,
)
from ridelake.operators.trips import build_snapshots
from ridelake.queries import market, people, search
from ridelake.schemas import TRIP
from ridelake.sources.sinks import sink_table
from ridelake.sources.tables import filter_by_days, read_table
from tests.rows import DAY
from tests.support import physical_plan, collect_sorted_rows, settings

# These thresholds make Spark plan a few megabytes of data like a table that is far too large to broadcast.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.maxMetadataStringLength": "2000",
}


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


def get_json_parse_steps(df):
    """Count the physical plan nodes that parse JSON. Within a node, only malformed JSON is parsed more than once."""
    return sum("from_json(" in node for node in physical_plan(df).splitlines())


def test_worklist_uses_single_shuffle_with_partial_aggregation_and_date_pushdown(
    spark, generated
):
    single_day_df = filter_by_days(
        read_table(spark, generated, "trip_snapshots"), "poll_date", [DAY]
    )
    plan = physical_plan(snapshots.build_daily_worklist(single_day_df))
    assert plan.count("Exchange") == 1
    assert "partial_max_by" in plan
    assert f"EqualTo(poll_date,{DAY})" in plan


def test_duplicates_are_dropped_before_shuffle(spark, generated):
    plan = physical_plan(
        drop_exact_duplicates(read_table(spark, generated, "trip_snapshots"), ["seq"])
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_skewed_trip_key_is_split_across_tasks(spark):
    observations_df = spark.range(90_000, numPartitions=8).select(
        F.col("id").alias("seq"),
        F.lit(DAY).alias("poll_date"),
        (F.col("id") % 5).cast("int").alias("day_counter"),
        F.when(F.col("id") % 3 > 0, F.col("id")).alias("num_id"),
        F.lit("1-a-b").alias("trip_id"),
    )
    totals_df = snapshots.with_first_seen_run(observations_df).agg(
        F.count("*"), F.count_if("is_latest")
    )
    assert tuple(totals_df.collect()[0]) == (90_000, 60_001)
    assert "skew=true" in physical_plan(totals_df)


def test_filter_does_not_reparse_response_body(spark, generated):
    entries_df = build_response_log_entries(
        read_table(spark, generated, "search_pages")
    ).filter("kind = 'page'")
    assert get_json_parse_steps(entries_df) == 1


def test_dump_is_parsed_once_and_deduplicated_without_shuffle(spark, generated):
    final_records_df = parse_dump_records(
        read_table(spark, generated, "detail_dumps"), last_settled=True
    )
    assert get_json_parse_steps(final_records_df) == 1
    assert "Exchange" not in physical_plan(final_records_df)


def test_ratings_are_joined_after_attempts_are_filtered_by_worklist(spark, generated):
    responses_df, ratings_df = (
        read_table(spark, generated, name)
        for name in ("detail_responses", "rating_pages")
    )
    worklist_df = with_attempt_counts(
        snapshots.build_daily_worklist(read_table(spark, generated, "trip_snapshots")),
        responses_df,
    )
    attempts_df = build_detail_attempts(
        filter_worklist_responses(responses_df, worklist_df),
        ratings_df,
        carry=["is_final"],
    )
    plan = physical_plan(parse_final_attempts(attempts_df.filter("is_final")))
    plan_above_join = plan.partition("SortMergeJoin [fetch_id")[0]
    assert not re.search("Exchange|Join", plan_above_join)


def test_downloads_are_filtered_by_id_before_any_shuffle(spark, generated):
    filtered_df = filter_by_ids(
        read_table(spark, generated, "asset_responses"), spark.range(5, 9).toDF("seq")
    )
    assert "hashpartitioning" not in physical_plan(filtered_df)
    assert "GreaterThanOrEqual(seq,5)" in physical_plan(filtered_df)


def test_page_bodies_and_ratings_are_not_broadcast_regardless_of_file_size(
    spark, generated
):
    places_df, pages_df, responses_df, ratings_df = (
        read_table(spark, generated, name)
        for name in ("places", "search_pages", "detail_responses", "rating_pages")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1g"}):
        assert "SortMergeJoin [search_id" in physical_plan(
            build_snapshots(clean_places(places_df), pages_df, TRIP)
        )
        assert "Broadcast" not in physical_plan(
            build_detail_attempts(responses_df, ratings_df)
        )


def test_unused_nested_fields_are_pruned(spark, generated):
    plan = physical_plan(people.approx_people_growth(spark, generated))
    assert "ratings:array<struct<sender_uuid:string>>" in plan
    assert "thumbnail" not in plan


@pytest.mark.parametrize(
    "query",
    [
        search.lost_routes,
        search.explode_route_results,
        market.nearest_prefecture,
        market.fold_stop_names,
    ],
    ids=lambda query: query.__name__,
)
def test_place_queries_avoid_nested_loop_joins_and_python_udfs(spark, generated, query):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Arrow", physical_plan(query(spark, generated))
    )


def test_task_retries_do_not_lose_or_duplicate_rows(spark, tmp_path):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    input_df = spark.range(200, numPartitions=3).withColumn("day", F.col("id") % 2)
    flaky_df = input_df.mapInArrow(fail_on_first_attempt, input_df.schema)
    assert collect_sorted_rows(
        sink_table(flaky_df, str(tmp_path))
    ) == collect_sorted_rows(input_df)
    assert sorted(
        collect_sorted_rows(with_position(flaky_df, ["id"]), "id", "position")
    ) == [(n, n) for n in range(200)]

"""Tests for the accuracy and reproducibility of random ordering, sampling and sketches."""

import math
import statistics
from collections import Counter, defaultdict

import pytest

from ridelake.analysis.pictures import coding_sample
from ridelake.operators.ordering import shuffle_rows
from ridelake.queries import market, people, pictures, snapshots
from ridelake.queries.shared_sql import (
    ALL_RIDES_CTE,
    APPEARANCES_CTE,
    epoch_to_paris_time,
)
from tests.rows import NEXT_DAY, make_parsed_ride, make_picture_file
from tests.support import (
    connect_duckdb,
    create_dataframe,
    sort_rows,
    collect_sorted_rows,
    collect_column_values,
)


@pytest.fixture(params=["handmade", "generated"])
def landing(request):
    return request.getfixturevalue(request.param)


def close_to(expected):
    return pytest.approx(expected, rel=0.05, abs=2)


def test_shuffle_permutes_each_run_independently_of_ingestion_order(spark, landing):
    shuffled_rows = snapshots.shuffle_snapshots(spark, landing).collect()
    expected = connect_duckdb(landing).sql(
        "SELECT DISTINCT seq, poll_date, day_counter, trip_id FROM trip_snapshots"
    )
    assert sort_rows(row[:4] for row in shuffled_rows) == sort_rows(expected.fetchall())
    row_numbers_by_run = defaultdict(list)
    for row in sorted(shuffled_rows):
        row_numbers_by_run[row.poll_date, row.day_counter].append(row.row_no)
    for row_numbers in row_numbers_by_run.values():
        ranks = list(range(1, len(row_numbers) + 1))
        assert sorted(row_numbers) == ranks
        assert len(row_numbers) < 100 or abs(
            statistics.correlation(row_numbers, ranks)
        ) < 5 / math.sqrt(len(row_numbers))


def test_shuffle_order_depends_only_on_seed(spark):
    df = create_dataframe(spark, "run int, seq int", [(0, seq) for seq in range(50)])
    baseline = collect_sorted_rows(shuffle_rows(df, ["run"], ["seq"], seed=1))
    assert (
        collect_sorted_rows(shuffle_rows(df.repartition(7), ["run"], ["seq"], seed=1))
        == baseline
    )
    assert collect_sorted_rows(shuffle_rows(df, ["run"], ["seq"], seed=2)) != baseline


def test_coding_sample_is_stratified_by_role(spark, landing):
    roles = connect_duckdb(landing).sql(
        f"""WITH {ALL_RIDES_CTE}, {APPEARANCES_CTE} SELECT person_id, min(role) FROM appearances
        WHERE person_id || '.jpeg' IN (SELECT file_name FROM asset_files) GROUP BY ALL"""
    )
    role_by_person = dict(roles.fetchall())
    sampled_rows = pictures.thumbnail_coding_sample(spark, landing).collect()
    assert all(role_by_person[row.person_id] == row.role for row in sampled_rows)
    assert len({row.person_id for row in sampled_rows}) == len(sampled_rows)
    assert sorted(
        (row.role, row.sample_no, row.population) for row in sampled_rows
    ) == [
        (role, index + 1, population)
        for role, population in sorted(Counter(role_by_person.values()).items())
        for index in range(min(100, population))
    ]


def test_coding_sample_is_unaffected_by_duplicate_appearances(spark):
    rides = [make_parsed_ride(index, "1-a", f"d{index}") for index in range(60)]
    files_df = create_dataframe(
        spark,
        "asset_files",
        [make_picture_file(f"d{index}.jpeg") for index in range(60)],
    )

    def draw_sample(rows, seed):
        return collect_sorted_rows(
            coding_sample(
                create_dataframe(spark, "parsed_trips", rows),
                files_df,
                size=10,
                seed=seed,
            )
        )

    assert (
        draw_sample(rides, 1)
        == draw_sample(rides[::-1] + rides[:5] * 40, 1)
        != draw_sample(rides, 2)
    )


def test_approx_trip_counts_are_within_tolerance_at_every_rollup_level(spark, landing):
    exact_counts = connect_duckdb(landing).sql(
        """SELECT dept_num, destination, count(DISTINCT num_id) FROM trip_snapshots
        WHERE num_id IS NOT NULL AND destination IS NOT NULL GROUP BY ROLLUP (dept_num, destination)"""
    )
    expected = {
        (("route", "origin", "all")[route.count(None)], *route): close_to(trip_count)
        for *route, trip_count in exact_counts.fetchall()
    }
    assert {
        row[:3]: row.approx_trips
        for row in market.approx_route_trip_counts(spark, landing).collect()
    } == expected


def test_approx_trip_counts_can_be_filtered_by_day(spark, handmade):
    estimates_df = market.approx_route_trip_counts(spark, handmade, days=[NEXT_DAY])
    assert collect_column_values(
        estimates_df.filter("level = 'all'"), "approx_trips"
    ) == [2]


def test_approx_price_quantiles_are_observed_prices_within_rank_tolerance(
    spark, landing
):
    route_prices = connect_duckdb(landing).sql(
        """SELECT (dept_num, destination), list(price_amount ORDER BY price_amount)
        FROM (SELECT DISTINCT * FROM trip_snapshots) WHERE trip_id IS NOT NULL AND destination IS NOT NULL
        AND price_currency = 'EUR' AND price_amount > 0 GROUP BY ALL"""
    )
    prices_by_route = dict(route_prices.fetchall())
    for row in market.approx_price_quantiles(spark, landing).collect():
        prices = prices_by_route.pop(row[:2])
        assert row.sightings == len(prices)
        assert row.p10 <= row.p50 <= row.p90
        for quantile, estimate in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            ranks = (
                rank for rank, price in enumerate(prices, start=1) if price == estimate
            )
            assert (
                min(abs(rank - quantile * len(prices)) for rank in ranks)
                <= 0.01 * len(prices) + 1
            )
    assert not prices_by_route


def test_approx_people_growth_is_within_tolerance_for_each_day(spark, landing):
    daily_rides = connect_duckdb(landing).sql(
        f"""SELECT {epoch_to_paris_time("web_scrape_time")}::DATE, count(*), flatten(list(list_concat(
            [driver_id], [p.id FOR p IN passengers], [r.sender_uuid FOR r IN ratings])))
        FROM parsed_trips GROUP BY 1 ORDER BY 1"""
    )
    expected, cumulative_ids = [], set()
    for day, ride_count, person_ids in daily_rides.fetchall():
        daily_ids = set(person_ids) - {None}
        cumulative_ids |= daily_ids
        expected.append(
            (day, ride_count, close_to(len(daily_ids)), close_to(len(cumulative_ids)))
        )
    assert (
        sorted(map(tuple, people.approx_people_growth(spark, landing).collect()))
        == expected
    )

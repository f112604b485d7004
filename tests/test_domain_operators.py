"""Tests for each pipeline stage's business rules, using small hand-checked inputs."""

import pytest
from pyspark.sql import functions as F

from ridelake.operators import assets, people, places, rides, searches, snapshots, trips
from ridelake.operators.digests import assemble_searches_with_digests
from ridelake.operators.logs import split_logs
from ridelake.queries.search_sql import ASSEMBLE_SEARCHES_SQL
from ridelake.schemas import SchemaError
from tests.odd_rows import SEARCH_PAGES
from tests.rows import (
    DAY,
    NEXT_DAY,
    at,
    body,
    make_dump_entry,
    page,
    make_parsed_ride,
    make_person,
    place,
    make_placeholder_row,
    rating,
    ride,
    make_offer_observation,
    make_text_file,
    trip,
    make_waypoint,
)
from tests.support import (
    assert_matches_sql,
    create_dataframe,
    collect_sorted_rows,
    collect_column_values,
)


@pytest.fixture
def cleaned(spark):
    rows = [
        place("75", "Paris"),
        place("69", "Lyon"),
        place("30", "Nîmes"),
        place("01", None),
        place("2A", "Nice"),
    ]
    return places.clean_places(create_dataframe(spark, "places", rows))


@pytest.fixture
def sightings(spark):
    rows = [
        make_offer_observation(1, 1),
        make_offer_observation(2, 1, run=1, trip_id="1-a-c"),
        make_offer_observation(3, 1, run=1, trip_id="1-a-d", destination=38),
        make_offer_observation(4, 2),
        make_offer_observation(5, 2, run=2, start_date_time=at("00:30", NEXT_DAY)),
        make_offer_observation(6, 3, run=1),
        make_offer_observation(7, 3, run=2, price=None),
        make_placeholder_row(8),
    ]
    return create_dataframe(spark, "trip_snapshots", rows + rows)


def test_search_requests_exclude_self_pairs_by_default(spark, cleaned):
    dates_df = create_dataframe(spark, "day date", [(DAY,), (DAY,)])
    assert places.build_search_requests(dates_df, cleaned).count() == 6
    assert (
        collect_column_values(
            places.build_search_requests(dates_df, cleaned, "GBP", include_self=True),
            "currency",
        )
        == ["GBP"] * 8
    )


def test_origin_cities_are_configurable(spark):
    places_df = create_dataframe(
        spark, "places", [place("75", "Paris"), place("30", "Nîmes")]
    )
    assert collect_column_values(
        places.filter_major_cities(places.clean_places(places_df, ["Nimes"])),
        "dept_num",
    ) == [30]


def test_nest_and_explode_route_results_round_trip(spark):
    results_df = searches.filter_route_results(
        searches.assemble_search_pages(
            create_dataframe(spark, "search_pages", SEARCH_PAGES)
        )
    )
    restored_df = searches.explode_route_results(
        searches.nest_route_results(results_df)
    )
    assert collect_sorted_rows(restored_df, *results_df.columns) == collect_sorted_rows(
        results_df
    )


def test_streamed_digests_of_long_searches_match_sql(spark, handmade):
    streamed_df = assemble_searches_with_digests(
        create_dataframe(spark, "search_pages", SEARCH_PAGES), max_pages_in_row=1
    )
    summary_df = streamed_df.select(
        "search_id",
        "outcome",
        "page_count",
        "api_scrape_time",
        "trip_count",
        "links_md5",
    )
    assert_matches_sql(summary_df, ASSEMBLE_SEARCHES_SQL, handmade)


def test_snapshots_keep_undeclared_fields_and_only_three_origin_columns(spark, cleaned):
    waypoints = [
        {**make_waypoint(), "platform": 4},
        make_waypoint(city="Dijon"),
        make_waypoint(city="Lyon"),
    ]
    page_body = body(
        trip("1-a-b", waypoints=waypoints, vehicle={"engine": {"electric": True}})
    )
    row = trips.build_snapshots(
        cleaned, create_dataframe(spark, "search_pages", [page(1, 1, page_body)])
    ).first()
    assert (
        row.vehicle_engine_electric,
        row.start_platform,
        row.end_platform,
        row.end_city,
    ) == (True, 4, None, "Dijon")
    assert (row.dept_num, row.commune, row.coord) == (75, "Paris", "45.0,2.0")
    assert not {"lat_dd", "nom", "waypoints"} & set(row.asDict())


def test_trip_fields_colliding_with_snapshot_columns_are_suffixed(spark, cleaned):
    colliding_fields = {
        "destination": "Lyon",
        "trip_id": "own",
        "Link": "other",
        "start": {"city": "Evry"},
        "seq": 9,
    }
    pages_df = create_dataframe(
        spark, "search_pages", [page(1, 1, body(trip("1-a-b") | colliding_fields))]
    )
    row = trips.build_snapshots(cleaned, pages_df).first()
    assert (row.destination, row.trip_id, row.start_city) == (69, "1-a-b", "Paris")
    assert [
        row[f"{name}~1"]
        for name in ("destination", "trip_id", "Link", "start_city", "seq")
    ] == [
        "Lyon",
        "own",
        "other",
        "Evry",
        9,
    ]
    usage_df = trips.summarise_field_usage(
        trips.flatten_page_trips(pages_df, trips.infer_trip_schema(pages_df))
    )
    assert {"destination", "link", "Link", "start_city"} < set(
        collect_column_values(usage_df, "field_name")
    )


def test_split_logs_preserves_raw_record_text(spark):
    # The truncated final record is synthetic.
    texts = [
        '{"trips": [ ], "a": "}\\"ValueError"}',
        "ValueError",
        '{"price": 1.50}',
        '{"trips": [{} ValueError',
    ]
    records_df = split_logs(
        create_dataframe(spark, "search_logs", [make_text_file("log", " ".join(texts))])
    )
    kinds = ("page", "marker", "page", "torn")
    assert collect_sorted_rows(records_df, "record_no", "kind", "body") == list(
        zip((1, 2, 3, 4), kinds, texts, strict=True)
    )


def test_latest_snapshot_keeps_latest_row_with_first_seen_run(sightings):
    assert collect_sorted_rows(
        snapshots.latest_snapshot(sightings), "seq", "iter_found"
    ) == [(3, 0), (5, 0), (7, 1)]


def test_worklist_excludes_trips_rescheduled_beyond_horizon(sightings):
    assert collect_sorted_rows(
        snapshots.build_daily_worklist(sightings), "seq", "price_amount"
    ) == [(3, 30), (7, None)]
    assert collect_column_values(
        snapshots.build_daily_worklist(sightings, horizon_days=1), "seq"
    ) == [3, 5, 7]
    with pytest.raises(ValueError, match="negative"):
        snapshots.build_daily_worklist(sightings, horizon_days=-1)


def test_keeps_first_match_per_route(sightings):
    assert collect_column_values(snapshots.first_route_match(sightings), "seq") == [
        1,
        3,
        4,
        6,
    ]


def test_invalid_rows_list_failed_quality_checks(sightings):
    assert collect_sorted_rows(
        snapshots.get_invalid_rows(sightings), "seq", "faults"
    ) == [(5, ["bad_times"]), (7, ["bad_price"])]
    with pytest.raises(SchemaError, match="missing link"):
        snapshots.build_quality_report(sightings.drop("link"))


def test_resolved_rides_split_into_valid_and_rejected(spark):
    dump = [
        make_dump_entry("retried", False),
        make_dump_entry(
            "retried", rating=[[rating("r1"), rating("r2")], None, [rating("r3")]]
        ),
        make_dump_entry("failed", None),
        make_dump_entry("gone", "Deleted"),
        make_dump_entry("on-foot", ride=ride("on-foot", vehicle=None)),
        make_dump_entry("unrated", rating=["No Ratings"]),
    ]
    files_df = create_dataframe(spark, "detail_dumps", [make_text_file("f", dump)])
    resolved_df = rides.parse_record_payloads(
        rides.parse_dump_records(files_df, last_settled=True)
    )
    valid_df, rejected_df = rides.filter_complete_rides(resolved_df)
    flat_df = rides.flatten_ride(valid_df, [])
    assert collect_sorted_rows(flat_df, "trip_id", "ratings.sender_uuid") == [
        ("retried", ["r1", "r2", "r3"]),
        ("unrated", []),
    ]
    assert collect_sorted_rows(rejected_df, "trip_key", "reason") == [
        ("gone", "deleted"),
        ("on-foot", "incomplete"),
    ]
    assert collect_column_values(
        rides.filter_complete_rides(resolved_df, ["driver"])[1], "trip_key"
    ) == ["gone"]


def test_drivers_and_reviewers_can_be_deduplicated_across_files(spark):
    old_rating, new_rating = (
        rating("r1", sender_display_name=name) for name in ("Old", "New")
    )
    rows = [
        make_parsed_ride(1, "1-a", driver_thumbnail="x", ratings=[old_rating]),
        make_parsed_ride(2, "2-a", driver_thumbnail="x", file_path="other"),
        make_parsed_ride(
            3, "3-a", driver_thumbnail="y", file_path="other", ratings=[new_rating]
        ),
    ]
    parsed_df = create_dataframe(spark, "parsed_trips", rows)
    assert collect_column_values(people.get_distinct_drivers(parsed_df), "seq") == [
        1,
        2,
        3,
    ]
    assert collect_column_values(
        people.get_distinct_drivers(parsed_df, scope=[]), "seq"
    ) == [1, 3]
    assert collect_column_values(
        people.get_distinct_reviewers(parsed_df, scope=[]), "sender_display_name"
    ) == ["New"]


def test_manifest_filters_by_role_and_excludes_stored_or_blacklisted_people(spark):
    passengers = [make_person("stored"), make_person("blocked"), make_person("p3")]
    parsed_df = create_dataframe(
        spark,
        "parsed_trips",
        [make_parsed_ride(1, "1-a", passengers=passengers, ratings=[rating("r1")])],
    )
    inventory_df = create_dataframe(spark, "blacklist", [("stored",)])
    blacklist_df = create_dataframe(spark, "blacklist", [("blocked",), (None,)])

    def get_manifest_ids(roles):
        return collect_column_values(
            assets.build_asset_manifest(parsed_df, inventory_df, blacklist_df, roles),
            "person_id",
        )

    assert get_manifest_ids(["passengers", "ratings", "ratings"]) == ["p3", "r1"]
    assert get_manifest_ids("drivers") == ["d1"]
    with pytest.raises(ValueError, match="pilots"):
        get_manifest_ids(["drivers", "pilots"])


def test_first_seen_run_is_independent_of_partitioning(sightings):
    repartitioned_df = sightings.orderBy(F.desc("seq")).repartition(5)
    assert collect_sorted_rows(
        snapshots.with_first_seen_run(repartitioned_df)
    ) == collect_sorted_rows(snapshots.with_first_seen_run(sightings))

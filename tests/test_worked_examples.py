"""Check queries on small datasets against hand-computed results, independently of the reference SQL."""

import datetime as dt

import pytest

from ridelake.operators.attempts import classify_detail_status
from ridelake.queries.catalog import all_queries
from tests.rows import (
    DAY,
    JPEG,
    NOON,
    at,
    body,
    make_download,
    make_dump_entry,
    page,
    make_parsed_ride,
    make_person,
    make_picture_file,
    place,
    make_placeholder_row,
    rating,
    make_rating_page,
    make_response,
    ride,
    make_offer_observation,
    make_text_file,
    trip,
)
from tests.support import (
    create_dataframe,
    sort_rows,
    collect_sorted_rows,
    write_landing,
)

# Three polls, at 06:00, 09:00 and 12:00. Trip 10 stays listed and its price rises; the others disappear for various reasons.
TABLES = {
    "places": [
        place("75", "Paris"),
        place("69", "Lyon"),
        place("21", "Dijon"),
        place("2A", "Ajaccio"),
    ],
    "search_pages": [
        page(1, 1, body(trip("1-a"), cursor="a")),
        page(1, 2, body(trip("2-a"), trip("3-a"))),
        page(2, 1, "<html>", destination=21),
        page(3, 1, "{}", dept_num=69, destination=75),
    ],
    "legacy_trips": [
        {
            "seq": 1,
            "links": {"_front": "u"},
            "car": {"comfort_nb_star": 3},
            "distance": {"value": 465},
        },
        {"seq": 2},
    ],
    "trip_snapshots": [
        make_offer_observation(1, 10),
        make_offer_observation(2, 10, run=1),
        make_offer_observation(3, 10, run=2, price="35"),
        make_offer_observation(4, 9, price="10"),
        make_offer_observation(5, 9, price="10", destination=21, trip_id="9-a-c"),
        make_offer_observation(6, 3, price="20", start_date_time=at("08:50")),
        make_offer_observation(7, 4, run=1, price="0"),
        make_offer_observation(8, None, trip_id="draft"),
        make_placeholder_row(9),
    ],
    "detail_responses": [
        make_response(1, "10-a-b", 500),
        make_response(2, "9-a-c", 404),
        make_response(3, "4-a-b", 500),
        make_response(4, "10-a-b", round_no=2),
    ],
    "rating_pages": [
        make_rating_page(1, 2, "r3", pages=2),
        make_rating_page(1, 1, "r1", "r2", pages=2),
        make_rating_page(2, 1, "r1", pages=3),
        make_rating_page(2, 2, status_code=500),
        make_rating_page(2, 3, "r4", pages=3),
        make_rating_page(3, 1, status_code=403),
        make_rating_page(3, 2, "r5"),
    ],
    "detail_dumps": [
        make_text_file(
            "f",
            [
                make_dump_entry("1-a"),
                make_dump_entry("2-a", False),
                make_dump_entry("3-a", ride=ride("3-a", vehicle={"color": "red"})),
            ],
        )
    ],
    "parsed_trips": [
        make_parsed_ride(
            1, "10-a-b", passengers=[make_person("p1")], web_scrape_time=NOON - 7200
        ),
        make_parsed_ride(
            2,
            "10-a-b",
            passengers=[
                make_person("p1"),
                make_person("p2", gender=" m", thumbnail=None),
            ],
            ratings=[rating("p1", stars=5), rating("r1", stars=2)],
        ),
    ],
    "asset_files": [
        make_picture_file("d1.jpeg"),
        make_picture_file("x.jpeg"),
        make_picture_file("y.jpeg", JPEG[:-1]),
    ],
    "asset_responses": [
        make_download(1, "d1", thumbnail="old"),
        make_download(2, "p1", 403),
        make_download(3, "p1", None),
        make_download(4, None),
        make_download(5, "z", content=None),
    ],
    "blacklist": [("r1",)],
}

# Maps each query name to the columns to compare and the complete set of expected rows.
EXPECTED = {
    "flatten_legacy_trips": (
        "seq url car_comfort car_maker distance",
        [(1, "u", "3", None, 465), (2, None, "", "", None)],
    ),
    "route_thumbnail_responses": (
        "seq action file_name size_bytes",
        [
            (1, "store", "d1.jpeg", 14),
            (2, "blacklist", None, None),
            (3, "pending", None, None),
            (4, "discard", None, None),
            (5, "store", "z.jpeg", 0),
        ],
    ),
    "explode_route_results": (
        "commune search_id destination trip_count",
        [("Paris", 1, 69, 3), ("Paris", 2, 21, None), ("Lyon", None, None, None)],
    ),
    "pending_origins": ("commune failed_searches origins_done", [("Lyon", 1, 1)]),
    "lost_routes": (
        "dept_num destination reason",
        [(75, 21, "failed"), (69, 75, "failed"), (69, 21, "unsearched")],
    ),
    "assemble_rating_pages": (
        "fetch_id page_count is_complete senders",
        [(1, 2, True, "r1,r2,r3"), (2, 2, False, "r1,r4"), (3, 0, False, "")],
    ),
    "retry_round_progress": (
        "round_no attempts ok_count deleted_count remaining",
        [(1, 3, 0, 1, 2), (2, 1, 1, 0, 1)],
    ),
    "sort_snapshots": (
        "row_no seq",
        list(enumerate([6, 7, 4, 5, 1, 2, 3, 8], start=1)),
    ),
    "union_drifting_rides": (
        "record_no vehicle_make vehicle_color",
        [(1, "Velmora", None), (3, None, "red")],
    ),
    "trip_price_changes": (
        "trip_id day_counter old_price new_price",
        [("10-a-b", 2, 30, 35)],
    ),
    "run_to_run_changes": (
        "day_counter destination added kept dropped",
        [(1, 69, 1, 1, 2), (1, 21, 0, 0, 1), (2, 69, 0, 1, 1)],
    ),
    "route_daily_supply": (
        "destination trips priced_trips min_price median_price max_price",
        [(69, 4, 3, 10, 20, 35), (21, 1, 1, 10, 10, 10)],
    ),
    "route_search_yield": (
        "yield_rank destination runs_seen empty_runs trips exclusive_trips",
        [(1, 69, 3, 0, 4, 3), (2, 21, 1, 0, 1, 0), (3, 87, 1, 1, 0, 0)],
    ),
    "vanished_trips": (
        "num_id missed_at reason",
        [
            (3, at("09:00"), "departed"),
            (9, at("09:00"), "deleted"),
            (4, at("12:00"), "unknown"),
        ],
    ),
    "search_lead_times": (
        "lead_hours sightings first_sightings",
        [(12, 3, 2), (9, 2, 1), (6, 1, 0), (2, 1, 1)],
    ),
    "relabel_trip_variants": (
        "trip_id sightings label",
        [
            ("10-a-b", 3, "main"),
            ("9-a-b", 1, "main"),
            ("9-a-c", 1, "approximate"),
            ("3-a-b", 1, "main"),
            ("4-a-b", 1, "main"),
        ],
    ),
    "passenger_order_check": (
        "seq old_count new_count verdict",
        [(2, 1, 2, "appended")],
    ),
    "price_change_after_booking": (
        "booked_by prices_before booked_price sightings_after changed_after",
        [(dt.datetime.combine(DAY, dt.time(10)), 1, 30, 1, True)],
    ),
    "worklist_coverage": ("worklist_trips covered_trips coverage", [(5, 1, 0.2)]),
    "gender_mix": (
        "driver_gender passenger_gender bookings share",
        [("F", "F", 1, 0.5), ("F", "M", 1, 0.5)],
    ),
    "driver_activity": (
        "driver_id trips bookings fill_rate rating_count mean_stars",
        [("d1", 1, 2, 2 / 3, 2, 3.5)],
    ),
    "people_directory": (
        "person_id as_driver as_passenger as_reviewer gender",
        [
            ("d1", 2, 0, 0, "F"),
            ("p1", 0, 2, 1, "F"),
            ("p2", 0, 1, 0, " m"),
            ("r1", 0, 0, 1, None),
        ],
    ),
    "thumbnail_coverage": (
        "role stored_count blocked_count no_picture_count wanted_count",
        [("drivers", 1, 0, 0, 0), ("passengers", 0, 0, 1, 1), ("ratings", 0, 1, 0, 1)],
    ),
    "audit_stored_images": (
        "person_id verdict copies",
        [("d1", "whole", 2), ("x", "whole", 2), ("y", "cut_off", 1)],
    ),
    "stale_thumbnails": ("person_id fetched_thumbnail", [("d1", "old")]),
}


@pytest.fixture(scope="module")
def landing(tmp_path_factory):
    return write_landing(tmp_path_factory.mktemp("worked"), **TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, landing, name):
    columns, expected_rows = EXPECTED[name]
    assert collect_sorted_rows(
        all_queries()[name](spark, landing), *columns.split()
    ) == sort_rows(expected_rows)


def test_classify_detail_status_applies_each_rule(spark):
    cases = [
        (False, 200, 404, False, "retry"),
        (True, 403, 404, False, "retry"),
        (True, 502, 200, False, "retry"),
        (True, 500, 200, False, "ok"),
        (True, None, 399, False, "ok"),
        (True, 200, 404, True, "deleted"),
        (True, 200, 400, False, "retry"),
        (True, 200, None, False, "retry"),
        (True, 200, 200, True, "retry"),
    ]
    attempts_df = create_dataframe(
        spark,
        "session_ok boolean, landing_code int, ride_code int, raised boolean, wanted string",
        cases,
    )
    assert [row.status for row in classify_detail_status(attempts_df).collect()] == [
        case[-1] for case in cases
    ]

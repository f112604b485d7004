"""Edge-case rows for every table. The corrupt JSON, logs and images are synthetic test data."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tests.rows import (
    DAY,
    JPEG,
    NEXT_DAY,
    NOON,
    at,
    body,
    make_download,
    make_dump_entry,
    link,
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
    make_waypoint,
)

# DST gap: 02:30 does not exist on this date in the test session's time zone.
GAP_DAY = dt.date(2023, 9, 24)

PLACES = [
    place("75", "Paris", 48.85, 2.35),
    place("69", "Lyon", 45.76, 4.83),
    place("87", "Limogès", 45.0, -0.57918),
    place("06", "Nice", None, 7.2),
    place("63", "PARIS", 2.03125, 0.0005),
    place("07", "Lille ", 45.76, 4.83),
    place("00", None, -0.00001, 10.0),
    place("39", "L’Cœur-ﬁn", 46.00005, 5.00015),
    *(
        place(code, "Nice")
        for code in (
            "2A",
            "2D",
            "100",
            "974",
            "n/a",
            "",
            " 5",
            "-3",
            "8\n",
            "٣",
            "9" * 12,
        )
    ),
]

SEARCH_PAGES = [
    page(1, 2, body(trip("3-a-b")), from_cursor="a"),
    *[page(1, 1, body(trip("1-a-b"), trip("2-a-b"), cursor="a"))] * 3,
    page(2, 1, body(), destination=87),
    page(3, 1, "<html>Bad gateway</html>", destination=6),
    page(4, 1, body(trip("4-a-b"), cursor="a")),
    page(4, 2, body(trip("5-a-b"))[:-1], from_cursor="a"),
    page(
        5,
        1,
        '{"error": {"code": 429}, "next_cursor": "a"}',
        dept_num=69,
        destination=75,
    ),
    page(
        6,
        1,
        body(
            trip("6-a-b", waypoints=None),
            trip("7-a-b", waypoints=[make_waypoint()]),
            trip(
                "8-a-b",
                waypoints=[
                    make_waypoint("10:00"),
                    make_waypoint("11:00"),
                    make_waypoint("12:00"),
                ],
            ),
            trip(
                "9-a-b",
                waypoints=[{"date_time": "soon"}, None],
                price={"amount": "free"},
            ),
            trip("", price={"amount": "12.5"}, note='a "quoted", {braced}\nValueError'),
            trip(
                "v2x77-a&x=1\n2",
                price={"amount": 1e15},
                vehicle={"Engine": {"electric": False}},
            ),
            trip(
                "x",
                link="https://rides.example/none",
                vehicle="van",
                tags=[],
                empty={},
                nothing=None,
            ),
            trip("9" * 30 + "-a", note=""),
        ),
        day_counter=2,
    ),
    page(
        7,
        1,
        '{"trips": [null, 5, "x", [1], {}, {"link": null}, {"link": ""}], "next_cursor": null}',
    ),
    page(8, 1, body(trip("10-a-b")) + " trailing"),
    page(9, 1, f"[{body(trip('11-a-b'))}]"),
    page(10, 1, "null"),
    page(11, 1, None, dept_num=87),
    page(12, 1, ""),
    page(13, 1, "{'trips': []}"),
    page(14, 1, '{"trips": {"link": "x"}}'),
    page(15, 1, '{"trips": null}'),
    page(16, 1, body() + body()),
    # The last page of this search has a different poll date, run and origin.
    page(
        17,
        1,
        body(trip("12-a-b", waypoints=[make_waypoint(day=NEXT_DAY)]), cursor="a"),
        dept_num=63,
    ),
    page(
        17,
        2,
        body(),
        from_cursor="a",
        poll_date=NEXT_DAY,
        day_counter=1,
        dept_num=69,
        destination=69,
    ),
    page(18, 1, body(trip("13-a-b")), dept_num=63, day_counter=4),
    page(19, 0, body(cursor="a")),
    page(19, 1, body(trip("14-a-b"), cursor="b"), from_cursor="a"),
    page(19, 5000, body(trip("15-a-b"), trip("14-a-b"), cursor="b"), from_cursor="b"),
    page(19, 9000, f" \n{body(trip('1-a-c'), cursor='gone')}\n", from_cursor="lost"),
    page(20, 1, body(trip("16-a-b"))),
    page(20, 2, "{}"),
    page(20, 3, "oops"),
    page(21, 1, body(trip("17-a-b"), cursor="")),
    page(21, 2, '{"message": "no"}', from_cursor=""),
    page(22, 1, "{}", poll_date=GAP_DAY),
    page(
        23,
        1,
        body(
            *(
                trip(trip_id)
                for trip_id in ("1-a-d", "2-a-b", "6-a-b", "9-a-b", "10-a-b")
            )
        ),
        day_counter=3,
    ),
]

SEARCH_LOGS = [
    make_text_file(f"logs/a/{DAY}_JSON.txt", '{"trips":[]}ValueError{"trips":[]}'),
    make_text_file(
        f"logs/b/{DAY}_JSON.txt",
        f" {body(trip('1-a-b'), trip('90-a-b'), cursor='a')}\n ValueErrorValueError"
        + body(
            trip("90-a-b", price={"amount": 7}, note='}{ "ValueError" \\'),
            None,
            {"link": "none"},
        )
        + '{"error": "é🚗"}'
        + body(trip("91-a-b"))[:-9],
    ),
    make_text_file(
        f"logs/c/{NEXT_DAY}_JSON.txt",
        body(trip("1-a-b", price=None)) + "junk" + body(trip("92-a-b")),
    ),
    make_text_file("logs/d/2023-13-45_JSON.txt", body(trip("93-a-b")) + "Value"),
    make_text_file("logs/e/undated.txt", "[1]" + body(trip("94-a-b"))),
    make_text_file(f"logs/f/{DAY}_JSON.txt", ""),
    make_text_file(f"logs/g/{DAY}_JSON.txt", " \n"),
]

_URLS = [
    *map(
        link,
        (
            "12-a&x=2",
            "v2x77-a",
            "123",
            "a-5-b",
            "",
            "007-a",
            "9" * 30 + "-a",
            "1-a&id=2-b",
            "-5",
            "٣-a",
        ),
    ),
    "https://rides.example/trip?ID=5-a",
    "https://rides.example/trip?valid=8-a",
    None,
]
LEGACY_TRIPS = [
    *({"seq": seq, "links": {"_front": url}} for seq, url in enumerate(_URLS)),
    {
        "seq": 100,
        "car": {"comfort_nb_star": None, "make": " Velmora"},
        "distance": {"value": None},
    },
    {
        "seq": 101,
        "car": {"comfort_nb_star": 3},
        "price_with_commission": {"value": Decimal("9.50")},
        "seats": 2,
    },
]

TRIP_SNAPSHOTS = [
    *[make_offer_observation(1, 1)] * 3,
    make_offer_observation(2, 1, run=1, price="32", trip_id="1-a-c"),
    make_offer_observation(3, 1, run=1, price="35", trip_id="1-a-d", destination=38),
    make_offer_observation(4, 2, start_date_time=at("23:30")),
    make_offer_observation(5, 2, run=2, start_date_time=at("00:30", NEXT_DAY)),
    make_offer_observation(6, 3, run=1, price="12"),
    make_offer_observation(7, 3, run=2, price=None),
    make_placeholder_row(8, run=2),
    make_placeholder_row(9, run=7, destination=None),
    make_offer_observation(
        10, None, trip_id="draft-a", start_city="Nîmes", end_city='a, "b"\r\n c '
    ),
    make_offer_observation(
        11,
        None,
        run=1,
        trip_id="",
        start_city="Ni\N{COMBINING CIRCUMFLEX ACCENT}mes",
        destination=None,
    ),
    make_offer_observation(12, 4, trip_id=None, price="0", start_city=' x\r\ny\r"z"\\'),
    make_offer_observation(
        13, 5, price="-5", end_city="", start_date_time=None, end_latitude=None
    ),
    make_offer_observation(20, 6, price="10"),
    make_offer_observation(19, 6, run=2, price="11"),
    make_offer_observation(18, 6, run=2, price="99"),
    make_offer_observation(17, 6, run=3, price="11", price_currency="GBP"),
    make_offer_observation(
        16, 6, run=4, price="10", api_scrape_time=at("18:00:00.000001")
    ),
    make_offer_observation(15, 6, price="10.01", poll_date=NEXT_DAY),
    make_offer_observation(
        21, None, run=4, trip_id="6-a-b", price="10", api_scrape_time=None
    ),
    make_offer_observation(
        22,
        7,
        run=1,
        poll_date=NEXT_DAY,
        start_date_time=at("02:30", NEXT_DAY),
        dept_num=69,
    ),
    make_offer_observation(
        23,
        8,
        poll_date=GAP_DAY,
        start_date_time=at("02:30", GAP_DAY),
        api_scrape_time=at("01:00", GAP_DAY),
    ),
    *(make_offer_observation(30 + i, i, price=f"{i}.05") for i in range(9, 16)),
    make_offer_observation(
        50, 9, run=3, price="9.05", end_latitude=-45.0, end_longitude=-179.0
    ),
]

DETAIL_RESPONSES = [
    *[make_response(1, "1-a-d", 500)] * 2,
    make_response(2, "1-a-d", round_no=2, fetched_epoch=NOON + 0.5),
    make_response(3, "1-a-d", None, fetched_epoch=NOON + 1.5),
    make_response(4, "3-a-b", 404, raised=True),
    make_response(
        5,
        "6-a-b",
        ride=ride(
            "6-a-b", "d2", passengers=[None, make_person("p3"), make_person(None)]
        ),
    ),
    make_response(
        6, "9-a-b", ride=ride("9-a-b", vehicle=None, seats={"total": 3, "free": 0})
    ),
    make_response(7, "10-a-b", session_ok=False),
    make_response(8, "10-a-b", 404, round_no=2, landing_code=403),
    make_response(9, "10-a-b", round_no=5, landing_code=502),
    make_response(10, "11-a-b", raised=True),
    make_response(
        11, "12-a-b", landing_code=None, ride=ride("12-a-b", None, vehicle={})
    ),
    make_response(12, "13-a-b", 302, landing_code=500),
    make_response(13, "13-a-b", 404, round_no=3),
    make_response(14, "13-a-b", 429, round_no=3),
    make_response(15, "never-listed", 400),
    make_response(16, "7-a-b", run_date=NEXT_DAY, fetched_epoch=NOON + 14.5 * 3600),
    make_response(17, "12-a-b", run_date=NEXT_DAY, fetched_epoch=NOON + 15.5 * 3600),
    make_response(18, "2-a-b", fetched_epoch=NOON + 12 * 3600 - 0.25),
    make_response(19, "2-a-b", 503, round_no=2, fetched_epoch=NOON + 12 * 3600.0),
    make_response(20, "8-a-b", run_date=GAP_DAY, fetched_epoch=1_695_515_400.0),
]

RATING_PAGES = [
    make_rating_page(2, 3, "r3", pages=3),
    *[make_rating_page(2, 1, "r1", "r2", pages=2)] * 2,
    make_rating_page(2, 2, "lost", status_code=500),
    make_rating_page(5, 1, "lost", driver_id="d2", pager=None),
    make_rating_page(5, 2, "lost", driver_id="d2"),
    make_rating_page(
        6, 1, ratings=[None, rating(None), rating(""), rating("r1")], pages=None
    ),
    make_rating_page(6, 2, "other", driver_id="d9"),
    make_rating_page(7, 1, "r4", pages=0),
    make_rating_page(10, 1, ratings=None),
    make_rating_page(11, 1, "nobody", driver_id=None),
    make_rating_page(18, 1, pages=2),
    make_rating_page(18, 2, "r5", "blocked"),
    make_rating_page(99, 1, "orphan"),
]

DETAIL_DUMPS = [
    make_text_file(
        f"dumps/a/{DAY}_trips.txt",
        [
            make_dump_entry("1-a-b", False),
            make_dump_entry(
                "1-a-b", rating=[[rating("r1"), None], None, [], [rating("r2")]]
            ),
            make_dump_entry("1-a-b", None),
            make_dump_entry("2-a-b"),
            make_dump_entry("2-a-b", "Deleted"),
            make_dump_entry(
                "3-a-b",
                ride=ride("3-a-b", vehicle=None, seats=None, booking_mode="auto"),
            ),
            make_dump_entry(
                "4-a-b",
                rating=["No Ratings"],
                ride=ride("4-x", comment='🚗 "a"\nb', flags=None),
            ),
            None,
            {},
            {
                **make_dump_entry("5-a-b", "true"),
                **make_dump_entry("6-a-b", 1),
                "7-a-b": None,
                "": {},
            },
            make_dump_entry(
                "8-a-b",
                rating=None,
                ride=ride(None, vehicle={"color": "red"}, seats={"total": "many"}),
            ),
            make_dump_entry(
                "9-a-b",
                ride=ride("9-a-b", driver={"checks": {"phone": True, "level": 2}}),
            ),
            make_dump_entry("10-a-b", ride=None),
            7,
        ],
    ),
    make_text_file(
        f"dumps/b/{DAY}_trips_1.txt",
        [make_dump_entry("1-a-b", ride=ride("1-a-b", passengers=[None]))],
    ),
    make_text_file("dumps/c/undated_trips.txt", [make_dump_entry("1-a-b")]),
    make_text_file(f"dumps/d/{NEXT_DAY}_trips.txt", []),
    make_text_file(f"dumps/e/{DAY}_trips.txt", '[{"1-a-b": {"status": true}}'),
    make_text_file(f"dumps/f/{DAY}_trips.txt", make_dump_entry("1-a-b")),
    make_text_file(f"dumps/g/{DAY}_trips.txt", "[][]"),
    make_text_file(f"dumps/h/{DAY}_trips.txt", ""),
]

_EVENING_RUN_FIELDS = {
    "file_path": f"parsed/{DAY}_parsed_trip_results_1",
    "web_scrape_time": NOON + 30_000,
}
PARSED_TRIPS = [
    make_parsed_ride(
        1,
        "6-a-b",
        passengers=[make_person("p1"), make_person("p2")],
        ratings=[rating("r1"), rating("d2")],
    ),
    make_parsed_ride(
        2, "3-a-b", passengers=[make_person("p1", gender=" m")], driver_gender="m "
    ),
    make_parsed_ride(
        3,
        "v2x77-a",
        driver_thumbnail="new",
        ratings=[rating("r1", sender_profil_picture=None)],
    ),
    make_parsed_ride(4, "123", None, passengers=None, ratings=None, seats_total=None),
    make_parsed_ride(
        5,
        None,
        "d2",
        passengers=[None],
        ratings=[None, rating(None), rating("d2"), rating("d1")],
    ),
    make_parsed_ride(
        6,
        "6-a-b",
        passengers=[make_person("p1"), None, make_person("p2"), make_person("p2")],
        **_EVENING_RUN_FIELDS,
    ),
    make_parsed_ride(
        7,
        "3-a-b",
        "d3",
        passengers=[make_person(None), make_person("é🚗", gender="")],
        seats_total=0,
        **_EVENING_RUN_FIELDS,
    ),
    make_parsed_ride(
        8,
        "123",
        "",
        driver_thumbnail="",
        ratings=[rating("r2", stars=None)],
        **_EVENING_RUN_FIELDS,
    ),
    make_parsed_ride(
        9,
        "9-a-b",
        "d4",
        file_path="parsed/old_trip_results/scratch",
        passengers=[make_person("Z")],
    ),
    make_parsed_ride(
        10,
        "14-a-b",
        "faceless",
        driver_thumbnail=None,
        driver_gender=None,
        seats_free=0,
    ),
    make_parsed_ride(
        11,
        "1-a-d",
        "blocked",
        file_path=f"parsed/2020-01-01/2021-01-01_{DAY}_trip_results",
    ),
    make_parsed_ride(
        12,
        "15-a-b",
        None,
        file_path=f"{DAY}/copy_of_trip_results",
        passengers=[make_person("both")],
    ),
    make_parsed_ride(
        13,
        "unlisted-a",
        "refused",
        passengers=[make_person("waiting"), make_person("d4")],
    ),
]

ASSET_RESPONSES = [
    make_download(9, "d1", content=b"newer", thumbnail="other"),
    *[make_download(1, "d1")] * 2,
    make_download(2, "p1", content=None),
    make_download(3, "refused", 403),
    make_download(4, "refused", 403),
    make_download(5, "waiting", 404),
    make_download(6, "waiting", None),
    make_download(7, None),
    make_download(8, None, 403),
    make_download(10, "both", thumbnail=None),
    make_download(11, "both", 403),
    make_download(12, "blocked"),
    make_download(13, "blocked", 403),
    make_download(14, "faceless"),
    make_download(15, "stranger", 403),
    make_download(16, "", content=b""),
    make_download(17, "é🚗", 204),
]

EDGE_CASE_ASSET_FILES = [
    make_picture_file("p1.jpeg"),
    make_picture_file("p1_jpeg"),
    make_picture_file("d2.jpeg"),
    make_picture_file("r2.jpeg", b""),
    make_picture_file("p2.jpeg.tmp"),
    make_picture_file("d1.JPEG"),
    make_picture_file("d3.png"),
    make_picture_file("jpeg"),
    make_picture_file("html.jpeg", b"<html>"),
    make_picture_file("cut.jpeg", JPEG[:-1]),
    make_picture_file("tiny.jpeg", b"\xff\xd8\xff\xd9"),
]

EDGE_CASE_TABLES = {
    "places": PLACES,
    "search_pages": SEARCH_PAGES,
    "search_logs": SEARCH_LOGS,
    "legacy_trips": LEGACY_TRIPS,
    "trip_snapshots": TRIP_SNAPSHOTS,
    "detail_responses": DETAIL_RESPONSES,
    "rating_pages": RATING_PAGES,
    "detail_dumps": DETAIL_DUMPS,
    "parsed_trips": PARSED_TRIPS,
    "asset_responses": ASSET_RESPONSES,
    "asset_files": EDGE_CASE_ASSET_FILES,
    "blacklist": [("blocked",), ("blocked",), (None,), ("p1",), ("Refused ",)],
}

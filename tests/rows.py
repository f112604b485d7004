"""Factories for typical test rows, with keyword overrides. All people, links and trips are synthetic."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

DAY = dt.date(2023, 10, 28)
NEXT_DAY = dt.date(2023, 10, 29)

# Epoch seconds for noon in Paris on DAY. Daylight saving time ends the following night.
NOON = 1_698_487_200

JPEG = b"\xff\xd8\xff picture \xff\xd9"


def at(iso_time: str, day: dt.date = DAY) -> dt.datetime:
    return dt.datetime.combine(day, dt.time.fromisoformat(iso_time))


def link(trip_id: str) -> str:
    return f"https://rides.example/trip?source=POOL&id={trip_id}"


def place(dept_num, commune, latitude=45.0, longitude=2.0):
    return {
        "dept_num": dept_num,
        "commune": commune,
        "lat_dd": latitude,
        "lon_dd": longitude,
    }


def make_waypoint(iso_time="18:00", day=DAY, city="Paris"):
    position = {"city": city, "latitude": 48.85, "longitude": 2.35}
    return {"date_time": at(iso_time, day).isoformat(), "place": position}


def trip(trip_id, **fields):
    return {
        "link": link(trip_id),
        "waypoints": [make_waypoint(), make_waypoint("22:00", city="Lyon")],
        "price": {"amount": 30.5, "currency": "EUR"},
        "distance_in_meters": 465_000,
        **fields,
    }


def body(*trips, cursor=None) -> str:
    return json.dumps(
        {"trips": trips, **({} if cursor is None else {"next_cursor": cursor})}
    )


def page(search_id, page_no, response_body, **fields):
    return {
        "search_id": search_id,
        "page_no": page_no,
        "poll_date": DAY,
        "day_counter": 0,
        "dept_num": 75,
        "destination": 69,
        "attempt": 1,
        "fetched_at": at("06:00:00.123456") + dt.timedelta(seconds=page_no),
        "body": response_body,
        **fields,
    }


def make_offer_observation(seq, num_id, run=0, price="30", **fields):
    trip_id = fields.get("trip_id", f"{num_id}-a-b")
    return {
        "seq": seq,
        "poll_date": DAY,
        "day_counter": run,
        "dept_num": 75,
        "commune": "Paris",
        "coord": "48.85,2.35",
        "destination": 69,
        "api_scrape_time": at("06:00", fields.get("poll_date", DAY))
        + dt.timedelta(hours=3 * run),
        "link": link(trip_id),
        "trip_id": trip_id,
        "num_id": num_id,
        "price_amount": None if price is None else Decimal(price),
        "price_currency": "EUR",
        "distance_in_meters": 465_000,
        "start_date_time": at("18:00"),
        "start_city": "Paris",
        "start_latitude": 48.85,
        "start_longitude": 2.35,
        "end_date_time": at("22:00"),
        "end_city": "Lyon",
        "end_latitude": 45.76,
        "end_longitude": 4.83,
        **fields,
    }


def make_placeholder_row(seq, run=0, **fields):
    return {
        "seq": seq,
        "poll_date": DAY,
        "day_counter": run,
        "dept_num": 75,
        "destination": 87,
        **fields,
    }


def make_person(person_id, **fields):
    thumbnail_url = f"https://pics.example/{person_id}"
    return {
        "id": person_id,
        "display_name": f"Name {person_id}",
        "gender": "F",
        "thumbnail": thumbnail_url,
        **fields,
    }


def rating(sender_id, **fields):
    return {
        "sender_uuid": sender_id,
        "sender_display_name": f"Name {sender_id}",
        "sender_profil_picture": f"https://pics.example/{sender_id}",
        "stars": 4,
        **fields,
    }


def ride(trip_id, driver_id="d1", **fields):
    return {
        "multimodal_id": {"id": trip_id},
        "comment": "No pets",
        "flags": ["quiet"],
        "driver": make_person(driver_id),
        "passengers": [make_person("p1")],
        "vehicle": {"make": "Velmora", "model": "One"},
        "seats": {"total": 3, "free": 2},
        **fields,
    }


def make_response(fetch_id, trip_id, http_status=200, round_no=1, **fields):
    return {
        "fetch_id": fetch_id,
        "run_date": DAY,
        "round_no": round_no,
        "trip_id": trip_id,
        "session_ok": True,
        "landing_code": 200,
        "ride_code": http_status,
        "raised": False,
        "fetched_epoch": float(NOON + fetch_id),
        "ride": ride(trip_id) if http_status == 200 else None,
        **fields,
    }


def make_rating_page(fetch_id, page_no, *sender_ids, pages=1, **fields):
    return {
        "fetch_id": fetch_id,
        "page_no": page_no,
        "driver_id": "d1",
        "status_code": 200,
        "ratings": [rating(sender_id) for sender_id in sender_ids],
        "pager": {"pages": pages},
        **fields,
    }


def make_dump_entry(trip_id, status=True, **fields):
    ride_fields = (
        {"ride": ride(trip_id), "web_scrape_time": NOON}
        if status is True
        else {"ride": {}}
    )
    return {trip_id: {"rating": [], "status": status, **ride_fields, **fields}}


def make_text_file(file_path, content):
    return {
        "file_path": file_path,
        "content": content if isinstance(content, str) else json.dumps(content),
    }


def make_parsed_ride(seq, trip_id, driver_id="d1", **fields):
    return {
        "seq": seq,
        "file_path": f"parsed/{DAY}_parsed_trip_results",
        "trip_id": trip_id,
        "passengers": [],
        "ratings": [],
        "web_scrape_time": NOON,
        **{f"driver_{name}": value for name, value in make_person(driver_id).items()},
        "seats_total": 3,
        "seats_free": 1,
        **fields,
    }


def make_download(seq, person_id, http_status=200, content=JPEG, **fields):
    return {
        "seq": seq,
        "person_id": person_id,
        "thumbnail": f"https://pics.example/{person_id}",
        "fetched_at": at("23:00"),
        "status_code": http_status,
        "content": content,
        **fields,
    }


def make_picture_file(file_name, content=JPEG):
    return {"file_name": file_name, "modified_at": at("01:00"), "content": content}

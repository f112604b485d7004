"""DuckDB SQL equivalents of the queries in :mod:`ridelake.queries.people`."""

from ridelake.queries.shared_sql import (
    ALL_RIDES_CTE,
    APPEARANCES_CTE,
    IS_RESULT_FILE,
    LATEST_RIDES_CTE,
    extract_number_before_dash,
    count_non_null,
)

_NUM_ID_EXPR = f"{extract_number_before_dash('trip_id')} AS num_id"

READ_PARSED_TRIP_FILES_SQL = f"""
SELECT seq, file_path,
       nullif(regexp_extract(file_path, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'), '') AS file_wbs, trip_id,
       {_NUM_ID_EXPR}, coalesce(len(passengers), 0)::INT AS passenger_count,
       coalesce(len(ratings), 0)::INT AS rating_count
FROM parsed_trips WHERE {IS_RESULT_FILE}
"""

DISTINCT_DRIVERS_SQL = f"""
WITH {ALL_RIDES_CTE}
SELECT file_path, driver_id AS person_id, driver_thumbnail AS thumbnail, seq, {_NUM_ID_EXPR},
       driver_display_name, driver_gender
FROM first_drivers
"""

TRIP_PASSENGERS_SQL = f"""
WITH {ALL_RIDES_CTE}
SELECT seq, pos, {_NUM_ID_EXPR}, entry.id AS person_id, entry.display_name, entry.gender, entry.thumbnail
FROM passenger_entries
"""

TRIP_RATINGS_SQL = f"""
WITH {ALL_RIDES_CTE}
SELECT seq, pos, {_NUM_ID_EXPR}, driver_id, entry.sender_uuid, entry.sender_display_name,
       entry.sender_profil_picture, entry.stars
FROM rating_entries
"""

DISTINCT_REVIEWERS_SQL = f"""
WITH {ALL_RIDES_CTE}
SELECT file_path, entry.sender_uuid AS person_id, entry.sender_display_name,
       entry.sender_profil_picture AS thumbnail
FROM last_senders
"""

DRIVER_ACTIVITY_SQL = f"""
WITH {LATEST_RIDES_CTE},
drivers AS (
    SELECT driver_id, count(*) AS trips, sum(booked)::BIGINT AS bookings,
           flatten(list([p.id FOR p IN passengers])) AS carried,
           sum(booked) FILTER (seats_total > 0) / sum(seats_total) FILTER (seats_total > 0) AS fill_rate,
           last(ratings ORDER BY web_scrape_time, seq) AS ratings
    FROM (SELECT *, {count_non_null("passengers")} AS booked FROM newest)
    WHERE driver_id IS NOT NULL GROUP BY ALL
)
SELECT driver_id, trips, bookings, list_unique(carried)::BIGINT AS distinct_passengers, fill_rate,
       {count_non_null("ratings")} AS rating_count, list_avg([r.stars FOR r IN ratings]) AS mean_stars
FROM drivers
"""

PEOPLE_DIRECTORY_SQL = f"""
WITH {ALL_RIDES_CTE}, {APPEARANCES_CTE}
SELECT person_id, count(*) FILTER (role = 'drivers') AS as_driver,
       count(*) FILTER (role = 'passengers') AS as_passenger,
       count(*) FILTER (role = 'ratings') AS as_reviewer,
       last(display_name ORDER BY moment) FILTER (display_name IS NOT NULL) AS display_name,
       last(gender ORDER BY moment) FILTER (gender IS NOT NULL) AS gender,
       last(thumbnail ORDER BY moment) FILTER (thumbnail IS NOT NULL) AS thumbnail,
       min(web_scrape_time) AS first_seen, max(web_scrape_time) AS last_seen
FROM (SELECT *, [web_scrape_time, seq, role_no, pos] AS moment FROM appearances) GROUP BY person_id
"""

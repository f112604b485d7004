"""DuckDB SQL equivalents of the queries in :mod:`ridelake.queries.market`."""

from ridelake.queries.shared_sql import (
    IS_RESULT_FILE,
    LATEST_SNAPSHOTS_CTE,
    MAINLAND_CTE,
    LATEST_RIDES_CTE,
    SNAPSHOTS_CTE,
    format_coordinates,
    count_non_null,
    normalize_text,
    epoch_to_paris_time,
)

_ORDER_BY_LATEST = "ORDER BY poll_date DESC, day_counter DESC, seq DESC"

FOLD_STOP_NAMES_SQL = f"""
WITH {SNAPSHOTS_CTE},
stops AS (
    SELECT start_city AS name, start_latitude AS north, start_longitude AS east, true AS is_start
    FROM snapshots
    UNION ALL
    SELECT end_city, end_latitude, end_longitude, false FROM snapshots
)
SELECT {normalize_text("name")} AS city, {format_coordinates("north", "east")} AS coord,
       count(*) FILTER (is_start) AS start_count, count(*) FILTER (NOT is_start) AS end_count
FROM stops WHERE name IS NOT NULL AND north IS NOT NULL AND east IS NOT NULL GROUP BY ALL
"""

RELABEL_TRIP_VARIANTS_SQL = f"""
WITH {SNAPSHOTS_CTE},
marked AS (
    SELECT num_id, trip_id, destination, first(trip_id) OVER history AS main_trip_id,
           first(destination) OVER history AS main_destination
    FROM snapshots WHERE trip_id IS NOT NULL AND num_id IS NOT NULL AND destination IS NOT NULL
    WINDOW history AS (PARTITION BY num_id ORDER BY poll_date, day_counter, seq)
)
SELECT num_id, trip_id, destination, count(*) AS sightings, main_trip_id, main_destination,
       CASE WHEN destination <> main_destination THEN 'approximate'
            WHEN trip_id <> main_trip_id THEN 'renamed' ELSE 'main' END AS label
FROM marked GROUP BY ALL
"""

TRIP_PRICE_CHANGES_SQL = f"""
WITH {SNAPSHOTS_CTE},
prices AS (
    SELECT trip_id, dept_num, destination, poll_date, day_counter, arg_max(price_amount, seq) AS new_price
    FROM snapshots
    WHERE trip_id IS NOT NULL AND destination IS NOT NULL AND price_amount IS NOT NULL
      AND price_currency = 'EUR'
    GROUP BY ALL
),
changes AS (
    SELECT *, lag(new_price) OVER (
        PARTITION BY trip_id, dept_num, destination ORDER BY poll_date, day_counter) AS old_price
    FROM prices QUALIFY old_price <> new_price
)
SELECT trip_id, dept_num, destination,
       row_number() OVER (
           PARTITION BY trip_id, dept_num, destination ORDER BY poll_date, day_counter)::INT AS change_no,
       poll_date, day_counter, old_price, new_price
FROM changes
"""

SEARCH_LEAD_TIMES_SQL = f"""
WITH {SNAPSHOTS_CTE}
SELECT dept_num, floor((epoch_us(start_date_time) - epoch_us(api_scrape_time)) / 3.6e9)::BIGINT AS lead_hours,
       count(*) AS sightings, count(*) FILTER (sighting_no = 1) AS first_sightings
FROM (
    SELECT *, row_number() OVER (PARTITION BY num_id ORDER BY api_scrape_time, seq) AS sighting_no
    FROM snapshots WHERE num_id IS NOT NULL AND api_scrape_time IS NOT NULL AND start_date_time IS NOT NULL
) GROUP BY ALL
"""

VANISHED_TRIPS_SQL = f"""
WITH runs AS (
    SELECT poll_date, day_counter, lead(min(api_scrape_time)) OVER calendar AS missed_at,
           lead(true) OVER calendar AS has_next
    FROM trip_snapshots GROUP BY poll_date, day_counter
    WINDOW calendar AS (ORDER BY poll_date, day_counter)
),
last_seen AS (
    SELECT * FROM trip_snapshots WHERE trip_id IS NOT NULL AND num_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY num_id {_ORDER_BY_LATEST}) = 1
)
SELECT num_id, trip_id, poll_date, day_counter, missed_at,
       CASE WHEN start_date_time <= missed_at THEN 'departed'
            WHEN trip_id IN (SELECT trip_id FROM detail_responses WHERE ride_code = 404) THEN 'deleted'
            WHEN trip_id IN (SELECT trip_id FROM detail_responses WHERE ride.seats.free = 0)
              OR trip_id IN (SELECT trip_id FROM parsed_trips WHERE seats_free = 0) THEN 'no_seats'
            ELSE 'unknown' END AS reason
FROM last_seen JOIN runs USING (poll_date, day_counter) WHERE has_next
"""

NEAREST_PREFECTURE_SQL = f"""
WITH {MAINLAND_CTE},
ends AS (
    SELECT trip_id, destination, end_latitude, end_longitude FROM trip_snapshots
    WHERE trip_id IS NOT NULL AND destination IS NOT NULL AND end_latitude IS NOT NULL
      AND end_longitude IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trip_id, destination {_ORDER_BY_LATEST}) = 1
)
SELECT trip_id, destination, nearest_dept, distance_km, nearest_dept <> destination AS is_misfiled
FROM ends, LATERAL (
    SELECT dept_num AS nearest_dept,
           2 * 6371 * asin(sqrt(
               sin(radians(lat_dd - end_latitude) / 2) ** 2
               + cos(radians(lat_dd)) * cos(radians(end_latitude))
                 * (sin(radians(lon_dd - end_longitude) / 2) ** 2))) AS distance_km
    FROM mainland WHERE lat_dd IS NOT NULL AND lon_dd IS NOT NULL ORDER BY distance_km, dept_num LIMIT 1
)
"""

RUN_TO_RUN_CHANGES_SQL = """
WITH runs AS (
    SELECT *, row_number() OVER (ORDER BY poll_date, day_counter) AS run
    FROM (SELECT DISTINCT poll_date, day_counter FROM trip_snapshots)
),
seen AS (
    SELECT DISTINCT run, dept_num, destination, num_id, true AS is_there
    FROM trip_snapshots JOIN runs USING (poll_date, day_counter)
    WHERE num_id IS NOT NULL AND destination IS NOT NULL
)
SELECT poll_date, day_counter, dept_num, destination, count(*) FILTER (earlier.is_there IS NULL) AS added,
       count(*) FILTER (seen.is_there AND earlier.is_there) AS kept,
       count(*) FILTER (seen.is_there IS NULL) AS dropped
FROM seen
FULL JOIN (SELECT * REPLACE (run + 1 AS run) FROM seen) earlier USING (run, dept_num, destination, num_id)
JOIN runs USING (run) WHERE run > 1 GROUP BY ALL
"""

LISTING_GAPS_SQL = """
WITH seen AS (
    SELECT DISTINCT num_id, poll_date, day_counter, dense_rank() OVER (ORDER BY poll_date, day_counter) AS run
    FROM trip_snapshots
)
SELECT num_id, poll_date, day_counter, run - lag(run) OVER (PARTITION BY num_id ORDER BY run) - 1 AS runs_missed
FROM seen WHERE num_id IS NOT NULL QUALIFY runs_missed > 0
"""

ROUTE_DAILY_SUPPLY_SQL = f"""
WITH offers AS (
    SELECT *, CASE WHEN price_currency = 'EUR' AND price_amount > 0 THEN price_amount END AS price
    FROM trip_snapshots WHERE trip_id IS NOT NULL AND num_id IS NOT NULL AND destination IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY num_id, dept_num, destination {_ORDER_BY_LATEST}) = 1
)
SELECT dept_num, destination, start_date_time::DATE AS departure_date, count(*) AS trips,
       count(price) AS priced_trips, min(price) AS min_price, median(price::DOUBLE) AS median_price,
       max(price) AS max_price
FROM offers WHERE start_date_time IS NOT NULL GROUP BY ALL
"""

ROUTE_SEARCH_YIELD_SQL = """
WITH routed AS (
    SELECT *, count(DISTINCT (dept_num, destination)) OVER (PARTITION BY num_id) AS routes_of_trip
    FROM trip_snapshots WHERE destination IS NOT NULL
),
counted AS (
    SELECT dept_num, destination, count(DISTINCT (poll_date, day_counter)) AS runs_seen,
           runs_seen - count(DISTINCT (poll_date, day_counter)) FILTER (trip_id IS NOT NULL) AS empty_runs,
           count(DISTINCT num_id) AS trips,
           count(DISTINCT num_id) FILTER (routes_of_trip = 1) AS exclusive_trips
    FROM routed GROUP BY dept_num, destination
)
SELECT *, row_number() OVER (ORDER BY exclusive_trips DESC, dept_num, destination)::INT AS yield_rank
FROM counted
"""

PRICE_CHANGE_AFTER_BOOKING_SQL = f"""
WITH {SNAPSHOTS_CTE},
booked AS (
    SELECT trip_id, {epoch_to_paris_time("min(web_scrape_time)")} AS booked_by FROM parsed_trips
    WHERE trip_id IS NOT NULL AND {count_non_null("passengers")} > 0 GROUP BY ALL
),
compared AS (
    SELECT trip_id, booked_by,
           count(DISTINCT price_amount) FILTER (api_scrape_time <= booked_by) AS prices_before,
           last(price_amount ORDER BY api_scrape_time, seq)
               FILTER (api_scrape_time <= booked_by) AS booked_price,
           list(price_amount) FILTER (api_scrape_time > booked_by) AS later
    FROM booked
    LEFT JOIN (SELECT * FROM snapshots WHERE price_currency = 'EUR' AND price_amount IS NOT NULL)
    USING (trip_id) GROUP BY ALL
)
SELECT trip_id, booked_by, prices_before, booked_price, coalesce(len(later), 0) AS sightings_after,
       list_bool_or([price <> booked_price FOR price IN later]) AS changed_after
FROM compared
"""

PASSENGER_ORDER_CHECK_SQL = """
WITH paired AS (
    SELECT seq, trip_id, ids, lag(seq) OVER history AS previous_seq, lag(ids) OVER history AS old_ids
    FROM (SELECT *, coalesce([p.id FOR p IN passengers IF p.id IS NOT NULL], []) AS ids FROM parsed_trips)
    WHERE trip_id IS NOT NULL
    WINDOW history AS (PARTITION BY trip_id ORDER BY web_scrape_time, seq)
)
SELECT seq, previous_seq, trip_id, len(old_ids)::INT AS old_count, len(ids)::INT AS new_count,
       CASE WHEN ids = old_ids THEN 'same' WHEN ids[1:len(old_ids)] = old_ids THEN 'appended'
            ELSE 'changed' END AS verdict
FROM paired WHERE previous_seq IS NOT NULL
"""

BOOKING_TIMELINE_SQL = f"""
WITH fetches AS (
    SELECT *, row_number() OVER (trip ORDER BY web_scrape_time, seq) AS fetch_no, count(*) OVER trip AS fetches
    FROM parsed_trips WHERE trip_id IS NOT NULL
    WINDOW trip AS (PARTITION BY trip_id)
)
SELECT trip_id, person_id, {epoch_to_paris_time("min(web_scrape_time)")} AS first_seen,
       {epoch_to_paris_time("max(web_scrape_time)")} AS last_seen, min(fetch_no) > 1 AS joined_later,
       max(fetch_no) < max(fetches) AS has_left
FROM (SELECT *, unnest(passengers).id AS person_id FROM fetches)
WHERE person_id IS NOT NULL GROUP BY trip_id, person_id
"""

TRIP_RESEARCH_TABLE_SQL = f"""
WITH {LATEST_RIDES_CTE}
SELECT r.trip_id, fetched_at, driver_id, seats_total, {count_non_null("passengers")}::INT AS passenger_count,
       {count_non_null("ratings")}::INT AS rating_count, s.seq AS snapshot_seq, dept_num, destination,
       start_date_time, price_amount, price_currency
FROM (SELECT *, {epoch_to_paris_time("web_scrape_time")} AS fetched_at FROM newest) r
LEFT JOIN trip_snapshots s ON s.trip_id = r.trip_id AND api_scrape_time <= fetched_at
QUALIFY row_number() OVER (PARTITION BY r.trip_id ORDER BY api_scrape_time DESC, s.seq DESC) = 1
"""

WORKLIST_COVERAGE_SQL = f"""
WITH {SNAPSHOTS_CTE}, {LATEST_SNAPSHOTS_CTE}
SELECT poll_date, dept_num, count(*) AS worklist_trips, count(*) FILTER (is_covered) AS covered_trips,
       covered_trips / worklist_trips AS coverage
FROM (
    SELECT *, EXISTS (
        SELECT 1 FROM parsed_trips p
        WHERE p.trip_id = w.trip_id AND {IS_RESULT_FILE}
          AND contains(split_part(file_path, '/', -1), poll_date::VARCHAR)
    ) AS is_covered
    FROM worklist w
) GROUP BY poll_date, dept_num
"""

GENDER_MIX_SQL = f"""
WITH {LATEST_RIDES_CTE},
counted AS (
    SELECT CASE WHEN driving IN ('M', 'F') THEN driving ELSE 'unknown' END AS driver_gender,
           CASE WHEN riding IN ('M', 'F') THEN riding ELSE 'unknown' END AS passenger_gender,
           count(*) AS bookings
    FROM (
        SELECT upper(trim(driver_gender, ' ')) AS driving,
               unnest([upper(trim(p.gender, ' ')) FOR p IN passengers IF p IS NOT NULL]) AS riding
        FROM newest
    ) GROUP BY ALL
)
SELECT *, bookings / sum(bookings) OVER (PARTITION BY driver_gender) AS share FROM counted
"""

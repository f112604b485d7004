"""DuckDB SQL equivalents of the queries in :mod:`ridelake.queries.details`."""

from ridelake.queries.shared_sql import (
    ATTEMPTS_CTE,
    BUILT_SNAPSHOTS_CTE,
    LATEST_SNAPSHOTS_CTE,
    LISTED_PEOPLE_CTE,
    MANIFEST_CTE,
    RATING_PAGES_CTE,
    SENDER_IDS_EXPR,
    SNAPSHOTS_CTE,
    round_half_even,
    epoch_to_paris_time,
)

_OUTCOMES_CTE = f"""{LATEST_SNAPSHOTS_CTE}, {ATTEMPTS_CTE}, {RATING_PAGES_CTE},
tries AS (
    SELECT run_date AS poll_date, trip_id, count(*) AS attempts,
           max(fetch_id) FILTER (status <> 'retry') AS fetch_id
    FROM attempts GROUP BY ALL
),
outcomes AS (
    SELECT poll_date, num_id, trip_id, coalesce(attempts, 0) AS attempts, fetch_id, ride, ratings,
           CASE WHEN attempts IS NULL THEN 'unfetched' WHEN fetch_id IS NULL THEN 'pending'
                WHEN status = 'deleted' THEN 'deleted'
                WHEN ride.driver IS NOT NULL AND ride.multimodal_id IS NOT NULL
                     AND ride.vehicle IS NOT NULL AND ride.seats IS NOT NULL THEN 'parsed'
                ELSE 'incomplete' END AS outcome
    FROM worklist LEFT JOIN tries USING (poll_date, trip_id)
    LEFT JOIN (SELECT fetch_id, status, ride, driver_id FROM attempts) USING (fetch_id)
    LEFT JOIN rating_sets USING (fetch_id, driver_id)
)"""

_DUMP_RECORDS_CTE = """
files AS (
    SELECT file_path, CASE WHEN json_type(doc) = 'ARRAY' THEN json_extract(doc, '$[*]') END AS elements
    FROM (SELECT file_path, try_cast(content AS JSON) AS doc FROM detail_dumps)
),
records AS (
    SELECT *, CASE (record -> '$.status')::VARCHAR WHEN 'true' THEN 'ok' WHEN '"Deleted"' THEN 'deleted'
                   ELSE 'retry' END AS status,
           [p FOR p IN json_extract(record, '$.rating[*]') IF json_type(p) = 'ARRAY'] AS rating,
           (record ->> '$.web_scrape_time')::BIGINT AS web_scrape_time, (record -> '$.ride') AS ride
    FROM (
        SELECT file_path, record_no, unnest(json_keys(element)) AS trip_key,
               unnest(json_extract(element, '$.*')) AS record
        FROM (
            SELECT file_path, unnest(elements) AS element, generate_subscripts(elements, 1)::INT AS record_no
            FROM files
        )
    )
),
settled AS (
    SELECT *, [part FOR part IN ['driver', 'multimodal_id', 'vehicle', 'seats']
               IF coalesce(json_type(ride, '$.' || part), 'NULL') = 'NULL'] AS missing
    FROM records WHERE status <> 'retry'
    QUALIFY row_number() OVER (PARTITION BY file_path, trip_key ORDER BY record_no DESC) = 1
)"""

_FAILURE_CAUSE_EXPR = """CASE WHEN NOT session_ok THEN 'session' WHEN landing_code IN (403, 502) THEN 'landing'
                 WHEN ride_code >= 400 THEN 'ride' ELSE 'error' END"""

RECONCILE_AND_ENRICH_SQL = f"""
WITH {SNAPSHOTS_CTE}, {_OUTCOMES_CTE}
SELECT poll_date, num_id, trip_id, attempts, fetch_id, outcome,
       CASE WHEN outcome = 'parsed' THEN ride.driver.id END AS driver_id,
       CASE WHEN outcome = 'parsed' THEN coalesce(len(ratings), 0) END AS rating_count
FROM outcomes
"""

DAILY_RUN_END_TO_END_SQL = f"""
WITH {BUILT_SNAPSHOTS_CTE},
snapshots AS (SELECT *, row_number() OVER (ORDER BY search_id, trip_no) AS seq FROM built),
{_OUTCOMES_CTE},
rides AS (
    SELECT poll_date::VARCHAR AS file_path, fetch_id AS seq, ride.driver.id AS driver_id,
           ride.driver.thumbnail AS driver_thumbnail, ride.passengers AS passengers, ratings
    FROM outcomes WHERE outcome = 'parsed'
),
{LISTED_PEOPLE_CTE}, {MANIFEST_CTE}
SELECT day AS poll_date,
       (SELECT count(*) FROM built WHERE poll_date = day) AS snapshot_rows,
       (SELECT count(*) FROM outcomes WHERE poll_date = day) AS worklist_trips,
       (SELECT count(*) FROM rides WHERE file_path = day::VARCHAR) AS parsed_rides,
       (SELECT count(DISTINCT person_id) FROM manifest WHERE file_path = day::VARCHAR) AS wanted_people
FROM (SELECT DISTINCT poll_date AS day FROM search_pages)
"""

WRITE_DETAIL_DUMP_SQL = f"""
WITH {ATTEMPTS_CTE}, {RATING_PAGES_CTE}
SELECT fetch_id, run_date, trip_id, status, driver_id, coalesce(len(page_nos), 0) AS page_count,
       coalesce(len(ratings), 0) AS rating_count, {SENDER_IDS_EXPR} AS senders,
       CASE WHEN status = 'ok' THEN {round_half_even("fetched_epoch")} END AS web_scrape_time
FROM attempts LEFT JOIN rating_sets USING (fetch_id, driver_id)
"""

PARSE_LANDED_DETAILS_SQL = f"""
WITH {ATTEMPTS_CTE}, {RATING_PAGES_CTE},
settled AS (
    SELECT * FROM attempts WHERE status <> 'retry'
    QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY run_date, trip_id)
)
SELECT run_date, fetch_id AS seq, ride.multimodal_id.id AS trip_id, ride.comment, driver_id,
       ride.driver.display_name AS driver_display_name, ride.driver.gender AS driver_gender,
       ride.driver.thumbnail AS driver_thumbnail, ride.vehicle.make AS vehicle_make,
       ride.vehicle.model AS vehicle_model, ride.seats.total AS seats_total, ride.seats.free AS seats_free,
       {round_half_even("fetched_epoch")} AS web_scrape_time, coalesce(len(ride.flags), 0)::INT AS flag_count,
       coalesce(len(ride.passengers), 0)::INT AS passenger_count, coalesce(len(ratings), 0)::INT AS rating_count
FROM settled LEFT JOIN rating_sets USING (fetch_id, driver_id)
WHERE status = 'ok' AND ride.driver IS NOT NULL AND ride.multimodal_id IS NOT NULL
  AND ride.vehicle IS NOT NULL AND ride.seats IS NOT NULL
"""

ASSEMBLE_RATING_PAGES_SQL = f"""
WITH {RATING_PAGES_CTE}
SELECT f.fetch_id, f.driver_id, coalesce(len(page_nos), 0) AS page_count,
       coalesce(announced, 1) AS expected_pages,
       coalesce(list_has_all(page_nos, generate_series(1, expected_pages)), false) AS is_complete,
       coalesce(len(ratings), 0) AS rating_count, {SENDER_IDS_EXPR} AS senders
FROM (SELECT DISTINCT fetch_id, driver_id FROM rating_pages) f
LEFT JOIN rating_sets s ON s.fetch_id = f.fetch_id AND s.driver_id IS NOT DISTINCT FROM f.driver_id
"""

READ_DETAIL_DUMPS_SQL = f"""
WITH {_DUMP_RECORDS_CTE}
SELECT file_path, record_no, trip_key, status, ride ->> '$.driver.id' AS driver_id,
       coalesce(len(rating), 0)::INT AS page_count, web_scrape_time
FROM records
UNION ALL
SELECT file_path, 0, NULL, 'unreadable', NULL, NULL, NULL FROM files WHERE elements IS NULL
"""

PARSE_DETAIL_DUMPS_SQL = f"""
WITH {_DUMP_RECORDS_CTE}
SELECT file_path, trip_key, ride ->> '$.multimodal_id.id' AS trip_id, ride ->> '$.comment' AS comment,
       ride ->> '$.driver.id' AS driver_id, ride ->> '$.driver.display_name' AS driver_display_name,
       ride ->> '$.driver.gender' AS driver_gender, ride ->> '$.driver.thumbnail' AS driver_thumbnail,
       ride ->> '$.vehicle.make' AS vehicle_make, try_cast(ride ->> '$.seats.total' AS INT) AS seats_total,
       coalesce(json_array_length(ride, '$.flags'), 0)::INT AS flag_count,
       coalesce(json_array_length(ride, '$.passengers'), 0)::INT AS passenger_count,
       coalesce(list_sum([json_array_length(p) FOR p IN rating]), 0)::INT AS rating_count, web_scrape_time
FROM settled WHERE len(missing) = 0
"""

BACKFILL_RIDE_HISTORY_SQL = f"""
WITH {_DUMP_RECORDS_CTE}, {ATTEMPTS_CTE}, {RATING_PAGES_CTE},
rides AS (
    SELECT trip_id, web_scrape_time, 'parsed' AS source, (1, seq, '', '') AS place, driver_id, seats_free,
           len(passengers) AS passengers, len(ratings) AS ratings
    FROM parsed_trips
    UNION ALL
    SELECT ride ->> '$.multimodal_id.id', web_scrape_time, 'dump', (2, 0, file_path, trip_key), ride ->> '$.driver.id',
           try_cast(ride ->> '$.seats.free' AS INT), json_array_length(ride, '$.passengers'),
           list_sum([json_array_length(p) FOR p IN rating])
    FROM settled WHERE len(missing) = 0
    UNION ALL
    SELECT ride.multimodal_id.id, {round_half_even("fetched_epoch")}, 'landed', (3, fetch_id, '', ''), driver_id,
           ride.seats.free, len(ride.passengers), len(ratings)
    FROM attempts LEFT JOIN rating_sets USING (fetch_id, driver_id)
    WHERE status = 'ok' AND ride.driver IS NOT NULL AND ride.vehicle IS NOT NULL AND ride.seats IS NOT NULL
), firsts AS (
    SELECT *, count(*) OVER same AS copies FROM rides WHERE trip_id IS NOT NULL AND web_scrape_time IS NOT NULL
    WINDOW same AS (PARTITION BY trip_id, web_scrape_time) QUALIFY place = min(place) OVER same
)
SELECT trip_id, web_scrape_time, (row_number() OVER trip)::INT AS version_no,
       lead(web_scrape_time) OVER trip IS NULL AS is_latest, source, copies, driver_id, seats_free,
       coalesce(passengers, 0)::INT AS passenger_count, coalesce(ratings, 0)::INT AS rating_count
FROM firsts WINDOW trip AS (PARTITION BY trip_id ORDER BY web_scrape_time)
"""

REJECTED_RIDES_SQL = f"""
WITH {_DUMP_RECORDS_CTE}
SELECT file_path, trip_key, record_no,
       CASE WHEN status = 'deleted' THEN 'deleted' ELSE 'incomplete' END AS reason,
       array_to_string(missing, ',') AS missing_fields
FROM settled WHERE len(missing) > 0
"""

UNION_DRIFTING_RIDES_SQL = f"""
WITH {_DUMP_RECORDS_CTE}
SELECT file_path, record_no, trip_key, ride ->> '$.driver.id' AS driver_id,
       (ride ->> '$.driver.checks.phone')::BOOLEAN AS driver_checks_phone,
       (ride ->> '$.driver.checks.level')::BIGINT AS driver_checks_level,
       ride ->> '$.vehicle.make' AS vehicle_make, ride ->> '$.vehicle.color' AS vehicle_color,
       ride ->> '$.booking_mode' AS booking_mode
FROM records WHERE status = 'ok'
"""

UPSERT_TRIP_STATUS_SQL = f"""
WITH {ATTEMPTS_CTE}
SELECT run_date, trip_id, fetch_id, round_no, status, driver_id FROM attempts
QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY run_date, trip_id)
"""

SETTLE_RETRY_ROUNDS_SQL = f"""
WITH {ATTEMPTS_CTE},
results AS (
    SELECT * FROM attempts QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY run_date, trip_id, round_no)
),
taken AS (
    SELECT * FROM results r WHERE NOT EXISTS (
        SELECT 1 FROM results e
        WHERE e.run_date = r.run_date AND e.trip_id = r.trip_id AND e.round_no < r.round_no
          AND e.status <> 'retry'
    )
)
SELECT run_date, trip_id, status, round_no, fetch_id, count(*) OVER trip AS rounds_used FROM taken
WINDOW trip AS (PARTITION BY run_date, trip_id)
QUALIFY round_no = max(round_no) OVER trip
"""

PENDING_TRIPS_SQL = f"""
WITH {ATTEMPTS_CTE}
SELECT run_date, trip_id, fetch_id, {_FAILURE_CAUSE_EXPR} AS cause, round_no + 1 AS next_round, count(*) OVER trip AS attempts
FROM attempts
WINDOW trip AS (PARTITION BY run_date, trip_id)
QUALIFY fetch_id = max(fetch_id) OVER trip AND status = 'retry'
"""

FETCH_FAILURE_CAUSES_SQL = f"""
WITH {ATTEMPTS_CTE}
SELECT run_date, cause, CASE cause WHEN 'landing' THEN landing_code WHEN 'ride' THEN ride_code END AS http_code,
       count(*) AS attempts, count(DISTINCT trip_id) AS trips
FROM (SELECT *, {_FAILURE_CAUSE_EXPR} AS cause FROM attempts WHERE status = 'retry') GROUP BY ALL
"""

RETRY_ROUND_PROGRESS_SQL = f"""
WITH {ATTEMPTS_CTE},
counted AS (
    SELECT run_date, round_no, count(*) AS attempts, count(*) FILTER (status = 'ok') AS ok_count,
           count(*) FILTER (status = 'deleted') AS deleted_count
    FROM attempts GROUP BY ALL
)
SELECT *, (
    SELECT count(*) FILTER (newest = 'retry') FROM (
        SELECT arg_max(status, fetch_id) AS newest FROM attempts a
        WHERE a.run_date = c.run_date AND a.round_no <= c.round_no GROUP BY trip_id
    )
) AS remaining
FROM counted c
"""

FETCH_TIME_STAMPS_SQL = f"""
WITH {ATTEMPTS_CTE}
SELECT fetch_id, {round_half_even("fetched_epoch")} AS web_scrape_time,
       {epoch_to_paris_time("floor(fetched_epoch)")} AS local_time, local_time::DATE AS local_date,
       local_date + 1 AS next_date, strftime(local_time, '%Y%m%d_%H') AS run_hour,
       local_date > run_date AS past_midnight
FROM attempts
"""

"""DuckDB SQL equivalents of the queries in :mod:`ridelake.queries.search`."""

from ridelake.queries.shared_sql import (
    BUILT_SNAPSHOTS_CTE,
    DECODED_PAGES_CTE,
    MAINLAND_CTE,
    SEARCHES_CTE,
    extract_number_before_dash,
    extract_first_number,
    extract_trip_id,
)

_RUNS_CTE = "runs AS (SELECT DISTINCT poll_date, day_counter FROM search_pages)"

PLAN_SEARCH_REQUESTS_SQL = f"""
WITH {MAINLAND_CTE}
SELECT unnest((SELECT list(DISTINCT poll_date) FROM search_pages)) AS start_local_date,
       o.dept_num, d.dept_num AS destination, o.coord AS from_coordinate, d.coord AS to_coordinate,
       'EUR' AS currency
FROM origins o JOIN mainland d ON o.dept_num <> d.dept_num
"""

BUILD_SNAPSHOTS_SQL = f"WITH {BUILT_SNAPSHOTS_CTE} SELECT * FROM built"

ASSEMBLE_SEARCHES_SQL = f"""
WITH {SEARCHES_CTE},
links AS (
    SELECT search_id, string_agg(trip ->> '$.link', ' ' ORDER BY page_no, pos) AS joined
    FROM entries GROUP BY ALL
)
SELECT search_id, outcome, page_count, api_scrape_time, trip_count,
       CASE WHEN outcome = 'ok' THEN md5(coalesce(joined, '')) END AS links_md5
FROM searches LEFT JOIN links USING (search_id)
"""

NEST_ROUTE_RESULTS_SQL = f"""
WITH {SEARCHES_CTE}
SELECT poll_date, day_counter, dept_num, count(*) AS result_count,
       coalesce(sum(s.trip_count), 0)::BIGINT AS trip_count,
       string_agg(destination || ':' || coalesce(s.trip_count::VARCHAR, 'null'), ','
                  ORDER BY destination, search_id) AS results
FROM searches s WHERE outcome <> 'refused' GROUP BY ALL
"""

EXPLODE_ROUTE_RESULTS_SQL = f"""
WITH {MAINLAND_CTE}, {SEARCHES_CTE}, {_RUNS_CTE}
SELECT poll_date, day_counter, dept_num, commune, search_id, destination, api_scrape_time, trip_count
FROM (SELECT dept_num, commune, unnest((SELECT list(runs) FROM runs), recursive := true) FROM origins)
LEFT JOIN (SELECT * FROM searches WHERE outcome <> 'refused') USING (poll_date, day_counter, dept_num)
"""

PENDING_ORIGINS_SQL = f"""
WITH {MAINLAND_CTE}, {SEARCHES_CTE}, {_RUNS_CTE},
tried AS (
    SELECT poll_date, day_counter, dept_num, commune, count(search_id) AS failed_searches,
           count(*) FILTER (outcome = 'ok') > 0 AS is_done
    FROM (SELECT dept_num, commune, unnest((SELECT list(runs) FROM runs), recursive := true) FROM origins)
    LEFT JOIN searches USING (poll_date, day_counter, dept_num) GROUP BY ALL
)
SELECT * EXCLUDE (is_done),
       (SELECT count(*) FROM tried d
        WHERE d.is_done AND d.poll_date = t.poll_date AND d.day_counter = t.day_counter) AS origins_done
FROM tried t WHERE NOT is_done
"""

LOST_ROUTES_SQL = f"""
WITH {MAINLAND_CTE}, {SEARCHES_CTE}, {_RUNS_CTE},
planned AS (
    SELECT o.dept_num, d.dept_num AS destination, unnest((SELECT list(runs) FROM runs), recursive := true)
    FROM origins o JOIN mainland d ON o.dept_num <> d.dept_num
)
SELECT poll_date, day_counter, dept_num, destination, count(search_id) AS failed_searches,
       CASE WHEN count(search_id) = 0 THEN 'unsearched' ELSE 'failed' END AS reason
FROM planned LEFT JOIN searches USING (poll_date, day_counter, dept_num, destination)
GROUP BY ALL HAVING count(*) FILTER (outcome = 'ok') = 0
"""

RETRY_SEARCH_REQUESTS_SQL = f"""
WITH {MAINLAND_CTE},
yields AS (
    SELECT dept_num, destination, count(*) AS trips FROM (
        SELECT dept_num, destination FROM trip_snapshots WHERE destination IS NOT NULL AND num_id IS NOT NULL
        GROUP BY dept_num, destination, num_id QUALIFY count(*) OVER (PARTITION BY num_id) = 1
    ) GROUP BY ALL
)
SELECT poll_date, day_counter, lost.dept_num, destination, reason, poll_date AS start_local_date,
       o.coord AS from_coordinate, d.coord AS to_coordinate, 'EUR' AS currency, coalesce(trips, 0) AS exclusive_trips,
       (row_number() OVER (PARTITION BY poll_date, day_counter
                           ORDER BY exclusive_trips DESC, lost.dept_num, destination))::INT AS send_order
FROM ({LOST_ROUTES_SQL}) lost LEFT JOIN yields USING (dept_num, destination)
JOIN mainland o ON o.dept_num = lost.dept_num JOIN mainland d ON d.dept_num = destination
"""

SEARCH_REQUEST_BUDGET_SQL = f"""
WITH {SEARCHES_CTE}
SELECT poll_date, day_counter, count(*) AS searches, sum(page_count)::BIGINT AS requests,
       coalesce(sum(page_count) FILTER (outcome <> 'ok'), 0)::BIGINT AS wasted_requests,
       coalesce(sum(trip_count), 0)::BIGINT AS trips, max(api_scrape_time) AS finished_at,
       sum(requests) OVER (PARTITION BY poll_date ORDER BY day_counter)::BIGINT AS day_requests
FROM searches GROUP BY poll_date, day_counter
"""

FOLLOW_CURSOR_CHAINS_SQL = f"""
WITH RECURSIVE {DECODED_PAGES_CTE},
steps AS MATERIALIZED (
    SELECT search_id, page_no, from_cursor, next_cursor, count(*) OVER (PARTITION BY search_id) AS page_count
    FROM decoded
),
walks AS (
    SELECT search_id, page_no, next_cursor, 0 AS hops FROM steps WHERE from_cursor IS NULL
    UNION
    SELECT s.search_id, s.page_no, s.next_cursor, hops + 1
    FROM walks w JOIN steps s ON s.search_id = w.search_id AND s.from_cursor = w.next_cursor
    WHERE hops < page_count
)
SELECT search_id, page_no,
       (SELECT min(hops) FROM walks w WHERE w.search_id = s.search_id AND w.page_no = s.page_no) AS hops,
       next_cursor IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM steps n WHERE n.search_id = s.search_id AND n.from_cursor = s.next_cursor
       ) AS is_dangling
FROM steps s
"""

FLATTEN_TRIP_FIELDS_SQL = f"""
WITH RECURSIVE {DECODED_PAGES_CTE},
listed AS (
    SELECT * FROM (SELECT poll_date, unnest(trips) AS trip FROM decoded) WHERE json_type(trip) = 'OBJECT'
),
fields AS (
    SELECT poll_date, []::VARCHAR[] AS names, trip AS held FROM listed
    UNION ALL
    SELECT poll_date, list_append(names, child.key), child.value
    FROM fields, json_each(held) child WHERE json_type(held) = 'OBJECT'
),
filled AS (
    SELECT poll_date, array_to_string(names, '_') AS field_name, count(*) AS filled_trips
    FROM fields WHERE json_type(held) NOT IN ('OBJECT', 'NULL') GROUP BY ALL
)
SELECT *, min(poll_date) OVER (PARTITION BY field_name) AS first_date
FROM filled JOIN (SELECT poll_date, count(*) AS day_trips FROM listed GROUP BY ALL) USING (poll_date)
"""

TRIP_FIELD_DRIFT_SQL = f"""
WITH RECURSIVE {DECODED_PAGES_CTE},
fields AS (
    SELECT poll_date, '' AS path, trip AS held
    FROM (SELECT poll_date, unnest(trips) AS trip FROM decoded) WHERE json_type(trip) = 'OBJECT'
    UNION ALL
    SELECT poll_date, fields.path || if(json_type(held) = 'ARRAY', '[]', '.' || child.key), child.value
    FROM fields, json_each(held) child WHERE json_type(held) IN ('OBJECT', 'ARRAY')
),
counts AS MATERIALIZED (
    SELECT poll_date, path[2:] AS field, count(*) AS occurrences,
           CASE coalesce(json_type(held), 'NULL') WHEN 'NULL' THEN 'null' WHEN 'VARCHAR' THEN 'text'
                WHEN 'BOOLEAN' THEN 'flag' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'list'
                ELSE 'number' END AS kind
    FROM fields WHERE path <> '' AND (kind NOT IN ('object', 'list') OR length(json(held)) = 2) GROUP BY ALL
),
ends AS (SELECT field, kind, max(poll_date) AS last_date FROM counts GROUP BY ALL)
SELECT poll_date, field, kind, occurrences,
       CASE poll_date WHEN min(poll_date) OVER () THEN 'baseline'
                      WHEN min(poll_date) OVER (PARTITION BY field) THEN 'new'
                      WHEN min(poll_date) OVER (PARTITION BY field, kind) THEN 'retyped' ELSE 'known' END AS change
FROM counts
UNION ALL
SELECT min(poll_date), field, kind, 0, 'gone'
FROM ends JOIN (SELECT DISTINCT poll_date FROM counts) ON poll_date > last_date GROUP BY field, kind
"""

FLATTEN_LEGACY_TRIPS_SQL = """
SELECT seq, links._front AS url, departure_place.latitude AS from_lat, departure_place.longitude AS from_lon,
       arrival_place.latitude AS to_lat, arrival_place.longitude AS to_lon,
       CASE WHEN car IS NULL THEN '' ELSE car.comfort_nb_star::VARCHAR END AS car_comfort,
       CASE WHEN car IS NULL THEN '' ELSE car.make END AS car_maker,
       departure_date AS dep_date, distance.value AS distance, duration.value AS duration,
       price_with_commission.value AS price, seats
FROM legacy_trips
"""

TRIP_KEYS_FROM_LINKS_SQL = f"""
SELECT seq, {extract_trip_id("links._front")} AS trip_id, {extract_first_number("trip_id")} AS num_id,
       {extract_number_before_dash("trip_id")} AS dash_num_id, coalesce(num_id = dash_num_id, false) AS ids_agree
FROM legacy_trips
"""

APPEND_RESPONSE_LOG_SQL = f"""
WITH {DECODED_PAGES_CTE}
SELECT poll_date, day_counter, count(trips) AS page_count, count(*) FILTER (is_broken) AS marker_count,
       coalesce(sum(len(trips)), 0)::BIGINT AS trip_count
FROM decoded WHERE is_broken OR trips IS NOT NULL GROUP BY ALL
"""

# Tokenize each log and start a new record at brace depth zero. Anything after a file's first malformed record is dropped.
_LOG_RECORDS_CTE = r"""
tokens AS (
    SELECT file_path, unnest(pieces) AS token, generate_subscripts(pieces, 1) AS token_no,
           (token = '{')::INT - (token = '}')::INT AS opens
    FROM (
        SELECT file_path,
               regexp_extract_all(content, '(?s)"(?:[^"\\]|\\.)*"|ValueError|\s+|[^{}"V\s]+|.') AS pieces
        FROM search_logs
    )
),
nested AS (
    SELECT *, sum(opens) OVER (PARTITION BY file_path ORDER BY token_no) = opens AS begins FROM tokens
),
chunks AS (
    SELECT file_path, record_no, string_agg(token, '' ORDER BY token_no) AS text
    FROM (
        SELECT *, sum(begins::INT) OVER (PARTITION BY file_path ORDER BY token_no)::INT AS record_no
        FROM nested WHERE NOT (begins AND regexp_full_match(token, '\s+'))
    ) GROUP BY ALL
),
records AS (
    SELECT file_path, record_no, CASE WHEN starts_with(text, '{') THEN try_cast(text AS JSON) END AS doc,
           CASE WHEN doc IS NOT NULL THEN 'page' WHEN text = 'ValueError' THEN 'marker' ELSE 'torn' END AS kind
    FROM chunks
    QUALIFY record_no <= coalesce(min(record_no) FILTER (kind = 'torn') OVER (PARTITION BY file_path), record_no)
)"""

SPLIT_SEARCH_LOGS_SQL = f"""
WITH {_LOG_RECORDS_CTE}
SELECT file_path, record_no, kind,
       CASE WHEN json_type(doc, '$.trips') = 'ARRAY'
            THEN json_array_length(doc, '$.trips') END::INT AS trip_count,
       doc ->> '$.trips[0].link' AS first_link, doc ->> '$.next_cursor' AS next_cursor
FROM records
"""

RECOVER_TRIPS_FROM_LOGS_SQL = f"""
WITH {_LOG_RECORDS_CTE},
mentioned AS (
    SELECT try_cast(regexp_extract(file_path, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AS DATE) AS poll_date,
           {extract_trip_id("(trip ->> '$.link')")} AS trip_id,
           try_cast(trip ->> '$.price.amount' AS DECIMAL(12, 2)) AS price
    FROM (SELECT file_path, unnest(json_extract(doc, '$.trips[*]')) AS trip FROM records)
)
SELECT poll_date, trip_id, count(*) AS mentions, min(price) AS min_price
FROM mentioned ANTI JOIN trip_snapshots USING (poll_date, trip_id)
WHERE poll_date IS NOT NULL AND trip_id IS NOT NULL GROUP BY ALL
"""

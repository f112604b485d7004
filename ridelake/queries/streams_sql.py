"""DuckDB SQL batch queries that reproduce the final results of :mod:`ridelake.queries.streams`."""

from ridelake.queries.shared_sql import (
    APPEARANCES_CTE,
    ATTEMPTS_CTE,
    DECODED_PAGES_CTE,
    DOWNLOADS_CTE,
    FIRST_MATCHES_CTE,
    IS_BLOCKED,
    IS_STORED,
    KNOWN_PEOPLE_CTE,
    LATEST_SNAPSHOTS_CTE,
    RATING_PAGES_CTE,
    RESULT_RIDES_CTE,
    SNAPSHOTS_CTE,
)

STREAM_SNAPSHOT_INGEST_SQL = f"""
WITH {SNAPSHOTS_CTE}
SELECT poll_date, day_counter, count(*) AS row_count, count(trip_id) AS trip_rows, min(seq) AS min_seq,
       max(seq) AS max_seq
FROM snapshots GROUP BY ALL
"""

STREAM_LATEST_SNAPSHOT_SQL = f"""
WITH {SNAPSHOTS_CTE}, {LATEST_SNAPSHOTS_CTE}
SELECT poll_date, num_id, seq, day_counter, iter_found, trip_id, start_date_time, price_amount,
       coalesce(start_date_time::DATE = poll_date, false) AS departs_today
FROM latest
"""

STREAM_FIRST_ROUTE_MATCH_SQL = f"""
WITH {SNAPSHOTS_CTE}, {FIRST_MATCHES_CTE}
SELECT poll_date, num_id, dept_num, destination, seq, day_counter, trip_id, price_amount FROM first_matches
"""

STREAM_SEARCH_ASSEMBLY_SQL = f"""
WITH {DECODED_PAGES_CTE}
SELECT search_id, page_no AS page_count,
       CASE WHEN is_broken THEN 'broken' WHEN trips IS NULL THEN 'refused' ELSE 'ok' END AS outcome,
       CASE WHEN outcome = 'ok' THEN sum(len(trips)) OVER so_far END::BIGINT AS trip_count
FROM (SELECT *, trips IS NULL OR next_cursor IS NULL AS is_end FROM decoded WHERE page_no >= 1)
WINDOW so_far AS (PARTITION BY search_id ORDER BY page_no)
QUALIFY is_end AND sum(is_end::INT) OVER so_far = 1 AND count(*) OVER so_far = page_no
"""

STREAM_RETRY_QUEUE_SQL = f"""
WITH {ATTEMPTS_CTE}
SELECT run_date, trip_id, fetch_id, round_no, count(*) FILTER (status = 'retry') OVER trip AS failures
FROM attempts
WINDOW trip AS (PARTITION BY run_date, trip_id)
QUALIFY fetch_id = max(fetch_id) OVER trip AND status = 'retry'
"""

STREAM_FETCH_HEALTH_SQL = f"""
WITH {ATTEMPTS_CTE}
SELECT window_start, count(*) FILTER (status = 'ok') AS ok_count,
       count(*) FILTER (status = 'deleted') AS deleted_count,
       count(*) FILTER (status = 'retry') AS retry_count, retry_count / count(*) AS retry_share
FROM (
    SELECT status, (floor(fetched_epoch / 900)::BIGINT - unnest([0, 1, 2, 3])) * 900 AS window_start
    FROM attempts
) GROUP BY window_start
"""

STREAM_RIDE_RATINGS_SQL = f"""
WITH {ATTEMPTS_CTE}, {RATING_PAGES_CTE}
SELECT fetch_id, page_no, trip_id, driver_id, len(ratings)::INT AS rating_count
FROM valid_pages JOIN attempts USING (fetch_id, driver_id)
"""

STREAM_THUMBNAIL_MANIFEST_SQL = f"""
WITH {RESULT_RIDES_CTE}, {APPEARANCES_CTE}, {KNOWN_PEOPLE_CTE}
SELECT file_path, role, person_id, last(thumbnail ORDER BY seq, pos) AS thumbnail
FROM appearances WHERE thumbnail IS NOT NULL AND NOT {IS_STORED} AND NOT {IS_BLOCKED} GROUP BY ALL
"""

STREAM_THUMBNAIL_STORE_SQL = f"""
WITH {KNOWN_PEOPLE_CTE}, {DOWNLOADS_CTE}
SELECT person_id, md5(coalesce(d.content, f.content)) AS content_md5,
       {IS_BLOCKED} OR person_id IN (SELECT * FROM refused) AS is_blocked
FROM (SELECT DISTINCT person_id FROM asset_responses WHERE person_id IS NOT NULL)
LEFT JOIN downloads d USING (person_id) LEFT JOIN asset_files f ON f.file_name = person_id || '.jpeg'
"""

STREAM_CLOSED_DAYS_SQL = f"""
WITH closings AS (
    SELECT poll_date, (SELECT min(seq) FROM trip_snapshots
                       WHERE api_scrape_time >= days.poll_date + INTERVAL 30 HOUR) AS closed_by
    FROM (SELECT DISTINCT poll_date FROM trip_snapshots) days
),
closed AS (SELECT DISTINCT * FROM trip_snapshots JOIN closings USING (poll_date)),
snapshots AS (SELECT * FROM closed WHERE seq <= closed_by), {LATEST_SNAPSHOTS_CTE}
SELECT poll_date, seq, kind, closed_by, num_id, trip_id, day_counter, iter_found, dept_num, destination,
       start_date_time, price_amount
FROM (SELECT *, 'worklist' AS kind FROM worklist
      UNION ALL BY NAME
      SELECT *, 'late' AS kind FROM closed WHERE seq > closed_by)
"""

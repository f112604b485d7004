"""DuckDB SQL equivalents of the queries in :mod:`ridelake.queries.pictures`."""

from ridelake.queries.shared_sql import (
    ALL_RIDES_CTE,
    APPEARANCES_CTE,
    DOWNLOADS_CTE,
    IS_BLOCKED,
    IS_STORED,
    KNOWN_PEOPLE_CTE,
    MANIFEST_CTE,
    RESULT_RIDES_CTE,
)

LIST_STORED_IMAGES_SQL = f"""
WITH {KNOWN_PEOPLE_CTE}
SELECT file_name, person_id, person_id || '.jpeg' = file_name AS is_regular,
       octet_length(content) AS size_bytes
FROM stored
"""

THUMBNAIL_MANIFEST_SQL = (
    f"WITH {RESULT_RIDES_CTE}, {MANIFEST_CTE} SELECT * FROM manifest"
)

ROUTE_THUMBNAIL_RESPONSES_SQL = """
SELECT DISTINCT seq, person_id,
       CASE WHEN person_id IS NULL THEN 'discard' WHEN status_code = 200 THEN 'store'
            WHEN status_code = 403 THEN 'blacklist' ELSE 'pending' END AS action,
       CASE WHEN action = 'store' THEN person_id || '.jpeg' END AS file_name,
       CASE WHEN action = 'store' THEN coalesce(octet_length(content), 0) END AS size_bytes
FROM asset_responses
"""

UPSERT_THUMBNAILS_SQL = f"""
WITH {DOWNLOADS_CTE}
SELECT file_name,
       CASE WHEN d.content IS NULL THEN 'kept' WHEN f.content IS NULL THEN 'added'
            ELSE 'replaced' END AS action,
       octet_length(coalesce(d.content, f.content)) AS size_bytes,
       md5(coalesce(d.content, f.content)) AS content_md5
FROM asset_files f FULL JOIN downloads d USING (file_name)
"""

MERGE_BLACKLIST_SQL = f"""
WITH {KNOWN_PEOPLE_CTE}, {DOWNLOADS_CTE}
SELECT person_id, NOT {IS_BLOCKED} AS is_new FROM (SELECT * FROM blocked UNION SELECT * FROM refused)
"""

SYNC_THUMBNAIL_STORE_SQL = f"""
WITH {RESULT_RIDES_CTE}, {APPEARANCES_CTE}, {KNOWN_PEOPLE_CTE}, {DOWNLOADS_CTE},
states AS (
    SELECT person_id, content,
           CASE WHEN {IS_STORED} THEN 'kept' WHEN {IS_BLOCKED} THEN 'blocked'
                WHEN urls = 0 THEN 'no_picture' WHEN content IS NOT NULL THEN 'stored'
                WHEN person_id IN (SELECT * FROM refused) THEN 'newly_blocked' ELSE 'pending' END AS state
    FROM (SELECT person_id, count(thumbnail) AS urls FROM appearances GROUP BY ALL)
    LEFT JOIN downloads USING (person_id)
)
SELECT person_id, state, CASE WHEN state = 'stored' THEN md5(content) END AS content_md5 FROM states
"""

THUMBNAIL_COVERAGE_SQL = f"""
WITH {ALL_RIDES_CTE}, {APPEARANCES_CTE}, {KNOWN_PEOPLE_CTE},
standings AS (
    SELECT *, CASE WHEN {IS_STORED} THEN 'stored' WHEN {IS_BLOCKED} THEN 'blocked'
                   WHEN urls = 0 THEN 'none' ELSE 'wanted' END AS standing
    FROM (SELECT file_path, role, person_id, count(thumbnail) AS urls FROM appearances GROUP BY ALL)
)
SELECT file_path, role, count(*) AS people, count(*) FILTER (standing = 'stored') AS stored_count,
       count(*) FILTER (standing = 'blocked') AS blocked_count,
       count(*) FILTER (standing = 'none') AS no_picture_count,
       count(*) FILTER (standing = 'wanted') AS wanted_count
FROM standings GROUP BY ALL
"""

STALE_THUMBNAILS_SQL = f"""
WITH {ALL_RIDES_CTE}, {APPEARANCES_CTE},
shown AS (
    SELECT person_id, last(thumbnail ORDER BY web_scrape_time, seq, role_no, pos) AS current_thumbnail
    FROM appearances WHERE thumbnail <> '' GROUP BY ALL
),
served AS (
    SELECT person_id, thumbnail AS fetched_thumbnail, fetched_at
    FROM asset_responses WHERE status_code = 200 AND thumbnail IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY seq DESC) = 1
)
SELECT * FROM shown JOIN served USING (person_id) WHERE current_thumbnail <> fetched_thumbnail
"""

AUDIT_STORED_IMAGES_SQL = """
SELECT left(file_name, length(file_name) - 5) AS person_id,
       CASE WHEN octet_length(content) = 0 THEN 'empty' WHEN hex(content) NOT LIKE 'FFD8FF%' THEN 'not_jpeg'
            WHEN hex(content) NOT LIKE '%FFD9' THEN 'cut_off' ELSE 'whole' END AS verdict,
       count(*) OVER (PARTITION BY content) AS copies
FROM asset_files WHERE ends_with(file_name, '.jpeg')
"""

SYNC_THUMBNAILS_DAY_BY_DAY_SQL = f"""
WITH {RESULT_RIDES_CTE}, {APPEARANCES_CTE}, {KNOWN_PEOPLE_CTE},
shown AS (
    SELECT DISTINCT try_cast(regexp_extract(file_path, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AS DATE) AS sync_date,
           person_id
    FROM appearances WHERE sync_date IS NOT NULL AND thumbnail IS NOT NULL AND NOT {IS_STORED} AND NOT {IS_BLOCKED}
),
answered AS (
    SELECT sync_date, shown.person_id,
           CASE min(status_code) WHEN 200 THEN 'stored' WHEN 403 THEN 'blocked' ELSE 'pending' END AS outcome,
           arg_max(md5(coalesce(content, ''::BLOB)), seq) FILTER (status_code = 200) AS content_md5
    FROM shown LEFT JOIN asset_responses r
      ON r.person_id = shown.person_id AND fetched_at::DATE <= sync_date AND status_code IN (200, 403)
    GROUP BY sync_date, shown.person_id
)
SELECT * FROM answered
QUALIFY coalesce(sync_date <= min(sync_date) FILTER (outcome <> 'pending') OVER (PARTITION BY person_id), true)
"""

"""DuckDB expressions and CTEs shared by the ``*_sql`` modules."""


def normalize_text(text: str) -> str:
    """Normalize text to ASCII. DuckDB lacks NFKD; this matches it for accents and common Latin ligatures."""
    without_ligatures = f"replace(replace({text}, 'ﬁ', 'fi'), 'ﬂ', 'fl')"
    return (
        f"regexp_replace(strip_accents({without_ligatures}), '[^[:ascii:]]', '', 'g')"
    )


def format_coordinates(latitude: str, longitude: str) -> str:
    """Format coordinates as ``latitude,longitude``, rounded half-even to four decimal places."""

    def format_degrees(value: str) -> str:
        scaled = f"({value}::VARCHAR::DECIMAL(24, 18) * 10000)"
        rounded = f"(CASE WHEN abs({scaled}) % 2 = 0.5 THEN trunc({scaled}) ELSE round({scaled}) END)::BIGINT"
        return f"regexp_replace(({rounded} * 0.0001)::VARCHAR, '0{{1,3}}$', '')"

    return f"{format_degrees(latitude)} || ',' || {format_degrees(longitude)}"


def extract_trip_id(link: str) -> str:
    """Extract everything after the first ``id=`` in a link."""
    return f"CASE WHEN contains({link}, 'id=') THEN regexp_extract({link}, '(?s)id=(.*)', 1) END"


def extract_first_number(trip_id: str) -> str:
    """Extract the first sequence of digits as a BIGINT."""
    return f"try_cast(regexp_extract({trip_id}, '[0-9]+') AS BIGINT)"


def extract_number_before_dash(trip_id: str) -> str:
    """Extract the digits immediately before the first dash as a BIGINT."""
    digits = f"regexp_extract(split_part({trip_id}, '-', 1), '[0-9]+$')"
    return f"CASE WHEN contains({trip_id}, '-') THEN try_cast({digits} AS BIGINT) END"


def epoch_to_paris_time(epoch: str) -> str:
    """Convert integer epoch seconds to Europe/Paris local time."""
    return f"timezone('Europe/Paris', to_timestamp({epoch}))"


def round_half_even(number: str) -> str:
    """Round to the nearest integer, with ties going to the even one."""
    return f"(CASE WHEN abs({number}) % 2 = 0.5 THEN trunc({number}) ELSE round({number}) END)::BIGINT"


def count_non_null(items: str) -> str:
    """Count the non-null elements of a list."""
    return f"coalesce(len([entry FOR entry IN {items} IF entry IS NOT NULL]), 0)"


IS_RESULT_FILE = "contains(split_part(file_path, '/', -1), 'trip_results')"

# The listed communes are the ten origin cities.
MAINLAND_CTE = f"""
mainland AS (
    SELECT *, coalesce(commune IN ('Paris', 'Marseille', 'Lyon', 'Toulouse', 'Nice', 'Rennes', 'Lille',
                                   'Bordeaux', 'Strasbourg', 'Limoges'), false) AS is_origin
    FROM (
        SELECT try_cast(dept_num AS INT) AS dept_num, {normalize_text("commune")} AS commune,
               {format_coordinates("lat_dd", "lon_dd")} AS coord, lat_dd, lon_dd
        FROM places WHERE regexp_full_match(dept_num, '[0-9]+')
    ) WHERE dept_num < 100
),
origins AS (SELECT * FROM mainland WHERE is_origin)"""

DECODED_PAGES_CTE = """
decoded AS (
    SELECT *, doc IS NULL AS is_broken, doc ->> '$.next_cursor' AS next_cursor,
           CASE WHEN json_type(doc, '$.trips') = 'ARRAY' THEN json_extract(doc, '$.trips[*]') END AS trips
    FROM (
        SELECT *, CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN try_cast(body AS JSON) END AS doc
        FROM (SELECT DISTINCT * FROM search_pages)
    )
)"""

SEARCHES_CTE = f"""{DECODED_PAGES_CTE},
entries AS (
    SELECT search_id, page_no, unnest(trips) AS trip, generate_subscripts(trips, 1) AS pos FROM decoded
),
searches AS (
    SELECT search_id, poll_date, day_counter, dept_num, destination, fetched_at AS api_scrape_time,
           count(*) OVER whole AS page_count,
           CASE WHEN bool_or(is_broken) OVER whole THEN 'broken'
                WHEN bool_or(trips IS NULL) OVER whole THEN 'refused' ELSE 'ok' END AS outcome,
           CASE WHEN outcome = 'ok' THEN sum(len(trips)) OVER whole END::BIGINT AS trip_count
    FROM decoded
    WINDOW whole AS (PARTITION BY search_id)
    QUALIFY page_no = max(page_no) OVER whole
)"""

BUILT_SNAPSHOTS_CTE = f"""{MAINLAND_CTE}, {SEARCHES_CTE},
built AS (
    SELECT s.search_id,
           CASE WHEN pos IS NULL THEN 0
                ELSE row_number() OVER (PARTITION BY s.search_id ORDER BY page_no, pos) END::INT AS trip_no,
           poll_date, day_counter, dept_num, commune, destination, api_scrape_time,
           {extract_trip_id("(trip ->> '$.link')")} AS trip_id, {extract_first_number("trip_id")} AS num_id,
           try_cast(trip ->> '$.waypoints[0].date_time' AS TIMESTAMP) AS start_date_time,
           try_cast(trip ->> '$.waypoints[1].date_time' AS TIMESTAMP) AS end_date_time,
           try_cast(trip ->> '$.price.amount' AS DECIMAL(12, 2)) AS price_amount
    FROM searches s JOIN origins USING (dept_num)
    LEFT JOIN entries e ON e.search_id = s.search_id AND outcome = 'ok'
    WHERE outcome <> 'refused'
)"""

SNAPSHOTS_CTE = "snapshots AS (SELECT DISTINCT * FROM trip_snapshots)"

LATEST_SNAPSHOTS_CTE = """
latest AS (
    SELECT *, CASE WHEN num_id IS NOT NULL
                   THEN min(day_counter) OVER (PARTITION BY poll_date, num_id) END AS iter_found
    FROM snapshots WHERE trip_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY poll_date, num_id ORDER BY day_counter DESC, seq DESC) = 1
),
worklist AS (SELECT * FROM latest WHERE start_date_time::DATE = poll_date)"""

FIRST_MATCHES_CTE = """
first_matches AS (
    SELECT * FROM snapshots WHERE trip_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY poll_date, num_id, dept_num, destination ORDER BY day_counter, seq) = 1
)"""

ATTEMPTS_CTE = """
attempts AS (
    SELECT *, ride.driver.id AS driver_id,
           CASE WHEN NOT session_ok OR landing_code IN (403, 502) THEN 'retry'
                WHEN ride_code = 404 THEN 'deleted'
                WHEN ride_code < 400 AND NOT raised THEN 'ok' ELSE 'retry' END AS status
    FROM (SELECT DISTINCT * FROM detail_responses)
)"""

RATING_PAGES_CTE = """
valid_pages AS (
    SELECT DISTINCT * FROM rating_pages WHERE status_code < 400 AND ratings IS NOT NULL AND pager IS NOT NULL
),
kept_pages AS (
    SELECT * FROM valid_pages QUALIFY bool_or(page_no = 1) OVER (PARTITION BY fetch_id, driver_id)
),
rating_sets AS (
    SELECT fetch_id, driver_id, list(page_no) AS page_nos, max(pager.pages) AS announced,
           flatten(list(ratings ORDER BY page_no)) AS ratings
    FROM kept_pages GROUP BY ALL
)"""

SENDER_IDS_EXPR = (
    "coalesce(list_aggregate([r.sender_uuid FOR r IN ratings], 'string_agg', ','), '')"
)

LISTED_PEOPLE_CTE = """
passenger_entries AS (
    SELECT * FROM (
        SELECT * EXCLUDE (passengers, ratings), unnest(passengers) AS entry,
               (generate_subscripts(passengers, 1) - 1)::INT AS pos
        FROM rides
    ) WHERE entry IS NOT NULL
),
rating_entries AS (
    SELECT * FROM (
        SELECT * EXCLUDE (passengers, ratings), unnest(ratings) AS entry,
               (generate_subscripts(ratings, 1) - 1)::INT AS pos
        FROM rides
    ) WHERE entry IS NOT NULL
),
first_drivers AS (
    SELECT * FROM rides
    QUALIFY row_number() OVER (PARTITION BY file_path, driver_id, driver_thumbnail ORDER BY seq) = 1
),
last_senders AS (
    SELECT * FROM rating_entries
    QUALIFY row_number() OVER (PARTITION BY file_path, entry.sender_uuid ORDER BY seq DESC, pos DESC) = 1
)"""

ALL_RIDES_CTE = f"rides AS (SELECT * FROM parsed_trips), {LISTED_PEOPLE_CTE}"
RESULT_RIDES_CTE = (
    f"rides AS (SELECT * FROM parsed_trips WHERE {IS_RESULT_FILE}), {LISTED_PEOPLE_CTE}"
)

APPEARANCES_CTE = """
appearances AS (
    SELECT * FROM (
        SELECT file_path, seq, web_scrape_time, 'drivers' AS role, 3 AS role_no, 0 AS pos,
               driver_id AS person_id, driver_display_name AS display_name, driver_gender AS gender,
               driver_thumbnail AS thumbnail
        FROM rides
        UNION ALL
        SELECT file_path, seq, web_scrape_time, 'passengers', 2, pos,
               entry.id, entry.display_name, entry.gender, entry.thumbnail
        FROM passenger_entries
        UNION ALL
        SELECT file_path, seq, web_scrape_time, 'ratings', 1, pos,
               entry.sender_uuid, entry.sender_display_name, NULL, entry.sender_profil_picture
        FROM rating_entries
    ) WHERE person_id IS NOT NULL
)"""

LATEST_RIDES_CTE = """
newest AS (
    SELECT * FROM parsed_trips WHERE trip_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY web_scrape_time DESC, seq DESC) = 1
)"""

KNOWN_PEOPLE_CTE = """
stored AS (
    SELECT *, left(file_name, greatest(length(file_name) - 5, 0)) AS person_id
    FROM asset_files WHERE contains(file_name, 'jpeg')
),
blocked AS (SELECT DISTINCT person_id FROM blacklist WHERE person_id IS NOT NULL)"""

IS_STORED = "person_id IN (SELECT person_id FROM stored)"
IS_BLOCKED = "person_id IN (SELECT person_id FROM blocked)"

MANIFEST_CTE = f"""{KNOWN_PEOPLE_CTE},
manifest AS (
    SELECT * FROM (
        SELECT file_path, 'drivers' AS role, seq, 0 AS pos, driver_id AS person_id,
               driver_thumbnail AS thumbnail
        FROM first_drivers
        UNION ALL
        SELECT file_path, 'passengers', seq, pos, entry.id, entry.thumbnail FROM passenger_entries
        UNION ALL
        SELECT file_path, 'ratings', seq, pos, entry.sender_uuid, entry.sender_profil_picture
        FROM last_senders
    ) WHERE person_id IS NOT NULL AND thumbnail IS NOT NULL AND NOT {IS_STORED} AND NOT {IS_BLOCKED}
)"""

DOWNLOADS_CTE = """
downloads AS (
    SELECT person_id, person_id || '.jpeg' AS file_name, coalesce(content, ''::BLOB) AS content
    FROM asset_responses WHERE status_code = 200 AND person_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY seq DESC) = 1
),
refused AS (SELECT DISTINCT person_id FROM asset_responses WHERE status_code = 403 AND person_id IS NOT NULL)"""

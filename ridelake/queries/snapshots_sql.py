"""DuckDB SQL equivalents of the queries in :mod:`ridelake.queries.snapshots`."""

from ridelake.queries.shared_sql import (
    BUILT_SNAPSHOTS_CTE,
    FIRST_MATCHES_CTE,
    LATEST_SNAPSHOTS_CTE,
    SNAPSHOTS_CTE,
)

DAILY_WORKLIST_SQL = f"""
WITH {SNAPSHOTS_CTE}, {LATEST_SNAPSHOTS_CTE}
SELECT poll_date, num_id, seq, trip_id, day_counter, iter_found, dept_num, destination, start_date_time,
       price_amount
FROM worklist
"""

REFRESH_WORKLIST_PER_POLL_SQL = f"""
WITH {BUILT_SNAPSHOTS_CTE},
polls AS (
    SELECT poll_date, day_counter, row_number() OVER (PARTITION BY poll_date ORDER BY day_counter) AS poll_no
    FROM search_pages GROUP BY poll_date, day_counter
),
lists AS (
    SELECT p.poll_date, poll_no, num_id, struct_pack(trip_id, start_date_time, price_amount) AS entry
    FROM polls p JOIN built b ON b.poll_date = p.poll_date AND b.day_counter <= p.day_counter
    WHERE trip_id IS NOT NULL
    QUALIFY start_date_time::DATE = p.poll_date AND row_number() OVER (
        PARTITION BY p.poll_date, poll_no, num_id ORDER BY b.day_counter DESC, search_id DESC, trip_no DESC) = 1
),
compared AS (
    SELECT poll_date, poll_no, num_id, any_value(new) AS new, any_value(old) AS old
    FROM (SELECT * EXCLUDE (entry), entry AS new FROM lists
          UNION ALL BY NAME
          SELECT poll_date, poll_no + 1 AS poll_no, num_id, entry AS old FROM lists)
    GROUP BY ALL
)
SELECT poll_date, day_counter, num_id,
       CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'updated' END AS change,
       unnest(coalesce(new, old))
FROM compared JOIN polls USING (poll_date, poll_no) WHERE new IS DISTINCT FROM old
"""

TWO_DAY_WORKLIST_SQL = f"""
WITH {SNAPSHOTS_CTE}, {LATEST_SNAPSHOTS_CTE}
SELECT poll_date, num_id, trip_id, start_date_time, (start_date_time::DATE - poll_date)::INT AS days_ahead
FROM latest WHERE days_ahead BETWEEN 0 AND 1
"""

EXPORT_ROUTE_MATCHES_SQL = f"""
WITH {SNAPSHOTS_CTE}, {FIRST_MATCHES_CTE}
SELECT strftime(poll_date, '%Y%m%d_21') AS run_hour, poll_date, num_id, dept_num, destination, seq,
       day_counter, trip_id, start_date_time, end_city, price_amount
FROM first_matches
"""

FIRST_SEEN_RUN_SQL = f"""
WITH {SNAPSHOTS_CTE}
SELECT seq, poll_date, num_id, day_counter,
       CASE WHEN num_id IS NOT NULL THEN min(day_counter) OVER trip END AS iter_found,
       row_number() OVER (trip ORDER BY day_counter DESC, seq DESC) = 1 AS is_latest
FROM snapshots WHERE trip_id IS NOT NULL
WINDOW trip AS (PARTITION BY poll_date, num_id)
"""

SORT_SNAPSHOTS_SQL = f"""
WITH {SNAPSHOTS_CTE}
SELECT poll_date,
       row_number() OVER (PARTITION BY poll_date ORDER BY num_id NULLS LAST, day_counter, seq) AS row_no,
       seq, num_id, day_counter
FROM snapshots WHERE trip_id IS NOT NULL
"""

SNAPSHOT_QUALITY_REPORT_SQL = """
WITH marked AS (
    SELECT poll_date, day_counter, copies, link IS NULL AND trip_id IS NULL AS is_blank,
           NOT is_blank AND trip_id IS NULL AS lacks_id,
           trip_id IS NOT NULL AND num_id IS NULL AS lacks_number,
           NOT is_blank AND (start_date_time IS NULL OR end_date_time IS NULL
                             OR end_date_time < start_date_time) AS is_mistimed,
           NOT is_blank AND (price_amount IS NULL OR price_amount <= 0) AS is_mispriced
    FROM (SELECT *, count(*) AS copies FROM trip_snapshots GROUP BY ALL)
)
SELECT poll_date, day_counter, count(*) AS row_count, sum(copies - 1)::BIGINT AS repeats,
       count(*) FILTER (is_blank) AS placeholders, count(*) FILTER (lacks_id) AS no_trip_id,
       count(*) FILTER (lacks_number) AS no_num_id, count(*) FILTER (is_mistimed) AS bad_times,
       count(*) FILTER (is_mispriced) AS bad_price,
       count(*) FILTER (lacks_id OR lacks_number OR is_mistimed OR is_mispriced) AS faulty
FROM marked GROUP BY ALL
"""

MERGE_TRIP_MASTER_SQL = f"""
WITH {SNAPSHOTS_CTE}
SELECT num_id, first(poll_date) OVER history AS first_date, first(day_counter) OVER history AS first_run,
       poll_date AS last_date, day_counter AS last_run, trip_id, start_date_time, price_amount,
       count(*) OVER (PARTITION BY num_id) AS sightings
FROM snapshots WHERE trip_id IS NOT NULL AND num_id IS NOT NULL
WINDOW history AS (PARTITION BY num_id ORDER BY poll_date, day_counter, seq)
QUALIFY row_number() OVER history = sightings
"""

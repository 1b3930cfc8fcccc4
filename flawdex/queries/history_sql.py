"""DuckDB reference SQL for the queries in `flawdex.queries.history`."""

from flawdex.queries.common_sql import TYPED_ROWS_CTES, month

_REVISION_CTES = f"""
{TYPED_ROWS_CTES},
last_deliveries AS (
    SELECT * FROM typed WHERE id IS NOT NULL AND lastmodified_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, lastmodified_date ORDER BY row_id DESC) = 1
),
revisions AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY lastmodified_date) AS revision_number,
           coalesce(base_severity, 'N/A') AS severity,
           list_distinct([u FOR u IN string_split(coalesce(reference_urls, ''), ';') IF u <> ''])
             AS urls
    FROM last_deliveries
)"""

_CONSECUTIVE_REVISIONS_JOIN = """revisions older JOIN revisions newer
  ON newer.id = older.id AND newer.revision_number = older.revision_number + 1"""

CATALOG_REVISION_HISTORY = f"""
WITH {_REVISION_CTES}
SELECT id, revision_number, lastmodified_date AS valid_from,
       lead(lastmodified_date) OVER (PARTITION BY id ORDER BY lastmodified_date) AS valid_to,
       valid_to IS NULL AS is_current, base_score, base_severity, attack_vector
FROM revisions
"""

CATALOG_CHANGE_LOG = f"""
WITH {_REVISION_CTES}
SELECT newer.id, newer.lastmodified_date AS modified_at,
       newer.description IS DISTINCT FROM older.description AS description_changed,
       older.base_score AS old_score, newer.base_score AS new_score,
       len(newer.urls) - len(list_intersect(newer.urls, older.urls)) AS references_added,
       len(older.urls) - len(list_intersect(newer.urls, older.urls)) AS references_removed
FROM {_CONSECUTIVE_REVISIONS_JOIN}
WHERE description_changed OR old_score IS DISTINCT FROM new_score
   OR references_added + references_removed > 0
"""

SEVERITY_TRANSITIONS = f"""
WITH {_REVISION_CTES}
SELECT older.severity AS from_severity, newer.severity AS to_severity,
       count(*) AS transition_count, count(DISTINCT newer.id) AS id_count,
       avg(newer.base_score - older.base_score) AS avg_score_change
FROM {_CONSECUTIVE_REVISIONS_JOIN}
WHERE older.severity <> newer.severity GROUP BY ALL
"""

UNSCORED_BACKLOG = f"""
WITH {_REVISION_CTES},
periods AS (
    SELECT base_score, lastmodified_date::DATE AS first_day,
           lead(first_day) OVER (PARTITION BY id ORDER BY lastmodified_date) AS end_day
    FROM revisions
),
calendar AS (
    SELECT unnest(generate_series(min(first_day), max(first_day), INTERVAL 1 DAY))::DATE
             AS state_day
    FROM periods
)
SELECT state_day, count(*) AS known_count, count(*) FILTER (base_score IS NULL) AS unscored_count
FROM calendar JOIN periods ON first_day <= state_day AND state_day < coalesce(end_day, 'infinity')
GROUP BY state_day
"""

TIME_TO_FIRST_SCORE = f"""
WITH {TYPED_ROWS_CTES},
waits AS (
    SELECT min(published_date) AS published,
           date_diff('minute', published, min(lastmodified_date) FILTER (base_score IS NOT NULL))
             AS minutes
    FROM typed
    WHERE id IS NOT NULL AND published_date IS NOT NULL AND lastmodified_date IS NOT NULL
    GROUP BY id
),
months AS (
    SELECT {month("published")} AS published_month, count(*) AS record_count,
           count(minutes) AS scored_count,
           list(greatest(minutes, 0) ORDER BY minutes) FILTER (minutes IS NOT NULL) AS ascending
    FROM waits GROUP BY 1
)
SELECT published_month, record_count, scored_count,
       ascending[(scored_count + 1) // 2] AS median_minutes,
       ascending[(9 * scored_count + 9) // 10] AS p90_minutes,
       ascending[scored_count] AS max_minutes
FROM months
"""

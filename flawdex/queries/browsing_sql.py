"""DuckDB reference SQL for the queries in `flawdex.queries.browsing`."""

from flawdex.queries.common_sql import (
    CATALOG_CTE,
    TYPED_ROWS_CTES,
    round_half_up,
    month,
)

_ENTRY_COLUMNS = (
    f"id, {round_half_up('c.base_score', 2)}::DOUBLE AS base_score, base_severity"
)
_ORDER_BY_SCORE = "ORDER BY c.base_score DESC NULLS LAST, id"

_DETAIL_CTES = f"""
{CATALOG_CTE},
views AS (
    SELECT *, string_split(nullif(reference_urls, ''), ';') AS urls,
           CASE WHEN base_severity IS NULL OR base_score IS NULL THEN 'N/A'
                ELSE printf('%.1f', base_score::FLOAT::DOUBLE) END AS score_label,
           CASE WHEN base_severity IS NULL OR attack_vector IS NULL THEN 'N/A'
                ELSE attack_vector END AS vector_label
    FROM catalog
)"""

HOME_MOST_RECENT = f"""
WITH {CATALOG_CTE}
SELECT row_number() OVER (ORDER BY published_date DESC NULLS LAST, id) AS row_num, *
FROM catalog QUALIFY row_num <= 10
"""

HOME_MOST_CRITICAL = f"""
WITH {CATALOG_CTE}
SELECT row_number() OVER ({_ORDER_BY_SCORE}) AS row_num, {_ENTRY_COLUMNS}
FROM catalog c WHERE published_date > TIMESTAMP '2021-02-04' AND attack_vector IS NOT NULL
QUALIFY row_num <= 10
"""

MONTHLY_MOST_CRITICAL = f"""
WITH {CATALOG_CTE}
SELECT {month("published_date")} AS published_month, attack_vector,
       row_number() OVER (PARTITION BY published_month, attack_vector {_ORDER_BY_SCORE}) AS row_num,
       {_ENTRY_COLUMNS}
FROM catalog c
WHERE published_date IS NOT NULL AND attack_vector IS NOT NULL AND c.base_score IS NOT NULL
QUALIFY row_num <= 10
"""

ROLLING_MOST_CRITICAL = f"""
WITH {CATALOG_CTE},
calendar AS (
    SELECT unnest(generate_series(min(published_date)::DATE, max(published_date), INTERVAL 1 DAY))
             AS midnight
    FROM catalog
)
SELECT midnight::DATE AS list_day,
       row_number() OVER (PARTITION BY midnight {_ORDER_BY_SCORE}) AS row_num, {_ENTRY_COLUMNS}
FROM calendar JOIN catalog c
  ON published_date > midnight - INTERVAL 29 DAY AND published_date < midnight + INTERVAL 1 DAY
WHERE attack_vector IS NOT NULL
QUALIFY row_num <= 10
"""

RECORD_DETAIL = f"""
WITH {_DETAIL_CTES}
SELECT id, place::INT AS reference_number, urls[place] AS url, description, published_date,
       lastmodified_date, score_label, base_severity, vector_label, attack_complexity
FROM (
    SELECT *, unnest(coalesce(generate_series(1, len(urls)), [0])) AS place
    FROM views WHERE id = 'CVE-2019-4000001'
)
"""

DETAIL_BATCH_LOOKUP = f"""
WITH {_DETAIL_CTES}
SELECT DISTINCT request_id, cve_id, id IS NOT NULL AS is_found, description, published_date,
       lastmodified_date, score_label, base_severity, vector_label,
       CASE WHEN is_found THEN coalesce(len(urls), 0) END AS reference_count
FROM detail_requests LEFT JOIN views ON id = cve_id
"""

LOOKUP_NEAR_MISSES = r"""
SELECT cve_id, id, count(DISTINCT request_id) AS request_count
FROM detail_requests JOIN cves ON id = upper(regexp_replace(cve_id, '^\s+|\s+$', '', 'g'))
WHERE cve_id NOT IN (SELECT id FROM cves) GROUP BY ALL
"""

LOOKUP_SNAPSHOT_DRIFT = f"""
WITH {TYPED_ROWS_CTES},
latest_first AS (
    SELECT *, row_number() OVER (ORDER BY lastmodified_date DESC, row_id DESC) AS age FROM loadable
),
lookups AS (
    SELECT request_id, cve_id, requested_at,
           min(age) FILTER (loaded_at <= requested_at) AS live_age,
           min(age) FILTER (loaded_at <= '2021-03-06') AS snapshot_age
    FROM detail_requests LEFT JOIN latest_first ON id = cve_id GROUP BY ALL
)
SELECT request_id, cve_id, requested_at, live.row_id AS live_row_id, live.base_score,
       live.base_severity, frozen.row_id AS snapshot_row_id,
       CASE WHEN live_age IS NULL THEN 'not_found'
            WHEN snapshot_age IS NULL THEN 'not_in_snapshot'
            WHEN live.base_score IS DISTINCT FROM frozen.base_score
              OR live.base_severity IS DISTINCT FROM frozen.base_severity THEN 'rescored'
            WHEN live.lastmodified_date <> frozen.lastmodified_date THEN 'revised'
            ELSE 'current' END AS status
FROM lookups
LEFT JOIN latest_first live ON live.age = live_age
LEFT JOIN latest_first frozen ON frozen.age = snapshot_age
"""

MOST_VIEWED_RECORDS = """
WITH viewed AS (
    SELECT requested_at::DATE AS request_day, id, base_severity,
           count(DISTINCT request_id) AS view_count
    FROM detail_requests JOIN cves ON id = cve_id GROUP BY ALL
)
SELECT request_day,
       row_number() OVER (PARTITION BY request_day ORDER BY view_count DESC, id) AS row_num,
       id, base_severity, view_count,
       view_count / sum(view_count) OVER (PARTITION BY request_day) AS day_share
FROM viewed QUALIFY row_num <= 10
"""

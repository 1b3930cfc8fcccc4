"""DuckDB reference SQL for the queries in `flawdex.queries.catalog`."""

from flawdex.queries.common_sql import (
    CATALOG_CTE,
    CATALOG_COLUMNS,
    DELIVERED_RECORDS_CTES,
    TYPED_ROWS_CTES,
    parse_feed_time,
    round_half_up,
)


def _content_tuple(alias: str) -> str:
    return f"""(
        nullif({alias}.description, ''), nullif({alias}.reference_urls, ''), {alias}.published_date,
        nullif({alias}.attack_vector, ''), nullif({alias}.attack_complexity, ''),
        {round_half_up(f"{alias}.base_score")}, nullif({alias}.base_severity, ''))"""


CATALOG_LOAD = f"WITH {TYPED_ROWS_CTES} SELECT {CATALOG_COLUMNS} FROM current_rows"

CATALOG_LOAD_REJECTS = f"""
WITH checked AS (
    SELECT row_id, shard, id,
           unnest(['id', 'description', 'publisheddate', 'lastmodifieddate']) AS field_name,
           unnest([id, description, publisheddate, lastmodifieddate]) AS raw_value
    FROM flat_records
)
SELECT row_id, field_name, if(raw_value IS NULL, 'missing', 'malformed') AS reason,
       raw_value, shard, id
FROM checked
WHERE raw_value IS NULL OR (field_name LIKE '%date' AND {parse_feed_time("raw_value")} IS NULL)
"""

CATALOG_UPSERT = f"""
WITH {CATALOG_CTE}, {DELIVERED_RECORDS_CTES},
newest AS (
    SELECT * FROM delivered WHERE published_date IS NOT NULL AND lastmodified_date IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY id ORDER BY lastmodified_date DESC, delivery_id DESC) = 1
),
winners AS (
    SELECT n.*, if(c.id IS NULL, 'inserted', 'updated') AS merge_action
    FROM newest n LEFT JOIN catalog c ON c.id = n.id
    WHERE c.lastmodified_date IS NULL OR c.lastmodified_date < n.lastmodified_date
)
SELECT {CATALOG_COLUMNS}, merge_action FROM winners
UNION ALL SELECT {CATALOG_COLUMNS}, 'kept' FROM catalog ANTI JOIN winners USING (id)
"""

CATALOG_BACKFILL_YEAR = f"""
WITH {CATALOG_CTE}, {TYPED_ROWS_CTES},
kept AS (SELECT * FROM catalog WHERE year(published_date) IS DISTINCT FROM 2020)
SELECT {CATALOG_COLUMNS}, 'kept' AS origin FROM kept
UNION ALL
SELECT {CATALOG_COLUMNS}, 'rebuilt' FROM current_rows ANTI JOIN kept USING (id)
WHERE year(published_date) = 2020
"""

CATALOG_AS_OF = f"""
WITH {TYPED_ROWS_CTES},
chosen AS (
    SELECT * FROM loadable WHERE greatest(loaded_at, lastmodified_date) <= TIMESTAMP '2020-07-01'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY lastmodified_date DESC, row_id DESC) = 1
)
SELECT {CATALOG_COLUMNS},
       EXISTS (
           SELECT 1 FROM loadable late
           WHERE late.id = chosen.id AND late.loaded_at > TIMESTAMP '2020-07-01'
             AND late.lastmodified_date > chosen.lastmodified_date
             AND late.lastmodified_date <= TIMESTAMP '2020-07-01'
       ) AS was_stale
FROM chosen
"""

CATALOG_SQL_VIEW = f"""
WITH {CATALOG_CTE},
scored AS (
    SELECT attack_vector, {round_half_up("base_score")} AS score,
           score * count(*) OVER vector > sum(score) OVER vector AS is_above
    FROM catalog
    WHERE published_date >= '2020-01-01' AND attack_vector IS NOT NULL AND base_score IS NOT NULL
    WINDOW vector AS (PARTITION BY attack_vector)
)
SELECT attack_vector, count(*) AS record_count, avg(score) AS avg_score,
       count(*) FILTER (is_above) AS above_avg_count
FROM scored GROUP BY attack_vector
"""

CATALOG_CSV_EXPORT = f"""
WITH {CATALOG_CTE}
SELECT nullif(id, '') AS id, nullif(description, '') AS description,
       nullif(reference_urls, '') AS reference_urls,
       strftime(published_date, '%Y-%m-%dT%H:%MZ') AS publisheddate,
       strftime(lastmodified_date, '%Y-%m-%dT%H:%MZ') AS lastmodifieddate,
       nullif(attack_vector, '') AS attackvector, nullif(attack_complexity, '') AS attackcomplexity,
       base_score AS basescore, nullif(base_severity, '') AS baseseverity
FROM catalog
"""

CATALOG_QUALITY_AUDIT = f"""
WITH {CATALOG_CTE}
SELECT id, 'id_format' AS rule_name FROM catalog
WHERE NOT regexp_full_match(id, 'CVE-[0-9]{{4}}-[0-9]{{4,}}')
UNION ALL SELECT id, 'no_description' FROM catalog WHERE coalesce(description, '') = ''
UNION ALL SELECT id, 'no_date' FROM catalog
WHERE published_date IS NULL OR lastmodified_date IS NULL
UNION ALL SELECT id, 'before_floor' FROM catalog WHERE published_date < '2019-01-01'
UNION ALL SELECT id, 'modified_before_published' FROM catalog
WHERE lastmodified_date < published_date
UNION ALL SELECT id, 'incomplete_metrics' FROM catalog
WHERE list_count([attack_vector, attack_complexity, base_score::VARCHAR, base_severity])
      IN (1, 2, 3)
UNION ALL SELECT id, 'severity_mismatch' FROM catalog
WHERE base_score IS NOT NULL AND base_severity <>
      CASE WHEN base_score = 0 THEN 'NONE' WHEN base_score < 4 THEN 'LOW'
           WHEN base_score < 7 THEN 'MEDIUM' WHEN base_score < 9 THEN 'HIGH' ELSE 'CRITICAL' END
"""

CATALOG_RECONCILE = f"""
WITH {TYPED_ROWS_CTES}
SELECT coalesce(c.id, s.id) AS id,
       CASE WHEN c.id IS NULL THEN 'not_loaded' WHEN s.id IS NULL THEN 'no_source'
            WHEN c.lastmodified_date IS NULL OR c.lastmodified_date < s.lastmodified_date
                 THEN 'catalog_behind'
            WHEN c.lastmodified_date > s.lastmodified_date THEN 'catalog_ahead'
            WHEN {_content_tuple("c")} IS DISTINCT FROM {_content_tuple("s")} THEN 'content_differs'
       END AS status,
       c.lastmodified_date AS catalog_modified, s.lastmodified_date AS source_modified
FROM cves c FULL JOIN current_rows s ON c.id = s.id
WHERE status IS NOT NULL
"""

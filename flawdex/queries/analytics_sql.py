"""DuckDB SQL equivalents of the queries in `flawdex.queries.analytics`."""

from flawdex.queries.common_sql import CATALOG_CTE, month, score_aggregates

_REFERENCE_URLS_CTE = """
pieces AS (
    SELECT id, published_date, base_severity, unnest(string_split(reference_urls, ';')) AS url,
           generate_subscripts(string_split(reference_urls, ';'), 1)::INT AS reference_number
    FROM cves WHERE reference_urls <> ''
),
citations AS (SELECT DISTINCT id, url FROM pieces WHERE contains(url, '://'))"""

MONTHLY_SEVERITY_TREND = f"""
WITH counts AS (
    SELECT {month("published_date")} AS published_month,
           coalesce(base_severity, 'N/A') AS severity, count(*) AS record_count
    FROM cves WHERE published_date IS NOT NULL GROUP BY ALL
)
SELECT c.*,
       c.record_count / sum(c.record_count) OVER (PARTITION BY c.published_month) AS month_share,
       c.record_count - coalesce(earlier.record_count, 0) AS count_change,
       (sum(c.record_count) OVER (PARTITION BY c.severity ORDER BY c.published_month))::BIGINT
         AS running_count
FROM counts c LEFT JOIN counts earlier
  ON earlier.severity = c.severity
  AND earlier.published_month + INTERVAL 1 MONTH = c.published_month
"""

METRIC_BREAKDOWN = f"""
WITH {CATALOG_CTE},
labelled AS (
    SELECT coalesce(attack_vector, 'N/A') AS vector,
           coalesce(attack_complexity, 'N/A') AS complexity,
           coalesce(base_severity, 'N/A') AS severity, base_score
    FROM catalog
)
SELECT grouping(vector, complexity, severity)::INT AS subtotal_level,
       coalesce(vector, 'ALL') AS attack_vector, coalesce(complexity, 'ALL') AS attack_complexity,
       coalesce(severity, 'ALL') AS base_severity,
       count(*) AS record_count, count(base_score) AS scored_count, {score_aggregates("base_score")}
FROM labelled GROUP BY CUBE (vector, complexity, severity) HAVING count(*) > 0
"""

CATALOG_REFERENCE_LIST = (
    f"WITH {_REFERENCE_URLS_CTE} SELECT id, reference_number, url FROM pieces"
)

REFERENCE_HOSTS = f"""
WITH {_REFERENCE_URLS_CTE}
SELECT lower(regexp_extract(url, '^[A-Za-z]+://([^/:?#]*)', 1)) AS host,
       count(*) AS link_count, count(DISTINCT id) AS record_count,
       count(DISTINCT id) FILTER (base_severity = 'CRITICAL') AS critical_count,
       min(published_date) AS first_published, max(published_date) AS last_published
FROM pieces WHERE host <> '' GROUP BY host
"""

APPROX_TOP_REFERENCES = f"""
WITH {_REFERENCE_URLS_CTE}
SELECT url, count(*) AS citation_count, (sum(count(*)) OVER ())::BIGINT AS total_citations
FROM citations GROUP BY url QUALIFY citation_count * 1000 >= total_citations
"""

RELATED_RECORD_GROUPS = f"""
WITH RECURSIVE {_REFERENCE_URLS_CTE},
spreading AS (
    SELECT id, id AS label, 0 AS step, true AS has_changed FROM cves
    UNION ALL
    SELECT id, least(label, min(url_label)), step + 1, coalesce(min(url_label) < label, false)
    FROM (
        SELECT id, label, step, bool_or(has_changed) OVER () AS goes_on,
               if(url IS NULL, NULL, min(label) OVER (PARTITION BY url)) AS url_label
        FROM spreading LEFT JOIN citations USING (id)
    )
    WHERE goes_on GROUP BY id, label, step
),
settled AS (SELECT id, min(label) AS group_id FROM spreading GROUP BY id)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM settled
"""

MENTION_CHAIN_ROOTS = """
WITH RECURSIVE named AS (
    SELECT id, regexp_extract_all(description, 'CVE-[0-9]{4}-[0-9]{4,}') AS mentions FROM cves
),
parents AS (
    SELECT id, arg_min(mention, place) AS parent_id
    FROM (
        SELECT id, unnest(mentions) AS mention, generate_subscripts(mentions, 1) AS place FROM named
    )
    WHERE mention <> id AND mention IN (SELECT id FROM cves) GROUP BY id
),
walks AS (
    SELECT id, id AS reached, [id] AS visited FROM cves
    UNION ALL
    SELECT walks.id, parent_id, list_append(visited, parent_id)
    FROM walks JOIN parents ON parents.id = reached WHERE NOT list_contains(visited, parent_id)
),
ends AS (SELECT * FROM walks WHERE reached NOT IN (SELECT id FROM parents))
SELECT id, parent_id, reached AS root_id, len(visited) - 1 AS hops, reached IS NULL AS is_loop
FROM cves LEFT JOIN parents USING (id) LEFT JOIN ends USING (id)
"""

"""DuckDB SQL equivalents of the queries in `flawdex.queries.search`."""

from flawdex.queries.common_sql import (
    CATALOG_CTE,
    build_form_match_ctes,
    round_half_up,
    month,
    score_aggregates,
)

_ROUNDED_SCORE = f"{round_half_up('base_score')}::DOUBLE"
_RECENCY_ORDER = "published_date DESC NULLS LAST, id"
_FORM_CTES = f"{CATALOG_CTE}, {build_form_match_ctes('catalog')}"

_OVERFLOW_HITS_CTES = f"""
{CATALOG_CTE},
hits AS (
    SELECT 0 AS tier, * FROM catalog WHERE starts_with(lower(description), 'overflow')
    UNION ALL SELECT 1, * FROM catalog WHERE ends_with(lower(description), 'overflow')
    UNION ALL SELECT 2, * FROM catalog WHERE contains(lower(description), 'overflow')
)"""

_REQUESTS_CTE = """
requests AS (
    SELECT DISTINCT request_id, search_id,
           coalesce(page, 1)::BIGINT AS page_number, coalesce(per_page, 10)::BIGINT AS page_size
    FROM page_requests WHERE page_number >= 1 AND page_size >= 1
)"""

SEARCH_RESULTS_PAGE = f"""
WITH {_OVERFLOW_HITS_CTES},
qualifying AS (
    SELECT *, row_number() OVER (ORDER BY tier, {_RECENCY_ORDER}) AS place FROM hits
    WHERE published_date BETWEEN '2020-01-01' AND '2021-03-05' AND base_score BETWEEN 4 AND 10
),
figures AS (SELECT count(*) AS total, {score_aggregates("base_score")} FROM qualifying)
SELECT coalesce(place, 0) AS row_num, tier, id, description, published_date,
       {_ROUNDED_SCORE} AS base_score, base_severity, figures.*
FROM figures LEFT JOIN qualifying ON place <= 10
"""

SEARCH_RANKED_HITS = f"""
WITH {_OVERFLOW_HITS_CTES}
SELECT tier, id, row_number() OVER (PARTITION BY tier ORDER BY {_RECENCY_ORDER}) AS tier_rank,
       row_number() OVER (ORDER BY tier, {_RECENCY_ORDER}) AS row_num,
       description, published_date, {_ROUNDED_SCORE} AS base_score, base_severity
FROM hits
"""

SEARCH_BROWSE_DEEP_PAGE = f"""
WITH listed AS (
    SELECT *, row_number() OVER (ORDER BY {_RECENCY_ORDER}) AS row_num, count(*) OVER () AS total
    FROM cves
)
SELECT row_num, id, description, published_date,
       coalesce(if(base_severity IS NULL, NULL, {round_half_up("base_score")}::VARCHAR), 'N/A')
         AS score_label,
       ceil(row_num / 10)::BIGINT AS page_number, ceil(total / 10)::BIGINT AS page_count, total
FROM listed WHERE page_number = ceil(page_count / 2)
"""

SEARCH_LITERAL_BEST_TIER = """
SELECT keyword, id,
       CASE WHEN starts_with(lower(description), keyword) THEN 0
            WHEN ends_with(lower(description), keyword) THEN 1 ELSE 2 END AS tier
FROM (SELECT DISTINCT lower(keyword) AS keyword FROM search_forms WHERE keyword <> ''), cves
WHERE contains(lower(description), keyword)
"""

SEARCH_BATCH_SUMMARIES = f"""
WITH {_FORM_CTES}
SELECT search_id, is_valid, count(id) AS total, count(DISTINCT id) AS record_count,
       {score_aggregates("base_score")}
FROM forms LEFT JOIN hits USING (search_id) GROUP BY search_id, is_valid
"""

SEARCH_FACETS = f"""
WITH {_FORM_CTES}
SELECT search_id, facet, coalesce(label, 'N/A') AS facet_value, count(*) AS record_count
FROM (
    SELECT search_id, unnest(['base_severity', 'attack_vector', 'attack_complexity']) AS facet,
           unnest([base_severity, attack_vector, attack_complexity]) AS label
    FROM matches
)
GROUP BY ALL
"""

SEARCH_MONTHLY_TREND = f"""
WITH {_FORM_CTES},
months AS (
    SELECT {month("published_date")} AS published_month, count(*) AS month_size
    FROM catalog GROUP BY ALL
)
SELECT search_id, published_month, count(*) AS record_count, count(*) / month_size AS month_share,
       max({_ROUNDED_SCORE}) AS max_score
FROM matches JOIN months ON published_month = {month("published_date")}
GROUP BY search_id, published_month, month_size
"""

SEARCH_PAGE_INFO = f"""
WITH {_FORM_CTES}, {_REQUESTS_CTE},
totals AS (
    SELECT search_id, count(id) AS total FROM forms LEFT JOIN hits USING (search_id) GROUP BY ALL
)
SELECT request_id, search_id, total, ceil(total / page_size)::BIGINT AS page_count,
       CASE WHEN page_number <= page_count THEN (page_number - 1) * page_size + 1 END AS first_row,
       CASE WHEN page_number <= page_count THEN least(page_number * page_size, total) END
         AS last_row
FROM requests JOIN totals USING (search_id)
"""

_NUMBERED_HITS_CTE = f"""
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY search_id ORDER BY tier, {_RECENCY_ORDER}) AS row_num
    FROM hits
)"""

SEARCH_BATCH_PAGES = f"""
WITH {_FORM_CTES}, {_REQUESTS_CTE}, {_NUMBERED_HITS_CTE}
SELECT request_id, row_num, tier, id, published_date, {_ROUNDED_SCORE} AS base_score, base_severity
FROM requests JOIN numbered USING (search_id)
WHERE row_num > (page_number - 1) * page_size AND row_num <= page_number * page_size
"""

SEARCH_COMPLETE_PAGES = f"""
WITH {_FORM_CTES}, {_REQUESTS_CTE}, {_NUMBERED_HITS_CTE},
figures AS (
    SELECT search_id, count(id) AS total, {score_aggregates("base_score")}
    FROM forms LEFT JOIN hits USING (search_id) GROUP BY search_id
)
SELECT request_id, coalesce(hit.row_num, 0) AS row_num, tier, id, description, published_date,
       CASE WHEN id IS NULL THEN NULL
            WHEN base_severity IS NULL OR base_score IS NULL THEN 'N/A'
            ELSE {round_half_up("base_score")}::VARCHAR END AS score_label,
       total, ceil(total / page_size)::BIGINT AS page_count,
       min(hit.row_num) OVER (PARTITION BY request_id) AS first_row,
       max(hit.row_num) OVER (PARTITION BY request_id) AS last_row,
       avg_score, min_score, max_score
FROM requests JOIN figures USING (search_id)
LEFT JOIN numbered hit ON hit.search_id = requests.search_id
 AND hit.row_num > (page_number - 1) * page_size AND hit.row_num <= page_number * page_size
"""

SEARCH_TERM_INDEX = f"""
SELECT lower(word) AS term, count(DISTINCT id) AS record_count, count(*) AS occurrence_count,
       first(id ORDER BY {_RECENCY_ORDER}) AS newest_id
FROM (
    SELECT id, published_date, unnest(regexp_extract_all(description, '[A-Za-z0-9]+')) AS word
    FROM cves
)
GROUP BY term
"""

"""DuckDB SQL equivalents of the queries in `flawdex.queries.streams`, assuming one micro-batch."""

from flawdex.queries.common_sql import (
    CATALOG_CTE,
    CATALOG_COLUMNS,
    FETCH_CTES,
    SHARD_LINES_CTES,
    TYPED_ROWS_CTES,
    parse_feed_time,
    build_form_match_ctes,
    round_half_up,
    shard_field,
)

STREAM_FEED_INGEST = f"WITH {FETCH_CTES} SELECT * EXCLUDE (run_id) FROM page_records"

STREAM_RUN_PROGRESS = f"""
WITH {FETCH_CTES},
done AS (
    SELECT run_id, start_index, arg_min(total_results, fetch_id) AS page_total
    FROM fetches WHERE status = 'ok' GROUP BY ALL
),
planned AS (
    SELECT run_id, page_total AS total_results,
           unnest(range(start_index, greatest(page_total, start_index + 1), page_size))
             AS start_index
    FROM feed_runs LEFT JOIN done USING (run_id, start_index)
),
failures AS (
    SELECT run_id, count(*) FILTER (status <> 'ok') AS failed_fetches FROM fetches GROUP BY run_id
)
SELECT run_id, total_results, count(page_total) AS pages_done,
       min(start_index) FILTER (page_total IS NULL) AS next_index, failed_fetches
FROM planned LEFT JOIN done USING (run_id, start_index) JOIN failures USING (run_id)
GROUP BY run_id, total_results, failed_fetches
"""

STREAM_DISTINCT_REVISIONS = f"""
SELECT cve.cve_data_meta.id AS id, {parse_feed_time("lastmodifieddate")} AS lastmodified_date,
       max(delivery_id) AS delivery_id
FROM feed_items WHERE id IS NOT NULL AND lastmodified_date IS NOT NULL GROUP BY 1, 2
"""

STREAM_SHARD_CONSOLIDATE = f"""
WITH {SHARD_LINES_CTES}
SELECT field_name, field_value, count(*) AS row_count
FROM (
    SELECT unnest(['attackComplexity', 'baseSeverity']) AS field_name,
           unnest([{shard_field("attackComplexity")}, {shard_field("baseSeverity")}]) AS field_value
    FROM shard_rows
)
WHERE field_value IS NOT NULL GROUP BY ALL
"""

STREAM_CATALOG_UPSERT = f"""
WITH {CATALOG_CTE}, {TYPED_ROWS_CTES}
SELECT * FROM (
    SELECT {CATALOG_COLUMNS}, NULL::BIGINT AS source_row_id FROM catalog
    UNION ALL SELECT {CATALOG_COLUMNS}, row_id FROM loadable
)
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY lastmodified_date DESC NULLS LAST, source_row_id DESC NULLS FIRST
) = 1
"""

STREAM_DAILY_SEVERITY_COUNTS = f"""
WITH {TYPED_ROWS_CTES}
SELECT lastmodified_date::DATE AS modified_day, coalesce(base_severity, 'N/A') AS severity,
       count(*) AS row_count,
       count(*) FILTER (loaded_at > lastmodified_date + INTERVAL 24 HOUR) AS late_count,
       max(base_score) AS max_score
FROM typed WHERE lastmodified_date IS NOT NULL GROUP BY ALL
"""

STREAM_HOME_LISTS = f"""
WITH {TYPED_ROWS_CTES},
ranked AS (
    SELECT 'recent' AS list_name, row_number() OVER (ORDER BY published_date DESC, id) AS row_num, *
    FROM current_rows
    UNION ALL
    SELECT 'critical', row_number() OVER (ORDER BY base_score DESC NULLS LAST, id), *
    FROM current_rows WHERE published_date > TIMESTAMP '2021-02-04' AND attack_vector IS NOT NULL
)
SELECT list_name, row_num, id, published_date, {round_half_up("base_score", 2)}::DOUBLE AS base_score,
       base_severity
FROM ranked WHERE row_num <= 10
"""

STREAM_SEARCH_ALERTS = f"""
WITH {TYPED_ROWS_CTES}, {build_form_match_ctes("loadable")}
SELECT search_id, id, min(row_id) AS row_id FROM matches GROUP BY search_id, id
"""

STREAM_LOOKUP_MISSES = """
SELECT date_trunc('hour', requested_at) AS hour_start, count(*) AS request_count,
       count(*) FILTER (id IS NULL) AS miss_count,
       count(id) FILTER (base_severity IS NULL) AS unscored_count
FROM (SELECT DISTINCT * FROM detail_requests) LEFT JOIN cves ON id = cve_id GROUP BY ALL
"""

"""DuckDB reference SQL for the queries in `flawdex.queries.feed`."""

from flawdex.queries.common_sql import (
    DELIVERED_RECORDS_CTES,
    FETCH_CTES,
    parse_feed_time,
    month,
)


def _build_page_scan_ctes(prefix: str, runs_table: str, fetch_order: str) -> str:
    """Build CTEs ``<prefix>_plan`` (status per offset) and ``<prefix>_kept`` (pre-failure pages)."""
    return f"""
{prefix}_fetches AS (
    SELECT run_id, start_index, fetch_id, status, total_results, item_count FROM fetches
    QUALIFY row_number() OVER (PARTITION BY run_id, start_index ORDER BY fetch_id {fetch_order}) = 1
),
{prefix}_offsets AS (
    SELECT run_id, total_results AS run_total,
           unnest(range(start_index, greatest(total_results, start_index + 1), page_size))
             AS start_index
    FROM {runs_table} LEFT JOIN {prefix}_fetches USING (run_id, start_index)
),
{prefix}_plan AS (
    SELECT run_id, start_index, coalesce(status, 'missing') AS status, fetch_id, item_count,
           run_total,
           min(start_index) FILTER (status IS DISTINCT FROM 'ok') OVER (PARTITION BY run_id)
             AS failed_at
    FROM {prefix}_offsets LEFT JOIN {prefix}_fetches USING (run_id, start_index)
),
{prefix}_kept AS (SELECT * FROM {prefix}_plan WHERE failed_at IS NULL OR start_index < failed_at)"""


_RUN_CTES = f"{FETCH_CTES}, {_build_page_scan_ctes('last', 'feed_runs', 'DESC')}"

FEED_INGEST = f"""
WITH {_RUN_CTES}
SELECT run_id, nullif(id, '') AS id, nullif(description, '') AS description,
       nullif(reference_urls, '') AS reference_urls, publisheddate,
       nullif(lastmodifieddate, '') AS lastmodifieddate, nullif(attackvector, '') AS attackvector,
       nullif(attackcomplexity, '') AS attackcomplexity, basescore,
       nullif(baseseverity, '') AS baseseverity
FROM page_records
WHERE publisheddate >= '2019-01-01' AND fetch_id IN (SELECT fetch_id FROM last_kept)
"""

COMBINED_CSV_REFRESH = f"""
WITH {_RUN_CTES}, {_build_page_scan_ctes("first", "feed_runs", "ASC")},
counted AS (
    SELECT fetch_id, 1 AS at_first, (run_id NOT IN (SELECT run_id FROM last_kept))::INT AS at_last
    FROM first_kept
    UNION ALL SELECT fetch_id, 0, 1 FROM last_kept
)
SELECT id, sum(at_first)::BIGINT AS rows_before, sum(at_last)::BIGINT AS rows_after
FROM page_records JOIN counted USING (fetch_id)
WHERE publisheddate >= '2019-01-01' AND id <> '' GROUP BY id
"""

FEED_INGEST_RESUME = f"""
WITH {FETCH_CTES}, {_build_page_scan_ctes("first", "feed_runs", "ASC")},
stopped AS (
    SELECT DISTINCT run_id, failed_at AS start_index, page_size
    FROM first_plan JOIN feed_runs USING (run_id) WHERE failed_at IS NOT NULL
),
{_build_page_scan_ctes("second", "stopped", "DESC")}
SELECT run_id, start_index, pass_number, fetch_id,
       (SELECT count(*) FROM page_records r
        WHERE r.fetch_id = taken.fetch_id AND publisheddate >= '2019-01-01') AS record_count
FROM (SELECT *, 1 AS pass_number FROM first_kept UNION ALL SELECT *, 2 FROM second_kept) taken
"""

FEED_TO_CATALOG = f"""
WITH records AS (
    SELECT id, description, reference_urls,
           {parse_feed_time("publisheddate")} AS published_date,
           {parse_feed_time("lastmodifieddate")} AS lastmodified_date,
           attackvector AS attack_vector, attackcomplexity AS attack_complexity,
           basescore AS base_score, baseseverity AS base_severity
    FROM ({FEED_INGEST})
)
SELECT * FROM records
WHERE id IS NOT NULL AND description IS NOT NULL
  AND published_date >= '2019-01-01' AND lastmodified_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY lastmodified_date DESC, description DESC, reference_urls DESC NULLS LAST,
             published_date DESC, attack_vector DESC NULLS LAST, attack_complexity DESC NULLS LAST,
             base_score DESC NULLS LAST, base_severity DESC NULLS LAST
) = 1
"""

FEED_PAGE_STATUS = f"""
WITH {FETCH_CTES}
SELECT fetch_id, run_id, start_index, status, total_results, item_count,
       CASE WHEN status <> 'ok' THEN body END AS failed_body
FROM fetches
"""

FEED_COVERAGE = (
    f"WITH {_RUN_CTES} SELECT run_id, start_index, status, fetch_id FROM last_plan"
)

FEED_VALID_PREFIX = f"""
WITH {_RUN_CTES}
SELECT run_id, start_index, fetch_id, item_count, run_total AS total_results FROM last_kept
"""

FEED_RESUME_OFFSETS = f"""
WITH {_RUN_CTES},
kept AS (SELECT run_id, count(*) AS pages, sum(item_count) AS items FROM last_kept GROUP BY run_id)
SELECT DISTINCT run_id,
       CASE WHEN pages IS NULL THEN 'no_data' WHEN failed_at IS NULL THEN 'complete'
            ELSE 'stopped' END AS outcome,
       failed_at AS resume_index, run_total AS total_results,
       coalesce(pages, 0) AS pages_kept, coalesce(items, 0)::BIGINT AS items_kept
FROM last_plan LEFT JOIN kept USING (run_id)
"""

FEED_RETRY_OUTCOMES = f"""
WITH {FETCH_CTES},
first_fetches AS (
    SELECT status, http_status, count(*) OVER same_page AS attempts,
           min(fetched_at) FILTER (status = 'ok') OVER same_page - min(fetched_at) OVER same_page
             AS recovery
    FROM fetches
    WINDOW same_page AS (PARTITION BY run_id, start_index)
    QUALIFY fetch_id = min(fetch_id) OVER same_page
)
SELECT status, http_status, count(*) AS failed_pages,
       count(*) FILTER (attempts > 1) AS retried_pages, count(recovery) AS recovered_pages,
       avg(floor(epoch(recovery) / 60)) AS avg_minutes_to_recover
FROM first_fetches WHERE status <> 'ok' GROUP BY ALL
"""

FEED_PAGING_DRIFT = f"""
WITH {_RUN_CTES},
usable AS (SELECT * FROM last_fetches WHERE status = 'ok'),
ids AS (
    SELECT run_id, id, count(DISTINCT fetch_id) AS pages FROM item_fields
    WHERE id IS NOT NULL AND fetch_id IN (SELECT fetch_id FROM usable) GROUP BY ALL
)
SELECT u.run_id, count(*) AS page_count, sum(item_count)::BIGINT AS item_count,
       min(total_results) AS min_total, max(total_results) AS max_total,
       (SELECT count(*) FROM ids WHERE run_id = u.run_id) AS distinct_ids,
       (SELECT count(*) FROM ids WHERE run_id = u.run_id AND pages > 1) AS repeated_ids,
       count(*) FILTER (item_count < least(page_size, total_results - u.start_index)) AS short_pages
FROM usable u JOIN feed_runs r ON r.run_id = u.run_id
GROUP BY u.run_id
"""

FEED_FIELD_CENSUS = f"""
WITH RECURSIVE {FETCH_CTES},
nodes AS (
    SELECT fetch_id, item_position, fetched_at, NULL::VARCHAR AS field_path, item AS node
    FROM page_items
    UNION ALL
    SELECT fetch_id, item_position, fetched_at,
           CASE WHEN json_type(node) = 'ARRAY' THEN field_path
                ELSE concat_ws('.', field_path, child.key) END,
           child.value
    FROM nodes, json_each(node) child
    WHERE json_type(node) IN ('ARRAY', 'OBJECT')
)
SELECT field_path, count(DISTINCT (fetch_id, item_position)) AS item_count,
       item_count / (SELECT count(*) FROM page_items) AS item_share,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM nodes WHERE field_path IS NOT NULL GROUP BY field_path
"""

FEED_FLATTEN_ITEMS = f"WITH {DELIVERED_RECORDS_CTES} SELECT * FROM delivered"

FEED_REJECTED_ITEMS = f"""
WITH {DELIVERED_RECORDS_CTES},
checked AS (
    SELECT delivery_id, unnest([
               CASE WHEN id IS NULL THEN 'no_id' END,
               CASE WHEN description IS NULL THEN 'no_description' END,
               CASE WHEN reference_list IS NULL THEN 'no_references' END,
               CASE WHEN publisheddate IS NULL THEN 'no_published_date' END,
               CASE WHEN lastmodifieddate IS NULL THEN 'no_modified_date' END
           ]) AS reason, id, received_at
    FROM deliveries
)
SELECT DISTINCT * FROM checked WHERE reason IS NOT NULL
"""

FEED_METRIC_GAPS = f"""
WITH {DELIVERED_RECORDS_CTES}
SELECT {month("received_at")} AS received_month,
       CASE WHEN impact IS NULL THEN 'no_impact' WHEN metrics = 4 THEN 'scored'
            WHEN metrics > 0 THEN 'incomplete_v3'
            WHEN impact.basemetricv2.cvssv2.basescore IS NOT NULL THEN 'v2_only'
            ELSE 'no_metrics' END AS metric_state,
       count(DISTINCT delivery_id) AS delivery_count, count(DISTINCT id) AS id_count
FROM deliveries GROUP BY ALL
"""

"""DuckDB expressions and CTEs shared by the reference SQL in this package.

The reference SQL favors simplicity over performance, using unpartitioned windows and nested
loop joins. It is only intended to validate the Spark queries on small tables.
"""

CATALOG_COLUMNS = """
    id, description, reference_urls, published_date, lastmodified_date,
    attack_vector, attack_complexity, base_score, base_severity"""

FLAT_COLUMNS = """
    id, description, reference_urls, publisheddate, lastmodifieddate,
    attackvector, attackcomplexity, basescore, baseseverity"""


def parse_feed_time(expr: str) -> str:
    """Build SQL that parses a timestamp, yielding null unless it exactly matches the feed format."""
    parsed = f"try_strptime({expr}, '%Y-%m-%dT%H:%MZ')"
    return f"CASE WHEN strftime({parsed}, '%Y-%m-%dT%H:%MZ') = {expr} THEN {parsed} END"


def number(score: str) -> str:
    """Build SQL that converts a NaN score to null."""
    return f"CASE WHEN NOT isnan({score}) THEN {score} END"


def round_half_up(score: str, scale: int = 1) -> str:
    """Build SQL that casts a score's string form to an exact decimal and rounds it half-up."""
    return f"round(({number(score)})::VARCHAR::DECIMAL(38, 25), {scale})"


def score_aggregates(score: str) -> str:
    """Build SQL aggregates for the mean, minimum and maximum of the rounded scores."""
    tenths = f"({round_half_up(score)} * 10)::BIGINT"
    return f"""
        floor(sum({tenths}) / count({tenths}) + 0.5) / 10 AS avg_score,
        min({tenths}) / 10 AS min_score,
        max({tenths}) / 10 AS max_score"""


def month(timestamp: str) -> str:
    """Build SQL that truncates a timestamp to the first day of its month."""
    return f"date_trunc('month', {timestamp})::DATE"


CATALOG_CTE = (
    f"catalog AS (SELECT * REPLACE ({number('base_score')} AS base_score) FROM cves)"
)

TYPED_ROWS_CTES = f"""
typed AS (
    SELECT row_id, shard, loaded_at, id, description, reference_urls,
           {parse_feed_time("publisheddate")} AS published_date,
           {parse_feed_time("lastmodifieddate")} AS lastmodified_date,
           attackvector AS attack_vector, attackcomplexity AS attack_complexity,
           {number("basescore")} AS base_score, baseseverity AS base_severity
    FROM flat_records
),
loadable AS (
    SELECT * FROM typed
    WHERE id IS NOT NULL AND description IS NOT NULL
      AND published_date IS NOT NULL AND lastmodified_date IS NOT NULL
),
current_rows AS (
    SELECT * FROM loadable
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY lastmodified_date DESC, row_id DESC) = 1
)"""

DELIVERED_RECORDS_CTES = f"""
deliveries AS (
    SELECT *,
           cve.cve_data_meta.id AS id,
           cve.description.description_data[1].value AS description,
           cve."references".reference_data AS reference_list,
           (v3.basescore IS NOT NULL)::INT + (v3.baseseverity IS NOT NULL)::INT
             + (v3.attackvector IS NOT NULL)::INT + (v3.attackcomplexity IS NOT NULL)::INT
             AS metrics
    FROM (SELECT *, impact.basemetricv3.cvssv3 AS v3 FROM feed_items)
),
delivered AS (
    SELECT delivery_id, id, description,
           coalesce(list_aggr([r.url FOR r IN reference_list], 'string_agg', ';'), '')
             AS reference_urls,
           {parse_feed_time("publisheddate")} AS published_date,
           {parse_feed_time("lastmodifieddate")} AS lastmodified_date,
           CASE WHEN metrics = 4 THEN v3.attackvector END AS attack_vector,
           CASE WHEN metrics = 4 THEN v3.attackcomplexity END AS attack_complexity,
           CASE WHEN metrics = 4 THEN v3.basescore END AS base_score,
           CASE WHEN metrics = 4 THEN v3.baseseverity END AS base_severity
    FROM deliveries
    WHERE id IS NOT NULL AND description IS NOT NULL AND reference_list IS NOT NULL
      AND publisheddate IS NOT NULL AND lastmodifieddate IS NOT NULL
)"""


def build_form_match_ctes(table_name: str) -> str:
    """Build the ``forms``, ``matches`` and ``hits`` CTEs that run saved searches on a table."""

    def parse_date(expr: str) -> str:
        parsed = f"try_strptime({expr}, '%Y-%m-%d')"
        return f"CASE WHEN strftime({parsed}, '%Y-%m-%d') = {expr} THEN {parsed} END"

    def parse_score(expr: str) -> str:
        return f"CASE WHEN regexp_full_match({expr}, '[0-9]+([.][0-9]+)?') THEN {expr}::DOUBLE END"

    return f"""
forms AS (
    SELECT search_id, nullif(cve_id, '') AS cve_id, lower(nullif(keyword, '')) AS phrase,
           {parse_date("start_date")} AS earliest, {parse_date("end_date")} AS latest,
           {parse_score("start_score")} AS lowest, {parse_score("end_score")} AS highest,
           (coalesce(start_date, '') = '' OR earliest IS NOT NULL)
             AND (coalesce(end_date, '') = '' OR latest IS NOT NULL)
             AND (coalesce(start_score, '') = '' OR lowest IS NOT NULL)
             AND (coalesce(end_score, '') = '' OR highest IS NOT NULL) AS is_valid
    FROM search_forms
),
matches AS (
    SELECT search_id, phrase, r.* FROM forms, {table_name} r
    WHERE is_valid
      AND (cve_id IS NULL OR id = cve_id)
      AND (earliest IS NULL OR published_date >= earliest)
      AND (latest IS NULL OR published_date <= latest)
      AND (lowest IS NULL OR base_score >= lowest)
      AND (highest IS NULL OR base_score <= highest)
      AND (phrase IS NULL OR lower(description) LIKE '%' || phrase || '%')
),
hits AS (
    SELECT 0 AS tier, * FROM matches WHERE phrase IS NULL OR lower(description) LIKE phrase || '%'
    UNION ALL SELECT 1, * FROM matches WHERE lower(description) LIKE '%' || phrase
    UNION ALL SELECT 2, * FROM matches WHERE phrase IS NOT NULL
)"""


FETCH_CTES = """
fetches AS (
    SELECT *,
           CASE WHEN json_valid(body) THEN body::JSON END AS page,
           CASE WHEN page IS NULL THEN 'corrupt'
                WHEN json_type(page, '$.totalResults') IN ('BIGINT', 'UBIGINT')
                 AND json_type(page, '$.result.CVE_Items') = 'ARRAY' THEN 'ok'
                ELSE 'bad_envelope' END AS status,
           CASE WHEN status = 'ok' THEN (page ->> '$.totalResults')::BIGINT END AS total_results,
           CASE WHEN status = 'ok' THEN json_extract(page, '$.result.CVE_Items[*]') END AS items,
           len(items) AS item_count
    FROM feed_pages
),
page_items AS (
    SELECT fetch_id, run_id, fetched_at, unnest(items) AS item,
           (generate_subscripts(items, 1) - 1)::INT AS item_position
    FROM fetches
),
item_fields AS (
    SELECT fetch_id, run_id, item_position,
           item ->> '$.cve.CVE_data_meta.ID' AS id,
           item ->> '$.cve.description.description_data[0].value' AS description,
           json_type(item, '$.cve.references.reference_data') = 'ARRAY' AS has_references,
           json_extract_string(item, '$.cve.references.reference_data[*].url') AS urls,
           item ->> '$.publishedDate' AS publisheddate,
           item ->> '$.lastModifiedDate' AS lastmodifieddate,
           json_extract_string(
               json_extract(item, '$.impact.baseMetricV3.cvssV3'),
               ['attackVector', 'attackComplexity', 'baseScore', 'baseSeverity']
           ) AS metrics,
           CASE WHEN list_count(metrics) = 4 THEN metrics END AS v3
    FROM page_items
),
page_records AS (
    SELECT fetch_id, run_id, item_position, id, description,
           coalesce(list_aggr(urls, 'string_agg', ';'), '') AS reference_urls,
           publisheddate, lastmodifieddate, v3[1] AS attackvector, v3[2] AS attackcomplexity,
           v3[3]::DOUBLE AS basescore, v3[4] AS baseseverity
    FROM item_fields
    WHERE id IS NOT NULL AND description IS NOT NULL AND has_references
      AND publisheddate IS NOT NULL AND lastmodifieddate IS NOT NULL
)"""

SHARD_LINES_CTES = r"""
candidates AS (
    SELECT file_id, regexp_extract_all(file_text, '(?:"[^"]*"|[^"\r\n])+') AS lines
    FROM shard_files
    WHERE contains(file_name, '.csv') AND file_name NOT IN ('cves.csv', 'test.csv')
),
split_lines AS (
    SELECT file_id, line_number,
           [CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1)] AS fields
    FROM (
        SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_number
        FROM candidates
    )
),
headers AS (
    SELECT file_id, fields AS header FROM split_lines
    WHERE line_number = 1 AND list_contains(fields, 'id')
),
shard_rows AS (
    SELECT file_id, header, fields FROM headers JOIN split_lines USING (file_id)
    WHERE line_number > 1
)"""


def shard_field(column_name: str) -> str:
    """Build SQL that looks up a ``shard_rows`` field by header name, yielding null if empty."""
    return f"nullif(fields[list_position(header, '{column_name}')], '')"

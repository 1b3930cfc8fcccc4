"""DuckDB SQL equivalents of the queries in `flawdex.queries.shards`."""

from flawdex.queries.common_sql import (
    FLAT_COLUMNS,
    SHARD_LINES_CTES,
    TYPED_ROWS_CTES,
    number,
    shard_field,
)

_FLAT_RECORDS_SUBQUERY = (
    f"(SELECT * REPLACE ({number('basescore')} AS basescore) FROM flat_records)"
)
_UNSCORED_HEADER = (
    "['id', 'description', 'references', 'publishedDate', 'lastModifiedDate']"
)
_SCORED_HEADER = f"({_UNSCORED_HEADER} || ['attackVector', 'attackComplexity', 'baseScore', 'baseSeverity'])"


def _build_value_counts_sql(column: str) -> str:
    return f"""
SELECT {column}, count(*) AS row_count,
       row_number() OVER (ORDER BY count(*) DESC, {column}) AS row_num
FROM flat_records WHERE {column} IS NOT NULL GROUP BY {column}
"""


SHARDS_CONSOLIDATE = f"""
WITH {SHARD_LINES_CTES}
SELECT {shard_field("id")} AS id,
       {shard_field("description")} AS description,
       {shard_field("references")} AS reference_urls,
       {shard_field("publishedDate")} AS publisheddate,
       {shard_field("lastModifiedDate")} AS lastmodifieddate,
       {shard_field("attackVector")} AS attackvector,
       {shard_field("attackComplexity")} AS attackcomplexity,
       CASE WHEN regexp_full_match({shard_field("baseScore")}, '-?[0-9]+([.][0-9]+)?')
            THEN {shard_field("baseScore")}::DOUBLE END AS basescore,
       {shard_field("baseSeverity")} AS baseseverity
FROM shard_rows
"""

SHARD_FILE_INVENTORY = f"""
WITH {SHARD_LINES_CTES}
SELECT file_id, folder, file_name,
       CASE WHEN NOT contains(file_name, '.csv') THEN 'not_csv'
            WHEN file_name IN ('cves.csv', 'test.csv') THEN 'excluded'
            WHEN coalesce(trim(file_text, chr(10) || chr(13)), '') = '' THEN 'empty'
            WHEN header IS NULL THEN 'no_id' ELSE 'read' END AS status,
       CASE WHEN header = {_SCORED_HEADER} THEN 'wide' WHEN header = {_UNSCORED_HEADER} THEN 'narrow'
            WHEN list_sort(header) = list_sort({_SCORED_HEADER}) THEN 'reordered'
            WHEN header IS NOT NULL THEN 'other' END AS layout,
       CASE WHEN header IS NOT NULL
            THEN (SELECT count(*) FROM shard_rows r WHERE r.file_id = f.file_id) END AS record_count
FROM shard_files f LEFT JOIN headers USING (file_id)
"""

SHARD_SCHEMA_INFERENCE = f"""
WITH {SHARD_LINES_CTES},
header_columns AS (
    SELECT file_id, generate_subscripts(header, 1)::INT AS column_position,
           unnest(header) AS column_name
    FROM headers
),
cells AS (
    SELECT file_id, column_position, column_name, nullif(fields[column_position], '') AS cell
    FROM header_columns LEFT JOIN shard_rows USING (file_id)
)
SELECT file_id, column_position, column_name, count(cell) AS filled_count,
       CASE WHEN count(cell) = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(cell, '-?[0-9]+')) THEN 'integer'
            WHEN bool_and(regexp_full_match(cell, '-?[0-9]+([.][0-9]+)?')) THEN 'double'
            ELSE 'string' END AS inferred_type
FROM cells GROUP BY file_id, column_position, column_name
"""

SHARD_REDUNDANCY = f"""
WITH {TYPED_ROWS_CTES},
exclusive AS (SELECT id FROM flat_records GROUP BY id HAVING count(DISTINCT shard) = 1)
SELECT shard, count(*) AS row_count, count(DISTINCT id) AS id_count,
       count(DISTINCT id) FILTER (id IN (SELECT id FROM exclusive)) AS exclusive_ids,
       count(*) FILTER (row_id IN (SELECT row_id FROM current_rows)) AS current_rows
FROM flat_records GROUP BY shard
"""

RECORDS_PROFILE = f"""
WITH counts AS (
    SELECT count(*) AS row_count,
           [count(id), count(description), count(reference_urls), count(publisheddate),
            count(lastmodifieddate), count(attackvector), count(attackcomplexity),
            count(basescore), count(baseseverity)] AS filled,
           regexp_extract_all('{FLAT_COLUMNS}', '[a-z_]+') AS names
    FROM {_FLAT_RECORDS_SUBQUERY}
)
SELECT place::INT AS column_position, names[place + 1] AS column_name,
       CASE WHEN column_name = 'basescore' THEN 'double' ELSE 'string' END AS data_type,
       filled[place + 1] AS non_null_count, row_count
FROM counts, range(9) places(place)
"""

COUNTS_BY_COMPLEXITY = _build_value_counts_sql("attackcomplexity")

COUNTS_BY_SEVERITY = _build_value_counts_sql("baseseverity")

RECORDS_DENSE_INDEX = """
SELECT row_id, shard, id, row_number() OVER (ORDER BY shard, id NULLS LAST, row_id) - 1 AS row_index
FROM flat_records
"""

RECORDS_PREVIEW = f"""
SELECT row_number() OVER (ORDER BY id NULLS LAST, row_id) AS row_num, row_id, {FLAT_COLUMNS}
FROM {_FLAT_RECORDS_SUBQUERY} QUALIFY row_num <= 5
"""

RECORDS_REPEATED_IDS = f"""
WITH versions AS (SELECT DISTINCT {FLAT_COLUMNS} FROM {_FLAT_RECORDS_SUBQUERY}),
conflicts AS (
    SELECT id FROM versions WHERE lastmodifieddate IS NOT NULL
    GROUP BY id, lastmodifieddate HAVING count(*) > 1
)
SELECT id, count(*) AS row_count, count(DISTINCT shard) AS shard_count,
       (SELECT count(*) FROM versions WHERE id = r.id) AS version_count,
       count(DISTINCT lastmodifieddate) AS revision_count,
       (SELECT count(*) FROM conflicts WHERE id = r.id) AS conflict_count
FROM flat_records r WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""

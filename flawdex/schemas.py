"""Schemas for vulnerability records and the input tables.

A record has nine columns and three naming conventions: the feed's names in CSV headers, lowercase
in flat records (where dates are still strings), and snake case in the typed catalog.
"""

from typing import NamedTuple


class RecordField(NamedTuple):
    """The names of one record column at each pipeline stage."""

    csv: str
    flat: str
    catalog: str


RECORD_FIELDS = (
    RecordField("id", "id", "id"),
    RecordField("description", "description", "description"),
    RecordField("references", "reference_urls", "reference_urls"),
    RecordField("publishedDate", "publisheddate", "published_date"),
    RecordField("lastModifiedDate", "lastmodifieddate", "lastmodified_date"),
    RecordField("attackVector", "attackvector", "attack_vector"),
    RecordField("attackComplexity", "attackcomplexity", "attack_complexity"),
    RecordField("baseScore", "basescore", "base_score"),
    RecordField("baseSeverity", "baseseverity", "base_severity"),
)
CSV_COLUMNS = tuple(field.csv for field in RECORD_FIELDS)
FLAT_COLUMNS = tuple(field.flat for field in RECORD_FIELDS)
CATALOG_COLUMNS = tuple(field.catalog for field in RECORD_FIELDS)

# Lineage column in a stored catalog: the source flat record's row id, or null for other sources.
SOURCE_ROW_COLUMN = "source_row_id"

# Labels of the CVSS v3 metrics.
SEVERITIES = ("NONE", "LOW", "MEDIUM", "HIGH", "CRITICAL")
ATTACK_VECTORS = ("NETWORK", "ADJACENT_NETWORK", "LOCAL", "PHYSICAL")

# Regex for a well-formed record id.
RECORD_ID_PATTERN = "CVE-[0-9]{4}-[0-9]{4,}"

# The earliest publication date that the catalog covers.
MIN_PUBLICATION_DATE = "2019-01-01"

# Schema of one item in the JSON feed. Tables hold the same fields with lowercase names.
JSON_ITEM_SCHEMA = """
    cve STRUCT<
        CVE_data_meta STRUCT<ID STRING>,
        description STRUCT<description_data ARRAY<STRUCT<lang STRING, value STRING>>>,
        `references` STRUCT<reference_data ARRAY<STRUCT<url STRING, tags ARRAY<STRING>>>>>,
    impact STRUCT<
        baseMetricV3 STRUCT<cvssV3 STRUCT<
            baseScore DOUBLE, baseSeverity STRING, attackVector STRING, attackComplexity STRING>>,
        baseMetricV2 STRUCT<cvssV2 STRUCT<baseScore DOUBLE>>>,
    publishedDate STRING,
    lastModifiedDate STRING
"""
ITEM_SCHEMA = JSON_ITEM_SCHEMA.lower()

CSV_RECORD_SCHEMA = """
    id STRING, description STRING, `references` STRING,
    publishedDate STRING, lastModifiedDate STRING,
    attackVector STRING, attackComplexity STRING, baseScore DOUBLE, baseSeverity STRING
"""

FLAT_RECORD_SCHEMA = """
    id STRING, description STRING, reference_urls STRING,
    publisheddate STRING, lastmodifieddate STRING,
    attackvector STRING, attackcomplexity STRING, basescore DOUBLE, baseseverity STRING
"""

CATALOG_RECORD_SCHEMA = """
    id STRING, description STRING, reference_urls STRING,
    published_date TIMESTAMP_NTZ, lastmodified_date TIMESTAMP_NTZ,
    attack_vector STRING, attack_complexity STRING, base_score DOUBLE, base_severity STRING
"""

TABLE_SCHEMAS = {
    "feed_runs": """
        run_id BIGINT, start_index BIGINT, page_size INT, shard STRING, started_at TIMESTAMP_NTZ
    """,
    "feed_pages": """
        fetch_id BIGINT, run_id BIGINT, start_index BIGINT, attempt INT,
        fetched_at TIMESTAMP_NTZ, http_status INT, body STRING
    """,
    "feed_items": f"delivery_id BIGINT, received_at TIMESTAMP_NTZ, {ITEM_SCHEMA}",
    "shard_files": """
        file_id BIGINT, folder STRING, file_name STRING, modified_at TIMESTAMP_NTZ, file_text STRING
    """,
    "flat_records": f"row_id BIGINT, shard STRING, loaded_at TIMESTAMP_NTZ, {FLAT_RECORD_SCHEMA}",
    "cves": CATALOG_RECORD_SCHEMA,
    "search_forms": """
        search_id BIGINT, cve_id STRING, keyword STRING,
        start_date STRING, end_date STRING, start_score STRING, end_score STRING
    """,
    "page_requests": """
        request_id BIGINT, requested_at TIMESTAMP_NTZ, search_id BIGINT, page INT, per_page INT
    """,
    "detail_requests": "request_id BIGINT, requested_at TIMESTAMP_NTZ, cve_id STRING",
}

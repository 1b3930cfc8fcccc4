"""Builders for small synthetic test inputs."""

import json
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flawdex.schemas import TABLE_SCHEMAS

FEED_TIME = "2021-03-05T10:15Z"
CVSS_METRICS = ("NETWORK", "LOW", 9.8, "CRITICAL")


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Build a DataFrame from tuples or dicts. Missing fields default to null."""
    struct_type = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame with the named input table's schema. Keys may use the feed's casing."""
    return make_df(spark, TABLE_SCHEMAS[name], map(_lower_keys, rows))


def item(
    cve_id: str | None,
    descriptions: Sequence[str | None] | None = ("Overflow in parser",),
    urls: Sequence[str | None] | None = ("https://a.example/1",),
    published: str | None = FEED_TIME,
    modified: str | None = FEED_TIME,
    metrics: Sequence = CVSS_METRICS,
) -> dict:
    """Build a CVE feed item."""

    def to_entries(key: str, values: Sequence | None) -> list[dict] | None:
        return None if values is None else [{key: value} for value in values]

    cvss_v3 = dict(
        zip(("attackVector", "attackComplexity", "baseScore", "baseSeverity"), metrics)
    )
    return {
        "cve": {
            "CVE_data_meta": {"ID": cve_id},
            "description": {"description_data": to_entries("value", descriptions)},
            "references": {"reference_data": to_entries("url", urls)},
        },
        "impact": {"baseMetricV3": {"cvssV3": cvss_v3}},
        "publishedDate": published,
        "lastModifiedDate": modified,
    }


def make_page_body(total_results: int, items: list, indent: int | None = None) -> str:
    """Build the JSON body of a valid feed page."""
    return json.dumps(
        {"totalResults": total_results, "result": {"CVE_Items": items}}, indent=indent
    )


def make_flat_row(row_id: int, cve_id: str | None, **overrides) -> dict:
    """Build a flat record from valid defaults, with ``overrides`` applied."""
    defaults = {
        "description": "text",
        "publisheddate": FEED_TIME,
        "lastmodifieddate": FEED_TIME,
    }
    return {"row_id": row_id, "shard": "a.csv", "id": cve_id, **defaults, **overrides}


def values(df: DataFrame, *columns: str) -> list:
    """Collect a sorted list of values for one column, or of tuples for multiple columns."""
    rows = [tuple(row) for row in df.select(*columns).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return rows if len(columns) > 1 else [row[0] for row in rows]


def _lower_keys(value):
    if isinstance(value, dict):
        return {key.lower(): _lower_keys(child) for key, child in value.items()}
    return list(map(_lower_keys, value)) if isinstance(value, list) else value

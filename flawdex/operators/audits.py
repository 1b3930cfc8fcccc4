"""Catalog audits: data quality rules, source reconciliation and change detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    equal_null,
    explode,
    isnotnull,
    isnull,
    struct,
    when,
)

from flawdex.functions.columns import (
    count_non_null,
    digest,
    empty_to_null,
    true_condition_names,
    full_match,
)
from flawdex.functions.scores import nan_to_null, severity_band, tenths
from flawdex.functions.times import timestamp_literal
from flawdex.operators.records import latest_by_id, loadable
from flawdex.schemas import CATALOG_COLUMNS, MIN_PUBLICATION_DATE, RECORD_ID_PATTERN

_LABEL_COLUMNS = ("attack_vector", "attack_complexity", "base_severity")


def find_rule_violations(catalog: DataFrame) -> DataFrame:
    """Return one row per record and violated rule."""
    published = col("published_date")
    modified = col("lastmodified_date")
    rules = {
        "id_format": ~full_match("id", RECORD_ID_PATTERN),
        "no_description": empty_to_null("description").isNull(),
        "no_date": published.isNull() | modified.isNull(),
        "before_floor": published < timestamp_literal(MIN_PUBLICATION_DATE),
        "modified_before_published": modified < published,
        "incomplete_metrics": count_non_null(
            *_LABEL_COLUMNS, nan_to_null("base_score")
        ).between(1, 3),
        "severity_mismatch": col("base_severity") != severity_band("base_score"),
    }
    return catalog.select("id", explode(true_condition_names(rules)).alias("rule_name"))


def reconcile(catalog: DataFrame, source_records: DataFrame) -> DataFrame:
    """Return the id and status of each mismatch between the catalog and the latest source rows.

    Both sides are reduced to a content hash before the shuffle.
    """
    catalog_digests = catalog.select(
        "id",
        col("lastmodified_date").alias("catalog_modified"),
        _content_digest().alias("catalog_content"),
    )
    source_digests = loadable(source_records).select(
        "id", "lastmodified_date", "row_id", _content_digest().alias("source_content")
    )
    latest_source = latest_by_id(source_digests, ["row_id"]).withColumnRenamed(
        "lastmodified_date", "source_modified"
    )
    catalog_modified = col("catalog_modified")
    source_modified = col("source_modified")
    status = (
        when(isnull("catalog_content"), "not_loaded")
        .when(isnull("source_content"), "no_source")
        .when(
            catalog_modified.isNull() | (catalog_modified < source_modified),
            "catalog_behind",
        )
        .when(catalog_modified > source_modified, "catalog_ahead")
        .when(col("catalog_content") != col("source_content"), "content_differs")
    )
    return (
        catalog_digests.join(latest_source, "id", "full")
        .select("id", status.alias("status"), catalog_modified, source_modified)
        .filter(isnotnull("status"))
    )


def merge_actions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the post-merge records, each labeled 'inserted', 'updated' or 'kept'."""
    previous = before.select("id", struct("lastmodified_date").alias("earlier"))
    action = (
        when(isnull("earlier"), "inserted")
        .when(equal_null("earlier.lastmodified_date", "lastmodified_date"), "kept")
        .otherwise("updated")
    )
    return after.join(previous, "id", "left").select(
        *CATALOG_COLUMNS, action.alias("merge_action")
    )


def _content_digest() -> Column:
    text_columns = (
        empty_to_null(name)
        for name in ("description", "reference_urls", *_LABEL_COLUMNS)
    )
    published = col("published_date").cast("string")
    return digest(*text_columns, published, tenths("base_score"))

"""Flatten and validate nested feed items from decoded pages or a deliveries table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    get,
    isnotnull,
    isnull,
    when,
)

from flawdex.functions.addresses import join_urls
from flawdex.functions.columns import all_of, count_non_null, true_condition_names
from flawdex.functions.times import feed_time, month_of
from flawdex.schemas import MIN_PUBLICATION_DATE

ITEM_ID_PATH = "cve.cve_data_meta.id"

_REFERENCES_PATH = "cve.references.reference_data"
_CVSS_V3_PATH = "impact.basemetricv3.cvssv3"
_CVSS_V2_SCORE_PATH = "impact.basemetricv2.cvssv2.basescore"
_METRIC_FIELDS = ("attackvector", "attackcomplexity", "basescore", "baseseverity")


def flatten_items(items: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Flatten the items that have all required fields, keeping ``passthrough_columns``.

    The four CVSS v3 metrics are null unless all are present. There is no fallback to the v2 score.
    """
    has_all_metrics = _count_present_metrics() == len(_METRIC_FIELDS)
    return items.filter(
        all_of(~is_missing for is_missing in _missing_field_conditions().values())
    ).select(
        *passthrough_columns,
        col(ITEM_ID_PATH).alias("id"),
        _first_description().alias("description"),
        join_urls(col(f"{_REFERENCES_PATH}.url")).alias("reference_urls"),
        "publisheddate",
        "lastmodifieddate",
        *(
            when(has_all_metrics, col(f"{_CVSS_V3_PATH}.{name}")).alias(name)
            for name in _METRIC_FIELDS
        ),
    )


def rejected_items(items: DataFrame, check_dates: bool = False) -> DataFrame:
    """Return the items that `flatten_items` drops, with all columns and a ``reasons`` array.

    If ``check_dates`` is set, also include items whose dates are present but cannot be parsed.
    """
    reject_conditions = _missing_field_conditions()
    if check_dates:
        reject_conditions["bad_published_date"] = _is_malformed_date("publisheddate")
        reject_conditions["bad_modified_date"] = _is_malformed_date("lastmodifieddate")
    rejected = items.filter(
        ~all_of(~condition for condition in reject_conditions.values())
    )
    return rejected.withColumn("reasons", true_condition_names(reject_conditions))


def published_since(
    flat_records: DataFrame, min_date: str = MIN_PUBLICATION_DATE
) -> DataFrame:
    """Filter to flat records published on or after ``min_date``, comparing dates as strings."""
    return flat_records.filter(col("publisheddate") >= min_date)


def metric_completeness(deliveries: DataFrame) -> DataFrame:
    """Count deliveries and distinct ids by month received and metric completeness."""
    metric_count = _count_present_metrics()
    metric_state = (
        when(isnull("impact"), "no_impact")
        .when(metric_count == len(_METRIC_FIELDS), "scored")
        .when(metric_count > 0, "incomplete_v3")
        .when(isnotnull(_CVSS_V2_SCORE_PATH), "v2_only")
        .otherwise("no_metrics")
    )
    return (
        deliveries.select(
            "delivery_id",
            month_of("received_at").alias("received_month"),
            metric_state.alias("metric_state"),
            col(ITEM_ID_PATH).alias("id"),
        )
        .distinct()
        .groupBy("received_month", "metric_state")
        .agg(count("*").alias("delivery_count"), count_distinct("id").alias("id_count"))
    )


def _first_description() -> Column:
    return get(col("cve.description.description_data.value"), 0)


def _count_present_metrics() -> Column:
    return count_non_null(*(f"{_CVSS_V3_PATH}.{name}" for name in _METRIC_FIELDS))


def _missing_field_conditions() -> dict[str, Column]:
    return {
        "no_id": isnull(ITEM_ID_PATH),
        "no_description": _first_description().isNull(),
        "no_references": isnull(f"{_REFERENCES_PATH}.url"),
        "no_published_date": isnull("publisheddate"),
        "no_modified_date": isnull("lastmodifieddate"),
    }


def _is_malformed_date(date_column: str) -> Column:
    return isnotnull(date_column) & feed_time(date_column).isNull()

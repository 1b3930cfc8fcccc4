"""Convert flat records with string dates to typed records, deduplicated to the latest per id."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from flawdex.functions.columns import all_of
from flawdex.functions.scores import nan_to_null
from flawdex.functions.times import (
    TimestampLike,
    format_feed_time,
    feed_time,
    timestamp_literal,
)
from flawdex.operators.ordering import max_row_per_key
from flawdex.schemas import CATALOG_COLUMNS, RECORD_FIELDS, SOURCE_ROW_COLUMN

_REQUIRED_COLUMNS = ("id", "description", "published_date", "lastmodified_date")


def typed(flat_records: DataFrame) -> DataFrame:
    """Convert record columns to their catalog names and types; other columns pass through.

    Invalid feed timestamps and NaN scores become null.
    """
    converted = flat_records.withColumns(
        {
            "publisheddate": feed_time("publisheddate"),
            "lastmodifieddate": feed_time("lastmodifieddate"),
            "basescore": nan_to_null("basescore"),
        }
    )
    return converted.withColumnsRenamed(
        {field.flat: field.catalog for field in RECORD_FIELDS}
    )


def to_flat_records(records: DataFrame) -> DataFrame:
    """Convert to flat records with dates in the feed's format. This is the inverse of `typed`."""
    formatted_dates = {
        name: format_feed_time(name) for name in ("published_date", "lastmodified_date")
    }
    converted = normalize_nan_scores(records).withColumns(formatted_dates)
    return converted.withColumnsRenamed(
        {field.catalog: field.flat for field in RECORD_FIELDS}
    )


def normalize_nan_scores(records: DataFrame) -> DataFrame:
    """Replace NaN scores with null in typed records."""
    return records.withColumn("base_score", nan_to_null("base_score"))


def is_loadable() -> Column:
    """Return a predicate checking that a typed record has an id, a description and both dates."""
    return all_of(isnotnull(name) for name in _REQUIRED_COLUMNS)


def loadable(flat_records: DataFrame) -> DataFrame:
    """Return the typed records that are valid for loading into the catalog."""
    return typed(flat_records).filter(is_loadable())


def get_rejected_records(flat_records: DataFrame) -> DataFrame:
    """Return invalid rows, adding ``faults`` with each failed field's name, reason and value."""
    required_fields = {
        "id": col("id"),
        "description": col("description"),
        "publisheddate": feed_time("publisheddate"),
        "lastmodifieddate": feed_time("lastmodifieddate"),
    }

    def build_error(name: str) -> Column:
        reason = when(isnull(name), "missing").otherwise("malformed")
        return struct(
            lit(name).alias("field_name"),
            reason.alias("reason"),
            col(name).alias("raw_value"),
        )

    errors = array(
        *(
            when(value.isNull(), build_error(name))
            for name, value in required_fields.items()
        )
    )
    rejected = flat_records.filter(
        ~all_of(value.isNotNull() for value in required_fields.values())
    )
    return rejected.withColumn("faults", array_compact(errors))


def latest_by_id(records: DataFrame, tie_breakers: Sequence[str]) -> DataFrame:
    """Return the last-modified typed row per exact id; ties go to the highest ``tie_breakers``."""
    return max_row_per_key(records, ["id"], ["lastmodified_date", *tie_breakers])


def get_current_records(flat_records: DataFrame) -> DataFrame:
    """Return the latest loadable row for each id, with its ``source_row_id``.

    Ties go to the highest ``row_id``. Records read from CSV have none, so their ties go to the
    highest catalog column values. In both cases the result is independent of input order.
    """
    has_row_ids = "row_id" in flat_records.columns
    source_row_id = col("row_id") if has_row_ids else lit(None).cast("bigint")
    valid_records = loadable(flat_records).select(
        *CATALOG_COLUMNS, source_row_id.alias(SOURCE_ROW_COLUMN)
    )
    return latest_by_id(
        valid_records, [SOURCE_ROW_COLUMN] if has_row_ids else CATALOG_COLUMNS
    )


def get_records_as_of(flat_records: DataFrame, as_of: TimestampLike) -> DataFrame:
    """Return a point-in-time snapshot of the catalog at ``as_of``.

    ``was_stale`` flags ids for which a newer revision existed at that time but was loaded later.
    """
    is_loaded = col("loaded_at") <= timestamp_literal(as_of)
    sort_key = when(is_loaded, struct("lastmodified_date", "row_id"))
    return (
        loadable(flat_records)
        .filter(col("lastmodified_date") <= timestamp_literal(as_of))
        .groupBy("id")
        .agg(
            max_by(struct(*CATALOG_COLUMNS), sort_key).alias("known"),
            F.max("lastmodified_date").alias("newest"),
        )
        .filter(isnotnull("known"))
        .select(
            "known.*",
            (col("newest") > col("known.lastmodified_date")).alias("was_stale"),
        )
    )

"""Record revision history, built from the flattened feed rows.

A revision is identified by its id and modification time. Duplicates are resolved by keeping the
last row delivered. Rows without an id or a valid modification time are dropped.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    date_sub,
    equal_null,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    lead,
    lit,
    nullif,
    sequence,
    size,
    when,
    zeroifnull,
)

from flawdex.functions.addresses import distinct_pieces
from flawdex.functions.columns import digest, null_to_not_available
from flawdex.functions.times import day_of, minutes_between, month_of
from flawdex.operators.ordering import max_row_per_key, with_adjacent_rows
from flawdex.operators.records import typed
from flawdex.operators.skew import find_hot_keys
from flawdex.schemas import CATALOG_COLUMNS

REVISION_KEY = ["lastmodified_date", "id"]

_MINUTES_PER_DAY = 24 * 60

# Sentinel delay for records that were never scored. Unlike null, it works as a join key.
_NEVER_SCORED = -1


def history(flat_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of numbered revisions, accounting for late-arriving rows."""
    value_columns = [name for name in CATALOG_COLUMNS if name not in REVISION_KEY]
    revisions = _with_previous_revision(typed(flat_df), value_columns)
    return revisions.select(
        *CATALOG_COLUMNS,
        col("position").alias("revision_number"),
        col("lastmodified_date").alias("valid_from"),
        col("next_time").alias("valid_to"),
        isnull("next_time").alias("is_current"),
    )


def change_log(flat_df: DataFrame) -> DataFrame:
    """Return a diff for each revision that changed the description, score or reference URLs."""
    records = typed(flat_df).withColumn("wording", digest("description"))
    old_urls = distinct_pieces("previous.reference_urls")
    new_urls = distinct_pieces("reference_urls")
    return (
        _with_previous_revision(records, ["wording", "base_score", "reference_urls"])
        .filter(isnotnull("previous"))
        .select(
            "id",
            col("lastmodified_date").alias("modified_at"),
            (col("wording") != col("previous.wording")).alias("description_changed"),
            col("previous.base_score").alias("old_score"),
            col("base_score").alias("new_score"),
            size(array_except(new_urls, old_urls))
            .cast("bigint")
            .alias("references_added"),
            size(array_except(old_urls, new_urls))
            .cast("bigint")
            .alias("references_removed"),
        )
        .filter(
            col("description_changed")
            | ~equal_null("old_score", "new_score")
            | (col("references_added") > 0)
            | (col("references_removed") > 0)
        )
    )


def severity_moves(flat_df: DataFrame) -> DataFrame:
    """Count severity transitions between consecutive revisions, with the average score change."""
    records = typed(flat_df).withColumn(
        "severity", null_to_not_available("base_severity")
    )
    return (
        _with_previous_revision(records, ["severity", "base_score"])
        .filter(col("previous.severity") != col("severity"))
        .groupBy(
            col("previous.severity").alias("from_severity"),
            col("severity").alias("to_severity"),
        )
        .agg(
            F.count("*").alias("transition_count"),
            count_distinct("id").alias("id_count"),
            avg(col("base_score") - col("previous.base_score")).alias(
                "avg_score_change"
            ),
        )
    )


def daily_backlog(flat_df: DataFrame) -> DataFrame:
    """Return end-of-day counts of known ids and unscored ids.

    Revisions are aggregated into daily deltas, so the running sum processes one row per day.
    """
    records = typed(flat_df).withColumn("unscored", isnull("base_score").cast("int"))
    daily_deltas = (
        _with_previous_revision(records, ["unscored"])
        .groupBy(day_of("lastmodified_date").alias("day"))
        .agg(
            count_if(isnull("previous")).alias("known"),
            F.sum(col("unscored") - zeroifnull("previous.unscored")).alias("unscored"),
        )
    )
    day_window = Window.orderBy("day")
    last_unchanged_day = coalesce(date_sub(lead("day").over(day_window), 1), "day")
    counts = daily_deltas.select(
        sequence("day", last_unchanged_day).alias("days"),
        F.sum("known").over(day_window).alias("known_count"),
        F.sum("unscored").over(day_window).alias("unscored_count"),
    )
    return counts.select(
        explode("days").alias("state_day"), "known_count", "unscored_count"
    )


def scoring_delay_quantiles(flat_df: DataFrame) -> DataFrame:
    """Compute the exact median, p90 and maximum scoring delay per publication month.

    To avoid sorting a whole month, a histogram of delays in days locates the bucket containing each
    percentile. Only that bucket's per-minute counts (at most 1,440 rows) are then sorted.
    """
    per_minute = _scoring_delay_histogram(flat_df).withColumn(
        "days", floor(col("wait") / _MINUTES_PER_DAY)
    )
    delay = nullif("wait", lit(_NEVER_SCORED))
    scored_records = when(delay.isNull(), 0).otherwise(col("records"))

    month_window = Window.partitionBy("published_month")
    per_day = per_minute.groupBy("published_month", "days").agg(
        F.sum(scored_records).alias("in_day"),
        F.sum(F.sum(scored_records))
        .over(month_window.orderBy("days"))
        .alias("through_day"),
        F.sum(F.sum("records")).over(month_window).alias("record_count"),
        F.sum(F.sum(scored_records)).over(month_window).alias("scored_count"),
        F.max(F.max(delay)).over(month_window).alias("longest"),
    )
    count_before_day = col("through_day") - col("in_day")

    def reaches_percentile(count: Column, percent: int) -> Column:
        return count * 100 >= col("scored_count") * percent

    def contains_percentile(percent: int) -> Column:
        return reaches_percentile(col("through_day"), percent) & ~reaches_percentile(
            count_before_day, percent
        )

    percentile_days = per_day.filter(
        contains_percentile(50) | contains_percentile(90) | (col("scored_count") == 0)
    )
    day_window = Window.partitionBy("published_month", "days").orderBy("wait")
    return (
        per_minute.join(percentile_days, ["published_month", "days"])
        .withColumn("so_far", count_before_day + F.sum(scored_records).over(day_window))
        .groupBy("published_month", "record_count", "scored_count")
        .agg(
            F.min(when(reaches_percentile(col("so_far"), 50), delay)).alias(
                "median_minutes"
            ),
            F.min(when(reaches_percentile(col("so_far"), 90), delay)).alias(
                "p90_minutes"
            ),
            F.max("longest").alias("max_minutes"),
        )
    )


def _scoring_delay_histogram(flat_df: DataFrame) -> DataFrame:
    """Count records by publication month and ``wait`` (delay in minutes, or `_NEVER_SCORED`)."""
    dated_records = typed(flat_df).dropna(
        subset=["id", "published_date", "lastmodified_date"]
    )
    per_id = dated_records.groupBy("id").agg(
        F.min("published_date").alias("published"),
        F.min(when(isnotnull("base_score"), col("lastmodified_date"))).alias("scored"),
    )
    delay_minutes = greatest(minutes_between("published", "scored"), lit(0))
    return per_id.groupBy(
        month_of("published").alias("published_month"),
        when(isnull("scored"), _NEVER_SCORED).otherwise(delay_minutes).alias("wait"),
    ).agg(F.count("*").alias("records"))


def _with_previous_revision(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate revisions and return the current and previous values of ``columns``."""
    valid_rows = records.dropna(subset=REVISION_KEY).select(
        *REVISION_KEY, "row_id", *columns
    )
    revisions = max_row_per_key(valid_rows, REVISION_KEY, ["row_id"])
    hot_keys = find_hot_keys(records, "id")
    return with_adjacent_rows(revisions, "id", "lastmodified_date", columns, hot_keys)

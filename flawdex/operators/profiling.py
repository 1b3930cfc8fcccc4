"""Profile the combined flat records before rows and ids are deduplicated."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    inline,
    isnotnull,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from flawdex.functions.columns import digest, null_to_not_available
from flawdex.functions.scores import nan_to_null
from flawdex.functions.times import day_of
from flawdex.operators.ordering import top_n_rows, group_by_text, number_rows
from flawdex.operators.records import is_loadable, typed
from flawdex.schemas import FLAT_COLUMNS


def profile(df: DataFrame) -> DataFrame:
    """Return each column's position, name, type and count of non-null, non-NaN values."""

    def profile_column(position: int, name: str, data_type: str) -> Column:
        value = nan_to_null(name) if data_type in ("float", "double") else name
        return struct(
            lit(position).alias("column_position"),
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            F.count(value).alias("non_null_count"),
        )

    column_stats = array(
        *(
            profile_column(position, *column)
            for position, column in enumerate(df.dtypes)
        )
    )
    totals = df.agg(column_stats.alias("columns"), F.count("*").alias("row_count"))
    return totals.select(inline("columns"), "row_count")


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Count rows per non-null value, with ``row_num`` ranking the most frequent first.

    The counts are ranked in a single task, so use this only for low-cardinality columns.
    """
    counts = (
        df.filter(isnotnull(column))
        .groupBy(column)
        .agg(F.count("*").alias("row_count"))
    )
    row_num = row_number().over(Window.orderBy(desc("row_count"), column))
    return counts.withColumn("row_num", row_num.cast("bigint"))


def field_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per non-null value for several string columns in a single pass."""
    return (
        df.unpivot([], list(columns), "field_name", "field_value")
        .filter(isnotnull("field_value"))
        .groupBy("field_name", "field_value")
        .agg(F.count("*").alias("row_count"))
    )


def daily_changes(
    flat_records: DataFrame, late_threshold: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Compute row count, late-arrival count and maximum score per modification day and severity."""
    is_late = col("loaded_at") - col("lastmodified_date") > lit(late_threshold)
    return (
        typed(flat_records)
        .filter(isnotnull("lastmodified_date"))
        .groupBy(
            day_of("lastmodified_date").alias("modified_day"),
            null_to_not_available("base_severity").alias("severity"),
        )
        .agg(
            F.count("*").alias("row_count"),
            count_if(is_late).alias("late_count"),
            F.max("base_score").alias("max_score"),
        )
    )


def preview(flat_records: DataFrame, count: int = 5) -> DataFrame:
    """Return the first ``count`` rows, sorted by id and then by arrival order."""
    normalized = flat_records.select("row_id", *FLAT_COLUMNS).withColumn(
        "basescore", nan_to_null("basescore")
    )
    return top_n_rows(normalized, [asc_nulls_last("id"), "row_id"], count)


def with_row_index(flat_records: DataFrame) -> DataFrame:
    """Add a consecutive, 0-based ``row_index``, ordered by shard, id and arrival."""
    numbered = number_rows(flat_records, ["shard", asc_nulls_last("id"), "row_id"])
    return numbered.select(
        *flat_records.columns, (col("row_num") - 1).alias("row_index")
    )


def repeated_ids(flat_records: DataFrame) -> DataFrame:
    """Count the versions, revisions and conflicts of each duplicated id.

    A version is a distinct record, a revision is a distinct ``lastmodifieddate`` string, and a
    conflict is a revision with more than one version.
    """
    normalized = flat_records.filter(isnotnull("id")).withColumn(
        "basescore", nan_to_null("basescore")
    )
    version_counts = (
        normalized.groupBy("id", "lastmodifieddate")
        .agg(count_distinct(digest(*FLAT_COLUMNS)).alias("versions"))
        .groupBy("id")
        .agg(
            F.sum("versions").alias("version_count"),
            F.count("lastmodifieddate").alias("revision_count"),
            F.count(when(col("versions") > 1, col("lastmodifieddate"))).alias(
                "conflict_count"
            ),
        )
    )
    row_counts = normalized.groupBy("id").agg(
        F.count("*").alias("row_count"), count_distinct("shard").alias("shard_count")
    )
    return row_counts.filter(col("row_count") > 1).join(version_counts, "id")


def shard_overlap(flat_records: DataFrame) -> DataFrame:
    """Count each shard's rows, distinct ids, ids found in no other shard, and current rows."""
    sort_key = when(is_loadable(), struct("lastmodified_date", "row_id"))
    candidates = (
        typed(flat_records)
        .filter(isnotnull("id"))
        .select("id", "shard", sort_key.alias("rank"))
    )
    shards_by_id = group_by_text(candidates, "id").agg(
        when(F.min("shard") == F.max("shard"), F.min("shard")).alias("only_shard"),
        max_by("shard", "rank").alias("current_shard"),
    )
    # An id exclusive to one shard cannot have its current row in another.
    shard_contributions = shards_by_id.groupBy(
        coalesce("only_shard", "current_shard").alias("shard")
    ).agg(
        F.count("only_shard").alias("exclusive_ids"),
        F.count("current_shard").alias("current_rows"),
    )
    shard_sizes = flat_records.groupBy("shard").agg(
        F.count("*").alias("row_count"), count_distinct("id").alias("id_count")
    )
    return shard_sizes.join(shard_contributions, "shard", "left").fillna(
        0, ["exclusive_ids", "current_rows"]
    )

"""Catalog aggregations by month and by metric."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, grouping_id, isnotnull, lag, when

from flawdex.functions.columns import null_to_not_available
from flawdex.functions.scores import nan_to_null, score_statistics
from flawdex.functions.times import month_of

_METRICS = ("attack_vector", "attack_complexity", "base_severity")


def compute_severity_trend(catalog: DataFrame) -> DataFrame:
    """Count records by publication month and severity, with share, monthly change and running total."""
    counts = (
        catalog.filter(isnotnull("published_date"))
        .groupBy(
            month_of("published_date").alias("published_month"),
            null_to_not_available("base_severity").alias("severity"),
        )
        .agg(F.count("*").alias("record_count"))
    )
    count = col("record_count")
    severity_window = Window.partitionBy("severity").orderBy("published_month")
    month = col("published_month")
    is_consecutive_month = lag(month).over(severity_window) == add_months(month, -1)
    previous_count = when(
        is_consecutive_month, lag(count).over(severity_window)
    ).otherwise(0)
    return counts.withColumns(
        {
            "month_share": count / F.sum(count).over(Window.partitionBy(month)),
            "count_change": count - previous_count,
            "running_count": F.sum(count).over(severity_window),
        }
    )


def build_metric_cube(catalog: DataFrame) -> DataFrame:
    """Compute counts and score statistics for all groupings of vector, complexity and severity.

    The cube expands each row eightfold, so the input is pre-aggregated by metric values and score.
    """
    counts = catalog.groupBy(
        *(null_to_not_available(name).alias(name) for name in _METRICS),
        nan_to_null("base_score").alias("score"),
    ).agg(F.count("*").alias("records"))
    record_count = col("records")
    cube = counts.cube(*_METRICS).agg(
        grouping_id().cast("int").alias("subtotal_level"),
        F.sum(record_count).alias("record_count"),
        F.sum(when(isnotnull("score"), record_count).otherwise(0)).alias(
            "scored_count"
        ),
        *score_statistics("score", record_count),
    )
    other_columns = [name for name in cube.columns if name != "subtotal_level"]
    return cube.select("subtotal_level", *other_columns).fillna("ALL", list(_METRICS))

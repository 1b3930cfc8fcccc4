"""Expressions for score cleaning, rounding, exact statistics and display labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, isnan, isnotnull, rint, when

from flawdex.functions.columns import (
    ColumnOrName,
    as_column,
    null_to_not_available,
    integer_divide,
)

# Required format for scores in search input.
SCORE_INPUT_PATTERN = r"[0-9]+(?:\.[0-9]+)?"


def nan_to_null(score: ColumnOrName) -> Column:
    """Replace NaN with null, since Spark orders NaN above every other value."""
    return when(~isnan(score), as_column(score))


def round_score(score: ColumnOrName, digits: int = 1) -> Column:
    """Round the score's decimal representation half-up (7.35 to 7.4). NaN becomes null."""
    return F.round(nan_to_null(score), digits)


def tenths(score: ColumnOrName) -> Column:
    """Convert the rounded score to integer tenths, so sums are exact and order-independent."""
    return rint(round_score(score) * 10).cast("bigint")


def mean_of_tenths(total: Column, count: Column) -> Column:
    """Return the mean of ``count`` scores summing to ``total`` tenths, rounded half-up."""
    return when(count > 0, integer_divide(2 * total + count, 2 * count) / 10)


def score_statistics(score: ColumnOrName, weight: Column | int = 1) -> list[Column]:
    """Return ``avg_score``, ``min_score`` and ``max_score`` aggregates over rounded scores.

    The mean is weighted by ``weight``. Missing scores are ignored, and all three aggregates are
    null if there are no scores.
    """
    valid_score = nan_to_null(score)
    weighted_sum = F.sum(tenths(score) * weight)
    total_weight = F.sum(when(valid_score.isNotNull(), weight))
    return [
        mean_of_tenths(weighted_sum, total_weight).alias("avg_score"),
        F.round(F.min(valid_score), 1).alias("min_score"),
        F.round(F.max(valid_score), 1).alias("max_score"),
    ]


def severity_band(score: ColumnOrName) -> Column:
    """Map an unrounded score to its CVSS v3 severity rating."""
    score = nan_to_null(score)
    return (
        when(score == 0, "NONE")
        .when(score < 4, "LOW")
        .when(score < 7, "MEDIUM")
        .when(score < 9, "HIGH")
        .when(score >= 9, "CRITICAL")
    )


def metric_label(value: ColumnOrName, severity: ColumnOrName) -> Column:
    """Format a metric for display, using 'N/A' if the metric or the severity is null."""
    return null_to_not_available(
        when(isnotnull(severity), as_column(value).cast("string"))
    )


def list_score_label(score: ColumnOrName, severity: ColumnOrName) -> Column:
    """Format a score for result lists, rounding half-up (7.25 to '7.3')."""
    return metric_label(round_score(score), severity)


def detail_score_label(score: ColumnOrName, severity: ColumnOrName) -> Column:
    """Format a score for the detail view as a 32-bit float rounded half-even (7.25 to '7.2')."""
    return metric_label(
        bround(nan_to_null(score).cast("float").cast("double"), 1), severity
    )

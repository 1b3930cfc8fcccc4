"""Queries that return estimates: sketches, approximate counts and model predictions."""

from pyspark.sql import DataFrame, SparkSession

from flawdex.models.predictors import (
    ATTACK_VECTOR,
    BASE_SCORE,
    SEVERITY,
    Predictor,
    Target,
)
from flawdex.models.topics import discover_topics
from flawdex.operators import estimates
from flawdex.sources.inputs import read_table
from flawdex.sources.stored import StoredTable
from flawdex.sources.workspace import new_temp_path


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct ID and URL counts by month, year and overall from monthly sketches."""
    sketch_table = StoredTable(spark, new_temp_path(spark, "sketches"))
    sketch_table.replace(
        estimates.monthly_sketches(read_table(spark, data_dir, "flat_records"))
    )
    return estimates.distinct_counts(sketch_table.read())


def approx_update_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate publication-to-last-update lag quantiles, to size the refresh lookback window."""
    return estimates.update_lag_quantiles(read_table(spark, data_dir, "cves"))


def approx_search_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the match count for each saved search, without ranking or statistics."""
    forms_df = read_table(spark, data_dir, "search_forms")
    return estimates.count_matches(forms_df, read_table(spark, data_dir, "cves"))


def predict_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the severity of every record outside the training set."""
    return _get_predictions(spark, data_dir, SEVERITY, "severity")


def predict_base_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the base score of every record outside the training set."""
    return _get_predictions(spark, data_dir, BASE_SCORE, "score")


def predict_attack_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the attack vector of every record outside the training set."""
    return _get_predictions(spark, data_dir, ATTACK_VECTOR, "vector")


def description_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model on the descriptions and return each record's topic and its keywords."""
    catalog_df = read_table(spark, data_dir, "cves")
    return discover_topics(catalog_df).assign(catalog_df)


def _get_predictions(
    spark: SparkSession, data_dir: str, target: Target, name: str
) -> DataFrame:
    predictor = Predictor(spark, new_temp_path(spark, f"{name}-model"), target)
    predictor.train(read_table(spark, data_dir, "cves"))
    return predictor.predictions.read().toDF(
        "id", f"actual_{name}", f"predicted_{name}"
    )

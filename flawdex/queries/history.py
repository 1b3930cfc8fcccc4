"""Queries on the revision history of catalog records."""

from pyspark.sql import DataFrame, SparkSession

from flawdex.operators import revisions
from flawdex.sources.inputs import read_table
from flawdex.sources.stored import StoredTable
from flawdex.sources.workspace import new_temp_path


def catalog_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history table and return each revision's validity period and metrics."""
    history_table = StoredTable(spark, new_temp_path(spark, "history"))
    history_table.replace(
        revisions.history(read_table(spark, data_dir, "flat_records"))
    )
    return history_table.read().select(
        "id",
        "revision_number",
        "valid_from",
        "valid_to",
        "is_current",
        "base_score",
        "base_severity",
        "attack_vector",
    )


def catalog_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return description, score and reference URL changes between consecutive revisions."""
    return revisions.change_log(read_table(spark, data_dir, "flat_records"))


def severity_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize severity transitions between consecutive revisions."""
    return revisions.severity_moves(read_table(spark, data_dir, "flat_records"))


def unscored_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of unscored records, which score-filtered searches never match."""
    return revisions.daily_backlog(read_table(spark, data_dir, "flat_records"))


def time_to_first_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quantiles of the delay from publication to first score, by publication month."""
    return revisions.scoring_delay_quantiles(
        read_table(spark, data_dir, "flat_records")
    )

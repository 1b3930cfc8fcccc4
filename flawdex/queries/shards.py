"""Queries on CSV shards and on the flat records consolidated from them."""

from pyspark.sql import DataFrame, SparkSession

from flawdex.operators import profiling, shards
from flawdex.plans.consolidate import consolidate
from flawdex.schemas import FLAT_COLUMNS
from flawdex.sources.inputs import read_table
from flawdex.sources.workspace import new_temp_path


def shards_consolidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate all shards into one CSV dataset and read its records back."""
    shard_files = read_table(spark, data_dir, "shard_files")
    return consolidate(spark, shard_files, new_temp_path(spark, "combined")).records()


def shard_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files a consolidation would read or skip, with each shard's layout and row count."""
    return shards.build_file_inventory(read_table(spark, data_dir, "shard_files"))


def shard_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each shard's column types to detect schema drift between shards."""
    return shards.infer_types(read_table(spark, data_dir, "shard_files"))


def shard_redundancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each shard's exclusive ids and current rows to identify redundant shards."""
    return profiling.shard_overlap(read_table(spark, data_dir, "flat_records"))


def records_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position, name, type and non-null count of the nine record columns."""
    return profiling.profile(
        read_table(spark, data_dir, "flat_records").select(*FLAT_COLUMNS)
    )


def counts_by_complexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flat records per attack complexity, ranked by frequency."""
    return profiling.value_counts(
        read_table(spark, data_dir, "flat_records"), "attackcomplexity"
    )


def counts_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flat records per severity, ranked by frequency."""
    return profiling.value_counts(
        read_table(spark, data_dir, "flat_records"), "baseseverity"
    )


def records_dense_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each flat record a zero-based index that is contiguous across shards."""
    flat_records = read_table(spark, data_dir, "flat_records")
    return profiling.with_row_index(flat_records.select("row_id", "shard", "id"))


def records_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five flat records in a deterministic order."""
    return profiling.preview(read_table(spark, data_dir, "flat_records"))


def records_repeated_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile repeated ids to distinguish exact duplicates, revisions and conflicts."""
    return profiling.repeated_ids(read_table(spark, data_dir, "flat_records"))

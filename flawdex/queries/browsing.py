"""Queries for the home page and the detail view."""

from pyspark.sql import DataFrame, SparkSession

from flawdex.operators import details, lists
from flawdex.sources.inputs import read_table


def home_most_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recently published records."""
    return lists.most_recent(read_table(spark, data_dir, "cves"))


def home_most_critical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-scoring recent records."""
    return lists.most_critical(read_table(spark, data_dir, "cves")).drop(
        "published_date"
    )


def monthly_most_critical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-scoring records per publication month and attack vector."""
    return lists.most_critical_per_month(read_table(spark, data_dir, "cves"))


def rolling_most_critical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most critical records for each day over a rolling 30-day window."""
    return lists.most_critical_per_day(read_table(spark, data_dir, "cves"))


def record_detail(
    spark: SparkSession, data_dir: str, cve_id: str = "CVE-2019-4000001"
) -> DataFrame:
    """Return a record's detail view, with one row per reference URL."""
    return details.detail(read_table(spark, data_dir, "cves"), cve_id)


def detail_batch_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each logged lookup to the record's display values or a not-found marker."""
    requests = read_table(spark, data_dir, "detail_requests")
    return details.resolve_lookups(requests, read_table(spark, data_dir, "cves"))


def lookup_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lookups that fail only because of case or padding, with the intended record."""
    requests = read_table(spark, data_dir, "detail_requests")
    return details.near_misses(requests, read_table(spark, data_dir, "cves"))


def lookup_snapshot_drift(
    spark: SparkSession, data_dir: str, snapshot_at: str = "2021-03-06"
) -> DataFrame:
    """Replay each lookup against the catalog as of its request time and compare with a snapshot."""
    requests = read_table(spark, data_dir, "detail_requests")
    flat_records = read_table(spark, data_dir, "flat_records")
    return details.snapshot_drift(requests, flat_records, snapshot_at)


def most_viewed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most viewed records for each day."""
    requests = read_table(spark, data_dir, "detail_requests")
    return details.most_viewed(requests, read_table(spark, data_dir, "cves"))

"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from flawdex.sources.inputs import read_table, stream_table
from flawdex.sources.workspace import new_temp_path
from flawdex.streaming.feed import DistinctRevisions, PageIngest, RunProgress
from flawdex.streaming.records import (
    CatalogUpdates,
    DailyChanges,
    HomeLists,
    ShardConsolidation,
)
from flawdex.streaming.searches import LookupMisses, SearchAlerts


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest feed pages and return the flat records from every successful fetch."""
    job = PageIngest(spark, new_temp_path(spark, "page-ingest"))
    job.catch_up(stream_table(spark, data_dir, "feed_pages"))
    return job.records.read()


def stream_run_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each download run's completed page count, failed fetch count and next offset."""
    runs = read_table(spark, data_dir, "feed_runs")
    job = RunProgress(spark, new_temp_path(spark, "run-progress"), runs)
    job.catch_up(stream_table(spark, data_dir, "feed_pages"))
    return job.progress.read().drop("revision")


def stream_distinct_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate feed items, keeping one delivery per revision."""
    job = DistinctRevisions(spark, new_temp_path(spark, "revisions"))
    job.catch_up(stream_table(spark, data_dir, "feed_items"))
    return job.revisions.read().select("id", "lastmodified_date", "delivery_id")


def stream_shard_consolidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate incoming shards and return row counts by attack complexity and by severity."""
    job = ShardConsolidation(spark, new_temp_path(spark, "combined"))
    job.catch_up(stream_table(spark, data_dir, "shard_files"))
    return job.combined.counts.read()


def stream_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming flat records into a stored copy of the catalog and return it."""
    job = CatalogUpdates(spark, new_temp_path(spark, "catalog-updates"))
    job.store.catalog.replace(read_table(spark, data_dir, "cves"))
    job.catch_up(stream_table(spark, data_dir, "flat_records"))
    return job.store.catalog.read()


def stream_daily_severity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming changes and late arrivals by modification date and severity."""
    job = DailyChanges(spark, new_temp_path(spark, "daily-changes"))
    job.catch_up(stream_table(spark, data_dir, "flat_records"))
    return job.counts.read()


def stream_home_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the most-recent and most-critical lists from the latest record for each id."""
    job = HomeLists(spark, new_temp_path(spark, "home-lists"))
    job.catch_up(stream_table(spark, data_dir, "flat_records"))
    return job.lists.read()


def stream_search_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per saved search and matching id in the incoming flat records."""
    forms = read_table(spark, data_dir, "search_forms")
    job = SearchAlerts(spark, new_temp_path(spark, "alerts"), forms)
    job.catch_up(stream_table(spark, data_dir, "flat_records"))
    return job.alerts.read().drop("key_bucket")


def stream_lookup_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly lookup misses, which can indicate a stale catalog."""
    catalog = read_table(spark, data_dir, "cves")
    job = LookupMisses(spark, new_temp_path(spark, "lookup-misses"), catalog)
    job.catch_up(stream_table(spark, data_dir, "detail_requests"))
    return job.counts.read()

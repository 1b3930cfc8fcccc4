"""Queries on feed pages, download runs and items."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, isnotnull

from flawdex.operators import items, pages, runs
from flawdex.operators.records import typed
from flawdex.plans.chain import build_catalog
from flawdex.plans.ingest import Ingest
from flawdex.plans.refresh import refresh
from flawdex.schemas import CATALOG_COLUMNS, CSV_RECORD_SCHEMA, FLAT_COLUMNS
from flawdex.sources.csv_files import read_csv
from flawdex.sources.inputs import read_table
from flawdex.sources.stored import Quarantine
from flawdex.sources.workspace import checkpoint, new_temp_path


def feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each run up to its first failed page and read the flat records from the CSV shard."""
    job = Ingest(spark, new_temp_path(spark, "ingest"))
    job.start(*_read_runs_and_fetches(spark, data_dir))
    return job.records().select("run_id", *FLAT_COLUMNS)


def feed_ingest_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the first fetch attempts, resume with the retries and return the ingested pages."""
    runs_df, fetches_df = _read_runs_and_fetches(spark, data_dir)
    job = Ingest(spark, new_temp_path(spark, "resumed-ingest"))
    job.start(runs_df, fetches_df, attempt="first")
    job.resume(fetches_df)
    return job.pages_with_record_counts()


def feed_to_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalog from the raw feed pages by running ingest, consolidation and load."""
    catalog = build_catalog(
        *_read_runs_and_fetches(spark, data_dir), new_temp_path(spark, "chain")
    )
    return catalog.read().select(*CATALOG_COLUMNS)


def combined_csv_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per ID in a plain combined CSV after the first attempts and after a rerun."""
    destination = new_temp_path(spark, "refresh")
    shards_path = f"{destination}/shards"
    combined_path = f"{destination}/combined"

    def refresh_and_count(attempt: runs.Attempt, count_column: str) -> DataFrame:
        refresh(
            *_read_runs_and_fetches(spark, data_dir),
            shards_path,
            combined_path,
            attempt,
        )
        records_df = read_csv(spark, combined_path, CSV_RECORD_SCHEMA).filter(
            isnotnull("id")
        )
        return checkpoint(records_df.groupBy("id").agg(count("*").alias(count_column)))

    before_df = refresh_and_count("first", "rows_before")
    return before_df.join(refresh_and_count("last", "rows_after"), "id", "full").fillna(
        0
    )


def feed_page_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each fetch, including the response body for failed fetches."""
    return pages.page_status(read_table(spark, data_dir, "feed_pages"))


def feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every expected page of each run with its fetch status."""
    runs_df, fetches_df = _read_runs_and_fetches(spark, data_dir)
    return runs.offset_coverage(runs_df, pages.page_status(fetches_df))


def feed_valid_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages that would be ingested, without running the ingest."""
    runs_df, fetches_df = _read_runs_and_fetches(spark, data_dir)
    return runs.valid_prefix(runs_df, pages.page_status(fetches_df))


def feed_resume_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's progress before its first failure and the offset to resume from."""
    runs_df = read_table(spark, data_dir, "feed_runs")
    return runs.run_outcomes(runs_df, feed_valid_prefix(spark, data_dir)).drop(
        "page_size"
    )


def feed_retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize retry outcomes and recovery time by failure type, for tuning the downloader."""
    fetches_df = read_table(spark, data_dir, "feed_pages")
    return runs.retry_outcomes(pages.decode_pages(fetches_df, pages.EMPTY_ITEM_SCHEMA))


def feed_paging_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-run metrics that indicate whether the feed changed during pagination."""
    return runs.paging_drift(*_read_runs_and_fetches(spark, data_dir))


def feed_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON fields present in feed items, for comparison with the declared schema."""
    return pages.profile_json_paths(read_table(spark, data_dir, "feed_pages"))


def feed_flatten_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten complete feed items into typed records, keeping revisions and duplicates."""
    return typed(
        items.flatten_items(read_table(spark, data_dir, "feed_items"), "delivery_id")
    )


def feed_rejected_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine feed items that cannot be flattened and return one row per rejection reason."""
    quarantine = Quarantine(spark, new_temp_path(spark, "rejected-items"))
    quarantine.replace(items.rejected_items(read_table(spark, data_dir, "feed_items")))
    reasons_df = quarantine.read().select(
        "delivery_id",
        explode("reasons").alias("reason"),
        col(items.ITEM_ID_PATH).alias("id"),
        "received_at",
    )
    return reasons_df.distinct()


def feed_metric_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed items by month and CVSS metric completeness, to explain missing scores."""
    return items.metric_completeness(read_table(spark, data_dir, "feed_items"))


def _read_runs_and_fetches(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "feed_runs"), read_table(
        spark, data_dir, "feed_pages"
    )

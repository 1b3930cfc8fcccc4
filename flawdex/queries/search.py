"""Queries that run a single search or all saved searches against the catalog."""

from pyspark.sql import DataFrame, SparkSession

from flawdex.operators import search, search_reports
from flawdex.operators.search import Criteria
from flawdex.plans.export import export_hits
from flawdex.plans.term_index import TermIndex
from flawdex.sources.inputs import read_table
from flawdex.sources.workspace import new_temp_path

OVERFLOW_CRITERIA = Criteria(keyword="overflow")
RECENT_SEVERE_OVERFLOW_CRITERIA = Criteria(
    keyword="overflow",
    start_date="2020-01-01",
    end_date="2021-03-05",
    start_score=4,
    end_score=10,
)


def search_results_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of recent 'overflow' hits scored 4+, with statistics over all hits."""
    return search.results_page(
        read_table(spark, data_dir, "cves"), RECENT_SEVERE_OVERFLOW_CRITERIA
    )


def search_ranked_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all 'overflow' hits to CSV, ranked by recency within each tier, and read them back."""
    return export_hits(
        read_table(spark, data_dir, "cves"),
        OVERFLOW_CRITERIA,
        new_temp_path(spark, "hits"),
    )


def search_browse_deep_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the middle page of the unfiltered catalog."""
    return search.browse(read_table(spark, data_dir, "cves"), percent=50)


def search_literal_best_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each saved keyword literally and return every matching record with its best tier."""
    return search_reports.literal_matches(*_read_forms_and_catalog(spark, data_dir))


def search_batch_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity, hit count and score statistics of each saved search."""
    return search_reports.summarize_searches(*_read_forms_and_catalog(spark, data_dir))


def search_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each saved search's matches by severity, attack vector and attack complexity."""
    return search_reports.facet_counts(*_read_forms_and_catalog(spark, data_dir))


def search_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved search's match count and share of records per publication month."""
    return search_reports.monthly_matches(*_read_forms_and_catalog(spark, data_dir))


def search_page_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pagination metadata for each page request."""
    requests_df = read_table(spark, data_dir, "page_requests")
    return search_reports.pagination_stats(
        requests_df, *_read_forms_and_catalog(spark, data_dir)
    )


def search_batch_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hits for each page request, including pages at large offsets."""
    requests_df = read_table(spark, data_dir, "page_requests")
    return search_reports.requested_pages(
        requests_df, *_read_forms_and_catalog(spark, data_dir)
    )


def search_complete_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested page with its hits, score labels, row range and statistics."""
    requests_df = read_table(spark, data_dir, "page_requests")
    return search_reports.display_pages(
        requests_df, *_read_forms_and_catalog(spark, data_dir)
    )


def search_term_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the term index, then return each term with its counts and latest record."""
    index = TermIndex(spark, new_temp_path(spark, "terms"))
    index.build(read_table(spark, data_dir, "cves"))
    return index.terms.read()


def _read_forms_and_catalog(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "search_forms"), read_table(
        spark, data_dir, "cves"
    )

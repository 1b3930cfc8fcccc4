"""Catalog-wide analytics queries: trends, reference URLs and linked records."""

from pyspark.sql import DataFrame, SparkSession

from flawdex.operators import citations, links, trends
from flawdex.sources.inputs import read_table


def monthly_severity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by month and severity, with shares, monthly change and running totals."""
    return trends.compute_severity_trend(read_table(spark, data_dir, "cves"))


def metric_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and score statistics by vector, complexity and severity, with all subtotals."""
    return trends.build_metric_cube(read_table(spark, data_dir, "cves"))


def catalog_reference_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each reference URL of each record."""
    return citations.explode_urls(read_table(spark, data_dir, "cves"))


def reference_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return link, record and critical record counts for each referenced host."""
    return citations.cited_hosts(read_table(spark, data_dir, "cves"))


def approx_top_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URLs that account for at least 0.1% of all citations, such as bulk bulletins."""
    return citations.frequent_urls(read_table(spark, data_dir, "cves"))


def related_record_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of records linked by shared reference URLs."""
    return links.related_groups(read_table(spark, data_dir, "cves"))


def mention_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the root of each record's chain of CVE mentions."""
    return links.mention_roots(read_table(spark, data_dir, "cves"))

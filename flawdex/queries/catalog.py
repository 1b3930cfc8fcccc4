"""Queries that load, maintain and validate the catalog."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, isnull, when

from flawdex.operators import audits, records, sql
from flawdex.plans.catalog import CatalogStore, backfill_year, load, upsert
from flawdex.plans.export import export_catalog
from flawdex.schemas import CATALOG_COLUMNS, SOURCE_ROW_COLUMN
from flawdex.sources.inputs import read_table
from flawdex.sources.stored import Quarantine
from flawdex.sources.workspace import new_temp_path

# Scale scores to integer tenths so that the comparison with their mean is exact.
_SCORES_BY_VECTOR_SQL = """
    WITH counts AS (
        SELECT attack_vector,
               CAST(rint(round(base_score, 1) * 10) AS BIGINT) AS tenths,
               count(*) AS records
        FROM cves
        WHERE published_date >= :since AND attack_vector IS NOT NULL AND base_score IS NOT NULL
        GROUP BY ALL
    ),
    totals AS (
        SELECT *,
               sum(records) OVER vector AS all_records,
               sum(records * tenths) OVER vector AS all_tenths
        FROM counts
        WINDOW vector AS (PARTITION BY attack_vector)
    )
    SELECT attack_vector,
           sum(records) AS record_count,
           sum(records * tenths) / (10 * sum(records)) AS avg_score,
           sum(if(tenths * all_records > all_tenths, records, 0)) AS above_avg_count
    FROM totals
    GROUP BY attack_vector
"""


def catalog_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the flat records into the catalog and read it back from storage."""
    store = load(
        read_table(spark, data_dir, "flat_records"), new_temp_path(spark, "load")
    )
    return store.catalog.read().select(*CATALOG_COLUMNS)


def catalog_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected flat records and return one row per missing or malformed field."""
    quarantine = Quarantine(spark, new_temp_path(spark, "unloadable-rows"))
    quarantine.replace(
        records.get_rejected_records(read_table(spark, data_dir, "flat_records"))
    )
    return quarantine.read().select("row_id", inline("faults"), "shard", "id")


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert feed items into a stored catalog copy and return each record with its merge action."""
    destination = new_temp_path(spark, "upsert")
    catalog_table = CatalogStore(spark, destination).catalog
    catalog_table.replace(read_table(spark, data_dir, "cves"))
    before_df = catalog_table.read()
    upsert(read_table(spark, data_dir, "feed_items"), destination, label="feed_items")
    return audits.merge_actions(before_df, catalog_table.read())


def catalog_backfill_year(
    spark: SparkSession, data_dir: str, year: int = 2020
) -> DataFrame:
    """Return a stored catalog copy with one publication year backfilled from the flat records."""
    destination = new_temp_path(spark, "backfill")
    catalog_table = CatalogStore(spark, destination).catalog
    catalog_table.replace(read_table(spark, data_dir, "cves"))
    backfill_year(read_table(spark, data_dir, "flat_records"), destination, year)
    origin = when(isnull(SOURCE_ROW_COLUMN), "kept").otherwise("rebuilt")
    return catalog_table.read().select(*CATALOG_COLUMNS, origin.alias("origin"))


def catalog_as_of(
    spark: SparkSession, data_dir: str, as_of: str = "2020-07-01"
) -> DataFrame:
    """Return a point-in-time snapshot of the catalog, to reproduce earlier search results."""
    return records.get_records_as_of(read_table(spark, data_dir, "flat_records"), as_of)


def catalog_sql_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the SQL view for each attack vector's mean score and above-mean count since 2020."""
    catalog_df = read_table(spark, data_dir, "cves")
    return sql.query_catalog(
        catalog_df, _SCORES_BY_VECTOR_SQL, {"since": datetime(2020, 1, 1)}
    )


def catalog_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the catalog as a CSV shard in the feed's format and read it back."""
    return export_catalog(
        read_table(spark, data_dir, "cves"), new_temp_path(spark, "export")
    )


def catalog_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find violations of the data quality rules that search, top lists and detail views rely on."""
    return audits.find_rule_violations(read_table(spark, data_dir, "cves"))


def catalog_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the catalog against the source records and return the mismatched IDs."""
    catalog_df = read_table(spark, data_dir, "cves")
    return audits.reconcile(catalog_df, read_table(spark, data_dir, "flat_records"))

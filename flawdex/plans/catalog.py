"""Jobs that load and maintain the stored catalog.

Each job is idempotent and leaves the catalog in a consistent state if interrupted.
"""

from pyspark.sql import DataFrame, SparkSession

from flawdex.operators.items import flatten_items, rejected_items
from flawdex.operators.records import (
    get_current_records,
    latest_by_id,
    loadable,
    get_rejected_records,
)
from flawdex.plans.concurrency import run_concurrently
from flawdex.sources.catalog import Catalog
from flawdex.sources.stored import Quarantine


class CatalogStore:
    """A catalog and its quarantine tables for rejected input, under one destination folder."""

    def __init__(self, spark: SparkSession, destination: str):
        self.catalog = Catalog(spark, f"{destination}/catalog")
        self.unloadable_rows = Quarantine(spark, f"{destination}/quarantine/rows")
        self.invalid_items = Quarantine(spark, f"{destination}/quarantine/deliveries")


def load(source: DataFrame, destination: str, label: str = "all") -> CatalogStore:
    """Overwrite the catalog with the latest valid flat record per id; quarantine invalid rows."""
    store = CatalogStore(source.sparkSession, destination)
    run_concurrently(
        source.sparkSession,
        lambda: store.catalog.replace(get_current_records(source), label),
        lambda: store.unloadable_rows.replace(get_rejected_records(source), label),
    )
    return store


def upsert(deliveries: DataFrame, destination: str, label: str) -> CatalogStore:
    """Upsert delivered feed items into the catalog and quarantine the invalid ones.

    ``label`` identifies the batch of deliveries so that a rerun does not quarantine it twice.
    """
    store = CatalogStore(deliveries.sparkSession, destination)
    latest_records = latest_by_id(
        loadable(flatten_items(deliveries, "delivery_id")), ["delivery_id"]
    )
    run_concurrently(
        deliveries.sparkSession,
        lambda: store.catalog.merge(latest_records),
        lambda: store.invalid_items.append(
            rejected_items(deliveries, check_dates=True), label
        ),
    )
    return store


def backfill_year(source: DataFrame, destination: str, year: int) -> CatalogStore:
    """Rebuild one publication year from flat records, leaving other years unchanged.

    A revision can move a record to another year, so the year filter is applied after deduplicating
    to the latest row per id.
    """
    store = CatalogStore(source.sparkSession, destination)
    store.catalog.replace_year(get_current_records(source), year)
    return store

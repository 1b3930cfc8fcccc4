"""End-to-end pipeline from landed pages to CSV shards, the combined dataset and the catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

from flawdex.operators.sql import TABLE_NAME, register_catalog_view
from flawdex.plans.catalog import CatalogStore, load
from flawdex.plans.consolidate import Combined
from flawdex.plans.ingest import Ingest
from flawdex.sources.catalog import Catalog


def build_catalog(
    runs: DataFrame, fetches: DataFrame, destination: str, view_name: str = TABLE_NAME
) -> Catalog:
    """Ingest, consolidate and load, then register the catalog as the temporary view ``view_name``.

    Each stage labels its output with a fingerprint of the input. A rerun skips stages whose output
    has a matching fingerprint, and recomputes all stages once new runs or fetches have landed.
    """
    spark = runs.sparkSession
    fingerprint = _compute_input_fingerprint(runs, fetches)

    ingest = Ingest(spark, destination)
    if ingest.runs.label() != fingerprint:
        ingest.start(runs, fetches, label=fingerprint)

    combined = Combined(spark, destination)
    if combined.data.label() != fingerprint:
        combined.replace(ingest.records(), fingerprint)

    store = CatalogStore(spark, destination)
    if {store.catalog.months.label(), store.unloadable_rows.label()} != {fingerprint}:
        load(combined.records(), destination, fingerprint)

    register_catalog_view(store.catalog.read(), view_name)
    return store.catalog


def _compute_input_fingerprint(runs: DataFrame, fetches: DataFrame) -> str:
    """Fingerprint the input by its keys. Fetches are immutable, so bodies need not be read."""
    hashes = runs.select(
        xxhash64("run_id", "start_index", "page_size").alias("hash")
    ).union(fetches.select(xxhash64("fetch_id", "run_id", "start_index")))
    count, checksum = hashes.agg(F.count("*"), bit_xor("hash")).first()
    return f"{count}:{checksum}"

"""CSV exports for consumers that need unpaginated results or cannot read Parquet."""

from pyspark.sql import DataFrame

from flawdex.operators.records import to_flat_records
from flawdex.operators.search import Criteria, hits, rank_hits
from flawdex.schemas import CATALOG_COLUMNS
from flawdex.sources.csv_files import from_shard, to_shard
from flawdex.sources.stored import StoredTable


def export_catalog(catalog: DataFrame, destination: str) -> DataFrame:
    """Write the catalog as a shard that can be consolidated and loaded, and read it back."""
    export_table = StoredTable(catalog.sparkSession, destination, "csv")
    export_table.replace(to_shard(to_flat_records(catalog.select(*CATALOG_COLUMNS))))
    return from_shard(export_table.read())


def export_hits(catalog: DataFrame, criteria: Criteria, destination: str) -> DataFrame:
    """Write the ranked search hits as CSV with a header, and read them back."""
    ranked_hits = rank_hits(hits(catalog, criteria))
    leading_columns = ["tier", "id", "tier_rank", "row_num"]
    export_table = StoredTable(catalog.sparkSession, destination, "csv")
    export_table.replace(
        ranked_hits.select(
            *leading_columns, *ranked_hits.drop(*leading_columns).columns
        )
    )
    return export_table.read()

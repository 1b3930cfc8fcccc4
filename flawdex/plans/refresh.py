"""In-place ingestion and consolidation for consumers that read plain folders of CSV files."""

from pyspark.sql import DataFrame

from flawdex.operators.runs import Attempt
from flawdex.plans.ingest import SHARD_SCHEMA, filter_by_runs, walking
from flawdex.sources.csv_files import read_csv, to_shard
from flawdex.sources.csv_folder import CsvFolder
from flawdex.sources.landing import list_files
from flawdex.sources.shard_folders import select_shards, read_shards


def refresh(
    runs: DataFrame,
    fetches: DataFrame,
    shards_path: str,
    combined_path: str,
    attempt: Attempt = "last",
) -> None:
    """Ingest the runs into ``shards_path`` and consolidate the shards into ``combined_path``.

    Both folders can be reused. Each run overwrites its previous records unless its first page
    fails. The shards include each record's run and fetch ids; the combined dataset has only the
    nine record columns.
    """
    spark = runs.sparkSession
    shards = CsvFolder(spark, shards_path)
    with walking(runs, fetches, attempt) as scan:
        if not scan.pages.isEmpty():
            records = to_shard(scan.records)
            if latest_path := shards.latest():
                existing_records = read_csv(spark, latest_path, SHARD_SCHEMA)
                records = records.unionByName(
                    filter_by_runs(existing_records, scan.pages, "left_anti")
                )
            shards.replace(records)
    latest_path = shards.latest()
    files = (
        select_shards(list_files(spark, latest_path), excluded=()).files
        if latest_path
        else []
    )
    CsvFolder(spark, combined_path).replace(to_shard(read_shards(spark, files)))

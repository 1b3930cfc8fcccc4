"""Consolidate CSV shards with different headers into a single CSV dataset."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flawdex.operators.profiling import field_counts, profile
from flawdex.operators.shards import EXCLUDED_NAMES, parse_shard_records
from flawdex.plans.concurrency import run_concurrently
from flawdex.schemas import FLAT_COLUMNS
from flawdex.sources.csv_files import from_shard, to_shard
from flawdex.sources.folders import Folder
from flawdex.sources.landing import list_files
from flawdex.sources.shard_folders import (
    ShardSources,
    select_shards,
    list_current_files,
    read_shards,
)
from flawdex.sources.stored import StoredTable

COUNTED_FIELDS = ("attackComplexity", "baseSeverity")


class Combined:
    """The combined CSV dataset, with its value ``counts`` and column ``profile`` tables."""

    def __init__(self, spark: SparkSession, destination: str):
        self.data = StoredTable(spark, f"{destination}/combined", "csv")
        self.counts = StoredTable(spark, f"{destination}/counts")
        self.profile = StoredTable(spark, f"{destination}/profile")
        self._own_folder = Folder(spark, self.data.path).uri()

    def shards_among(
        self, file_listing: DataFrame, excluded: Collection[str]
    ) -> ShardSources:
        """Select the shards in a file listing, excluding this dataset's own output files."""
        is_own_output = col("path").startswith(f"{self._own_folder}/")
        return select_shards(file_listing.filter(~is_own_output), excluded)

    def replace(self, records: DataFrame, label: str = "all") -> None:
        """Overwrite the dataset with the given flat records."""
        self.data.replace(to_shard(records.select(*FLAT_COLUMNS)), label)

    def report(self) -> None:
        """Write the value counts and column profile of the current dataset."""
        combined_df = self.data.read()
        run_concurrently(
            combined_df.sparkSession,
            lambda: self.counts.replace(field_counts(combined_df, COUNTED_FIELDS)),
            lambda: self.profile.replace(profile(combined_df)),
        )

    def records(self) -> DataFrame:
        """Read the dataset as flat records."""
        return from_shard(self.data.read())


def consolidate(
    spark: SparkSession,
    source: str | DataFrame,
    destination: str,
    excluded: Collection[str] = EXCLUDED_NAMES,
) -> Combined:
    """Combine the shards from a folder or a DataFrame of files, and profile the result.

    A rerun overwrites the output, even if ``destination`` is inside the source folder.
    For ingest or export tables in that folder, only the current version is read.
    """
    combined = Combined(spark, destination)
    if isinstance(source, str):
        files, tables = combined.shards_among(list_files(spark, source), excluded)
        table_files = [
            file for table in tables for file in list_current_files(spark, table)
        ]
        combined.replace(read_shards(spark, files + table_files))
    else:
        combined.replace(parse_shard_records(source, excluded))
    combined.report()
    return combined

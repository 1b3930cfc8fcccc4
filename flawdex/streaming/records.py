"""Streaming jobs that process shards and their flat records."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit

from flawdex.functions.times import TimestampLike
from flawdex.operators.lists import DEFAULT_LIMIT, RECENT_AFTER, home_lists
from flawdex.operators.profiling import daily_changes, field_counts
from flawdex.operators.records import (
    get_current_records,
    latest_by_id,
    loadable,
    get_rejected_records,
)
from flawdex.operators.shards import EXCLUDED_NAMES, parse_shard_records
from flawdex.plans.catalog import CatalogStore
from flawdex.plans.concurrency import run_concurrently
from flawdex.plans.consolidate import COUNTED_FIELDS, Combined
from flawdex.schemas import SOURCE_ROW_COLUMN
from flawdex.sources.catalog import Catalog
from flawdex.sources.csv_files import to_shard
from flawdex.sources.shard_folders import list_current_files, read_shards
from flawdex.sources.stored import StoredTable
from flawdex.streaming.job import StreamJob, merge_aggregates, append_idempotently


class ShardConsolidation(StreamJob):
    """Appends incoming shards to the combined dataset and maintains its counts by label.

    The input is a stream of files with their contents, or a `list_files` listing. In a listing,
    each ingest or export table is one part of the dataset, replaced when its version changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        destination: str,
        excluded: Collection[str] = EXCLUDED_NAMES,
    ):
        super().__init__(destination)
        self.combined = Combined(spark, destination)
        self._spark = spark
        self._excluded = excluded

    def apply(self, batch_df: DataFrame, label: str) -> None:
        data_table = self.combined.data
        counts_table = self.combined.counts
        if "file_text" in batch_df.columns:
            records_df = parse_shard_records(batch_df, self._excluded)
            tables = []
        else:
            files, tables = self.combined.shards_among(batch_df, self._excluded)
            records_df = read_shards(self._spark, files)
        table_parts = self._follow(tables)
        counts_were_current = self._counts_are_current()
        is_new_batch = label not in data_table.parts()
        appended_df = append_idempotently(
            data_table, to_shard(records_df), label, spared=table_parts
        )
        if counts_were_current and is_new_batch:
            counts_df = field_counts(appended_df, COUNTED_FIELDS)
            merge_aggregates(
                counts_table, counts_df, {"row_count": F.sum}, str(data_table.version())
            )
        self._recount_if_behind()

    def catch_up(self, stream_df: DataFrame) -> None:
        super().catch_up(stream_df)
        # A table may have been published only after the stream discovered its files.
        self._follow([])
        self._recount_if_behind()

    def _follow(self, new_tables: list[str]) -> list[str]:
        """Sync each source table's part to its current version and return the part names."""
        data_table, parts = self.combined.data, []
        parts_by_table = {
            part.split("@", 1)[1]: part for part in data_table.parts() if "@" in part
        }
        for table in sorted({*parts_by_table, *new_tables}):
            parts.append(f"{StoredTable(self._spark, table).version()}@{table}")
            if parts[-1] != parts_by_table.get(table):
                records_df = read_shards(
                    self._spark, list_current_files(self._spark, table)
                )
                data_table.append(
                    to_shard(records_df),
                    parts[-1],
                    replacing=[parts_by_table.get(table)],
                )
        return parts

    def _counts_are_current(self) -> bool:
        """Check whether the data version recorded in the counts' label is the current one."""
        return (self.combined.counts.label() or "0") == str(
            self.combined.data.version()
        )

    def _recount_if_behind(self) -> None:
        if not self._counts_are_current():
            counts_df = field_counts(self.combined.data.read(), COUNTED_FIELDS)
            self.combined.counts.replace(counts_df, str(self.combined.data.version()))


class CatalogUpdates(StreamJob):
    """Upserts flat records into the catalog. Late or replayed rows never overwrite newer ones."""

    def __init__(self, spark: SparkSession, destination: str):
        super().__init__(destination)
        self.store = CatalogStore(spark, destination)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.store.catalog.merge(get_current_records(batch_df)),
            lambda: append_idempotently(
                self.store.unloadable_rows, get_rejected_records(batch_df), label
            ),
        )


class DailyChanges(StreamJob):
    """Aggregates changes by modification date and severity. Late rows update past dates."""

    def __init__(self, spark: SparkSession, destination: str):
        super().__init__(destination)
        self.counts = StoredTable(spark, f"{destination}/daily_changes")

    def apply(self, batch_df: DataFrame, label: str) -> None:
        agg_funcs = {"row_count": F.sum, "late_count": F.sum, "max_score": F.max}
        merge_aggregates(self.counts, daily_changes(batch_df), agg_funcs, label)


class HomeLists(StreamJob):
    """Publishes the most-recent and most-critical lists after every batch.

    A revision can remove a record from a list, and any other record may replace it. The job
    therefore stores the current record for every id, without the long text fields. It considers
    all of them only when a batch contains a listed id. Otherwise the lists are computed
    incrementally from the previous lists and the batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        destination: str,
        recent_after: TimestampLike = RECENT_AFTER,
    ):
        super().__init__(destination)
        self._recent_after = recent_after
        self.lists = StoredTable(spark, f"{destination}/home_lists")
        self._candidates = Catalog(spark, f"{destination}/list_candidates")

    def apply(self, batch_df: DataFrame, label: str) -> None:
        null_columns = dict.fromkeys(
            ["description", "reference_urls"], lit(None).cast("string")
        )
        updates_df = (
            loadable(batch_df)
            .withColumns(null_columns)
            .withColumnRenamed("row_id", SOURCE_ROW_COLUMN)
        )
        self._candidates.merge(latest_by_id(updates_df, [SOURCE_ROW_COLUMN]))
        self.lists.replace(
            home_lists(self._contenders(updates_df), self._recent_after), label
        )

    def _contenders(self, updates_df: DataFrame) -> DataFrame:
        if self.lists.exists():
            listed_ids_df = self.lists.read().select("id")
            updated_ids_df = updates_df.select("id")
            if updated_ids_df.join(broadcast(listed_ids_df), "id").isEmpty():
                return self._candidates.around(updated_ids_df.union(listed_ids_df))
        recent_df = self._candidates.read(start=self._recent_after)
        has_enough_rows = recent_df.limit(DEFAULT_LIMIT).count() == DEFAULT_LIMIT
        return recent_df if has_enough_rows else self._candidates.read()

"""Streaming jobs that process feed pages and decoded items."""

from pyspark.sql import DataFrame, SparkSession

from flawdex.functions.times import feed_time
from flawdex.operators.items import ITEM_ID_PATH, flatten_items, rejected_items
from flawdex.operators.ordering import max_row_per_key
from flawdex.operators.pages import (
    decode_pages,
    page_items,
    page_status,
    unusable_pages,
)
from flawdex.operators.runs import progress
from flawdex.plans.concurrency import run_concurrently
from flawdex.plans.ingest import filter_by_runs
from flawdex.sources.stored import Quarantine, StoredTable
from flawdex.sources.workspace import cached
from flawdex.streaming.job import (
    KeyedTable,
    UpsertTable,
    StreamJob,
    append_idempotently,
)


class PageIngest(StreamJob):
    """Flattens incoming pages. Unlike in batch ingestion, an invalid page does not halt progress."""

    def __init__(self, spark: SparkSession, destination: str):
        super().__init__(destination)
        self.records = StoredTable(spark, f"{destination}/records")
        self.unusable_pages = Quarantine(spark, f"{destination}/quarantine/pages")
        self.rejected_items = Quarantine(spark, f"{destination}/quarantine/items")

    def apply(self, batch_df: DataFrame, label: str) -> None:
        with cached(decode_pages(batch_df)) as pages_df:
            items_df = page_items(pages_df, "fetch_id")
            append_idempotently(
                self.records,
                flatten_items(items_df, "fetch_id", "item_position"),
                label,
            )
            run_concurrently(
                batch_df.sparkSession,
                lambda: append_idempotently(
                    self.unusable_pages, unusable_pages(pages_df), label
                ),
                lambda: append_idempotently(
                    self.rejected_items, rejected_items(items_df), label
                ),
            )


class RunProgress(StreamJob):
    """Tracks the progress of each download run, allowing pages to arrive out of order.

    Each fetch is parsed once into summary metrics. Only runs with new fetches are recomputed and
    upserted.
    """

    def __init__(self, spark: SparkSession, destination: str, runs_df: DataFrame):
        super().__init__(destination)
        self._runs = runs_df
        self.fetches = KeyedTable(spark, f"{destination}/fetches", ["run_id"])
        self.progress = UpsertTable(spark, f"{destination}/progress", ["run_id"])

    def apply(self, batch_df: DataFrame, label: str) -> None:
        fetches_df = append_idempotently(
            self.fetches, page_status(batch_df).drop("failed_body"), label
        )
        if self.progress.exists():
            fetches_df = filter_by_runs(self.fetches.around(fetches_df), fetches_df)
        append_idempotently(self.progress, progress(self._runs, fetches_df), label)


class DistinctRevisions(StreamJob):
    """Stores delivered items, deduplicated across batches by id and modification time."""

    def __init__(self, spark: SparkSession, destination: str):
        super().__init__(destination)
        self.revisions = KeyedTable(
            spark, f"{destination}/revisions", ["lastmodified_date", "id"]
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        key_columns = {
            "lastmodified_date": feed_time("lastmodifieddate"),
            "id": batch_df[ITEM_ID_PATH],
        }
        items_df = batch_df.withColumns(key_columns).dropna(subset=list(key_columns))
        deduplicated_df = max_row_per_key(items_df, list(key_columns), ["delivery_id"])
        self.revisions.append_unseen(deduplicated_df, label)

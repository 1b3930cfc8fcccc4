"""Ingest the landed pages of download runs into CSV shards of flat records."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, zeroifnull

from flawdex.operators.items import flatten_items, published_since, rejected_items
from flawdex.operators.pages import decode_pages, page_items, unusable_pages
from flawdex.operators.runs import OFFSET_KEY, Attempt, run_outcomes, valid_prefix
from flawdex.operators.skew import salted_join
from flawdex.plans.concurrency import run_concurrently
from flawdex.schemas import CSV_RECORD_SCHEMA
from flawdex.sources.csv_files import from_shard, to_shard
from flawdex.sources.inputs import create_empty_df
from flawdex.sources.landing import read_page_files
from flawdex.sources.stored import Quarantine, StoredTable
from flawdex.sources.workspace import checkpoint, staging

# Maximum number of items the feed returns per page.
FULL_PAGE_SIZE = 2_000

SHARD_SCHEMA = f"run_id BIGINT, fetch_id BIGINT, {CSV_RECORD_SCHEMA}"

_PAGE_SCHEMA = "run_id BIGINT, start_index BIGINT, fetch_id BIGINT, pass_number INT"


class PageScanResult(NamedTuple):
    """Accepted ``pages``, their ``records`` and ``rejected`` items, and all ``unusable`` pages."""

    pages: DataFrame
    records: DataFrame
    rejected: DataFrame
    unusable: DataFrame


@contextmanager
def walking(
    runs: DataFrame, fetches: DataFrame, attempt: Attempt
) -> Iterator[PageScanResult]:
    """Scan each run up to its first failed page, parsing each response body once.

    The few pages that are not accepted are filtered out before their items are exploded. Only the
    checkpointed ``pages`` remain valid after the context exits.
    """
    with staging(runs.sparkSession) as stage:
        decoded_pages = stage(decode_pages(fetches))
        accepted_pages = checkpoint(valid_prefix(runs, decoded_pages, attempt))
        usable_pages = decoded_pages.filter(col("item_count") > 0)
        skipped_ids = stage(
            usable_pages.select("fetch_id").join(
                accepted_pages, "fetch_id", "left_anti"
            )
        )
        items = page_items(
            usable_pages.join(skipped_ids, "fetch_id", "left_anti"),
            "run_id",
            "fetch_id",
        )
        records = published_since(flatten_items(items, "run_id", "fetch_id"))
        yield PageScanResult(
            accepted_pages,
            records,
            rejected_items(items),
            unusable_pages(decoded_pages),
        )


def filter_by_runs(df: DataFrame, runs: DataFrame, how: str = "left_semi") -> DataFrame:
    """Keep pages or records whose ``run_id`` is in ``runs``, or exclude them with 'left_anti'."""
    run_ids = runs.select("run_id").distinct()
    return salted_join(df, run_ids, ["run_id"], spread_by="fetch_id", how=how)


class Ingest:
    """A resumable job that ingests a set of runs into one destination in one or more passes.

    ``shards`` holds one CSV shard per pass, with each record's run and fetch ids. ``pages`` lists
    the ingested pages, ``runs`` holds the outcome of each run's latest pass, and the two quarantine
    tables hold each pass's unusable pages and rejected items. ``runs`` is committed last, so an
    interrupted pass can be rerun and overwrites its own partial output.

    A run whose first page fails writes no records. Its data from a previous ingest is retained
    until that page succeeds.
    """

    def __init__(self, spark: SparkSession, destination: str):
        self._spark = spark
        self.shards = StoredTable(spark, f"{destination}/shards", "csv")
        self.pages = StoredTable(spark, f"{destination}/pages")
        self.runs = StoredTable(spark, f"{destination}/runs")
        self.unusable_pages = Quarantine(spark, f"{destination}/quarantine/pages")
        self.rejected_items = Quarantine(spark, f"{destination}/quarantine/items")

    def start(
        self,
        runs: DataFrame,
        fetches: DataFrame,
        attempt: Attempt = "last",
        label: str = "all",
    ) -> None:
        """Ingest each run from ``start_index`` to its first failure, replacing previous output."""
        initial_runs = runs.withColumn("has_begun", lit(False))
        self.runs.replace(
            self._take(initial_runs, fetches, attempt, pass_number=1), label
        )

    def resume(self, fetches: DataFrame) -> None:
        """Resume every stopped run from its stored offset, using each page's last fetch."""
        run_states = self.runs.read()
        pass_number = run_states.agg(zeroifnull(F.max("pass_number"))).first()[0] + 1
        is_stopped = isnotnull("resume_index")
        stopped_runs = run_states.filter(is_stopped).select(
            "run_id", "resume_index", "page_size", "has_begun"
        )
        pending_fetches = (
            salted_join(fetches, stopped_runs, ["run_id"], spread_by="fetch_id")
            .filter(col("start_index") >= col("resume_index"))
            .select(*fetches.columns)
        )
        resumed_runs = stopped_runs.withColumnRenamed("resume_index", "start_index")
        outcomes = self._take(resumed_runs, pending_fetches, "last", pass_number)
        self.runs.replace(run_states.filter(~is_stopped).unionByName(outcomes))

    def records(self) -> DataFrame:
        """Read the flat records from all shards, including ``run_id`` and ``fetch_id``."""
        return from_shard(self._read(self.shards, SHARD_SCHEMA))

    def pages_with_record_counts(self) -> DataFrame:
        """Return the ingested pages with the number of records stored in the shards for each."""
        counts = (
            self.records().groupBy("fetch_id").agg(count("*").alias("record_count"))
        )
        pages_with_counts = self._read(self.pages, _PAGE_SCHEMA).join(
            counts, "fetch_id", "left"
        )
        record_count = zeroifnull("record_count").alias("record_count")
        return pages_with_counts.select(
            *OFFSET_KEY, "pass_number", "fetch_id", record_count
        )

    def _take(
        self, runs: DataFrame, fetches: DataFrame, attempt: Attempt, pass_number: int
    ) -> DataFrame:
        """Write the outputs of one pass and return the outcome of each run."""
        part_label = f"after-{self.runs.version()}"
        write_table = StoredTable.replace if pass_number == 1 else StoredTable.append
        with walking(runs, fetches, attempt) as scan:
            outputs = {
                self.rejected_items: scan.rejected,
                self.unusable_pages: scan.unusable,
            }
            if not scan.pages.isEmpty():
                outputs[self.shards] = to_shard(scan.records)
                outputs[self.pages] = scan.pages.withColumn(
                    "pass_number", lit(pass_number)
                )
                if pass_number > 1:
                    self._drop_replaced(runs, scan.pages, part_label)
                else:
                    failed_runs = runs.join(scan.pages, OFFSET_KEY, "left_anti")
                    for table in filter(StoredTable.exists, (self.shards, self.pages)):
                        outputs[table] = outputs[table].unionByName(
                            filter_by_runs(table.read(), failed_runs)
                        )
            writes = (
                partial(write_table, table, df, part_label)
                for table, df in outputs.items()
            )
            run_concurrently(self._spark, *writes)
        has_begun = col("has_begun") | (col("pages_kept") > 0)
        outcomes = run_outcomes(runs, scan.pages, "has_begun")
        return outcomes.withColumns(
            {"has_begun": has_begun, "pass_number": lit(pass_number)}
        )

    def _drop_replaced(
        self, runs: DataFrame, accepted_pages: DataFrame, part_label: str
    ) -> None:
        """Delete a previous ingest's data for runs whose first page succeeded only in this pass."""
        starting_runs = runs.filter(~col("has_begun")).join(
            accepted_pages, OFFSET_KEY, "left_semi"
        )

        def read_previous(table: StoredTable) -> DataFrame:
            return table.read(table.parts().keys() - {part_label})

        if (
            self.pages.exists()
            and not filter_by_runs(read_previous(self.pages), starting_runs).isEmpty()
        ):
            for table in (self.shards, self.pages):
                table.replace(
                    filter_by_runs(read_previous(table), starting_runs, "left_anti"),
                    "earlier",
                )

    def _read(self, table: StoredTable, schema: str) -> DataFrame:
        return table.read() if table.exists() else create_empty_df(self._spark, schema)


def ingest(
    spark: SparkSession,
    source: str,
    destination: str,
    start_index: int = 0,
    page_size: int = FULL_PAGE_SIZE,
    run_id: int = 0,
) -> Ingest:
    """Ingest one run from a folder of ``page-<offset>-<attempt>.json`` files."""
    if start_index < 0 or page_size < 1:
        raise ValueError("start_index starts at 0 and page_size at 1")
    run_df = spark.range(1, numPartitions=1).select(
        lit(run_id).cast("bigint").alias("run_id"),
        lit(start_index).cast("bigint").alias("start_index"),
        lit(page_size).alias("page_size"),
    )
    job = Ingest(spark, destination)
    job.start(run_df, read_page_files(spark, source, run_id))
    return job

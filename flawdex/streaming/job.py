"""Base classes and helpers for running streaming jobs with exactly-once semantics.

Spark logs a micro-batch's input before running it and replays the batch if the job stops before
it completes. Every write carries its batch label, so a replay skips completed writes.

Rows can arrive years late and must still be processed, which rules out watermarks. Job state
is therefore kept in stored tables instead of an unbounded state store. This also lets each batch
pre-aggregate, whereas a stateful operator would send all rows for a hot key to one task.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from flawdex.operators.lookups import build_key_filter
from flawdex.operators.ordering import max_row_per_key
from flawdex.sources.stored import MAX_PARTS, StoredTable
from flawdex.sources.workspace import cached

KEY_BUCKETS = 4_096


class StreamJob(ABC):
    """Base class for jobs that apply micro-batches to tables under a destination folder.

    The checkpoint is also stored there and is tied to those tables. Use a new folder to start over.
    """

    def __init__(self, destination: str):
        self._progress = f"{destination}/_progress/{type(self).__name__}"

    @abstractmethod
    def apply(self, batch_df: DataFrame, label: str) -> None:
        """Process one micro-batch. Must be idempotent when the latest batch is replayed."""

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self._writer(stream_df).trigger(availableNow=True).start().awaitTermination()

    def follow(
        self, stream_df: DataFrame, interval: str = "1 minute"
    ) -> StreamingQuery:
        """Process new data at each trigger interval until the returned query is stopped."""
        return self._writer(stream_df).trigger(processingTime=interval).start()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        writer = stream_df.writeStream.option("checkpointLocation", self._progress)
        return writer.foreachBatch(
            lambda batch_df, batch_id: self.apply(batch_df, f"batch-{batch_id}")
        )


class KeyedTable(StoredTable):
    """A table optimized for per-batch key lookups. Its files are sorted by ``key_bucket``."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        super().__init__(spark, path)
        self._keys = list(keys)
        self._bucket = pmod(xxhash64(*keys), KEY_BUCKETS).cast("int")

    def append(
        self, df: DataFrame, label: str, replacing: Collection[str] = ()
    ) -> None:
        super().append(df.withColumn("key_bucket", self._bucket), label, replacing)

    def around(self, batch_df: DataFrame) -> DataFrame:
        """Return a superset of the stored rows that match the batch's keys.

        Parquet predicate pushdown skips other buckets and data outside the batch's range for the
        first key. The rest is filtered by key without a shuffle, unless the batch is large.
        """
        first_key = self._keys[0]
        bound_exprs = (
            agg_func(first_key).cast("string") for agg_func in (F.min, F.max)
        )
        buckets, *bounds = batch_df.agg(collect_set(self._bucket), *bound_exprs).first()
        lower, upper = (
            lit(bound).cast(batch_df.schema[first_key].dataType) for bound in bounds
        )
        # Use a SQL string to send the whole bucket list to the JVM in one call.
        in_batch_buckets = expr(
            f"key_bucket IN ({', '.join(map(str, buckets)) or 'NULL'})"
        )
        pruned_df = self.read().filter(
            in_batch_buckets & col(first_key).between(lower, upper)
        )
        return build_key_filter(batch_df, *self._keys)(pruned_df)

    def append_unseen(self, df: DataFrame, label: str) -> DataFrame:
        """Append only rows with new keys, using `append_idempotently`. Expects one row per key."""
        if self.label() in (None, label):
            return append_idempotently(self, df, label)
        with cached(df):
            new_df = df.join(self.around(df), self._keys, "left_anti")
            return append_idempotently(self, new_df.select(*df.columns), label)

    def _arranged(self, df: DataFrame) -> DataFrame:
        return df.hint("rebalance", "key_bucket").sortWithinPartitions("key_bucket")


class UpsertTable(StoredTable):
    """A merge-on-read table: changes are appended and reads keep the latest ``revision`` per key."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        super().__init__(spark, path)
        self._keys = keys

    def append(
        self, df: DataFrame, label: str, replacing: Collection[str] = ()
    ) -> None:
        super().append(df.withColumn("revision", lit(self.version())), label, replacing)

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        return max_row_per_key(super().read(parts), self._keys, ["revision"])


def append_idempotently(
    table: StoredTable, df: DataFrame, label: str, spared: Collection[str] = ()
) -> DataFrame:
    """Append a batch unless it has already been written, and return its stored rows.

    Parts from earlier batches are compacted as needed, except those listed in ``spared``.
    """
    if label not in table.parts():
        table.append(df, label)
        table.compact(MAX_PARTS, spared)
    return table.read([label])


def merge_aggregates(
    table: StoredTable,
    agg_df: DataFrame,
    agg_funcs: Mapping[str, Callable[[str], Column]],
    label: str,
) -> None:
    """Merge a batch's aggregates into the stored aggregates, unless already applied.

    ``agg_funcs`` maps each metric column to its aggregate function; the rest are grouping keys.
    """
    last_label = table.label()
    if last_label == label:
        return
    if last_label is not None:
        keys = [name for name in agg_df.columns if name not in agg_funcs]
        grouped = agg_df.unionByName(table.read()).groupBy(*keys)
        agg_df = grouped.agg(
            *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
        )
    table.replace(agg_df, label)

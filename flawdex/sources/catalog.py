"""Parquet storage for the catalog, with one row per id."""

import uuid
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    substring_index,
)

from flawdex.functions.times import TimestampLike, to_datetime
from flawdex.operators.lookups import KeyFilter, build_pushdown_key_filter
from flawdex.operators.records import latest_by_id, normalize_nan_scores
from flawdex.schemas import CATALOG_COLUMNS, SOURCE_ROW_COLUMN
from flawdex.sources.stored import MAX_PARTS, StoredTable
from flawdex.sources.workspace import cached, staging

# Pending changes are compacted into the base table once they exceed this fraction of its rows.
MAX_PENDING_SHARE = 0.05

_MONTH = "published_month"
_UNDATED = "undated"
_CARRIED = "carried-"


class Catalog:
    """A catalog partitioned by publication month and sorted by id.

    Searches by date use partition pruning, and lookups skip files based on their id range.

    Even a few revisions touch most partitions, so rewriting those on every merge would rewrite the
    catalog. Small merges are instead appended to a table of pending changes and applied at read
    time (merge-on-read). Once enough accumulate, they are compacted into the base table.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.months = StoredTable(spark, f"{path}/months", partition_by=_MONTH)
        self._spark = spark

    def read(
        self, start: TimestampLike | None = None, end: TimestampLike | None = None
    ) -> DataFrame:
        """Read all records, or only the full months that cover ``start`` to ``end``."""
        if start or end:
            start_month = _format_month(start or "0001-01-01")
            end_month = _format_month(end or "9999-12-31")
            months = [
                month
                for month in self.months.parts()
                if start_month <= month <= end_month
            ]
            is_in_range = _partition_month().between(start_month, end_month)
        else:
            months, is_in_range = None, lit(True)
        current = self._current(months)
        return current.filter(is_in_range) if self._pending().exists() else current

    def around(self, batch: DataFrame) -> DataFrame:
        """Look up a small batch's ids without a shuffle. Return all records for a large batch."""
        return self._current(narrow=build_pushdown_key_filter(batch, "id"))

    def replace(self, records: DataFrame, label: str = "all") -> None:
        """Overwrite the catalog with ``records``, which must have one row per id."""
        self.months.replace(_partition_for_write(records), label)

    def replace_year(self, records: DataFrame, year: int) -> None:
        """Overwrite one year's partitions with that year's records, leaving other files untouched.

        An id that already exists in another year stays there. Pending changes for other years
        remain pending.
        """
        months = [f"{year:04d}-{month:02d}" for month in range(1, 13)]
        is_in_year = _partition_month().isin(months)
        other_months = self.months.parts().keys() - months
        other_year_records = self._current(other_months).filter(~is_in_year)
        new_records = _to_storage_schema(
            records.filter(is_in_year).join(other_year_records, "id", "left_anti")
        )
        if not self._pending().exists():
            self.months.replace_partitions(_partition_for_write(new_records), months)
            return

        other_year_keys = self._read_months(other_months).select(
            "id", _partition_month().alias("replaced_month")
        )
        label = f"{_CARRIED}{uuid.uuid4().hex}"
        with staging(self._spark) as stage:
            new_records, changes = stage(new_records), _get_latest_changes(
                self._pending().read()
            ).drop("replaced_month")
            changes = stage(changes.join(other_year_keys, "id", "left"))
            # A record that moved into this year left a stale row elsewhere, which must stay masked.
            is_rebuilt = is_in_year | ~col("is_live")
            stale_keys = (
                changes.filter(is_rebuilt).select("id", "replaced_month").dropna()
            )
            replacements = stale_keys.join(
                new_records.withColumn("is_live", lit(True)), "id", "left"
            )
            carried_changes = changes.filter(~is_rebuilt).unionByName(
                replacements.fillna(False, ["is_live"])
            )
            StoredTable(self._spark, f"{self.path}/pending/{label}").replace(
                carried_changes
            )
            self.months.replace_partitions(
                _partition_for_write(new_records), months, label
            )

    def merge(self, records: DataFrame) -> None:
        """Upsert ``records``, which must have one row per id.

        A stored record is replaced if its modification time is null or earlier. On a tie it is
        kept, unless both came from flat records and the stored one arrived first. This makes the
        merge idempotent.
        """
        if not self.months.exists():
            self.replace(records)
            return
        with staging(self._spark) as stage:
            with cached(records):
                changes = stage(_find_changes(self.around(records), records))
            change_count = changes.count()
            pending = self._pending()
            if change_count == 0:
                return
            pending_count = pending.read().count() if pending.exists() else 0
            if (
                pending_count + change_count
                <= MAX_PENDING_SHARE * self.months.read().count()
            ):
                pending.append(changes.hint("rebalance"), uuid.uuid4().hex)
                pending.compact(MAX_PARTS)
            elif pending_count:
                self._fold(changes.unionByName(pending.read()))
            else:
                self._fold(changes, are_distinct=True)

    def fold_pending(self) -> None:
        """Compact pending changes into the affected partitions so that reads need no join."""
        pending = self._pending()
        if pending.exists():
            self._fold(pending.read())

    def _fold(self, changes: DataFrame, are_distinct: bool = False) -> None:
        affected_months = changes.select(
            explode(array(_partition_month(), "replaced_month")).alias("month")
        )
        months = affected_months.agg(collect_set("month")).first()[0]
        latest_changes = changes if are_distinct else _get_latest_changes(changes)
        merged = _apply_changes(self._read_months(months), latest_changes)
        self.months.replace_partitions(_partition_for_write(merged), months)

    def _current(
        self, months: Collection[str] | None = None, narrow: KeyFilter = lambda df: df
    ) -> DataFrame:
        """Read the given month partitions and apply all pending changes."""
        stored = narrow(self._read_months(months))
        pending = self._pending()
        return (
            _apply_changes(stored, _get_latest_changes(narrow(pending.read())))
            if pending.exists()
            else stored
        )

    def _pending(self) -> StoredTable:
        """Return the table of pending changes for the current base table version.

        Each version has its own, so publishing a new version also clears pending changes. A
        version that carries changes forward stores their table name in its label.
        """
        label = self.months.label() or ""
        table_name = (
            label if label.startswith(_CARRIED) else f"after-{self.months.version()}"
        )
        return StoredTable(self._spark, f"{self.path}/pending/{table_name}")

    def _read_months(self, months: Collection[str] | None = None) -> DataFrame:
        return self.months.read(months).drop(_MONTH)


def _find_changes(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Return the records to upsert, with their ``replaced_month``. Reads only the stored keys."""
    stored_keys = stored.select(
        "id",
        col("lastmodified_date").alias("stored_time"),
        col(SOURCE_ROW_COLUMN).alias("stored_row"),
        _partition_month().alias("replaced_month"),
    )
    incoming_time = col("lastmodified_date")
    stored_time = col("stored_time")
    arrived_later = col(SOURCE_ROW_COLUMN) > col("stored_row")
    should_upsert = (
        stored_time.isNull()
        | (incoming_time > stored_time)
        | ((incoming_time == stored_time) & arrived_later)
    )
    upserts = (
        _to_storage_schema(records)
        .join(stored_keys, "id", "left")
        .filter(should_upsert)
    )
    return upserts.drop("stored_time", "stored_row").withColumn("is_live", lit(True))


def _get_latest_changes(changes: DataFrame) -> DataFrame:
    return latest_by_id(changes, [SOURCE_ROW_COLUMN, "is_live"])


def _apply_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply changes to the stored records. A change with ``is_live`` false is a tombstone."""
    return stored.join(changes, "id", "left_anti").unionByName(
        _to_storage_schema(changes.filter("is_live"))
    )


def _to_storage_schema(records: DataFrame) -> DataFrame:
    source_row_id = (
        col(SOURCE_ROW_COLUMN)
        if SOURCE_ROW_COLUMN in records.columns
        else lit(None).cast("bigint")
    )
    return normalize_nan_scores(records).select(
        *CATALOG_COLUMNS, source_row_id.alias(SOURCE_ROW_COLUMN)
    )


def _partition_for_write(records: DataFrame) -> DataFrame:
    """Range-partition and sort by month and id.

    This splits a large month across tasks and gives its files non-overlapping id ranges.
    """
    with_month = _to_storage_schema(records).withColumn(_MONTH, _partition_month())
    return with_month.repartitionByRange(_MONTH, "id").sortWithinPartitions(
        _MONTH, "id"
    )


def _partition_month() -> Column:
    """Return a record's month partition value, e.g. '2020-07'."""
    month = substring_index(col("published_date").cast("date").cast("string"), "-", 2)
    return coalesce(month, lit(_UNDATED))


def _format_month(timestamp: TimestampLike) -> str:
    return to_datetime(timestamp).date().isoformat().rsplit("-", 1)[0]

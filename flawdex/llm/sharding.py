"""Size-balanced sharding using a fixed set of virtual slots.

Each record hashes to one of thousands of stable slots, and a small persisted map assigns each slot
to a shard. Rebalancing or changing the shard count writes a new version of the map. Only records in
reassigned slots move between shards.

Records are hashed by text, so identical texts share a shard. Hot texts, whose duplicates total more
than half a shard, are salted by id across all slots, since the skew would otherwise prevent balance.
"""

import heapq
import json
from dataclasses import asdict, dataclass, replace
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    get,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from flawdex.functions.columns import constant_array
from flawdex.llm.documents import row_hash, text_or_empty
from flawdex.operators.ordering import number_rows
from flawdex.sources.folders import Folder
from flawdex.sources.workspace import checkpoint, staging

VIRTUAL_SLOTS = 4_096
TOLERANCE = 0.01


def record_size() -> Column:
    """Return a record's size in bytes: its UTF-8 text plus a one-byte terminator."""
    return octet_length(text_or_empty()).cast("bigint") + 1


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot-to-shard map, including the hashes of the texts to salt."""

    version: int
    shards: int
    shard_of_slot: list[int]
    spread_texts: list[int]

    def assign(self, docs: DataFrame) -> DataFrame:
        """Add each row's ``virtual_slot`` and ``shard``, without a shuffle.

        Null text is treated as empty, null ids are handled like any other id, and duplicate rows
        get the same slot.
        """
        shard = get(constant_array(self.shard_of_slot, "int"), col("virtual_slot"))
        docs_with_slots = docs.withColumn(
            "virtual_slot", self.slot(xxhash64(text_or_empty()))
        )
        return docs_with_slots.withColumn("shard", shard)

    def slot(self, text_hash: Column) -> Column:
        """Return the slot for a row's text hash, salting hot texts with ``doc_id``."""
        salted_hash = when(
            text_hash.isin(self.spread_texts), xxhash64(text_hash, "doc_id")
        )
        return pmod(salted_hash.otherwise(text_hash), len(self.shard_of_slot)).cast(
            "int"
        )

    def with_positions(self, assigned: DataFrame) -> DataFrame:
        """Add a zero-based ``position`` within each shard, ordered by id with nulls last.

        Ties are broken by row hash. Multiple tasks number each shard in parallel.
        """
        sort_keys = ["shard", asc_nulls_last("doc_id"), "tie", "copy"]
        tiebreakers = row_hash(assigned).alias(
            "tie"
        ), monotonically_increasing_id().alias("copy")
        rows = checkpoint(
            assigned.select(struct("*").alias("row"), "shard", "doc_id", *tiebreakers)
        )
        counts = dict(rows.groupBy("shard").count().collect())
        shard_starts = accumulate(
            (counts.get(shard, 0) for shard in range(self.shards)), initial=1
        )
        position = col("row_num") - get(
            constant_array(shard_starts, "bigint"), col("shard")
        )
        row_with_position = col("row").withField("position", position).alias("row")
        return number_rows(rows, sort_keys).select(row_with_position).select("row.*")

    def write(self, docs: DataFrame, path: str) -> None:
        """Write the rows to a new directory as Parquet, partitioned by shard."""
        self.assign(docs).hint("rebalance", "shard").write.partitionBy("shard").parquet(
            path
        )


class ShardLayout:
    """Versioned slot maps stored as JSON files in a directory. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, path: str, slots: int = VIRTUAL_SLOTS):
        """``slots`` applies only to the first version; later versions inherit the slot count."""
        self._folder = Folder(spark, path)
        self._unassigned = SlotMap(0, 0, [-1] * slots, [])

    def current(self) -> SlotMap | None:
        """Return the latest slot map, or None if none has been written."""
        return next(map(self._read, self._folder.names_backwards("slots-*.json")), None)

    def version(self, number: int) -> SlotMap:
        """Return the given version of the slot map. Versions start at 1."""
        return self._read(_slot_map_filename(number))

    def rebalance(
        self, docs: DataFrame, shards: int, tolerance: float = TOLERANCE
    ) -> SlotMap:
        """Compute slot sizes from all ``docs`` and write the next version of the map.

        Slots are reassigned until shard sizes differ by at most ``tolerance`` times their mean, or
        no move improves the balance. With empty input, unassigned slots are distributed round-robin.
        """
        old_map = self.current() or self._unassigned
        if not 1 <= shards <= len(old_map.shard_of_slot):
            raise ValueError(f"shards must be from 1 to {len(old_map.shard_of_slot)}")
        hash_and_size = xxhash64(text_or_empty()).alias("hash"), record_size().alias(
            "size"
        )
        loads = np.zeros(len(old_map.shard_of_slot), np.int64)
        with staging(docs.sparkSession) as stage:
            sizes = stage(docs.select("doc_id", *hash_and_size))
            hot_keys = sorted(
                {*old_map.spread_texts, *_find_hot_text_hashes(sizes, shards)}
            )
            new_map = replace(
                old_map,
                version=old_map.version + 1,
                shards=shards,
                spread_texts=hot_keys,
            )
            for slot, load in (
                sizes.groupBy(new_map.slot(col("hash"))).sum("size").collect()
            ):
                loads[slot] = load
        owners = _assign_unowned_slots(np.array(old_map.shard_of_slot), loads, shards)
        new_map = replace(
            new_map,
            shard_of_slot=_rebalance_slots(owners, loads, shards, tolerance).tolist(),
        )
        self._folder.create_text(
            _slot_map_filename(new_map.version), json.dumps(asdict(new_map))
        )
        return new_map

    def _read(self, filename: str) -> SlotMap:
        return SlotMap(**json.loads(self._folder.read_text(filename)))


def _find_hot_text_hashes(sizes: DataFrame, shards: int) -> list[int]:
    """Return hashes of texts totalling over half a shard. There are fewer than ``2 * shards``."""
    size_threshold = (sizes.agg(F.sum("size")).first()[0] or 0) / shards / 2
    groups = sizes.groupBy("hash").agg(F.sum("size").alias("size"))
    return [
        group["hash"] for group in groups.filter(col("size") > size_threshold).collect()
    ]


def _assign_unowned_slots(
    owners: np.ndarray, loads: np.ndarray, shards: int
) -> np.ndarray:
    """Assign each unowned slot to the least-loaded shard, largest slot first.

    Empty slots are assigned round-robin.
    """
    is_owned = (owners >= 0) & (owners < shards)
    load_heap = sorted(
        zip(np.bincount(owners[is_owned], loads[is_owned], shards), range(shards))
    )
    owners = np.where(is_owned, owners, np.arange(len(owners)) % shards)
    for slot in sorted(
        np.flatnonzero(~is_owned & (loads > 0)), key=lambda slot: -loads[slot]
    ):
        load, shard = load_heap[0]
        heapq.heapreplace(load_heap, (load + loads[slot], shard))
        owners[slot] = shard
    return owners


def _rebalance_slots(
    owners: np.ndarray, loads: np.ndarray, shards: int, tolerance: float
) -> np.ndarray:
    """Repeatedly move a slot to the smallest shard from the largest one with a movable slot."""
    owners = owners.copy()
    mean_load = loads.sum() / shards
    while True:
        totals = np.bincount(owners, loads, shards)
        gaps = totals[owners] - totals.min()
        movable_slots = np.flatnonzero(
            (gaps > tolerance * mean_load) & (loads > 0) & (loads < gaps)
        )
        if not len(movable_slots):
            return owners
        candidates = movable_slots[gaps[movable_slots] == gaps[movable_slots].max()]
        target_load = min(
            totals[owners[candidates[0]]] - mean_load, mean_load - totals.min()
        )
        owners[candidates[np.abs(loads[candidates] - target_load).argmin()]] = (
            totals.argmin()
        )


def _slot_map_filename(version: int) -> str:
    return f"slots-{version:09d}.json"

"""Bin packing of documents into training sequences by Karmarkar-Karp multiway differencing.

Documents are split into pieces, which are ordered by hash and grouped into fixed-size pools. Within
a pool, each piece starts as its own partial partition into k bins. The two most imbalanced
partitions are merged repeatedly, pairing the heaviest bin of one with the lightest of the other so
that their imbalances cancel. k starts at a lower bound on the number of bins the pool needs. An
overfull bin is rebalanced with one that has spare capacity, and k is increased if that fails.

Documents are kept whole where possible. They are split further only if their lengths prevent a
tight packing, for example when nearly all of them fill just over half a sequence.
"""

import heapq
import math
from bisect import bisect, insort
from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    inline_outer,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    when,
)

from flawdex.functions.columns import integer_divide
from flawdex.llm.documents import row_hash, unique_column_name, text_bytes
from flawdex.llm.tasks import ship_package, with_computed_columns_by_chunk
from flawdex.llm.tokenizing import TextEncoder
from flawdex.operators.ordering import number_rows
from flawdex.sources.workspace import checkpoint

CAPACITY = 2_048
POOL_PIECES = 2_048
MAX_PADDING = 0.05

# Maximum number of bins tried per rebalancing strategy before a new bin is opened.
_MAX_REBALANCE_CANDIDATES = 32

_PLACEMENT_SCHEMA = "piece bigint, sequence_id bigint, offset bigint"

_Bin = tuple[int, list[int]]


def pack_documents(
    docs: DataFrame,
    encoder: TextEncoder,
    capacity: int = CAPACITY,
    max_padding: float = MAX_PADDING,
    carry: Callable[[DataFrame], DataFrame] = lambda pieces: pieces,
) -> DataFrame:
    """Split and pack documents, limiting the padding fraction to about ``max_padding``.

    Combines `split_into_pieces` and `pack`. If the piece lengths predict too much padding, the
    texts are re-encoded and split into shorter pieces. ``carry`` may add or drop piece columns,
    such as ``ids``, before checkpointing. Nulls, duplicate rows and other columns are handled as in
    `split_into_pieces`.
    """
    staged = _StagedPieces(carry(split_into_pieces(docs, encoder, capacity)))
    max_length = choose_max_piece_length(
        staged.histogram(capacity), capacity, max_padding
    )
    if max_length < capacity:
        staged = _StagedPieces(carry(split_into_pieces(docs, encoder, max_length)))
    return staged.packed(capacity, POOL_PIECES)


def split_into_pieces(
    docs: DataFrame, encoder: TextEncoder, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each document and split it after every ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``doc_tokens``, ``start``, ``length`` and ``ids``. Token
    ids are little-endian unsigned 32-bit integers, and each token belongs to exactly one piece.

    A null or empty text yields one piece containing only the end token. Each row is treated as a
    separate document, even if its id is null or duplicated. Other columns are ignored.
    """
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)

    def split_document(encoded: bytes) -> tuple:
        ids = np.frombuffer(encoded, broadcast_encoder.value.typecode).astype("<u4")
        pieces = {
            start: ids[start : start + capacity]
            for start in range(0, len(ids), capacity)
        }
        return len(ids), [
            (start, len(piece), piece.tobytes()) for start, piece in pieces.items()
        ]

    schema = "doc_tokens bigint, pieces array<struct<start: bigint, length: bigint, ids: binary>>"
    split_docs = with_computed_columns_by_chunk(
        docs,
        schema,
        lambda texts: map(split_document, broadcast_encoder.value.encode(texts)),
        text_bytes(),
    )
    return split_docs.select("doc_id", "doc_tokens", inline_outer("pieces"))


def pack(
    pieces: DataFrame, capacity: int = CAPACITY, pool_pieces: int = POOL_PIECES
) -> DataFrame:
    """Add a ``sequence_id`` and an ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Pieces in a sequence are contiguous from offset 0. Sequence ids have gaps between pools.
    Pools are assigned by row hash, so the result is independent of row order and partitioning.
    Only the lengths are sent to the packing tasks, ``pool_pieces`` at a time.
    """
    return _StagedPieces(pieces).packed(capacity, pool_pieces)


def assemble_sequences(
    packed: DataFrame, pad_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Aggregate pieces by ``sequence_id`` into ``doc_ids``, ``lengths`` and padded ``ids``.

    A sequence is padded to ``capacity``, unless its length is a power of two.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        capacity
    )
    padded_ids = rpad(
        ids, (4 * padded_length).cast("int"), lit(pad_id.to_bytes(4, "little"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
            "n_tokens",
            padded_ids.alias("ids"),
        )
    )


def choose_max_piece_length(
    histogram: np.ndarray, capacity: int, max_padding: float
) -> int:
    """Halve the length limit from ``capacity`` until a sample pool packs within ``max_padding``.

    The pool is sampled from ``histogram``, the number of pieces of each length.
    """
    max_length, num_pieces = capacity, histogram.sum()
    ranks = np.linspace(0, num_pieces, min(num_pieces, POOL_PIECES), endpoint=False)
    sample_lengths = histogram.cumsum().searchsorted(ranks, "right").tolist()
    while sample_lengths and max_length > 1:
        sizes = np.array(
            [
                min(max_length, n - start)
                for n in sample_lengths
                for start in range(0, n, max_length)
            ]
        )
        max_bins = math.ceil(sizes.sum() / capacity / (1 - max_padding))
        if assign_bins(sizes, capacity).max() < max_bins:
            break
        max_length //= 2
    return max_length


def assign_bins(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each item a zero-based bin id, keeping bin loads balanced and within ``capacity``."""
    if not ((sizes > 0) & (sizes <= capacity)).all():
        raise ValueError(f"every length must be from 1 to {capacity}")
    lengths = sizes.tolist()
    bins = _partition_into_bins(
        range(len(lengths)), lengths, _bin_count_lower_bound(sizes, capacity)
    )
    while bins[-1][0] > capacity:
        replaced_index, new_bins = _rebalance_overfull_bin(
            bins.pop(), bins, lengths, capacity
        )
        del bins[replaced_index]
        for new_bin in new_bins:
            insort(bins, new_bin)
    return _to_bin_ids(bins, len(lengths))


def assign_bins_by_differencing(sizes: np.ndarray, num_bins: int) -> np.ndarray:
    """Assign items to ``num_bins`` bins by largest differencing. ``sizes`` must be non-empty."""
    return _to_bin_ids(
        _partition_into_bins(range(len(sizes)), sizes.tolist(), num_bins), len(sizes)
    )


class _StagedPieces:
    """Checkpointed pieces, with a separate checkpoint of each piece's id, row hash and length."""

    def __init__(self, pieces: DataFrame):
        pieces = pieces.drop("sequence_id", "offset")
        self._piece = unique_column_name(pieces, "piece")
        hash_col = unique_column_name(pieces, "lot")
        key_columns = {
            self._piece: monotonically_increasing_id(),
            hash_col: row_hash(pieces),
        }
        checkpointed = checkpoint(pieces.withColumns(key_columns))
        self._lengths = checkpoint(
            checkpointed.select(*key_columns, "length").toDF("piece", "lot", "length")
        )
        self._pieces = checkpointed.drop(hash_col)

    def histogram(self, capacity: int) -> np.ndarray:
        """Count the pieces of each length from 0 to ``capacity``."""
        counts = dict(self._lengths.groupBy("length").count().collect())
        return np.array([counts.get(length, 0) for length in range(capacity + 1)])

    def packed(self, capacity: int, pool_pieces: int) -> DataFrame:
        """Return the pieces with their assigned ``sequence_id`` and ``offset``."""
        spark = self._pieces.sparkSession
        ship_package(spark)
        # Set the partition count explicitly, or AQE would coalesce these small partitions.
        placements = (
            number_rows(self._lengths, ["lot", "length", "piece"])
            .withColumn("pool", integer_divide(col("row_num") - 1, pool_pieces))
            .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "pool")
            .groupBy("pool")
            .applyInArrow(lambda pool: _places(pool, capacity), _PLACEMENT_SCHEMA)
        )
        renamed_placements = placements.withColumnRenamed("piece", self._piece)
        return self._pieces.join(renamed_placements, self._piece).drop(self._piece)


def _places(pool: pa.Table, capacity: int) -> pa.Table:
    pool = pool.sort_by("row_num")
    sizes = pool["length"].to_numpy()
    first_id = pool["row_num"][0].as_py() - 1
    bin_ids = assign_bins(sizes, capacity)
    order = np.argsort(bin_ids, kind="stable")
    bin_ids = bin_ids[order]
    starts = sizes[order].cumsum() - sizes[order]
    offsets = starts - starts[bin_ids.searchsorted(bin_ids)]
    return pa.table(
        {
            "piece": pool["piece"].take(order),
            "sequence_id": first_id + bin_ids,
            "offset": offsets,
        }
    )


def _bin_count_lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """Compute a lower bound from the total size and how many of the n longest pieces fit per bin."""
    prefix_bounds = np.arange(1, len(sizes) + 1) / (capacity // np.sort(sizes)[::-1])
    return math.ceil(max(sizes.sum() / capacity, prefix_bounds.max()))


def _rebalance_overfull_bin(
    overfull_bin: _Bin, other_bins: list[_Bin], sizes: list[int], capacity: int
) -> tuple[int, list[_Bin]]:
    """Return the index of a bin to rebalance with, and the bins that replace the pair.

    ``other_bins`` must be sorted by ascending load. Prefers the heaviest candidate for which both
    resulting bins fit, then one that absorbs part of the overflow. Otherwise, splits the pair into
    three bins.
    """
    load, items = overfull_bin
    num_eligible = bisect(other_bins, (2 * capacity - load + 1,))
    for index in range(
        num_eligible - 1,
        -1,
        -max(1, math.ceil(num_eligible / _MAX_REBALANCE_CANDIDATES)),
    ):
        lighter, heavier = _split_into_two_bins(items + other_bins[index][1], sizes)
        if heavier[0] <= capacity:
            return index, [lighter, heavier]
    for index, (_, other_items) in enumerate(other_bins[:_MAX_REBALANCE_CANDIDATES]):
        lighter, heavier = _split_into_two_bins(items + other_items, sizes)
        if heavier[0] < load and lighter[0] <= capacity:
            return index, [lighter, heavier]
    return 0, _partition_into_bins(items + other_bins[0][1], sizes, 3)


def _split_into_two_bins(items: list[int], sizes: list[int]) -> list[_Bin]:
    """Split items into two bins by differencing, returning the lighter bin first.

    An odd number of similarly sized items would leave an imbalance of one whole item, so odd counts
    are also tried with the two smallest items merged.
    """
    singletons = sorted((-sizes[i], [i], []) for i in items)
    heaps = [singletons]
    if len(items) % 2:
        *larger, (neg_size_a, items_a, _), (neg_size_b, items_b, _) = singletons
        heaps.append(
            sorted([*larger, (neg_size_a + neg_size_b, items_a + items_b, [])])
        )
    for heap in heaps:
        while len(heap) > 1:
            (neg_diff_a, heavy_a, light_a), (neg_diff_b, heavy_b, light_b) = (
                heapq.heappop(heap),
                heapq.heappop(heap),
            )
            heapq.heappush(
                heap, (neg_diff_a - neg_diff_b, heavy_a + light_b, light_a + heavy_b)
            )
    _, heavy_a, light_a = max(heap[0] for heap in heaps)
    return [
        (sum(sizes[i] for i in bin_items), bin_items)
        for bin_items in (light_a, heavy_a)
    ]


def _partition_into_bins(
    items: Iterable[int], sizes: list[int], num_bins: int
) -> list[_Bin]:
    """Partition items into ``num_bins`` (load, items) bins by largest differencing, lightest first."""
    heap = [_PartialPartition(-sizes[i], sizes[i], [(sizes[i], [i])]) for i in items]
    heapq.heapify(heap)
    while len(heap) > 1:
        heapq.heappush(
            heap, _merge_partitions(heapq.heappop(heap), heapq.heappop(heap), num_bins)
        )
    return sorted(heap[0].windows)


def _to_bin_ids(bins: list[_Bin], num_items: int) -> np.ndarray:
    bin_ids = np.zeros(num_items, np.int64)
    for bin_id, (_, items) in enumerate(bins):
        bin_ids[items] = bin_id
    return bin_ids


class _PartialPartition(NamedTuple):
    """A heap of non-empty (load, items) bins. The most imbalanced partition sorts first."""

    evenness: int
    fullest: int
    windows: list[_Bin]


def _merge_partitions(
    left: _PartialPartition, right: _PartialPartition, num_bins: int
) -> _PartialPartition:
    """Merge bins in opposite load order. The heaviest pair with any empty bins and are unchanged."""
    small_heap, large_heap = sorted((left.windows, right.windows), key=len)
    overlap = range(len(small_heap) + len(large_heap) - num_bins)
    ascending = [heapq.heappop(small_heap) for _ in overlap]
    descending = [heapq.heappop(large_heap) for _ in overlap][::-1]
    merged = [
        (bin_a[0] + bin_b[0], bin_a[1] + bin_b[1])
        for bin_a, bin_b in zip(ascending, descending)
    ]
    for bin_ in small_heap + merged:
        heapq.heappush(large_heap, bin_)
    max_load = max(left.fullest, right.fullest, *(load for load, _ in merged))
    min_load = large_heap[0][0] if len(large_heap) == num_bins else 0
    return _PartialPartition(min_load - max_load, max_load, large_heap)

"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and multi-index hashing.

Two fingerprints within Hamming distance d differ by at most d // 2 bits in one of their two halves
(Norouzi et al., 2012). Each half therefore keys a hash table. Every fingerprint probes the small
Hamming ball around its own halves, and the candidates are verified on all 64 bits. With 32-bit
halves, the buckets (``cell``) stay sparse up to billions of fingerprints.

A large group of near-duplicates creates a few hot buckets. Their members already match on one half,
so the search recurses within each hot bucket by splitting the other half. No edges are missed, and
no probe returns more than `CELL_SIZE` fingerprints.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bit_count,
    col,
    collect_list,
    explode,
    inline,
    lit,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from xxhash import xxh64_digest

from flawdex.functions.columns import constant_array, evaluate_once
from flawdex.llm.components import local_roots, with_component_min_key
from flawdex.llm.documents import row_hash, row_key, unique_column_name, text_bytes
from flawdex.llm.tasks import (
    Batches,
    map_batches,
    with_computed_columns,
    iter_section_words,
)
from flawdex.sources.workspace import Stage, staging

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
CELL_SIZE = 256

_SEED = 42


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return a text's signed 64-bit SimHash: the bits set in over half its XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint 0.
    """
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for _, words in iter_section_words(text.lower(), shingle_words - 1):
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
        )
        hashes = np.frombuffer(
            b"".join(map(xxh64_digest, shingles, repeat(_SEED))), np.uint8
        )
        bit_counts += np.unpackbits(hashes).reshape(-1, 64).sum(axis=0, dtype=np.int32)
        num_shingles += len(hashes) // 8
    if words and not num_shingles:
        return int.from_bytes(xxh64_digest(b" ".join(words), _SEED), signed=True)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    Groups are the connected components of fingerprints within Hamming distance ``max_distance``.
    ``component_id`` is the smallest id in the group, or null if all of its ids are null. Null and
    empty texts have fingerprint 0 and are matched like any other. Rows are matched on text alone,
    even if they share an id. Other columns are ignored.
    """
    return _build_groups(docs, shingle_words, max_distance).select(
        "key.doc_id",
        col("node").alias("fingerprint"),
        col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified row from each group found by `find_near_duplicate_groups`.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by row hash.
    """
    key_col = unique_column_name(docs, "key")
    row_num_col = unique_column_name(docs, "place")
    groups = _build_groups(docs, shingle_words, max_distance)
    min_keys = (
        groups.filter(col("key") == col("first"))
        .select(col("key").alias(key_col))
        .distinct()
    )
    dedup_window = Window.partitionBy(key_col).orderBy(row_hash(docs.drop("text")))
    # Identical key types let the window and the join share one shuffle. A broadcast join would save
    # nothing, and could collect text on the driver that is small on disk but large in memory.
    return (
        docs.withColumn(key_col, row_key().cast(min_keys.schema[key_col].dataType))
        .withColumn(row_num_col, row_number().over(dedup_window))
        .filter(col(row_num_col) == 1)
        .join(min_keys.hint("merge"), key_col)
        .drop(key_col, row_num_col)
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, stage: Stage
) -> DataFrame:
    """Return edges (``one``, ``other``) over the distinct fingerprints in ``node``.

    Nodes within ``max_distance`` bits of each other are connected directly or transitively.
    """

    def is_near_duplicate(other):
        return bit_count(other.bitwiseXOR(col("node"))).between(1, max_distance)

    candidates = reduce(
        DataFrame.union, _probe_buckets(fingerprints, max_distance // 2, stage)
    )
    verified = candidates.select(
        "node", evaluate_once(F.filter("members", is_near_duplicate)).alias("close")
    )
    matches = verified.filter(array_size("close") > 0)
    return map_batches(matches, _spanning_edges, "one bigint, other bigint")


def _build_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    hash_text = partial(fingerprint, shingle_words=shingle_words)
    keyed = docs.select(row_key().alias("key"), "text")
    hashed = with_computed_columns(
        keyed, "node bigint", lambda text: (hash_text(text),), text_bytes()
    )
    with staging(docs.sparkSession) as stage:
        members = stage(hashed.drop("text"))
        edges = find_near_duplicate_edges(
            stage(members.select("node").distinct()), max_distance, stage
        )
        return with_component_min_key(members, edges)


def _probe_buckets(
    fingerprints: DataFrame, radius: int, stage: Stage
) -> Iterator[DataFrame]:
    """Yield a DataFrame per level, pairing each ``node`` with each probed bucket's ``members``."""
    entries = probes = fingerprints.withColumns({"cell": lit(0), "rest": col("node")})
    for bits in (32, 16, 8, 4, 2, 1):
        entries = _split_buckets(entries, bits)
        # At the first level both endpoints of an edge are probes, so one direction is enough.
        probes = _expand_to_neighbour_buckets(
            _split_buckets(probes, bits), bits, radius, downwards_only=bits == 32
        )
        sizes = entries.groupBy("cell").count()
        hot_buckets = stage(
            sizes.filter((col("count") > CELL_SIZE) & lit(bits > 1)).drop("count")
        )
        leaf_entries = entries.join(hot_buckets, "cell", "left_anti")
        buckets = stage(
            leaf_entries.groupBy("cell").agg(collect_list("node").alias("members"))
        )
        # Force a sort-merge join. The planner estimates the probes at the size of the fingerprints,
        # despite dozens of probes for each, and would collect them on the driver to broadcast.
        yield probes.join(buckets.hint("merge"), "cell").select("node", "members")
        if hot_buckets.isEmpty():
            return
        entries = stage(entries.join(hot_buckets, "cell", "left_semi"))
        probes = stage(probes.join(hot_buckets, "cell", "left_semi"))


def _split_buckets(rows: DataFrame, bits: int) -> DataFrame:
    """Emit two rows per input, each sub-bucketed by one half of ``rest`` and keeping the other."""
    mask = lit((1 << bits) - 1).cast("bigint")
    halves = [shiftrightunsigned("rest", shift).bitwiseAND(mask) for shift in (0, bits)]
    sub_buckets = (
        struct(
            xxhash64("cell", lit(i)).bitwiseXOR(halves[i]).alias("cell"),
            halves[1 - i].alias("rest"),
        )
        for i in (0, 1)
    )
    return rows.select("node", inline(array(*sub_buckets)))


def _expand_to_neighbour_buckets(
    rows: DataFrame, bits: int, radius: int, downwards_only: bool
) -> DataFrame:
    """Explode each row to the buckets within Hamming distance ``radius`` on the low ``bits``."""
    bit_sets = (
        indices
        for size in range(radius + 1)
        for indices in combinations(range(bits), size)
    )
    flip_masks = constant_array(
        (sum(1 << i for i in indices) for indices in bit_sets), "bigint"
    )
    neighbour = col("cell").bitwiseXOR(col("flips"))
    exploded = rows.withColumn("flips", explode(flip_masks))
    if downwards_only:
        exploded = exploded.filter(neighbour <= col("cell"))
    return exploded.select("node", neighbour.alias("cell"), "rest")


def _spanning_edges(batches: Batches) -> Batches:
    for batch in batches:
        sources = (
            batch["node"].to_numpy().repeat(batch["close"].value_lengths().to_numpy())
        )
        endpoints = np.stack([sources, batch["close"].flatten().to_numpy()])
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        roots = nodes[local_roots(len(nodes), *node_indices.reshape(2, -1))]
        yield pa.record_batch({"one": nodes, "other": roots}).filter(nodes != roots)

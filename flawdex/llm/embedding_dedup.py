"""Near-duplicate detection for embeddings, using LSH on binary codes and exact cosine verification.

1. Deduplicate identical vectors within a label into one node, and encode each node (see
   `rotation_codes`).
2. Use LSH banding to assign the nodes of a label to buckets of about `ROWS_PER_BUCKET` rows. Larger
   labels use more and wider bands, which bounds the comparisons per node in each band.
3. Prune nearly all pairs within a bucket using similarity estimates and their confidence bounds.
   Bucketing and pruning shuffle only the codes, not the vectors.
4. Join the remaining candidates to their vectors and compute exact cosine similarities. Each task
   emits edge counts and one edge per node, never the full list of pairs.

Buckets skewed by a large cluster of near duplicates are split into tiles and spread across tasks.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    array_size,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from flawdex.llm.components import local_roots, with_component_min_key
from flawdex.llm.documents import hash_128
from flawdex.llm.rotation_codes import Codes, bands_needed
from flawdex.llm.tasks import Batches, iter_chunks, map_batches
from flawdex.operators.skew import salted_join
from flawdex.sources.workspace import Stage, staging

SIMILARITY_THRESHOLD = 0.98
MISS_PROBABILITY = 1e-6
ROWS_PER_BUCKET = 512

_GROUP_KEYS = ["label", "dimensions"]
_BUCKET_KEYS = [*_GROUP_KEYS, "band", "cell"]
_TILE_KEYS = [*_BUCKET_KEYS, "low_block", "high_block"]


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    miss_probability: float = MISS_PROBABILITY,
    cell_rows: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Cluster rows of (vec_id, embedding, label) into connected components of near duplicates.

    Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row. ``n_links`` is the
    number of direct matches, ``component_id`` is the smallest id in the component, and ``kept``
    flags the rows with that id.

    Rows with the same label match if their double-precision cosine similarity is at least
    ``threshold``. There are no false positives. Banding and pruning each miss a pair exactly at the
    threshold with probability ``miss_probability``, and more similar pairs less often.

    A row has no matches if its label is null, or its vector is null, empty, zero or contains a null
    or non-finite element. Vectors of different lengths are not compared. Duplicate rows match each
    other. Null ids sort last, so ``component_id`` is null only if every id in the component is.
    Other columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < miss_probability < 1):
        raise ValueError(
            "the threshold must be above 0 and up to 1, and the odds between 0 and 1"
        )
    search = _LshSearch(threshold, miss_probability, cell_rows)
    key = struct(isnull("vec_id").alias("no_id"), "vec_id").alias("key")
    rows = vectors.select(key, col("label").cast("string"), "embedding")
    node = when(_is_valid_vector(), hash_128("label", "embedding")).otherwise(
        hash_128("key")
    )
    rows = rows.withColumn("node", node)

    with staging(vectors.sparkSession) as stage:
        valid_rows = rows.filter(_is_valid_vector()).withColumn(
            "dimensions", array_size("embedding")
        )
        row_count = count("*").alias("copies")
        nodes = stage(
            valid_rows.groupBy("node", *_GROUP_KEYS, "embedding").agg(row_count)
        )
        matches = stage(search.links(nodes, stage))
        exact_match_counts = nodes.select("node", (col("copies") - 1).alias("n_links"))
        partial_degrees = (
            matches.select("node", "n_links")
            .union(exact_match_counts)
            .filter(col("n_links") > 0)
        )
        degrees = stage(
            partial_degrees.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        )
        keys = stage(rows.select("key", "node"))
        members = salted_join(keys, degrees, ["node"], spread_by="key", how="left")
        edges = (
            matches.filter("node != root").select("node", "root").toDF("one", "other")
        )
        return with_component_min_key(members, edges).select(
            "key.vec_id",
            zeroifnull("n_links").alias("n_links"),
            col("first.vec_id").alias("component_id"),
            (col("key") == col("first")).alias("kept"),
        )


@dataclass(frozen=True)
class _LshSearch:
    threshold: float
    miss: float
    cell_rows: int

    def links(self, nodes: DataFrame, stage: Stage) -> DataFrame:
        """Return each matched ``node`` per tile, with its ``root`` and row matches (``n_links``)."""
        band_width = greatest(ceil(log2(count("*") / self.cell_rows)), lit(0)).cast(
            "int"
        )
        band_widths = stage(nodes.groupBy(*_GROUP_KEYS).agg(band_width.alias("width")))
        nodes_with_width = salted_join(
            nodes.drop("copies"), band_widths, _GROUP_KEYS, spread_by="node"
        )
        code_fields = "code binary, factors array<float>, cells array<bigint>"
        schema = f"{nodes_with_width.drop('embedding').schema.toDDL()}, {code_fields}"
        tiles = self._tiles(
            stage(map_batches(nodes_with_width, self._encode, schema)), stage
        )
        candidates = tiles.groupBy(*_TILE_KEYS).applyInArrow(
            lambda tile: self._screen(tile), tiles.schema
        )
        candidate_vectors = candidates.join(
            nodes.select("node", "embedding", "copies"), "node"
        )
        return candidate_vectors.groupBy(*_TILE_KEYS).applyInArrow(
            lambda tile: self._verify(tile), "node binary, root binary, n_links bigint"
        )

    def _tiles(self, codes: DataFrame, stage: Stage) -> DataFrame:
        """Explode nodes into one row per bucket, replicated once per block in skewed buckets."""
        entries = codes.select("*", posexplode("cells").alias("band", "cell")).drop(
            "cells"
        )
        # Two blocks form a tile of the target size. Buckets of up to three blocks are not split.
        required_blocks = ceil(2 * count("*") / self.cell_rows).alias("blocks")
        skewed_buckets = stage(
            entries.groupBy(*_BUCKET_KEYS)
            .agg(required_blocks)
            .filter(col("blocks") > 3)
        )
        num_blocks = coalesce("blocks", lit(1))
        return (
            entries.join(skewed_buckets, _BUCKET_KEYS, "left")
            .withColumn("block", pmod(xxhash64("node"), num_blocks))
            .withColumn("met", explode(sequence(lit(0), num_blocks - 1)))
            .withColumn("low_block", least("block", "met"))
            .withColumn("high_block", greatest("block", "met"))
            .drop("blocks", "met")
        )

    def _encode(self, batches: Batches) -> Batches:
        for chunk in iter_chunks(batches):
            shapes = np.stack(
                [chunk["dimensions"].to_numpy(), chunk["width"].to_numpy()], axis=1
            )
            for dimensions, band_width in np.unique(shapes, axis=0).tolist():
                rows = chunk.filter((shapes == (dimensions, band_width)).all(axis=1))
                codes = Codes.of(_to_unit_vectors(rows["embedding"]))
                num_bands = bands_needed(
                    dimensions, band_width, self.threshold, self.miss
                )
                yield (
                    rows.drop_columns("embedding")
                    .append_column(
                        "code", pa.array([signs.tobytes() for signs in codes.signs])
                    )
                    .append_column("factors", pa.array(list(codes.factors)))
                    .append_column(
                        "cells", pa.array(list(codes.band_keys(num_bands, band_width)))
                    )
                )

    def _screen(self, tile: pa.Table) -> pa.Table:
        """Return the rows of a tile that appear in at least one candidate pair."""
        return tile.take(np.union1d(*self._open_pairs(tile)))

    def _verify(self, tile: pa.Table) -> pa.Table:
        left, right = self._open_pairs(tile)
        unit_vectors = _to_unit_vectors(tile["embedding"].combine_chunks())
        row_counts = tile["copies"].to_numpy()
        candidates = np.split(right, left.searchsorted(np.arange(1, len(tile))))
        cosines = np.concatenate(
            [
                unit_vectors[rows] @ vector
                for vector, rows in zip(unit_vectors, candidates)
            ]
        )
        left = left[cosines >= self.threshold]
        right = right[cosines >= self.threshold]
        n_links = np.zeros(len(tile), np.int64)
        np.add.at(n_links, left, row_counts[right])
        np.add.at(n_links, right, row_counts[left])
        roots = tile["node"].take(local_roots(len(tile), left, right))
        result = pa.table({"node": tile["node"], "root": roots, "n_links": n_links})
        return result.filter(n_links > 0)

    def _open_pairs(self, tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the index pairs that may reach the threshold and collide in no earlier band."""
        metadata = tile.slice(0, 1).to_pylist()[0]
        blocks = tile["block"].to_numpy()
        low, high = (
            np.flatnonzero(blocks == metadata[side])
            for side in ("low_block", "high_block")
        )
        if not len(low) or not len(high):
            return low[:0], high[:0]
        signs = np.frombuffer(b"".join(tile["code"].to_pylist()), np.uint8)
        factors = _to_matrix(tile["factors"].combine_chunks())
        codes = Codes(metadata["dimensions"], signs.reshape(len(tile), -1), factors)

        cutoffs = self.threshold - codes[low].margins(
            codes[high], self.threshold, self.miss
        )
        is_candidate = codes[low].estimates(codes[high]) >= cutoffs[:, None]
        if metadata["low_block"] == metadata["high_block"]:
            ranks = pc.rank(tile["node"]).to_numpy()
            is_candidate &= ranks[:, None] < ranks
        for keys in codes.band_keys(metadata["band"], metadata["width"]).T:
            rows = np.flatnonzero(is_candidate.any(axis=1))
            is_candidate[rows] &= keys[low[rows], None] != keys[high]
        rows, columns = np.nonzero(is_candidate)
        return low[rows], high[columns]


def _is_valid_vector() -> Column:
    # Spark orders NaN above infinity, so checking the maximum also detects NaN.
    max_abs = greatest(array_max("embedding"), -array_min("embedding"))
    has_no_nulls = array_size(array_compact("embedding")) == array_size("embedding")
    return isnotnull("label") & (max_abs > 0) & (max_abs < math.inf) & has_no_nulls


def _to_matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _to_unit_vectors(embeddings: pa.ListArray) -> np.ndarray:
    vectors = _to_matrix(embeddings).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

"""Detect and remove benchmark contamination in training documents.

A hash index of the benchmark's word n-grams is broadcast. Each document's n-grams are looked up
map-side, and every match is verified word for word. Documents are not shuffled unless the
benchmark is too large for a single broadcast.
"""

import math
from collections.abc import Collection, Iterable, Iterator
from functools import partial, reduce

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    array_size,
    col,
    collect_set,
    flatten,
    length,
    lit,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)
from xxhash import xxh3_64_digest

from flawdex.llm.documents import unique_column_name, text_bytes, hash_128
from flawdex.llm.tasks import with_computed_columns, iter_section_words
from flawdex.sources.workspace import checkpoint, staging

WINDOW_WORDS = 10
MAX_BROADCAST_BYTES = 16 << 20

_SPANS = "array<struct<first_word: bigint, end_word: bigint, start: int, end: int>>"
_HITS = f"struct<n_words: bigint, n_hit: bigint, items: array<string>, spans: {_SPANS}>"
_MIXER = np.uint64(0x9E3779B97F4A7C15)
_SPACE = ord(" ")
# Translation table that preserves byte offsets: lowercases A-Z and maps non-alphanumeric ASCII
# to spaces.
_NORMALISED = bytes(
    byte if byte > 127 or bytes([byte]).isalnum() else _SPACE for byte in range(256)
).lower()


def with_benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    column: str = "hits",
) -> DataFrame:
    """Add a struct column describing each row's overlap with ``benchmark`` (item_id, text).

    Words are delimited by ASCII punctuation, whitespace and control characters, and A-Z is
    lowercased. An n-gram is ``window_words`` consecutive words of an item, or the entire item if
    it is shorter. The struct holds the word count (``n_words``), the number of words in matching
    n-grams (``n_hit``), the sorted string ids of the matching ``items``, and the matched ``spans``
    as word and code point offsets.

    Null or empty documents and items have no words. Item ids are deduplicated, and items with a
    null id can match but are not listed. A benchmark with more than ``max_broadcast_bytes`` of text
    is split into shards within that size, each requiring a pass over the documents. Only the hits
    are persisted between passes, and they are joined back once regardless of the shard count.
    """
    sc = docs.sparkSession.sparkContext
    items = benchmark.select(
        col("item_id").cast("string"), text_bytes().alias("text")
    ).distinct()
    n_shards = _required_shard_count(items, max_broadcast_bytes)

    def broadcast_index(shard_id: int) -> Broadcast:
        shard_items = items.filter(_item_shard_id(n_shards) == shard_id)
        return sc.broadcast(_WindowIndex(shard_items.collect(), window_words))

    if n_shards == 1:
        docs = docs.withColumn(column, lit(None).cast(_HITS))
    else:
        docs = _with_staged_hits(docs, map(broadcast_index, range(1, n_shards)), column)
    scan = partial(_find_hits, broadcast_index(0))
    return with_computed_columns(
        docs, f"{column} {_HITS}", scan, text_bytes(), col(column)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows that contain a benchmark n-gram. Null and empty texts are retained."""
    hits_col = unique_column_name(docs, "hits")
    annotated_df = with_benchmark_hits(docs, benchmark, window_words, column=hits_col)
    return annotated_df.filter(col(hits_col)["n_hit"] == 0).drop(hits_col)


def cut_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove matched spans from each text, keeping all rows. Texts without hits are unchanged."""
    hits_col = unique_column_name(docs, "hits")
    spans = col(hits_col)["spans"]
    segments = zip_with(
        array_prepend(spans["end"], 0),
        array_append(spans["start"], length("text")),
        lambda start, end: substring("text", start + 1, end - start),
    )
    cleaned = when(array_size(spans) > 0, array_join(segments, "")).otherwise(
        col("text")
    )
    annotated_df = with_benchmark_hits(docs, benchmark, window_words, column=hits_col)
    return annotated_df.withColumn("text", cleaned).drop(hits_col)


def _with_staged_hits(
    docs: DataFrame, indexes: Iterable[Broadcast], column: str
) -> DataFrame:
    """Add the ``items`` and ``spans`` matched by the shard indexes, or null if there are none."""
    key = unique_column_name(docs, "key")
    hits_col = unique_column_name(docs, "found")
    # Include the id in the join key to avoid skew from duplicate texts.
    keyed = docs.withColumn(key, hash_128("doc_id", "text"))

    def find_shard_hits(index: Broadcast) -> DataFrame:
        scan = partial(_find_hits, index, earlier=None)
        scanned = with_computed_columns(
            keyed.select(key, "text"), f"hits {_HITS}", scan, text_bytes()
        )
        return scanned.filter("hits.n_hit > 0").select(key, "hits.items", "hits.spans")

    with staging(docs.sparkSession) as stage:
        shard_hits = reduce(
            DataFrame.union, (stage(find_shard_hits(index)) for index in indexes)
        )
        agg_exprs = (
            flatten(collect_set(name)).alias(name) for name in ("items", "spans")
        )
        merged_hits = checkpoint(
            shard_hits.groupBy(key).agg(struct(*agg_exprs).alias(hits_col))
        )
    joined = keyed.join(merged_hits, key, "left").drop(key)
    return (
        joined
        if column == hits_col
        else joined.withColumn(column, col(hits_col)).drop(hits_col)
    )


def _required_shard_count(items: DataFrame, max_bytes: int) -> int:
    """Find a shard count that keeps each shard within ``max_bytes``, excluding its largest item."""
    n_shards, size = 1, length("text") + 1
    while True:
        loads = items.groupBy(_item_shard_id(n_shards)).agg(
            (F.sum(size) - F.max(size)).alias("load")
        )
        max_load = loads.agg(zeroifnull(F.max("load"))).first()[0]
        if max_load <= max_bytes:
            return n_shards
        n_shards = math.ceil(n_shards * max_load / max_bytes)


def _item_shard_id(n_shards: int) -> Column:
    return pmod(xxhash64("item_id", "text"), n_shards)


class _WindowIndex:
    """Index of benchmark n-grams, storing sorted hashes and offsets into each item's text."""

    def __init__(self, items: list[tuple[str | None, bytes]], window_words: int):
        self.longest = window_words
        self._ids = []
        self._texts = []
        self._sizes = set()
        hashes = [np.zeros(0, np.uint64)]
        locations = [np.zeros((3, 0), np.int32)]
        for item_id, text in items:
            if words := bytes(text).translate(_NORMALISED).split():
                size = min(window_words, len(words))
                starts = np.cumsum([0, *(len(word) + 1 for word in words)])
                bounds = np.broadcast_arrays(
                    len(self._ids), starts[:-size], starts[size:] - 1
                )
                hashes.append(_window_hashes(words, {size})[size])
                locations.append(np.array(bounds, np.int32))
                self._ids.append(item_id)
                self._texts.append(b" ".join(words))
                self._sizes.add(size)
        order = np.argsort(unsorted := np.concatenate(hashes))
        self._hashes = unsorted[order]
        self._places = np.hstack(locations).T[order]
        # Prefilter on the hash prefix to reject most n-grams without a binary search.
        prefix_bits = max(20, (8 * len(order)).bit_length())
        self._shift = np.uint64(64 - prefix_bits)
        self._occupied = np.zeros(1 << prefix_bits, bool)
        self._occupied[self._hashes >> self._shift] = True

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, int, str | None]]:
        """Yield ``(first_word, end_word, item_id)`` for each verified n-gram match in ``words``.

        Thousands of items may share an n-gram, so repeat occurrences report only one item.
        """
        verified = {}
        for size, hashes in _window_hashes(words, self._sizes).items():
            candidates = np.flatnonzero(self._occupied[hashes >> self._shift])
            lows = self._hashes.searchsorted(hashes[candidates], "left")
            highs = self._hashes.searchsorted(hashes[candidates], "right")
            for first, low, high in (
                np.array([candidates, lows, highs]).T[lows < highs].tolist()
            ):
                ngram = b" ".join(words[first : first + size])
                if ngram in verified:
                    yield first, first + size, verified[ngram]
                    continue
                for item_index, start, end in self._places[low:high].tolist():
                    if self._texts[item_index][start:end] == ngram:
                        verified[ngram] = self._ids[item_index]
                        yield first, first + size, self._ids[item_index]


def _window_hashes(words: list[bytes], sizes: Collection[int]) -> dict[int, np.ndarray]:
    word_hashes = np.frombuffer(b"".join(map(xxh3_64_digest, words)), np.uint64)
    hashes = np.zeros(len(words) + 1, np.uint64)
    hashes_by_size = {}
    for size in range(1, max(sizes, default=0) + 1):
        hashes_by_size[size] = hashes = hashes[:-1] * _MIXER + word_hashes[size - 1 :]
    return {size: hashes_by_size[size] for size in sizes}


def _find_hits(index: Broadcast, text: bytes, earlier: dict | None) -> tuple:
    """Find benchmark hits in one document and merge them with hits from earlier passes."""
    normalised = text.translate(_NORMALISED)
    earlier = earlier or {"items": [], "spans": []}
    ranges = {(span["first_word"], span["end_word"]) for span in earlier["spans"]}
    item_ids = set(earlier["items"])
    for word_offset, words in iter_section_words(normalised, index.value.longest - 1):
        for first, end, item_id in index.value.occurrences(words):
            ranges.add((word_offset + first, word_offset + end))
            item_ids.add(item_id)
    spans = _spans(normalised, ranges) if ranges else []
    n_hit = sum(end - first for first, end, _, _ in spans)
    return ((word_offset + len(words), n_hit, sorted(item_ids - {None}), spans),)


def _spans(
    normalised: bytes, ranges: set[tuple[int, int]]
) -> list[tuple[int, int, int, int]]:
    """Merge overlapping or adjacent word ranges and add their code point offsets."""
    merged = []
    for first, end in sorted(ranges):
        if merged and first <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([first, end])
    padded = np.frombuffer(b" " + normalised + b" ", np.uint8)
    in_word = padded[padded & 0xC0 != 0x80] != _SPACE
    starts, ends = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
    return [
        (first, end, int(starts[first]), int(ends[end - 1])) for first, end in merged
    ]

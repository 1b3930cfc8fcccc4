"""Store a corpus as a single stream of Huffman-coded token ids, ordered by document id.

One canonical Huffman code is built from the global token counts. The output directory contains:

- ``frames/``: Parquet files, used only as a container so that any Spark file system works. Each row
  is a frame of whole documents: their ids and lengths, the encoded ``bits``, and each block's bit
  offset in ``checkpoints``. ``first`` and ``end`` are token offsets within partition ``part``.
- ``header.json``: the code lengths, the block size and each partition's offset in the stream. It is
  written last, so a directory without it is incomplete.
"""

import json
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from flawdex.functions.columns import constant_array
from flawdex.llm.documents import text_bytes
from flawdex.llm.huffman import CanonicalCode, code_lengths
from flawdex.llm.tasks import Batches, iter_chunks, map_batches, aggregate_counters
from flawdex.llm.tokenizing import TextEncoder
from flawdex.sources.folders import Folder
from flawdex.sources.workspace import staging

IDS_PER_BLOCK = 256
IDS_PER_FRAME = 1 << 18

_HEADER_FILE = "header.json"
_TOKENIZED_SCHEMA = "doc_id bigint, tie bigint, copy bigint, ids binary, counts binary"
_FRAME_SCHEMA = (
    "part bigint, first bigint, end bigint, doc_ids array<bigint>, lengths array<bigint>, "
    "checkpoints array<bigint>, bits binary"
)


class TokenFiles:
    """A directory of compressed token ids, read back as little-endian unsigned 32-bit integers."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._frames_path = f"{self._folder.path}/frames"

    def write(
        self,
        docs: DataFrame,
        encoder: TextEncoder,
        max_code_bits: int | None = None,
        block_ids: int = IDS_PER_BLOCK,
        frame_ids: int = IDS_PER_FRAME,
    ) -> None:
        """Tokenize each full text once and write the token ids to the directory, which must be new.

        A null or empty text yields only the end token. Rows are not deduplicated. Null document ids
        sort last, and ties on document id are broken by a hash of the text. Other columns are
        ignored. Empty input produces an empty stream.

        By default, codes are at most two bits longer than a raw id, to keep the lookup table small.
        """
        sc = self._spark.sparkContext
        typecode = encoder.typecode
        tiebreakers = xxhash64("text").alias(
            "tie"
        ), monotonically_increasing_id().alias("copy")
        texts = docs.select(
            col("doc_id").cast("bigint"), *tiebreakers, text_bytes().alias("text")
        )
        tokenized = map_batches(
            texts, partial(_tokenize, sc.broadcast(encoder)), _TOKENIZED_SCHEMA
        )
        sort_keys = [asc_nulls_last("doc_id"), "tie", "copy"]
        with staging(self._spark, compression="zstd") as stage:
            tokenized = stage(tokenized)
            token_rows, count_rows = (
                tokenized.filter(isnotnull(name)) for name in ("ids", "counts")
            )
            counts = aggregate_counters(
                count_rows, col("counts"), encoder.id_count, _add_counts
            )
            lengths = code_lengths(
                counts, max_code_bits or encoder.id_count.bit_length() + 2
            )
            code = sc.broadcast(CanonicalCode(lengths, block_ids))
            sorted_docs = token_rows.repartitionByRange(
                *sort_keys
            ).sortWithinPartitions(*sort_keys)
            encode_frames = partial(_encode_frames, code, typecode, frame_ids)
            frames = map_batches(
                sorted_docs.select("doc_id", "ids"), encode_frames, _FRAME_SCHEMA
            )
            frames.write.parquet(self._frames_path)

        partition_sizes = dict(self._frames().groupBy("part").max("end").collect())
        ordered_sizes = (
            partition_sizes.get(i, 0)
            for i in range(max(partition_sizes, default=0) + 1)
        )
        header = {
            "block_ids": block_ids,
            "part_starts": list(accumulate(ordered_sizes, initial=0)),
            "code_lengths": lengths.tolist(),
        }
        self._folder.create_text(_HEADER_FILE, json.dumps(header))

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` offset in the stream and token ``ids``."""
        code, partition_offsets = self._header()
        decode = partial(_decode_documents, code)
        frames = _with_global_offsets(self._frames(), partition_offsets)
        return map_batches(frames, decode, "doc_id bigint, start bigint, ids binary")

    def stretch(self, start: int, end: int) -> DataFrame:
        """Return the token range ``[start, end)`` as ``start`` and ``ids`` per overlapping frame.

        Only overlapping partitions are read, and only overlapping blocks are decoded.
        """
        code, partition_offsets = self._header()
        part_range = (
            np.searchsorted(partition_offsets, [start, end], "right") - 1
        ).tolist()
        frames = _with_global_offsets(
            self._frames().filter(col("part").between(*part_range)), partition_offsets
        )
        overlapping = frames.filter(
            greatest("first", lit(start)) < least("end", lit(end))
        )
        decode = partial(_decode_range, code, start, end)
        return map_batches(overlapping, decode, "start bigint, ids binary")

    def _frames(self) -> DataFrame:
        return self._spark.read.schema(_FRAME_SCHEMA).parquet(self._frames_path)

    def _header(self) -> tuple[Broadcast, list[int]]:
        header = json.loads(self._folder.read_text(_HEADER_FILE))
        code = CanonicalCode(np.array(header["code_lengths"]), header["block_ids"])
        return self._spark.sparkContext.broadcast(code), header["part_starts"]


def _with_global_offsets(frames: DataFrame, partition_offsets: list[int]) -> DataFrame:
    offset = get(constant_array(partition_offsets, "bigint"), col("part").cast("int"))
    return frames.withColumns({name: col(name) + offset for name in ("first", "end")})


def _tokenize(broadcast_encoder: Broadcast, batches: Batches) -> Batches:
    """Yield a row of token ``ids`` per document, then a row with the partition's token ``counts``."""
    encoder, batch = broadcast_encoder.value, None
    counts = np.zeros(encoder.id_count, np.int64)
    for chunk in iter_chunks(batches):
        ids = encoder.encode(chunk["text"].to_pylist())
        counts += np.bincount(
            np.frombuffer(b"".join(ids), encoder.typecode), None, len(counts)
        )
        batch = chunk.drop_columns("text").append_column(
            "ids", pa.array(ids, pa.binary())
        )
        yield (batch := batch.append_column("counts", pa.nulls(len(ids), pa.binary())))
    if batch is not None:
        counts_row = {"tie": 0, "copy": 0, "counts": counts.tobytes()}
        yield pa.RecordBatch.from_pylist([counts_row], batch.schema)


def _add_counts(totals: np.ndarray, counts: bytes) -> None:
    totals += np.frombuffer(counts, np.int64)


def _encode_frames(
    code: Broadcast, typecode: str, frame_ids: int, batches: Batches
) -> Batches:
    offset = 0
    for doc_ids, token_ids in _group_into_frames(batches, typecode, frame_ids):
        stream = np.concatenate(token_ids)
        bits, block_offsets = code.value.encode(stream)
        yield pa.record_batch(
            {
                "part": [TaskContext.get().partitionId()],
                "first": [offset],
                "end": [offset := offset + len(stream)],
                "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                "lengths": [list(map(len, token_ids))],
                "checkpoints": [block_offsets.tolist()],
                "bits": [bits],
            }
        )


def _group_into_frames(
    batches: Batches, typecode: str, frame_ids: int
) -> Iterator[tuple[list, list]]:
    """Group consecutive documents into frames, flushing each once it reaches ``frame_ids`` tokens."""
    doc_ids, token_ids, num_tokens = [], [], 0
    for chunk in iter_chunks(batches):
        for row in chunk.to_pylist():
            doc_ids.append(row["doc_id"])
            token_ids.append(np.frombuffer(row["ids"], typecode))
            num_tokens += len(token_ids[-1])
            if num_tokens >= frame_ids:
                yield doc_ids, token_ids
                doc_ids, token_ids, num_tokens = [], [], 0
    if token_ids:
        yield doc_ids, token_ids


def _iter_frames(batches: Batches) -> Iterator[dict]:
    for chunk in iter_chunks(batches):
        yield from chunk.to_pylist()


def _decode_documents(code: Broadcast, batches: Batches) -> Batches:
    for frame in _iter_frames(batches):
        stream = code.value.decode(frame["bits"], np.array(frame["checkpoints"]))
        offsets = np.cumsum([0, *frame["lengths"]])
        yield pa.record_batch(
            {
                "doc_id": pa.array(frame["doc_ids"], pa.int64()),
                "start": frame["first"] + offsets[:-1],
                "ids": [
                    stream[start:end].tobytes()
                    for start, end in zip(offsets, offsets[1:])
                ],
            }
        )


def _decode_range(code: Broadcast, start: int, end: int, batches: Batches) -> Batches:
    for frame in _iter_frames(batches):
        frame_start = frame["first"]
        block_size = code.value.block_ids
        low = max(start, frame_start) - frame_start
        high = min(end, frame["end"]) - frame_start
        block_offsets = np.array(
            frame["checkpoints"][low // block_size : (high - 1) // block_size + 1]
        )
        ids = code.value.decode(frame["bits"], block_offsets)[low % block_size :][
            : high - low
        ]
        yield pa.record_batch({"start": [frame_start + low], "ids": [ids.tobytes()]})

"""Helpers for running Python in Spark tasks on chunks of a few megabytes."""

import io
import re
import threading
import zipfile
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from flawdex.llm.documents import unique_column_name
from flawdex.sources.folders import Folder
from flawdex.sources.workspace import new_temp_path

CHUNK_BYTES = 1 << 20

Batches = Iterator[pa.RecordBatch]

_ARCHIVE = "flawdex-tasks.zip"
_SHIPPING = threading.Lock()
_STRIPE_CELLS = 2_048
_WHITE_SPACE = re.compile(rb"\s")


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, whether or not it is installed there."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    with _SHIPPING:
        # If the package is not a directory, it came from an archive that spark-submit distributes.
        if not package_dir.is_dir() or any(
            path.endswith(_ARCHIVE) for path in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.write(module, module.relative_to(package_dir.parent))
        folder = Folder(spark, new_temp_path(spark, "code"))
        folder.create_bytes(_ARCHIVE, buffer.getvalue())
        sc.addPyFile(f"{folder.path}/{_ARCHIVE}")


def map_batches(
    rows: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this package to the executors and apply ``function`` with ``mapInArrow``."""
    ship_package(rows.sparkSession)
    return rows.mapInArrow(function, schema)


def with_computed_columns(
    rows: DataFrame, schema: str, compute: Callable[..., tuple], *inputs: Column
) -> DataFrame:
    """Add the columns in ``schema`` by calling ``compute`` on each row's ``inputs``.

    Only the input columns are sent to Python. Existing columns with the same names are replaced.
    """
    return with_computed_columns_by_chunk(rows, schema, partial(map, compute), *inputs)


def with_computed_columns_by_chunk(
    rows: DataFrame,
    schema: str,
    compute: Callable[..., Iterable[tuple]],
    *inputs: Column,
) -> DataFrame:
    """Add columns like `with_computed_columns`, but call ``compute`` once per chunk.

    ``compute`` takes one list per input column and yields one result per row.
    """
    ship_package(rows.sparkSession)
    result_schema = StructType.fromDDL(schema)
    result_type = to_arrow_type(result_schema)

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_chunks(batches):
            columns = (column.to_pylist() for column in chunk.flatten())
            yield pa.array(list(compute(*columns)), result_type)

    # Mark the UDF nondeterministic, or Catalyst would inline it into later filters and rerun it.
    compute_udf = arrow_udf(compute_batches, result_schema).asNondeterministic()
    arguments = struct(*(value.alias(str(i)) for i, value in enumerate(inputs)))
    result_col = unique_column_name(rows, "computed")
    new_cols = {name: col(result_col)[name] for name in result_schema.names}
    return (
        rows.withColumn(result_col, compute_udf(arguments))
        .withColumns(new_cols)
        .drop(result_col)
    )


def aggregate_counters(
    rows: DataFrame,
    value: Column,
    num_counters: int,
    update: Callable[[np.ndarray, bytes], None],
) -> np.ndarray:
    """Build a fixed-size counter array by calling ``update(counters, value)`` for every row.

    Each task computes partial counts and splits them into stripes, which are summed in parallel.
    """

    def count_partition(batches: Batches) -> Batches:
        counters = np.zeros(num_counters, np.int64)
        for chunk in iter_chunks(batches):
            for content in chunk.column(0).to_pylist():
                update(counters, content)
        starts = range(0, num_counters, _STRIPE_CELLS)
        yield _stripes_to_batch(
            {start: counters[start : start + _STRIPE_CELLS] for start in starts}
        )

    def merge_counts(batches: Batches) -> Batches:
        sums = defaultdict(int)
        for start, counts in _read_stripes(batches):
            sums[start] = sums[start] + counts
        yield _stripes_to_batch(sums)

    schema = "start bigint, counts binary"
    partial_counts = map_batches(rows.select(value), count_partition, schema)
    merged_counts = map_batches(
        partial_counts.repartition("start"), merge_counts, schema
    )
    totals = np.zeros(num_counters, np.int64)
    for start, counts in _read_stripes(merged_counts.toArrow().to_batches()):
        totals[start : start + len(counts)] = counts
    return totals


def iter_chunks[T: (pa.Array, pa.RecordBatch)](batches: Iterable[T]) -> Iterator[T]:
    """Yield each batch in slices of about `CHUNK_BYTES`."""
    for batch in batches:
        rows_per_chunk = max(1, len(batch) * CHUNK_BYTES // max(1, batch.nbytes))
        for start in range(0, len(batch), rows_per_chunk):
            yield batch.slice(start, rows_per_chunk)


def iter_sections(text: bytes) -> Iterator[bytes]:
    """Yield the full text in sections of about `CHUNK_BYTES`, splitting before whitespace."""
    start = 0
    while boundary := _WHITE_SPACE.search(text, start + CHUNK_BYTES):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def iter_section_words(text: bytes, overlap: int) -> Iterator[tuple[int, list[bytes]]]:
    """Yield (first word index, words) per section, including up to ``overlap`` preceding words."""
    offset, words = 0, []
    for section in iter_sections(text):
        num_consumed = max(0, len(words) - overlap)
        offset = offset + num_consumed
        words = words[num_consumed:] + section.split()
        yield offset, words


def _stripes_to_batch(stripes: dict[int, np.ndarray]) -> pa.RecordBatch:
    nonzero = {
        start: counts.tobytes() for start, counts in stripes.items() if counts.any()
    }
    columns = [
        pa.array(list(nonzero), pa.int64()),
        pa.array(list(nonzero.values()), pa.binary()),
    ]
    return pa.record_batch(columns, names=["start", "counts"])


def _read_stripes(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    for chunk in iter_chunks(batches):
        for stripe in chunk.to_pylist():
            yield stripe["start"], np.frombuffer(stripe["counts"], np.int64)

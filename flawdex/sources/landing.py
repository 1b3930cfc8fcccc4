"""Batch and streaming readers for raw files in landing folders.

Each page becomes one row, so it has to fit in a task's memory. Empty files yield no row.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    make_valid_utf8,
    regexp_extract,
    regexp_replace,
    timestamp_add,
    unix_seconds,
)

from flawdex.functions.times import timestamp_literal
from flawdex.sources.inputs import create_file_stream_reader

_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)
_PAGE_FILE_PATTERN = r"/page-([0-9]{1,12})-([0-9]{1,6})\.json\z"
_OFFSETS_PER_ATTEMPT = 10**12


def read_page_files(
    spark: SparkSession, folder: str, run_id: int = 0, streaming: bool = False
) -> DataFrame:
    """Read one run's fetched pages from files named ``page-<offset>-<attempt>.json``.

    Each retry uses a new file name because a file stream never reprocesses the same path.
    """
    start_index = regexp_extract("path", _PAGE_FILE_PATTERN, 1).try_cast("bigint")
    attempt = regexp_extract("path", _PAGE_FILE_PATTERN, 2).try_cast("int")
    epoch_seconds = unix_seconds("modificationTime")
    text = make_valid_utf8(col("content").cast("string"))
    return (
        _files(spark, folder, streaming)
        .filter(col("path").rlike(_PAGE_FILE_PATTERN))
        .select(
            (attempt * _OFFSETS_PER_ATTEMPT + start_index).alias("fetch_id"),
            lit(run_id).cast("bigint").alias("run_id"),
            start_index.alias("start_index"),
            attempt.alias("attempt"),
            timestamp_add(
                "SECOND", epoch_seconds, timestamp_literal("1970-01-01")
            ).alias("fetched_at"),
            regexp_replace(text, "\\A\N{BYTE ORDER MARK}", "").alias("body"),
        )
    )


def list_files(spark: SparkSession, folder: str, streaming: bool = False) -> DataFrame:
    """Recursively list the ``path`` of every file in a folder, without opening any of them."""
    return _files(spark, folder, streaming).select("path")


def _files(spark: SparkSession, folder: str, streaming: bool) -> DataFrame:
    reader = create_file_stream_reader(spark) if streaming else spark.read
    return reader.option("recursiveFileLookup", True).load(
        folder, "binaryFile", _BINARY_FILE_SCHEMA
    )

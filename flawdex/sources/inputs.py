"""Readers for the input tables at ``<data_dir>/<name>.parquet``, each a single file or a folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, lit
from pyspark.sql.streaming import DataStreamReader

from flawdex.schemas import TABLE_SCHEMAS

FILES_PER_BATCH = 10_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return (
        spark.range(0)
        .select(inline(lit(None).cast(f"ARRAY<STRUCT<{schema}>>")))
        .limit(0)
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a file stream."""
    reader = create_file_stream_reader(spark, files_per_batch).schema(
        TABLE_SCHEMAS[name]
    )
    # A file stream accepts a plain path only if it is a folder; a glob can also match one file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int = FILES_PER_BATCH
) -> DataStreamReader:
    """Create a stream reader that picks up every new file, regardless of its age.

    The default ``maxFileAge`` would skip files more than a week old.
    """
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )

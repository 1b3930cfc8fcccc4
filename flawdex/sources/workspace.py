"""Storage for intermediate results that survives executor loss.

Results are written to the shared folder configured in ``spark.checkpoint.dir``. Only a local
session may leave it unset, in which case a temporary folder is used until the process exits.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from flawdex.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Stage = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's subfolder of the checkpoint directory."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(
            spark.conf.get(CHECKPOINT_SETTING, None) or _get_local_folder(spark)
        )
    return context.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder, truncating its lineage."""
    get_shared_folder(df.sparkSession)
    # Re-alias the columns, or a semi join between the checkpoint and its source can fail.
    return df.toDF(*df.columns).checkpoint()


@contextmanager
def staging(spark: SparkSession, compression: str = "snappy") -> Iterator[Stage]:
    """Yield a function that writes a DataFrame to temporary Parquet files and reads it back.

    Unlike a checkpoint, a staged table supports column pruning and gives the planner its true size.
    The scratch folder is created with a random name and removed when the context exits.
    """
    with Folder(spark, get_shared_folder(spark)).scratch() as scratch_dir:

        def stage(df: DataFrame) -> DataFrame:
            path = f"{scratch_dir}/{uuid.uuid4().hex}"
            df.write.parquet(path, compression=compression)
            return spark.read.schema(df.schema).parquet(path)

        yield stage


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for reuse within the context. Spark recomputes any lost partitions."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def _get_local_folder(spark: SparkSession) -> str:
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    folder = tempfile.mkdtemp(prefix="flawdex-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder

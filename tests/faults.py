"""Helpers for injecting faults into a running job and detecting which files it modified."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from flawdex.sources.catalog import Catalog
from flawdex.sources.folders import Folder
from flawdex.sources.stored import StoredTable


class Stopped(Exception):
    """Raised to simulate a crash."""


@contextmanager
def stopping_before(table: StoredTable | Catalog) -> Iterator[None]:
    """Simulate a crash after the table's new files are written but before they are committed."""
    original_create_text = Folder.create_text

    def create_text_or_fail(folder: Folder, name: str, text: str) -> None:
        if Path(folder.path).is_relative_to(table.path):
            raise Stopped(table.path)
        original_create_text(folder, name, text)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "create_text", create_text_or_fail)
        yield


@contextmanager
def losing_executor_state(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by repeatedly dropping shuffle output and cached blocks.

    The interval between failures grows so that every job eventually completes.
    """
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def drop_executor_state() -> None:
        interval = 0.05
        while not stop_event.wait(interval := interval * 1.01):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs().keys()):
                spark_env.blockManager().master().removeRdd(rdd_id, False)

    fault_thread = threading.Thread(target=drop_executor_state)
    fault_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_thread.join()


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Map every file under a directory to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }

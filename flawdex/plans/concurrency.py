"""Concurrent execution of a job's independent writes."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *writes: Callable[[], object]) -> None:
    """Run the writes concurrently so that small ones can use the cores a large one leaves idle.

    Waits for all writes to finish, then raises the first exception in submission order, if any.
    """
    with ThreadPoolExecutor(len(writes)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write)) for write in writes
        ]
    for future in futures:
        future.result()

"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the input tables defined in `flawdex.schemas.TABLE_SCHEMAS`. A query that runs
a job writes to a new destination in the session's checkpoint folder and returns the job's output.
Call the job directly to write its output elsewhere.

Each module has a ``<module>_sql`` counterpart with equivalent DuckDB SQL, used by the tests.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def get_queries_by_name() -> dict[str, Query]:
    """Return the public functions of this package's query modules, keyed by name."""
    names = [module_info.name for module_info in pkgutil.iter_modules(__path__)]
    modules = [
        import_module(f"{__name__}.{name}")
        for name in names
        if not name.endswith("_sql")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }

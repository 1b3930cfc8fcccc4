"""Helpers for comparing the built-in queries against their reference SQL."""

import math
import re
from collections.abc import Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from flawdex.queries import Query, get_queries_by_name
from flawdex.schemas import TABLE_SCHEMAS

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def _get_reference_sql(query: Query) -> str | None:
    module = f"{query.__module__}_sql"
    return (
        getattr(import_module(module), query.__name__.upper())
        if find_spec(module)
        else None
    )


QUERIES = get_queries_by_name()
REFERENCE_SQL = {
    name: sql for name, query in QUERIES.items() if (sql := _get_reference_sql(query))
}


def run_sql(
    statement: str, data_dir: Path
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a statement in DuckDB and return its columns (with Spark type names) and rows."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = data_dir / f"{table}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(table)
        result = connection.sql(statement)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def assert_matches_sql(result_df: DataFrame, statement: str, data_dir: Path) -> None:
    expected_dtypes, expected_rows = run_sql(statement, data_dir)
    assert result_df.dtypes == expected_dtypes
    assert_same_rows(result_df.collect(), expected_rows)


def compare_all(
    spark: SparkSession, names: Iterable[str], data_dir: Path
) -> dict[str, Future]:
    """Run comparisons concurrently, since a single query on small tables leaves most cores idle."""

    def compare(name: str) -> None:
        result_df = QUERIES[name](spark.newSession(), str(data_dir))
        assert not re.search(
            "Cartesian|NestedLoop|Python|Pandas", get_physical_plan(result_df)
        )
        assert_matches_sql(result_df, REFERENCE_SQL[name], data_dir)

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(compare, name) for name in names}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal ignoring order, with tolerance for floating-point rounding."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_is_same, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_key(row: tuple) -> list[str]:
    return [
        f"{value:.6f}" if isinstance(value, float) else repr(value) for value in row
    ]


def _is_same(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=1e-12)
    return actual == expected

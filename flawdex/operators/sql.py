"""Expose the catalog as a temporary view for ad hoc SQL queries."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from flawdex.functions.times import timestamp_literal
from flawdex.operators.records import normalize_nan_scores
from flawdex.schemas import CATALOG_COLUMNS

TABLE_NAME = "cves"


def register_catalog_view(catalog: DataFrame, view_name: str = TABLE_NAME) -> None:
    """Register the nine catalog columns as a temporary view, converting NaN scores to null."""
    normalize_nan_scores(catalog).select(*CATALOG_COLUMNS).createOrReplaceTempView(
        view_name
    )


def query_catalog(
    catalog: DataFrame,
    query: str,
    parameters: Mapping[str, object] | None = None,
    view_name: str = TABLE_NAME,
) -> DataFrame:
    """Run a SQL query on the catalog, binding ``parameters`` to its ``:name`` markers as values."""
    register_catalog_view(catalog, view_name)
    sql_args = {
        name: timestamp_literal(value) if isinstance(value, datetime) else value
        for name, value in (parameters or {}).items()
    }
    return catalog.sparkSession.sql(query, args=sql_args)

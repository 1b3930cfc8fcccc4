"""Operators for CSV shards, given as one row per file with ``file_name`` and full ``file_text``."""

from collections.abc import Callable, Collection
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    array_size,
    col,
    count,
    explode,
    explode_outer,
    get,
    isnull,
    lit,
    posexplode,
    size,
    sort_array,
    when,
)

from flawdex.functions.columns import empty_to_null, evaluate_once, full_match
from flawdex.functions.csv_text import (
    DECIMAL_PATTERN,
    INTEGER,
    split_fields,
    split_records,
)
from flawdex.schemas import CSV_COLUMNS, RECORD_FIELDS

# CSV files that are not shards: a previous combined output and a test download.
EXCLUDED_NAMES = ("cves.csv", "test.csv")

_UNSCORED_COLUMNS = CSV_COLUMNS[:5]
_TYPES_NARROWEST_FIRST = ["empty", "integer", "double", "string"]


def parse_shard_records(
    files: DataFrame, excluded: Collection[str] = EXCLUDED_NAMES
) -> DataFrame:
    """Parse each shard into flat records using its own header, without a shuffle.

    Missing columns, missing or empty fields, and scores that are not decimal numbers become null.
    All other text is unchanged, and records are not deduplicated.
    """

    def get_field(name: str) -> Column:
        return get("fields", array_position("header", name) - 1)

    return (
        _get_readable_shards(files, excluded)
        .select("header", explode("records").alias("record"))
        .select("header", evaluate_once(split_fields("record")).alias("fields"))
        .select(*build_flat_columns(get_field))
    )


def build_flat_columns(get_field: Callable[[str], Column]) -> list[Column]:
    """Build the flat record columns. ``get_field`` returns the raw text for a CSV column name."""
    values = {
        field.flat: empty_to_null(get_field(field.csv)) for field in RECORD_FIELDS
    }
    score = when(
        full_match(values["basescore"], DECIMAL_PATTERN),
        values["basescore"].cast("double"),
    )
    return [
        value.alias(name) for name, value in (values | {"basescore": score}).items()
    ]


def union_shards(*shards: DataFrame) -> DataFrame:
    """Union parsed shards by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), shards
    )


def build_file_inventory(
    files: DataFrame, excluded: Collection[str] = EXCLUDED_NAMES
) -> DataFrame:
    """Return each file's read status, with the layout and record count of readable shards."""
    header = col("header")
    status = (
        when(~_is_csv(), "not_csv")
        .when(_is_excluded(excluded), "excluded")
        .when(isnull("file_text") | full_match("file_text", r"[\r\n]*"), "empty")
        .when(~array_contains(header, "id"), "no_id")
        .otherwise("read")
    )
    layout = (
        when(header == lit(list(CSV_COLUMNS)), "wide")
        .when(header == lit(list(_UNSCORED_COLUMNS)), "narrow")
        .when(sort_array(header) == lit(sorted(CSV_COLUMNS)), "reordered")
        .otherwise("other")
    )
    is_readable = col("status") == "read"
    shard_text = when(_is_csv() & ~_is_excluded(excluded), col("file_text"))
    return (
        _with_header_and_records(files, shard_text)
        .withColumn("status", status)
        .select(
            "file_id",
            "folder",
            "file_name",
            "status",
            when(is_readable, layout).alias("layout"),
            when(is_readable, size("records")).cast("bigint").alias("record_count"),
        )
    )


def infer_types(
    files: DataFrame, excluded: Collection[str] = EXCLUDED_NAMES
) -> DataFrame:
    """Return the non-empty count and narrowest compatible type for each column of each shard."""
    value = col("value")
    type_rank = (
        when(value.isNull(), _TYPES_NARROWEST_FIRST.index("empty"))
        .when(full_match(value, INTEGER), _TYPES_NARROWEST_FIRST.index("integer"))
        .when(
            full_match(value, DECIMAL_PATTERN), _TYPES_NARROWEST_FIRST.index("double")
        )
        .otherwise(_TYPES_NARROWEST_FIRST.index("string"))
    )
    return (
        _get_readable_shards(files, excluded)
        .select("file_id", "header", explode_outer("records").alias("record"))
        .select(
            "file_id", "header", evaluate_once(split_fields("record")).alias("fields")
        )
        .select("file_id", "fields", posexplode("header").alias("place", "column_name"))
        .withColumn("value", empty_to_null(get("fields", col("place"))))
        .groupBy("file_id", (col("place") + 1).alias("column_position"), "column_name")
        .agg(
            count(value).alias("filled_count"),
            get(lit(_TYPES_NARROWEST_FIRST), F.max(type_rank)).alias("inferred_type"),
        )
    )


def _get_readable_shards(files: DataFrame, excluded: Collection[str]) -> DataFrame:
    shards = files.filter(_is_csv() & ~_is_excluded(excluded))
    parsed_shards = _with_header_and_records(shards, col("file_text"))
    return parsed_shards.filter(array_contains("header", "id"))


def _with_header_and_records(files: DataFrame, text: Column) -> DataFrame:
    return (
        files.withColumn("lines", evaluate_once(split_records(text)))
        .withColumn("header", evaluate_once(split_fields(get("lines", 0))))
        .withColumn("records", F.slice("lines", 2, array_size("lines")))
    )


def _is_csv() -> Column:
    return col("file_name").contains(".csv")


def _is_excluded(excluded: Collection[str]) -> Column:
    return col("file_name").isin(*excluded)

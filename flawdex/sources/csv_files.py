"""Read and write CSV datasets in the shard dialect: a header, doubled quotes and no index column.

All values round-trip unchanged. Null is written as an empty field, and an empty string as ``""``.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, regexp_extract, repeat, when
from pyspark.sql.types import StructType

from flawdex.functions.columns import empty_to_null
from flawdex.schemas import RECORD_FIELDS

# Spark's defaults would escape with backslashes, trim values and end a record at any line break.
_DIALECT_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Cap the file size: a multiline CSV file is not splittable, so a single task reads it.
WRITE_OPTIONS = _DIALECT_OPTIONS | {"maxRecordsPerFile": "100000"}

READ_OPTIONS = _DIALECT_OPTIONS | {
    # An empty field is always null. A random sentinel ensures no other value is parsed as null.
    "nullValue": uuid.uuid4().hex,
    # The default is the NUL character, which the parser would then drop from quoted fields.
    "charToEscapeQuoteEscaping": '"',
}

_NEGATIVE_EXPONENT_PATTERN = r"(-?)([0-9])\.([0-9]*?)0*E-([0-9]+)"


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new CSV dataset."""
    with_plain_decimals(df).write.options(**WRITE_OPTIONS).csv(path)


def with_plain_decimals(df: DataFrame) -> DataFrame:
    """Cast double columns to strings, expanding negative exponents to decimal notation.

    Spark would format 0.0005 as 5.0E-4, which is not a valid score in a shard.
    """

    def format_decimal(name: str) -> Column:
        text = col(name).cast("string")
        sign, leading_digit, fraction, exponent = (
            regexp_extract(text, _NEGATIVE_EXPONENT_PATTERN, group)
            for group in (1, 2, 3, 4)
        )
        zeros = repeat(lit("0"), exponent.try_cast("int") - 1)
        expanded = concat(sign, lit("0."), zeros, leading_digit, fraction)
        return when(text.contains("E-"), expanded).otherwise(text)

    return df.withColumns(
        {
            name: format_decimal(name)
            for name, data_type in df.dtypes
            if data_type == "double"
        }
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read CSV files that share one header. Without a schema, an extra pass infers the types."""
    return spark.read.options(**READ_OPTIONS).csv(
        path, schema=schema, inferSchema=schema is None
    )


def to_shard(records: DataFrame) -> DataFrame:
    """Rename flat record columns to the feed's names and replace empty strings with null."""
    string_columns = [
        name for name, data_type in records.dtypes if data_type == "string"
    ]
    normalized = records.withColumns(
        {name: empty_to_null(name) for name in string_columns}
    )
    return normalized.withColumnsRenamed(
        {field.flat: field.csv for field in RECORD_FIELDS}
    )


def from_shard(df: DataFrame) -> DataFrame:
    """Rename shard columns to their flat record names."""
    return df.withColumnsRenamed({field.csv: field.flat for field in RECORD_FIELDS})

"""Column expressions for documents whose ids may be null or duplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnull,
    lit,
    lpad,
    struct,
    unhex,
    xxhash64,
)

from flawdex.functions.columns import ColumnOrName


def text_or_empty() -> Column:
    """Return the ``text`` column, replacing null with an empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary")


def row_key() -> Column:
    """Build a composite key from the id and text hash that sorts by id, nulls last."""
    return struct(
        isnull("doc_id").alias("no_id"), "doc_id", xxhash64("text").alias("hash")
    )


def hash_128(*values: ColumnOrName) -> Column:
    """Compute a 128-bit hash, since 64-bit collisions are likely across billions of values."""
    halves = (lpad(F.hex(xxhash64(lit(seed), *values)), 16, "0") for seed in (1, 2))
    return unhex(concat(*halves))


def row_hash(df: DataFrame) -> Column:
    """Hash all columns of each row, regardless of their names and types."""
    columns = (
        col(f"`{name.replace('`', '``')}`").cast("string") for name in df.columns
    )
    return xxhash64(lit(0), *columns)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name

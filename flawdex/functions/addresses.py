"""Expressions for a record's reference URLs, stored as a semicolon-delimited string."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    lit,
    lower,
    regexp_extract_all,
    split,
    transform,
    when,
)

from flawdex.functions.columns import ColumnOrName, as_column

URL_SEPARATOR = ";"

_HOST_PATTERN = r"(?:\A|;)[A-Za-z]+://([^/:?#;]+)"


def join_urls(urls: Column) -> Column:
    """Concatenate the non-null URLs in order, returning an empty string if there are none."""
    return array_join(urls, URL_SEPARATOR)


def pieces(urls: ColumnOrName) -> Column:
    """Split on ';', preserving order, empty segments and duplicates.

    Null or empty input returns an empty array.
    """
    return when(as_column(urls) != "", split(urls, URL_SEPARATOR)).otherwise(array())


def distinct_pieces(urls: ColumnOrName) -> Column:
    """Return the distinct non-empty segments."""
    return array_distinct(array_remove(pieces(urls), ""))


def distinct_urls(urls: ColumnOrName) -> Column:
    """Return the distinct segments that have a URL scheme.

    This excludes the trailing segments produced by splitting a URL that itself contains ';'.
    """
    return array_distinct(
        F.filter(pieces(urls), lambda segment: segment.contains("://"))
    )


def hosts(urls: ColumnOrName) -> Column:
    """Extract the lowercase host of each segment that starts with a scheme, keeping duplicates."""
    return transform(regexp_extract_all(urls, lit(_HOST_PATTERN), 1), lower)

"""Helpers for building column expressions."""

import json
from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    coalesce,
    col,
    explode,
    from_json,
    isnotnull,
    lit,
    nullif,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

ColumnOrName = Column | str

NOT_AVAILABLE = "N/A"


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal sent to the JVM in one call; ``lit`` makes several per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true if there are none."""
    return reduce(and_, conditions, lit(True))


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names of the conditions that evaluate to true."""
    return array_compact(
        array(*(when(cond, name) for name, cond in conditions.items()))
    )


def count_non_null(*values: ColumnOrName) -> Column:
    """Count the non-null values across the given columns in each row."""
    return sum(isnotnull(value).cast("int") for value in values)


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform integer division, which stays exact beyond double precision."""
    return call_function("div", as_column(dividend), lit(divisor))


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def null_to_not_available(text: ColumnOrName) -> Column:
    """Replace null with 'N/A'."""
    return coalesce(text, lit(NOT_AVAILABLE))


def full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``^...$``, reject a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def digest(*values: ColumnOrName) -> Column:
    """Compute a SHA-256 digest to reduce shuffle size when large values are only compared.

    Nulls compare equal to each other and differ from empty strings. Argument position is
    significant.
    """
    fields = (as_column(value).alias(str(index)) for index, value in enumerate(values))
    return unhex(sha2(to_json(struct(*fields)), 256))


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator for use in ``select`` or ``withColumn``.

    Catalyst inlines ordinary expressions into downstream filters, which would parse a large
    document several times. The generator acts as an optimization barrier.
    """
    return explode(array(value))

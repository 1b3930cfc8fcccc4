"""Parse CSV text stored in a column.

Spark's CSV reader applies one header to all files by position. Each shard has its own header, so
shards are parsed here instead. Quoted fields may contain commas, doubled quotes and line breaks.
Backslashes are literal, and records end in LF or CRLF.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

from flawdex.functions.columns import ColumnOrName, as_column

INTEGER = "-?[0-9]+"
DECIMAL_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"[^"]*")*+(?:[^,\r\n]+|\r(?!\n))*+'
_RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"


def split_records(text: ColumnOrName) -> Column:
    """Split CSV text into records, header first, dropping line terminators and blank lines."""
    return array_remove(regexp_extract_all(text, lit(_RECORD_PATTERN), 1), "")


def split_fields(record: ColumnOrName) -> Column:
    """Split a CSV record into unquoted field values."""
    record = as_column(record)
    fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    unquoted = transform(fields, _unquote)
    return when(record.contains('"'), unquoted).otherwise(split(record, ","))


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )

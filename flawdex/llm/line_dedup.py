"""Line-level deduplication, to remove boilerplate such as menus, notices and licence lines.

Lines are counted by hash, so the texts are shuffled only once, for the join with the positions of
the lines to drop. Only built-in Spark functions are used.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    col,
    collect_set,
    count_distinct,
    get,
    isnotnull,
    length,
    lit,
    posexplode,
    sequence,
    split,
    struct,
    transform,
    translate,
    when,
    zeroifnull,
)

from flawdex.functions.columns import evaluate_once
from flawdex.llm.documents import row_key, unique_column_name, text_or_empty, hash_128
from flawdex.operators.skew import salted_join
from flawdex.sources.workspace import checkpoint, staging

MIN_DOCUMENTS = 2
MIN_LENGTH = 10


def drop_repeated_lines(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    min_length: int = MIN_LENGTH,
    keep_first: bool = True,
    column: str = "line_counts",
) -> DataFrame:
    """Remove repeated lines from ``text`` and add a struct of ``n_lines`` and ``n_dropped``.

    Lines are split on line feeds and compared after trimming ASCII whitespace and lowercasing A-Z.
    A line is dropped if it has at least ``min_length`` code points and occurs in at least
    ``min_documents`` documents. With ``keep_first``, the document with the smallest id among them
    keeps all of its occurrences.

    A null or empty text counts as one empty line and is left unchanged. A text becomes empty if all
    its lines are dropped. Rows with the same id count as one document, as do all rows with a null
    id. Null ids sort last.
    """
    key_col, lines_col, dropped_col = (
        unique_column_name(docs, name) for name in ("key", "lines", "dropped")
    )
    dropped_positions = _dropped_positions(
        docs, min_documents, min_length, keep_first
    ).toDF(key_col, dropped_col)
    retained_positions = array_except(
        sequence(lit(0), array_size(lines_col) - 1), dropped_col
    )
    cleaned_text = array_join(
        transform(retained_positions, lambda position: get(lines_col, position)), "\n"
    )
    text = when(isnotnull(dropped_col), cleaned_text).otherwise(
        col("text").cast("string")
    )
    counts = struct(
        array_size(lines_col).cast("bigint").alias("n_lines"),
        zeroifnull(array_size(dropped_col)).cast("bigint").alias("n_dropped"),
    )
    return (
        docs.withColumn(key_col, row_key())
        .join(dropped_positions, key_col, "left")
        .withColumn(lines_col, _split_lines())
        .withColumns({"text": text, column: counts})
        .drop(key_col, lines_col, dropped_col)
    )


def _dropped_positions(
    docs: DataFrame, min_documents: int, min_length: int, keep_first: bool
) -> DataFrame:
    """Return the ``key`` of each affected row and the positions of the lines to drop."""
    document_key = struct("key.no_id", "key.doc_id")
    with staging(docs.sparkSession) as stage:
        lines = stage(_hashed_lines(docs, min_length))
        repeated_lines = stage(
            lines.groupBy("line")
            .agg(
                count_distinct(document_key).alias("documents"),
                F.min("key.doc_id").alias("first"),
            )
            .filter(col("documents") >= min_documents)
        )
        dropped_lines = salted_join(lines, repeated_lines, ["line"], spread_by="key")
        if keep_first:
            dropped_lines = dropped_lines.filter(
                ~col("key.doc_id").eqNullSafe(col("first"))
            )
        return checkpoint(dropped_lines.groupBy("key").agg(collect_set("position")))


def _hashed_lines(docs: DataFrame, min_length: int) -> DataFrame:
    trimmed = btrim("line", lit(string.whitespace))
    lowercased = translate("line", string.ascii_uppercase, string.ascii_lowercase)
    # Compute the key in a separate projection to avoid rehashing the full text for every line.
    return (
        docs.select(evaluate_once(row_key()).alias("key"), "text")
        .select("key", posexplode(_split_lines()).alias("position", "line"))
        .withColumn("line", evaluate_once(trimmed))
        .filter(length("line") >= min_length)
        .withColumn("line", lowercased)
        .withColumn("line", hash_128("line"))
    )


def _split_lines() -> Column:
    return split(text_or_empty(), "\n")

"""Term frequencies and vocabulary for record descriptions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    equal_null,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    zeroifnull,
)

from flawdex.functions.columns import evaluate_once
from flawdex.functions.keywords import terms
from flawdex.functions.times import timestamp_literal
from flawdex.operators.ordering import group_by_text


def count_terms(catalog: DataFrame) -> DataFrame:
    """Return one row per record and distinct term, with the term frequency in ``occurrences``.

    Each record's terms are sorted and run-length encoded to avoid a shuffle.
    """
    run_ends = F.filter(
        sequence(lit(1), size("terms")),
        lambda index: ~equal_null(get("terms", index - 1), get("terms", index)),
    )
    end = col("end")
    previous_end = zeroifnull(get("run_ends", col("run") - 1))
    return (
        catalog.filter(isnotnull("description"))
        .withColumn("terms", evaluate_once(sort_array(terms("description"))))
        .withColumn("run_ends", evaluate_once(run_ends))
        .select("*", posexplode("run_ends").alias("run", "end"))
        .select(
            get("terms", end - 1).alias("term"),
            "id",
            "published_date",
            (end - previous_end).alias("occurrences"),
        )
    )


def build_vocabulary(term_counts: DataFrame) -> DataFrame:
    """Aggregate `count_terms` output into record count, occurrence count and newest id per term."""
    newest_first_key = timestamp_literal("1970-01-01") - col("published_date")
    return (
        group_by_text(term_counts, "term")
        .agg(
            count("*").alias("record_count"),
            F.sum("occurrences").alias("occurrence_count"),
            F.min(struct(isnull("published_date"), newest_first_key, "id"))["id"].alias(
                "newest_id"
            ),
        )
        .select("term", "record_count", "occurrence_count", "newest_id")
    )

"""Top-N lists of catalog records. Every sort breaks ties by id, so results are deterministic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    desc_nulls_last,
    explode,
    isnotnull,
    lit,
    sequence,
)

from flawdex.functions.scores import round_score
from flawdex.functions.times import TimestampLike, day_of, timestamp_literal, month_of
from flawdex.operators.ordering import top_n_rows, top_n_rows_per_group
from flawdex.operators.records import normalize_nan_scores

DEFAULT_LIMIT = 10

# The home page treats records published after 00:00 on this date as recent.
RECENT_AFTER = "2021-02-04"


def most_recent(catalog: DataFrame, count: int = DEFAULT_LIMIT) -> DataFrame:
    """Return the most recently published records."""
    return top_n_rows(
        normalize_nan_scores(catalog), [desc_nulls_last("published_date"), "id"], count
    )


def recently_scored(
    catalog: DataFrame, published_after: TimestampLike = RECENT_AFTER
) -> DataFrame:
    """Return records with an attack vector, published strictly after ``published_after``."""
    return _filter_assessed(catalog).filter(
        col("published_date") > timestamp_literal(published_after)
    )


def most_critical(
    catalog: DataFrame,
    published_after: TimestampLike = RECENT_AFTER,
    count: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Return the highest-scoring records from `recently_scored`."""
    ranked = top_n_rows(
        recently_scored(catalog, published_after), _score_desc_order(), count
    )
    return ranked.select(*_entry_columns(), "published_date")


def home_lists(
    catalog: DataFrame, published_after: TimestampLike = RECENT_AFTER
) -> DataFrame:
    """Return the union of `most_recent` and `most_critical`, labelled by ``list_name``."""
    recent = most_recent(catalog).select(*_entry_columns(), "published_date")
    combined = recent.withColumn("list_name", lit("recent")).unionByName(
        most_critical(catalog, published_after).withColumn("list_name", lit("critical"))
    )
    return combined.select(
        "list_name", "row_num", "id", "published_date", "base_score", "base_severity"
    )


def most_critical_per_month(
    catalog: DataFrame, count: int = DEFAULT_LIMIT
) -> DataFrame:
    """Return the highest-scoring records for each publication month and attack vector."""
    group_keys = ["published_month", "attack_vector"]
    scored = _filter_assessed(catalog).filter(isnotnull("base_score"))
    with_month = scored.withColumn("published_month", month_of("published_date"))
    return top_n_rows_per_group(
        with_month, group_keys, _score_desc_order(), count
    ).select(*group_keys, *_entry_columns())


def most_critical_per_day(
    catalog: DataFrame, window_days: int = 30, count: int = DEFAULT_LIMIT
) -> DataFrame:
    """Compute `most_critical` for each day over a sliding ``window_days`` window ending that day.

    Only the top records of each publication day can appear in any list, so the rest are pruned
    before exploding to one row per window. The window start is exclusive: a record published
    exactly at midnight expires one day earlier, so it is ranked separately during pruning.
    """
    published_day = day_of("published_date")
    midnight_offset = (
        col("published_date") == published_day.cast("timestamp_ntz")
    ).cast("int")
    with_date_range = _filter_assessed(catalog).withColumns(
        {
            "first_day": published_day,
            "last_day": date_add(published_day, window_days - 1 - midnight_offset),
        }
    )
    max_published_day = catalog.agg(F.max(published_day)).scalar()
    candidates = (
        top_n_rows_per_group(
            with_date_range, ["first_day", "last_day"], _score_desc_order(), count
        )
        .filter(col("first_day") <= col("last_day"))
        .withColumn("list_day", explode(sequence("first_day", "last_day")))
        .filter(col("list_day") <= max_published_day)
    )
    ranked = top_n_rows_per_group(candidates, ["list_day"], _score_desc_order(), count)
    return ranked.select("list_day", *_entry_columns())


def _filter_assessed(catalog: DataFrame) -> DataFrame:
    return normalize_nan_scores(
        catalog.filter(isnotnull("published_date") & isnotnull("attack_vector"))
    )


def _score_desc_order() -> list[Column]:
    return [desc_nulls_last("base_score"), col("id")]


def _entry_columns() -> list[Column | str]:
    return [
        "row_num",
        "id",
        round_score("base_score", 2).alias("base_score"),
        "base_severity",
    ]

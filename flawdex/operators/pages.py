"""Decode landed feed pages, stored as one row per fetch with the raw response in ``body``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, explode, posexplode, when

from flawdex.functions.columns import evaluate_once
from flawdex.functions.feed_json import OK, PageBody, key_paths, outline
from flawdex.schemas import ITEM_SCHEMA, JSON_ITEM_SCHEMA
from flawdex.sources.workspace import checkpoint

# These schemas control how much of each item is decoded. The parser skips all other fields.
EMPTY_ITEM_SCHEMA = "STRUCT<>"
ID_ONLY_ITEM_SCHEMA = "STRUCT<cve STRUCT<CVE_data_meta STRUCT<ID STRING>>>"
FULL_ITEM_SCHEMA = f"STRUCT<{JSON_ITEM_SCHEMA}>"
RAW_ITEM_SCHEMA = "STRING"


def decode_pages(fetches: DataFrame, item_schema: str = FULL_ITEM_SCHEMA) -> DataFrame:
    """Parse each response body once and replace it with the decoded fields.

    ``status`` is 'corrupt' unless the body is one complete JSON value, 'ok' if that has an integer
    total and an array of items, and 'bad_envelope' otherwise. Valid pages get ``total_results``,
    ``item_count`` and ``items``; invalid pages keep their raw body in ``failed_body``.
    """
    body = PageBody(col("body"), item_schema)
    return (
        fetches.withColumn("_parsed", evaluate_once(body.parse()))
        .withColumn("_page", evaluate_once(body.page(col("_parsed"))))
        .select(
            *(name for name in fetches.columns if name != "body"),
            "_page.status",
            "_page.total_results",
            array_size("_page.items").cast("bigint").alias("item_count"),
            "_page.items",
            when(col("_page.status") != OK, col("body")).alias("failed_body"),
        )
    )


def page_status(fetches: DataFrame) -> DataFrame:
    """Classify every fetch without decoding its items."""
    projected = fetches.select("fetch_id", "run_id", "start_index", "body")
    return decode_pages(projected, EMPTY_ITEM_SCHEMA).drop("items")


def unusable_pages(pages: DataFrame) -> DataFrame:
    """Return the decoded pages whose status is not 'ok', with their raw bodies."""
    return pages.filter(col("status") != OK).drop(
        "total_results", "item_count", "items"
    )


def page_items(pages: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode decoded pages into one row per item, with a 0-based ``item_position``."""
    items = col("items").cast(f"ARRAY<STRUCT<{ITEM_SCHEMA}>>")
    exploded = pages.select(
        *passthrough_columns, posexplode(items).alias("item_position", "item")
    )
    return exploded.select(*passthrough_columns, "item_position", "item.*")


def profile_json_paths(fetches: DataFrame) -> DataFrame:
    """Report the frequency and first and last seen times of each JSON path in valid pages' items.

    Items are first aggregated by JSON structure (``outline``). There are few distinct structures,
    so extracting paths once per structure is much cheaper than once per item.
    """
    items = decode_pages(fetches, RAW_ITEM_SCHEMA).select(
        "fetched_at", explode("items").alias("item")
    )
    structure_stats = checkpoint(
        items.groupBy(outline("item").alias("outline")).agg(
            count("*").alias("items"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    total_items = structure_stats.agg(F.sum("items")).scalar()
    return (
        structure_stats.withColumn("field_path", explode(key_paths("outline")))
        .groupBy("field_path")
        .agg(
            F.sum("items").alias("item_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .select(
            "field_path",
            "item_count",
            (col("item_count") / total_items).alias("item_share"),
            "first_seen",
            "last_seen",
        )
    )

"""Link records that share reference URLs or mention one another."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    min_by,
    posexplode,
    regexp_extract_all,
    when,
    xxhash64,
)

from flawdex.functions.addresses import distinct_urls
from flawdex.operators.graphs import find_roots, connected_components
from flawdex.operators.ordering import group_by_text
from flawdex.operators.skew import find_hot_keys, salted_join
from flawdex.schemas import RECORD_ID_PATTERN


def related_groups(catalog: DataFrame) -> DataFrame:
    """Group records connected by shared URLs, using each group's minimum id as ``group_id``."""
    members = connected_components(_shared_url_edges(catalog)).withColumnRenamed(
        "node", "id"
    )
    groups = group_by_text(members, "component").agg(
        F.min("id").alias("group_id"), count("*").alias("group_size")
    )
    group_assignments = salted_join(members, groups, ["component"], spread_by="id")
    return catalog.join(group_assignments, "id", "left").select(
        "id",
        coalesce("group_id", "id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def mention_roots(catalog: DataFrame) -> DataFrame:
    """Find each record's root, taking the first other catalog record it mentions as its parent."""
    mentioned_ids = regexp_extract_all("description", lit(RECORD_ID_PATTERN), 0)
    mentions = catalog.select(
        col("id").alias("node"), posexplode(mentioned_ids).alias("place", "parent")
    ).filter(col("node") != col("parent"))
    catalog_ids = catalog.select(col("id").alias("parent"))
    valid_mentions = salted_join(
        mentions, catalog_ids, ["parent"], spread_by="node", how="left_semi"
    )
    roots = find_roots(
        group_by_text(valid_mentions, "node").agg(
            min_by("parent", "place").alias("parent")
        )
    )

    has_parent = isnotnull("parent")
    return catalog.join(roots.withColumnRenamed("node", "id"), "id", "left").select(
        "id",
        col("parent").alias("parent_id"),
        when(has_parent, col("root")).otherwise(col("id")).alias("root_id"),
        when(has_parent, col("hops")).otherwise(0).alias("hops"),
        (has_parent & isnull("root")).alias("is_loop"),
    )


def _shared_url_edges(catalog: DataFrame) -> DataFrame:
    """Build edges from each record citing a URL to the minimum id citing it, avoiding all pairs.

    A URL with a million citations thus produces a million edges. Hot URLs are salted: records are
    linked within each salt bucket, and the buckets' minimum ids are then linked in the same way.
    """
    citations = catalog.select(
        col("id").alias("one"), explode(distinct_urls("reference_urls")).alias("url")
    )
    hot_urls = find_hot_keys(citations, "url")
    salt = hot_urls.salt("url", spread_by="one")

    def link_to_min_id(df: DataFrame, *extra_partition_keys: Column) -> DataFrame:
        min_id = F.min("one").over(
            Window.partitionBy(xxhash64("url"), "url", *extra_partition_keys)
        )
        return df.select("one", min_id.alias("other")).filter(
            col("one") != col("other")
        )

    bucket_min_ids = (
        citations.filter(hot_urls.include("url"))
        .groupBy("url", salt)
        .agg(F.min("one").alias("one"))
    )
    return link_to_min_id(citations, salt).union(link_to_min_id(bucket_min_ids))

"""Extract and aggregate the reference URLs cited by records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    equal_null,
    explode,
    get,
    lit,
    pmod,
    posexplode,
    sort_array,
    xxhash64,
)

from flawdex.functions.addresses import distinct_urls, hosts, pieces
from flawdex.functions.columns import evaluate_once

_BUCKETS_PER_FREQUENT_URL = 32


def explode_urls(catalog: DataFrame) -> DataFrame:
    """Explode ``reference_urls`` into one row per entry, unmodified and numbered from 1."""
    exploded = catalog.select(
        "id", posexplode(pieces("reference_urls")).alias("place", "url")
    )
    return exploded.select("id", (col("place") + 1).alias("reference_number"), "url")


def cited_hosts(catalog: DataFrame) -> DataFrame:
    """Return link, record and critical record counts and the publication date range per host.

    Each record is counted only at its first link to a host, which avoids a shuffle on host and id.
    """
    is_first_link = ~equal_null(get("hosts", col("place") - 1), "host")
    return (
        catalog.withColumn("hosts", evaluate_once(sort_array(hosts("reference_urls"))))
        .select("*", posexplode("hosts").alias("place", "host"))
        .groupBy("host")
        .agg(
            count("*").alias("link_count"),
            count_if(is_first_link).alias("record_count"),
            count_if(is_first_link & (col("base_severity") == "CRITICAL")).alias(
                "critical_count"
            ),
            F.min("published_date").alias("first_published"),
            F.max("published_date").alias("last_published"),
        )
    )


def frequent_urls(catalog: DataFrame, one_in: int = 1_000) -> DataFrame:
    """Return the URLs that account for at least ``1 / one_in`` of all citations, with exact counts.

    Most URLs are cited once and are not worth shuffling. The first pass counts citations in a fixed
    number of hash buckets. A frequent URL implies a frequent bucket, and at most ``one_in`` buckets
    can be frequent, so the second pass counts only the URLs in those buckets. This is coarse
    counting from Fang et al., "Computing Iceberg Queries Efficiently" (1998).
    """
    bucket = pmod(xxhash64("url"), lit(one_in * _BUCKETS_PER_FREQUENT_URL))
    citations = catalog.select(
        explode(distinct_urls("reference_urls")).alias("url")
    ).withColumn("bucket", bucket)
    citation_count = count("*").alias("citation_count")
    is_frequent = col("citation_count") * one_in >= col("total_citations")
    frequent_buckets = (
        citations.groupBy("bucket")
        .agg(citation_count)
        .withColumn(
            "total_citations", F.sum("citation_count").over(Window.partitionBy())
        )
        .filter(is_frequent)
        .select("bucket", "total_citations")
    )
    return (
        citations.join(broadcast(frequent_buckets), "bucket")
        .groupBy("url")
        .agg(citation_count, F.max("total_citations").alias("total_citations"))
        .filter(is_frequent)
    )

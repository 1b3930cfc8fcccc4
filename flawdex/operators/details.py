"""Look up records by exact id match, individually or in bulk from a request log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    regexp_replace,
    size,
    struct,
    upper,
    when,
    zeroifnull,
)

from flawdex.functions.addresses import pieces
from flawdex.functions.scores import detail_score_label, metric_label
from flawdex.functions.times import TimestampLike, day_of, hour_of, timestamp_literal
from flawdex.operators.lists import DEFAULT_LIMIT
from flawdex.operators.lookups import build_key_filter
from flawdex.operators.ordering import top_n_rows_per_group, with_running_max
from flawdex.operators.records import loadable
from flawdex.operators.skew import find_hot_keys, salted_join


def lookup_record(catalog: DataFrame, cve_id: str) -> DataFrame:
    """Return the record with the given id, or an empty DataFrame if there is none."""
    return catalog.filter(col("id") == cve_id)


def detail(catalog: DataFrame, cve_id: str) -> DataFrame:
    """Return a record's detail view: one row per URL, or a single row numbered 0 if it has none."""
    urls = posexplode_outer(pieces("reference_urls")).alias("place", "url")
    return (
        lookup_record(catalog, cve_id)
        .select("*", urls)
        .select(
            "id",
            zeroifnull(col("place") + 1).alias("reference_number"),
            "url",
            *_display_columns(),
            "attack_complexity",
        )
    )


def resolve_lookups(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each distinct request with ``is_found`` and the matching record's detail columns."""
    details = catalog.select(
        col("id").alias("cve_id"),
        lit(True).alias("is_found"),
        *_display_columns(),
        size(pieces("reference_urls")).cast("bigint").alias("reference_count"),
    )
    joined = salted_join(
        requests.select("request_id", "cve_id").distinct(),
        details,
        ["cve_id"],
        spread_by="request_id",
        how="left",
        hot=find_hot_keys(requests, "cve_id"),
    )
    return joined.select("request_id", *details.columns).fillna(False, ["is_found"])


def most_viewed(
    requests: DataFrame, catalog: DataFrame, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Return each day's most requested records with their share of that day's successful lookups."""
    daily_counts = _requests_per_id(
        requests.distinct(), day_of("requested_at").alias("request_day")
    )
    views = daily_counts.join(catalog.select("id", "base_severity"), "id")
    daily_totals = views.groupBy("request_day").agg(
        F.sum("requests").alias("day_total")
    )
    return (
        top_n_rows_per_group(views, ["request_day"], [desc("requests"), "id"], limit)
        .join(daily_totals, "request_day")
        .select(
            "request_day",
            "row_num",
            "id",
            "base_severity",
            col("requests").alias("view_count"),
            (col("requests") / col("day_total")).alias("day_share"),
        )
    )


def hourly_outcomes(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return hourly counts of lookups, misses and hits on unscored records.

    Every row is counted, so ``requests`` must already be deduplicated.
    """
    records = catalog.select("id", isnull("base_severity").alias("is_unscored"))
    key_filter = build_key_filter(requests.select(col("cve_id").alias("id")), "id")

    def count_requests_if(condition: Column) -> Column:
        return F.sum(when(condition, col("requests")).otherwise(0))

    return (
        _requests_per_id(requests, hour_of("requested_at").alias("hour_start"))
        .join(key_filter(records), "id", "left")
        .groupBy("hour_start")
        .agg(
            F.sum("requests").alias("request_count"),
            count_requests_if(isnull("is_unscored")).alias("miss_count"),
            count_requests_if(col("is_unscored")).alias("unscored_count"),
        )
    )


def near_misses(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the requested ids that match a record only after trimming and uppercasing."""
    catalog_ids = catalog.select("id")
    normalized_id = upper(regexp_replace("cve_id", r"\A\s+|(?<!\s)\s+\z", ""))
    return (
        requests.select("request_id", "cve_id", normalized_id.alias("id"))
        .filter(col("id") != col("cve_id"))
        .groupBy("cve_id", "id")
        .agg(count_distinct("request_id").alias("request_count"))
        .join(catalog_ids, "id", "left_semi")
        .join(catalog_ids.toDF("cve_id"), "cve_id", "left_anti")
    )


def snapshot_drift(
    requests: DataFrame, source_records: DataFrame, snapshot_at: TimestampLike
) -> DataFrame:
    """Compare each distinct lookup's record as of request time with its version in a snapshot.

    The record as of a timestamp is the id's latest revision among the rows loaded by then.
    """
    record = struct("lastmodified_date", "row_id", "base_score", "base_severity").alias(
        "live"
    )
    revisions = loadable(source_records).select(
        col("id").alias("cve_id"), col("loaded_at"), record
    )
    distinct_requests = requests.select(
        "request_id", "cve_id", "requested_at"
    ).distinct()
    events = distinct_requests.unionByName(
        revisions.withColumnRenamed("loaded_at", "requested_at"),
        allowMissingColumns=True,
    )
    hot_keys = find_hot_keys(
        requests.select("cve_id").union(source_records.select("id")), "cve_id"
    )
    resolved_events = with_running_max(
        events, "cve_id", "requested_at", "live", hot_keys
    )
    snapshot = (
        revisions.filter(col("loaded_at") <= timestamp_literal(snapshot_at))
        .groupBy("cve_id")
        .agg(F.max("live").alias("snapshot"))
    )

    def has_changed(field: str) -> Column:
        return ~col("live")[field].eqNullSafe(col("snapshot")[field])

    status = (
        when(isnull("live"), "not_found")
        .when(isnull("snapshot"), "not_in_snapshot")
        .when(has_changed("base_score") | has_changed("base_severity"), "rescored")
        .when(has_changed("lastmodified_date"), "revised")
        .otherwise("current")
    )
    lookups = resolved_events.filter(isnotnull("request_id"))
    joined = salted_join(
        lookups, snapshot, ["cve_id"], spread_by="request_id", how="left", hot=hot_keys
    )
    return joined.select(
        *distinct_requests.columns,
        col("live.row_id").alias("live_row_id"),
        "live.base_score",
        "live.base_severity",
        col("snapshot.row_id").alias("snapshot_row_id"),
        status.alias("status"),
    )


def _requests_per_id(requests: DataFrame, period: Column) -> DataFrame:
    """Count requests per id and period. Aggregating before the join avoids skew from hot keys."""
    return requests.groupBy(period, col("cve_id").alias("id")).agg(
        count("*").alias("requests")
    )


def _display_columns() -> list[Column | str]:
    return [
        "description",
        "published_date",
        "lastmodified_date",
        detail_score_label("base_score", "base_severity").alias("score_label"),
        "base_severity",
        metric_label("attack_vector", "base_severity").alias("vector_label"),
    ]

"""Operators for download runs, which read the feed using offset pagination.

A run's planned pages begin at its ``start_index``. If that page is valid, further pages are planned
every ``page_size`` items while the offset is below its total. Totals on later pages are ignored.

All operators are joins or aggregations over small per-page rows. No run is processed sequentially
in a single task, so they tolerate skew where one run has most of the pages.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from flawdex.functions.columns import integer_divide
from flawdex.functions.feed_json import OK
from flawdex.functions.times import minutes_between
from flawdex.operators.ordering import max_row_per_key, explode_range
from flawdex.operators.pages import ID_ONLY_ITEM_SCHEMA, decode_pages
from flawdex.operators.skew import HotKeys, find_hot_keys, salted_join
from flawdex.sources.workspace import checkpoint

Attempt = Literal["first", "last"]

OFFSET_KEY = ["run_id", "start_index"]


def offset_coverage(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Return each planned offset with its latest fetch status, or 'missing' if never fetched."""
    latest_fetches = _deduplicate_fetches(pages, "last")
    start = col("start_index")
    page_size = col("page_size")
    total = col("total_results")
    last_step = when(
        total > start, integer_divide(total - start - 1, page_size)
    ).otherwise(0)
    steps = explode_range(
        _with_totals(runs, latest_fetches, "left"), lit(0), last_step, "step"
    )
    return (
        steps.select("run_id", (start + col("step") * page_size).alias("start_index"))
        .join(latest_fetches, OFFSET_KEY, "left")
        .select(
            *OFFSET_KEY, coalesce("status", lit("missing")).alias("status"), "fetch_id"
        )
    )


def valid_prefix(
    runs: DataFrame, pages: DataFrame, attempt: Attempt = "last"
) -> DataFrame:
    """Return each run's planned pages that precede its first missing or invalid page.

    ``attempt`` selects which fetch of an offset to use. Every page has its run's ``total_results``.
    """
    valid_pages = _deduplicate_fetches(pages, attempt).filter(col("status") == OK)
    hot_keys = find_hot_keys(valid_pages, "run_id")
    planned_pages = _planned_pages(runs, valid_pages, hot_keys)
    return (
        _join_runs(
            planned_pages,
            _first_gaps(planned_pages).select("run_id", "first_gap"),
            hot_keys,
        )
        .filter(col("start_index") < col("first_gap"))
        .select(*OFFSET_KEY, "fetch_id", "item_count", "total_results")
    )


def run_outcomes(
    runs: DataFrame, prefix_pages: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Summarize each run's `valid_prefix` and compute the offset to resume from.

    ``outcome`` is 'no_data' if the first page fails, 'stopped' if a later one does, and 'complete'
    otherwise. ``passthrough_columns`` are copied from ``runs`` to the output.
    """
    run_counts = prefix_pages.groupBy("run_id").agg(
        F.max("total_results").alias("total_results"),
        count("*").alias("pages_kept"),
        F.sum("item_count").alias("items_kept"),
    )
    resume_index = _offset_if_planned(
        col("start_index") + col("pages_kept") * col("page_size")
    )
    outcome = (
        when(col("pages_kept") == 0, "no_data")
        .when(resume_index.isNotNull(), "stopped")
        .otherwise("complete")
    )
    return (
        runs.join(run_counts, "run_id", "left")
        .fillna(0, ["pages_kept", "items_kept"])
        .select(
            "run_id",
            "page_size",
            outcome.alias("outcome"),
            resume_index.alias("resume_index"),
            "total_results",
            "pages_kept",
            "items_kept",
            *passthrough_columns,
        )
    )


def progress(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the completed page count and lowest pending offset for each run with fetches.

    Planned pages may complete in any order, once any fetch of them is valid. The total comes from
    the first valid fetch at the run's start offset. ``pages`` is read several times, so it should
    be materialized to avoid reparsing.
    """
    valid_pages = (
        pages.filter(col("status") == OK)
        .groupBy(*OFFSET_KEY)
        .agg(min_by("total_results", "fetch_id").alias("total_results"))
    )
    gaps = _first_gaps(
        _planned_pages(runs, valid_pages, find_hot_keys(pages, "run_id"))
    )
    failures = pages.groupBy("run_id").agg(
        count_if(col("status") != OK).alias("failed_fetches")
    )
    return (
        runs.join(failures, "run_id")
        .join(gaps, "run_id", "left")
        .select(
            "run_id",
            "total_results",
            zeroifnull("pages_done").alias("pages_done"),
            _offset_if_planned(coalesce("first_gap", "start_index")).alias(
                "next_index"
            ),
            "failed_fetches",
        )
    )


def retry_outcomes(pages: DataFrame) -> DataFrame:
    """Summarize retries and recoveries of offsets whose first fetch failed, by failure type."""
    first_fetch = min_by(struct("status", "http_status"), "fetch_id")
    first_success = F.min(when(col("status") == OK, col("fetched_at")))
    return (
        pages.groupBy(*OFFSET_KEY)
        .agg(
            first_fetch.alias("first"),
            count("*").alias("fetches"),
            minutes_between(F.min("fetched_at"), first_success).alias(
                "minutes_to_recover"
            ),
        )
        .filter(col("first.status") != OK)
        .groupBy("first.status", "first.http_status")
        .agg(
            count("*").alias("failed_pages"),
            count_if(col("fetches") > 1).alias("retried_pages"),
            count("minutes_to_recover").alias("recovered_pages"),
            avg("minutes_to_recover").alias("avg_minutes_to_recover"),
        )
    )


def paging_drift(runs: DataFrame, fetches: DataFrame) -> DataFrame:
    """Compute pagination drift metrics per run: changing totals, duplicate ids and short pages."""
    decoded = decode_pages(fetches, ID_ONLY_ITEM_SCHEMA).select(
        *OFFSET_KEY,
        "fetch_id",
        "total_results",
        "item_count",
        col("items.cve.CVE_data_meta.ID").alias("ids"),
    )
    valid_pages = max_row_per_key(decoded, OFFSET_KEY, ["fetch_id"]).filter(
        isnotnull("total_results")
    )
    pages = _join_runs(
        valid_pages,
        runs.select("run_id", "page_size"),
        find_hot_keys(fetches, "run_id"),
    )
    is_short = (col("item_count") < col("page_size")) & (
        col("start_index") + col("item_count") < col("total_results")
    )
    # Explode each page into its distinct ids plus one null. The null group holds the page-level
    # metrics, so id-level and page-level metrics are computed in a single pass.
    per_id = (
        pages.withColumn("id", explode(array_union("ids", array(lit(None)))))
        .groupBy("run_id", "id")
        .agg(
            count("*").alias("pages"),
            F.sum("item_count").alias("items"),
            count_if(is_short).alias("short_pages"),
            F.min("total_results").alias("min_total"),
            F.max("total_results").alias("max_total"),
        )
    )

    def sum_page_metric(metric: str) -> Column:
        return F.sum(when(isnull("id"), col(metric)))

    return per_id.groupBy("run_id").agg(
        sum_page_metric("pages").alias("page_count"),
        sum_page_metric("items").alias("item_count"),
        F.min("min_total").alias("min_total"),
        F.max("max_total").alias("max_total"),
        count("id").alias("distinct_ids"),
        count(when(col("pages") > 1, col("id"))).alias("repeated_ids"),
        sum_page_metric("short_pages").alias("short_pages"),
    )


def _deduplicate_fetches(pages: DataFrame, attempt: Attempt) -> DataFrame:
    """Keep one fetch per offset, checkpointed so downstream reads don't reparse response bodies."""
    rank = {"first": -col("fetch_id"), "last": col("fetch_id")}[attempt]
    summaries = pages.select(
        *OFFSET_KEY, "fetch_id", "status", "total_results", "item_count"
    )
    return checkpoint(max_row_per_key(summaries, OFFSET_KEY, [rank]))


def _with_totals(runs: DataFrame, pages: DataFrame, how: str) -> DataFrame:
    joined = runs.join(pages, OFFSET_KEY, how)
    return joined.select(*OFFSET_KEY, "page_size", "total_results")


def _planned_pages(
    runs: DataFrame, valid_pages: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    plans = _with_totals(runs, valid_pages, "inner").withColumnRenamed(
        "start_index", "first_index"
    )
    relative_offset = col("start_index") - col("first_index")
    is_later_page = (relative_offset > 0) & (relative_offset % col("page_size") == 0)
    return _join_runs(valid_pages.drop("total_results"), plans, hot_keys).filter(
        (relative_offset == 0)
        | (is_later_page & (col("start_index") < col("total_results")))
    )


def _first_gaps(planned_pages: DataFrame) -> DataFrame:
    """Return each run's page count and the lowest missing offset that directly follows a page.

    A run has planned pages only if its first page is present, so that offset is its first gap.
    """
    offset = col("start_index")
    presence_by_offset = create_map(
        offset, lit(True), offset + col("page_size"), lit(False)
    )
    return (
        planned_pages.select(
            "*", explode(presence_by_offset).alias("offset", "is_here")
        )
        .groupBy("run_id", "total_results", "offset")
        .agg(bool_or("is_here").alias("is_here"))
        .groupBy("run_id")
        .agg(
            F.max("total_results").alias("total_results"),
            count_if("is_here").alias("pages_done"),
            F.min(when(~col("is_here"), col("offset"))).alias("first_gap"),
        )
    )


def _offset_if_planned(offset: Column) -> Column:
    """Return ``offset`` if it is below the run's total or the total is unknown, otherwise null."""
    total = col("total_results")
    return when(total.isNull() | (offset < total), offset)


def _join_runs(pages: DataFrame, per_run: DataFrame, hot_keys: HotKeys) -> DataFrame:
    return salted_join(
        pages, per_run, ["run_id"], spread_by="start_index", hot=hot_keys
    )

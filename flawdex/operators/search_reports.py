"""Aggregate reports over saved searches, and batch pagination for a log of page requests."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    sequence,
    size,
    unix_date,
    zeroifnull,
)

from flawdex.functions.columns import null_to_not_available, integer_divide
from flawdex.functions.scores import nan_to_null, round_score, score_statistics
from flawdex.functions.times import day_of, month_of
from flawdex.operators.lookups import build_key_filter
from flawdex.operators.ordering import explode_range, number_rows
from flawdex.operators.saved_searches import CRITERIA, SavedSearches
from flawdex.operators.search import (
    PER_PAGE,
    display_columns,
    hit_order,
    pagination_columns,
)
from flawdex.operators.skew import find_hot_keys, salted_join
from flawdex.sources.workspace import cached, checkpoint

FACETS = ["base_severity", "attack_vector", "attack_complexity"]

# Pages with more rows than this are split into parts, joined to their requests in separate tasks.
PAGE_PART_ROWS = 100_000

_PAGE_KEY = ["search_id", "page", "per_page"]
_PART_KEY = [*_PAGE_KEY, "part"]
_DAY_KEY = ["search_id", "tier", "day"]
_SHOWN = ["id", "published_date", "base_score", "base_severity"]
_BLOCK_ROWS = 256
_UNDATED = -(2**31)


def summarize_searches(forms: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each form's validity, hit count, matching record count and score statistics."""
    searches = SavedSearches(forms)
    search_stats = (
        searches.matches(catalog)
        .groupBy("search_id", "base_score")
        .agg(F.sum(size("tiers")).alias("hits"), count("*").alias("records"))
        .groupBy("search_id")
        .agg(
            F.sum("hits").alias("total"),
            F.sum("records").alias("record_count"),
            *score_statistics("base_score", col("hits")),
        )
    )
    summaries = searches.forms.select("search_id", "is_valid").join(
        search_stats, "search_id", "left"
    )
    return summaries.fillna(0, ["total", "record_count"])


def facet_counts(forms: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count each form's matches by severity, by attack vector and by attack complexity."""
    return (
        SavedSearches(forms)
        .matches(catalog)
        .groupBy(
            "search_id",
            *(null_to_not_available(facet).alias(facet) for facet in FACETS),
        )
        .agg(count("*").alias("records"))
        .unpivot(["search_id", "records"], FACETS, "facet", "facet_value")
        .groupBy("search_id", "facet", "facet_value")
        .agg(F.sum("records").alias("record_count"))
    )


def monthly_matches(forms: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the match count, share of records and max score per form and publication month."""
    dated_records = catalog.filter(isnotnull("published_date")).withColumn(
        "published_month", month_of("published_date")
    )
    monthly_totals = dated_records.groupBy("published_month").agg(
        count("*").alias("month_size")
    )
    return (
        SavedSearches(forms)
        .matches(dated_records)
        .groupBy("search_id", "published_month")
        .agg(
            count("*").alias("record_count"),
            F.max(nan_to_null("base_score")).alias("highest"),
        )
        .join(monthly_totals, "published_month")
        .select(
            "search_id",
            "published_month",
            "record_count",
            (col("record_count") / col("month_size")).alias("month_share"),
            round_score("highest").alias("max_score"),
        )
    )


def literal_matches(forms: DataFrame, catalog: DataFrame) -> DataFrame:
    """Match each distinct keyword literally and return the matching ids with their best tier."""
    keywords = forms.filter(col("keyword") != "").select(
        lower("keyword").alias("keyword")
    )
    # Build one form per keyword, with the keyword as its search_id and no other criteria.
    empty_criteria = (lit("").alias(name) for name in CRITERIA if name != "keyword")
    keyword_forms = keywords.distinct().select(
        col("keyword").alias("search_id"), "*", *empty_criteria
    )
    return (
        SavedSearches(keyword_forms, literal=True)
        .matches(catalog)
        .select(
            col("search_id").alias("keyword"), "id", array_min("tiers").alias("tier")
        )
    )


def pagination_stats(
    requests: DataFrame, forms: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return the hit count, page count and first and last row numbers for each valid request."""
    searches = SavedSearches(forms)
    total = F.sum(size("tiers")).alias("total")
    hit_counts = searches.matches(catalog).groupBy("search_id").agg(total)
    totals = (
        searches.forms.select("search_id")
        .join(hit_counts, "search_id", "left")
        .fillna(0)
    )
    valid_requests = _get_valid_requests(requests).distinct()
    return searches.attach(valid_requests, totals, spread_by="request_id").select(
        "request_id",
        "search_id",
        "total",
        *pagination_columns(col("total"), col("page"), col("per_page")),
    )


def requested_pages(
    requests: DataFrame, forms: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return the hits on the requested page for each valid request."""
    valid_requests = _get_valid_requests(requests)
    _, rows = _build_distinct_pages(valid_requests, forms, catalog)
    rows = rows.withColumn("base_score", round_score("base_score"))
    return _join_pages_to_requests(valid_requests, rows).select(
        "request_id", "row_num", "tier", *_SHOWN
    )


def display_pages(
    requests: DataFrame, forms: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Format each valid request's page for display. An empty page is one row with ``row_num`` 0."""
    valid_requests = _get_valid_requests(requests)
    pages, rows = _build_distinct_pages(valid_requests, forms, catalog, "description")
    empty_pages = pages.filter(isnull("first_row")).withColumn("row_num", lit(0))
    results = _join_pages_to_requests(
        valid_requests, rows.unionByName(empty_pages, allowMissingColumns=True)
    )
    return results.select("request_id", *display_columns())


def _build_distinct_pages(
    requests: DataFrame, forms: DataFrame, catalog: DataFrame, *text_columns: str
) -> tuple[DataFrame, DataFrame]:
    """Return statistics for each distinct requested page, and those statistics joined to its hits.

    Only the requested forms are evaluated. Their hits are counted per tier and day, and only days
    that overlap a page are sorted, so a deep page costs no more than the first.
    """
    pages = checkpoint(requests.select(*_PAGE_KEY).distinct())
    searches = SavedSearches(checkpoint(forms.join(pages, "search_id", "left_semi")))
    day = coalesce(unix_date(day_of("published_date")), lit(_UNDATED)).alias("day")
    tier = explode("tiers").alias("tier")
    with cached(
        searches.matches(catalog).select("search_id", tier, day, *_SHOWN)
    ) as all_hits:
        aggregations = count("*").alias("total"), *score_statistics("base_score")
        search_stats = checkpoint(all_hits.groupBy("search_id").agg(*aggregations))
        days = checkpoint(_find_days_overlapping_pages(all_hits, pages))
        candidates = build_key_filter(days, *_DAY_KEY)(all_hits).join(days, _DAY_KEY)
        numbered = number_rows(candidates, ["search_id", *hit_order()])

    # Row numbers are contiguous within a form. Rebase them and add the hits skipped on pruned days.
    form_starts = numbered.groupBy("search_id").agg(F.min("row_num").alias("start"))
    row_num = col("row_num") - col("start") + col("skipped") + 1
    hits = searches.attach(numbered, form_starts, spread_by="row_num").withColumn(
        "row_num", row_num
    )
    if text_columns:
        hits = hits.join(
            build_key_filter(numbered, "id")(catalog.select("id", *text_columns)), "id"
        )

    per_form = searches.forms.select("search_id").join(
        search_stats, "search_id", "left"
    )
    pages = searches.attach(pages, per_form.fillna(0, ["total"]), spread_by="page")
    pages = pages.select(
        "*", *pagination_columns(col("total"), col("page"), col("per_page"))
    )
    requested_rows = explode_range(pages, col("first_row"), col("last_row"), "row_num")
    return pages, requested_rows.join(hits, ["search_id", "row_num"])


def _find_days_overlapping_pages(hits: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the days that overlap a page, with ``skipped`` counting preceding hits on pruned days.

    Days and pages are both row number ranges, so the range join is binned into fixed-size blocks.
    """

    def count_preceding_hits() -> Column:
        window = Window.partitionBy("search_id").orderBy("tier", desc("day"))
        return F.sum("count").over(window) - col("count")

    def to_block(offset: Column) -> Column:
        return integer_divide(offset, _BLOCK_ROWS)

    days = checkpoint(
        hits.groupBy(*_DAY_KEY).count().withColumn("passed", count_preceding_hits())
    )
    totals = days.groupBy("search_id").agg(F.sum("count").alias("total"))
    end = col("page").cast("bigint") * col("per_page")
    bounds = {"low": end - col("per_page"), "high": least(end, "total") - 1}
    page_ranges = (
        pages.join(totals, "search_id").withColumns(bounds).filter("low <= high")
    )
    page_low = col("low")
    page_high = col("high")
    day_low = col("passed")
    day_high = day_low + col("count") - 1
    page_blocks = explode_range(
        page_ranges, to_block(page_low), to_block(page_high), "block"
    )
    return (
        explode_range(days, to_block(day_low), to_block(day_high), "block")
        .join(page_blocks, ["search_id", "block"])
        .filter((page_low <= day_high) & (day_low <= page_high))
        .select(*days.columns)
        .distinct()
        .select(*_DAY_KEY, (day_low - count_preceding_hits()).alias("skipped"))
    )


def _join_pages_to_requests(requests: DataFrame, rows: DataFrame) -> DataFrame:
    """Join each distinct page's rows to all its requests, so a popular page is built only once."""
    part = zeroifnull(integer_divide(col("row_num") - col("first_row"), PAGE_PART_ROWS))
    parts = sequence(lit(0), integer_divide(col("per_page") - 1, PAGE_PART_ROWS))
    hot_keys = find_hot_keys(requests.withColumn("part", explode(parts)), *_PART_KEY)
    request_parts = requests.distinct().withColumn("part", explode(parts))
    rows = rows.withColumn("part", part)
    return salted_join(
        request_parts, rows, _PART_KEY, spread_by="request_id", hot=hot_keys
    )


def _get_valid_requests(requests: DataFrame) -> DataFrame:
    return (
        requests.select("request_id", "search_id", "page", "per_page")
        .fillna({"page": 1, "per_page": PER_PAGE})
        .filter((col("page") >= 1) & (col("per_page") >= 1))
    )

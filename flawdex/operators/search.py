"""Filtering, ranking and pagination for a single catalog search.

A record that meets all criteria is a *match*. It produces one *hit* per keyword tier it meets, so
a description that starts with the keyword is listed near the top and again in lower tiers.
Counts and statistics are computed over hits.
"""

import math
import re
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    desc_nulls_last,
    explode,
    isnan,
    isnull,
    least,
    lit,
    lower,
    size,
    struct,
    when,
    zeroifnull,
)

from flawdex.functions.columns import all_of, integer_divide
from flawdex.functions.keywords import AT_START, KeywordMatcher, wildcard_regex_body
from flawdex.functions.scores import (
    SCORE_INPUT_PATTERN,
    list_score_label,
    round_score,
    score_statistics,
)
from flawdex.functions.times import TimestampLike, day_of, timestamp_literal
from flawdex.operators.ordering import top_n_rows, number_rows

PER_PAGE = 10

# Pages within this many rows use a top-k query. Deeper pages are located from daily counts first.
SHALLOW_ROWS = 1_000


@dataclass(frozen=True)
class Criteria:
    """Search filters. None and '' leave a criterion unset, and bounds are inclusive.

    A date without a time is interpreted as midnight. ``literal`` disables keyword wildcards, and
    ``best_tier_only`` lists each match once.
    """

    cve_id: str | None = None
    keyword: str | None = None
    start_date: TimestampLike | None = None
    end_date: TimestampLike | None = None
    start_score: float | str | None = None
    end_score: float | str | None = None
    literal: bool = False
    best_tier_only: bool = False

    def condition(self) -> Column:
        """Build the filter condition. Bounds compare raw columns for Parquet predicate pushdown."""
        published = col("published_date")
        score = col("base_score")
        predicates = []
        if self.cve_id:
            predicates.append(col("id") == self.cve_id)
        if self.start_date:
            predicates.append(published >= timestamp_literal(self.start_date))
        if self.end_date:
            predicates.append(published <= timestamp_literal(self.end_date))
        if self.start_score not in (None, ""):
            predicates.append(
                (score >= _parse_score_bound(self.start_score)) & ~isnan(score)
            )
        if self.end_score not in (None, ""):
            predicates.append(score <= _parse_score_bound(self.end_score))
        if self.keyword:
            predicates.append(self._keyword().occurs_in(lower("description")))
        return all_of(predicates)

    def tiers(self) -> Column:
        """Return the array of tiers in which a matching record is listed."""
        if not self.keyword:
            return lit([AT_START])
        tiers = self._keyword().tiers(lower("description"))
        return F.slice(tiers, 1, 1) if self.best_tier_only else tiers

    def _keyword(self) -> KeywordMatcher:
        phrase = lower(lit(self.keyword))
        return KeywordMatcher(
            phrase, lit(None) if self.literal else wildcard_regex_body(phrase)
        )


class SearchResult(NamedTuple):
    """One ``page`` of hits, a one-row ``summary`` of all hits, and the `pagination_columns`."""

    page: DataFrame
    summary: DataFrame
    paging: DataFrame


def hit_order() -> list[Column]:
    """Return the sort order for hits: tier, publication date descending, then id."""
    return [col("tier"), desc_nulls_last("published_date"), col("id")]


def search(
    catalog: DataFrame, criteria: Criteria, page: int = 1, per_page: int = PER_PAGE
) -> SearchResult:
    """Run a search. The summary covers all hits, even if the page is out of range."""
    page_rows = paginate(hits(catalog, criteria), page, per_page)
    summary = summarize(catalog, criteria)
    pagination = summary.select(
        *pagination_columns(col("total"), lit(page), lit(per_page))
    )
    return SearchResult(page_rows, summary, pagination)


def results_page(
    catalog: DataFrame, criteria: Criteria, page: int = 1, per_page: int = PER_PAGE
) -> DataFrame:
    """Return the `search` result as one DataFrame, with the summary columns on every hit.

    An empty page is returned as a single summary-only row with ``row_num`` 0.
    """
    result = search(catalog, criteria, page, per_page)
    summary_struct = result.summary.select(struct("*")).scalar()
    page_rows = result.page.withColumn("figures", summary_struct).select(
        *result.page.columns, "figures.*"
    )
    empty_page = result.summary.filter(col("total") <= (page - 1) * per_page)
    return page_rows.unionByName(
        empty_page.withColumn("row_num", lit(0)), allowMissingColumns=True
    )


def display_page(
    catalog: DataFrame, criteria: Criteria, page: int = 1, per_page: int = PER_PAGE
) -> DataFrame:
    """Format `results_page` for display, adding score labels, the page count and the row range."""
    pagination = pagination_columns(col("total"), lit(page), lit(per_page))
    return (
        results_page(catalog, criteria, page, per_page)
        .select("*", *pagination)
        .select(display_columns())
    )


def display_columns() -> list[Column | str]:
    """Return the per-hit and summary columns shown on a results page."""
    label = when(col("row_num") > 0, list_score_label("base_score", "base_severity"))
    return [
        *(
            "row_num",
            "tier",
            "id",
            "description",
            "published_date",
            label.alias("score_label"),
        ),
        *(
            "total",
            "page_count",
            "first_row",
            "last_row",
            "avg_score",
            "min_score",
            "max_score",
        ),
    ]


def hits(catalog: DataFrame, criteria: Criteria) -> DataFrame:
    """Return all hits with their result columns, using a single scan for all three tiers."""
    return catalog.filter(criteria.condition()).select(
        explode(criteria.tiers()).alias("tier"),
        "id",
        "description",
        "published_date",
        round_score("base_score").alias("base_score"),
        "base_severity",
    )


def summarize(catalog: DataFrame, criteria: Criteria) -> DataFrame:
    """Return one row with the ``total`` hit count and the mean, min and max rounded score."""
    matches = catalog.filter(criteria.condition()).withColumn(
        "hits", size(criteria.tiers())
    )
    total = zeroifnull(F.sum("hits")).alias("total")
    return matches.agg(total, *score_statistics("base_score", col("hits")))


def rank_hits(hits_df: DataFrame) -> DataFrame:
    """Number all hits, as ``tier_rank`` within their tier and as ``row_num`` overall."""
    numbered = number_rows(hits_df, hit_order())
    tier_starts = numbered.groupBy("tier").agg(F.min("row_num").alias("first_row"))
    return numbered.join(broadcast(tier_starts), "tier").select(
        *hits_df.columns,
        (col("row_num") - col("first_row") + 1).alias("tier_rank"),
        "row_num",
    )


def paginate(hits_df: DataFrame, page: int = 1, per_page: int = PER_PAGE) -> DataFrame:
    """Return one page of hits, each with its global ``row_num``."""
    if page < 1 or per_page < 1:
        raise ValueError("page and per_page start at 1")
    offset = (page - 1) * per_page
    if offset + per_page <= SHALLOW_ROWS:
        return top_n_rows(hits_df, hit_order(), per_page, offset)

    date_ranges = _page_date_ranges(hits_df, offset, per_page)
    candidates = hits_df.filter(
        reduce(or_, map(_in_date_range, date_ranges), lit(False))
    )
    preceding_hits = min(
        (date_range.passed for date_range in date_ranges), default=offset
    )
    offset -= preceding_hits
    if offset + per_page <= SHALLOW_ROWS:
        page_rows = top_n_rows(candidates, hit_order(), per_page, offset)
    else:
        is_on_page = col("row_num").between(offset + 1, offset + per_page)
        page_rows = number_rows(candidates, hit_order()).filter(is_on_page)
    return page_rows.select(
        (col("row_num") + preceding_hits).alias("row_num"), *hits_df.columns
    )


def pagination_columns(total: Column, page: Column, per_page: Column) -> list[Column]:
    """Return ``page_count``, plus ``first_row`` and ``last_row`` (null for out-of-range pages)."""
    per_page = per_page.cast("bigint")
    page_count = integer_divide(total + per_page - 1, per_page)
    return [
        page_count.alias("page_count"),
        when(page <= page_count, (page - 1) * per_page + 1).alias("first_row"),
        when(page <= page_count, least(page * per_page, total)).alias("last_row"),
    ]


def browse(catalog: DataFrame, percent: int, per_page: int = PER_PAGE) -> DataFrame:
    """Return the page ``percent`` of the way through the full catalog, formatted for display."""
    total = catalog.count()
    page_count = -(-total // per_page)
    page = max(1, -(-page_count * percent // 100))
    return paginate(hits(catalog, Criteria()), page, per_page).select(
        "row_num",
        "id",
        "description",
        "published_date",
        list_score_label("base_score", "base_severity").alias("score_label"),
        lit(page).cast("bigint").alias("page_number"),
        lit(page_count).cast("bigint").alias("page_count"),
        lit(total).cast("bigint").alias("total"),
    )


def _parse_score_bound(bound: float | str) -> float:
    is_valid = (
        re.fullmatch(SCORE_INPUT_PATTERN, bound)
        if isinstance(bound, str)
        else math.isfinite(bound)
    )
    if not is_valid:
        raise ValueError(f"{bound!r} is not a score such as 7 or 9.8")
    return float(bound)


def _page_date_ranges(hits_df: DataFrame, offset: int, per_page: int) -> list[Row]:
    """Collect the page's date range per tier (at most three). ``passed`` counts preceding hits."""
    window = Window.orderBy("tier", desc_nulls_last("day"))
    return (
        hits_df.groupBy("tier", day_of("published_date").alias("day"))
        .agg(count("*").alias("hits"))
        .withColumn("passed", F.sum("hits").over(window) - col("hits"))
        .filter(
            (col("passed") < offset + per_page) & (col("passed") + col("hits") > offset)
        )
        .groupBy("tier")
        .agg(
            F.min("passed").alias("passed"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            bool_or(isnull("day")).alias("has_undated"),
        )
        .collect()
    )


def _in_date_range(date_range: Row) -> Column:
    published = col("published_date")
    in_range = published.isNull() & lit(date_range.has_undated)
    if date_range.first_day:
        end_exclusive = timestamp_literal(date_range.last_day) + timedelta(days=1)
        in_range |= (published >= timestamp_literal(date_range.first_day)) & (
            published < end_exclusive
        )
    return (col("tier") == date_range.tier) & in_range

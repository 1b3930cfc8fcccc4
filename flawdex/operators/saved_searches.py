"""Batch evaluation of saved searches in a single pass over the records.

Each form holds six criteria as raw user input. Input is always treated as data and never
interpolated into query text. A form with a malformed bound matches nothing instead of failing
the job.
"""

from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_sort,
    asc_nulls_first,
    bit_get,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    explode_outer,
    flatten,
    get,
    greatest,
    grouping,
    isnan,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    struct,
    substring,
    transform,
    unix_date,
    when,
    width_bucket,
    zeroifnull,
)

from flawdex.functions.columns import (
    all_of,
    constant_array,
    empty_to_null,
    integer_divide,
    full_match,
)
from flawdex.functions.keywords import (
    KeywordMatcher,
    literal_parts,
    wildcard_regex_body,
)
from flawdex.functions.scores import SCORE_INPUT_PATTERN
from flawdex.functions.times import day_of, parse_day_start
from flawdex.operators.skew import salted_join

CRITERIA = ("cve_id", "keyword", "start_date", "end_date", "start_score", "end_score")

# Maximum number of distinct keywords matched directly. The rest are looked up by n-gram.
MAX_DIRECT_KEYWORDS = 500

# Broadcast threshold for the forms' estimated size. Larger inputs use a shuffle join.
MAX_BROADCAST_BYTES = 32 << 20

_BYTES_PER_ROUTE = 128
_GRAM = 5
_GRAM_FILTER_WORDS = 16_384
_DATE_SPANS, _SCORE_SPANS = 14, 10


def parse_forms(forms: DataFrame) -> DataFrame:
    """Parse criteria into typed columns (null if unset), lowercase keywords and add ``is_valid``."""

    def parse_score(name: str) -> Column:
        return when(full_match(name, SCORE_INPUT_PATTERN), col(name).cast("double"))

    bounds = {
        "start_date": parse_day_start("start_date"),
        "end_date": parse_day_start("end_date"),
        "start_score": parse_score("start_score"),
        "end_score": parse_score("end_score"),
    }
    is_valid = all_of(
        empty_to_null(name).isNull() | bound.isNotNull()
        for name, bound in bounds.items()
    )
    return forms.select(
        "search_id",
        is_valid.alias("is_valid"),
        empty_to_null("cve_id").alias("cve_id"),
        lower(empty_to_null("keyword")).alias("keyword"),
        *(bound.alias(name) for name, bound in bounds.items()),
    )


class SavedSearches:
    """A set of search forms prepared for matching against records.

    An equi-join on a blocking key (``route``) generates candidate pairs without losing any match,
    and the full criteria are evaluated only on those pairs. A form is keyed by its CVE id if set,
    else by its keyword, else by the cells of a date/score grid that its bounds overlap.
    ``literal`` disables wildcards.
    """

    def __init__(self, forms: DataFrame, literal: bool = False):
        self.forms = parse_forms(forms)
        phrase = col("keyword")
        parts = array(phrase) if literal else literal_parts(phrase)
        longest_first = array_sort(
            parts, lambda left, right: F.length(right) - F.length(left)
        )
        prepared_forms = self.forms.withColumns(
            {
                "stretches": lit(None) if literal else wildcard_regex_body(phrase),
                "parts": parts,
                "gram": substring(get(longest_first, 0), 1, _GRAM),
            }
        )
        self._valid_forms = prepared_forms.filter("is_valid")
        self._keyword = KeywordMatcher(phrase, col("stretches"))
        self._overall, *keyword_rows = self._overview(prepared_forms)
        self._direct = [row.sought for row in keyword_rows[:MAX_DIRECT_KEYWORDS]]
        self._has_others = len(keyword_rows) > MAX_DIRECT_KEYWORDS
        self._are_small = self._overall.size <= MAX_BROADCAST_BYTES

    def matches(self, records: DataFrame) -> DataFrame:
        """Return one row per form and matching record, with ``search_id`` and matched ``tiers``."""
        text = col("text")
        direct_keywords = constant_array(
            (entry.keyword for entry in self._direct), "string"
        )
        is_direct = isnull("cve_id") & array_contains(direct_keywords, col("keyword"))
        forms = self._valid_forms.withColumn("is_direct", is_direct)
        form_keys = (
            when(isnotnull("cve_id"), array(_join_key("id", col("cve_id"))))
            .when(col("is_direct"), array(_join_key("keyword", col("keyword"))))
            .when(isnotnull("gram"), array(_join_key("gram", col("gram"))))
            .otherwise(self._cells_of_form())
        )
        cell_key = _join_key(
            "cell", self._date_span("published_date", 0), _score_bucket("base_score", 0)
        )
        record_keys = array(
            _join_key("id", col("id")), cell_key, *map(_keyword_join_key, self._direct)
        )
        if self._has_others:
            ngram_forms = forms.filter(isnull("cve_id") & ~col("is_direct"))
            record_keys = concat(
                record_keys, *_ngram_join_keys(ngram_forms.select("gram").dropna())
            )

        keyed_forms = forms.withColumn("route", explode(form_keys))
        # At worst this is a plain shuffle on both sides, so AQE can split skewed join keys.
        candidates = (
            records.withColumn("text", lower("description"))
            .withColumn("routes", record_keys)
            .withColumn("route", explode_outer("routes"))
            .join(broadcast(keyed_forms) if self._are_small else keyed_forms, "route")
        )
        matches_keyword = (
            isnull("keyword") | col("is_direct") | self._keyword.occurs_in(text)
        )
        matched = candidates.filter(_matches_id_and_bounds() & matches_keyword)
        tiers = self._keyword.tiers(text).alias("tiers")
        return matched.select("search_id", tiers, *records.columns)

    def attach(self, rows: DataFrame, per_form: DataFrame, spread_by: str) -> DataFrame:
        """Join one row per form to ``rows``, which may be heavily skewed on ``search_id``."""
        if self._are_small:
            return rows.join(broadcast(per_form), "search_id")
        return salted_join(rows, per_form, ["search_id"], spread_by=spread_by)

    def _overview(self, prepared_forms: DataFrame) -> list[Row]:
        """Collect an overall summary row, then the keywords (``sought``), shortest n-gram first."""
        is_valid_without_id = col("is_valid") & isnull("cve_id")
        pattern = self._keyword.pattern().alias("pattern")
        keyword = struct(F.length("gram"), "keyword", "parts", pattern)
        max_cells = when(
            is_valid_without_id & isnull("gram"), (_DATE_SPANS + 2) * (_SCORE_SPANS + 2)
        )
        text_bytes = octet_length(concat_ws("", "cve_id", "keyword", "stretches"))
        days = [unix_date(day_of(bound)) for bound in ("start_date", "end_date")]
        rows = (
            prepared_forms.withColumn(
                "sought", when(is_valid_without_id & isnotnull("keyword"), keyword)
            )
            .rollup("sought")
            .agg(
                grouping("sought").alias("is_overall"),
                F.sum((text_bytes + _BYTES_PER_ROUTE) * max_cells.otherwise(1)).alias(
                    "size"
                ),
                zeroifnull(F.min(least(*days))).alias("first_day"),
                zeroifnull(F.max(greatest(*days))).alias("last_day"),
            )
            .filter((col("is_overall") == 1) | isnotnull("sought"))
            .orderBy(asc_nulls_first("sought"))
            .take(MAX_DIRECT_KEYWORDS + 2)
        )
        return rows or [Row(size=0, first_day=0, last_day=0)]

    def _cells_of_form(self) -> Column:
        last_date_bucket = _DATE_SPANS + 1
        last_score_bucket = _SCORE_SPANS + 1
        date_buckets = sequence(
            self._date_span("start_date", 0),
            self._date_span("end_date", last_date_bucket),
        )
        score_buckets = sequence(
            _score_bucket("start_score", 0),
            _score_bucket("end_score", last_score_bucket),
        )

        def build_cell_keys(date_bucket: Column) -> Column:
            return transform(
                score_buckets,
                lambda score_bucket: _join_key("cell", date_bucket, score_bucket),
            )

        return flatten(transform(date_buckets, build_cell_keys))

    def _date_span(self, name: str, default: int) -> Column:
        """Bucket a date column over the forms' date range, with underflow and overflow buckets."""
        start = lit(self._overall.first_day)
        end = lit(self._overall.last_day + 1)
        bucket = width_bucket(unix_date(day_of(name)), start, end, _DATE_SPANS)
        return coalesce(bucket, lit(default))


def _matches_id_and_bounds() -> Column:
    published = col("published_date")
    score = col("base_score")
    predicates = {
        "cve_id": col("id") == col("cve_id"),
        "start_date": published >= col("start_date"),
        "end_date": published <= col("end_date"),
        "start_score": (score >= col("start_score")) & ~isnan(score),
        "end_score": score <= col("end_score"),
    }
    return all_of(
        isnull(criterion) | predicate for criterion, predicate in predicates.items()
    )


def _join_key(kind: str, *values: Column) -> Column:
    return concat_ws(":", lit(kind), *values)


def _score_bucket(name: str, default: int) -> Column:
    return coalesce(width_bucket(name, lit(0), lit(10), _SCORE_SPANS), lit(default))


def _keyword_join_key(entry: Row) -> Column:
    """Return the keyword's join key if the text matches it, otherwise null.

    The regex is a constant, so it is compiled once per task. It is evaluated only on texts that
    contain all of the keyword's literal parts.
    """
    text = col("text")
    if entry.pattern is None:
        is_match = text.contains(entry.keyword)
    else:
        is_match = all_of([*map(text.contains, entry.parts), text.rlike(entry.pattern)])
    return when(is_match, f"keyword:{entry.keyword}")


def _ngram_join_keys(ngrams: DataFrame) -> list[Column]:
    """Build join keys for the text's n-grams that may match a form, one array per n-gram length."""
    might_contain = _build_ngram_filter(ngrams)
    join_keys = []
    for pattern in _ngram_patterns(ngrams):
        overlapping_pattern = lit(f"(?s)(?=({pattern})).")
        text_ngrams = regexp_extract_all(
            coalesce("text", lit("")), overlapping_pattern, 1
        )
        candidates = array_distinct(F.filter(text_ngrams, might_contain))
        join_keys.append(transform(candidates, lambda ngram: _join_key("gram", ngram)))
    return join_keys


def _ngram_patterns(ngrams: DataFrame) -> list[str]:
    """Build one regex per n-gram length from the characters that occur at each position.

    When there are few n-grams, this avoids the filter lookup at most positions in a text.
    """
    chars = posexplode(regexp_extract_all("gram", lit("(?s)."), 0)).alias(
        "place", "letter"
    )
    codes_by_position = (
        ngrams.select(F.length("gram").alias("length"), chars)
        .groupBy("length", "place")
        .agg(collect_set(least(F.ascii("letter"), lit(128))))
    )
    patterns = defaultdict(str)
    for length, _, codes in sorted(codes_by_position.collect()):
        escaped_chars = (
            rf"\x{code:02x}" if code < 128 else r"\P{ASCII}" for code in codes
        )
        patterns[length] += f"[{''.join(escaped_chars)}]"
    return list(patterns.values())


def _build_ngram_filter(ngrams: DataFrame) -> Callable[[Column], Column]:
    """Build a fixed-size, single-hash Bloom filter of ``ngrams``. False positives are possible."""

    def locate_bit(ngram: Column) -> tuple[Column, Column]:
        position = pmod(F.hash(ngram), 64 * _GRAM_FILTER_WORDS)
        return integer_divide(position, 64).cast("int"), position % 64

    word, bit = locate_bit(col("gram"))
    mask = call_function("shiftleft", lit(1).cast("bigint"), bit)
    masks = dict(ngrams.groupBy(word).agg(bit_or(mask)).collect())
    bitmap = constant_array(
        (masks.get(word, 0) for word in range(_GRAM_FILTER_WORDS)), "bigint"
    )

    def might_contain(ngram: Column) -> Column:
        word, bit = locate_bit(ngram)
        return bit_get(get(bitmap, word), bit) == 1

    return might_contain

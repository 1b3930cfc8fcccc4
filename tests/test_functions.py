"""Tests for column expressions against Python's standard parsers and exact arithmetic."""

import csv
import io
import itertools
import json
import random
import re
from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, transform

from flawdex.functions import addresses, scores, times
from flawdex.functions.columns import digest
from flawdex.functions.csv_text import split_fields, split_records
from flawdex.functions.feed_json import key_paths, outline
from flawdex.functions.keywords import KeywordMatcher, terms, wildcard_regex_body
from tests.rows import make_df

NAN = float("nan")


def apply(spark, function, inputs, data_type="STRING") -> list:
    """Apply a column function to each input and return the results in order."""
    df = make_df(spark, f"value {data_type}", [(value,) for value in inputs])
    return [row[0] for row in df.select(function("value")).collect()]


def test_feed_time_accepts_only_valid_timestamps_in_exact_format(spark):
    valid = {
        "2021-03-05T10:15Z": datetime(2021, 3, 5, 10, 15),
        "2020-02-29T00:00Z": datetime(2020, 2, 29),
        "2021-03-14T02:30Z": datetime(2021, 3, 14, 2, 30),
    }
    out_of_range = [
        "2021-02-29T10:15Z",
        "2021-03-05T24:00Z",
        "2021-03-05T10:60Z",
        "0000-01-01T00:00Z",
    ]
    malformed = [None, "", "2021-03-05", "2021-03-05T10:15:00Z", "2021-03-05t10:15z"]
    malformed += ["2021-03-05T10:15Z\n", " 2021-3-05T10:15Z", "２０２１-03-05T10:15Z"]
    assert apply(spark, times.feed_time, valid) == list(valid.values())
    assert set(apply(spark, times.feed_time, out_of_range + malformed)) == {None}


def test_time_arithmetic_ignores_daylight_saving_time(spark):
    dst_gap_times = [datetime(2021, 3, 14, 2, 30, 59)]

    def minutes_since_midnight(name):
        return times.minutes_between(times.timestamp_literal("2021-03-14"), name)

    hour = apply(spark, times.hour_of, dst_gap_times, "TIMESTAMP_NTZ")
    assert hour == [datetime(2021, 3, 14, 2)]
    assert apply(spark, minutes_since_midnight, dst_gap_times, "TIMESTAMP_NTZ") == [150]


@pytest.mark.parametrize(
    "value",
    [
        "2021-03-05",
        "2021-03-05T00:00Z",
        date(2021, 3, 5),
        datetime(2021, 3, 5, 2, tzinfo=timezone(timedelta(hours=2))),
    ],
)
def test_to_datetime_normalizes_to_naive_utc(value):
    assert times.to_datetime(value) == datetime(2021, 3, 5)


def test_list_and_detail_labels_round_differently(spark):
    all_scores = [thousandths / 1000 for thousandths in range(0, 10_001, 5)]

    def get_labels(function):
        return apply(
            spark, lambda name: function(name, lit("HIGH")), all_scores, "DOUBLE"
        )

    half_up = [
        Decimal(repr(s)).quantize(Decimal("0.1"), ROUND_HALF_UP) for s in all_scores
    ]
    assert get_labels(scores.list_score_label) == list(map(str, half_up))
    assert get_labels(scores.detail_score_label) == [
        f"{np.float32(s):.1f}" for s in all_scores
    ]
    assert apply(spark, scores.tenths, all_scores, "DOUBLE") == [
        10 * s for s in half_up
    ]


def test_label_requires_score_and_severity(spark):
    df = make_df(
        spark,
        "score DOUBLE, severity STRING",
        [(None, "LOW"), (NAN, "LOW"), (5.0, None)],
    )
    for function in (scores.list_score_label, scores.detail_score_label):
        assert {
            row[0] for row in df.select(function("score", "severity")).collect()
        } == {"N/A"}


def test_mean_rounds_exact_ties_half_up(spark):
    df = make_df(
        spark, "score DOUBLE", [(0.1,), (0.2,), (NAN,), (None,)] * 1001
    ).repartition(7)
    assert tuple(df.agg(*scores.score_statistics("score")).first()) == (0.2, 0.1, 0.2)


def test_splits_semicolon_delimited_urls(spark):
    delimited_urls = [None, "", ";", "a://b;;a://b;c "]
    expected_parts = [[], [], ["", ""], ["a://b", "", "a://b", "c "]]
    assert apply(spark, addresses.pieces, delimited_urls) == expected_parts
    assert apply(spark, addresses.distinct_pieces, delimited_urls) == [
        [],
        [],
        [],
        ["a://b", "c "],
    ]
    assert apply(spark, addresses.distinct_urls, delimited_urls) == [
        [],
        [],
        [],
        ["a://b"],
    ]


def test_hosts_exclude_port_path_query_and_fragment(spark):
    delimited_urls = "HTTP://WWW.A.test:80/x;a://b?c;a://d#e;a://f ; a://g;a:///h;a1://i;a://j/?u=b://k"
    assert apply(spark, addresses.hosts, [delimited_urls]) == [
        ["www.a.test", "b", "d", "f ", "j"]
    ]


def test_digest_distinguishes_nulls_empty_strings_and_column_order(spark):
    pairs = [*itertools.product([None, "", "a"], repeat=2), ("aa", "")]
    df = make_df(spark, "one STRING, other STRING", pairs * 2)
    assert df.select(digest("one", "other")).distinct().count() == len(pairs)


def test_terms_are_runs_of_ascii_letters_and_digits(spark):
    text = "Read_Me  2x, naïve \N{KELVIN SIGN}elvin\n"
    assert apply(spark, terms, [text, "", None]) == [
        ["read", "me", "2x", "na", "ve", "elvin"],
        [],
        None,
    ]


def test_keyword_matching_agrees_with_python_regex(spark):
    rng = random.Random(0)

    def generate_string(alphabet: str, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(1, max_length)))

    pairs = [
        (generate_string("aab%%_\\.(🐞", 4), generate_string("aaabb\n\\.(🐞", 7))
        for _ in range(4000)
    ]
    pairs += [(f"_{char}", f"a{char}") for char in r"\.[]{}()*+?^$|-&#"]
    phrase, text = col("phrase"), col("text")
    matcher = KeywordMatcher(phrase, wildcard_regex_body(phrase))
    predicates = [matcher.starts(text), matcher.ends(text), matcher.occurs_in(text)]
    actual = (
        make_df(spark, "phrase STRING, text STRING", pairs)
        .select(*predicates)
        .collect()
    )

    for (phrase, text), row in zip(pairs, actual, strict=True):
        regex_body = "".join(
            {"%": ".*", "_": "."}.get(char, re.escape(char)) for char in phrase
        )
        patterns = (f"{regex_body}.*", f".*{regex_body}", f".*{regex_body}.*")
        assert list(row) == [
            bool(re.fullmatch(pattern, text, re.S)) for pattern in patterns
        ]


def test_many_wildcards_avoid_catastrophic_backtracking(spark):
    phrase = lit("a%" * 30 + "b")
    matcher = KeywordMatcher(phrase, wildcard_regex_body(phrase))
    texts = ["a" * 200_000, "a" * 200_000 + "b"]
    assert apply(spark, lambda name: matcher.ends(col(name)), texts) == [False, True]


def parse_csv(name):
    return transform(split_records(name), split_fields)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_parses_csv_writer_output(spark, line_end, quoting):
    rng = random.Random(0)
    records = [
        [
            "".join(rng.choices('a ,"\\\n\r🐞', k=rng.randint(0, 4)))
            for _ in range(num_fields)
        ]
        for num_fields in rng.choices(range(1, 5), k=500)
    ]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end, quoting=quoting).writerows(records)
    variants = [buffer.getvalue(), line_end + buffer.getvalue().removesuffix(line_end)]
    assert apply(spark, parse_csv, variants) == [records, records]


def test_long_csv_field_is_not_truncated(spark):
    field = 'say "a",\n' * 100_000
    escaped = field.replace('"', '""')
    assert apply(spark, parse_csv, [f'x\ry,"{escaped}"\n']) == [[["x\ry", field]]]


def test_key_paths_handle_deep_nesting_and_ignore_string_values(spark):
    nested = None
    for _ in range(40):
        nested = {"k": [[nested]]}
    edge_cases = {
        "a": [1, {"b": '"c": {'}, {"é\\": None}],
        "A": {},
        "long": '\\"}' * 100_000,
    }
    documents = [
        json.dumps(nested),
        json.dumps(edge_cases, indent=1, separators=(" , ", " : ")),
        "[]",
    ]
    assert apply(spark, lambda name: key_paths(outline(name)), documents) == [
        [".".join("k" * depth) for depth in range(1, 41)],
        ["a", "a.b", "a.é\\", "A", "long"],
        [],
    ]

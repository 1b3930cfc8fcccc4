"""Tests for approximate queries against exact results, and for models on held-out records."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import product
from statistics import mean, mode

import pytest
from pyspark.sql.functions import col, regexp_replace

from flawdex.models.predictors import BASE_SCORE, SEVERITY, Predictor
from flawdex.models.topics import WORDLESS_LABEL, WORDLESS_TOPIC, discover_topics
from flawdex.operators.estimates import count_matches
from flawdex.queries import estimates
from flawdex.queries.search_sql import SEARCH_BATCH_SUMMARIES
from flawdex.sources.inputs import read_table
from tests.comparing import run_sql
from tests.rows import table, values


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    if request.param == "sample":
        return request.getfixturevalue("data_root") / "sf0.1"
    return request.getfixturevalue(f"{request.param}_dir")


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    row_counts = Counter()
    ids = defaultdict(set)
    urls = defaultdict(set)
    _, flat_rows = run_sql(
        "SELECT loaded_at, id, reference_urls FROM flat_records", data_dir
    )
    for loaded_at, cve_id, reference_urls in flat_rows:
        for period in (f"{loaded_at:%Y-%m}", f"{loaded_at:%Y}", "ALL"):
            row_counts[period] += 1
            ids[period] |= {cve_id} - {None}
            urls[period] |= set((reference_urls or "").split(";")) - {""}

    actual = estimates.approx_distinct_profile(spark, str(data_dir)).collect()
    assert {row.load_period: row.row_count for row in actual} == row_counts
    for period, _, distinct_ids, distinct_urls in actual:
        assert distinct_ids == pytest.approx(len(ids[period]), rel=0.05, abs=2)
        assert distinct_urls == pytest.approx(len(urls[period]), rel=0.05, abs=2)


def test_quantile_rank_error_is_within_one_percentage_point(spark, data_dir):
    lags = defaultdict(list)
    statement = """
        SELECT coalesce(base_severity, 'N/A'), lastmodified_date - published_date FROM cves
    """
    for severity, lag in run_sql(statement, data_dir)[1]:
        if lag is not None and lag >= timedelta(0):
            lags[severity].append(lag // timedelta(minutes=1))

    actual = estimates.approx_update_lag_quantiles(spark, str(data_dir)).collect()
    assert sorted(row[:2] for row in actual) == [
        (s, p) for s in sorted(lags) for p in (50, 90, 99)
    ]
    for severity, percentile, count, lag in actual:
        sorted_lags = sorted(lags[severity])
        assert count == len(sorted_lags) and lag in sorted_lags
        assert 100 * bisect_right(sorted_lags, lag) >= (percentile - 1) * count
        assert 100 * bisect_left(sorted_lags, lag) <= (percentile + 1) * count


def test_match_counts_are_exact_for_small_catalog(spark, data_dir):
    exact_sql = f"SELECT search_id, record_count FROM ({SEARCH_BATCH_SUMMARIES}) ORDER BY search_id"
    counts_df = estimates.approx_search_counts(spark, str(data_dir))
    assert (
        values(counts_df, "search_id", "estimated_records")
        == run_sql(exact_sql, data_dir)[1]
    )


def test_match_counts_are_exact_for_large_catalog(spark):
    size = 2_000_000
    catalog_df = spark.range(size).selectExpr(
        "string(id) AS id",
        "if(id % 25 = 0, 'heap overflow', 'leak') AS description",
        "timestamp_ntz'2020-01-01' AS published_date",
        f"10D * id / {size} AS base_score",
    )
    match_rates = {"": 1, "overflow": 0.04, "OVERFLOW": 0.04, "leak": 0.96, "absent": 0}
    forms = [
        {"search_id": n, "keyword": keyword} for n, keyword in enumerate(match_rates)
    ]
    forms += [
        {"search_id": 5, "end_score": "0.01"},
        {"search_id": 6, "end_score": "high"},
    ]
    forms += [{"search_id": 7, "cve_id": "1234567"}]
    counts_df = count_matches(table(spark, "search_forms", forms), catalog_df)
    actual = [count for _, count in values(counts_df, "search_id", "estimated_records")]
    assert actual == [*(rate * size for rate in match_rates.values()), 2_001, 0, 1]


@pytest.mark.parametrize(
    ("query", "column", "is_good"),
    [
        (
            estimates.predict_severity,
            "base_severity",
            lambda error, baseline: error <= baseline - 0.08,
        ),
        (
            estimates.predict_attack_vector,
            "attack_vector",
            lambda error, baseline: error <= baseline - 0.12,
        ),
        (
            estimates.predict_base_score,
            "base_score",
            lambda error, baseline: error <= baseline * 0.7,
        ),
    ],
    ids=["severity", "attack_vector", "base_score"],
)
def test_models_beat_baseline_on_held_out_records(
    spark, data_root, query, column, is_good
):
    train_sql = f"""
        SELECT {column} FROM cves WHERE published_date < '2020-10-01' AND {column}::VARCHAR <> 'nan'
    """
    train_labels = [value for (value,) in run_sql(train_sql, data_root / "sf0.01")[1]]
    is_regression = column == "base_score"
    baseline_prediction = mean(train_labels) if is_regression else mode(train_labels)

    def compute_error(actual, predicted):
        return abs(actual - predicted) if is_regression else float(actual != predicted)

    rows = [
        row[1:] for row in query(spark, str(data_root / "sf0.01")).dropna().collect()
    ]
    assert len(rows) >= 300
    baseline_error = mean(
        compute_error(actual, baseline_prediction) for actual, _ in rows
    )
    assert is_good(mean(compute_error(*row) for row in rows), baseline_error)


def record(cve_id, description, severity, year=2019):
    published = year and datetime(year, 10, 1)
    return {
        "id": cve_id,
        "description": description,
        "base_severity": severity,
        "attack_vector": "NETWORK",
        "published_date": published,
    }


def test_model_trains_only_on_labelled_records_before_cutoff(spark, tmp_path):
    train_rows = [record(f"a{n}", "heap overflow", "HIGH") for n in range(6)]
    train_rows += [record(f"b{n}", "timing leak", "LOW") for n in range(3)]
    conflicting_rows = [
        record(f"c{n}", "heap overflow", "NONE", 2020) for n in range(50)
    ]
    edge_case_rows = [record("d", "Timing leak!", "low"), record("e", None, "NONE")]
    edge_case_rows += [record("f", "", "NONE", year=None)]
    predictor = Predictor(spark, str(tmp_path), SEVERITY)
    predictor.train(
        table(spark, "cves", train_rows + conflicting_rows + edge_case_rows)
    )
    predictions = predictor.predictions.read().collect()
    results = {(row.id[0], row.actual, row.predicted) for row in predictions}
    assert results == {("d", None, "LOW")} | {
        (prefix, "NONE", "HIGH") for prefix in "cef"
    }

    reloaded = Predictor(spark, str(tmp_path), SEVERITY)
    unseen_df = table(spark, "cves", [record("g", "a leak", None)])
    assert values(reloaded.predict(unseen_df), "predicted") == ["LOW"]
    metrics = predictor.quality.read().first()
    assert (metrics.held_out_records, metrics.model_error, metrics.has_converged) == (
        52,
        1,
        True,
    )

    relabelled_rows = [record(f"b{n}", "timing leak", "MEDIUM") for n in range(9)]
    predictor.train(table(spark, "cves", train_rows[:6] + relabelled_rows))
    assert values(reloaded.predict(unseen_df), "predicted") == ["MEDIUM"]


@pytest.mark.parametrize(
    ("target", "only_value"), [(SEVERITY, "NONE"), (BASE_SCORE, 0.0)]
)
def test_training_handles_zero_or_one_example(spark, tmp_path, target, only_value):
    train_row = record("a", "", None) | {target.column: only_value}
    held_out_row = record("b", "text", "HIGH", 2021)
    for rows, expected in [
        ([held_out_row], None),
        ([train_row, held_out_row], only_value),
    ]:
        predictor = Predictor(spark, str(tmp_path / str(len(rows))), target)
        predictor.train(table(spark, "cves", rows))
        assert values(predictor.predictions.read(), "id", "predicted") == [
            ("b", expected)
        ]


def test_topics_cluster_by_vulnerability_and_ignore_boilerplate(spark):
    rng = random.Random(0)
    flaws = {
        "heap overflow": "CRITICAL",
        "cross-site scripting": "MEDIUM",
        "timing leak": "LOW",
    }
    flaws["predictable nonce"] = "HIGH"
    templates = [
        "An audit of Acme Portal 1.2 turned up {} in src/main.c.",
        "Globex Router mishandles saved settings, causing {}.",
        "Researchers report {} within Initech Viewer.",
    ]
    rows = [
        record(f"{flaw} {index}", rng.choice(templates).format(flaw), severity)
        for flaw, severity in flaws.items()
        for index in range(100)
    ]
    catalog_df = table(spark, "cves", [*rows, record("wordless", None, None)])
    topics = discover_topics(catalog_df, count=4)
    assigned_df = topics.assign(catalog_df)
    no_terms_df = assigned_df.filter(col("topic_id") == WORDLESS_TOPIC)
    assert topics.has_converged
    assert values(no_terms_df, "id", "keywords") == [("wordless", WORDLESS_LABEL)]
    flaw = regexp_replace("id", " [0-9]+", "").alias("flaw")
    actual = (
        assigned_df.filter(col("id") != "wordless")
        .select(flaw, "keywords")
        .distinct()
        .collect()
    )
    assert assigned_df.count() == 401 and len(actual) == 4
    assert all(
        set(row.keywords.split(", ")[:2]) == set(row.flaw.split()) for row in actual
    )


def test_rare_vulnerability_is_top_keyword_in_large_vocabulary(spark):
    rng = random.Random(0)
    common_words = [
        "".join(letters) + "q" for letters in product("abcdefghijklmnoprs", repeat=3)
    ]
    rows = [
        record(f"a{n}", " ".join(rng.sample(common_words, 80)), "MEDIUM")
        for n in range(4_000)
    ]
    rows += [
        record(f"b{n}", f"Frobnication in {common_words[n]}", "HIGH") for n in range(30)
    ]
    catalog_df = table(spark, "cves", rows)
    assigned_df = (
        discover_topics(catalog_df, count=8)
        .assign(catalog_df)
        .filter(col("id").startswith("b"))
    )
    assert len(common_words) > 5_000
    assert {words.split(", ")[0] for words in values(assigned_df, "keywords")} == {
        "frobnication"
    }


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_assigns_one_topic_per_record(spark, request, folder):
    data_dir = str(request.getfixturevalue(folder))
    assigned_df = estimates.description_topics(spark, data_dir)
    assert values(assigned_df.dropna(), "id") == values(
        read_table(spark, data_dir, "cves"), "id"
    )

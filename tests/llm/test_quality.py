"""Tests for the quality classifier, using synthetic low-quality text."""

import numpy as np
import pytest

from flawdex.llm.calibration import fit_temperature, log_softmax
from flawdex.llm.quality import QUALITY_THRESHOLD, QualityClassifier
from tests.comparing import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    documents,
    generate_text,
)
from tests.rows import make_df, values

LABELS_SCHEMA = "doc_id BIGINT, quality INT, text STRING"


def junk(seed: int) -> str:
    words = generate_text(seed, 120).split()
    variants = ["### ".join(words), "!! ".join(words).upper(), " ".join(words[:3] * 40)]
    return variants[seed // 4 % 3]


def made_up(doc_id: int) -> tuple[int, str]:
    return doc_id, generate_text(doc_id, 120) if doc_id % 4 else junk(doc_id)


@pytest.fixture(scope="module")
def labels(spark):
    return make_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(100, 400)],
    )


@pytest.fixture(scope="module")
def classifier(spark, labels):
    return QualityClassifier.fit(
        documents(spark, map(made_up, range(100, 500))), labels, 250
    )


def test_filters_unseen_documents_by_quality(spark, classifier):
    filtered_df = classifier.keep_good(
        documents(spark, map(made_up, range(1_000, 1_200)))
    )
    assert values(filtered_df, "doc_id") == [
        doc_id for doc_id in range(1_000, 1_200) if doc_id % 4
    ]
    assert_columns_preserved(filtered_df)


def test_filter_evaluates_udf_once_without_shuffle(spark, classifier):
    plan = get_physical_plan(
        classifier.keep_good(make_df(spark, "text STRING", [("a",)]))
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_long_text_is_not_truncated(spark, classifier):
    texts = [
        generate_text(1, 300),
        " ".join([generate_text(1, 300), *map(junk, range(0, 1_200, 12))]),
    ]
    scores = values(
        classifier.score(documents(spark, enumerate(texts))), "doc_id", "score"
    )
    assert [score >= QUALITY_THRESHOLD for _, score in scores] == [True, False]


def test_fit_ignores_row_order_partitioning_and_invalid_labels(
    spark, labels, classifier
):
    invalid_labels = [(None, 0), (450, None), (451, 7), (452, 0), (452, 1), (9_999, 1)]
    noisy_labels_df = labels.union(labels).union(
        make_df(spark, LABELS_SCHEMA, invalid_labels)
    )
    docs_df = documents(spark, map(made_up, reversed(range(100, 500))), partitions=5)
    refit_model = QualityClassifier.fit(docs_df, noisy_labels_df, 250)
    assert np.array_equal(refit_model.word_vectors, classifier.word_vectors)
    assert all(
        map(np.array_equal, refit_model.network.layers, classifier.network.layers)
    )


def test_edge_case_scores_depend_only_on_text(spark, classifier):
    scored_df = classifier.score(documents(spark, EDGE_CASE_DOCUMENTS))
    actual = values(scored_df, "text", "score")
    assert len(actual) == len(EDGE_CASE_DOCUMENTS) and len(set(actual)) == len(
        dict(actual)
    )
    assert all(
        0 < score <= 1 if (text or "").strip() else score == 0 for text, score in actual
    )
    assert_columns_preserved(scored_df, "score")


@pytest.mark.parametrize(
    ("docs", "known", "is_kept"),
    [
        ([], [], True),
        (EDGE_CASE_DOCUMENTS, [(5, 1), (11, 1)], True),
        (EDGE_CASE_DOCUMENTS, [(11, 0)], False),
    ],
    ids=["no documents", "only good examples", "one bad example"],
)
def test_fit_handles_insufficient_training_data(spark, docs, known, is_kept):
    model = QualityClassifier.fit(
        documents(spark, docs), make_df(spark, LABELS_SCHEMA, known)
    )
    assert (
        model.keep_good(documents(spark, [(1, generate_text(7, 80))])).count()
        == is_kept
    )
    assert model.score(documents(spark, [])).isEmpty()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.RandomState(0)
    logits = rng.normal(size=(5_000, 3))
    labels = np.array([rng.choice(3, p=probs) for probs in np.exp(log_softmax(logits))])
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)

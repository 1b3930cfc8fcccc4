"""Tests for language identification on synthetic languages."""

import numpy as np
import pytest

from flawdex.llm.language import (
    UNDETERMINED,
    FtrlParams,
    LanguageIdentifier,
    SparseFeatures,
)
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    documents,
    generate_text,
)
from tests.rows import make_df, values

SCHEMA = "lang STRING, text STRING, lot INT, row_num INT"
SYLLABLES = {
    "en": "th er an on re in ed nd ha at en es or ti ou ble ing".split(),
    "de": "sch er ein ung ver en ie be ge ä ü lich keit ach".split(),
    "ru": "ст но то на ен ов ни ра во ко".split(),
}
# The classes are imbalanced: the first language has 50 times as many rows as the last.
LABELLED_ROWS = [
    (lang, generate_text(seed, 60, SYLLABLES[lang]))
    for lang, count in (("en", 500), ("de", 60), ("ru", 10))
    for seed in range(count)
]


@pytest.fixture(scope="module")
def identifier(spark):
    return LanguageIdentifier.fit(
        make_df(spark, SCHEMA, LABELLED_ROWS), examples_per_language=40
    )


def test_classifies_unseen_text_despite_class_imbalance(spark, identifier):
    rows = [
        (lang, generate_text(-n, 25, SYLLABLES[lang]))
        for lang in SYLLABLES
        for n in range(900, 930)
    ]
    actual = values(
        identifier.identify(make_df(spark, SCHEMA, rows)), "lang", "lang_pred", "score"
    )
    assert all(
        lang == predicted and 0.5 < score <= 1 for lang, predicted, score in actual
    )


def test_long_text_is_not_truncated(spark, identifier):
    text = f"{generate_text(1, 30, SYLLABLES['ru'])} {'. ' * len(LONG_TEXT)}{generate_text(2, 3_000)}"
    assert values(identifier.identify(documents(spark, [(1, text)])), "lang_pred") == [
        "en"
    ]


def test_fit_ignores_row_order_partitioning_and_invalid_rows(spark, identifier):
    rows = [
        *reversed(LABELLED_ROWS),
        (None, "unlabelled"),
        ("xx", None),
        ("xx", "1 + 2"),
    ]
    refit_model = LanguageIdentifier.fit(
        make_df(spark, SCHEMA, rows).repartition(5), 40
    )
    assert refit_model.languages == ("de", "en", "ru")
    assert np.array_equal(refit_model.idf, identifier.idf)
    assert np.array_equal(refit_model.weights, identifier.weights)


def test_idf_uses_all_rows_not_just_training_sample(identifier):
    assert identifier.idf.max() == pytest.approx(np.log(1 + len(LABELLED_ROWS)) + 1)


def test_only_texts_without_letters_are_undetermined(spark, identifier):
    predictions_df = identifier.identify(documents(spark, EDGE_CASE_DOCUMENTS))
    actual = values(predictions_df, "text", "lang_pred", "score")
    assert len(actual) == len(EDGE_CASE_DOCUMENTS)
    for text, predicted, score in actual:
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            predicted in SYLLABLES
            if has_letter
            else (predicted, score) == (UNDETERMINED, 0)
        )
    assert_columns_preserved(predictions_df, "score")


@pytest.mark.parametrize(
    ("rows", "expected"), [([], (UNDETERMINED, 0)), ([("en", "a")] * 3, ("en", 1))]
)
def test_fit_handles_zero_or_one_distinct_example(spark, rows, expected):
    model = LanguageIdentifier.fit(make_df(spark, SCHEMA, rows))
    assert values(
        model.identify(documents(spark, [(1, "b")])), "lang_pred", "score"
    ) == [expected]
    assert model.identify(documents(spark, [])).isEmpty()


def test_l1_penalty_selects_only_informative_features():
    labels = np.arange(200) % 2
    ones = np.ones(2, np.float32)
    examples = [
        SparseFeatures(np.array([label, 2 + index]), ones)
        for index, label in enumerate(labels)
    ]
    weights = FtrlParams(l1=1).fit(examples, labels, (202, 2))
    assert np.flatnonzero(weights.any(axis=1)).tolist() == [0, 1]
    assert weights[:2].argmax(axis=1).tolist() == [0, 1]

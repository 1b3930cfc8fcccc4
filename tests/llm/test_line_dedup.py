"""Tests for cross-document line deduplication against a pure-Python reference implementation."""

import string
from collections import defaultdict

import pytest

from flawdex.llm.line_dedup import drop_repeated_lines
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, assert_columns_preserved, documents

NOTICE = "All rights reserved"
ROWS = [
    *EDGE_CASE_DOCUMENTS,
    (20, f"{NOTICE}\nmine\n{NOTICE}\n"),
    (21, f" \t{NOTICE.upper()}\x0b\x0c\r\nmine"),
    (22, NOTICE),
    (
        23,
        "said twice in one\nsaid twice in one\nÉÉÉÉÉÉÉÉÉÉ\n🐞🐞🐞🐞🐞🐞🐞🐞🐞\n1234567890",
    ),
    (24, f"éééééééééé\n🐞🐞🐞🐞🐞🐞🐞🐞🐞\n1234567890\n\N{NO-BREAK SPACE}{NOTICE}"),
    (25, "\n".join(f"{NOTICE}\nline {number}" for number in range(20_000))),
    (None, NOTICE),
]


def deduplicate_lines_reference(rows, min_documents=2, keep_first=True):
    def normalize_line(line):
        return line.strip(string.whitespace).encode().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize_line(line)].add(doc_id)

    def should_keep(doc_id, key):
        is_first = doc_id == min(doc_ids_by_line[key] - {None}, default=None)
        return (
            len(key) < 10
            or len(doc_ids_by_line[key]) < min_documents
            or (keep_first and is_first)
        )

    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line for line in lines if should_keep(doc_id, normalize_line(line))
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def assert_matches_reference(spark, rows, **options):
    deduplicated_df = drop_repeated_lines(documents(spark, rows), **options)
    actual = deduplicated_df.select("doc_id", "text", "line_counts.*").collect()
    assert_same_rows(actual, deduplicate_lines_reference(rows, **options))
    return deduplicated_df


@pytest.mark.parametrize("options", [{}, {"min_documents": 3, "keep_first": False}])
def test_handles_edge_cases(spark, options):
    assert_columns_preserved(
        assert_matches_reference(spark, ROWS, **options), "line_counts"
    )


def test_handles_empty_input(spark):
    assert_matches_reference(spark, [])


@pytest.mark.usefixtures("large_scale_paths")
class TestWithSalting:
    def test_deduplicates_line_shared_by_all_documents(self, spark):
        assert_matches_reference(
            spark, [(n, f"{NOTICE}\nown line {n}") for n in range(200)]
        )

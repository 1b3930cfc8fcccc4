"""Tests for benchmark decontamination against a pure-Python reference implementation."""

import re
from collections import defaultdict

import numpy as np
import pytest

from flawdex.llm import decontamination
from flawdex.llm.decontamination import (
    cut_contaminated_spans,
    drop_contaminated,
    with_benchmark_hits,
)
from flawdex.llm.tasks import CHUNK_BYTES
from flawdex.sources.folders import Folder
from flawdex.sources.workspace import get_shared_folder
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    documents,
    generate_text,
)
from tests.rows import make_df, values

QUESTION = "Which of the 12 moons of Ärde is the nearest to its sun?"
BENCHMARK_ITEMS = [
    (9, QUESTION),
    (10, f"Say: {QUESTION}"),
    (10, "Blue whale"),
    (10, "Blue whale"),
    (11, LONG_TEXT[CHUNK_BYTES - 45 : CHUNK_BYTES + 45]),
    (None, "nameless item"),
    (12, None),
    (13, "?!"),
]
ROWS = [
    *EDGE_CASE_DOCUMENTS,
    (20, f"🐞 Intro. {QUESTION} Outro, BLUE_whale!"),
    (21, "which-OF-the\n12 moons (of) Ärde is, the nearest"),
    (22, "Which of the 12 moons of Ärde is the"),
    (23, QUESTION.lower()),
    (24, f"a nameless item {generate_text(8, 30)} blue whales"),
]


def tokenize_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def compute_expected_contamination(rows, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            item_ids_by_ngram[tuple(words[start : start + 10])].add(item_id)
    for doc_id, text in rows:
        words = tuple(tokenize_words(text))
        hit_positions = set()
        matched_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(words[start : start + size]):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(hit_positions), sorted(
            map(str, matched_ids - {None})
        )


def benchmark(spark, items=BENCHMARK_ITEMS):
    return make_df(spark, "item_id BIGINT, text STRING, hits INT", items)


@pytest.mark.parametrize(
    ("rows", "items", "max_bytes"),
    [
        pytest.param(ROWS, BENCHMARK_ITEMS, 10_000, id="one pass"),
        pytest.param(ROWS, BENCHMARK_ITEMS, 70, id="several passes"),
        pytest.param(
            2 * ROWS[-5:] + 2 * [(None, QUESTION)],
            BENCHMARK_ITEMS,
            70,
            id="repeats in passes",
        ),
        pytest.param(ROWS, [], 10_000, id="no items"),
        pytest.param([], BENCHMARK_ITEMS, 10_000, id="no documents"),
    ],
)
def test_hits_match_reference(spark, rows, items, max_bytes):
    hits_df = with_benchmark_hits(
        documents(spark, rows), benchmark(spark, items), max_broadcast_bytes=max_bytes
    )
    actual_df = hits_df.select("doc_id", "hits.n_words", "hits.n_hit", "hits.items")
    assert_same_rows(actual_df.collect(), compute_expected_contamination(rows, items))


def test_multi_pass_checkpoints_hits_without_text(spark):
    shared_folder = Folder(spark, get_shared_folder(spark))
    existing_names = set(shared_folder.names("*"))
    hits_df = with_benchmark_hits(
        documents(spark, ROWS), benchmark(spark), max_broadcast_bytes=70
    )
    checkpoints = set(shared_folder.names("rdd-*")) - existing_names
    assert 0 < sum(map(shared_folder.size, checkpoints)) < len(LONG_TEXT) / 100
    assert_columns_preserved(hits_df, "hits")


def test_drops_only_contaminated_documents(spark):
    clean_df = drop_contaminated(documents(spark, ROWS), benchmark(spark))
    expected = [row for row in ROWS if row[0] not in (10, 20, 21, 24)]
    assert_same_rows(values(clean_df, "doc_id", "text"), expected)
    assert_columns_preserved(clean_df)


def test_removes_only_contaminated_spans(spark):
    rows = [row for row in ROWS if row[0] not in (10, 24)]
    clean_df = cut_contaminated_spans(documents(spark, rows), benchmark(spark))
    cleaned_texts = {20: "🐞 Intro. ? Outro, !", 21: ""}
    expected = [(doc_id, cleaned_texts.get(doc_id, text)) for doc_id, text in rows]
    assert_same_rows(values(clean_df, "doc_id", "text"), expected)
    assert_columns_preserved(clean_df)


def test_hash_collision_is_not_a_match(monkeypatch):
    monkeypatch.setattr(decontamination, "_MIXER", np.uint64(0))
    index = decontamination._WindowIndex([("1", b"blue whale")], 10)
    assert list(index.occurrences(b"grey whale blue whale".split())) == [(2, 4, "1")]


def test_repeated_ngram_emits_full_item_list_only_once():
    index = decontamination._WindowIndex(
        [(str(n), b"blue whale") for n in range(500)], 10
    )
    starts, _, item_ids = zip(*index.occurrences(b"blue whale".split() * 300))
    assert (
        set(starts) == set(range(0, 600, 2))
        and len(set(item_ids)) == 500
        and len(item_ids) < 800
    )

"""Tests for SimHash near-duplicate detection against a brute-force pairwise comparison."""

import random

import pytest
from xxhash import xxh64_intdigest

from flawdex.llm import simhash
from flawdex.sources.workspace import staging
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    documents,
    generate_text,
    compute_expected_components,
)
from tests.rows import make_df, values

NEAR_DUPLICATES = [
    (100 + n, f"{generate_text(n % 3 + 50, 600)} {generate_text(n, n // 3)}")
    for n in range(45)
]
ROWS = EDGE_CASE_DOCUMENTS + NEAR_DUPLICATES


def to_signed_int64(bits: int) -> int:
    return int.from_bytes(bits.to_bytes(8), signed=True)


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def compute_expected_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    offsets = range(max(len(words) - 2, 1) if words else 0)
    bits = "".join(
        f"{xxh64_intdigest(b' '.join(words[i : i + 3]), 42):064b}" for i in offsets
    )
    return to_signed_int64(
        sum((2 * bits[n::64].count("1") > len(offsets)) << (63 - n) for n in range(64))
    )


def make_duplicate_pairs(spark, num_pairs: int):
    """Build pairs of identical synthetic documents with IDs 2n and 2n + 1."""
    return spark.range(2 * num_pairs).selectExpr(
        "id AS doc_id", "concat('text ', id DIV 2) AS text"
    )


@pytest.fixture(scope="module")
def expected():
    ids = [doc_id for doc_id, _ in ROWS]
    fingerprints = [compute_expected_fingerprint(text) for _, text in ROWS]
    groups = compute_expected_components(
        ids, lambda i, j: hamming_distance(fingerprints[i], fingerprints[j]) <= 3
    )
    return list(zip(ids, fingerprints, groups))


def test_fingerprints_and_groups_match_brute_force(spark, expected):
    assert len({row[1] for row in expected}) > len({row[2] for row in expected}) + 10
    assert_same_rows(
        simhash.find_near_duplicate_groups(documents(spark, ROWS)).collect(), expected
    )


@pytest.mark.usefixtures("large_scale_paths")
class TestWithSalting:
    def test_keeps_exactly_one_row_per_group(self, spark, expected):
        deduplicated_df = simhash.drop_near_duplicates(documents(spark, ROWS))
        expected_rows = {
            row for row, (doc_id, _, group) in zip(ROWS, expected) if doc_id == group
        }
        assert_same_rows(values(deduplicated_df, "doc_id", "text"), expected_rows)
        assert_columns_preserved(deduplicated_df)


def test_handles_empty_input(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).isEmpty()


def test_lookups_are_not_collected_to_driver(small_driver):
    deduplicated_df = simhash.drop_near_duplicates(
        make_duplicate_pairs(small_driver, 5_000)
    )
    assert sorted(values(deduplicated_df, "doc_id")) == list(range(0, 10_000, 2))


def test_highly_compressed_texts_are_not_broadcast(spark):
    with staging(spark) as stage:
        docs_df = stage(
            make_duplicate_pairs(spark, 10).selectExpr(
                "doc_id", "repeat(text, 1000) AS text"
            )
        )
        assert "Broadcast" not in get_physical_plan(
            simhash.drop_near_duplicates(docs_df)
        )


def test_groups_are_not_collected_to_driver(small_driver):
    groups_df = simhash.find_near_duplicate_groups(
        make_duplicate_pairs(small_driver, 60_000)
    )
    assert (
        groups_df.count()
        == groups_df.filter("component_id = doc_id - doc_id % 2").count()
        == 120_000
    )


@pytest.mark.parametrize(
    ("max_distance", "cell_size"), [(3, 256), (3, 4), (1, 16), (4, 64)]
)
def test_skewed_buckets_preserve_connected_components(
    spark, monkeypatch, max_distance, cell_size
):
    monkeypatch.setattr(simhash, "CELL_SIZE", cell_size)
    rng, fingerprints = random.Random(0), set()
    for varying_mask in (2**64 - 1, 2**32 - 1, (2**28 - 1) << 32, 2**16 - 1, 2**8 - 1):
        shared_bits = rng.getrandbits(64)
        for _ in range(70):
            base = shared_bits ^ rng.getrandbits(64) & varying_mask
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 5))
            )
            fingerprints |= {to_signed_int64(base), to_signed_int64(base ^ flip_mask)}
    nodes = sorted(fingerprints)
    with staging(spark) as stage:
        edges_df = simhash.find_near_duplicate_edges(
            make_df(spark, "node BIGINT", zip(nodes)), max_distance, stage
        )
        edges = set(map(frozenset, edges_df.collect()))
    actual = compute_expected_components(
        nodes, lambda i, j: {nodes[i], nodes[j]} in edges
    )
    brute_force = compute_expected_components(
        nodes, lambda i, j: hamming_distance(nodes[i], nodes[j]) <= max_distance
    )
    assert actual == brute_force and 100 < len(set(brute_force)) < len(nodes) - 50

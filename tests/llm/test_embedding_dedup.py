"""Tests for embedding deduplication against brute force, and for its similarity estimates."""

import math

import numpy as np
import pytest

from flawdex.llm.embedding_dedup import find_near_duplicate_vectors
from flawdex.llm.rotation_codes import Codes, bands_needed
from tests.comparing import assert_same_rows
from tests.llm.corpora import compute_expected_components
from tests.rows import make_df

SCHEMA = (
    "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT, node INT, key INT, n_links INT"
)
EDGE_CASE_VECTORS = [
    (1, None, 0),
    (2, [], 0),
    *((doc_id, [0.0, -0.0], 0) for doc_id in (3, 4)),
    *((doc_id, [1.0, None], 0) for doc_id in (5, 6)),
    *((doc_id, [1.0, math.nan], 0) for doc_id in (7, 8)),
    *((doc_id, [1.0, -math.inf], 0) for doc_id in (9, 10)),
    *((doc_id, [1.0, 2.0], None) for doc_id in (11, 12)),
    *((doc_id, [1.0, 2.0], 0) for doc_id in (13, 13, 14, None)),
    (15, [1e30, 2.1e30], 0),
    (16, [1e-30, 2e-30], 0),
    (17, [1.0, 2.0], 1),
    (18, [1.0, 2.0, 0.0], 0),
    (19, [-1.0, -2.0], 0),
    (20, [3.0], 0),
    (21, [4.0], 0),
    (None, [2.0, -1.0], 0),
]


def generate_unit_vectors(rng, count: int, dimensions: int) -> np.ndarray:
    vectors = rng.normal(size=(count, dimensions))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(rng, vectors: np.ndarray, cosines) -> np.ndarray:
    """Return unit vectors with exactly the given cosine similarities to the input vectors."""
    orthogonal = generate_unit_vectors(rng, *vectors.shape)
    orthogonal -= (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    cosines = np.reshape(cosines, (-1, 1))
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal


def deduplicate_brute_force(rows, threshold):
    adjacency = [set() for _ in rows]
    vectors = [
        np.array(vector or [], np.float32).astype(float) for _, vector, _ in rows
    ]
    valid_indices = [
        n
        for n, vector in enumerate(vectors)
        if np.isfinite(vector).all() and vector.any()
    ]
    for group_key in {
        (rows[n][2], len(vectors[n])) for n in valid_indices if rows[n][2] is not None
    }:
        indices = np.array(
            [n for n in valid_indices if (rows[n][2], len(vectors[n])) == group_key]
        )
        matrix = np.array([vectors[n] / np.linalg.norm(vectors[n]) for n in indices])
        for index, cosines in zip(indices, matrix @ matrix.T):
            adjacency[index] = set(indices[cosines >= threshold]) - {index}
    ids = [row[0] for row in rows]
    component_ids = compute_expected_components(ids, lambda i, j: j in adjacency[i])
    return [
        (vec_id, len(neighbors), min_id, vec_id == min_id)
        for vec_id, neighbors, min_id in zip(ids, adjacency, component_ids)
    ]


@pytest.mark.parametrize("rows", [EDGE_CASE_VECTORS, []], ids=["odd", "empty"])
def test_handles_edge_cases_and_empty_input(spark, rows):
    actual_df = find_near_duplicate_vectors(make_df(spark, SCHEMA, rows))
    assert_same_rows(actual_df.collect(), deduplicate_brute_force(rows, 0.98))


@pytest.mark.parametrize(("threshold", "cell_rows"), [(0.98, 32), (0.9, 256)])
def test_counts_each_pair_once_across_bands_and_tiles(spark, threshold, cell_rows):
    rng = np.random.RandomState(0)
    originals = generate_unit_vectors(rng, 300, 48)
    borderline = rotate_vectors(
        rng, originals, rng.uniform(threshold - 0.002, threshold + 0.002, 300)
    )
    dense_cluster = rotate_vectors(
        rng, originals[[0] * 300], rng.uniform(0.985, 0.999, 300)
    )
    vectors = np.concatenate(
        [originals, borderline, dense_cluster, dense_cluster[:50]]
    ).tolist()
    rows = [(n, vector, n % 300 // 250) for n, vector in enumerate(vectors)]
    actual_df = find_near_duplicate_vectors(
        make_df(spark, SCHEMA, rows), threshold, cell_rows=cell_rows
    )
    assert_same_rows(actual_df.collect(), deduplicate_brute_force(rows, threshold))


@pytest.mark.parametrize("dimensions", [16, 64, 300])
@pytest.mark.parametrize("cosine", [0.0, 0.5, 0.98])
def test_estimates_are_unbiased_and_within_error_bounds(dimensions, cosine):
    rng = np.random.RandomState(1)
    vectors = generate_unit_vectors(rng, 1_000, dimensions)
    left = Codes.of(vectors)
    right = Codes.of(rotate_vectors(rng, vectors, cosine))
    errors = np.diag(left.estimates(right)) - cosine
    assert abs(errors.mean()) < 0.01
    assert (abs(errors) < left.margins(right, cosine, 1e-6)).all()


def test_error_bounds_prune_nearly_all_unrelated_pairs():
    rng = np.random.RandomState(2)
    left = Codes.of(generate_unit_vectors(rng, 1_000, 64))
    right = Codes.of(generate_unit_vectors(rng, 1_000, 64))
    assert (
        left.estimates(right) + left.margins(right, 0.98, 1e-6)[:, None] >= 0.98
    ).sum() < 10


def test_band_count_stays_small_as_band_width_grows():
    assert [bands_needed(64, width, 0.98, 1e-6) < 100 for width in (0, 10, 20)] == [
        True
    ] * 3

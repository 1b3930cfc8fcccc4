"""Tests for sequence packing: lossless round trips and bin balancing by the differencing method."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flawdex.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    assign_bins_by_differencing,
    assign_bins,
    choose_max_piece_length,
    pack,
    pack_documents,
)
from flawdex.llm.queries import word_encoder
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    documents,
    generate_text,
)
from tests.rows import make_df, values

CAPACITY = 300
ROWS = [
    *EDGE_CASE_DOCUMENTS,
    *((doc_id, generate_text(doc_id, doc_id - 99)) for doc_id in range(100, 400)),
]


def compute_window_sizes(sizes, bin_ids) -> list[int]:
    return sorted(np.bincount(bin_ids, sizes).astype(int).tolist())


def unpack_token_ids(token_bytes: bytes) -> tuple[int, ...]:
    return tuple(np.frombuffer(token_bytes, "<u4").tolist())


def test_differencing_matches_known_partitions():
    sizes = np.array([8, 7, 6, 5, 4])
    assert compute_window_sizes(sizes, assign_bins_by_differencing(sizes, 2)) == [
        14,
        16,
    ]
    assert compute_window_sizes(sizes, assign_bins_by_differencing(sizes, 3)) == [
        8,
        11,
        11,
    ]


def test_bin_count_increases_until_all_pieces_fit():
    sizes = np.array([8, 7, 6, 5, 4])
    assert compute_window_sizes(sizes, assign_bins(sizes, 16)) == [14, 16]
    assert compute_window_sizes(sizes, assign_bins(sizes, 15)) == [15, 15]
    assert compute_window_sizes(sizes, assign_bins(sizes, 14)) == [8, 11, 11]
    unpairable_sizes = np.array([7, 7, 4])
    assert compute_window_sizes(
        unpairable_sizes, assign_bins(unpairable_sizes, 10)
    ) == [4, 7, 7]
    assert len(set(assign_bins(np.full(500, 1_025), 2_048))) == 500
    with pytest.raises(ValueError):
        assign_bins(sizes, 7)


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=120).map(np.array))
def test_no_bin_is_empty_or_over_capacity(sizes):
    bin_sizes = compute_window_sizes(sizes, assign_bins(sizes, 40))
    assert 0 < bin_sizes[0] and bin_sizes[-1] <= 40 and sum(bin_sizes) == sizes.sum()


def test_pieces_of_similar_length_need_little_padding():
    sizes = np.random.RandomState(0).randint(200, 500, 2_048)
    sizes[::3] = 309
    assert (
        np.mean(compute_window_sizes(sizes, assign_bins(sizes, 2_048))) > 0.99 * 2_048
    )


def test_packs_each_token_once_with_high_utilization(spark, library_ids):
    pieces_df = split_into_pieces(
        documents(spark, ROWS), word_encoder(end_id=1), CAPACITY
    )
    packed_df = pack(pieces_df, CAPACITY, pool_pieces=700)
    piece_counts = Counter()
    sequences = defaultdict(tuple)
    for piece in packed_df.orderBy("offset").collect():
        ids = unpack_token_ids(piece.ids)
        assert (piece.offset, piece.length) == (
            len(sequences[piece.sequence_id]),
            len(ids),
        )
        sequences[piece.sequence_id] += ids
        piece_counts[piece.doc_id, piece.doc_tokens, piece.start, ids] += 1
    assert piece_counts == Counter(
        (doc_id, len(ids), start, ids[start : start + CAPACITY])
        for doc_id, ids in ((doc_id, (*library_ids(text), 1)) for doc_id, text in ROWS)
        for start in range(0, len(ids), CAPACITY)
    )
    lengths_with_eos = [len(ids) for ids in sequences.values() if 1 in ids]
    assert (
        max(map(len, sequences.values())) == CAPACITY
        and np.mean(lengths_with_eos) > 0.9 * CAPACITY
    )

    for sequence in assemble_sequences(
        packed_df, pad_id=7, capacity=CAPACITY
    ).collect():
        ids = sequences.pop(sequence.sequence_id)
        padding = 0 if len(ids).bit_count() == 1 else CAPACITY - len(ids)
        assert unpack_token_ids(sequence.ids) == ids + (7,) * padding
        assert sum(sequence.lengths) == sequence.n_tokens == len(ids)
    assert not sequences


@pytest.mark.parametrize(
    ("lengths", "longest"),
    [([], 2_048), ([5], 2_048), (range(1, 2_049), 2_048), (9_000 * [1_025], 1_024)],
)
def test_max_piece_length_is_reduced_only_when_needed(lengths, longest):
    assert (
        choose_max_piece_length(
            np.bincount(np.array(lengths, int), None, 2_049), 2_048, 0.05
        )
        == longest
    )


@pytest.mark.parametrize("words", [1_024, 699])
def test_documents_of_uniform_worst_case_length_need_little_padding(
    spark, library_ids, words
):
    rows = [(doc_id, f"{doc_id % 10} " + "the " * (words - 1)) for doc_id in range(200)]
    packed_df = pack_documents(documents(spark, rows), word_encoder(end_id=1))
    tokens_by_doc = defaultdict(tuple)
    sequence_lengths = Counter()
    for piece in packed_df.orderBy("start").collect():
        assert piece.start == len(tokens_by_doc[piece.doc_id])
        tokens_by_doc[piece.doc_id] += unpack_token_ids(piece.ids)
        sequence_lengths[piece.sequence_id] += piece.length
    assert tokens_by_doc == {doc_id: (*library_ids(text), 1) for doc_id, text in rows}
    assert max(sequence_lengths.values()) <= 2_048
    assert sequence_lengths.total() > 0.95 * 2_048 * (len(sequence_lengths) - 1)


def test_packing_is_independent_of_row_order_and_partitioning(spark):
    rows = [(n % 150, n % 150 % 37 + 1) for n in range(200)]
    results = [
        pack(
            make_df(spark, "doc_id INT, length INT", input_rows).repartition(
                partitions
            ),
            64,
            pool_pieces=30,
        )
        for input_rows, partitions in ((rows, 2), (rows[::-1], 7))
    ]
    assert values(results[0], *results[0].columns) == values(
        results[1], *results[0].columns
    )


def test_other_columns_pass_through(spark):
    pieces_df = documents(spark, [(3, "a")])
    assert_columns_preserved(
        pack(pieces_df.withColumn("length", pieces_df.doc_id)), "length", "offset"
    )


def test_handles_empty_input(spark):
    pieces_df = split_into_pieces(documents(spark, []), word_encoder(end_id=1))
    assert assemble_sequences(pack(pieces_df), pad_id=0).isEmpty()

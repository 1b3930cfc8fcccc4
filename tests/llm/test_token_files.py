"""Tests for tokenization, Huffman coding, and lossless token file round trips."""

import heapq
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from flawdex.llm import tasks, tokenizing, word_cache
from flawdex.llm.huffman import CanonicalCode, code_lengths
from flawdex.llm.queries import word_encoder
from flawdex.llm.token_files import TokenFiles
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, generate_text
from tests.rows import values

deterministic_settings = settings(deadline=None, derandomize=True, database=None)
FRAGMENTS = [
    *"aBJ1\x00 \t\n\r\x0b\x1c\x85\xa0.!'Σİé\u0301\u030c가\u1100\u1161🐞",
    "'s",
    "'LL",
]
FRAGMENTS += ["<|endoftext|>", "<|ENDOFTEXT|>", "J\u030c", "abcdefgh", "x" * 23]


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


@pytest.fixture(scope="module")
def encoder():
    return word_encoder(end_id=2)


@deterministic_settings
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=30).map("".join)
)
def test_cached_encoding_matches_full_text_encoding(encoder, library_ids, text):
    texts = [text, "", text[::-1]]
    actual = [
        np.frombuffer(ids, "H").tolist()
        for ids in encoder.encode([*map(str.encode, texts)])
    ]
    assert actual == [[*library_ids(text), 2] for text in texts] and encoder._cache


@deterministic_settings
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=30).map("".join)
)
def test_chunked_encoding_matches_full_text_encoding(encoder, library_ids, text):
    accented = f"e\u0301 {text}"
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tasks, "CHUNK_BYTES", 1)
        [ids] = encoder.encode([accented.encode()])
    assert np.frombuffer(ids, "H").tolist() == [*library_ids(accented), 2]


def test_long_accented_text_is_tokenized_in_chunks(encoder, monkeypatch):
    encoder.encode([b"warm"])
    chunk_sizes = []
    monkeypatch.setattr(
        tokenizing, "_ids", lambda _, text: chunk_sizes.append(len(text)) or []
    )
    text = "cafe\u0301 ".encode() * tasks.CHUNK_BYTES
    encoder.encode([text])
    assert sum(chunk_sizes) == len(text) and max(chunk_sizes) < 2 * tasks.CHUNK_BYTES


def test_cache_eviction_does_not_change_token_ids(library_ids, monkeypatch):
    monkeypatch.setattr(word_cache, "SLOT_BITS", 3)
    monkeypatch.setattr(word_cache, "MAX_IDS", 300)
    encoder = word_encoder(end_id=2)
    for text in (generate_text(seed % 7, 50) for seed in range(20)):
        [ids] = encoder.encode([text.encode()])
        assert np.frombuffer(ids, "H").tolist() == [*library_ids(text), 2]


def test_whitespace_preserving_tokenizer_receives_full_text(tokenizer_dir):
    path = str(tokenizer_dir / "byte_bpe_50k.json")
    text = " Two  words\n"
    [ids] = tokenizing.TextEncoder(path, end_id=70_000).encode([text.encode()])
    assert unpack_token_ids(ids) == [
        *Tokenizer.from_file(path).encode(text).ids,
        70_000,
    ]


@deterministic_settings
@given(st.lists(st.integers(1, 1_000), min_size=2, max_size=20))
def test_encoded_size_matches_huffman_when_length_limit_is_not_binding(counts):
    expected_bits, heap = 0, sorted(counts)
    while len(heap) > 1:
        heapq.heappush(heap, merged := heapq.heappop(heap) + heapq.heappop(heap))
        expected_bits += merged
    assert code_lengths(np.array(counts), 20) @ counts == expected_bits


def test_length_limited_code_is_optimal():
    counts = np.array([1, 1, 2, 4, 9, 20, 50])
    feasible = [
        candidate
        for candidate in product(range(1, 5), repeat=7)
        if sum(0.5**n for n in candidate) <= 1
    ]
    lengths = code_lengths(counts, 4)
    assert tuple(lengths) in feasible and lengths @ counts == (feasible @ counts).min()
    with pytest.raises(ValueError):
        code_lengths(counts, 2)


@deterministic_settings
@given(
    st.lists(st.integers(0, 39), min_size=1, max_size=200),
    st.integers(1, 9),
    st.booleans(),
)
def test_blocks_decode_independently(ids, block_size, is_skewed):
    counts = 2 ** np.arange(40) if is_skewed else np.bincount(ids)
    code = CanonicalCode(code_lengths(counts, 20), block_size)
    bits, checkpoints = code.encode(np.array(ids))
    reversed_blocks = code.decode(bits, checkpoints[::-1]).reshape(-1, block_size)
    assert reversed_blocks[::-1].ravel()[: len(ids)].tolist() == ids


def test_edge_case_documents_round_trip_in_order(spark, tmp_path, library_ids):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *((doc_id, generate_text(doc_id, 40)) for doc_id in range(300, 100, -1)),
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    files = TokenFiles(session, str(tmp_path))
    files.write(
        documents(session, rows), word_encoder(end_id=2), block_ids=16, frame_ids=500
    )

    stream, actual = [], []
    for start, doc_id, ids in values(files.documents(), "start", "doc_id", "ids"):
        assert start == len(stream)
        stream += unpack_token_ids(ids)
        actual.append((doc_id, unpack_token_ids(ids)))
    assert_same_rows(
        actual, [(doc_id, [*library_ids(text), 2]) for doc_id, text in rows]
    )
    assert actual == sorted(actual, key=lambda row: (row[0] is None, row[0] or 0))

    parts = list(tmp_path.glob("frames/*.parquet"))
    assert len(parts) > 1 and sum(part.stat().st_size for part in parts) < 1.5 * len(
        stream
    )
    size = len(stream)
    for start, end in [
        (0, 1),
        (777, 777),
        (size - 9_001, size - 5),
        (size - 3, size + 99),
    ]:
        slices = values(files.stretch(start, end), "start", "ids")
        assert unpack_token_ids(b"".join(ids for _, ids in slices)) == stream[start:end]


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no id", "one id"])
def test_empty_and_single_token_streams_round_trip(spark, tmp_path, rows):
    files = TokenFiles(spark, str(tmp_path))
    files.write(documents(spark, rows), word_encoder(end_id=2))
    assert [unpack_token_ids(row.ids) for row in files.documents().collect()] == [
        [2]
    ] * len(rows)

"""Tests for the corpus queries on the sample tables."""

import hashlib
import zlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pandas as pd
import pytest

from flawdex.llm import queries, queries_sql
from flawdex.llm.simhash import fingerprint
from tests.comparing import assert_same_rows
from tests.faults import losing_executor_state
from tests.llm.corpora import find_expected_secrets

REFERENCE_SQL = {
    queries.embedding_near_copies: queries_sql.EMBEDDING_NEAR_DUPLICATES,
    queries.benchmark_contamination: queries_sql.BENCHMARK_CONTAMINATION,
    queries.repeated_lines: queries_sql.REPEATED_LINES,
}
EXPECTED_SCHEMAS = {
    queries.simhash_near_copies: "doc_id:bigint,fingerprint:string,component_id:bigint",
    queries.embedding_near_copies: "vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean",
    queries.quality_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.balanced_shards: "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,"
    "slot:bigint,grown_shard:int,virtual_slot:int",
    queries.benchmark_contamination: "doc_id:bigint,n_words:bigint,n_hit:bigint,n_items:bigint,"
    "items_sha256:string,contaminated:boolean",
    queries.repeated_lines: "doc_id:bigint,n_lines:bigint,n_dropped:bigint,kept_sha256:string",
    queries.secret_findings: "doc_id:bigint,n_assign:bigint,n_access:bigint,n_hex:bigint,"
    "base_sha256:string,spans:string",
    queries.huffman_token_files: "doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint",
    queries.packed_pieces: "doc_id:bigint,start:bigint,length:bigint,ids_crc32:bigint,"
    "doc_tokens:bigint,sequence_id:bigint,offset:bigint",
    queries.document_languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
}


def crc_of(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


def assign_folds(ids: pd.Series, num_folds: int) -> pd.Series:
    return ids.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % num_folds)


@pytest.fixture(scope="module")
def data_dir(data_root):
    return data_root / "sf0.01"


@pytest.fixture(scope="module")
def results(spark, data_dir):
    """Run each query under repeated simulated executor loss and return (schema, rows) futures."""

    def run_query(query):
        result_df = query(spark.newSession(), str(data_dir))
        return result_df.schema, result_df.collect()

    with losing_executor_state(spark), ThreadPoolExecutor(5) as pool:
        return {query: pool.submit(run_query, query) for query in EXPECTED_SCHEMAS}


@pytest.fixture(scope="module")
def with_documents(results, data_dir):
    def join_documents(query) -> pd.DataFrame:
        schema, rows = results[query].result()
        docs = pd.read_parquet(data_dir / "documents.parquet").sort_values("doc_id")
        assert {row.doc_id for row in rows} == set(docs.doc_id)
        return docs.merge(pd.DataFrame(rows, columns=schema.names), on="doc_id")

    return join_documents


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS)
def test_output_schema(results, query):
    assert (
        results[query].result()[0].simpleString()
        == f"struct<{EXPECTED_SCHEMAS[query]}>"
    )


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_matches_reference_sql(results, data_dir, query):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "embeddings"):
            connection.read_parquet(str(data_dir / f"{table}.parquet")).create_view(
                table
            )
        assert_same_rows(
            results[query].result()[1], connection.sql(REFERENCE_SQL[query]).fetchall()
        )


def test_quality_recall_on_held_out_documents(with_documents, data_dir):
    predictions = with_documents(queries.quality_scores)
    assert predictions.held_out.equals(assign_folds(predictions.doc_id, 4) == 2)
    assert (predictions.predicted == (predictions.score >= 0.7)).all()
    held_out = predictions[predictions.held_out].merge(
        pd.read_parquet(data_dir / "labels.parquet")
    )
    recall = (held_out.predicted == held_out.quality).groupby(held_out.quality).mean()
    assert recall[0] > 0.85 and recall[1] > 0.97


def test_language_accuracy_on_held_out_documents(with_documents):
    predictions = with_documents(queries.document_languages)
    assert predictions.held_out.equals(assign_folds(predictions.doc_id, 5) == 0)
    held_out = predictions[predictions.held_out]
    accuracy = (held_out.lang == held_out.lang_pred).mean()
    assert accuracy > 0.97 and held_out.score.mean() == pytest.approx(
        accuracy, abs=0.03
    )


def test_held_out_labels_do_not_leak_into_predictions(
    spark, results, data_dir, tmp_path
):
    docs, labels = (
        pd.read_parquet(data_dir / f"{n}.parquet") for n in ("documents", "labels")
    )
    docs.loc[assign_folds(docs.doc_id, 5) == 0, "lang"] = "xx"
    labels.loc[assign_folds(labels.doc_id, 4) == 2, "quality"] ^= 1
    docs.assign(source="other").to_parquet(tmp_path / "documents.parquet")
    labels.to_parquet(tmp_path / "labels.parquet")
    for query in (queries.quality_scores, queries.document_languages):
        assert_same_rows(
            query(spark, str(tmp_path)).collect(), results[query].result()[1]
        )


def test_shards_are_balanced_with_sequential_slots(with_documents):
    assignments = with_documents(queries.balanced_shards)
    text_bytes = assignments.text.str.encode("utf-8")
    assert assignments["size"].equals(text_bytes.map(len) + 1)
    assert assignments.text_crc32.equals(text_bytes.map(zlib.crc32))
    assert assignments.slot.equals(assignments.groupby("shard").cumcount())
    sizes = assignments.groupby("shard")["size"].sum()
    assert list(sizes.index) == list(range(16)) and sizes.max() < 1.011 * sizes.min()


def test_fingerprints_are_hex_encoded(with_documents):
    result = with_documents(queries.simhash_near_copies)
    expected_hex = result.text.map(
        lambda text: f"{fingerprint(text.encode()) % 2**64:016x}"
    )
    assert result.fingerprint.equals(expected_hex)
    assert result.component_id.equals(
        result.groupby("component_id").doc_id.transform("min")
    )


def test_secret_digests_match_spans(with_documents):
    findings = with_documents(queries.secret_findings)
    expected = [
        ",".join("%s:%d:%d" % span for span in find_expected_secrets(text))
        for text in findings.text
    ]
    assert list(findings.spans) == expected and any(expected)
    for kind in ("assign", "access", "hex"):
        assert findings[f"n_{kind}"].equals(findings.spans.str.count(kind))
    digests = findings.spans.map(
        lambda spans: hashlib.sha256(spans.encode()).hexdigest()
    )
    assert findings.base_sha256.equals(digests)


def test_token_stream_contains_every_document(with_documents, library_ids):
    result = with_documents(queries.huffman_token_files)
    ids = result.text.map(lambda text: [*library_ids(text), 2])
    assert result.n_tokens.equals(ids.map(len)) and result.ids_crc32.equals(
        ids.map(crc_of)
    )
    assert result.start.equals(result.n_tokens.cumsum() - result.n_tokens)


def test_pieces_cover_every_document_with_little_padding(with_documents, library_ids):
    pieces = with_documents(queries.packed_pieces)
    for piece in pieces.itertuples():
        ids = [*library_ids(piece.text), 1]
        assert piece.doc_tokens == len(ids)
        assert piece.ids_crc32 == crc_of(ids[piece.start : piece.start + piece.length])
    assert pieces.doc_tokens.equals(pieces.groupby("doc_id").length.transform("sum"))
    sequence_lengths = pieces.groupby("sequence_id").length.sum()
    assert sequence_lengths.max() == 2_048 and sequence_lengths.mean() > 0.95 * 2_048

"""End-to-end pipeline tests on the sample tables, with synthetic test documents injected."""

import shutil

import pandas as pd
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from flawdex.sources.workspace import staging
from tests.faults import Stopped
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, assert_columns_preserved, documents
from tests.rows import values

CLEAN, JUNK, COPY, REFLOWED, QUOTING, LEAKING = range(9_000, 9_006)


@pytest.fixture(scope="module")
def data_dir(data_root):
    return data_root / "sf0.01"


def test_each_stage_removes_its_target_and_preserves_clean_document(spark, data_dir):
    docs = pd.read_parquet(data_dir / "documents.parquet").query("doc_id > 20")
    good_docs = docs.merge(pd.read_parquet(data_dir / "labels.parquet")).query(
        "quality == 1"
    )
    # Reverse the word order to get high-quality text that is not already in the corpus.
    clean_text, second_text, third_text = (
        " ".join(reversed(text.split()))
        for text in good_docs[good_docs.n_chars > 3_000].text[:3]
    )
    injected = {
        CLEAN: clean_text,
        JUNK: "### ".join(second_text.split()),
        COPY: clean_text,
        REFLOWED: clean_text.replace(". ", ".\n") + " extra",
        QUOTING: f"{second_text}\n{clean_text}",
        LEAKING: f"{third_text} {pd.read_parquet(data_dir / 'benchmark.parquet').text[0]}",
    }
    rows = [*zip(docs.doc_id, docs.text), *injected.items(), *EDGE_CASE_DOCUMENTS]
    df = documents(spark, rows).withColumn("n_chars", length("text").cast("bigint"))
    expected_dtypes, stage_outputs = df.dtypes, []
    with staging(spark) as materialize:
        for _, transform in corpus_pipeline.STAGES[:-1]:
            df = materialize(transform(spark, df, str(data_dir)))
            assert df.dtypes == expected_dtypes
            assert df.where("n_chars != length(text)").isEmpty()
            assert_columns_preserved(df)
            injected_df = df.where(df.doc_id.isin(*injected))
            stage_outputs.append(dict(values(injected_df, "doc_id", "text")))
        packed_df = corpus_pipeline.STAGES[-1][1](spark, df, str(data_dir))
        assert values(packed_df.where("start = 0"), "doc_id") == values(df, "doc_id")

    assert stage_outputs[0].keys() == injected.keys() - {JUNK}
    assert stage_outputs[1] == stage_outputs[0] | {COPY: "", QUOTING: second_text}
    assert stage_outputs[2].keys() == {CLEAN, QUOTING, LEAKING}
    assert stage_outputs[3] == {CLEAN: clean_text, QUOTING: second_text}


def test_failed_run_resumes_after_last_completed_stage(
    spark, data_dir, tmp_path, monkeypatch
):
    calls = []

    def make_filter_stage(divisor):
        def stage(spark, docs_df, sf_dir):
            calls.append(divisor)
            if calls == [2, 3]:
                raise Stopped
            return docs_df.where(docs_df.doc_id % divisor != 0)

        return f"without_{divisor}", stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_filter_stage(2), make_filter_stage(3), make_filter_stage(5)],
    )
    args = spark, str(data_dir), str(tmp_path / "result"), str(tmp_path / "stages")
    with pytest.raises(Stopped):
        corpus_pipeline.run(*args)
    output_ids = values(corpus_pipeline.run(*args), "doc_id")
    input_ids = pd.read_parquet(data_dir / "documents.parquet").doc_id
    assert sorted(output_ids) == sorted(
        n for n in input_ids if n % 2 and n % 3 and n % 5
    )
    assert calls == [2, 3, 3, 5]


def test_handles_empty_input(spark, data_dir, tmp_path):
    for name in ("labels", "benchmark"):
        shutil.copy(data_dir / f"{name}.parquet", tmp_path)
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.isEmpty() and {"doc_id", "ids", "sequence_id", "offset"} <= set(
        packed_df.columns
    )

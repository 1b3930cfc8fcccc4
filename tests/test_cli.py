"""End-to-end CLI tests, from file ingestion to search."""

import pytest

from flawdex.cli import main
from tests.rows import item, make_page_body, values


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args) -> str:
        main([str(arg) for arg in args], spark)
        return capsys.readouterr().out

    return run_cli


def test_ingest_to_search_end_to_end(spark, run, tmp_path):
    landing, shards, combined, store = (tmp_path / name for name in "abcd")
    landing.mkdir()
    (landing / "page-0-1.json").write_text(make_page_body(2, [item("CVE-1")]))
    assert "stopped" in run("ingest", landing, shards, "--page-size", 1)
    (landing / "page-1-1.json").write_text(
        make_page_body(2, [item("CVE-2", ["A leak"])])
    )
    assert "complete" in run("resume", landing, shards)
    assert "CRITICAL" in run("consolidate", shards, combined)
    run("load", combined, store)

    output = run("search", store, "--keyword", "LEAK", "--start-date", "2021-03-01")
    assert "CVE-2" in output and "CVE-1" not in output
    run("--save", tmp_path / "page", "search", store, "--page", 2, "--per-page", 1)
    columns = ("id", "score_label", "page_count", "first_row", "last_row")
    assert values(spark.read.parquet(str(tmp_path / "page")), *columns) == [
        ("CVE-2", "9.8", 2, 2, 2)
    ]
    with pytest.raises(SystemExit):
        run("search", store, "--end-score", "nan")
    assert run("home", store).count("CVE-") == 4
    assert "https://a.example/1" in run("detail", store, "CVE-1")
    lookup_sql = "SELECT * FROM cves WHERE id = :id"
    assert "A leak" in run("sql", store, lookup_sql, "--bind", "id", "CVE-2")


def test_commands_run_on_data_directory(spark, run, awkward_dir, tmp_path):
    store = tmp_path / "store"
    run("build", awkward_dir, store)
    run("upsert", awkward_dir, store)
    run("backfill", awkward_dir, store, 2020)
    run("stream", awkward_dir, store, "upsert")
    uniqueness_sql = "SELECT count(*) = count(DISTINCT id) AND count(*) > 0 FROM cves"
    assert "true" in run("sql", store, uniqueness_sql)

    run("--save", tmp_path / "saved", "query", awkward_dir, "records_preview")
    assert values(spark.read.parquet(str(tmp_path / "saved")), "row_num") == [
        1,
        2,
        3,
        4,
        5,
    ]


def test_missing_catalog_is_reported_without_traceback(run, tmp_path, capsys):
    with pytest.raises(SystemExit):
        run("home", tmp_path)
    assert "no table has been published" in capsys.readouterr().err

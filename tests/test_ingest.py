"""Tests for feed page decoding and download run ingestion. The malformed bodies are synthetic."""

import csv

import pytest

from flawdex.operators.pages import decode_pages, page_status
from flawdex.plans import chain
from flawdex.plans.ingest import Ingest, ingest
from flawdex.plans.refresh import refresh
from flawdex.sources.folders import Folder
from flawdex.sources.landing import read_page_files
from tests.faults import Stopped, get_file_mtimes, stopping_before
from tests.rows import item, make_page_body, table, values

VALID_BODY = make_page_body(1, [item("A")])
HTML_ERROR_BODY = "<html><h1>504</h1></html>"
EXPECTED_STATUS_BY_BODY = {
    VALID_BODY: "ok",
    f"\n {VALID_BODY}\r\n": "ok",
    '{"result": {"x": 1, "CVE_Items": [null]}, "totalResults": 0, "error": 5}': "ok",
    '{"result": {"CVE_Items": [7]}, "totalResults": 1}': "ok",
    VALID_BODY.replace("9.8", '"high"'): "ok",
    None: "corrupt",
    "": "corrupt",
    " \n": "corrupt",
    HTML_ERROR_BODY: "corrupt",
    VALID_BODY[:-1]: "corrupt",
    VALID_BODY[:90]: "corrupt",
    VALID_BODY + " x": "corrupt",
    VALID_BODY + VALID_BODY: "corrupt",
    VALID_BODY + "]}": "corrupt",
    f"{VALID_BODY},{VALID_BODY}": "corrupt",
    VALID_BODY.replace('"', "'"): "corrupt",
    VALID_BODY.replace("9.8", "NaN"): "corrupt",
    VALID_BODY.replace("9.8", "09.8"): "corrupt",
    VALID_BODY.replace(" in ", "\n"): "corrupt",
    VALID_BODY.replace(" in ", "\\q"): "corrupt",
    VALID_BODY.replace("}]}}", "},]}}"): "corrupt",
    "null": "bad_envelope",
    "17": "bad_envelope",
    '""': "bad_envelope",
    "{}": "bad_envelope",
    f"[{VALID_BODY}]": "bad_envelope",
    VALID_BODY.replace("totalResults", "totalresults"): "bad_envelope",
    VALID_BODY.replace(": 1,", ': "1",'): "bad_envelope",
    VALID_BODY.replace(": 1,", ": 1.5,"): "bad_envelope",
    '{"totalResults": 1, "result": {"CVE_Items": null}}': "bad_envelope",
    '{"totalResults": 1, "result": {"CVE_Items": {}}}': "bad_envelope",
    '{"totalResults": 1, "result": [{"CVE_Items": []}]}': "bad_envelope",
}


@pytest.mark.parametrize("classify", [page_status, decode_pages])
def test_ok_status_requires_single_json_value_with_valid_envelope(spark, classify):
    bodies = list(EXPECTED_STATUS_BY_BODY)
    fetches = table(
        spark, "feed_pages", [{"fetch_id": n, "body": b} for n, b in enumerate(bodies)]
    )
    pages = {bodies[page.fetch_id]: page for page in classify(fetches).collect()}
    assert {
        body: page.status for body, page in pages.items()
    } == EXPECTED_STATUS_BY_BODY
    for body, page in pages.items():
        assert (page.item_count, page.failed_body) == (
            (1, None) if page.status == "ok" else (None, body)
        )


@pytest.fixture
def landing(tmp_path):
    """Create a landing directory for a run at offset 3, page size 2, with a failed second page."""
    folder = tmp_path / "landing"
    folder.mkdir()
    early = item("early", published="2018-12-31T23:59Z")
    (folder / "page-3-1.json").write_text(
        make_page_body(9, [item("A"), item("B", [])], indent=2)
    )
    (folder / "page-5-1.json").write_text(HTML_ERROR_BODY)
    (folder / "page-7-1.json").write_text(make_page_body(99, [item("E"), early]))
    (folder / "page-9-1.json").write_text(
        make_page_body(99, [item("beyond the total")])
    )
    (folder / "notes.txt").write_text("not a page")
    return folder


def test_run_stops_at_first_failed_page_and_resumes_from_it(spark, landing, tmp_path):
    job = ingest(spark, str(landing), str(tmp_path / "out"), start_index=3, page_size=2)
    assert values(job.records(), "id") == ["A"]
    assert values(job.runs.read(), "outcome", "resume_index") == [("stopped", 5)]
    assert values(job.unusable_pages.read(), "start_index", "failed_body") == [
        (5, HTML_ERROR_BODY)
    ]
    assert values(job.rejected_items.read(), "cve.cve_data_meta.id", "reasons") == [
        ("B", ["no_description"])
    ]
    first_shard_mtimes = get_file_mtimes(tmp_path / "out" / "shards")

    (landing / "page-5-2.json").write_text(make_page_body(9, [item("C"), item("D")]))
    with stopping_before(job.runs), pytest.raises(Stopped):
        job.resume(read_page_files(spark, str(landing)))
    for _ in range(2):
        job.resume(read_page_files(spark, str(landing)))
        assert values(job.records(), "id") == ["A", "C", "D", "E"]
        assert values(job.runs.read(), "outcome", "resume_index") == [
            ("complete", None)
        ]
    assert (
        first_shard_mtimes.items()
        <= get_file_mtimes(tmp_path / "out" / "shards").items()
    )


def test_failed_first_page_produces_no_records(spark, landing, tmp_path):
    job = ingest(spark, str(landing), str(tmp_path / "out"), start_index=5, page_size=2)
    assert job.records().isEmpty()
    assert values(job.runs.read(), "outcome", "resume_index") == [("no_data", 5)]
    assert not list((tmp_path / "out").rglob("*.csv"))


def test_existing_shard_is_preserved_until_first_page_succeeds(
    spark, landing, tmp_path
):
    ingest(spark, str(landing), str(tmp_path / "out"), start_index=3, page_size=2)
    shard_mtimes = get_file_mtimes(tmp_path / "out" / "shards")
    (landing / "page-3-2.json").write_text(HTML_ERROR_BODY)
    job = ingest(spark, str(landing), str(tmp_path / "out"), start_index=3, page_size=2)
    assert values(job.runs.read(), "outcome") == ["no_data"]
    assert values(job.records(), "id") == ["A"]
    assert get_file_mtimes(tmp_path / "out" / "shards") == shard_mtimes

    (landing / "page-3-3.json").write_text(make_page_body(5, [item("A"), item("Z")]))
    job.resume(read_page_files(spark, str(landing)))
    assert values(job.records(), "id") == ["A", "Z"]


def make_single_page_runs(spark, *ids):
    """Build run and page DataFrames with one single-page run per ID; None gives a failed page."""
    runs = [{"run_id": n, "start_index": 0, "page_size": 5} for n in range(len(ids))]
    bodies = [
        make_page_body(1, [item(cve_id)]) if cve_id else HTML_ERROR_BODY
        for cve_id in ids
    ]
    fetches = [
        {**runs[n], "fetch_id": n, "body": body} for n, body in enumerate(bodies)
    ]
    return table(spark, "feed_runs", runs), table(spark, "feed_pages", fetches)


def test_replaces_only_runs_with_successful_first_page(spark, tmp_path):
    job = Ingest(spark, str(tmp_path))
    job.start(*make_single_page_runs(spark, "A", "B"))
    job.start(*make_single_page_runs(spark, None, "C"))
    assert values(job.records(), "id") == ["A", "C"]


def test_refresh_leaves_no_stale_csv_files(spark, tmp_path, monkeypatch):
    folders = [tmp_path / "shards", tmp_path / "combined"]
    original_rename = Folder.rename

    def refresh_and_read_ids(*ids):
        refresh(*make_single_page_runs(spark, *ids), *map(str, folders))
        outputs = [
            [f.read_text().splitlines() for f in path.rglob("*.csv")]
            for path in folders
        ]
        return [
            sorted(row["id"] for f in files for row in csv.DictReader(f))
            for files in outputs
        ]

    def failing_rename(folder, name, new_name):
        if new_name == "shards":
            raise Stopped(new_name)
        original_rename(folder, name, new_name)

    assert refresh_and_read_ids(None, None) == [[], []] and not folders[0].exists()
    assert refresh_and_read_ids("A", "B") == [["A", "B"]] * 2
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Folder, "rename", failing_rename)
        refresh_and_read_ids(None, "C")
    assert refresh_and_read_ids(None, "C") == [["A", "C"]] * 2


def test_refresh_rejects_directory_it_did_not_write(spark, landing, tmp_path):
    mtimes_before = get_file_mtimes(landing)
    with pytest.raises(ValueError, match="not written by this job"):
        refresh(
            *make_single_page_runs(spark, "A"), str(landing), str(tmp_path / "combined")
        )
    assert get_file_mtimes(landing) == mtimes_before


def test_build_catalog_reruns_only_incomplete_or_stale_steps(
    spark, tmp_path, monkeypatch
):
    runs = table(spark, "feed_runs", [{"run_id": 1, "start_index": 0, "page_size": 5}])

    def make_page(fetch_id, *items):
        row = {
            "fetch_id": fetch_id,
            "run_id": 1,
            "start_index": 0,
            "body": make_page_body(1, items),
        }
        return table(spark, "feed_pages", [row])

    tied_df = make_page(
        1, item("A", ["b"]), item("A", ["c"], urls=[]), item("A", ["a"]), item("")
    )
    store = chain.CatalogStore(spark, str(tmp_path))
    with stopping_before(store.catalog), pytest.raises(Stopped):
        chain.build_catalog(runs, tied_df, str(tmp_path))

    with monkeypatch.context() as patch:
        patch.delattr(Ingest, "start")
        patch.delattr(chain.Combined, "replace")
        chain.build_catalog(runs, tied_df, str(tmp_path), "chained")
        mtimes_before = get_file_mtimes(tmp_path)
        chain.build_catalog(runs, tied_df, str(tmp_path), "chained")
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert values(spark.table("chained"), "description", "reference_urls") == [
        ("c", None)
    ]

    chain.build_catalog(
        runs, tied_df.union(make_page(2, item("B"))), str(tmp_path), "chained"
    )
    assert values(spark.table("chained"), "id") == ["B"]

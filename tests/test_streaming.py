"""Test that streaming jobs match batch results regardless of batching, order and restarts."""

import os
import shutil
import time
from collections.abc import Callable
from operator import attrgetter
from typing import NamedTuple

import pytest
from pyspark.errors import StreamingQueryException

from flawdex.cli import STREAMING_JOBS
from flawdex.plans.consolidate import consolidate
from flawdex.plans.ingest import Ingest, ingest
from flawdex.queries import streams_sql as sql
from flawdex.sources.inputs import read_table, stream_table
from flawdex.sources.landing import list_files, read_page_files
from flawdex.sources.stored import MAX_PARTS
from flawdex.streaming.feed import PageIngest
from flawdex.streaming.job import KeyedTable
from flawdex.streaming.records import HomeLists, ShardConsolidation
from tests.comparing import assert_same_rows, get_physical_plan, run_sql
from tests.faults import Stopped, stopping_before
from tests.rows import make_flat_row, item, make_page_body, table, values


class StreamingCase(NamedTuple):
    result: Callable
    statement: str
    any_one_of: str | None = None


CASES = {
    "ingest": StreamingCase(attrgetter("records"), sql.STREAM_FEED_INGEST),
    "run-progress": StreamingCase(attrgetter("progress"), sql.STREAM_RUN_PROGRESS),
    "revisions": StreamingCase(
        attrgetter("revisions"), sql.STREAM_DISTINCT_REVISIONS, "delivery_id"
    ),
    "consolidate": StreamingCase(
        attrgetter("combined.counts"), sql.STREAM_SHARD_CONSOLIDATE
    ),
    "upsert": StreamingCase(attrgetter("store.catalog"), sql.STREAM_CATALOG_UPSERT),
    "daily-changes": StreamingCase(
        attrgetter("counts"), sql.STREAM_DAILY_SEVERITY_COUNTS
    ),
    "home-lists": StreamingCase(attrgetter("lists"), sql.STREAM_HOME_LISTS),
    "alerts": StreamingCase(attrgetter("alerts"), sql.STREAM_SEARCH_ALERTS, "row_id"),
    "lookup-misses": StreamingCase(attrgetter("counts"), sql.STREAM_LOOKUP_MISSES),
}


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_matches_batch_result_after_crash_recovery(
    spark, awkward_dir, tmp_path, name
):
    job_class, source_table, lookup_table = STREAMING_JOBS[name]
    case = CASES[name]
    landing = tmp_path / f"{source_table}.parquet"
    landing.mkdir()
    first_file, second_file, third_file = (awkward_dir / landing.name).glob("part-*")

    def make_job():
        tables = (
            [read_table(spark, str(awkward_dir), lookup_table)] if lookup_table else []
        )
        return job_class(spark, str(tmp_path / "out"), *tables)

    def land_and_run(file):
        shutil.copy(file, landing)
        make_job().catch_up(
            stream_table(spark, str(tmp_path), source_table, files_per_batch=1)
        )

    if name == "upsert":
        make_job().store.catalog.replace(read_table(spark, str(awkward_dir), "cves"))
    output_table = case.result(make_job())
    land_and_run(first_file)
    with stopping_before(output_table), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        land_and_run(second_file)
    land_and_run(third_file)

    deterministic_cols = f"* EXCLUDE ({case.any_one_of})" if case.any_one_of else "*"
    columns, expected = run_sql(
        f"SELECT {deterministic_cols} FROM ({case.statement})", awkward_dir
    )
    assert_same_rows(output_table.read().select(*dict(columns)).collect(), expected)


def test_running_stream_ingests_new_page_files(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    # Synthetic error page.
    (landing / "page-0-1.json").write_text("<html>504</html>")
    job = PageIngest(spark, str(tmp_path / "out"))
    query = job.follow(
        read_page_files(spark, str(landing), streaming=True), "100 milliseconds"
    )
    try:
        query.processAllAvailable()
        (tmp_path / "retry").write_text(make_page_body(2, [item(None), item("A")]))
        (landing / "page-0-2.json").hardlink_to(tmp_path / "retry")
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(job.records.read(), "item_position", "id") == [(1, "A")]
    assert values(job.unusable_pages.read(), "attempt", "status") == [(1, "corrupt")]
    assert values(job.rejected_items.read(), "reasons") == [["no_id"]]


def test_shard_stream_reads_old_files_and_ignores_own_output(spark, tmp_path):
    job = ShardConsolidation(spark, str(tmp_path / "out"))
    for name, days_old in [("a", 0), ("b", 400)]:
        shard = tmp_path / f"{name}.csv"
        shard.write_text(f"id,baseSeverity\n{name},LOW\n")
        os.utime(shard, (time.time() - days_old * 86_400,) * 2)
        job.catch_up(list_files(spark, str(tmp_path), streaming=True))
    assert values(job.combined.records(), "id") == ["a", "b"]
    assert values(job.combined.counts.read(), "field_value", "row_count") == [
        ("LOW", 2)
    ]


def test_repeated_or_crashed_ingest_is_consolidated_once(spark, tmp_path):
    landing = tmp_path / "landing"
    work_dir = str(tmp_path / "work")
    run_dir = str(tmp_path / "work/run1")
    landing.mkdir()
    job = ShardConsolidation(spark, str(tmp_path / "streamed"))

    def ingest_ids(ids):
        (landing / "page-0-1.json").write_text(make_page_body(1, list(map(item, ids))))
        ingest(spark, str(landing), run_dir)

    def assert_combined(ids):
        job.catch_up(list_files(spark, work_dir, streaming=True))
        for combined in (
            job.combined,
            consolidate(spark, work_dir, str(tmp_path / "at once")),
        ):
            assert values(combined.records(), "id") == list(ids)
            assert values(combined.counts.read(), "row_count") == [len(ids)] * 2

    ingest_ids("AB")
    assert_combined("AB")
    ingest_ids("ACD")
    with stopping_before(Ingest(spark, run_dir).shards), pytest.raises(Stopped):
        ingest_ids("X")
    assert_combined("ACD")


def test_keyed_table_limits_part_count_and_prunes_buckets(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    keyed_table = KeyedTable(session, str(tmp_path), ["id"])
    for batch_id in range(30):
        batch = session.range(3 * batch_id, 3 * batch_id + 5, numPartitions=1)
        keyed_table.append_unseen(batch, f"batch-{batch_id}")
        assert len(keyed_table.parts()) <= MAX_PARTS
    assert values(keyed_table.append_unseen(batch, "batch-29"), "id") == [89, 90, 91]
    assert values(keyed_table.read(), "id") == list(range(92))
    plan = get_physical_plan(keyed_table.around(batch))
    assert "In(key_bucket" in plan and "Exchange hashpartitioning" not in plan


def test_home_lists_add_new_records_and_backfill_after_revision(spark, tmp_path):
    job = HomeLists(spark, str(tmp_path))

    def apply_and_get_critical_ids(first_row_id, scores):
        rows = [
            make_flat_row(row_id, cve_id, basescore=score, attackvector="LOCAL")
            for row_id, (cve_id, score) in enumerate(scores.items(), first_row_id)
        ]
        job.apply(table(spark, "flat_records", rows), f"batch-{first_row_id}")
        ranked_rows = values(
            job.lists.read().filter("list_name = 'critical'"), "row_num", "id"
        )
        return "".join(cve_id for _, cve_id in ranked_rows)

    assert (
        apply_and_get_critical_ids(0, dict.fromkeys("ABCDEFGHIJKL", 5.0))
        == "ABCDEFGHIJ"
    )
    assert (
        apply_and_get_critical_ids(20, {"Z": 9.0, "L": 8.0, "Y": 1.0}) == "ZLABCDEFGH"
    )
    assert apply_and_get_critical_ids(30, {"Z": 1.0}) == "LABCDEFGHI"

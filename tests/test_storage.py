"""Tests for stored tables and the shared staging directory for intermediate results."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from flawdex.plans.concurrency import run_concurrently
from flawdex.sources import workspace
from flawdex.sources.stored import StoredTable
from tests.faults import Stopped, get_file_mtimes, stopping_before
from tests.rows import values


def test_reader_keeps_its_snapshot_after_replace(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(2))
    snapshot_df = table.read()
    snapshot_mtimes = get_file_mtimes(tmp_path)
    table.replace(snapshot_df.selectExpr("id + 10 AS id"))
    assert (values(snapshot_df, "id"), values(table.read(), "id")) == ([0, 1], [10, 11])
    assert snapshot_mtimes.items() <= get_file_mtimes(tmp_path).items()


def test_append_with_existing_label_replaces_part(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "csv")
    for label, value in [("a", 1), ("b", 2), ("b", 3)]:
        table.append(spark.range(value, value + 1), label)
    with stopping_before(table), pytest.raises(Stopped):
        table.append(spark.range(1), "c")
    assert (values(table.read(), "id"), table.label()) == ([1, 3], "b")
    assert table.superseded() == [f"{tmp_path}/version=000000002"]


def test_conflicting_concurrent_write_is_not_committed(spark, tmp_path):
    class ConflictingTable(StoredTable):
        def _arranged(self, df):
            StoredTable(spark, self.path).append(spark.range(1), "faster")
            return df

    with pytest.raises(RuntimeError, match="another job"):
        ConflictingTable(spark, str(tmp_path)).append(spark.range(5, 6), "slower")
    assert values(StoredTable(spark, str(tmp_path)).read(), "id") == [0]


def test_compaction_preserves_rows_and_latest_append(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    for value in range(4):
        table.append(spark.range(value, value + 1), f"batch-{value}")
    table.compact()
    assert (values(table.read(), "id"), len(table.parts())) == ([0, 1, 2, 3], 2)
    assert values(table.read([table.label()]), "id") == [3]


def test_staging_uses_checkpoint_dir_and_cleans_up_on_exit(spark):
    with workspace.staging(spark) as stage:
        staged_df = stage(spark.range(3))
        assert values(staged_df, "id") == [0, 1, 2]
        file = Path(urlparse(staged_df.inputFiles()[0]).path)
        assert (
            file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and file.exists()
        )
    assert not file.exists()


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_raises_after_other_actions_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]

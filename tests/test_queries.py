"""Compare every query that can be expressed in SQL against its reference SQL."""

import pytest

from tests.comparing import REFERENCE_SQL, compare_all
from tests.faults import losing_executor_state

SIZE_DEPENDENT_QUERIES = [
    "catalog_change_log",
    "catalog_revision_history",
    "detail_batch_lookup",
    "feed_coverage",
    "feed_ingest_resume",
    "feed_paging_drift",
    "lookup_snapshot_drift",
    "mention_chain_roots",
    "related_record_groups",
    "search_batch_pages",
    "search_batch_summaries",
    "search_browse_deep_page",
    "search_complete_pages",
    "search_literal_best_tier",
    "search_page_info",
    "severity_transitions",
    "stream_catalog_upsert",
    "stream_lookup_misses",
    "stream_run_progress",
    "stream_search_alerts",
    "unscored_backlog",
]


@pytest.fixture(scope="class")
def comparisons(request, spark, data_dir):
    """Return the comparison outcome for each query selected in the requesting test class."""
    selected = [test for test in request.session.items if test.cls is request.cls]
    return compare_all(
        spark, [test.callspec.params["name"] for test in selected], data_dir
    )


class TestOnSampleTables:
    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, data_root):
        return data_root / "sf0.01"

    @pytest.mark.parametrize("name", REFERENCE_SQL)
    def test_matches_sql(self, comparisons, name):
        comparisons[name].result()


class TestOnAwkwardTables:
    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, awkward_dir):
        return awkward_dir

    @pytest.mark.parametrize("name", REFERENCE_SQL)
    def test_matches_sql(self, comparisons, name):
        comparisons[name].result()


class TestOnEmptyTables:
    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, empty_dir):
        return empty_dir

    @pytest.mark.parametrize("name", REFERENCE_SQL)
    def test_matches_sql(self, comparisons, name):
        comparisons[name].result()


class TestOnLargeScalePaths:
    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, awkward_dir, large_scale_paths):
        return awkward_dir

    @pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
    def test_matches_sql(self, comparisons, name):
        comparisons[name].result()


def test_results_match_sql_after_executor_loss(spark, data_root):
    query_names = [
        "feed_ingest",
        "mention_chain_roots",
        "records_dense_index",
        "related_record_groups",
        "search_batch_pages",
        "stream_catalog_upsert",
    ]
    with losing_executor_state(spark):
        comparisons = compare_all(spark, query_names, data_root / "sf0.01")
    for comparison in comparisons.values():
        comparison.result()

"""Tests for the physical plan properties that keep queries efficient on large tables."""

import re

import pytest
from pyspark.sql.functions import col, concat, format_string, lit

from flawdex.operators.details import hourly_outcomes
from flawdex.operators.search import Criteria, hits
from flawdex.sources.catalog import Catalog, _find_changes
from flawdex.sources.inputs import read_table
from flawdex.sources.workspace import checkpoint
from tests.comparing import QUERIES, get_physical_plan


@pytest.fixture(scope="module")
def plan(spark, data_root):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return lambda name: get_physical_plan(
        QUERIES[name](session, str(data_root / "sf0.1"))
    )


def test_search_pushes_down_range_filters_and_uses_top_k(plan):
    plan_text = plan("search_results_page")
    assert (
        "GreaterThanOrEqual(published_date," in plan_text
        and "LessThanOrEqual(base_score," in plan_text
    )
    assert "TakeOrderedAndProject(limit=10" in plan_text
    assert "reference_urls" not in plan_text


def test_deep_pagination_pushes_down_date_range(plan):
    plan_text = plan("search_browse_deep_page")
    assert (
        "GreaterThanOrEqual(published_date," in plan_text
        and "LessThan(published_date," in plan_text
    )
    assert "Exchange" not in plan_text


def test_lookup_pushes_down_id_filter(plan):
    assert "EqualTo(id,CVE-2019-4000001)" in plan("record_detail")


def test_all_search_tiers_share_one_scan(spark, data_root):
    catalog = read_table(spark, str(data_root / "sf0.001"), "cves")
    assert (
        get_physical_plan(hits(catalog, Criteria(keyword="a%b"))).count("FileScan") == 1
    )


@pytest.mark.parametrize(
    "name", ["feed_page_status", "feed_paging_drift", "feed_retry_outcomes"]
)
def test_page_json_is_parsed_once(plan, name):
    assert plan(name).count("from_json(") == 1


def test_small_batch_join_does_not_shuffle_catalog(spark, data_root, tmp_path):
    session = spark.newSession()
    data_dir = str(data_root / "sf0.01")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    records = read_table(session, data_dir, "cves")
    catalog = Catalog(session, str(tmp_path))
    catalog.replace(records)
    batch = checkpoint(records.limit(5))
    catalog.merge(batch.withColumn("id", batch.id.substr(1, 12)).dropDuplicates(["id"]))
    requests = checkpoint(read_table(session, data_dir, "detail_requests").limit(5))
    for df in (
        _find_changes(catalog.around(batch), batch),
        hourly_outcomes(requests, records),
    ):
        nodes = re.findall(
            "Exchange hash|BroadcastHashJoin|FileScan", get_physical_plan(df)
        )
        scan_parents = {
            parent for parent, node in zip(nodes, nodes[1:]) if node == "FileScan"
        }
        assert scan_parents == {"BroadcastHashJoin"}


def test_small_batch_scans_only_parquet_pages_with_matching_ids(
    spark, data_root, tmp_path
):
    session, size = spark.newSession(), 400_000
    session.conf.set("spark.sql.adaptive.enabled", "false")
    # Synthetic IDs ending in a quote, a backslash and an invalid UTF-8 byte.
    id_expr = concat(format_string("%06d", "id"), lit(b"'\\\xff").cast("string"))
    range_df = session.range(size)
    record = read_table(session, str(data_root / "sf0.001"), "cves").limit(1).drop("id")
    catalog = Catalog(session, str(tmp_path))
    catalog.replace(range_df.select(id_expr.alias("id")).join(record))
    boundary_ids = range_df.filter(~col("id").between(15, size - 16)).select(
        id_expr.alias("id")
    )

    matched_df = catalog.around(boundary_ids).select("id")
    assert len(matched_df.collect()) == 30
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 30 <= scan.metrics().apply("numOutputRows").value() <= size / 10
    assert catalog.around(boundary_ids.limit(0)).isEmpty()


def test_labels_are_counted_and_ranked_in_one_plan(plan):
    assert "FileScan" in plan("counts_by_severity")


def test_nested_columns_are_pruned(plan):
    read_schema = re.search("ReadSchema: .*", plan("feed_metric_gaps")).group()
    assert "cve_data_meta" in read_schema and "description" not in read_schema


@pytest.mark.parametrize(
    "name", ["monthly_most_critical", "rolling_most_critical", "most_viewed_records"]
)
def test_top_k_applies_partial_limit_before_shuffle(plan, name):
    assert re.search("WindowGroupLimit .* Partial", plan(name))


@pytest.mark.parametrize(
    "name",
    [
        "catalog_quality_audit",
        "catalog_reference_list",
        "feed_flatten_items",
        "feed_page_status",
        "home_most_critical",
        "home_most_recent",
        "shard_file_inventory",
    ],
)
def test_query_has_no_shuffle(plan, name):
    assert "Exchange" not in plan(name)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [("reference_hosts", 1), ("catalog_as_of", 1), ("catalog_reconcile", 2)],
)
def test_each_input_is_shuffled_once(plan, name, shuffles):
    assert plan(name).count("Exchange") == shuffles

"""Test the generic skew, ordering and graph operators against brute-force results."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    input_file_name,
    spark_partition_id,
    when,
)

from flawdex.operators import skew
from flawdex.operators.citations import frequent_urls
from flawdex.operators.graphs import find_roots, connected_components
from flawdex.operators.ordering import (
    RANGE_BLOCK,
    explode_range,
    number_rows,
    with_adjacent_rows,
)
from flawdex.sources.catalog import Catalog
from tests.comparing import assert_same_rows
from tests.rows import make_df, table, values


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session without auto-broadcast or partition coalescing, to mimic large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def compute_max_partition_fraction(df) -> float:
    sizes = values(df.groupBy(spark_partition_id()).count(), "count")
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("hot_key", [0, None])
def test_salted_join_spreads_hot_key_across_partitions(cluster, hot_key):
    row_count = 6 * skew.HOT_ROWS
    key = when(col("id") % 3 == 0, hot_key).otherwise(col("id"))
    left = cluster.range(row_count).withColumn("key", key)
    right = cluster.range(row_count).toDF("key")
    joined_df = skew.salted_join(left, right, ["key"], spread_by="id", how="left")
    assert joined_df.count() == row_count
    assert compute_max_partition_fraction(left.join(right, "key", "left")) > 1 / 3
    assert compute_max_partition_fraction(joined_df) < 1 / 5


def test_number_rows_splits_large_tie_group_across_partitions(cluster):
    df = cluster.range(20_000).selectExpr("nullif(greatest(id % 9, 5), 8) AS tie", "id")
    numbered = number_rows(df, [desc_nulls_last("tie"), "id"])
    expected = sorted(df.collect(), key=lambda row: (-(row.tie or 0), row.id))
    assert values(numbered, "row_num", "id") == [
        (n, row.id) for n, row in enumerate(expected, 1)
    ]
    assert compute_max_partition_fraction(numbered) < 1 / 4


def test_skewed_month_is_written_to_files_with_disjoint_id_ranges(cluster, tmp_path):
    records = [
        {"id": f"{n:04d}", "published_date": datetime(2020, 3, 1)} for n in range(4000)
    ]
    catalog = Catalog(cluster, str(tmp_path))
    catalog.replace(table(cluster, "cves", records))
    file_stats = catalog.read().groupBy(input_file_name()).agg(F.min("id"), F.max("id"))
    bounds = [
        bound
        for id_range in values(file_stats, "min(id)", "max(id)")
        for bound in id_range
    ]
    assert len(bounds) == 2 * 8 and bounds == sorted(bounds)


def test_explode_range_spreads_long_range_across_partitions(spark):
    last = 30 * RANGE_BLOCK
    ranges = make_df(
        spark, "first BIGINT, last BIGINT", [(1, last), (0, 0), (5, 4), (None, 1)]
    )
    numbers = explode_range(ranges, col("first"), col("last"), "number")
    count, total = numbers.agg(F.count("*"), F.sum("number")).first()
    assert (count, total) == (last + 1, last * (last + 1) // 2)
    assert (
        compute_max_partition_fraction(numbers)
        < 1 / spark.sparkContext.defaultParallelism + 0.2
    )


def test_long_path_converges_to_one_component(spark):
    edges = spark.range(300_000).selectExpr("id AS one", "id + 1 AS other")
    assert values(
        connected_components(edges).groupBy("component").count(), "count"
    ) == [300_001]


def test_large_graph_is_not_collected_to_driver(small_driver):
    star_edges = small_driver.range(80_000).selectExpr(
        "id AS one", "-1 - id DIV 2 AS other"
    )
    sizes = (
        connected_components(star_edges)
        .groupBy("component")
        .agg(F.count("*").alias("nodes"))
    )
    assert values(sizes.groupBy("nodes").count(), "nodes", "count") == [(3, 40_000)]


def test_frequent_urls_are_exact_with_long_tail(spark):
    url_counts = {"a://third": 1000, "a://just-enough": 60, "a://just-short": 59}
    urls = [url for url, count in url_counts.items() for _ in range(count)]
    urls += [f"a://rare/{n}" for n in range(3000 - len(urls))]
    records = [
        {"id": str(n), "reference_urls": f"{url};{url};tail"}
        for n, url in enumerate(urls)
    ]
    result = frequent_urls(table(spark, "cves", records), one_in=50)
    assert_same_rows(
        result.collect(), [("a://third", 1000, 3000), ("a://just-enough", 60, 3000)]
    )


@pytest.mark.usefixtures("large_scale_paths")
class TestWithHotKeys:
    @pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
    def test_salted_join_matches_unsalted_join(self, cluster, how):
        keys = ["hot"] * 20 + [None] * 10 + ["unknown"] * 10 + ["rare", "absent"]
        left = make_df(cluster, "row INT, key STRING", enumerate(keys))
        right = make_df(
            cluster,
            "value INT, key STRING",
            enumerate(["hot", "hot", "rare", None, "x"]),
        )
        joined_df = skew.salted_join(left, right, ["key"], spread_by="row", how=how)
        assert len(skew.find_hot_keys(left, "key").hashes) == 3
        assert_same_rows(joined_df.collect(), left.join(right, "key", how).collect())

    def test_adjacent_rows_span_month_boundaries_for_hot_key(self, cluster):
        times = [datetime(2020, 1, 1) + timedelta(days=step**2) for step in range(15)]
        rows = [("hot", time) for time in times] + [
            ("rare", times[0]),
            ("rare", times[-1]),
        ]
        df = make_df(cluster, "key STRING, time TIMESTAMP_NTZ", rows)
        result = with_adjacent_rows(
            df, "key", "time", ["time"], skew.find_hot_keys(df, "key")
        )
        assert values(result, "key", "position", "previous.time", "next_time") == [
            *zip(["hot"] * 15, range(1, 16), [None, *times], [*times[1:], None]),
            ("rare", 1, None, times[-1]),
            ("rare", 2, times[0], None),
        ]

    def test_connected_components_of_path_star_and_random_graphs(self, cluster):
        rng = random.Random(0)
        edges = [(node, node + 1) for node in range(300)]
        edges += [(1000, leaf) for leaf in range(1001, 1200)]
        edges += [
            (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(200)
        ]
        expected = {node: frozenset([node]) for edge in edges for node in edge}
        for src, dst in edges:
            merged = expected[src] | expected[dst]
            expected.update(dict.fromkeys(merged, merged))

        actual = defaultdict(list)
        for row in connected_components(
            make_df(cluster, "one INT, other INT", edges)
        ).collect():
            actual[row.component].append(row.node)
        assert sorted(map(sorted, actual.values())) == sorted(
            map(sorted, set(expected.values()))
        )

    def test_find_roots_resolves_chains_and_returns_null_for_cycles(self, cluster):
        chain = {node: node - 1 for node in range(1, 131)}
        branches = dict.fromkeys(range(200, 250), 64)
        cycles = {300: 301, 301: 300, 310: 311, 311: 312, 312: 310}
        path_to_cycle = {node: node - 1 for node in range(313, 600)}
        parents = chain | branches | cycles | path_to_cycle
        edges = make_df(cluster, "node INT, parent INT", parents.items())
        assert values(find_roots(edges), "node", "root", "hops") == [
            *((node, 0, node) for node in chain),
            *((node, 0, 65) for node in branches),
            *((node, None, None) for node in cycles | path_to_cycle),
        ]

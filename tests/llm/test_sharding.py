"""Tests for sharding by virtual slots."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from flawdex.llm.sharding import VIRTUAL_SLOTS, ShardLayout, record_size
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, assert_columns_preserved, documents
from tests.rows import values


def make_skewed_corpus(spark, num_rows=9_000):
    """Build a corpus where a third of the rows share one text and the rest are duplicate pairs."""
    pair_text_expr = "concat(id div 3, repeat('x', int(id div 3 % 400)))"
    return spark.range(num_rows).selectExpr(
        "id AS doc_id", f"if(id % 3 = 0, repeat('hot', 70), {pair_text_expr}) AS text"
    )


def compute_shard_skew(slot_map, docs_df) -> float:
    sizes = values(
        slot_map.assign(docs_df).groupBy("shard").agg(F.sum(record_size()).alias("n")),
        "n",
    )
    assert len(sizes) == slot_map.shards
    return sizes[-1] / sizes[0] - 1


def compute_moved_fraction(old_map, new_map, docs_df) -> float:
    assignments = [
        slot_map.assign(docs_df).select("doc_id", "shard")
        for slot_map in (old_map, new_map)
    ]
    return assignments[0].exceptAll(assignments[1]).count() / docs_df.count()


def test_shards_are_balanced_and_only_hot_key_is_split(spark, tmp_path):
    docs_df = make_skewed_corpus(spark)
    slot_map = ShardLayout(spark, str(tmp_path)).rebalance(docs_df, 16)
    assert compute_shard_skew(slot_map, docs_df) < 0.011
    shard_counts_df = (
        slot_map.assign(docs_df).groupBy("text").agg(count_distinct("shard").alias("n"))
    )
    assert Counter(values(shard_counts_df, "n")) == {1: 3_000, 16: 1}


def test_rebalance_limits_data_movement_and_retains_all_versions(spark, tmp_path):
    docs_df = make_skewed_corpus(spark)
    larger_df = make_skewed_corpus(spark, 12_000)
    layout = ShardLayout(spark, str(tmp_path))
    initial_map = layout.rebalance(docs_df, 8)
    rerun_map = layout.rebalance(docs_df, 8)
    assert rerun_map.shard_of_slot == initial_map.shard_of_slot
    assert compute_shard_skew(initial_map, larger_df) > 0.02

    versions = [initial_map, rerun_map]
    for num_shards, max_moved_fraction in [(8, 0.05), (9, 0.14), (7, 0.26)]:
        versions.append(
            ShardLayout(spark, str(tmp_path)).rebalance(larger_df, num_shards)
        )
        assert compute_shard_skew(versions[-1], larger_df) < 0.011
        assert (
            0 < compute_moved_fraction(*versions[-2:], larger_df) < max_moved_fraction
        )
    assert [layout.version(number) for number in range(1, 6)] == versions


def test_edge_case_rows_get_contiguous_positions(spark, tmp_path):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS)
    slot_map = ShardLayout(spark, str(tmp_path)).rebalance(docs_df, 4)
    sharded_df = slot_map.with_positions(slot_map.assign(docs_df))
    assert_same_rows(values(sharded_df, "doc_id", "text"), EDGE_CASE_DOCUMENTS)
    assert_columns_preserved(sharded_df, "position", "shard")
    sort_keys_by_shard = defaultdict(list)
    for shard, position, doc_id in values(sharded_df, "shard", "position", "doc_id"):
        assert position == len(sort_keys_by_shard[shard])
        sort_keys_by_shard[shard].append((doc_id is None, doc_id or 0))
    assert all(keys == sorted(keys) for keys in sort_keys_by_shard.values())


def test_written_shards_match_assignments(spark, tmp_path):
    docs_df = make_skewed_corpus(spark, 300)
    slot_map = ShardLayout(spark, str(tmp_path / "layout")).rebalance(docs_df, 3)
    slot_map.write(docs_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(written_df.collect(), slot_map.assign(docs_df).collect())


def test_empty_input_distributes_slots_evenly(spark, tmp_path):
    docs_df = documents(spark, [])
    slot_map = ShardLayout(spark, str(tmp_path)).rebalance(docs_df, 16)
    assert set(Counter(slot_map.shard_of_slot).values()) == {VIRTUAL_SLOTS // 16}
    assert slot_map.with_positions(slot_map.assign(docs_df)).isEmpty()

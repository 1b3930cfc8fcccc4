"""Tests for catalog loads, upserts, backfills, and exports."""

from datetime import datetime

import pytest

from flawdex.operators.audits import merge_actions
from flawdex.operators.records import (
    get_current_records,
    is_loadable,
    normalize_nan_scores,
)
from flawdex.plans.catalog import backfill_year, load, upsert
from flawdex.plans.consolidate import consolidate
from flawdex.plans.export import export_catalog
from flawdex.sources import catalog as storage
from flawdex.sources.inputs import read_table
from tests.comparing import assert_same_rows
from tests.faults import Stopped, stopping_before
from tests.rows import make_flat_row, item, table, values

JUNE_2019 = "2019-06-01T00:00Z"
MAY_2020 = "2020-05-01T00:00Z"
JULY_2020 = "2020-07-31T23:59Z"
LATER_FEED_TIME = "2021-04-01T00:00Z"


@pytest.fixture
def store(spark, tmp_path):
    rows = [
        make_flat_row(1, "A", publisheddate=JUNE_2019),
        make_flat_row(2, "B", publisheddate=MAY_2020, description="first of a tie"),
        make_flat_row(3, "B", publisheddate=MAY_2020),
        make_flat_row(
            4,
            "B",
            publisheddate=MAY_2020,
            lastmodifieddate=LATER_FEED_TIME,
            description=None,
        ),
        make_flat_row(5, "C"),
    ]
    return load(table(spark, "flat_records", rows), str(tmp_path))


def deliveries(spark, *items):
    return table(
        spark,
        "feed_items",
        [{"delivery_id": n, **entry} for n, entry in enumerate(items)],
    )


def test_invalid_rows_are_quarantined_before_deduplication(store):
    assert values(store.catalog.read(), "id", "source_row_id") == [
        ("A", 1),
        ("B", 3),
        ("C", 5),
    ]
    assert values(store.unloadable_rows.read(), "row_id", "faults.reason") == [
        (4, ["missing"])
    ]


def test_date_range_prunes_month_partitions(store):
    assert values(store.catalog.read("2019-07-01", "2020-05-01"), "id") == ["B"]
    assert values(store.catalog.read("2020-05-01", None), "id") == ["B", "C"]
    assert store.catalog.read(None, "2001-01-01").isEmpty()


def test_upsert_rewrites_only_changed_partitions(spark, store, tmp_path):
    before_df = store.catalog.read()
    partitions_before = store.catalog.months.parts()
    moved_item = item("B", published=JULY_2020, modified=LATER_FEED_TIME)
    same_timestamp_item = item("A", published=JULY_2020)
    new_item = item("D", published=JULY_2020)
    invalid_item = item("C", modified="x")
    items_df = deliveries(
        spark, moved_item, same_timestamp_item, new_item, invalid_item
    )
    upsert(items_df, str(tmp_path), "monday")

    actions = dict(
        values(merge_actions(before_df, store.catalog.read()), "id", "merge_action")
    )
    assert actions == {"A": "kept", "B": "updated", "C": "kept", "D": "inserted"}
    partitions = store.catalog.months.parts()
    assert sorted(partitions) == ["2019-06", "2020-07", "2021-03"]
    assert all(
        partitions[month] == partitions_before[month]
        for month in ("2019-06", "2021-03")
    )
    superseded_path = f"{store.catalog.months.path}/{partitions_before['2020-05']}"
    assert store.catalog.months.superseded() == [superseded_path]

    upsert(items_df, str(tmp_path), "monday")
    assert store.catalog.months.parts() == partitions
    assert values(store.invalid_items.read(), "reasons") == [["bad_modified_date"]]


def test_interrupted_upsert_is_atomic_and_retryable(spark, store, tmp_path):
    items_df = deliveries(spark, item("D"))
    with stopping_before(store.catalog), pytest.raises(Stopped):
        upsert(items_df, str(tmp_path), "monday")
    assert values(store.catalog.read(), "id") == ["A", "B", "C"]
    upsert(items_df, str(tmp_path), "monday")
    assert values(store.catalog.read(), "id") == ["A", "B", "C", "D"]


def test_backfill_does_not_rewrite_partitions_of_other_years(spark, store, tmp_path):
    partitions_before = store.catalog.months.parts()
    rows = [
        make_flat_row(1, "A", publisheddate=JULY_2020),
        make_flat_row(2, "D", publisheddate=JULY_2020),
        make_flat_row(3, "E", publisheddate=JULY_2020),
        make_flat_row(
            4, "E", publisheddate=JUNE_2019, lastmodifieddate=LATER_FEED_TIME
        ),
    ]
    for _ in range(2):
        backfill_year(table(spark, "flat_records", rows), str(tmp_path), 2020)
        assert values(store.catalog.read(), "id") == ["A", "C", "D"]
    partitions = store.catalog.months.parts()
    assert all(
        partitions[month] == partitions_before[month]
        for month in ("2019-06", "2021-03")
    )


def test_small_upserts_stay_pending_until_compaction_threshold(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(storage, "MAX_PENDING_SHARE", 2 / 3)
    catalog = store.catalog
    partitions_before = store.catalog.months.parts()

    def upsert_items(*items):
        upsert(deliveries(spark, *items), str(tmp_path), "monday")

    upsert_items(item("B", published=JULY_2020, modified=LATER_FEED_TIME))
    upsert_items(item("B", published=JUNE_2019, modified="2021-05-01T00:00Z"))
    assert catalog.months.parts() == partitions_before
    assert values(catalog.read(end="2019-12-31"), "id") == ["A", "B"]
    assert values(catalog.read(start="2020-01-01"), "id") == ["C"]

    upsert_items(item("B", modified=LATER_FEED_TIME), item("D"))
    assert values(catalog.months.read(), "id", "published_month") == [
        ("A", "2019-06"),
        ("B", "2019-06"),
        ("C", "2021-03"),
        ("D", "2021-03"),
    ]


def test_pending_changes_are_preserved_by_backfill_and_cleared_by_load(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(storage, "MAX_PENDING_SHARE", 1)
    flat_df = table(
        spark, "flat_records", [make_flat_row(1, "E", publisheddate=JULY_2020)]
    )
    upsert(deliveries(spark, item("D")), str(tmp_path), "monday")
    backfill_year(flat_df, str(tmp_path), 2020)
    assert values(store.catalog.read(), "id") == ["A", "C", "D", "E"]
    upsert(deliveries(spark, item("F")), str(tmp_path), "tuesday")
    load(flat_df, str(tmp_path))
    assert values(store.catalog.read(), "id") == ["E"]


def test_backfill_preserves_pending_changes_of_other_years(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(storage, "MAX_PENDING_SHARE", 9)
    catalog = store.catalog
    partitions_before = store.catalog.months.parts()
    new_dates = {
        "A": JULY_2020,
        "B": JUNE_2019,
        "C": JULY_2020,
        "D": JUNE_2019,
        "E": LATER_FEED_TIME,
    }
    items = [
        item(cve_id, published=date, modified=LATER_FEED_TIME)
        for cve_id, date in new_dates.items()
    ]
    upsert(
        deliveries(spark, *items, item("F", published=MAY_2020)),
        str(tmp_path),
        "monday",
    )

    def get_years_by_id():
        return dict(
            values(catalog.read().selectExpr("id", "year(published_date) y"), "id", "y")
        )

    years_before = get_years_by_id()
    backfill_rows = [
        make_flat_row(n, cve_id, publisheddate=MAY_2020)
        for n, cve_id in enumerate("ABG")
    ]
    with stopping_before(catalog.months), pytest.raises(Stopped):
        backfill_year(table(spark, "flat_records", backfill_rows), str(tmp_path), 2020)
    assert get_years_by_id() == years_before
    for _ in range(2):
        backfill_year(table(spark, "flat_records", backfill_rows), str(tmp_path), 2020)
        assert get_years_by_id() == {
            "A": 2020,
            "B": 2019,
            "D": 2019,
            "E": 2021,
            "G": 2020,
        }
    backfill_rows[0]["id"] = "C"
    backfill_year(table(spark, "flat_records", backfill_rows), str(tmp_path), 2020)
    assert get_years_by_id() == {"B": 2019, "C": 2020, "D": 2019, "E": 2021, "G": 2020}
    partitions = catalog.months.parts()
    assert all(
        partitions[month] == partitions_before[month]
        for month in ("2019-06", "2021-03")
    )

    rows_before_compaction = catalog.read().collect()
    catalog.fold_pending()
    assert len(rows_before_compaction) == 5
    assert_same_rows(catalog.read().collect(), rows_before_compaction)


def test_export_is_idempotent_and_preserves_small_scores(spark, tmp_path):
    dates = dict.fromkeys(["published_date", "lastmodified_date"], datetime(2020, 1, 1))
    scores = [0.0, 1e-300, 1.25e-7, 0.0005, 10.0]
    rows = [
        {"id": str(score), "description": "x", "base_score": score, **dates}
        for score in scores
    ]
    for _ in range(2):
        export_catalog(table(spark, "cves", rows), str(tmp_path / "landing" / "export"))
    combined = consolidate(spark, str(tmp_path / "landing"), str(tmp_path))
    assert values(combined.records(), "basescore") == scores
    assert (
        values(load(combined.records(), str(tmp_path)).catalog.read(), "base_score")
        == scores
    )


def test_out_of_order_merges_match_full_load(spark, awkward_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "MAX_PENDING_SHARE", 1.5)
    flat_df = read_table(spark, str(awkward_dir), "flat_records")
    catalog = storage.Catalog(spark, str(tmp_path))
    for batch in (3, 0, 4, 0, 1, 2):
        catalog.merge(get_current_records(flat_df.filter(flat_df.row_id % 5 == batch)))
    assert catalog.months.version() == 2
    assert_same_rows(catalog.read().collect(), get_current_records(flat_df).collect())


def test_catalog_round_trips_through_export(spark, data_root, tmp_path):
    original_df = read_table(spark, str(data_root / "sf0.1"), "cves")
    export_catalog(original_df, str(tmp_path / "landing" / "export.csv"))
    combined = consolidate(spark, str(tmp_path / "landing"), str(tmp_path))
    reloaded_df = (
        load(combined.records(), str(tmp_path))
        .catalog.read()
        .select(*original_df.columns)
    )
    expected_df = (
        normalize_nan_scores(original_df).replace("", None).filter(is_loadable())
    )
    assert_same_rows(reloaded_df.collect(), expected_df.collect())

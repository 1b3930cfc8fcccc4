"""Tests for catalog search, the top-k lists and the detail view."""

from datetime import datetime, timedelta

import pytest

from flawdex.operators import details, lists, search_reports, sql
from flawdex.operators.search import Criteria, hits, paginate, results_page, search
from flawdex.plans.term_index import TermIndex
from tests.rows import table, values

COLUMNS = ("id", "description", "published_date", "base_score", "attack_vector")
RECORDS = [
    ("E1", "Overflow in parser", datetime(2021, 3, 5, 10, 15), 9.8, "NETWORK"),
    ("E2", "Heap overflow", datetime(2021, 3, 5), 7.5, "LOCAL"),
    ("E3", "overflow", datetime(2021, 2, 4), 5.0, "NETWORK"),
    ("E4", 'An OVERFLOW, "x".', datetime(2021, 2, 4, 8), float("nan"), None),
    ("E5", "Uses 100% CPU", datetime(2021, 2, 4, 8), 9.8, "NETWORK"),
    ("E6", "Uses 1000 threads, uses them", datetime(2019, 1, 1), 0.0, "PHYSICAL"),
]


@pytest.fixture(scope="module")
def catalog(spark):
    return table(spark, "cves", [dict(zip(COLUMNS, record)) for record in RECORDS])


def format_ordered_ids(df) -> str:
    return " ".join(cve_id for _, cve_id in values(df, "row_num", "id"))


@pytest.mark.parametrize(
    ("criteria", "expected"),
    [
        (Criteria(), "E1 E2 E4 E5 E3 E6"),
        (Criteria("", "", "", "", "", ""), "E1 E2 E4 E5 E3 E6"),
        (Criteria(keyword="OverFlow"), "E1 E3 E2 E3 E1 E2 E4 E3"),
        (Criteria(keyword="overflow", best_tier_only=True), "E1 E3 E2 E4"),
        (Criteria(keyword=" overflow"), "E2 E2 E4"),
        (Criteria(keyword="100%"), "E5 E6 E5 E6"),
        (Criteria(keyword="100%", literal=True), "E5"),
        (Criteria(keyword="' or ''='"), ""),
        (Criteria(keyword="\\"), ""),
        (Criteria(cve_id="E2"), "E2"),
        (Criteria(cve_id="e2"), ""),
        (Criteria(end_date="2021-03-05"), "E2 E4 E5 E3 E6"),
        (Criteria(start_date="2021-03-05", end_date="2021-03-05T23:59"), "E1 E2"),
        (Criteria(start_score=7), "E1 E2 E5"),
        (Criteria(end_score=0), "E6"),
        (Criteria(start_score="9", end_score="2"), ""),
        (Criteria(keyword="uses", start_date="2020-01-01", start_score="0"), "E5 E5"),
    ],
)
def test_search_returns_hits_in_order(catalog, criteria, expected):
    result = search(catalog, criteria)
    assert format_ordered_ids(result.page) == expected
    assert result.summary.first().total == len(expected.split())


def test_summary_counts_each_record_once_per_tier(catalog):
    def get_summary(**options):
        return tuple(
            search(catalog, Criteria(keyword="overflow", **options)).summary.first()
        )

    assert get_summary() == (8, 7.1, 5.0, 9.8)
    assert get_summary(best_tier_only=True) == (4, 7.4, 5.0, 9.8)


def test_empty_page_includes_summary_statistics(catalog):
    def get_page_rows(keyword, page):
        result = results_page(catalog, Criteria(keyword=keyword), page, per_page=4)
        return values(result, "row_num", "id", "total", "avg_score")

    assert get_page_rows("absent", 1) == [(0, None, 0, None)]
    assert (
        get_page_rows("overflow", 3)
        == get_page_rows("overflow", 10**12)
        == [(0, None, 8, 7.1)]
    )
    assert get_page_rows("overflow", 2)[-1] == (8, "E3", 8, 7.1)


def test_pagination_metadata(catalog):
    def get_page_info(page):
        return tuple(search(catalog, Criteria(), page, per_page=4).paging.first())

    assert [get_page_info(page) for page in (1, 2, 3)] == [
        (2, 1, 4),
        (2, 5, 6),
        (2, None, None),
    ]


@pytest.mark.parametrize(
    "arguments",
    [
        (Criteria(start_date="2020-02-30"),),
        *(
            (Criteria(end_score=bound),)
            for bound in ("high", "nan", "1e1", float("nan"))
        ),
        *((Criteria(start_score=bound),) for bound in ("inf", " 7", float("-inf"))),
        (Criteria(), 0),
    ],
)
def test_rejects_malformed_input(catalog, arguments):
    with pytest.raises(ValueError):
        search(catalog, *arguments)


@pytest.mark.usefixtures("large_scale_paths")
class TestDeepPages:
    def test_pages_cover_all_hits_in_order(self, spark):
        times = [None] * 3 + [datetime(2020, 1, 5)] * 12
        times += [
            datetime(2020, 1, 1) + timedelta(hours=17 * step) for step in range(8)
        ]
        records = [
            {"id": f"E{n:02d}", "description": "a b"[n % 2 :], "published_date": time}
            for n, time in enumerate(times)
        ]
        hits_df = hits(table(spark, "cves", records), Criteria(keyword=" b"))
        expected = sorted(
            hits_df.collect(),
            key=lambda hit: (
                hit.tier,
                datetime.max - (hit.published_date or datetime.min),
                hit.id,
            ),
        )
        pages = [
            values(paginate(hits_df, n, 7), "row_num", "tier", "id")
            for n in range(1, 11)
        ]
        assert sum(pages, []) == [
            (n, hit.tier, hit.id) for n, hit in enumerate(expected, 1)
        ]
        assert [len(page) for page in pages] == [7] * 8 + [1, 0]


def test_page_split_into_chunks_returns_all_rows(spark, catalog, monkeypatch):
    monkeypatch.setattr(search_reports, "PAGE_PART_ROWS", 2)
    forms = table(spark, "search_forms", [{"search_id": 1, "keyword": "overflow"}])
    log = [
        {"request_id": page, "search_id": 1, "page": page, "per_page": 5}
        for page in (1, 2, 3)
    ]
    pages_df = search_reports.requested_pages(
        table(spark, "page_requests", log), forms, catalog
    )
    assert format_ordered_ids(pages_df) == "E1 E3 E2 E3 E1 E2 E4 E3"
    assert values(pages_df, "request_id") == [1] * 5 + [2] * 3


def test_sorts_only_days_overlapping_requested_pages(spark, catalog, monkeypatch):
    sorted_ids = []
    original_number_rows = search_reports.number_rows

    def number_rows_spy(df, order):
        sorted_ids.extend(values(df, "id"))
        return original_number_rows(df, order)

    monkeypatch.setattr(search_reports, "number_rows", number_rows_spy)
    forms = table(spark, "search_forms", [{"search_id": 1}, {"search_id": 2}])
    log = [
        {"request_id": page, "search_id": 1, "page": page, "per_page": 1}
        for page in (2, 6)
    ]
    pages_df = search_reports.requested_pages(
        table(spark, "page_requests", log), forms, catalog
    )
    assert values(pages_df, "row_num", "id") == [(2, "E2"), (6, "E6")]
    assert sorted_ids == ["E1", "E2", "E6"]


def test_home_lists(catalog):
    assert format_ordered_ids(lists.most_recent(catalog, count=4)) == "E1 E2 E4 E5"
    assert format_ordered_ids(lists.most_critical(catalog)) == "E1 E5 E2"


def test_detail_handles_missing_urls_and_severity(catalog):
    columns = ("reference_number", "url", "score_label", "vector_label")
    assert values(details.detail(catalog, "E1"), *columns) == [(0, None, "N/A", "N/A")]
    assert details.detail(catalog, "E1' OR 'a'='a").isEmpty()


def test_sql_binds_parameters_as_values(catalog):
    query = """
        WITH recent AS (SELECT * FROM cves WHERE published_date > :since)
        SELECT id FROM recent WHERE base_score IS NULL OR description = :wording
    """
    parameters = {"since": datetime(2021, 2, 4, 7, 59), "wording": "' OR 'a'='a"}
    assert values(sql.query_catalog(catalog, query, parameters), "id") == ["E4"]


def test_term_index_supports_lookup_and_autocomplete(spark, catalog, tmp_path):
    TermIndex(spark, str(tmp_path)).build(catalog)
    index = TermIndex(spark, str(tmp_path))
    assert values(index.records_for("USES"), "id", "occurrences") == [
        ("E5", 1),
        ("E6", 2),
    ]
    assert index.records_for("over").isEmpty()
    assert values(index.suggest("Th"), "row_num", "term") == [
        (1, "them"),
        (2, "threads"),
    ]
    assert values(index.suggest("", count=1), "term", "newest_id") == [
        ("overflow", "E1")
    ]

"""Small synthetic input tables in which nearly every row is an edge case.

Values are sampled from short lists, so ties, duplicates and conflicts are common. The data is
skewed: a third of the rows share one id, one URL and one publication time.
"""

import csv
import io
import random
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import SparkSession

from flawdex.schemas import CSV_COLUMNS, TABLE_SCHEMAS
from tests.rows import item, make_page_body, table

HOT_ID = "CVE-2019-4000001"
IDS = [f"CVE-2020-{number}" for number in range(9990, 10030)]
IDS += [
    "cve-2020-9990",
    " CVE-2020-9991",
    "CVE-2020-9992\n",
    "CVE-20-1",
    "",
    "Ｚ",
    "🐞",
]

TEXTS = [
    None,
    "",
    " ",
    "overflow",
    "Overflow in parser",
    "Heap OVERFLOW",
    "overflow upon overflow",
    "An overflow \n",
    "stack\nbased overflow",
    'said "a, b",\r\nthen left',
    "Uses 100% CPU in C:\\Temp\\",
    "Uses 1000 threads",
    "cross-site and cross🐞site",
    "ÜBERLAUF in [legacy] (beta) read_me",
    "NA",
    "#null",
]
URLS = [
    "https://a.example/1",
    "HTTPS://A.Example:8080/2",
    "https://a.example/1 ",
    "ftp://Ü.example?x",
    "https://b.example/?p=core;a=change",
    "http:///no-host",
    "see://www.c.example#top",
    "x+y://d.example",
    "no-scheme",
    "",
]
TIMESTAMPS = [
    datetime(2018, 12, 31, 23, 59),
    datetime(2019, 1, 1),
    datetime(2020, 1, 1),
    datetime(2020, 2, 29, 12, 0),
    datetime(2020, 3, 8, 2, 30),
    datetime(2020, 7, 1),
    datetime(2020, 11, 1, 1, 30),
    datetime(2020, 12, 31, 23, 59),
    datetime(2021, 2, 4),
    datetime(2021, 2, 4, 0, 1),
    datetime(2021, 3, 5),
    datetime(2021, 3, 5, 10, 15),
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2021-02-30T10:15Z",
    "2021-03-05T24:00Z",
    "2021-03-05",
    "2021-3-05T10:15Z",
]
INVALID_TIMESTAMPS += [
    "2021-03-05T10:15Z\n",
    " 2021-03-05T10:15Z",
    "2021-03-05T10:15:00Z",
]
SCORES = [
    None,
    0.0,
    0.04,
    3.95,
    4.0,
    6.999,
    7.0,
    7.25,
    7.35,
    8.399999618530273,
    9.8,
    9.8,
    10.0,
]
SEVERITIES = [
    None,
    "",
    "NONE",
    "LOW",
    "low",
    "MEDIUM",
    "HIGH",
    "HIGH",
    "CRITICAL",
    "N/A",
    "ALL",
]
VECTORS = [None, "", "NETWORK", "NETWORK", "NETWORK", "LOCAL", "network"]
COMPLEXITIES = [None, "", "LOW", "LOW", "HIGH", " LOW"]
KEYWORDS = [
    None,
    "",
    "overflow",
    "OVERFLOW",
    " overflow ",
    "%",
    "_",
    "100%",
    "stack%overflow",
]
KEYWORDS += [
    "cross_site",
    "%flow",
    "o%o%w",
    "c:\\temp\\",
    "überlauf",
    "[legacy] (",
    "' or ''='",
]


def write_edge_case_tables(spark: SparkSession, folder: Path, seed: int = 0) -> None:
    """Write all input tables, each as several files."""
    for name, rows in EdgeCaseRowGenerator(seed).tables().items():
        table(spark, name, rows).repartition(3).write.parquet(
            str(folder / f"{name}.parquet")
        )


def write_empty_tables(spark: SparkSession, folder: Path) -> None:
    """Write an empty table for each input schema."""
    for name in TABLE_SCHEMAS:
        table(spark, name, []).write.parquet(str(folder / f"{name}.parquet"))


class EdgeCaseRowGenerator:
    """Generates seeded random rows for each input table."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._pick = self._random.choice

    def tables(self) -> dict[str, list[dict]]:
        runs = [self._run(i) for i in range(25)]
        fetches = [
            fetch for run in [*runs[1:], self._run(99)] for fetch in self._fetches(run)
        ]
        return {
            "feed_runs": runs,
            "feed_pages": [fetch | {"fetch_id": i} for i, fetch in enumerate(fetches)],
            "feed_items": self._with_copies([self._delivery(i) for i in range(150)]),
            "shard_files": [self._file(i) for i in range(50)],
            "flat_records": [self._flat_row(i) for i in range(400)],
            "cves": [self._record(cve_id) for cve_id in [HOT_ID, *IDS[5:]]],
            "search_forms": [self._form(i) for i in range(60)],
            "page_requests": self._with_copies(
                [self._page_request(i) for i in range(150)]
            ),
            "detail_requests": self._with_copies([self._lookup(i) for i in range(300)]),
        }

    def _often(self, value, alternatives: list, share: float = 1 / 3):
        return value if self._random.random() < share else self._pick(alternatives)

    def _with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self._random.choices(rows, k=len(rows) // 4)

    def _id(self) -> str | None:
        return self._often(HOT_ID, [None, *IDS])

    def _feed_time(self) -> str | None:
        return self._often(
            f"{self._pick(TIMESTAMPS):%Y-%m-%dT%H:%MZ}", INVALID_TIMESTAMPS, share=0.85
        )

    def _urls(self) -> list[str]:
        rare_urls = [f"https://rare.example/{i}" for i in range(40)]
        return [
            self._often(URLS[0], URLS + rare_urls, 0.15)
            for _ in range(self._pick([0, 1, 1, 2, 4]))
        ]

    def _joined_urls(self) -> str | None:
        return self._often(";".join(self._urls()), [None, ";"], share=0.85)

    def _metrics(self) -> list:
        return [
            self._pick(values) for values in (VECTORS, COMPLEXITIES, SCORES, SEVERITIES)
        ]

    def _stored_metrics(self) -> list:
        vector, complexity, score, severity = self._metrics()
        return [
            vector,
            complexity,
            self._often(score, [float("nan")], share=0.85),
            severity,
        ]

    def _item(self) -> dict:
        base_item = item(
            self._id(),
            descriptions=self._often(
                [self._pick(TEXTS), "second"], [None, []], share=0.9
            ),
            urls=self._often(self._urls(), [None, [None, URLS[0]]], share=0.85),
            published=self._feed_time(),
            modified=self._feed_time(),
            metrics=self._metrics(),
        )
        overrides = [{"cve": None}, {"impact": None}, {"impact": {}}]
        overrides.append({"impact": {"baseMetricV2": {"cvssV2": {"baseScore": 5.0}}}})
        return base_item | self._often({}, overrides, share=0.8)

    def _run(self, run_id: int) -> dict:
        return {
            "run_id": run_id,
            "start_index": self._pick([0, 0, 1, 7]),
            "page_size": self._pick([1, 2, 3]),
            "shard": f"run_{run_id}.csv",
            "started_at": TIMESTAMPS[-1],
        }

    def _fetches(self, run: dict) -> list[dict]:
        start = run["start_index"]
        page_size = run["page_size"]
        total = self._pick(
            [
                0,
                start,
                start + page_size,
                start + 3 * page_size,
                start + 4 * page_size + 1,
            ]
        )
        offsets = [*range(start, start + 6 * page_size, page_size), start + 1, 0]
        attempts = [
            offset
            for offset in offsets
            for _ in range(self._often(1, [0, 2, 2, 3], 0.6))
        ]
        self._random.shuffle(attempts)
        return [
            {
                "run_id": run["run_id"],
                "start_index": offset,
                "attempt": 1,
                "fetched_at": self._pick(TIMESTAMPS),
                "body": self._body(
                    self._often(total, [total + 2, 1], share=0.8), page_size
                ),
            }
            for offset in attempts
        ]

    def _body(self, total: int, page_size: int) -> str | None:
        extra_fields = {"a.b": [{'q"': None}, 1, [{"deep": {"{": "}:"}}]], "": {}}
        items = [
            self._often(self._item(), [self._item() | extra_fields, {}], share=0.9)
            for _ in range(self._often(page_size, [0, 1], share=0.8))
        ]
        body = make_page_body(total, items, indent=self._pick([None, 1]))
        invalid_bodies = [
            None,
            "",
            "<html>504</html>",
            body[:-1],
            body + "}",
            f"{body},{body}",
            "7",
        ]
        invalid_bodies += [
            f"[{body}]",
            '{"totalResults": 3}',
            '{"result": {"CVE_Items": []}}',
        ]
        return self._often(body, invalid_bodies, share=0.8)

    def _delivery(self, delivery_id: int) -> dict:
        return {
            "delivery_id": delivery_id,
            "received_at": self._pick(TIMESTAMPS),
            **self._item(),
        }

    def _flat_values(self) -> list:
        core_values = [self._id(), self._pick(TEXTS), self._joined_urls()]
        return [
            *core_values,
            self._feed_time(),
            self._feed_time(),
            *self._stored_metrics(),
        ]

    def _file(self, file_id: int) -> dict:
        names = list(CSV_COLUMNS)
        header = self._pick(
            [names, names[:5], names[::-1], ["a,b", *names], ["ID", *names[1:]]]
        )
        buffer = io.StringIO()
        line_end = self._pick(["\n", "\r\n"])
        writer = csv.writer(buffer, lineterminator=line_end)
        writer.writerow(header)
        for _ in range(self._pick([0, 1, 2, 8])):
            values = dict(zip(names, self._flat_values()))
            values["baseScore"] = self._often(
                values["baseScore"], [7, -3, "N/A", " 7.5"], 0.6
            )
            fields = [values.get(name, file_id) for name in header]
            writer.writerow(fields[: self._often(None, [2, 6], share=0.8)])
            buffer.write(self._often("", [line_end], share=0.8))
        other_names = [
            "cves.csv",
            "test.csv",
            "old_cves.csv",
            "a.csv.bak",
            "A.CSV",
            "a.txt",
        ]
        return {
            "file_id": file_id,
            "folder": f"landing_{file_id % 3}",
            "file_name": self._often("pull.csv", other_names, share=0.6),
            "modified_at": TIMESTAMPS[-1],
            "file_text": self._often(
                buffer.getvalue(), [None, "", "\r\n\n", "\nid"], share=0.8
            ),
        }

    def _flat_row(self, index: int) -> dict:
        names = [name.lower() for name in CSV_COLUMNS]
        values = dict(zip(names, self._flat_values()))
        return {
            "row_id": index * 3,
            "shard": self._often(
                "batch_2.csv", [f"batch_{shard}.csv" for shard in range(12)]
            ),
            "loaded_at": self._pick(TIMESTAMPS)
            + timedelta(days=self._pick([0, 1, 1.00001])),
            "reference_urls": values.pop("references"),
            **values,
            "id": self._often(values["id"], [f"CVE-2021-{index:04d}"], share=0.9),
        }

    def _record(self, cve_id: str) -> dict:
        mentions = f"See {self._id()}, x{self._id()} and {cve_id}0."
        metric_names = (
            "attack_vector",
            "attack_complexity",
            "base_score",
            "base_severity",
        )
        return {
            "id": cve_id,
            "description": self._often(mentions, TEXTS, share=0.4),
            "reference_urls": self._joined_urls(),
            "published_date": self._often(TIMESTAMPS[-3], [None, *TIMESTAMPS]),
            "lastmodified_date": self._pick([None, *TIMESTAMPS, *TIMESTAMPS[-2:] * 4]),
            **dict(zip(metric_names, self._stored_metrics())),
        }

    def _form(self, search_id: int) -> dict:
        dates = [
            None,
            "2020-01-01",
            "2021-02-04",
            "2021-03-05",
            "2020-02-30",
            "2020-1-01",
        ]
        scores = [None, "0", "7", "07.25", "9.8", "10", "-1", "7."]
        return {
            "search_id": search_id,
            "cve_id": self._often("", [None, HOT_ID, IDS[-7]], share=0.8),
            "keyword": self._often("", KEYWORDS, share=0.2),
            **{
                name: self._often("", dates, share=0.75)
                for name in ("start_date", "end_date")
            },
            **{
                name: self._often("", scores, share=0.75)
                for name in ("start_score", "end_score")
            },
        }

    def _page_request(self, request_id: int) -> dict:
        return {
            "request_id": request_id,
            "requested_at": TIMESTAMPS[-1],
            "search_id": self._often(3, [None, *range(62)]),
            "page": self._often(None, [-1, 0, 1, 1, 2, 3, 2**31 - 1]),
            "per_page": self._often(None, [0, 1, 3, 3, 2**31 - 1]),
        }

    def _lookup(self, request_id: int) -> dict:
        return {
            "request_id": request_id,
            "requested_at": self._pick(TIMESTAMPS),
            "cve_id": self._id(),
        }

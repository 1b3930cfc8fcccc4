"""Tests for CSV shard consolidation and the CSV dialect."""

import csv
import random

import pytest

from flawdex.operators.shards import union_shards, parse_shard_records
from flawdex.plans.consolidate import consolidate
from flawdex.schemas import CSV_COLUMNS
from flawdex.sources.csv_files import read_csv, write_csv
from flawdex.sources.inputs import read_table
from tests.comparing import assert_same_rows
from tests.rows import make_df, values


@pytest.fixture
def landing(spark, tmp_path):
    files = {
        "a.csv": 'id,description,baseScore,baseSeverity\r\nA," x, ""y""\r\n\\",7,HIGH\r\n',
        "b.csv.bak": "baseSeverity,extra,id\nHIGH,1,A\n\nNA\n",
        "deeper/c.csv": "\N{BYTE ORDER MARK}id,baseScore\nC,N/A",
        "empty.csv": "",
        "no_id.csv": "name\nskipped\n",
        "test.csv": "id\nT\n",
        "notes.txt": "id\nskipped\n",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    write_csv(
        make_df(spark, "id STRING", [("D",)]), str(tmp_path / "written_by_spark.csv")
    )
    write_csv(make_df(spark, "id STRING", [("V",)]), str(tmp_path / "cves.csv"))
    return tmp_path


def test_shard_columns_are_aligned_by_header(spark, landing):
    combined = consolidate(spark, str(landing), str(landing / "out"))
    assert values(
        combined.records(), "id", "description", "basescore", "baseseverity"
    ) == [
        (None, None, None, "NA"),
        ("A", None, None, "HIGH"),
        ("A", ' x, "y"\r\n\\', 7.0, "HIGH"),
        ("C", None, None, None),
        ("D", None, None, None),
    ]
    assert values(combined.counts.read(), "field_value", "row_count") == [
        ("HIGH", 2),
        ("NA", 1),
    ]
    non_null_counts = dict(
        values(combined.profile.read(), "column_name", "non_null_count")
    )
    assert (
        non_null_counts["id"],
        non_null_counts["baseScore"],
        non_null_counts["references"],
    ) == (4, 1, 0)
    for part in (landing / "out" / "combined").rglob("part-*.csv"):
        with part.open(newline="") as file:
            assert tuple(next(csv.reader(file))) == CSV_COLUMNS


def test_rerun_overwrites_output_without_reingesting_it(spark, landing):
    destination = str(landing / "out put")
    consolidate(spark, str(landing), destination)
    rerun_result = consolidate(spark, str(landing), destination, excluded=())
    assert values(rerun_result.records(), "id") == [None, "A", "A", "C", "D", "T", "V"]


def test_non_shard_files_are_not_read(spark, tmp_path):
    (tmp_path / "odd [name] 100%.csv").write_text("id\nA\n")
    # These sparse files use no disk space but exceed Spark's size limit for whole-file reads.
    for name in ("cves.csv", "dump.bin"):
        with (tmp_path / name).open("wb") as file:
            file.truncate(2**31 + 1)
    assert values(
        consolidate(spark, str(tmp_path), str(tmp_path / "out")).records(), "id"
    ) == ["A"]


def test_file_and_table_shards_parse_identically(
    spark, data_root, awkward_dir, tmp_path
):
    sample_df = read_table(spark, str(data_root / "sf0.01"), "shard_files")
    files_df = sample_df.union(read_table(spark, str(awkward_dir), "shard_files"))
    for index, file in enumerate(files_df.collect()):
        (tmp_path / str(index)).mkdir()
        (tmp_path / str(index) / file.file_name).write_bytes(
            (file.file_text or "").encode()
        )
    combined = consolidate(spark, str(tmp_path), str(tmp_path / "out"))
    assert_same_rows(
        combined.records().collect(), parse_shard_records(files_df).collect()
    )


def test_arbitrary_text_round_trips_through_csv(spark, tmp_path):
    rng = random.Random(0)
    alphabet = 'a ,"\\\n\r\t#\0\N{BYTE ORDER MARK}🐞'
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 5))) for _ in range(3000)]
    texts += [None, "NA", "null", "x" * 3_000_000]
    original_df = make_df(
        spark, "one STRING, other STRING", [(text, text) for text in texts]
    )
    write_csv(original_df, str(tmp_path / "texts"))
    reloaded_df = read_csv(spark, str(tmp_path / "texts"), original_df.schema)
    assert values(reloaded_df, "one", "other") == values(original_df, "one", "other")


def test_parsed_shards_are_unioned_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'id,baseScore\r\nA,7.5\r\n"B\nC",\r\n')
    (tmp_path / "b.csv").write_bytes(b"pages,id\n3,A\n")
    union_df = union_shards(
        *(read_csv(spark, str(tmp_path / name)) for name in ("a.csv", "b.csv"))
    )
    assert union_df.dtypes == [
        ("id", "string"),
        ("baseScore", "double"),
        ("pages", "int"),
    ]
    assert values(union_df, *union_df.columns) == [
        ("A", None, 3),
        ("A", 7.5, None),
        ("B\nC", None, None),
    ]

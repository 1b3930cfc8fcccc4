"""Read CSV shards from disk. Shards are selected by path, so no other file is ever opened.

Only paths and header lines are collected to the driver. Records are loaded with Spark's CSV
reader, once per distinct header, so shards can be of any size.
"""

import csv
import io
import re
from collections import defaultdict
from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_replace,
    when,
)

from flawdex.operators.shards import union_shards, build_flat_columns
from flawdex.schemas import FLAT_RECORD_SCHEMA
from flawdex.sources.csv_files import READ_OPTIONS
from flawdex.sources.folders import Folder
from flawdex.sources.inputs import create_empty_df
from flawdex.sources.stored import StoredTable

_STORED_TABLE_PATH_PATTERN = re.compile(
    r"(?P<table>.*)/version=[0-9]{9}/(?P<name>[^/]*)"
)
_FIRST_RECORD_PATTERN = re.compile(r'[\r\n]*+((?:"[^"]*+"|[^\n])*+)')
_GLOB_METACHAR_PATTERN = re.compile(r"[\\*?\[\]{}]")
_MAX_HEADER_LENGTH = 32_768
_HEADER_READER_THREADS = 16


class ShardSources(NamedTuple):
    """Standalone shard ``files``, and stored ``tables`` whose folders also hold superseded files."""

    files: list[str]
    tables: list[str]


class _Header(NamedTuple):
    names: tuple[str, ...]
    ends_in_crlf: bool


def select_shards(files_df: DataFrame, excluded: Collection[str]) -> ShardSources:
    """Select shards by ``path``: files whose names contain '.csv' and are not excluded.

    Spark writes CSV output as a folder of part files, so those are matched by their folder name.
    """
    files, tables = [], set()
    for (path,) in (
        files_df.select("path").filter(col("path").contains(".csv")).collect()
    ):
        table_match = _STORED_TABLE_PATH_PATTERN.fullmatch(path)
        *_, folder, name = (
            "/".join(table_match.groups()) if table_match else path
        ).split("/")
        name = folder if name.startswith("part-") and ".csv" in folder else name
        if ".csv" not in name or name in excluded:
            continue
        if table_match:
            tables.add(table_match["table"])
        else:
            files.append(path)
    return ShardSources(sorted(files), sorted(tables))


def list_current_files(spark: SparkSession, table: str) -> list[str]:
    """List the data files in a stored table's current version; empty if it is unpublished."""
    folder = Folder(spark, table)
    parts = StoredTable(spark, table).parts().values()
    return [
        f"{table}/{part}/{name}"
        for part in parts
        for name in folder.names(f"{part}/part-*")
    ]


def read_shards(spark: SparkSession, files: list[str]) -> DataFrame:
    """Read each shard using its own header, returning flat records like `parse_shard_records`."""
    get_folder = cache(lambda path: Folder(spark, path))

    def read_file_header(file: str) -> _Header:
        folder, name = file.rsplit("/", 1)
        return _read_header(get_folder(folder), name)

    paths_by_header = defaultdict(list)
    with ThreadPoolExecutor(_HEADER_READER_THREADS) as pool:
        for file, header in zip(files, pool.map(read_file_header, files)):
            if "id" in header.names:
                paths_by_header[header].append(
                    _GLOB_METACHAR_PATTERN.sub(r"\\\g<0>", file)
                )
    group_dfs = (
        _read_group(spark, header, paths) for header, paths in paths_by_header.items()
    )
    return union_shards(create_empty_df(spark, FLAT_RECORD_SCHEMA), *group_dfs)


def _read_header(folder: Folder, name: str) -> _Header:
    prefix = folder.read_start(name, _MAX_HEADER_LENGTH)
    header_match = _FIRST_RECORD_PATTERN.match(prefix.decode("utf-8-sig", "replace"))
    if len(prefix) == _MAX_HEADER_LENGTH and header_match.end() == header_match.endpos:
        raise ValueError(f"{folder.path}/{name} has no header line; exclude it")
    names = next(csv.reader(io.StringIO(header_match[1], newline="")), [])
    return _Header(tuple(names), header_match[1].endswith("\r"))


def _read_group(spark: SparkSession, header: _Header, paths: list[str]) -> DataFrame:
    """Read shards that share a header.

    Split on LF and strip the trailing CR here; otherwise the reader would also alter quoted CRs.
    """
    columns = [f"field_{index}" for index in range(len(header.names))]
    schema = ", ".join(f"{column} STRING" for column in columns)
    raw_df = spark.read.options(**READ_OPTIONS, lineSep="\n").csv(paths, schema)

    def is_last_field(index: int) -> Column:
        return coalesce(*columns[index + 1 :], lit(None)).isNull()

    def get_field(name: str) -> Column:
        if name not in header.names:
            return lit(None).cast("string")
        index = header.names.index(name)
        value = make_valid_utf8(columns[index])
        may_have_cr = (
            is_last_field(index)
            if header.ends_in_crlf
            else lit(index == len(columns) - 1)
        )
        return when(may_have_cr, regexp_replace(value, r"\r\z", "")).otherwise(value)

    is_blank = col(columns[0]).eqNullSafe("\r") & is_last_field(0)
    return raw_df.filter(~is_blank).select(*build_flat_columns(get_field))

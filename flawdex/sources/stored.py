"""Versioned output tables with atomic writes.

Overwriting a folder in place loses the table if the job fails midway, and is not possible while
the job is still reading it. Each write therefore goes to a new ``version=N`` folder and is then
published by a small manifest listing the table's current folders. Nothing is overwritten or
deleted, so a DataFrame from `StoredTable.read` is a stable snapshot.

A table supports one writer at a time. A write fails if it detects a concurrent commit.
"""

import json
import logging
from collections.abc import Collection, Iterator
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flawdex.sources import csv_files
from flawdex.sources.folders import Folder

# Tables with repeated appends are compacted once they exceed this many parts.
MAX_PARTS = 12

_LOG = logging.getLogger(__name__)

_MANIFEST = "_manifest.json"
_READ_OPTIONS = {"parquet": {}, "csv": csv_files.READ_OPTIONS}
_WRITE_OPTIONS = {"parquet": {}, "csv": csv_files.WRITE_OPTIONS}


class _Manifest(NamedTuple):
    label: str
    schema: dict
    parts: dict[str, str]


class StoredTable:
    """A Parquet or CSV table made of named parts, one per append or partition."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        partition_by: str | None = None,
    ):
        self.path = path
        self._spark = spark
        self._folder = Folder(spark, path)
        self._format = file_format
        self._partition_by = partition_by

    def version(self) -> int:
        """Return the current version number, or 0 if nothing has been published."""
        versions = self._versions()
        return next(
            (
                n
                for n in versions
                if self._folder.has(f"{_format_version_folder(n)}/{_MANIFEST}")
            ),
            0,
        )

    def label(self) -> str | None:
        """Return the label of the last write, which lets a restarted job skip completed work."""
        manifest = self._manifest()
        return manifest.label if manifest else None

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return self.version() > 0

    def parts(self) -> dict[str, str]:
        """Map each current part name to its folder, relative to the table path."""
        manifest = self._manifest()
        return manifest.parts if manifest else {}

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        """Read the table, or only the given parts, using the schema it was written with."""
        manifest = self._manifest()
        if manifest is None:
            raise FileNotFoundError(f"no table has been published at {self.path}")
        paths = [
            f"{self.path}/{folder}"
            for name, folder in manifest.parts.items()
            if parts is None or name in parts
        ]
        schema = StructType.fromJson(manifest.schema)
        reader = self._spark.read.options(
            **_READ_OPTIONS[self._format], basePath=self.path
        )
        return reader.load(paths, self._format, schema).select(*schema.names)

    def replace(self, df: DataFrame, label: str = "all") -> None:
        """Replace the entire table with ``df``."""
        self._publish(df, label, kept={})

    def append(
        self, df: DataFrame, label: str, replacing: Collection[str] = ()
    ) -> None:
        """Append ``df`` as part ``label``, superseding any part of that name or in ``replacing``."""
        if self._partition_by:
            raise ValueError("a partitioned table changes through replace_partitions")
        self._publish(df, label, self._parts_but(replacing))

    def replace_partitions(
        self,
        df: DataFrame,
        partition_values: Collection[str],
        label: str = "partitions",
    ) -> None:
        """Replace the given partitions with ``df``, clearing any for which it has no rows."""
        self._publish(df, label, self._parts_but(partition_values))

    def compact(self, max_parts: int = 2, excluded_parts: Collection[str] = ()) -> None:
        """Merge the smallest parts if there are too many. The latest append is never merged.

        A part qualifies only if the smaller parts total at least half its size, so the number of
        times a row is rewritten is logarithmic in the number of appends.
        """
        last_label = self.label()
        parts = self._parts_but(excluded_parts)
        if last_label not in parts or len(parts) <= max(max_parts, 2):
            return
        sizes = sorted(
            (self._folder.size(parts[name]), name)
            for name in parts.keys() - {last_label}
        )
        prefix_sums = accumulate((size for size, _ in sizes), initial=0)
        merge_counts = [
            n for n, (size, _) in enumerate(sizes, 1) if size <= 2 * next(prefix_sums)
        ]
        parts_to_merge = [name for _, name in sizes[: max([2, *merge_counts])]]
        df = self.read(parts_to_merge).hint("rebalance")
        part_name = f"compacted-{self.version()}"
        self._publish(df, last_label, self._parts_but(parts_to_merge), part_name)

    def superseded(self) -> list[str]:
        """List data folders the table no longer references, for a retention job to remove."""
        current_version = self.version()
        referenced = set(self.parts().values())
        unreferenced = []
        for version in sorted(
            _format_version_folder(n) for n in self._versions() if n < current_version
        ):
            folders = set(self._partitions(version).values()) or {version}
            unreferenced += (
                sorted(folders - referenced) if folders & referenced else [version]
            )
        return [f"{self.path}/{folder}" for folder in unreferenced]

    def _publish(
        self,
        df: DataFrame,
        label: str,
        kept: dict[str, str],
        part_name: str | None = None,
    ) -> None:
        base_version = self.version()
        formatted_df = (
            csv_files.with_plain_decimals(df) if self._format == "csv" else df
        )
        writer = self._arranged(formatted_df).write.options(
            **_WRITE_OPTIONS[self._format]
        )
        version = _format_version_folder(next(self._versions(), 0) + 1)
        writer.save(
            f"{self.path}/{version}", self._format, partitionBy=self._partition_by
        )
        new_parts = (
            self._partitions(version)
            if self._partition_by
            else {part_name or label: version}
        )
        manifest = _Manifest(label, df.schema.jsonValue(), kept | new_parts)
        if self.version() != base_version:
            raise RuntimeError(f"another job changed {self.path} during this write")
        self._folder.create_text(
            f"{version}/{_MANIFEST}", json.dumps(manifest._asdict())
        )
        _LOG.info("published %s/%s", self.path, version)

    def _arranged(self, df: DataFrame) -> DataFrame:
        return df

    def _parts_but(self, excluded: Collection[str]) -> dict[str, str]:
        return {
            name: folder
            for name, folder in self.parts().items()
            if name not in excluded
        }

    def _partitions(self, version: str) -> dict[str, str]:
        names = self._folder.names(f"{version}/*=*")
        return {name.split("=")[1]: f"{version}/{name}" for name in names}

    def _versions(self) -> Iterator[int]:
        """Iterate over version numbers in descending order, including unpublished ones."""
        return (
            int(name.split("=")[1])
            for name in self._folder.names_backwards("version=*")
        )

    def _manifest(self) -> _Manifest | None:
        if not (version := self.version()):
            return None
        return _Manifest(
            **json.loads(
                self._folder.read_text(f"{_format_version_folder(version)}/{_MANIFEST}")
            )
        )


class Quarantine(StoredTable):
    """A table of rejected rows. Each task yields few, so writes rebalance to avoid small files."""

    def _arranged(self, df: DataFrame) -> DataFrame:
        return df.hint("rebalance")


def _format_version_folder(version: int) -> str:
    return f"version={version:09d}"

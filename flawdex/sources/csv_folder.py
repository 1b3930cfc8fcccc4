"""An output folder that contains only the current CSV dataset, readable by any CSV tool."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from flawdex.sources.csv_files import write_csv
from flawdex.sources.folders import Folder

_MARKER = "_flawdex"


class CsvFolder:
    """Publishes a CSV dataset by writing to a staging folder and swapping it in with two renames.

    Nothing is deleted: previous versions are archived in the sibling folder ``_<name>.history``.
    Only folders published by this class are ever moved. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = Folder(spark, path).uri()
        parent, self._name = self.path.rsplit("/", 1)
        self._parent = Folder(spark, parent)
        self._history = f"_{self._name}.history"

    def latest(self) -> str | None:
        """Return the last published dataset's path, even after a crash between the two renames."""
        if self._parent.has(f"{self._name}/{_MARKER}"):
            return self.path
        archived_versions = self._earlier()
        return (
            f"{self._parent.path}/{self._history}/{archived_versions[-1]}"
            if archived_versions
            else None
        )

    def replace(self, df: DataFrame) -> None:
        """Replace the folder's contents with ``df``, which may be read from the same folder."""
        target_exists = self._parent.has(self._name)
        if target_exists and self.latest() != self.path:
            raise ValueError(
                f"{self.path} exists already, and was not written by this job"
            )
        staging_dir = f"{self._history}/draft-{uuid.uuid4().hex}"
        write_csv(df, f"{self._parent.path}/{staging_dir}")
        self._parent.create_text(f"{staging_dir}/{_MARKER}", "")
        if target_exists:
            version = (
                max((int(name.split("-")[1]) for name in self._earlier()), default=0)
                + 1
            )
            self._parent.rename(self._name, f"{self._history}/earlier-{version:09d}")
        self._parent.rename(staging_dir, self._name)

    def _earlier(self) -> list[str]:
        return self._parent.names(f"{self._history}/earlier-*")

"""Folder operations on any file system that Spark can write to."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """Directory listing and I/O for small metadata files, using the session's Hadoop config."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._to_path(path).getFileSystem(hadoop_conf)

    def uri(self) -> str:
        """Return the folder's fully qualified URI, including its scheme."""
        return self._files.makeQualified(self._to_path(self.path)).toString()

    def has(self, name: str) -> bool:
        """Return whether a file or subfolder with the given name exists."""
        return self._files.exists(self._child(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted base names of all entries that match a glob."""
        return sorted(self.names_backwards(pattern))

    def names_backwards(self, pattern: str) -> Iterator[str]:
        """Iterate over matching base names in reverse order, fetching each lazily from the JVM."""
        statuses = self._files.globStatus(self._child(pattern)) or []
        return (statuses[i].getPath().getName() for i in reversed(range(len(statuses))))

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files in a subfolder."""
        return self._files.getContentSummary(self._child(name)).getLength()

    def read_start(self, name: str, max_bytes: int) -> bytes:
        """Read up to ``max_bytes`` bytes from the start of a file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readNBytes(max_bytes))
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._child(name))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file."""
        self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, content: bytes) -> None:
        """Atomically create a small binary file."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subfolder, failing if the destination already exists."""
        if self.has(new_name) or not self._files.rename(
            self._child(name), self._child(new_name)
        ):
            raise OSError(f"could not create {self.path}/{new_name}")

    @contextmanager
    def scratch(self) -> Iterator[str]:
        """Create a temporary subfolder, yield its path and delete it on exit."""
        name = f"scratch-{uuid.uuid4().hex}"
        self._files.mkdirs(self._child(name))
        try:
            yield f"{self.path}/{name}"
        finally:
            self._files.delete(self._child(name), True)

    def _child(self, name: str):
        return self._to_path(f"{self.path}/{name}")

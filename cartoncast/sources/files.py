"""File utilities built on the Hadoop FileSystem API, so they work with any storage that Spark can read."""

from __future__ import annotations

import re
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cartoncast.errors import StorageError


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def get_input_bytes(df: DataFrame) -> int:
    """Return the input size in bytes. A directory with multiple input files is measured in full, in one request."""
    paths_by_dir: dict[str, str] = {}
    for file in map(unquote, df.inputFiles()):
        parent_dir = file.rpartition("/")[0]
        paths_by_dir[parent_dir] = parent_dir if parent_dir in paths_by_dir else file
    return sum(Location(df.sparkSession, path).size() for path in paths_by_dir.values())


class Location:
    """A file or directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = path

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def qualified(self) -> str:
        """Return the fully qualified path, which is independent of the working directory."""
        return self._fs.makeQualified(self._path).toString()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match the pattern, relative to this directory."""
        depth = pattern.count("/") + 1
        matches = (
            self._fs.globStatus(self._path_class(f"{escape_glob(self.path)}/{pattern}"))
            or []
        )
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create the file atomically. Raise ``StorageError`` if it already exists."""
        temp_path = self._path.suffix(f".{uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(self._path) or not self._fs.rename(temp_path, self._path):
            raise StorageError(f"another job wrote {self.path} first")


class UniqueFolder(Location):
    """A uniquely named directory owned by this run. Only these directories are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.name = f"{prefix}-{uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")

    def discard(self) -> None:
        """Delete the directory and its contents immediately."""
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)


class TempFolder(UniqueFolder):
    """A temporary directory that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, parent, prefix)
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

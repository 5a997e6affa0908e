"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import math
import uuid

from pyspark.sql import SparkSession

MAX_ROWS_PER_FILE = 1_000_000
_MIN_ROWS_PER_FILE = 20_000


def rows_per_file(spark: SparkSession, row_count: int) -> int:
    """Choose a rows-per-file limit that spreads reads across all cores and avoids small files."""
    num_files = max(
        1, min(spark.sparkContext.defaultParallelism, row_count // _MIN_ROWS_PER_FILE)
    )
    return min(math.ceil(row_count / num_files), MAX_ROWS_PER_FILE)


class Folder:
    """A directory on HDFS, an object store or local disk. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/") or "/"
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        """Return whether the file or directory exists."""
        return self._fs.exists(self._at(name))

    def size(self, name: str = "") -> int:
        """Return the total size of a file or directory in bytes."""
        return self._fs.getContentSummary(self._at(name)).getLength()

    def children(self, name: str = "") -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it is missing."""
        if not self.exists(name):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._at(name))
        )

    def subfolder(self, name: str) -> str:
        """Create a subdirectory if needed and return its fully qualified URI."""
        self._fs.mkdirs(self._at(name))
        return self._fs.makeQualified(self._at(name)).toString()

    def last_match(self, pattern: str) -> str | None:
        """Return the name of the last glob match in sort order, or None if nothing matches."""
        matches = self._fs.globStatus(self._at(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, raising ``FileExistsError`` if it already exists."""
        target_path = self._at(name)
        temp_path = self._at(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name}")


class TemporaryFolder(Folder):
    """A uniquely named subdirectory that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent_dir: str, label: str):
        super().__init__(spark, f"{parent_dir.rstrip('/')}/{label}-{uuid.uuid4().hex}")
        self._created = self._at("")
        self._fs.mkdirs(self._created)
        self._fs.deleteOnExit(self._created)

    def discard(self) -> None:
        """Delete the directory immediately."""
        self._fs.delete(self._created, True)
        self._fs.cancelDeleteOnExit(self._created)

"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import copy
from collections.abc import Iterator

from pyspark.sql import SparkSession


class Location:
    """A file or directory path, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(path)
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> Location:
        child = copy.copy(self)
        child._path = self._new_path(self._path, name)
        return child

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.getFileStatus(self._path).isFile()

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the directory entries that match a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of `names` without fetching the others from the JVM."""
        statuses = self._matches(pattern)
        return statuses[-1].getPath().getName() if statuses else None

    def walk(self) -> Iterator[str]:
        """Recursively yield the file paths under this directory, including hidden files.

        Py4J calls cost more than the listing itself, so all directories at the same depth are listed
        in one call. Paths are transferred as a single string delimited by NUL, which cannot appear
        in a path.
        """
        hadoop = self._jvm.org.apache.hadoop
        wrap_array = self._jvm.scala.Predef.genericWrapArray
        separator = self._jvm.java.util.regex.Pattern.compile("\0")
        directories = [str(self)]
        while directories:
            directory_array = separator.split("\0".join(directories))
            statuses = self._fs.listStatus(
                hadoop.util.StringUtils.stringToPath(directory_array)
            )
            paths = (
                wrap_array(hadoop.fs.FileUtil.stat2Paths(statuses))
                .mkString("\0")
                .split("\0")
            )
            next_status = wrap_array(statuses).iterator().next
            directories = []
            for path in filter(None, paths):
                if next_status().isFile():
                    yield path
                else:
                    directories.append(path)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write text to a new file, failing if it already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, target: Location) -> None:
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")

    def create_until_exit(self) -> None:
        """Create this directory, which must not exist, and delete it when the application exits."""
        if self.exists():
            raise FileExistsError(str(self))
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def _matches(self, pattern: str):
        return self._fs.globStatus((self / pattern)._path) or []

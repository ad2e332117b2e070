"""Directory and small-file operations via the Hadoop FileSystem API, which PySpark doesn't wrap."""

from __future__ import annotations

import re
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A directory on any file system that Spark can read. It does not have to exist."""

    def __init__(self, spark: SparkSession, path: str):
        self._apache = spark._jvm.org.apache
        self._path = self._apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def address(self) -> str:
        """Return the fully qualified URI of the directory."""
        return self._files.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """List the entry names that contain only letters, digits, '_', '=' and '-'."""
        if not self._files.exists(self._path):
            return []
        # Format the array in the JVM as "{path,path}" to avoid one Py4J call per entry.
        paths = self._apache.hadoop.fs.FileUtil.stat2Paths(
            self._files.listStatus(self._path)
        )
        return re.findall(
            r"/([\w=-]+)[,}]", self._apache.commons.lang3.ArrayUtils.toString(paths)
        )

    def has(self, relative_path: str) -> bool:
        """Return whether a file or directory exists at ``relative_path``."""
        return self._files.exists(self._path.suffix(f"/{relative_path}"))

    def text(self, filename: str) -> str:
        """Read a small file as text."""
        with closing(self._files.open(self._path.suffix(f"/{filename}"))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish(self, filename: str, content: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = self._path.suffix(f"/{filename}.draft")
        with closing(self._files.create(temp_path)) as stream:
            stream.write(content.encode())
        if not self._files.rename(temp_path, self._path.suffix(f"/{filename}")):
            raise OSError(f"Could not write {filename} in {self.address()}")

    def remove(self) -> None:
        """Delete the directory recursively. Use only on directories created by the current run."""
        self._files.delete(self._path, True)

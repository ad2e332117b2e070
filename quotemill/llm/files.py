"""Read and write whole binary files in shared storage from within Spark tasks."""

from __future__ import annotations

import posixpath
import uuid

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from quotemill.sources.folders import Folder


def resolve_new_folder_uri(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI of ``folder``, which must not exist yet."""
    target = Folder(spark, folder)
    if target.has(""):
        raise FileExistsError(f"{folder} exists already.")
    return target.address()


def publish(uri: str, content: bytes) -> None:
    """Write a file atomically, so that failed or duplicate task attempts are safe."""
    filesystem, path = _resolve_filesystem(uri)
    folder = posixpath.dirname(path)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    filesystem.move(temp_path, path)


def read_file_bytes(uri: str) -> bytes:
    """Return the contents of the file at ``uri``."""
    filesystem, path = _resolve_filesystem(uri)
    with filesystem.open_input_file(path) as stream:
        return stream.read()


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    # Hadoop leaves spaces in URIs unescaped, which PyArrow accepts only in plain paths.
    return FileSystem.from_uri(uri.removeprefix("file:").replace("s3a://", "s3://", 1))

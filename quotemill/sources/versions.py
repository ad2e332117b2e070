"""Atomic table commits using numbered version directories.

Each write goes to a new directory and is committed only once its marker file exists. Nothing is
overwritten, so an interrupted job leaves the previous snapshot intact and readers never see a
partial write. Each table supports only one writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession

from quotemill.sources.folders import Folder

# Number of recent snapshots to retain. As a job writes, it deletes the directories it created that
# no retained snapshot references. Directories from earlier runs are never deleted.
KEPT_STATES = 32

_FOLDER_NAME = re.compile(r"(\d{10})-([a-z]+)(\d{10})?-[0-9a-f]+")


class Version(NamedTuple):
    """A committed write that covers versions ``first`` through ``number``, inclusive."""

    number: int
    first: int
    kind: str
    path: str


class VersionedTable:
    """A table with idempotent writes: writing a ``version`` at or below the latest is a no-op.

    A stream that passes its batch ID as the version therefore applies each batch exactly once.
    """

    marker = "_SUCCESS"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._folder = Folder(spark, path)
        self._own_folders: dict[str, int] = {}

    def exists(self, before: int | None = None) -> bool:
        """Return whether a committed version exists, counting only those below any ``before``."""
        return any(self._newest_first(before))

    def versions(self, before: int | None = None) -> list[Version]:
        """List the versions in the current snapshot, or in the snapshot preceding ``before``."""
        return list(self._newest_first(before))[::-1]

    def next_version(self) -> int:
        """Return the default version number for the next write."""
        return next((version.number + 1 for version in self._newest_first()), 0)

    def _newest_first(self, before: int | None = None) -> Iterator[Version]:
        """Yield committed versions, newest first, skipping any superseded by a later write."""
        candidates = []
        for match in filter(None, map(_FOLDER_NAME.fullmatch, self._folder.names())):
            first_version = 0 if match[2] == "full" else int(match[3] or match[1])
            candidates.append(Version(int(match[1]), first_version, match[2], match[0]))
        for version in sorted(
            candidates, key=lambda version: (-version.number, version.first)
        ):
            is_needed = before is None or version.number < before
            if is_needed and self._folder.has(f"{version.path}/{self.marker}"):
                before = version.first
                yield version._replace(path=f"{self.path}/{version.path}")

    def _write(
        self, save: Callable[[str], None], kind: str, version: int | None
    ) -> str:
        """Write ``version`` (the next one by default) using ``save`` and return its directory."""
        next_number = self.next_version()
        if version is not None and version < next_number:
            return next(self._newest_first(before=version + 1)).path
        version_number = next_number if version is None else version
        folder = self._new_folder(version_number, kind)
        save(folder)
        self._retire(oldest_kept=version_number - KEPT_STATES + 1)
        return folder

    def _new_folder(self, version_number: int, kind: str) -> str:
        # The random suffix prevents a retry from colliding with an interrupted attempt's output.
        folder = f"{self.path}/{version_number:010d}-{kind}-{uuid.uuid4().hex[:8]}"
        self._own_folders[folder] = version_number
        return folder

    def _folders_in_use(self, before: int) -> set[str]:
        return {version.path for version in self._newest_first(before)}

    def _retire(self, oldest_kept: int) -> None:
        expired = {
            folder
            for folder, number in self._own_folders.items()
            if number < oldest_kept
        }
        if expired:
            for folder in expired - self._folders_in_use(before=oldest_kept + 1):
                Folder(self.spark, folder).remove()
                del self._own_folders[folder]

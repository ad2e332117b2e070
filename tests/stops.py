"""Fault injection that simulates a node failure just before a table write."""

from __future__ import annotations

from collections.abc import Callable

import pytest

from quotemill.sources.versions import VersionedTable


class WriteFailureInjector:
    """Injects write failures for selected tables. Can be shared by concurrent test cases."""

    def __init__(self, monkeypatch: pytest.MonkeyPatch):
        self.failing: set[str] = set()
        original_write = VersionedTable._write

        def write_or_fail(table: VersionedTable, *args):
            if table.path in self.failing:
                raise RuntimeError("stopped for the test")
            return original_write(table, *args)

        monkeypatch.setattr(VersionedTable, "_write", write_or_fail)

    def before_writing(self, path: str, job: Callable[[], object]) -> None:
        """Run ``job`` and make it fail when it tries to write the table at ``path``."""
        self.failing.add(path)
        with pytest.raises(Exception, match="stopped for the test"):
            job()
        self.failing.remove(path)

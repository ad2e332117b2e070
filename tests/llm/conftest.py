"""Shared fixtures that provide small input tables for the corpus tests."""

from __future__ import annotations

import pytest

from tests.llm import corpora


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory) -> str:
    """Documents, embeddings and pages with nulls, duplicate rows and conflicting extra columns."""
    return corpora.write(
        tmp_path_factory.mktemp("odd-corpus"), corpora.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory) -> str:
    """Empty versions of the tables in ``odd_corpus_dir``."""
    empty_tables = {
        name: table.slice(0, 0)
        for name, table in corpora.make_edge_case_tables().items()
    }
    return corpora.write(tmp_path_factory.mktemp("empty-corpus"), empty_tables)

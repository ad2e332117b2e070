"""Test that operators preserve pass-through columns with dots or backticks in their names."""

from __future__ import annotations

import pytest

from quotemill.llm.content_archive import archive_records
from quotemill.llm.packing import assign_chunks_to_sequences
from quotemill.llm.sharding import assign_shards, build_uniform_layout
from tests.llm.corpora import documents

EXTRA_COLUMNS = {"meta.url": "dotted", "odd`name": "quoted"}

# Synthetic test record.
WARC_RECORD = b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"

OPERATORS = {
    "archive": lambda df, output_dir: archive_records(df, output_dir).records(),
    "packing": lambda df, output_dir: assign_chunks_to_sequences(df),
    "sharding": lambda df, output_dir: assign_shards(
        df, "doc_id", build_uniform_layout(2)
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_column_names_with_dots_and_backticks(spark, tmp_path, name):
    extra_columns = {column: [value] for column, value in EXTRA_COLUMNS.items()}
    df = documents(
        spark, ["hi"], piece=[0], length=[2], record=[WARC_RECORD], **extra_columns
    )
    [row] = OPERATORS[name](df, f"{tmp_path}/out").collect()
    assert {column: row[column] for column in EXTRA_COLUMNS} == EXTRA_COLUMNS

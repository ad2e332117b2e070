"""Test the queries end to end against reference SQL and on empty tables."""

from __future__ import annotations

import pytest

from quotemill.llm import queries, queries_sql
from tests.compare import assert_same_rows, run_sql

SCHEMAS = {
    "nearest_neighbours": "query_id bigint, rank int, vec_id bigint, score double",
    "archived_pages": "page_id bigint, payload_bytes bigint, payload_digest string, "
    "record_type string, refers_to bigint",
    "source_mix": "doc_id bigint, size bigint, source_size bigint, target double, taken bigint, "
    "source string",
    "personal_data": "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, "
    "base_sha256 string, spans string",
    "packed_pieces": "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, "
    "sequence_id bigint, offset bigint",
    "document_shards": "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, "
    "slot bigint, grown_shard int",
    "stored_tokens": "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    "document_languages": "doc_id bigint, held_out boolean, lang_pred string, score double, "
    "bits_per_byte double",
    "similar_embeddings": "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
    "similar_documents": "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean",
}


@pytest.mark.parametrize(
    "name", ["archived_pages", "similar_embeddings", "similar_documents"]
)
def test_query_matches_reference_sql(spark, sample_dir, side_by_side, name):
    @side_by_side
    def check(name):
        expected = run_sql(getattr(queries_sql, name.upper()), sample_dir)
        assert_same_rows(getattr(queries, name)(spark, sample_dir), expected)


@pytest.mark.parametrize("name", SCHEMAS)
def test_empty_input_returns_no_rows_with_expected_schema(
    spark, empty_corpus_dir, side_by_side, name
):
    @side_by_side
    def check(name):
        result_df = getattr(queries, name)(spark, empty_corpus_dir)
        assert ", ".join(map(" ".join, result_df.dtypes)) == SCHEMAS[name]
        assert result_df.collect() == []

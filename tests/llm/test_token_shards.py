from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm.queries import SHARD_VOCABULARY
from quotemill.llm.token_shards import Shard, write_token_shards
from quotemill.llm.tokens import vocabulary_path
from quotemill.llm.wavelet import WaveletMatrix
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    encode_document,
    read,
    collect_sorted_tuples,
    unpack_token_ids,
)


@settings(max_examples=40, deadline=None)
@given(
    st.integers(0, 99),
    st.sampled_from([1, 2, 511, 512, 513, 3000]),
    st.integers(1, 60_000),
)
def test_wavelet_matrix_queries_match_numpy(seed, size, vocab_size):
    rng = np.random.default_rng(seed)
    ids = (rng.zipf(1.3, size) % vocab_size).astype(np.uint32)
    matrix = WaveletMatrix.from_sections(list(WaveletMatrix.of(ids).sections()))
    assert np.array_equal(matrix.decode(), ids)
    assert np.array_equal(matrix.access(np.arange(size)), ids)
    start, end = sorted(rng.integers(0, size + 1, 2))
    for token in (ids[0], ids.max(), 1, vocab_size):
        assert np.array_equal(matrix.occurrences(token), np.flatnonzero(ids == token))
        assert matrix.count(token, start, end) == (ids[start:end] == token).sum()


def test_shard_compresses_to_near_entropy_and_detects_truncation():
    ids = (np.random.default_rng(0).zipf(1.5, 200_000) % 500).astype(np.uint32)
    counts = np.unique_counts(ids).counts
    serialized = Shard(
        pa.array([1]), np.array([0, len(ids)]), WaveletMatrix.of(ids)
    ).to_bytes()
    assert 8 * len(serialized) < 1.15 * (counts * np.log2(len(ids) / counts)).sum()
    with pytest.raises(ValueError, match="damaged"):
        Shard.from_bytes(serialized[:-1])


@pytest.fixture(scope="module")
def shards(spark, odd_corpus_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("tokens") / "odd")
    docs_df = read(spark, odd_corpus_dir)
    return write_token_shards(
        docs_df, vocabulary_path(SHARD_VOCABULARY), output_dir, shard_tokens=200
    )


@pytest.fixture(scope="module")
def stored(shards):
    return shards.documents().orderBy("start").collect()


def test_edge_case_documents_round_trip_in_doc_id_order(stored):
    expected = Counter(
        (row[0], *encode_document(row[1], SHARD_VOCABULARY))
        for row in EDGE_CASE_DOCUMENTS
    )
    assert (
        Counter((row.doc_id, *unpack_token_ids(row.ids)) for row in stored) == expected
    )
    assert [row.doc_id for row in stored] == [None, None, 1, 1, 1, 2, 3, 4, 5, 6, 7]
    end_offsets = [row.start + row.n_tokens for row in stored]
    assert [row.start for row in stored] == [0, *end_offsets[:-1]]


def test_token_queries_span_shards(shards, stored):
    token_locations = [
        (doc.doc_id, offset, token)
        for doc in stored
        for offset, token in enumerate(unpack_token_ids(doc.ids))
    ]
    ids = [token for _, _, token in token_locations]
    window = collect_sorted_tuples(shards.tokens_between(100, 900), "position", "token")
    assert window == list(enumerate(ids))[100:900]
    counts = dict(shards.counts([0, ids[500], 50_000]).collect())
    assert counts == {token: ids.count(token) for token in (0, ids[500], 50_000)}
    expected = [
        (position, *location[:2])
        for position, location in enumerate(token_locations)
        if location[2] == ids[500]
    ]
    assert (
        collect_sorted_tuples(
            shards.occurrences(ids[500]), "position", "doc_id", "offset"
        )
        == expected
    )

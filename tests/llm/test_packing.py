from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm.complements import best_fit_decreasing, plan_bins
from quotemill.llm.packing import (
    assemble_sequences,
    pack_documents,
    assign_chunks_to_sequences,
)
from quotemill.llm.queries import PACKING_VOCABULARY, packed_pieces
from quotemill.llm.tokens import vocabulary_path
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    encode_document,
    read,
    unpack_token_ids,
)

HISTOGRAMS = st.dictionaries(st.integers(1, 40), st.integers(1, 12))


def expand_bin_patterns(patterns) -> list[list[int]]:
    return [
        [length for length, item_count in runs for _ in range(item_count)]
        for runs, bin_count in patterns
        for _ in range(bin_count)
    ]


@settings(deadline=None)
@given(HISTOGRAMS)
def test_plan_assigns_each_item_once_within_bin_capacity(histogram):
    bins = expand_bin_patterns(plan_bins(histogram, 40))
    assert Counter(length for bin_items in bins for length in bin_items) == histogram
    assert all(0 < sum(bin_items) <= 40 for bin_items in bins)


@settings(deadline=None)
@given(HISTOGRAMS)
def test_histogram_best_fit_matches_per_item_best_fit(histogram):
    loads = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        feasible_loads = [load for load in loads if load + length <= 40]
        if feasible_loads:
            loads.remove(max(feasible_loads))
        loads.append(max(feasible_loads, default=0) + length)
    assert sorted(
        map(sum, expand_bin_patterns(best_fit_decreasing(histogram, 40)))
    ) == sorted(loads)


@pytest.mark.parametrize("histogram", [{40: 6, 30: 12}, {34: 12, 22: 36}])
def test_exact_fit_pairs_and_triples_use_fewer_bins_than_best_fit(histogram):
    bins = expand_bin_patterns(plan_bins(histogram, 100))
    assert {sum(bin_items) for bin_items in bins} == {100}
    assert len(bins) < len(expand_bin_patterns(best_fit_decreasing(histogram, 100)))


def test_plan_stays_compact_for_a_trillion_chunks():
    counts = np.random.default_rng(0).integers(1, 10**9, 2048)
    assert len(plan_bins(dict(enumerate(counts.tolist(), 1)), 2048)) < 4 * 2048


def test_packing_and_assembly_preserve_edge_case_documents(spark, odd_corpus_dir):
    packed_df = pack_documents(
        read(spark, odd_corpus_dir), vocabulary_path(PACKING_VOCABULARY), 300
    )
    expected = Counter()
    for doc_id, text, _, _ in EDGE_CASE_DOCUMENTS:
        ids = encode_document(text, PACKING_VOCABULARY)
        expected.update(
            (doc_id, start, *ids[start : start + 300])
            for start in range(0, len(ids), 300)
        )
    chunks = packed_df.collect()
    assert (
        Counter(
            (chunk.doc_id, chunk.start, *unpack_token_ids(chunk.ids))
            for chunk in chunks
        )
        == expected
    )
    sequences = {
        s.sequence_id: unpack_token_ids(s.ids)
        for s in assemble_sequences(packed_df).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))
    assert max(map(len, sequences.values())) == 300
    for chunk in chunks:
        assert sequences[chunk.sequence_id][
            chunk.offset : chunk.offset + chunk.length
        ] == unpack_token_ids(chunk.ids)


def test_sample_data_packing_is_contiguous_and_near_optimal(spark, tiny_dir):
    chunks = (
        packed_pieces(spark, tiny_dir).toPandas().sort_values(["sequence_id", "offset"])
    )
    end_offsets = chunks.groupby("sequence_id")["length"].cumsum()
    assert (
        chunks["offset"] == end_offsets - chunks["length"]
    ).all() and end_offsets.max() <= 2048
    assert (
        chunks["sequence_id"].nunique() <= math.ceil(chunks["length"].sum() / 2048) + 1
    )
    texts = (
        pq.read_table(f"{tiny_dir}/documents.parquet")
        .to_pandas()
        .set_index("doc_id")["text"]
    )
    for chunk in chunks.itertuples():
        ids = encode_document(texts[chunk.doc_id], PACKING_VOCABULARY)[
            2048 * chunk.piece :
        ][:2048]
        assert chunk.ids_crc32 == zlib.crc32(np.array(ids, "<u4"))


def test_rejects_oversized_chunk(spark):
    with pytest.raises(ValueError, match="between 1 and 8"):
        assign_chunks_to_sequences(
            spark.sql("SELECT 1 AS doc_id, 0 AS piece, 9 AS length"), 8
        )

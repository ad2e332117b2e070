from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col

from quotemill.llm.ordering import with_exclusive_running_sum
from quotemill.llm.queries import document_shards
from quotemill.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_layout,
    shard_for_key,
    write_shards,
)
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, read, collect_sorted_tuples


def compute_shard_assignments(spark, layout) -> np.ndarray:
    return (
        spark.range(40_000)
        .select(shard_for_key(col("id"), layout))
        .toArrow()[0]
        .to_numpy()
    )


def weighted(*weights: float) -> list[Shard]:
    return [
        replace(s, weight=w)
        for s, w in zip(build_uniform_layout(8), weights, strict=True)
    ]


def test_shard_sizes_are_proportional_to_weights(spark):
    weights = np.array([1, 2, 3, 0, 5, 1, 0.5, 2.5])
    row_fractions = (
        np.bincount(compute_shard_assignments(spark, weighted(*weights))) / 40_000
    )
    np.testing.assert_allclose(row_fractions, weights / weights.sum(), rtol=0.08)


def test_adding_region_moves_rows_only_to_new_region(spark):
    before = compute_shard_assignments(spark, build_uniform_layout(8))
    after = compute_shard_assignments(spark, build_uniform_layout(9))
    assert set(after[before != after]) == {8}
    assert (before != after).mean() == pytest.approx(1 / 9, rel=0.05)


def test_rebalancing_within_rack_does_not_affect_other_racks(spark):
    before = compute_shard_assignments(spark, build_uniform_layout(8))
    after = compute_shard_assignments(spark, weighted(1, 1, 0.5, 1.5, 1, 1, 1, 1))
    assert set(zip(before[before != after], after[before != after], strict=True)) == {
        (2, 3)
    }


def test_increasing_shard_weight_moves_rows_only_towards_its_rack_and_region(spark):
    before = compute_shard_assignments(spark, build_uniform_layout(8))
    after = compute_shard_assignments(spark, weighted(3, 1, 1, 1, 1, 1, 1, 1))
    moved = before != after
    assert set(after[moved]) == {0, 1, 2, 3}
    assert set(after[moved & (before < 4)]) == {0, 1}
    assert set(after[moved & (before < 2)]) == {0}


@pytest.mark.parametrize(
    "layout", [[], build_uniform_layout(1) * 2, [Shard("r", "k", 0, -1.0)]]
)
def test_rejects_invalid_layouts(spark, layout):
    with pytest.raises(ValueError):
        shard_for_key(col("id"), layout)


def test_running_sum_spans_range_partitions_for_skewed_and_null_groups(spark):
    df = spark.range(3000).selectExpr(
        "id", "nullif(least(id % 10, 3), 3) AS g", "id % 7 AS v"
    )
    totals = with_exclusive_running_sum(
        df, "before", col("v"), ["g"], ["id"]
    ).toPandas()
    totals = totals.sort_values("id")
    assert (
        totals["before"]
        == totals.groupby("g", dropna=False)["v"].cumsum() - totals["v"]
    ).all()


def test_edge_case_rows_get_contiguous_slots_and_are_written(
    spark, odd_corpus_dir, tmp_path
):
    docs = read(spark, odd_corpus_dir)
    sharded_df = assign_shards(docs, "doc_id", build_uniform_layout(3))
    assert sorted(sharded_df.columns) == sorted(docs.columns)
    shard_sizes = Counter(
        shard for (shard,) in collect_sorted_tuples(sharded_df, "shard")
    )
    assert collect_sorted_tuples(sharded_df, "shard", "slot") == [
        (s, slot) for s in shard_sizes for slot in range(shard_sizes[s])
    ]
    write_shards(docs, "doc_id", build_uniform_layout(3), str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_tuples(
        stored_df, "doc_id", "text", "shard"
    ) == collect_sorted_tuples(sharded_df, "doc_id", "text", "shard")


def test_report_computes_size_and_checksum_from_utf8_bytes(spark, odd_corpus_dir):
    encoded_texts = [
        (doc_id, (text or "").encode()) for doc_id, text, _, _ in EDGE_CASE_DOCUMENTS
    ]
    expected = Counter(
        (doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded_texts
    )
    report_df = document_shards(spark, odd_corpus_dir)
    assert (
        Counter(collect_sorted_tuples(report_df, "doc_id", "size", "text_crc32"))
        == expected
    )

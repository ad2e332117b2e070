from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest

from quotemill.llm.permutation_index import (
    IndexSettings,
    build_index,
    footrule_distance,
    inverted_files,
    load_index,
    nearest_pivots,
)
from quotemill.llm.queries import nearest_neighbours
from tests.llm.corpora import embeddings, read, collect_sorted_tuples


def recall(result_df, vectors: np.ndarray) -> float:
    """Return mean recall@5, asserting that results have exact cosine scores in rank order."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    recalls = []
    for query_id, neighbours in (
        result_df.toPandas().sort_values("rank").groupby("query_id")
    ):
        similarities = unit_vectors @ unit_vectors[query_id]
        similarities[query_id] = -np.inf
        assert neighbours["rank"].tolist() == [1, 2, 3, 4, 5]
        assert neighbours["score"].is_monotonic_decreasing
        np.testing.assert_allclose(
            neighbours["score"], similarities[neighbours["vec_id"]], atol=1e-14
        )
        recalls.append(
            np.isin(neighbours["vec_id"], np.argsort(-similarities)[:5]).mean()
        )
    assert len(recalls) == len(vectors[::50])
    return np.mean(recalls)


def test_inverted_file_distance_matches_footrule_on_truncated_permutations():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(40, 6))
    pivots = rng.normal(size=(20, 6))
    pivot_ranks = np.minimum(np.argsort(np.argsort(-vectors @ pivots.T)), 7)
    permutations = nearest_pivots(vectors, pivots, 7)
    postings = inverted_files(permutations, 20)
    expected = np.abs(pivot_ranks[:, None] - pivot_ranks).sum(axis=2)
    assert np.array_equal(
        [footrule_distance(postings, 40, perm) for perm in permutations], expected
    )


def test_recall_on_random_vectors_with_one_third_near_duplicates(spark):
    vectors = np.random.default_rng(1).normal(size=(9000, 64))
    vectors[::3] += 10
    df = embeddings(spark, vectors)
    index = build_index(df, IndexSettings(segment_rows=4096))
    assert (index.segments, index.vectors.count()) == (3, 9000)
    assert recall(index.search(df.where("vec_id % 50 = 0")), vectors) >= 0.95


def test_recall_on_sample_data(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    assert recall(nearest_neighbours(spark, sample_dir), vectors) >= 0.95


def test_breaks_ties_by_smallest_id_across_segments_and_query_blocks(spark):
    df = embeddings(spark, np.tile([0.3, -0.7, 0.1], (90, 1)))
    result_df = build_index(df, IndexSettings(segment_rows=20, first_rerank=2)).search(
        df, 2
    )
    expected = [(q, v) for q in range(90) for v in [v for v in range(3) if v != q][:2]]
    assert collect_sorted_tuples(result_df, "query_id", "vec_id") == expected


def test_excludes_invalid_vectors_and_deduplicates_rows(spark, odd_corpus_dir):
    df = read(spark, odd_corpus_dir, "embeddings")
    result_df = build_index(df).search(df.where("vec_id % 50 = 0"))
    assert collect_sorted_tuples(result_df, *result_df.columns) == [
        (0, 1, 1, 1.0),
        (0, 2, 2, 0.0),
    ]


def test_reloaded_index_returns_same_results_and_can_be_extended(spark, tmp_path):
    vectors = np.random.default_rng(2).normal(size=(3000, 32))
    df = embeddings(spark, vectors)
    queries_df = df.where("vec_id % 50 = 0")
    columns = ("query_id", "rank", "vec_id", "score")
    index = build_index(df.where("vec_id < 1500"), IndexSettings(segment_rows=1024))
    index.save(f"{tmp_path}/index")
    loaded_index = load_index(spark, f"{tmp_path}/index")
    assert collect_sorted_tuples(
        loaded_index.search(queries_df), *columns
    ) == collect_sorted_tuples(index.search(queries_df), *columns)

    extended_index = loaded_index.extended(df.where("vec_id >= 1000"))
    assert (extended_index.segments, extended_index.vectors.count()) == (4, 3000)
    assert recall(extended_index.search(queries_df), vectors) >= 0.95
    assert extended_index.extended(df) is extended_index


def test_empty_index_can_be_saved_and_extended(spark, tmp_path):
    df = embeddings(spark, np.eye(2))
    with pytest.raises(FileNotFoundError, match="no complete index"):
        load_index(spark, f"{tmp_path}/index")
    build_index(df.limit(0)).save(f"{tmp_path}/index")
    result_df = load_index(spark, f"{tmp_path}/index").extended(df).search(df)
    assert collect_sorted_tuples(result_df, "query_id", "vec_id") == [(0, 1), (1, 0)]


def test_rejects_prefix_too_long_for_postings():
    with pytest.raises(ValueError, match="prefix"):
        IndexSettings(prefix=256)

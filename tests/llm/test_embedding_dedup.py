from __future__ import annotations

import numpy as np
import pytest

from quotemill.llm.cover_tree import (
    TOLERANCE,
    CoverTree,
    cosine_to_angle,
    find_similar_node_pairs,
)
from quotemill.llm.embedding_dedup import find_near_duplicate_vectors
from tests.llm.corpora import (
    embeddings,
    read,
    label_connected_components,
    collect_sorted_tuples,
)


def make_clustered_vectors(dimension: int, num_vectors: int = 900) -> np.ndarray:
    """Generate unit vectors in clusters that range from exact duplicates to unrelated vectors."""
    rng = np.random.default_rng(dimension)
    cluster_ids = rng.integers(0, 12, num_vectors)
    noise_scale = np.array([0, 1e-9, 0.02, 0.22, 0.3, 9] * 2)[cluster_ids, None]
    centres = rng.normal(size=(12, dimension))
    vectors = centres[cluster_ids] + noise_scale * rng.normal(
        size=(num_vectors, dimension)
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("dimension", [2, 5, 64])
def test_cover_tree_satisfies_nesting_separation_and_covering_invariants(dimension):
    tree = CoverTree(make_clustered_vectors(dimension))
    for node in np.flatnonzero(tree.radius > TOLERANCE):
        children = tree.child_nodes(node)
        cover_radius = np.pi / 2 ** (np.floor(np.log2(np.pi / tree.radius[node])) + 1)
        angles = cosine_to_angle(tree.vectors(children) @ tree.vectors(children).T)
        assert tree.centre[children[0]] == tree.centre[node]
        assert (
            tree.radius[children].max()
            <= cover_radius
            < angles[np.triu_indices(len(children), 1)].min()
        )


@pytest.mark.parametrize("dimension", [1, 2, 5, 64])
def test_traversal_covers_each_similar_pair_exactly_once(dimension):
    left, right = (
        CoverTree(part) for part in np.split(make_clustered_vectors(dimension), [400])
    )
    pair_counts = np.zeros((400, 500), int)
    for left_nodes, right_nodes in find_similar_node_pairs(left, right, 0.95):
        for i, j in zip(left_nodes, right_nodes, strict=True):
            pair_counts[left.start[i] : left.end[i], right.start[j] : right.end[j]] += 1
    assert np.array_equal(
        pair_counts, left.points[left.order] @ right.points[right.order].T >= 0.95
    )


@pytest.mark.parametrize(("dimension", "block_rows"), [(3, 40), (64, 200), (8, 5000)])
def test_edge_counts_and_components_match_brute_force(
    spark, side_by_side, dimension, block_rows
):
    @side_by_side
    def check(dimension, block_rows):
        vectors = make_clustered_vectors(dimension)
        adjacency = vectors @ vectors.T >= 0.95
        roots = label_connected_components(
            len(vectors), zip(*np.nonzero(np.triu(adjacency)), strict=True)
        )
        result_df = find_near_duplicate_vectors(
            embeddings(spark, 3 * vectors), block_rows=block_rows
        )
        expected = [
            (i, adjacency[i].sum() - 1, root, i == root) for i, root in enumerate(roots)
        ]
        assert collect_sorted_tuples(result_df, *result_df.columns) == expected


def test_deduplicates_edge_case_vectors(spark, odd_corpus_dir):
    result_df = find_near_duplicate_vectors(read(spark, odd_corpus_dir, "embeddings"))
    assert collect_sorted_tuples(result_df, *result_df.columns) == [
        *((None, 3, 0, False), (0, 3, 0, True), (0, 3, 0, True), (1, 3, 0, False)),
        *(
            (singleton_id, 0, singleton_id, True)
            for singleton_id in (2, 3, 4, 5, 6, 7, 8, 50)
        ),
    ]

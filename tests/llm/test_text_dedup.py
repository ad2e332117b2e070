from __future__ import annotations

import random
from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm.batches import rebatch_by_group
from quotemill.llm.chosen_path import ChosenPathForest
from quotemill.llm.components import EDGE_SCHEMA, connected_components
from quotemill.llm.shingles import intersection_sizes, build_shingle_sets
from quotemill.llm.text_dedup import (
    SimilaritySettings,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from quotemill.workspace import ScratchSpace, create_small_df
from tests.llm.corpora import (
    documents,
    replace_words,
    generate_text,
    read,
    label_connected_components,
    collect_sorted_tuples,
    split_words,
)


def reference_shingles(text: str | None, size: int) -> set[tuple]:
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))
    } - {()}


def make_adversarial_corpus() -> list[str]:
    """Build a corpus of hard cases for near-duplicate detection.

    Includes a large near-duplicate cluster with outliers, documents sharing a passage,
    a transitive chain, and pairs at the similarity threshold.
    """
    rng = random.Random(0)
    base = generate_text(0, 150)
    passage = generate_text(1, 60)
    chain_base = generate_text(2, 200)
    texts = [
        replace_words(base, *rng.sample(range(150), 1 + n % 4), mark=f"c{n}")
        for n in range(150)
    ]
    texts += [
        f"{passage} {generate_text(100 + n, rng.randint(2, 60))}" for n in range(150)
    ]
    texts += [replace_words(chain_base, *range(0, 18 * n, 6)) for n in range(12)]
    for n in range(60):
        words = generate_text(1000 + n, 104).split()
        texts += [" ".join(words), " ".join(words[: 83 + n % 2])]
    texts += [base.upper(), base.replace(" ", "\n\t"), "a b", "A  B", "É b", "é b"]
    rng.shuffle(texts)
    return texts


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("abAÉé \n\x0b\x1c\xa0"), min_size=1), st.integers(1, 5)
)
def test_hashed_shingle_intersections_match_reference(texts, size):
    reference_sets = [reference_shingles(text, size) for text in texts]
    actual = intersection_sizes(build_shingle_sets(pa.array(texts, pa.string()), size))
    assert actual.tolist() == [
        [len(left & right) for right in reference_sets] for left in reference_sets
    ]


@pytest.mark.parametrize(
    "similarity",
    [
        SimilaritySettings(),
        SimilaritySettings(forest=ChosenPathForest(leaf_size=6), part_shingles=20_000),
    ],
    ids=["whole", "deep-and-split"],
)
def test_near_duplicate_groups_match_brute_force(spark, side_by_side, similarity):
    @side_by_side
    def check(similarity):
        texts = make_adversarial_corpus()
        shingle_sets = [reference_shingles(text, 5) for text in texts]
        pairs = combinations(enumerate(shingle_sets), 2)
        edges = [(a, b) for (a, x), (b, y) in pairs if 5 * len(x & y) >= 4 * len(x | y)]
        roots = label_connected_components(len(shingle_sets), edges)
        groups_df = find_near_duplicate_groups(documents(spark, texts), similarity)
        expected = [
            (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
            for doc_id, root in enumerate(roots)
        ]
        assert collect_sorted_tuples(groups_df, *groups_df.columns) == expected


def test_tree_count_increases_with_recall_and_depth():
    forest = ChosenPathForest()
    assert (
        forest.recall_of(forest.trees() - 1, 12)
        < 0.99
        <= forest.recall_of(forest.trees(), 12)
    )
    assert forest.recall_of(forest.trees(), 4) > 0.9999
    assert (
        ChosenPathForest(recall=0.999).trees()
        > forest.trees()
        > ChosenPathForest(max_depth=8).trees()
    )


def test_deduplication_handles_edge_case_documents(spark, odd_corpus_dir):
    docs_df = read(spark, odd_corpus_dir)
    groups_df = find_near_duplicate_groups(docs_df)
    assert collect_sorted_tuples(
        groups_df.filter("doc_id IS NULL OR doc_id < 6"), *groups_df.columns
    ) == [
        *((None, 0, None, True), (None, 66, None, True), (1, 86, 1, True)),
        *((1, 116, 1, True), (1, 116, 1, True), (2, 116, 1, False)),
        *((empty_doc_id, 0, empty_doc_id, True) for empty_doc_id in (3, 4, 5)),
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [
        doc_id for (doc_id,) in collect_sorted_tuples(deduplicated_df, "doc_id")
    ] == [None, None, 1, 1, 3, 4, 5, 6, 7]


def test_connected_components_of_path_and_star_graphs(spark):
    path_nodes = random.Random(0).sample(range(100), 100)
    edges = [*pairwise(path_nodes), *((199, leaf) for leaf in range(100, 199)), (7, 7)]
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    with ScratchSpace(spark, "test") as scratch:
        components_df = connected_components(
            create_small_df(session, edges, EDGE_SCHEMA), scratch, links_at_once=9
        )
        assert collect_sorted_tuples(components_df, "member", "root") == [
            (n, n // 100 * 100) for n in range(200)
        ]


@given(st.lists(st.integers(0, 6)).map(sorted), st.integers(1, 5))
def test_rebatching_does_not_split_groups(keys, batch_size):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_size)
    keys_per_table = [
        table["key"].to_pylist() for table in rebatch_by_group(batches, "key")
    ]
    assert sum(keys_per_table, []) == keys
    assert all(
        previous[-1] < current[0] for previous, current in pairwise(keys_per_table)
    )

from __future__ import annotations

from collections import Counter
from dataclasses import replace

import pytest

from quotemill.llm.mixing import MixSettings, assign_cyclic_weights, apply_mix, plan_mix
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    read,
    collect_sorted_tuples,
    split_words,
)

SETTINGS = MixSettings(block_words=8, shard_words=6000)

# Sorted by code point, these sources are assigned weights 3, 1, 2 and 3.
SOURCE_WORDS = {"B": 2_000, "a": 70_000, "é": 40_000, None: 48_000}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        ("w " * size, source)
        for source, word_count in SOURCE_WORDS.items()
        for size in [30, 170, 800] * (word_count // 1000)
    ]
    return documents(
        spark, [text for text, _ in rows], source=[source for _, source in rows]
    )


def build_mix_plan(docs, settings=SETTINGS):
    return plan_mix(docs, assign_cyclic_weights(docs, (3, 1, 2)), settings)


@pytest.fixture(scope="module")
def mix(docs):
    return build_mix_plan(docs)


def test_redistributes_excess_from_capped_sources_by_weight(mix):
    # Of 240,000 words, B is capped at 4,000, then null at 96,000. The remainder is split 1:2,
    # but é is capped at 80,000.
    targets = dict(mix.documents.select("source", "target").distinct().collect())
    assert targets == {"B": 4_000, None: 96_000, "é": 80_000, "a": 60_000}
    allocations = mix.documents.toPandas().fillna({"source": "null"})
    assert (allocations["taken"] <= 2 * allocations["size"]).all()
    by_source = allocations.groupby("source").agg({"taken": "sum", "target": "first"})
    assert (
        by_source["taken"] - by_source["target"]
    ).abs().max() <= SETTINGS.block_words


def test_quotas_match_sequential_sainte_lague_allocation(docs):
    mix = build_mix_plan(docs, replace(SETTINGS, volume=0.61))
    targets = dict(
        collect_sorted_tuples(
            mix.documents.dropDuplicates(["source"]), "source", "target"
        )
    )
    block_counts, expected = Counter(), Counter()
    for block in range(round(sum(targets.values()) / 8)):
        next_source = max(
            targets, key=lambda source: targets[source] / (2 * block_counts[source] + 1)
        )
        block_counts[next_source] += 1
        expected[block // 750, next_source] += 1
    assert {(q.shard, q.source): q.blocks for q in mix.quotas.collect()} == expected


def test_chunk_word_counts_sum_to_shard_quotas_and_document_allocations(mix):
    shard_totals_df = mix.pieces.groupBy("shard", "source").sum("words")
    quotas_df = mix.quotas.selectExpr(
        "shard", "source", "blocks * block_words AS words"
    )
    assert collect_sorted_tuples(
        shard_totals_df, *shard_totals_df.columns
    ) == collect_sorted_tuples(quotas_df, *quotas_df.columns)
    doc_totals_df = mix.pieces.groupBy("doc_id").sum("words")
    allocations = collect_sorted_tuples(
        mix.documents.where("taken > 0"), "doc_id", "taken"
    )
    assert collect_sorted_tuples(doc_totals_df, *doc_totals_df.columns) == allocations


def test_sampling_depends_on_seed_but_not_partitioning(docs, mix):
    baseline = collect_sorted_tuples(mix.documents, "doc_id", "taken")
    assert (
        collect_sorted_tuples(
            build_mix_plan(docs.repartition(3)).documents, "doc_id", "taken"
        )
        == baseline
    )
    assert (
        collect_sorted_tuples(
            build_mix_plan(docs, replace(SETTINGS, seed=1)).documents, "doc_id", "taken"
        )
        != baseline
    )


def test_apply_mix_repeats_whole_documents_as_planned(docs, mix):
    copy_counts = Counter(row.doc_id for row in apply_mix(docs, mix).collect())
    for row in mix.documents.collect():
        assert abs(copy_counts[row.doc_id] * row["size"] - row.taken) <= row["size"] / 2


def test_counts_all_edge_case_rows_and_skips_sources_without_weight(
    spark, odd_corpus_dir
):
    docs = read(spark, odd_corpus_dir)
    mix = plan_mix(
        docs,
        assign_cyclic_weights(docs, [1]).where("NOT source <=> 'c'"),
        MixSettings(9.0),
    )
    expected = Counter(
        (
            doc_id,
            len(split_words(text)),
            0 if source == "c" else 2 * len(split_words(text)),
        )
        for doc_id, text, _, source in EDGE_CASE_DOCUMENTS
    )
    assert (
        Counter(collect_sorted_tuples(mix.documents, "doc_id", "size", "taken"))
        == expected
    )
    mixed_df = apply_mix(docs, mix)
    assert mixed_df.columns == docs.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == {1: 6, 2: 2, 6: 2}

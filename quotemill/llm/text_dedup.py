"""Near-duplicate text detection based on the Jaccard similarity of word shingles.

Identical shingle sets are deduplicated first, so exact copies add no further cost. Chosen-path
trees over MinHash tokens then group the distinct sets into candidate clusters. Only texts in those
clusters are read again, to verify every edge against the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_union,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from quotemill.llm.batches import (
    split_bytes,
    group_offsets,
    split_batches,
    rebatch_by_group,
)
from quotemill.llm.chosen_path import TOKENS, ChosenPathForest, find_candidate_edges
from quotemill.llm.components import (
    connected_components,
    merge_components,
    with_component_minimum,
)
from quotemill.llm.shingles import (
    intersection_sizes,
    compute_minhash_tokens,
    build_shingle_sets,
)
from quotemill.llm.texts import deduplicate_by_key, text_key
from quotemill.workspace import (
    ScratchSpace,
    materialize,
    releasing_shuffles,
    repartition_by_keys,
)

_SKETCH_SCHEMA = (
    "key struct<doc_id: bigint, text_hash: bigint>, n_shingles bigint, set_hash binary, "
    "tokens binary"
)

# Floor on a text's weight (its shingle count), which also bounds the texts per partition.
_MIN_WEIGHT = 1024

# Sample one pivot per this many texts in a single partition. Pivots are compared with every
# partition of their cluster.
_PIVOT_RARITY = 32


@dataclass(frozen=True)
class SimilaritySettings:
    """Settings for matching texts whose ``words``-word shingle sets meet the ``forest`` threshold.

    ``part_shingles`` limits how many shingles a task compares at once. It does not affect results.
    """

    words: int = 5
    forest: ChosenPathForest = ChosenPathForest(threshold=0.8)
    part_shingles: int = 1 << 19


def find_near_duplicate_groups(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and kept for each row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if it
    equals the row's id. Texts that are null or have no words match nothing. Duplicate input rows
    produce duplicate output rows. Rows with null ids are matched normally, but ``component_id`` is
    null only if all ids in the group are. Other columns are ignored. Empty input returns no rows.
    """
    return _assign_duplicate_groups(docs, settings).select(
        "key.doc_id",
        "n_shingles",
        col("first.doc_id").alias("component_id"),
        col("key.doc_id").eqNullSafe(col("first.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep exactly one row with the smallest id per near-duplicate group, preserving all columns.

    Texts without words are not grouped and are kept once per id.
    """
    canonical_keys = (
        _assign_duplicate_groups(docs, settings)
        .filter(col("key") == col("first"))
        .select("key")
    )
    return (
        deduplicate_by_key(docs, text_key())
        .join(canonical_keys, "key", "semi")
        .select("row.*")
    )


def _assign_duplicate_groups(
    docs: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and its group's canonical key (``first``)."""
    spark = docs.sparkSession
    texts = docs.select(text_key().alias("key"), "text")
    with ScratchSpace(spark, "text-dedup") as scratch, releasing_shuffles(spark):
        sketches = scratch.table(_compute_sketches(texts, settings))
        sets = scratch.table(_deduplicate_sets(sketches))
        clusters = connected_components(
            find_candidate_edges(sets, settings.forest, scratch), scratch
        )
        candidates = scratch.table(_get_candidate_texts(texts, sets, clusters))
        components = connected_components(
            _verify_candidates(candidates, settings, scratch), scratch
        )
        canonical = sets.select("member", "set_hash", "first")
        canonical = scratch.table(
            with_component_minimum(canonical, components, "first", scratch)
        )
        grouped = sketches.join(canonical, "set_hash", "left").select(
            "key", "n_shingles", coalesce("first.key", "key").alias("first")
        )
        return materialize(grouped, "text-groups")


def _compute_sketches(texts: DataFrame, settings: SimilaritySettings) -> DataFrame:
    shingle_size = settings.words
    seed = settings.forest.seed

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = build_shingle_sets(batch["text"], shingle_size)
            tokens = compute_minhash_tokens(sets, TOKENS, seed).ravel()
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "n_shingles": [len(shingles) for shingles in sets],
                    "set_hash": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                    "tokens": split_bytes(tokens, np.arange(len(sets) + 1) * TOKENS),
                }
            )

    return texts.mapInArrow(sketch_partition, _SKETCH_SCHEMA)


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Return one ``member`` per non-empty set, with its ``first`` row by id and its ``weight``."""
    nulls_last = struct(col("key.doc_id").isNull().alias("lacks_id"), "key")
    return (
        sketches.filter(col("n_shingles") > 0)
        .groupBy("set_hash", greatest("n_shingles", lit(_MIN_WEIGHT)).alias("weight"))
        .agg(F.min(nulls_last).alias("first"), any_value("tokens").alias("tokens"))
        .withColumns(
            {"member": monotonically_increasing_id(), "draw": xxhash64("set_hash")}
        )
    )


def _get_candidate_texts(
    texts: DataFrame, sets: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Return member, cluster, weight and text for each set in a candidate cluster."""
    candidate_keys = sets.select("first.key", "member", "weight").join(
        clusters, "member"
    )
    # Build a shuffle hash join on the narrow side to avoid sorting all texts.
    joined = texts.join(candidate_keys.hint("shuffle_hash"), "key").drop("key")
    deduplicated = deduplicate_by_key(joined, col("member")).select("row.*")
    return deduplicated.withColumnRenamed("root", "cluster")


def _verify_candidates(
    candidates: DataFrame, settings: SimilaritySettings, scratch: ScratchSpace
) -> DataFrame:
    """Return edges spanning the exact connected components of each cluster, regardless of size.

    Large clusters are split into partitions that share a few pivots. For a large group of near
    duplicates, this takes linear time and connects almost all of them to one pivot. Outliers
    (members outside the largest component) are then compared with every partition, so no edge
    between components is missed.
    """

    def count_partitions(weight: Column, member_count: Column) -> Column:
        return least(ceil(weight / settings.part_shingles), member_count)

    sizes = candidates.groupBy("cluster").agg(
        count_partitions(F.sum("weight"), count("*")).alias("parts")
    )
    n_parts = col("parts")
    n_outlier_parts = col("stray_parts")
    is_sampled = pmod(F.hash("member"), n_parts * _PIVOT_RARITY) == 0
    members = candidates.join(scratch.table(sizes), "cluster")
    members = members.withColumn(
        "is_pivot", is_sampled | (col("member") == col("cluster"))
    )
    partition_ids = when(col("is_pivot"), _all_partition_ids(n_parts)).otherwise(
        array(_own(n_parts))
    )
    local_roots = scratch.table(
        _with_local_roots(members.withColumn("part", explode(partition_ids)), settings)
    )
    edges = local_roots.selectExpr("member AS one", "root AS other")

    primary_rows = local_roots.filter((n_parts > 1) & (col("part") == _own(n_parts)))
    unresolved = scratch.table(
        primary_rows.groupBy("cluster", "root")
        .agg(F.sum("weight").alias("weight"), count("*").alias("members"))
        .groupBy("cluster")
        .agg(
            max_by("root", "weight").alias("bulk"),
            count_partitions(F.sum("weight") - F.max("weight"), F.sum("members")).alias(
                "stray_parts"
            ),
        )
        .filter(n_outlier_parts > 0)
    )
    if unresolved.isEmpty():
        return edges
    # A tile pairs one partition of the cluster with one partition of its outliers.
    member_tiles = transform(
        _all_partition_ids(n_outlier_parts), lambda i: i * n_parts + _own(n_parts)
    )
    outlier_tiles = transform(
        _all_partition_ids(n_parts), lambda i: _own(n_outlier_parts) * n_parts + i
    )
    is_outlier = col("root") != col("bulk")
    tiles = when(is_outlier, array_union(member_tiles, outlier_tiles)).otherwise(
        member_tiles
    )
    assignments = primary_rows.join(unresolved, "cluster").select(
        "member", "is_pivot", tiles.alias("part")
    )
    tiled = candidates.join(assignments, "member").withColumn("part", explode("part"))
    return edges.union(_with_local_roots(tiled, settings).select("member", "root"))


def _own(n_parts: Column) -> Column:
    return pmod(xxhash64("member"), n_parts)


def _all_partition_ids(n_parts: Column) -> Column:
    return sequence(lit(0).cast("long"), n_parts - 1)


def _with_local_roots(members: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Compare full sets within each cluster partition and replace ``text`` with a local ``root``.

    A component's root is its pivot with the most edges to other pivots, so the choice is
    consistent across partitions.
    """
    shingle_size = settings.words
    threshold = Fraction(settings.forest.threshold)
    numerator, denominator = threshold.limit_denominator().as_integer_ratio()

    def assign_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_group(split_batches(batches), "group"):
            sets = build_shingle_sets(table["text"].combine_chunks(), shingle_size)
            is_pivot = table["is_pivot"].to_numpy()
            roots = np.arange(len(sets))
            for start, end in pairwise(group_offsets(table["group"].to_numpy())):
                overlap = intersection_sizes(sets[start:end])
                pivot_mask = is_pivot[start:end]
                union = np.add.outer(overlap.diagonal(), overlap.diagonal()) - overlap
                adjacency = denominator * overlap >= numerator * union
                order = np.argsort(
                    -adjacency[pivot_mask].sum(axis=0) * pivot_mask, kind="stable"
                )
                edges = np.nonzero(np.triu(adjacency[np.ix_(order, order)], 1))
                roots[start + order] = (
                    start + order[merge_components(np.arange(end - start), *edges)]
                )
            with_roots = table.append_column("root", table["member"].take(roots))
            yield from with_roots.drop_columns("text").to_batches()

    groups = members.withColumn("group", xxhash64("cluster", "part"))
    schema = groups.drop("text").withColumn("root", col("member")).schema
    sorted_groups = repartition_by_keys(groups, "group").sortWithinPartitions(
        "group", "member"
    )
    return sorted_groups.mapInArrow(assign_roots, schema)

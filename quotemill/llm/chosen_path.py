"""Set similarity candidate generation with chosen-path trees (Christiani, Pagh and Sivertsen, 2018).

Each node samples an average of ``1 / threshold`` MinHash tokens and routes each of its sets to one
child per sampled token, keyed by the token's value. Two sets at the threshold therefore collide in
one child on average, while the collision probability of less similar sets decays exponentially.

A small node becomes a leaf, whose sketches are compared pairwise. Branching also stops when a
node's sets collide at the rate expected of similar sets, or at the maximum depth. In those cases
all its sets form one candidate group, so no pair is dropped because of node size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    sequence,
    substring,
    when,
    xxhash64,
)

from quotemill.llm.batches import group_offsets, rebatch_by_group
from quotemill.llm.components import EDGE_SCHEMA, merge_components
from quotemill.llm.shingles import TOKEN_DTYPE
from quotemill.workspace import ScratchSpace, repartition_by_keys

TOKENS = 128

# Computing node sizes requires a shuffle, so expand this many levels between counts.
LEVELS_PER_PASS = 4
_SAMPLES_PER_LEAF = 32

# Probability that a pair at the threshold has too few matching tokens to become a candidate.
_SKETCH_FALSE_NEGATIVE_RATE = 1e-5


@dataclass(frozen=True)
class ChosenPathForest:
    """Chosen-path forest parameters for a Jaccard similarity ``threshold``.

    ``recall`` is guaranteed for the worst case: a pair exactly at the threshold, in nodes that stay
    larger than ``leaf_size`` down to ``max_depth``. Recall is much higher for any other pair.
    """

    threshold: float = 0.8
    recall: float = 0.99
    leaf_size: int = 512
    max_depth: int = 12
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0.5 <= self.threshold <= 1
            and 0 < self.recall < 1 - _SKETCH_FALSE_NEGATIVE_RATE
        ):
            raise ValueError(
                f"Need a threshold of 0.5 to 1 and recall under {1 - _SKETCH_FALSE_NEGATIVE_RATE}."
            )

    def min_agreement(self) -> int:
        """Return the number of matching tokens two sets in a leaf need to be a candidate pair."""
        return int(
            np.searchsorted(
                np.cumsum(self._agreement_odds()), _SKETCH_FALSE_NEGATIVE_RATE
            )
        )

    def recall_of(self, num_trees: int, depth: int) -> float:
        """Return the recall at the threshold for ``num_trees`` independent trees of ``depth``."""
        match_rate = np.arange(TOKENS + 1) / TOKENS
        survival_prob = np.ones(TOKENS + 1)
        for _ in range(depth):
            branch_prob = match_rate * survival_prob
            survival_prob = (
                branch_prob + (1 - branch_prob) * (1 / self.threshold - 1) * branch_prob
            )
        detection_prob = self._agreement_odds() * (1 - (1 - survival_prob) ** num_trees)
        return float(detection_prob[self.min_agreement() :].sum())

    def passes(self) -> int:
        """Return the maximum number of passes that expand nodes and compute their sizes."""
        return math.ceil(self.max_depth / LEVELS_PER_PASS)

    def trees(self) -> int:
        """Return the minimum number of trees needed to reach ``recall``."""
        depth = self.passes() * LEVELS_PER_PASS
        return next(n for n in count(1) if self.recall_of(n, depth) >= self.recall)

    def _agreement_odds(self) -> np.ndarray:
        p = self.threshold
        return np.array(
            [
                math.comb(TOKENS, n) * p**n * (1 - p) ** (TOKENS - n)
                for n in range(TOKENS + 1)
            ]
        )


def find_candidate_edges(
    sets: DataFrame, forest: ChosenPathForest, scratch: ScratchSpace
) -> DataFrame:
    """Return edges that connect potentially similar sets, directly or transitively.

    ``sets`` is a materialized table of distinct sets with columns ``member``, ``draw`` (a hash of
    the set) and ``tokens`` (its MinHash sketch as bytes). A node emits fewer edges than it has sets.
    """
    tree_ids = explode(sequence(lit(1), lit(forest.trees())))
    paths = sets.select("member", "draw", "tokens", tree_ids.alias("tree")).withColumns(
        {
            "node": xxhash64(lit(forest.seed), "tree"),
            "above": lit(sets.count()).cast("long"),
        }
    )
    is_dense = col("size") >= col("above") * forest.threshold**LEVELS_PER_PASS
    leaf_dfs, edge_dfs = [], []
    for remaining_passes in reversed(range(forest.passes())):
        for _ in range(LEVELS_PER_PASS):
            paths = _expand_paths(paths, forest.threshold)
        large_nodes = scratch.table(_find_large_nodes(paths, forest.leaf_size))
        leaf_dfs.append(
            paths.join(large_nodes, "node", "anti").select("node", "member")
        )
        if large_nodes.isEmpty():
            break
        large_node_paths = scratch.table(paths.join(large_nodes, "node"))
        is_terminal = is_dense | lit(remaining_passes == 0)
        edge_dfs.append(large_node_paths.filter(is_terminal).select("member", "first"))
        paths = (
            large_node_paths.filter(~is_terminal)
            .withColumn("above", col("size"))
            .drop("size", "first")
        )
    node_size = F.count("*").over(Window.partitionBy("node"))
    leaf_members = (
        reduce(DataFrame.union, leaf_dfs)
        .withColumn("size", node_size)
        .filter("size > 1")
    )
    leaf_members = leaf_members.drop("size").join(
        sets.select("member", "tokens"), "member"
    )
    return reduce(
        DataFrame.union,
        edge_dfs,
        _find_leaf_edges(leaf_members, forest.min_agreement()),
    )


def _find_large_nodes(paths: DataFrame, leaf_size: int) -> DataFrame:
    """Return nodes with an estimated ``size`` over ``leaf_size`` and their ``first`` sampled member.

    Sizes are estimated from a sample to avoid shuffling all paths. This is safe because size only
    determines the strategy used for a node, and every strategy covers all of its sets.
    """
    sample_interval = max(leaf_size // _SAMPLES_PER_LEAF, 1)
    return (
        paths.filter(pmod("draw", lit(sample_interval)) == 0)
        .groupBy("node")
        .agg(
            (F.count("*") * sample_interval).alias("size"),
            F.min("member").alias("first"),
        )
        .filter(col("size") > leaf_size)
    )


def _expand_paths(paths: DataFrame, threshold: float) -> DataFrame:
    """Expand paths by one tree level. Each node branches on either one or two tokens."""
    node, choice = col("node"), col("choice")
    has_second_token = pmod(xxhash64(node), lit(1 << 30)) < (1 / threshold - 1) * (
        1 << 30
    )
    token_idx = pmod(xxhash64(node, choice), lit(TOKENS)).cast("int")
    token = substring(
        "tokens", token_idx * TOKEN_DTYPE.itemsize + 1, TOKEN_DTYPE.itemsize
    )
    return paths.withColumn(
        "choice", explode(when(has_second_token, lit([0, 1])).otherwise(lit([0])))
    ).withColumn("node", xxhash64(node, choice, token))


def _find_leaf_edges(leaf_members: DataFrame, min_matches: int) -> DataFrame:
    def compare_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_group(batches, "node"):
            members, member_idx = np.unique(
                table["member"].to_numpy(), return_inverse=True
            )
            sketches = np.frombuffer(b"".join(table["tokens"].to_pylist()), TOKEN_DTYPE)
            sketches = sketches.reshape(-1, TOKENS)
            boundaries = group_offsets(table["node"].to_numpy())
            leaf_end = np.repeat(boundaries[1:], np.diff(boundaries))
            labels = np.arange(len(members))
            active = np.arange(len(member_idx))
            offset = 1
            # Vectorized over all leaves: compare rows that are ``offset`` apart in the same leaf.
            while len(active := active[active + offset < leaf_end[active]]):
                unmerged = active[
                    labels[member_idx[active]] != labels[member_idx[active + offset]]
                ]
                match_counts = (sketches[unmerged] == sketches[unmerged + offset]).sum(
                    1, dtype=np.uint8
                )
                matched = unmerged[match_counts >= min_matches]
                labels = merge_components(
                    labels, member_idx[matched], member_idx[matched + offset]
                )
                offset += 1
            non_roots = np.flatnonzero(labels != np.arange(len(labels)))
            yield pa.record_batch(
                {"one": members[non_roots], "other": members[labels[non_roots]]}
            )

    return (
        repartition_by_keys(leaf_members, "node")
        .sortWithinPartitions("node")
        .mapInArrow(compare_sketches, EDGE_SCHEMA)
    )

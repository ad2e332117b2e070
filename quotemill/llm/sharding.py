"""Assign rows to shards by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child gets an exponentially distributed score from a hash of the row key and
its name, divided by its weight. The lowest score is selected (the straw buckets of Weil et al.,
"CRUSH", 2006). Each child therefore receives rows in proportion to its weight. Because scores are
independent of siblings, rows move only into or out of subtrees whose weight has changed.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    col,
    from_json,
    get,
    lit,
    log,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from quotemill.llm.ordering import with_exclusive_running_sum

_CHILDREN_SCHEMA = "array<array<struct<name: string, weight: double, target: int>>>"
_HIERARCHY_DEPTH = 3
_MANTISSA_BITS = 52


@dataclass(frozen=True)
class Shard:
    """A leaf of the shard hierarchy. A weight of zero drains the shard."""

    region: str
    rack: str
    number: int
    weight: float = 1.0


def build_uniform_layout(
    num_shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
) -> list[Shard]:
    """Build equally weighted shards, numbered from 0, filling racks and regions in order.

    Adding a shard in a new region moves rows only to that shard. Adding one to an existing region
    increases the region's weight, so its other shards also exchange some rows with other regions.
    """
    rack_ids = [shard_id // shards_per_rack for shard_id in range(num_shards)]
    return [
        Shard(f"region-{rack_id // racks_per_region}", f"rack-{rack_id}", shard_id)
        for shard_id, rack_id in enumerate(rack_ids)
    ]


def shard_for_key(key: Column, layout: Sequence[Shard], seed: int = 0) -> Column:
    """Return the shard number for ``key``.

    The result depends only on the key's string value, the layout and the seed. Equal keys map to
    the same shard, as do all nulls.
    """
    children = from_json(lit(json.dumps(_children_by_node(layout))), _CHILDREN_SCHEMA)
    key_hash = xxhash64(lit(seed), key.cast("string"))

    def score_child(child: Column) -> Column:
        bits = shiftrightunsigned(
            xxhash64(key_hash, child["name"]), 64 - _MANTISSA_BITS
        )
        uniform = (bits + 0.5) / 2.0**_MANTISSA_BITS
        score = -log(uniform) / child["weight"]
        return struct(score.alias("wait"), child["target"].alias("target"))

    node = lit(0)
    for _ in range(_HIERARCHY_DEPTH):
        node = array_min(transform(get(children, node), score_child))["target"]
    return node


def assign_shards(
    df: DataFrame, key: str, layout: Sequence[Shard], seed: int = 0
) -> DataFrame:
    """Add ``shard`` and ``slot``, the zero-based row number within the shard ordered by ``key``.

    All rows are kept: null keys sort first, and duplicate keys get consecutive slots. Existing
    ``shard`` and ``slot`` columns are overwritten. Empty input gives empty output.
    """
    sharded_df = df.drop("shard", "slot").select(
        struct("*").alias("row"),
        col(key).alias("key"),
        shard_for_key(col(key), layout, seed).alias("shard"),
    )
    numbered_df = with_exclusive_running_sum(
        sharded_df, "slot", lit(1), ["shard"], ["key"]
    )
    return numbered_df.select("row.*", "shard", "slot")


def write_shards(
    df: DataFrame, key: str, layout: Sequence[Shard], path: str, seed: int = 0
) -> None:
    """Write ``df`` as Parquet to the new directory ``path``, partitioned by ``shard``."""
    sharded_df = df.withColumn("shard", shard_for_key(col(key), layout, seed))
    # Unlike a repartition by shard, a rebalance splits a large shard over many tasks.
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def _children_by_node(layout: Sequence[Shard]) -> list[list[dict]]:
    """Return each internal node's children, root first. A target is a node index or shard number."""
    if len({shard.number for shard in layout}) < len(layout):
        raise ValueError("Shard numbers must be distinct.")
    if not all(0 <= shard.weight < math.inf for shard in layout):
        raise ValueError("Shard weights must be finite and not negative.")
    weights = defaultdict(list)
    for shard in layout:
        if shard.weight > 0:
            for depth in range(_HIERARCHY_DEPTH + 1):
                weights[(shard.region, shard.rack, shard.number)[:depth]].append(
                    shard.weight
                )
    if not weights:
        raise ValueError("At least one shard must have a positive weight.")
    node_indices = {
        path: i
        for i, path in enumerate(p for p in weights if len(p) < _HIERARCHY_DEPTH)
    }
    children = [[] for _ in node_indices]
    for path, leaf_weights in weights.items():
        if path:
            child = {"name": json.dumps(path), "weight": math.fsum(leaf_weights)}
            children[node_indices[path[:-1]]].append(
                child | {"target": node_indices.get(path, path[-1])}
            )
    return children

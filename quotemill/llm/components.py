"""Connected components, computed in memory within a task or distributed on Spark."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from quotemill.workspace import ScratchSpace

EDGE_SCHEMA = "one bigint, other bigint"
EDGE_BATCH_SIZE = 1_000_000


def merge_components(
    labels: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return ``labels`` after adding edges. A vertex's label is its component's smallest index."""
    while (is_unmerged := labels[src] != labels[dst]).any():
        src = labels[src[is_unmerged]]
        dst = labels[dst[is_unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
    return labels


def connected_components(
    input_edges: DataFrame, scratch: ScratchSpace, links_at_once: int = EDGE_BATCH_SIZE
) -> DataFrame:
    """Return each connected ``member`` with the smallest id in its component as ``root``.

    Each task first reduces its partition of the edges to stars. Large-star and small-star steps then
    alternate until every component is a single star (Kiveris et al., 2014). They never increase the
    edge count, converge in roughly log(component size) iterations, and use only aggregations and
    plain joins, where Spark can split the skewed partitions of high-degree vertices.
    """
    src, dst, member, root = map(col, ("one", "other", "member", "root"))
    edges = input_edges.filter(src != dst).select(greatest(src, dst), least(src, dst))
    edges = scratch.table(edges.toDF("high", "low").hint("rebalance", "low"))
    coalesced_edges = edges.coalesce(edges.count() // links_at_once + 1)
    edges = coalesced_edges.mapInArrow(
        lambda batches: _reduce_to_stars(batches, links_at_once), edges.schema
    )
    steps = cycle([_large_star, _small_star])
    while True:
        edges = scratch.table(edges.toDF("high", "low"))
        symmetric_edges = edges.union(edges.select("low", "high")).toDF(
            "member", "other"
        )
        min_neighbours = scratch.table(
            symmetric_edges.groupBy(member).agg(
                least(F.min(dst), member).alias("root"), F.max(dst).alias("largest")
            )
        )
        if min_neighbours.filter((root < member) & (root < col("largest"))).isEmpty():
            return min_neighbours.drop("largest")
        edges = next(steps)(edges, min_neighbours)


def _reduce_to_stars(
    batches: Iterator[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Connect each vertex to its component minimum within batches of about ``batch_size`` edges."""

    def build_stars(pending: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = [
            batch[column].to_numpy() for column in ("high", "low") for batch in pending
        ]
        members, member_idx = np.unique(np.concatenate(endpoints), return_inverse=True)
        roots = members[
            merge_components(np.arange(len(members)), *member_idx.reshape(2, -1))
        ]
        return pa.record_batch({"high": members, "low": roots}).filter(roots != members)

    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= batch_size:
            yield build_stars(pending)
            pending = []
    if pending:
        yield build_stars(pending)


def _large_star(edges: DataFrame, smallest: DataFrame) -> DataFrame:
    """Connect each vertex's larger neighbours to the minimum of its neighbourhood."""
    return edges.join(smallest, col("low") == col("member")).select("high", "root")


def _small_star(edges: DataFrame, smallest: DataFrame) -> DataFrame:
    """Connect each vertex and its smaller neighbours to the minimum of its neighbourhood."""
    src = when(col("low") == col("root"), col("high")).otherwise(col("low"))
    return edges.join(smallest, col("high") == col("member")).select(src, "root")


def with_component_minimum(
    members: DataFrame, components: DataFrame, column: str, scratch: ScratchSpace
) -> DataFrame:
    """Return ``members`` with ``column`` replaced by its minimum within each component."""
    labelled_df = members.join(components, "member", "left")
    labelled_df = scratch.table(
        labelled_df.withColumn("root", coalesce("root", "member"))
    )
    minima_df = scratch.table(
        labelled_df.groupBy("root").agg(F.min(column).alias(column))
    )
    return labelled_df.drop(column).join(minima_df, "root").select(*members.columns)

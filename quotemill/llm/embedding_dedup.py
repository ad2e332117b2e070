"""Near-duplicate embedding detection using an exact similarity join over cover trees.

Identical vectors are deduplicated first. The top nodes of a cover tree built on a sample then
partition the rest into cells, and each cell is split into bounded blocks by distance from its
centre. Cell pairs, then block pairs, are pruned using covering radii computed over all rows. For
each remaining block pair, a task builds the cover trees and runs a dual-tree traversal. It returns
match counts and a spanning forest, never the individual pairs.

Pruning effectiveness depends on the data. Uniformly distributed high-dimensional vectors are nearly
equidistant, in which case the cost is quadratic in the number of vectors, as for any metric tree.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from quotemill.llm.batches import sizes_to_offsets
from quotemill.llm.components import (
    connected_components,
    merge_components,
    with_component_minimum,
)
from quotemill.llm.cover_tree import (
    TOLERANCE,
    CoverTree,
    cosine_to_angle,
    find_similar_node_pairs,
)
from quotemill.llm.ordering import with_exclusive_running_sum
from quotemill.llm.sampling import sample_distinct
from quotemill.llm.vectors import (
    has_valid_embedding,
    normalise_vectors,
    infer_dimension,
)
from quotemill.workspace import (
    ScratchSpace,
    materialize,
    releasing_shuffles,
    create_small_df,
    repartition_by_keys,
)

MIN_COSINE = 0.95
BLOCK_ROWS = 16384

# Sample size for choosing cell centres. The centres affect performance, not the result.
SAMPLE_ROWS = 2048
MAX_CELLS = 1024

_MATCH_SCHEMA = "member bigint, links bigint, root bigint"


def find_near_duplicate_vectors(
    df: DataFrame, min_cosine: float = MIN_COSINE, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return vec_id, n_links, component_id and kept for each row of ``df`` (vec_id, embedding).

    ``n_links`` counts the other rows with a cosine similarity of at least ``min_cosine``.
    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if
    that is the row's own id. Vectors that are null, zero, non-finite or not of the inferred
    dimension match nothing. Duplicate rows match each other. Rows with a null id match normally,
    but ``component_id`` is null only if every id in the component is. Other columns are ignored,
    and empty input produces empty output.
    """
    spark = df.sparkSession
    df = df.select(col("vec_id").cast("long"), "embedding")
    dimension, usable = infer_dimension(df)
    hashes = [xxhash64(lit(salt), "embedding").alias(salt) for salt in ("high", "low")]
    df = df.withColumn(
        "fingerprint", when(has_valid_embedding(dimension), struct(*hashes))
    )
    with ScratchSpace(spark, "vector-dedup") as scratch, releasing_shuffles(spark):
        distinct_df = scratch.table(
            df.filter(col("fingerprint").isNotNull())
            .groupBy("fingerprint")
            .agg(
                any_value("embedding").alias("embedding"),
                count("*").alias("copies"),
                F.min("vec_id").alias("first"),
            )
            .withColumn("member", monotonically_increasing_id())
        )
        matches_df = create_small_df(spark, [], _MATCH_SCHEMA)
        if usable:
            matches_df = scratch.table(
                _compare_blocks(distinct_df, min_cosine, block_rows, scratch)
            )
        components_df = connected_components(
            matches_df.selectExpr("member one", "root other"), scratch
        )
        link_counts_df = matches_df.groupBy("member").agg(F.sum("links").alias("links"))
        distinct_df = with_component_minimum(
            distinct_df.drop("embedding"), components_df, "first", scratch
        )
        distinct_df = scratch.table(distinct_df.join(link_counts_df, "member", "left"))
        component_id = coalesce("first", "vec_id")
        groups_df = df.join(distinct_df, "fingerprint", "left").select(
            "vec_id",
            (zeroifnull("links") + zeroifnull(col("copies") - 1)).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("vec_id")).alias("kept"),
        )
        return materialize(groups_df, "vector-groups")


def _compare_blocks(
    distinct_df: DataFrame, min_cosine: float, block_rows: int, scratch: ScratchSpace
) -> DataFrame:
    """Return each matched member's link count and smallest connected member, per block pair."""
    centres = _select_cell_centres(
        distinct_df, min(math.ceil(distinct_df.count() / block_rows), MAX_CELLS)
    )
    assigned_df = scratch.table(
        _assign_cells(distinct_df.select("member", "copies", "embedding"), centres)
    )
    ranked_df = with_exclusive_running_sum(
        assigned_df, "rank", lit(1), ["cell"], ["distance", "member"]
    )
    block_id = floor(col("rank") / block_rows) * MAX_CELLS + col("cell")
    members_df = scratch.table(ranked_df.withColumn("block", block_id))
    pairs_df = scratch.table(
        _find_candidate_block_pairs(
            members_df, centres, float(cosine_to_angle(min_cosine))
        )
    )
    pair_blocks_df = pairs_df.withColumn(
        "block", explode(array_distinct(array("one", "other")))
    )

    def compare_pair(pair: pa.Table) -> pa.Table:
        return _compare_block_pair(pair, min_cosine)

    joined_df = members_df.select("block", "member", "copies", "embedding").join(
        pair_blocks_df, "block"
    )
    grouped_by_pair = repartition_by_keys(joined_df, "one", "other").groupBy(
        "one", "other"
    )
    return grouped_by_pair.applyInArrow(compare_pair, _MATCH_SCHEMA)


def _select_cell_centres(distinct_df: DataFrame, num_cells: int) -> np.ndarray:
    sample = sample_distinct(distinct_df, "embedding", SAMPLE_ROWS, 0).toArrow()
    tree = CoverTree(normalise_vectors(sample["embedding"]))
    return tree.points[list(dict.fromkeys(tree.centre.tolist()))[:num_cells]]


def _assign_cells(members_df: DataFrame, centres: np.ndarray) -> DataFrame:
    def assign_nearest_centre(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cosines = normalise_vectors(batch["embedding"]) @ centres.T
            with_cell = batch.append_column("cell", pa.array(cosines.argmax(axis=1)))
            yield with_cell.append_column(
                "distance", pa.array(cosine_to_angle(cosines.max(axis=1)))
            )

    input_schema = ", ".join(map(" ".join, members_df.dtypes))
    return members_df.mapInArrow(
        assign_nearest_centre, f"{input_schema}, cell bigint, distance double"
    )


def _find_candidate_block_pairs(
    members_df: DataFrame, centres: np.ndarray, max_angle: float
) -> DataFrame:
    """Return the block pairs (``one <= other``) whose covering radii allow a match."""
    radii = np.zeros(len(centres))
    for cell, radius in members_df.groupBy("cell").agg(F.max("distance")).collect():
        radii[cell] = radius
    centre_angles = cosine_to_angle(centres @ centres.T)
    left_cells, right_cells = np.nonzero(
        centre_angles - np.add.outer(radii, radii) <= max_angle + TOLERANCE
    )
    cell_pairs = pa.table(
        {
            "one_cell": left_cells,
            "other_cell": right_cells,
            "gap": centre_angles[left_cells, right_cells],
        }
    )
    block_bounds_df = members_df.groupBy("block", "cell").agg(
        F.min("distance"), F.max("distance")
    )
    pairs_df = members_df.sparkSession.createDataFrame(cell_pairs)
    for side in ("one", "other"):
        column_names = (side, f"{side}_cell", f"{side}_inner", f"{side}_outer")
        pairs_df = pairs_df.join(block_bounds_df.toDF(*column_names), f"{side}_cell")
    lower_bound = expr(
        "greatest(gap - one_outer - other_outer,"
        " one_inner - gap - other_outer, other_inner - gap - one_outer)"
    )
    is_candidate = (col("one") <= col("other")) & (lower_bound <= max_angle + TOLERANCE)
    return pairs_df.filter(is_candidate).select("one", "other")


def _compare_block_pair(pair: pa.Table, min_cosine: float) -> pa.Table:
    """Run a similarity join between the two blocks in ``pair``, or a self-join if it has only one."""
    blocks = [
        pair.filter(pc.equal(pair["block"], block_id))
        for block_id in pair["block"].unique()
    ]
    trees = [CoverTree(normalise_vectors(block["embedding"])) for block in blocks]
    left, right = trees[0], trees[-1]
    # In tree order each node is a contiguous row range, so range updates use difference arrays.
    rows = pa.concat_tables(
        block.select(["member", "copies"]).take(tree.order)
        for block, tree in zip(blocks, trees, strict=True)
    )
    right_offset = len(rows) - len(right.order)
    copies = rows["copies"].to_numpy()
    copies_prefix_sum = sizes_to_offsets(copies)
    link_deltas, chain_deltas = np.zeros((2, len(rows) + 1), np.int64)
    labels = np.arange(len(rows))
    for left_nodes, right_nodes in find_similar_node_pairs(left, right, min_cosine):
        ranges = [
            (left.start[left_nodes], left.end[left_nodes]),
            (
                right.start[right_nodes] + right_offset,
                right.end[right_nodes] + right_offset,
            ),
        ]
        # A self-join yields each node pair in both orders, so count only the first side.
        for (start, end), (other_start, other_end) in [ranges, ranges[::-1]][
            : len(trees)
        ]:
            match_counts = copies_prefix_sum[other_end] - copies_prefix_sum[other_start]
            np.add.at(link_deltas, start, match_counts)
            np.subtract.at(link_deltas, end, match_counts)
            np.add.at(chain_deltas, start, 1)
            np.subtract.at(chain_deltas, end - 1, 1)
        labels = merge_components(labels, ranges[0][0], ranges[1][0])
    connected_to_next = np.flatnonzero(np.cumsum(chain_deltas))
    labels = merge_components(labels, connected_to_next, connected_to_next + 1)
    link_counts = np.cumsum(link_deltas[:-1]) - (copies if left is right else 0)
    members = rows["member"].to_numpy()
    roots = members.copy()
    np.minimum.at(roots, labels, members)
    return pa.table(
        {"member": members, "links": link_counts, "root": roots[labels]}
    ).filter(link_counts > 0)

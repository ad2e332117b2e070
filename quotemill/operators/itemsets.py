"""Frequent itemset mining over baskets with any number of distinct items.

Uses Apriori with distributed counting: each task counts all candidates in its own partition of
baskets, and only the counts are shuffled. Unlike FP-growth, which sends all baskets containing an
item to one task, this avoids skew even when an item appears in a third of all baskets.

Candidates too numerous to send to every task stay in a table and are counted block by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import reduce
from itertools import combinations, groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, explode, expr, size

from quotemill.kernels.bitmaps import count_candidates
from quotemill.settings import MIN_SUPPORT
from quotemill.workspace import (
    ScratchSpace,
    materialize,
    releasing_shuffles,
    create_small_df,
    repartition_by_keys,
)

# Maximum number of candidates held in memory, or counted by one task, at a time.
MAX_CANDIDATES = 200_000

# A pass with fewer candidates than this also counts their candidate supersets.
_TARGET_CANDIDATES_PER_PASS = 2_000

# All subsets of a frequent itemset are frequent, so a larger one yields over a trillion rows.
_MAX_ENUMERABLE_ITEMS = 40

_BASKET_BATCH_SIZE = 10_000

_COUNT_SCHEMA = "items array<string>, freq bigint"
_ITEMSET_SCHEMA = f"{_COUNT_SCHEMA}, baskets bigint"

ItemSet = tuple[str, ...]


def clean_tags(tags_col: str) -> Column:
    """Deduplicate a tag array and drop tags that are null, empty or contain the separator '|'."""
    valid_tags = f"filter({tags_col}, tag -> tag != '' AND NOT contains(tag, '|'))"
    return expr(f"coalesce(array_distinct({valid_tags}), array())")


def build_tag_baskets(day_tags: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per basket with ``basket_id``, ``items`` and any ``extra_cols``."""
    deduplicated = day_tags.select("basket_id", "tag_list", *extra_cols).dropDuplicates(
        ["basket_id"]
    )
    return deduplicated.select(
        "basket_id", clean_tags("tag_list").alias("items"), *extra_cols
    )


def min_support_count(num_baskets: int, min_support: Fraction = MIN_SUPPORT) -> int:
    """Return the minimum number of baskets that must contain an itemset for it to be frequent."""
    return max(math.ceil(min_support * num_baskets), 1)


def find_frequent_itemsets(
    baskets: DataFrame,
    min_support: Fraction = MIN_SUPPORT,
    max_candidates: int = MAX_CANDIDATES,
) -> DataFrame:
    """Find all non-empty itemsets that meet ``min_support``. Empty baskets count in the total.

    ``baskets`` must have an ``items`` column of distinct strings. The result contains the sorted
    ``items``, their ``freq``, and the total number of ``baskets``.
    """
    baskets = materialize(baskets.select("items"), "baskets")
    num_baskets = baskets.count()
    min_freq = min_support_count(num_baskets, min_support)
    frequent = _apriori(baskets, min_freq, max_candidates)
    if frequent is None:
        _require_enumerable(baskets, min_freq)
        return _distributed_apriori(baskets, num_baskets, min_freq, max_candidates)
    rows = [(items, freq, num_baskets) for items, freq in sorted(frequent.items())]
    return create_small_df(baskets.sparkSession, rows, _ITEMSET_SCHEMA)


def _count_items(baskets: DataFrame) -> DataFrame:
    items = baskets.select(explode("items").alias("item"))
    return items.groupBy("item").agg(count("*").alias("freq"))


def _apriori(
    baskets: DataFrame, min_freq: int, max_candidates: int
) -> dict[ItemSet, int] | None:
    """Return frequent itemsets and their counts, or ``None`` if ``max_candidates`` is exceeded."""
    is_frequent = f"freq >= {min_freq}"
    singletons = _count_items(baskets).filter(is_frequent)
    frequent = {(item,): freq for item, freq in singletons.take(max_candidates + 1)}
    level = sorted(frequent)
    while candidates := _plan_next_pass(level, max_candidates):
        if len(frequent) + len(candidates) > max_candidates:
            return None
        for itemset, freq in (
            count_itemsets(baskets, candidates).filter(is_frequent).collect()
        ):
            frequent[tuple(itemset)] = freq
        level = sorted(
            itemset for itemset in frequent if len(itemset) == len(candidates[-1])
        )
    return frequent


def _generate_candidates(level: Sequence[ItemSet]) -> Iterator[ItemSet]:
    """Yield the (k+1)-itemsets whose k-subsets are all in ``level``, which must be sorted."""
    level_itemsets = set(level)
    for _, prefix_group in groupby(level, key=lambda itemset: itemset[:-1]):
        for left, right in combinations(prefix_group, 2):
            candidate = left + right[-1:]
            if level_itemsets.issuperset(combinations(candidate, len(left))):
                yield candidate


def _plan_next_pass(level: Sequence[ItemSet], max_candidates: int) -> list[ItemSet]:
    """Return the next level's candidates, plus later levels that fit the per-pass target."""
    candidates = level = list(islice(_generate_candidates(level), max_candidates + 1))
    while level := list(
        islice(_generate_candidates(level), _TARGET_CANDIDATES_PER_PASS)
    ):
        if len(candidates) + len(level) > _TARGET_CANDIDATES_PER_PASS:
            break
        candidates = candidates + level
    return candidates


def count_itemsets(baskets: DataFrame, candidates: Sequence[ItemSet]) -> DataFrame:
    """Count candidates in one pass, returning ``items`` and ``freq`` for those that occur.

    The candidates are sent to every task, so pass no more than ``MAX_CANDIDATES``.
    """
    vocabulary = sorted({item for candidate in candidates for item in candidate})
    item_to_index = {item: index for index, item in enumerate(vocabulary)}
    sizes = np.array([len(candidate) for candidate in candidates], np.int32)
    # Repeating an item does not change a set, so all candidates can be padded to the same width.
    width = sizes.max()
    padded = np.array(
        [np.resize([item_to_index[item] for item in c], width) for c in candidates]
    )

    def count_partition(batches):
        totals = np.zeros(len(padded), np.int64)
        for batch in batches:
            totals += count_candidates(batch["items"], pa.array(vocabulary), padded)
        matched = np.flatnonzero(totals)
        items = [
            [vocabulary[index] for index in padded[c, : sizes[c]]] for c in matched
        ]
        items_array = pa.array(items, pa.list_(pa.string()))
        yield pa.record_batch({"items": items_array, "freq": totals[matched]})

    counts = baskets.select("items").mapInArrow(count_partition, _COUNT_SCHEMA)
    return counts.groupBy("items").agg(F.sum("freq").alias("freq"))


def count_itemset_table(baskets: DataFrame, candidates: DataFrame) -> DataFrame:
    """Like ``count_itemsets``, for any number of equal-length candidates in an ``items`` column."""
    if not (num_candidates := candidates.count()) or not (
        num_baskets := baskets.count()
    ):
        return create_small_df(baskets.sparkSession, [], _COUNT_SCHEMA)
    block_counts = math.ceil(num_candidates / MAX_CANDIDATES), math.ceil(
        num_baskets / MAX_CANDIDATES
    )
    return _count_in_blocks(candidates, baskets, *block_counts)


def _require_enumerable(baskets: DataFrame, min_freq: int) -> None:
    """Fail fast if the largest baskets share enough items for mining to exhaust the cluster."""
    cumulative_count = F.sum("count").over(Window.orderBy(desc("size")))
    min_size, num_large_baskets = (
        baskets.groupBy(size("items").alias("size"))
        .count()
        .select("size", cumulative_count.alias("holders"))
        .filter(f"holders >= {min_freq}")
        .agg(F.max("size"), F.min("holders"))
        .first()
    )
    items = baskets.filter(f"size(items) >= {min_size}").select(
        explode("items").alias("item")
    )
    num_shared = (
        items.groupBy("item").count().filter(f"count = {num_large_baskets}").count()
    )
    if num_shared > _MAX_ENUMERABLE_ITEMS:
        raise ValueError(
            f"{num_large_baskets} baskets share {num_shared} items, which makes 2**{num_shared} frequent sets."
            " Raise min_support, or leave those baskets out."
        )


def _distributed_apriori(
    baskets: DataFrame, num_baskets: int, min_freq: int, block_size: int
) -> DataFrame:
    """Run Apriori with each level in a table, counting in blocks of about ``block_size`` rows."""
    spark = baskets.sparkSession
    is_frequent = f"freq >= {min_freq}"
    singletons = _count_items(baskets).selectExpr("array(item) AS items", "freq")
    with ScratchSpace(spark, "itemsets") as scratch, releasing_shuffles(spark):
        levels = [scratch.table(singletons.filter(is_frequent))]
        while num_candidates := (
            candidates := scratch.table(_generate_candidate_table(levels[-1]))
        ).count():
            block_counts = math.ceil(num_candidates / block_size), math.ceil(
                num_baskets / block_size
            )
            counts = _count_in_blocks(candidates, baskets, *block_counts)
            levels.append(scratch.table(counts.filter(is_frequent)))
        frequent = reduce(DataFrame.union, levels).selectExpr(
            "*", f"{num_baskets}L AS baskets"
        )
        return materialize(frequent, "itemsets")


def _generate_candidate_table(level: DataFrame) -> DataFrame:
    """Like ``_generate_candidates``, for a table. Prefixes have at most one row per frequent item."""
    prefixed = level.selectExpr(
        "slice(items, 1, size(items) - 1) AS stem", "element_at(items, -1)"
    )
    subsets = "explode(transform(items, item -> array_remove(items, item))) AS subset"
    return (
        repartition_by_keys(prefixed.toDF("stem", "one"), "stem")
        .join(prefixed.toDF("stem", "other"), "stem")
        .filter("one < other")
        .selectExpr("concat(stem, array(one, other)) AS items")
        .selectExpr("items", subsets)
        .join(level.selectExpr("items AS subset"), "subset", "left_semi")
        .groupBy("items")
        .count()
        .filter("count = size(items)")
        .select("items")
    )


def _count_in_blocks(
    candidates: DataFrame,
    baskets: DataFrame,
    num_candidate_blocks: int,
    num_basket_blocks: int,
) -> DataFrame:
    """Like ``count_itemsets``, for a table of equal-length candidates counted block by block.

    Baskets are assigned to blocks by row position, so hot items and duplicates cause no skew.
    """

    def count_block(candidate_block: pa.Table, basket_block: pa.Table) -> pa.Table:
        totals = np.zeros(len(candidate_block), np.int64)
        if len(candidate_block):
            items = (
                candidate_block["items"].combine_chunks().flatten().dictionary_encode()
            )
            item_indices = items.indices.to_numpy().reshape(len(candidate_block), -1)
            for batch in basket_block.to_batches(_BASKET_BATCH_SIZE):
                totals += count_candidates(
                    batch["items"], items.dictionary, item_indices
                )
        return pa.table({"items": candidate_block["items"], "freq": totals}).filter(
            totals > 0
        )

    candidate_blocks = candidates.selectExpr(
        "items",
        f"pmod(xxhash64(items), {num_candidate_blocks}) AS set_block",
        f"explode(sequence(0L, {num_basket_blocks - 1}L)) AS basket_block",
    )
    basket_blocks = baskets.selectExpr(
        "items", "monotonically_increasing_id() AS position"
    ).selectExpr(
        "items",
        f"explode(sequence(0L, {num_candidate_blocks - 1}L)) AS set_block",
        f"pmod(xxhash64(position), {num_basket_blocks}) AS basket_block",
    )
    block_keys = ("set_block", "basket_block")
    candidate_blocks, basket_blocks = (
        repartition_by_keys(df, *block_keys).groupBy(*block_keys)
        for df in (candidate_blocks, basket_blocks)
    )
    counts = candidate_blocks.cogroup(basket_blocks).applyInArrow(
        count_block, _COUNT_SCHEMA
    )
    return counts.groupBy("items").agg(F.sum("freq").alias("freq"))


def sample_size(max_error: float, failure_probability: float) -> int:
    """Return the number of baskets needed to estimate one itemset's support within ``max_error``
    with probability at least ``1 - failure_probability`` (Hoeffding's inequality)."""
    return math.ceil(math.log(2 / failure_probability) / (2 * max_error**2))

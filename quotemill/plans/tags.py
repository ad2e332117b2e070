"""Frequent itemset and association rule mining on the tags that desks assign to trading days."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import approx_count_distinct, collect_set, explode, expr

from quotemill.functions.rule_measures import is_strong, measures, rule_text
from quotemill.functions.series import DAY_KEY
from quotemill.operators.flags import flag_items
from quotemill.operators.itemsets import (
    clean_tags,
    find_frequent_itemsets,
    min_support_count,
    sample_size,
    build_tag_baskets,
)
from quotemill.operators.rules import all_rules, counted_rules, top_rules
from quotemill.plans.conditions import SIDES, flagged_days
from quotemill.settings import MIN_CONFIDENCE, MIN_SUPPORT
from quotemill.sources.tables import read_table
from quotemill.workspace import materialize

__all__ = [
    "tag_itemsets",
    "approx_tag_itemsets",
    "tag_rules",
    "top_rules_text",
    "flag_and_tag_rules",
]

_ITEMSET_EXPRS = ("array_join(items, '|') AS itemset", "size(items) AS item_count")


def _read_day_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "day_tags", "basket_id", "tag_list")


def _mine_strong_rules(
    day_tags: DataFrame,
    min_support: Fraction = MIN_SUPPORT,
    min_confidence: Fraction = MIN_CONFIDENCE,
) -> DataFrame:
    itemsets = find_frequent_itemsets(build_tag_baskets(day_tags), min_support)
    return all_rules(itemsets).filter(is_strong(min_support, min_confidence))


def tag_itemsets(
    spark: SparkSession, data_dir: str, min_support: Fraction = MIN_SUPPORT
) -> DataFrame:
    """Return all tag itemsets, of any size, that meet ``min_support`` (5% by default)."""
    itemsets = find_frequent_itemsets(
        build_tag_baskets(_read_day_tags(spark, data_dir)), min_support
    )
    return itemsets.selectExpr(*_ITEMSET_EXPRS, "freq", "freq / baskets AS support")


def approx_tag_itemsets(
    spark: SparkSession,
    data_dir: str,
    max_error: float = 0.01,
    failure_prob: float = 1e-9,
) -> DataFrame:
    """Estimate frequent tag itemsets from a sample whose size is independent of the table size.

    A support estimate is off by more than ``max_error`` with probability at most ``failure_prob``.
    Baskets are sampled by a hash of their ID, so the sample is deterministic and duplicated
    baskets are no more likely to be selected. Only the sample is shuffled. A table smaller than
    the sample size is mined in full.
    """
    day_tags = _read_day_tags(spark, data_dir)
    [approx_basket_count] = day_tags.agg(approx_count_distinct("basket_id")).first()
    # The approximate count has a 5% standard error, so oversample to reach the required size.
    sample_fraction = (
        1.25 * sample_size(max_error, failure_prob) / max(approx_basket_count, 1)
    )
    sampled_tags = day_tags.filter(
        f"xxhash64(basket_id) / pow(2, 64) + 0.5 <= {sample_fraction!r}D"
    )
    return find_frequent_itemsets(build_tag_baskets(sampled_tags)).selectExpr(
        *_ITEMSET_EXPRS, "freq / baskets AS est_support"
    )


def tag_rules(
    spark: SparkSession,
    data_dir: str,
    min_support: Fraction = MIN_SUPPORT,
    min_confidence: Fraction = MIN_CONFIDENCE,
) -> DataFrame:
    """Return all strong tag rules, with any number of tags per side and all twelve measures."""
    rules = _mine_strong_rules(
        _read_day_tags(spark, data_dir), min_support, min_confidence
    )
    return rules.select(*SIDES, *measures())


def top_rules_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten tag rules by confidence, formatted as human-readable text."""
    return top_rules(_mine_strong_rules(_read_day_tags(spark, data_dir))).select(
        "rule_rank", rule_text()
    )


def _build_tagged_day_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one basket of tags and condition flags per tagged model day.

    Flags are prefixed with '|' to distinguish them from tags, which never contain that character.
    """
    day_tags = read_table(spark, data_dir, "day_tags", *DAY_KEY, "tag_list")
    day_flags = flagged_days(spark, data_dir).select(
        *DAY_KEY, flag_items().alias("flags")
    )
    tagged_day_keys = day_tags.select(*DAY_KEY).distinct()
    days = materialize(
        day_flags.join(tagged_day_keys, list(DAY_KEY), "left_semi"), "tagged-days"
    )

    # The table may be heavily skewed toward one day, so collect only tags that could be frequent.
    tag_rows = day_tags.select(*DAY_KEY, explode(clean_tags("tag_list")).alias("tag"))
    candidate_tags = (
        tag_rows.groupBy("tag")
        .count()
        .filter(f"count >= {min_support_count(days.count())}")
    )
    tags_by_day = (
        tag_rows.join(materialize(candidate_tags, "common-tags"), "tag", "left_semi")
        .groupBy(*DAY_KEY)
        .agg(collect_set("tag").alias("tags"))
    )
    return days.join(tags_by_day, list(DAY_KEY), "left").selectExpr(
        "concat(coalesce(tags, array()), transform(flags, flag -> '|' || flag)) AS items"
    )


def flag_and_tag_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return strong rules with desk tags as antecedents and market condition flags as consequents.

    Each basket is one tagged model day and combines the tags from all desks.
    """
    itemsets = find_frequent_itemsets(_build_tagged_day_baskets(spark, data_dir))
    candidate_rules = itemsets.selectExpr(
        "*",
        "filter(items, item -> NOT startswith(item, '|')) AS left_items",
        "array_except(items, left_items) AS right_items",
    )
    return (
        counted_rules(candidate_rules, itemsets)
        .filter(is_strong())
        .withColumn("consequents", expr("substr(replace(consequents, '||', '|'), 2)"))
        .select(*SIDES, "freq", *measures("support", "confidence", "lift"))
    )

"""Incrementally maintain association rules between tag pairs from a stream of baskets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, lit

from quotemill.functions.rule_measures import is_strong, measures, share_at_least
from quotemill.operators.itemsets import count_itemset_table, build_tag_baskets
from quotemill.settings import MIN_SUPPORT
from quotemill.sources.tables import stream_table
from quotemill.streaming.maintainer import Maintainer
from quotemill.workspace import new_scratch_path, repartition_by_keys

__all__ = ["stream_tag_pair_rules"]


class TagPairRules(Maintainer):
    """Maintain the ``rules`` table.

    Both tags in a rule must be frequent, so counting every pair among thousands of tags is
    unnecessary. All tags are counted, but pairs are counted only among *tracked* tags. When a tag
    becomes frequent, its pair counts are backfilled once from the stored baskets. It stays
    tracked until its support falls below half the threshold, which prevents a borderline tag from
    triggering repeated backfills.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.baskets = self.table(
            "baskets",
            "basket_id bigint, items array<string>, received_at timestamp_ntz",
        )
        self.tags = self.table(
            "tags", "tag string, freq bigint, baskets bigint, tracked boolean"
        )
        self.pairs = self.table("pairs", "items array<string>, freq bigint")
        self.rules = self.table(
            "rules",
            "antecedent string, consequent string, freq bigint, support double, confidence double,"
            " lift double",
            "antecedent",
            "consequent",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_baskets = self.baskets.append(self._unseen(batch_df, batch_id), batch_id)
        previous_tags = self.tags.read_before(batch_id)
        tags = self.tags.replace(
            _update_tag_counts(previous_tags, new_baskets), batch_id
        )

        candidates = _build_tracked_pairs(tags, previous_tags)
        counts = [_filter_tracked_pairs(self.pairs.read_before(batch_id), tags)]
        counts.append(count_itemset_table(new_baskets, candidates))
        if self.baskets.exists(before=batch_id):
            new_pairs = candidates.filter("is_new")
            counts.append(
                count_itemset_table(self.baskets.read_before(batch_id), new_pairs)
            )
        totals = (
            reduce(DataFrame.union, counts)
            .groupBy("items")
            .agg(F.sum("freq").alias("freq"))
        )
        pairs = self.pairs.replace(totals, batch_id)
        self.rules.synchronize(_derive_strong_rules(pairs, tags), batch_id)

    def read(self) -> DataFrame:
        return self.rules.read_or_empty()

    def _unseen(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return baskets deduplicated within the batch and against previously stored baskets."""
        baskets = build_tag_baskets(batch_df, "received_at")
        if not self.baskets.exists(before=batch_id):
            return baskets
        # Duplicates share the original's received_at, so the scan can skip files outside this range.
        time_range = batch_df.selectExpr(
            "string(min(received_at))", "string(max(received_at))"
        ).first()
        min_ts, max_ts = (lit(ts).cast("timestamp_ntz") for ts in time_range)
        stored_baskets = self.baskets.read_before(batch_id)
        stored_in_range = stored_baskets.filter(
            col("received_at").between(min_ts, max_ts)
        )
        return baskets.join(stored_in_range, "basket_id", "left_anti")


def _update_tag_counts(previous_tags: DataFrame, new_baskets: DataFrame) -> DataFrame:
    """Add ``new_baskets`` to the tag counts and update which tags are tracked.

    The empty tag never occurs in a basket and serves as a sentinel that counts all baskets.
    """
    [previous_basket_count] = previous_tags.selectExpr(
        "coalesce(max(baskets), 0)"
    ).first()
    increments = new_baskets.selectExpr(
        "explode(array_append(items, '')) AS tag", "1L AS freq", "false AS tracked"
    )
    is_frequent = share_at_least("freq", "baskets", MIN_SUPPORT)
    meets_half_support = share_at_least("freq", "baskets", MIN_SUPPORT / 2)
    return (
        previous_tags.drop("baskets")
        .unionByName(increments)
        .groupBy("tag")
        .agg(F.sum("freq").alias("freq"), bool_or("tracked").alias("tracked"))
        .selectExpr("*", f"{previous_basket_count + new_baskets.count()}L AS baskets")
        .withColumn("tracked", is_frequent | (meets_half_support & col("tracked")))
    )


def _get_tracked_tags(tags: DataFrame) -> DataFrame:
    # Tracked tags have support >= 1/40, so their count is at most 40 times the mean basket size.
    return tags.filter("tracked AND tag != ''").select("tag")


def _build_tracked_pairs(tags: DataFrame, previous_tags: DataFrame) -> DataFrame:
    """Return all pairs of tracked tags as sorted ``items`` arrays.

    ``is_new`` is true if either tag was not tracked in ``previous_tags``.
    """
    previously_tracked = _get_tracked_tags(previous_tags).withColumn("known", lit(True))
    tracked_tags = (
        _get_tracked_tags(tags)
        .join(previously_tracked, "tag", "left")
        .selectExpr("tag", "known IS NULL")
    )
    return (
        repartition_by_keys(tracked_tags.toDF("one", "one_is_new"), "one")
        .crossJoin(tracked_tags.toDF("other", "other_is_new"))
        .filter("one < other")
        .selectExpr(
            "array(one, other) AS items", "one_is_new OR other_is_new AS is_new"
        )
    )


def _filter_tracked_pairs(pairs: DataFrame, tags: DataFrame) -> DataFrame:
    tracked_tags = _get_tracked_tags(tags)
    first_tag_matches = pairs.join(tracked_tags, expr("items[0] = tag"), "left_semi")
    return first_tag_matches.join(tracked_tags, expr("items[1] = tag"), "left_semi")


def _derive_strong_rules(pairs: DataFrame, tags: DataFrame) -> DataFrame:
    candidate_rules = pairs.selectExpr(
        "stack(2, items[0], items[1], items[1], items[0]) AS (antecedent, consequent)",
        "freq",
    )
    tracked_tags = tags.filter("tracked")
    antecedent_counts = tracked_tags.selectExpr(
        "tag AS antecedent", "freq AS antecedent_freq", "baskets"
    )
    consequent_counts = tracked_tags.selectExpr(
        "tag AS consequent", "freq AS consequent_freq"
    )
    return (
        candidate_rules.join(antecedent_counts, "antecedent")
        .join(consequent_counts, "consequent")
        .filter(is_strong())
        .select(
            "antecedent",
            "consequent",
            "freq",
            *measures("support", "confidence", "lift"),
        )
    )


def stream_tag_pair_rules(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the strong association rules between tag pairs over all baskets received so far."""
    job = TagPairRules(spark, output_dir or new_scratch_path(spark, "tag-pair-rules"))
    columns = ("basket_id", "tag_list", "received_at")
    return job.catch_up(stream_table(spark, data_dir, "day_tags", *columns))

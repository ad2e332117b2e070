"""Tests for frequent itemsets and association rules on baskets with known results."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations
from math import inf

import pytest
from quotemill.operators.itemsets import find_frequent_itemsets
from quotemill.plans import tags
from quotemill.workspace import create_small_df
from tests.awkward import table, write_tables

# Daily basket counts over ten years, keyed by the initials of the conditions that were true.
BASKET_COUNTS = {
    "": 352,
    "P": 256,
    "T": 364,
    "V": 60,
    "PR": 1,
    "PT": 428,
    "PV": 56,
    "RT": 90,
    "RV": 1,
    "TV": 144,
    "PRT": 198,
    "PTV": 160,
    "RTV": 81,
    "PRTV": 203,
}
STRONG_RULES = (
    "PRV>T PR>T R>T RV>T PV>T V>T P>T RTV>P RV>P RV>PT RT>P R>P R>PT TV>P".split()
)

RULE_SCHEMA = (
    "antecedents string, consequents string, item_count int, freq bigint, antecedent_freq bigint,"
    " consequent_freq bigint, baskets bigint"
)


@pytest.mark.parametrize(
    "max_candidates", [10**5, 30], ids=["sent to tasks", "kept in tables"]
)
def test_frequent_itemsets_match_brute_force(spark, max_candidates):
    rng = random.Random(0)
    baskets = [
        sorted(rng.sample("abcdefghijkl", rng.randrange(10))) for _ in range(200)
    ]
    counts = Counter(
        subset
        for basket in baskets
        for size in range(1, 10)
        for subset in combinations(basket, size)
    )
    baskets_df = create_small_df(
        spark, [(basket,) for basket in baskets], "items array<string>"
    )
    itemsets = find_frequent_itemsets(
        baskets_df, Fraction(7, 100), max_candidates
    ).collect()
    assert {tuple(row["items"]): row.freq for row in itemsets} == {
        subset: freq for subset, freq in counts.items() if freq >= 14
    }


def test_blockwise_counting_handles_skewed_baskets_and_items(spark):
    items_expr = "if(id % 3 = 0, array('all', 'x', 'y'), array('all', 'tag' || id % 200)) AS items"
    itemsets_df = find_frequent_itemsets(
        spark.range(60_000).selectExpr(items_expr), Fraction(1, 300), 15_000
    )
    hot_itemsets = [
        subset for size in (1, 2, 3) for subset in combinations(["all", "x", "y"], size)
    ]
    tag_itemsets = [
        (*prefix, f"tag{i}") for i in range(200) for prefix in ((), ("all",))
    ]
    expected = (
        dict.fromkeys(hot_itemsets, 20_000)
        | dict.fromkeys(tag_itemsets, 200)
        | {("all",): 60_000}
    )
    assert {tuple(row["items"]): row.freq for row in itemsets_df.collect()} == expected


def test_fails_fast_on_combinatorial_explosion(spark):
    all_tags = [f"tag{i}" for i in range(300)]
    baskets_df = create_small_df(
        spark, [(all_tags,)] * 6 + [(["tag0"],)] * 94, "items array<string>"
    )
    with pytest.raises(ValueError, match="6 baskets share 300 items"):
        find_frequent_itemsets(baskets_df)
    assert find_frequent_itemsets(baskets_df, Fraction(7, 100)).collect() == [
        (["tag0"], 100, 100)
    ]


def test_sampled_support_is_within_one_percentage_point_of_exact(spark, tmp_path):
    rng = random.Random(0)
    tag_probabilities = {"a": 0.5, "b": 0.3, "c": 0.13, "d": 0.035}
    rows = [
        {
            "basket_id": basket_id,
            "tag_list": [
                tag for tag, p in tag_probabilities.items() if rng.random() < p
            ],
        }
        for basket_id in range(300_000)
    ]
    duplicate_rows = [{"basket_id": -1, "tag_list": ["d"]}] * 150_000
    data_dir = write_tables(
        tmp_path, {"day_tags": table("day_tags", rows + duplicate_rows)}
    )
    exact = dict(
        tags.tag_itemsets(spark, data_dir).select("itemset", "support").collect()
    )
    sampled = dict(
        tags.approx_tag_itemsets(spark, data_dir).drop("item_count").collect()
    )
    assert set(exact) == {"a", "b", "c", "a|b", "a|c"}
    assert sampled != exact
    assert sampled == pytest.approx(exact, abs=0.01)

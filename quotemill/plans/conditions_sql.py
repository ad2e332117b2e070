"""DuckDB reference SQL for the market condition jobs, over views named after the input tables."""

from quotemill.plans.features_sql import with_split
from quotemill.plans.regimes_sql import LABELLED_DAYS

STRONG_RULE_PREDICATE = "20 * freq >= baskets AND 5 * freq >= 3 * with_antecedents"
SUPPORT_CONFIDENCE_LIFT = """freq / baskets AS support, freq / with_antecedents AS confidence,
    confidence / (with_consequents / baskets) AS lift"""
ALL_MEASURES = f"""
    with_antecedents / baskets AS antecedent_support,
    with_consequents / baskets AS consequent_support,
    {SUPPORT_CONFIDENCE_LIFT},
    1::DOUBLE AS representativity,
    support - antecedent_support * consequent_support AS leverage,
    if(confidence = 1, 'inf'::DOUBLE, (1 - consequent_support) / (1 - confidence)) AS conviction,
    coalesce(leverage / nullif(greatest(
        support * (1 - antecedent_support), antecedent_support * (consequent_support - support)
    ), 0), 0) AS zhangs_metric,
    support / (antecedent_support + consequent_support - support) AS jaccard,
    coalesce((confidence - consequent_support) / nullif(1 - consequent_support, 0), 0) AS certainty,
    (support / antecedent_support + support / consequent_support) / 2 AS kulczynski"""
RULE_ORDER_BY = """ORDER BY freq / with_antecedents DESC,
    len(string_split(antecedents || '|' || consequents, '|')), antecedents, consequents"""

_ITEMS = """list_filter(
    [if(price_up, 'Price=UP', NULL), if(rsi_high, 'RSI=HIGH', NULL),
     if(trend_up, 'Trend=UP', NULL), if(vol_high, 'Vol=HIGH', NULL)],
    lambda item: item IS NOT NULL)"""

FLAG_BASKETS = f"SELECT *, {_ITEMS} AS items FROM ({LABELLED_DAYS})"

# All 15 non-empty subsets of the four condition flags.
CANDIDATE_FLAG_ITEMSETS = f"""
SELECT {_ITEMS} AS members
FROM (
    SELECT n & 1 > 0 AS price_up, n & 2 > 0 AS rsi_high, n & 4 > 0 AS trend_up,
           n & 8 > 0 AS vol_high
    FROM range(1, 16) numbers(n)
)
"""


def _build_rules_sql(baskets_sql: str, group_keys: str) -> str:
    """Build a query counting the baskets that match each candidate association rule, per group."""
    return f"""
    SELECT {group_keys}, array_to_string(a.members, '|') AS antecedents,
           array_to_string(c.members, '|') AS consequents, sum(days)::BIGINT AS baskets,
           sum(if(list_has_all(items, a.members), days, 0))::BIGINT AS with_antecedents,
           sum(if(list_has_all(items, c.members), days, 0))::BIGINT AS with_consequents,
           sum(if(list_has_all(items, a.members || c.members), days, 0))::BIGINT AS freq
    FROM (SELECT {group_keys}, items, count(*) AS days FROM ({baskets_sql}) GROUP BY ALL),
         ({CANDIDATE_FLAG_ITEMSETS}) a JOIN ({CANDIDATE_FLAG_ITEMSETS}) c ON NOT list_has_any(a.members, c.members)
    GROUP BY {group_keys}, a.members, c.members
    """


MARKET_FLAGS = f"""
SELECT symbol, trade_date, price_up, vol_high, trend_up, rsi_high,
       coalesce(array_to_string(items, '|'), '') AS basket
FROM ({FLAG_BASKETS})
"""

FLAG_ITEMSETS = f"""
SELECT symbol, array_to_string(members, '|') AS itemset, len(members)::INT AS item_count,
       count(*) FILTER (list_has_all(items, members)) AS freq, freq / count(*) AS support
FROM ({FLAG_BASKETS}), ({CANDIDATE_FLAG_ITEMSETS}) GROUP BY symbol, members HAVING 20 * freq >= count(*)
"""

RULE_STUDY = f"""
SELECT symbol, (row_number() OVER (PARTITION BY symbol {RULE_ORDER_BY}))::INT AS rule_rank,
       antecedents, consequents, {ALL_MEASURES}
FROM ({_build_rules_sql(FLAG_BASKETS, "symbol")}) WHERE {STRONG_RULE_PREDICATE} QUALIFY rule_rank <= 10
"""

POOLED_FLAG_RULES = f"""
WITH flagged AS (SELECT *, 'all' AS pool FROM ({FLAG_BASKETS})),
single AS (SELECT * FROM ({_build_rules_sql("FROM flagged", "symbol")}) WHERE {STRONG_RULE_PREDICATE})
SELECT antecedents, consequents, freq, {SUPPORT_CONFIDENCE_LIFT},
       (SELECT count(*) FROM single
        WHERE antecedents = pooled.antecedents AND consequents = pooled.consequents) AS symbol_count
FROM ({_build_rules_sql("FROM flagged", "pool")}) pooled WHERE {STRONG_RULE_PREDICATE}
"""

_HOLDOUT_BASKETS = f"""
SELECT *, {_ITEMS} AS items FROM (
    SELECT * REPLACE (
        volatility > favg(volatility) FILTER (split_name = 'train') OVER (PARTITION BY symbol)
        AS vol_high
    )
    FROM ({with_split(LABELLED_DAYS)})
)
"""

RULE_HOLDOUT_CHECK = f"""
WITH rules AS (
    SELECT *, freq / baskets AS support, freq / nullif(with_antecedents, 0) AS confidence,
           {STRONG_RULE_PREDICATE} AS strong
    FROM ({_build_rules_sql(_HOLDOUT_BASKETS, "symbol, split_name")})
)
SELECT symbol, antecedents, consequents, mined.support AS train_support,
       mined.confidence AS train_confidence, later.support AS test_support,
       later.confidence AS test_confidence, later.strong AS still_holds
FROM rules mined JOIN rules later USING (symbol, antecedents, consequents)
WHERE mined.split_name = 'train' AND mined.strong AND later.split_name = 'test'
"""

NEXT_DAY_RULES = f"""
SELECT symbol, antecedents, outcome, freq, {SUPPORT_CONFIDENCE_LIFT}
FROM (
    SELECT symbol, array_to_string(members, '|') AS antecedents, outcome, count(*) AS baskets,
           count(*) FILTER (list_has_all(items, members)) AS with_antecedents,
           count(*) FILTER (target_class = class_no) AS with_consequents,
           count(*) FILTER (list_has_all(items, members) AND target_class = class_no) AS freq
    FROM ({FLAG_BASKETS}), ({CANDIDATE_FLAG_ITEMSETS}), (VALUES (0, 'Down'), (1, 'Up')) classes(class_no, outcome)
    GROUP BY symbol, members, outcome
)
WHERE {STRONG_RULE_PREDICATE}
"""

RULES_PER_REGIME = f"""
SELECT regime, (row_number() OVER (PARTITION BY regime {RULE_ORDER_BY}))::INT AS rule_rank,
       antecedents, consequents, {SUPPORT_CONFIDENCE_LIFT}
FROM ({_build_rules_sql(FLAG_BASKETS, "regime")}) WHERE {STRONG_RULE_PREDICATE} QUALIFY rule_rank <= 10
"""

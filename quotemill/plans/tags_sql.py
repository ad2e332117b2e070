"""DuckDB SQL for the desk tag jobs. Queries run on views named after the input tables."""

from quotemill.plans.conditions_sql import (
    ALL_MEASURES,
    RULE_ORDER_BY,
    FLAG_BASKETS,
    CANDIDATE_FLAG_ITEMSETS,
    STRONG_RULE_PREDICATE,
    SUPPORT_CONFIDENCE_LIFT,
)


def _with_frequent_itemsets(baskets_sql: str) -> str:
    """Build a WITH clause that mines frequent tag itemsets from ``baskets_sql``.

    ``baskets`` holds the input rows, ``holders`` pairs each frequent itemset with every basket
    that contains it, and ``frequent`` holds the support counts.
    """
    return f"""
    WITH RECURSIVE baskets AS MATERIALIZED (SELECT *, count(*) OVER () AS baskets FROM ({baskets_sql})),
    tags AS MATERIALIZED (
        SELECT DISTINCT basket_id, baskets, tag
        FROM (SELECT *, unnest(tag_list) AS tag FROM baskets)
        WHERE tag <> '' AND NOT contains(tag, '|')
    ),
    holders(basket_id, baskets, tag_set) AS (
        SELECT basket_id, baskets, [tag] FROM tags
        QUALIFY 20 * count(*) OVER (PARTITION BY tag) >= baskets
        UNION ALL
        SELECT basket_id, baskets, list_append(tag_set, tag)
        FROM holders JOIN tags USING (basket_id, baskets) WHERE tag > tag_set[-1]
        QUALIFY 20 * count(*) OVER (PARTITION BY tag_set, tag) >= baskets
    ),
    frequent AS (SELECT tag_set, baskets, count(*) AS freq FROM holders GROUP BY ALL)
    """


_TAG_ITEMSET_CTES = _with_frequent_itemsets(
    "SELECT DISTINCT basket_id, tag_list FROM day_tags"
)

TAG_ITEMSETS = f"""
{_TAG_ITEMSET_CTES}
SELECT array_to_string(tag_set, '|') AS itemset, len(tag_set)::INT AS item_count, freq,
       freq / baskets AS support
FROM frequent
"""

STRONG_TAG_RULES = f"""
{_TAG_ITEMSET_CTES}
SELECT * FROM (
    SELECT array_to_string(a.tag_set, '|') AS antecedents,
           array_to_string(c.tag_set, '|') AS consequents,
           whole.freq, whole.baskets, a.freq AS with_antecedents, c.freq AS with_consequents
    FROM frequent a JOIN frequent c ON NOT list_has_any(a.tag_set, c.tag_set)
    JOIN frequent whole ON whole.tag_set = list_sort(a.tag_set || c.tag_set)
)
WHERE {STRONG_RULE_PREDICATE}
"""

TAG_RULES = f"SELECT antecedents, consequents, {ALL_MEASURES} FROM ({STRONG_TAG_RULES})"

TOP_RULES_TEXT = f"""
SELECT (row_number() OVER ({RULE_ORDER_BY}))::INT AS rule_rank,
       printf('%d. %s ==> %s   conf:(%.2f)', rule_rank, replace(antecedents, '|', ', '),
              replace(consequents, '|', ', '), floor(100 * freq / with_antecedents + 0.5) / 100)
           AS rule_text
FROM ({STRONG_TAG_RULES}) QUALIFY rule_rank <= 10
"""

_TAGGED_DAY_BASKETS = f"""
SELECT min(basket_id) AS basket_id, items, flatten(list(tag_list)) AS tag_list
FROM ({FLAG_BASKETS}) JOIN day_tags USING (symbol, trade_date) GROUP BY symbol, trade_date, items
"""

FLAG_AND_TAG_RULES = f"""
{_with_frequent_itemsets(_TAGGED_DAY_BASKETS)},
flag_holders AS (
    SELECT basket_id, members, count(*) OVER (PARTITION BY members) AS with_consequents
    FROM baskets JOIN ({CANDIDATE_FLAG_ITEMSETS}) ON list_has_all(items, members)
)
SELECT array_to_string(tag_set, '|') AS antecedents, array_to_string(members, '|') AS consequents,
       freq, {SUPPORT_CONFIDENCE_LIFT}
FROM (
    SELECT tag_set, members, baskets, with_consequents, count(*) AS freq
    FROM holders JOIN flag_holders USING (basket_id) GROUP BY ALL
) JOIN (SELECT tag_set, freq AS with_antecedents FROM frequent) USING (tag_set)
WHERE {STRONG_RULE_PREDICATE}
"""

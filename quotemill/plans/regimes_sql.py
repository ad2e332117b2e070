"""DuckDB SQL equivalents of the fixed-centre regime jobs, using views named after the input tables."""

from quotemill.plans.features_sql import STANDARDIZED_DAYS
from quotemill.plans.prices_sql import BY_DATE

_REGIME_NAMES = "['Low Risk', 'Medium', 'High Risk']"

# Every model day with its cluster, regime and four indicator flags.
LABELLED_DAYS = f"""
WITH measured AS (
    SELECT *, unnest([0, 1, 2]) AS cluster_id,
           list_distance([z_ret, z_volatility, z_rsi],
                         unnest([[-0.5, 0, -1], [0.5, 0, 1], [0, 2, 0]]::DOUBLE[][]))
               AS centre_distance
    FROM ({STANDARDIZED_DAYS})
),
nearest AS (
    SELECT * FROM measured QUALIFY row_number() OVER (
        PARTITION BY symbol, trade_date ORDER BY centre_distance, cluster_id
    ) = 1
),
named AS (
    SELECT symbol, cluster_id,
           {_REGIME_NAMES}[row_number() OVER (PARTITION BY symbol ORDER BY avg(volatility), cluster_id)]
               AS regime
    FROM nearest GROUP BY symbol, cluster_id
)
SELECT *, ret > 0 AS price_up, volatility > favg(volatility) OVER (PARTITION BY symbol) AS vol_high,
       close_px > sma_50 AS trend_up, rsi > 70 AS rsi_high
FROM nearest JOIN named USING (symbol, cluster_id)
"""

ASSIGN_REGIMES = f"""
SELECT symbol, trade_date, cluster_id, centre_distance, regime FROM ({LABELLED_DAYS})
"""

CLUSTER_SUMMARY = f"""
WITH days AS ({LABELLED_DAYS}),
grid AS (
    SELECT symbol, count(*) AS total, unnest([0, 1, 2]) AS cluster_id FROM days GROUP BY symbol
)
SELECT symbol, cluster_id, regime, count(trade_date) AS day_count,
       100 * day_count / total AS day_percent, favg(ret) AS mean_ret,
       favg(volatility) AS mean_volatility, favg(rsi) AS mean_rsi,
       avg(target_class) AS next_up_share
FROM grid LEFT JOIN days USING (symbol, cluster_id) GROUP BY symbol, cluster_id, regime, total
"""

CLUSTER_PROFILE = f"""
SELECT symbol, attribute_name, coalesce(max(value) FILTER (cluster_id = 0), 0) AS cluster_0,
       coalesce(max(value) FILTER (cluster_id = 1), 0) AS cluster_1,
       coalesce(max(value) FILTER (cluster_id = 2), 0) AS cluster_2
FROM (
    SELECT symbol, cluster_id,
           unnest(['ret', 'volatility', 'rsi', 'INSTANCES', 'PERCENTAGE']) AS attribute_name,
           unnest([mean_ret, mean_volatility, mean_rsi, day_count, day_percent]) AS value
    FROM ({CLUSTER_SUMMARY})
)
GROUP BY ALL
"""

REGIME_SCATTER = f"""
WITH days AS ({LABELLED_DAYS})
SELECT symbol, strftime(trade_date, '%Y-%m-%d') AS point_name, 'day' AS point_kind, regime, ret,
       volatility
FROM days
UNION ALL
SELECT symbol, regime, 'centre', regime, favg(ret), favg(volatility)
FROM days GROUP BY symbol, regime
"""

REGIME_SPELLS = f"""
SELECT symbol, min(trade_date) AS first_date, max(trade_date) AS last_date, regime,
       count(*) AS day_count, first(close_px ORDER BY trade_date) AS first_close,
       last(close_px ORDER BY trade_date) AS last_close, max(volatility) AS peak_volatility
FROM (
    SELECT *, row_number() OVER ({BY_DATE})
              - row_number() OVER (PARTITION BY symbol, regime ORDER BY trade_date) AS spell
    FROM ({LABELLED_DAYS})
)
GROUP BY symbol, regime, spell
"""

REGIME_TRANSITIONS = f"""
WITH moves AS (
    SELECT symbol, trade_date, regime AS from_regime, lead(regime) OVER ({BY_DATE}) AS to_regime
    FROM ({LABELLED_DAYS})
),
grid AS (
    SELECT *, unnest({_REGIME_NAMES}) AS to_regime
    FROM (SELECT DISTINCT symbol, unnest({_REGIME_NAMES}) AS from_regime FROM moves)
)
SELECT symbol, from_regime, to_regime, count(trade_date) AS move_count,
       move_count / nullif(sum(move_count) OVER (PARTITION BY symbol, from_regime), 0)
           AS probability
FROM grid LEFT JOIN moves USING (symbol, from_regime, to_regime)
GROUP BY symbol, from_regime, to_regime
"""

MARKET_BREADTH = f"""
SELECT trade_date, count(*) AS symbol_count, count(*) FILTER (price_up) AS price_up_count,
       count(*) FILTER (vol_high) AS vol_high_count, count(*) FILTER (trend_up) AS trend_up_count,
       count(*) FILTER (rsi_high) AS rsi_high_count,
       avg((regime = 'High Risk')::INT) AS high_risk_share
FROM ({LABELLED_DAYS}) GROUP BY trade_date
"""

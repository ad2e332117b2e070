"""DuckDB SQL equivalents of the intraday jobs, using views named after the input tables."""

from quotemill.plans.features_sql import (
    labelled,
    summary_stats_sql,
    trailing,
    with_macd,
    with_rsi,
)
from quotemill.plans.prices_sql import CURRENT_CLOSES

BY_TIME = "PARTITION BY symbol ORDER BY ts, tick_id"
PRICED_TICKS = "SELECT DISTINCT * FROM ticks WHERE ts IS NOT NULL AND isfinite(price)"

DAILY_CLOSE_FROM_TICKS = f"""
SELECT symbol, ts::DATE AS trade_date, last(price ORDER BY ts, tick_id) AS close_px,
       last(tick_id ORDER BY ts, tick_id) AS close_tick_id, count(*) AS tick_count
FROM ({PRICED_TICKS}) GROUP BY ALL
"""

RECONCILE_TICKS_WITH_BARS = f"""
SELECT t.symbol, t.trade_date, t.close_px AS tick_close, b.close_px AS bar_close,
       tick_close - bar_close AS difference,
       CASE WHEN b.symbol IS NULL THEN 'no_bar' WHEN bar_close IS NULL THEN 'no_close'
            WHEN bar_close = tick_close THEN 'equal' ELSE 'differs' END AS finding
FROM ({DAILY_CLOSE_FROM_TICKS}) t LEFT JOIN ({CURRENT_CLOSES}) b USING (symbol, trade_date)
"""

TICK_FORWARD_FILL = f"""
WITH numbered AS (
    SELECT *, row_number() OVER ({BY_TIME}) AS row_no
    FROM (SELECT DISTINCT * FROM ticks WHERE ts IS NOT NULL)
)
SELECT t.tick_id, t.symbol, quote.price AS filled_price, quote.tick_id AS source_tick_id,
       t.row_no - quote.row_no AS gap_rows
FROM numbered t ASOF LEFT JOIN (SELECT * FROM numbered WHERE isfinite(price)) quote
  ON t.symbol = quote.symbol AND t.row_no >= quote.row_no
"""

TICK_MOVING_AVERAGES = f"""
SELECT tick_id, symbol, price, {trailing("favg", "price", 50, BY_TIME, "price")} AS sma_50,
       {trailing("favg", "price", 200, BY_TIME, "price")} AS sma_200
FROM ({PRICED_TICKS})
"""

TICK_ROLLING_VOLATILITY = f"""
SELECT *, favg(volatility) OVER (PARTITION BY symbol) AS mean_volatility,
       coalesce(volatility > mean_volatility, false) AS vol_high
FROM (
    SELECT tick_id, symbol, {trailing("stddev_samp", "price", 20, BY_TIME, "0")} AS volatility
    FROM ({PRICED_TICKS})
)
"""

TICK_RSI = f"""
SELECT tick_id, symbol, mean_gain, mean_loss, rsi FROM ({with_rsi(PRICED_TICKS, "price", BY_TIME)})
"""

TICK_MACD_SIGNAL = f"""
SELECT tick_id, symbol, ema_12, ema_26, macd, signal_line
FROM ({with_macd(PRICED_TICKS, "price", BY_TIME)})
"""

_MINUTE_CLOSES = f"""
SELECT symbol, date_trunc('minute', ts) AS minute_start,
       last(price ORDER BY ts, tick_id) AS close_px
FROM ({PRICED_TICKS}) GROUP BY ALL
"""

MINUTE_BAR_FEATURES = labelled(
    _MINUTE_CLOSES, "PARTITION BY symbol ORDER BY minute_start"
)

DESCRIBE_TICK_PRICES = f"""
SELECT symbol, {summary_stats_sql("if(isfinite(price), price, NULL)")}
FROM (SELECT DISTINCT * FROM ticks) GROUP BY symbol
"""

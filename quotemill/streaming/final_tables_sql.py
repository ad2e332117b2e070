"""DuckDB SQL for the expected output of the streaming jobs after all input is processed."""

from quotemill.plans.conditions_sql import SUPPORT_CONFIDENCE_LIFT
from quotemill.plans.features_sql import labelled, with_macd
from quotemill.plans.intraday_sql import BY_TIME, PRICED_TICKS
from quotemill.plans.prices_sql import FILLED_CLOSES
from quotemill.plans.scorecards_sql import FORECASTS_WITH_OUTCOMES
from quotemill.plans.tags_sql import STRONG_TAG_RULES

_ON_TIME_TICKS = (
    f"SELECT * FROM ({PRICED_TICKS}) WHERE received_at <= ts + INTERVAL 10 MINUTE"
)

STREAM_DAILY_BARS = f"""
SELECT symbol, ts::DATE AS trade_date, first(price ORDER BY ts, tick_id) AS open_px,
       max(price) AS high_px, min(price) AS low_px, last(price ORDER BY ts, tick_id) AS close_px
FROM ({PRICED_TICKS}) GROUP BY ALL
"""

STREAM_BAR_FEATURES = labelled(FILLED_CLOSES)

STREAM_TICK_MACD = f"""
SELECT symbol, count(*) OVER (PARTITION BY symbol) AS tick_count, tick_id AS last_tick_id,
       ema_12, ema_26, macd, signal_line
FROM ({with_macd(_ON_TIME_TICKS, "price", BY_TIME)})
QUALIFY row_number() OVER ({BY_TIME}) = tick_count
"""

STREAM_RSI_ALERTS = f"""
WITH moves AS (SELECT *, price - lag(price) OVER ({BY_TIME}) AS move FROM ({_ON_TIME_TICKS})),
sums AS (
    SELECT *, sum(greatest(move, 0)) OVER recent AS rises,
           sum(greatest(-move, 0)) OVER recent AS falls,
           count(*) OVER recent = 14 AND 3 * rises > 7 * falls AS is_high
    FROM moves WINDOW recent AS ({BY_TIME} ROWS 13 PRECEDING)
)
SELECT tick_id, symbol, ts, price, 100 * rises / (rises + falls) AS rsi
FROM sums QUALIFY is_high AND NOT lag(is_high) OVER ({BY_TIME})
"""

STREAM_FORECAST_SCORES = f"""
SELECT model_name, date_trunc('month', trade_date)::DATE AS month_start,
       count(actual_class) FILTER (predicted_class IN (0, 1)) AS scored_rows,
       count(*) - scored_rows AS unscored_rows,
       count(*) FILTER (predicted_class = actual_class) AS correct_rows,
       correct_rows / nullif(scored_rows, 0) AS accuracy
FROM ({FORECASTS_WITH_OUTCOMES}) GROUP BY model_name, month_start
"""

STREAM_TAG_PAIR_RULES = f"""
SELECT antecedents AS antecedent, consequents AS consequent, freq, {SUPPORT_CONFIDENCE_LIFT}
FROM ({STRONG_TAG_RULES}) WHERE NOT contains(antecedents || consequents, '|')
"""

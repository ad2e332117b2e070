"""DuckDB SQL for the forecast scorecards. Queries run on views named after the input tables."""

from quotemill.plans.prices_sql import NEXT_DAY_TARGETS
from quotemill.plans.regimes_sql import ASSIGN_REGIMES

FORECASTS_WITH_OUTCOMES = f"""
SELECT * FROM (
    SELECT * FROM forecast_log QUALIFY row_number() OVER (
        PARTITION BY model_name, symbol, trade_date ORDER BY forecast_id DESC
    ) = 1
) LEFT JOIN (
    SELECT symbol, trade_date, close_px, next_close, target_class AS actual_class
    FROM ({NEXT_DAY_TARGETS}) WHERE target_diff IS NOT NULL
) USING (symbol, trade_date)
"""

_SCORED_DIRECTIONS = f"""
SELECT *, actual_class = predicted_class AS hit FROM ({FORECASTS_WITH_OUTCOMES})
WHERE actual_class IS NOT NULL AND predicted_class IN (0, 1)
"""

_DIRECTIONS_BY_CLASS = f"""
SELECT *, unnest([0, 1]) AS class_no, unnest(['Down', 'Up']) AS class_name FROM ({_SCORED_DIRECTIONS})
"""

_ACCURACY_AGGREGATES = """count(*) AS scored_rows, count(*) FILTER (hit) AS correct_rows,
    avg(hit::INT) AS accuracy,
    greatest(avg(actual_class), avg(1 - actual_class)) AS majority_share"""

DIRECTION_ACCURACY = f"SELECT model_name, symbol, {_ACCURACY_AGGREGATES} FROM ({_SCORED_DIRECTIONS}) GROUP BY ALL"

REGIME_DIRECTION_ACCURACY = f"""
SELECT model_name, regime, {_ACCURACY_AGGREGATES}
FROM ({_SCORED_DIRECTIONS}) JOIN ({ASSIGN_REGIMES}) USING (symbol, trade_date) GROUP BY ALL
"""

CONFUSION_GRID = f"""
SELECT model_name, symbol, class_name AS actual_label,
       count(*) FILTER (actual_class = class_no AND predicted_class = 0) AS predicted_down,
       count(*) FILTER (actual_class = class_no AND predicted_class = 1) AS predicted_up
FROM ({_DIRECTIONS_BY_CLASS}) GROUP BY ALL
"""

CONFUSION_MATRIX = f"""
SELECT model_name, (actual_label = 'Up')::INT AS actual_class, unnest([0, 1]) AS predicted_class,
       unnest([sum(predicted_down), sum(predicted_up)])::BIGINT AS cell_rows
FROM ({CONFUSION_GRID}) GROUP BY model_name, actual_label
"""

CLASSIFICATION_REPORT = f"""
WITH classes AS (
    SELECT model_name, class_name AS report_row,
           coalesce(avg(hit::INT) FILTER (predicted_class = class_no), 0) AS precision_score,
           coalesce(avg(hit::INT) FILTER (actual_class = class_no), 0) AS recall_score,
           if(recall_score = 0, 0, 2 / (1 / precision_score + 1 / recall_score)) AS f1_score,
           count(*) FILTER (actual_class = class_no) AS support
    FROM ({_DIRECTIONS_BY_CLASS}) GROUP BY model_name, class_name
)
SELECT * FROM classes
UNION ALL
SELECT model_name, 'macro', avg(COLUMNS('_score')), sum(support)::BIGINT
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted', sum(COLUMNS('_score') * support) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'accuracy', NULL, NULL, avg(hit::INT), count(*)
FROM ({_SCORED_DIRECTIONS}) GROUP BY model_name
"""

ROLLING_DIRECTION_ACCURACY = f"""
SELECT *, CASE WHEN count(*) OVER recent = 20
               THEN sum(correct_rows) OVER recent / sum(scored_rows) OVER recent
          END AS rolling_accuracy
FROM (
    SELECT model_name, trade_date, count(*) AS scored_rows, count(*) FILTER (hit) AS correct_rows
    FROM ({_SCORED_DIRECTIONS}) GROUP BY ALL
)
WINDOW recent AS (PARTITION BY model_name ORDER BY trade_date ROWS 19 PRECEDING)
"""

FORECAST_VS_ACTUAL = f"""
SELECT model_name, symbol, trade_date, close_px, next_close,
       CASE WHEN isfinite(predicted_close) THEN predicted_close
            WHEN isfinite(predicted_change) THEN close_px + predicted_change END AS forecast_price,
       if(isfinite(predicted_close), 'level', 'change') AS basis,
       forecast_price - next_close AS forecast_error
FROM ({FORECASTS_WITH_OUTCOMES}) WHERE forecast_error IS NOT NULL
"""

FORECAST_RMSE = f"""
SELECT model_name, symbol, count(*) AS scored_rows, sqrt(avg(forecast_error ** 2)) AS rmse,
       sqrt(avg((close_px - next_close) ** 2)) AS naive_rmse
FROM ({FORECAST_VS_ACTUAL}) GROUP BY ALL
"""

BEST_MODEL_PER_SYMBOL = f"""
WITH common AS (
    SELECT *, count(DISTINCT model_name) OVER (PARTITION BY symbol) AS model_count
    FROM ({FORECAST_VS_ACTUAL})
    QUALIFY count(*) OVER (PARTITION BY symbol, trade_date) = model_count
)
SELECT symbol, model_name, sqrt(favg(forecast_error ** 2)) AS rmse, model_count,
       count(*) AS common_days
FROM common GROUP BY symbol, model_name, model_count
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY rmse, model_name) = 1
"""

TRADING_BACKTEST = f"""
WITH days AS (
    SELECT *, predicted_class = 1 AS held,
           held AND lag(if(predicted_class = 1, next_date, NULL)) OVER account
                    IS DISTINCT FROM trade_date AS starts
    FROM ({_SCORED_DIRECTIONS})
    JOIN (SELECT symbol, trade_date, next_date FROM ({NEXT_DAY_TARGETS})) USING (symbol, trade_date)
    WHERE close_px > 0 AND next_close > 0
    WINDOW account AS (PARTITION BY model_name, symbol ORDER BY trade_date)
), wealth AS (
    SELECT *, product(if(held, next_close / close_px, 1) * if(starts, 0.9998, 1))
              OVER (PARTITION BY model_name, symbol ORDER BY trade_date) AS wealth
    FROM days
), peaks AS (
    SELECT *, max(wealth) OVER (PARTITION BY model_name, symbol ORDER BY trade_date) AS peak
    FROM wealth
)
SELECT model_name, symbol, count(*) AS day_count, count(*) FILTER (held) AS held_days,
       count(*) FILTER (starts) AS trade_count, arg_max(wealth, trade_date) AS final_wealth,
       product(next_close / close_px) AS always_held_wealth,
       max(1 - wealth / greatest(peak, 1)) AS max_drawdown
FROM peaks GROUP BY ALL
"""

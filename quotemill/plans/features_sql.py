"""DuckDB reference SQL for the feature jobs, over views named after the input tables."""

from quotemill.plans.prices_sql import (
    BY_DATE,
    FILLED_CLOSES,
    IN_STUDY_PERIOD,
    LOAD_PRICES,
    ema_sql,
    fill_gaps_sql,
    simple_return_sql,
)

FEATURES = "close_px, sma_50, sma_200, volatility, ret, rsi, macd, signal_line"


def trailing(
    agg_func: str, value_expr: str, window_size: int, window: str, constant_result: str
) -> str:
    """Build a rolling aggregate over full windows, using ``constant_result`` if all values are equal."""
    frame = f"OVER ({window} ROWS {window_size - 1} PRECEDING)"
    return f"""CASE WHEN count({value_expr}) {frame} < {window_size} THEN NULL
                    WHEN min({value_expr}) {frame} = max({value_expr}) {frame} THEN {constant_result}
                    ELSE {agg_func}({value_expr}) {frame} END"""


def with_indicators(closes_sql: str, window: str = BY_DATE) -> str:
    """Add base indicators to ``closes_sql`` and drop rows missing any; ``next_close`` may be null."""
    return f"""
    SELECT *, {simple_return_sql("close_px", f"lag(close_px) OVER ({window})")} AS ret,
           {trailing("favg", "close_px", 50, window, "close_px")} AS sma_50,
           {trailing("favg", "close_px", 200, window, "close_px")} AS sma_200,
           {trailing("stddev_samp", "close_px", 20, window, "0")} AS volatility,
           lead(close_px) OVER ({window}) AS next_close,
           CASE WHEN next_close > close_px THEN 1 ELSE 0 END AS target_class
    FROM ({closes_sql}) QUALIFY ret IS NOT NULL AND sma_200 IS NOT NULL
    """


def labelled(closes_sql: str, window: str = BY_DATE) -> str:
    """Build the query for the labelled base feature table from ``closes_sql``."""
    return f"SELECT * FROM ({with_indicators(closes_sql, window)}) WHERE next_close IS NOT NULL"


def with_rsi(source_sql: str, price_col: str, window: str) -> str:
    """Add ``mean_gain``, ``mean_loss`` and ``rsi`` to ``source_sql``."""
    return f"""
    SELECT * EXCLUDE (gain, loss),
           {trailing("avg", "gain", 14, window, "gain")} AS mean_gain,
           {trailing("avg", "loss", 14, window, "loss")} AS mean_loss,
           CASE WHEN mean_loss > 0 THEN 100 * mean_gain / (mean_gain + mean_loss)
                WHEN mean_gain > 0 THEN 100 END AS rsi
    FROM (
        SELECT *, greatest({price_col} - lag({price_col}) OVER ({window}), 0) AS gain,
                  greatest(lag({price_col}) OVER ({window}) - {price_col}, 0) AS loss
        FROM ({source_sql})
    )
    """


def with_macd(source_sql: str, price_col: str, window: str) -> str:
    """Add ``ema_12``, ``ema_26``, ``macd`` and ``signal_line`` to ``source_sql``."""
    return f"""
    SELECT *, {ema_sql("macd", 9, window)} AS signal_line
    FROM (
        SELECT *, ema_12 - ema_26 AS macd
        FROM (
            SELECT *, {ema_sql(price_col, 12, window)} AS ema_12,
                      {ema_sql(price_col, 26, window)} AS ema_26
            FROM ({source_sql})
        )
    )
    """


def summary_stats_sql(value_expr: str) -> str:
    """Build the aggregate expressions for the summary statistics of ``value_expr``."""
    return f"""count({value_expr}) AS value_count, favg({value_expr}) AS mean_value,
        CASE WHEN count({value_expr}) > 1 AND min({value_expr}) = max({value_expr}) THEN 0
             ELSE stddev_samp({value_expr}) END AS std_value,
        min({value_expr}) AS min_value, quantile_cont({value_expr}, 0.25) AS q25,
        quantile_cont({value_expr}, 0.5) AS q50, quantile_cont({value_expr}, 0.75) AS q75,
        max({value_expr}) AS max_value"""


def _z_scores_sql(window: str, is_constant_template: str) -> str:
    return ", ".join(
        f"""CASE WHEN {is_constant_template.format(x=x, w=f"OVER ({window})")} THEN 0
            ELSE ({x} - avg({x}) OVER ({window})) / stddev_pop({x}) OVER ({window}) END AS z_{x}"""
        for x in ("ret", "volatility", "rsi")
    )


def _with_momentum(source_sql: str) -> str:
    momentum_sql = with_macd(
        with_rsi(source_sql, "close_px", BY_DATE), "close_px", BY_DATE
    )
    return f"""SELECT * EXCLUDE (mean_gain, mean_loss, ema_12, ema_26) FROM ({momentum_sql})
               WHERE rsi IS NOT NULL AND isfinite(ret)"""


def with_split(source_sql: str) -> str:
    """Add ``row_no`` and ``split_name`` for a chronological 80/20 train/test split per symbol."""
    return f"""
    SELECT *, row_number() OVER ({BY_DATE}) AS row_no,
           if(5 * row_no <= 4 * count(*) OVER (PARTITION BY symbol), 'train', 'test') AS split_name
    FROM ({source_sql})
    """


PREPARE_FEATURES = labelled(fill_gaps_sql(LOAD_PRICES))

MODEL_DAYS = f"""
SELECT * EXCLUDE (mean_gain, mean_loss) FROM ({with_rsi(PREPARE_FEATURES, "close_px", BY_DATE)})
WHERE rsi IS NOT NULL AND isfinite(ret)
"""

MODEL_FEATURES = f"""
SELECT *, next_close - close_px AS target_diff FROM ({_with_momentum(PREPARE_FEATURES)})
"""

SCORING_ROWS = _with_momentum(with_indicators(FILLED_CLOSES))

LATEST_INDICATOR_SCREEN = f"""
SELECT symbol, trade_date, {FEATURES}, close_px > sma_50 AS trend_up, rsi > 70 AS rsi_high
FROM ({SCORING_ROWS})
SEMI JOIN (SELECT symbol, max(trade_date) AS trade_date FROM daily_bars GROUP BY symbol)
USING (symbol, trade_date)
"""

TREND_SERIES = f"""
SELECT symbol, trade_date, close_px, sma_50, trend_up,
       row_number() OVER (PARTITION BY symbol, trend_up, run ORDER BY trade_date) AS trend_rows
FROM (
    SELECT *, close_px > sma_50 AS trend_up,
           row_number() OVER ({BY_DATE})
           - row_number() OVER (PARTITION BY symbol, close_px > sma_50 ORDER BY trade_date) AS run
    FROM ({PREPARE_FEATURES})
)
"""

DESCRIBE_FEATURES = f"""
SELECT symbol, feature, {summary_stats_sql("if(isfinite(value), value, NULL)")}
FROM (SELECT * REPLACE (target_class::DOUBLE AS target_class) FROM ({PREPARE_FEATURES}))
UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (symbol, trade_date))))
GROUP BY symbol, feature
"""

TIME_SPLIT = f"""
SELECT symbol, trade_date, row_no, split_name, {FEATURES}, target_class, next_close, target_diff
FROM ({with_split(MODEL_FEATURES)})
"""

SPLIT_SIZES = f"""
WITH days AS (
    SELECT DISTINCT symbol, trade_date, 'price' AS kind FROM daily_bars
    UNION ALL SELECT symbol, trade_date, 'feature' FROM ({PREPARE_FEATURES})
    UNION ALL SELECT symbol, trade_date, split_name FROM ({with_split(MODEL_DAYS)})
)
SELECT symbol, count(*) FILTER (kind = 'price' AND {IN_STUDY_PERIOD}) AS price_rows,
       count(*) FILTER (kind = 'feature') AS feature_rows,
       count(*) FILTER (kind IN ('train', 'test')) AS model_rows,
       count(*) FILTER (kind = 'train') AS train_rows,
       count(*) FILTER (kind = 'test') AS test_rows,
       max(trade_date) FILTER (kind = 'train') AS last_train_date,
       min(trade_date) FILTER (kind = 'test') AS first_test_date
FROM days GROUP BY symbol
"""

BALANCED_CLASS_WEIGHTS = f"""
SELECT symbol, target_class, class_rows,
       sum(class_rows) OVER own / (count(*) OVER own * class_rows) AS symbol_weight,
       sum(class_rows) OVER () / (count(DISTINCT target_class) OVER ()
           * sum(class_rows) OVER (PARTITION BY target_class)) AS pooled_weight
FROM (
    SELECT symbol, target_class, count(*) AS class_rows FROM ({with_split(MODEL_DAYS)})
    WHERE split_name = 'train' GROUP BY ALL
)
WINDOW own AS (PARTITION BY symbol)
"""

STANDARDIZED_DAYS = f"""
SELECT *, {_z_scores_sql("PARTITION BY symbol", "min({x}) {w} = max({x}) {w}")} FROM ({MODEL_DAYS})
"""

STANDARDIZE_FEATURES = f"""
SELECT symbol, trade_date, z_ret, z_volatility, z_rsi FROM ({STANDARDIZED_DAYS})
"""

POINT_IN_TIME_SCORES = f"""
SELECT symbol, trade_date, row_number() OVER ({BY_DATE}) AS history_rows,
       {_z_scores_sql(BY_DATE, "stddev_pop({x}) {w} <= 1e-9 * abs(avg({x}) {w})")},
       z_volatility > 0 AS vol_high
FROM ({MODEL_DAYS})
"""

RANK_FEATURE_CORRELATIONS = f"""
SELECT *, (row_number() OVER (
    PARTITION BY symbol ORDER BY round(abs(correlation), 9) DESC NULLS LAST, feature
))::INT AS feature_rank
FROM (
    SELECT symbol, feature,
           CASE WHEN min(value) < max(value) AND min(target_diff) < max(target_diff)
                THEN corr(value, target_diff) END AS correlation
    FROM (SELECT * FROM ({TIME_SPLIT}) WHERE split_name = 'train')
    UNPIVOT (value FOR feature IN ({FEATURES}))
    GROUP BY symbol, feature HAVING count(*) >= 3
)
"""

FEATURE_DRIFT = f"""
SELECT symbol, feature,
       CASE WHEN list_min(train) < list_max(train)
            THEN (list_avg(test) - list_avg(train)) / list_stddev_pop(train) END AS mean_shift,
       len(list_filter(test, lambda x: x NOT BETWEEN list_min(train) AND list_max(train)))
           / len(test) AS outside_share
FROM (
    SELECT symbol, feature, list(value) FILTER (split_name = 'train') AS train,
           list(value) FILTER (split_name = 'test') AS test
    FROM ({TIME_SPLIT}) UNPIVOT (value FOR feature IN ({FEATURES})) GROUP BY ALL
)
WHERE len(train) > 0
"""

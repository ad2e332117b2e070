"""Backtesting of a long-only strategy driven by directional forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lag, lit, product, row_number

from quotemill.functions.series import DAILY_SERIES, DAY_KEY, Series
from quotemill.operators.evaluation import FORECAST_KEY, get_latest_forecasts
from quotemill.operators.indicators import with_targets

# Transaction cost of opening a position, as a fraction of wealth.
TRADE_COST = 0.0002

_ACCOUNT_SERIES = Series(("model_name", "symbol"), ("trade_date",))


def compute_daily_wealth(
    forecasts_df: DataFrame, closes_df: DataFrame, cost: float = TRADE_COST
) -> DataFrame:
    """Compute cumulative wealth from 1 per model, symbol and forecast day between positive closes.

    An up forecast holds the position until the next close (``is_held``). A held day opens a trade
    (``starts_trade``) and incurs ``cost`` unless the symbol's previous bar was also held.
    """
    bars_df = with_targets(closes_df).withColumn(
        "bar_no", row_number().over(DAILY_SERIES.ordered)
    )
    prev_held_bar = lag(expr("if(is_held, bar_no, NULL)")).over(_ACCOUNT_SERIES.ordered)
    growth_factor = expr(
        f"if(is_held, next_close / close_px, 1) * if(starts_trade, 1 - {cost!r}D, 1)"
    )
    return (
        get_latest_forecasts(forecasts_df)
        .filter("predicted_class IN (0, 1)")
        .join(bars_df.filter("close_px > 0 AND next_close > 0"), list(DAY_KEY))
        .withColumn("is_held", col("predicted_class") == 1)
        .withColumn(
            "starts_trade",
            col("is_held") & ~prev_held_bar.eqNullSafe(col("bar_no") - 1),
        )
        .select(
            *FORECAST_KEY,
            "is_held",
            "starts_trade",
            product(growth_factor).over(_ACCOUNT_SERIES.so_far).alias("wealth"),
            product(expr("next_close / close_px"))
            .over(_ACCOUNT_SERIES.so_far)
            .alias("always_held"),
        )
    )


def summarize_backtest(wealth_df: DataFrame) -> DataFrame:
    """Summarize ``compute_daily_wealth`` per model and symbol: days, trades, final wealth, max drawdown."""
    running_peak = greatest(F.max("wealth").over(_ACCOUNT_SERIES.so_far), lit(1.0))
    return (
        wealth_df.withColumn("drawdown", 1 - col("wealth") / running_peak)
        .groupBy(*_ACCOUNT_SERIES.keys)
        .agg(
            expr("count(*) AS day_count"),
            expr("count_if(is_held) AS held_days"),
            expr("count_if(starts_trade) AS trade_count"),
            expr("max_by(wealth, trade_date) AS final_wealth"),
            expr("max_by(always_held, trade_date) AS always_held_wealth"),
            expr("max(drawdown) AS max_drawdown"),
        )
    )

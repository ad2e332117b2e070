"""Intraday jobs. Within each symbol, ticks are deduplicated and ordered by timestamp, then id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotemill.functions.numeric import finite_or_null, is_finite
from quotemill.functions.series import DAY_KEY, Series
from quotemill.operators import ticks
from quotemill.operators.cleaning import get_latest_closes
from quotemill.operators.segments import split_series
from quotemill.operators.statistics import approximate_quantiles, describe_segments
from quotemill.sources.tables import read_closes, read_ticks

__all__ = [
    "daily_close_from_ticks",
    "reconcile_ticks_with_bars",
    "tick_forward_fill",
    "tick_moving_averages",
    "tick_rolling_volatility",
    "tick_rsi",
    "tick_macd_signal",
    "minute_bar_features",
    "describe_tick_prices",
    "approx_tick_return_quantiles",
]

RETURN_QUANTILES = {"q01": 0.01, "q25": 0.25, "q50": 0.5, "q75": 0.75, "q99": 0.99}


def daily_close_from_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last priced tick and the number of priced ticks per symbol and calendar day."""
    daily_bars = ticks.daily_bars(read_ticks(spark, data_dir).distinct())
    return daily_bars.selectExpr(
        *DAY_KEY, "close_px", "close_tick_id", "row_count AS tick_count"
    )


def reconcile_ticks_with_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's last tick with the provider's close.

    The findings 'no_bar' and 'no_close' mark days that could be backfilled from ticks.
    """
    tick_closes = ticks.daily_bars(read_ticks(spark, data_dir)).selectExpr(
        *DAY_KEY, "close_px AS tick_close"
    )
    bar_closes = get_latest_closes(read_closes(spark, data_dir)).selectExpr(
        *DAY_KEY, "close_px AS bar_close", "true AS has_bar"
    )
    return tick_closes.join(bar_closes, list(DAY_KEY), "left").selectExpr(
        *DAY_KEY,
        "tick_close",
        "bar_close",
        "tick_close - bar_close AS difference",
        """CASE WHEN has_bar IS NULL THEN 'no_bar'
                WHEN bar_close IS NULL THEN 'no_close'
                WHEN bar_close = tick_close THEN 'equal'
                ELSE 'differs' END AS finding""",
    )


def tick_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill gaps and outages with the last finite price, recording the source tick."""
    return ticks.forward_fill(read_ticks(spark, data_dir)).drop("ts", "price")


def tick_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 50- and 200-tick simple moving averages per symbol, across day boundaries."""
    return ticks.moving_averages(read_ticks(spark, data_dir)).drop("ts")


def tick_rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-tick price standard deviation and flag values above its per-symbol mean."""
    return ticks.volatility(read_ticks(spark, data_dir)).selectExpr(
        "* EXCEPT (ts, price)",
        "coalesce(volatility > mean_volatility, false) AS vol_high",
    )


def tick_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-tick relative strength index from simple averages of gains and losses."""
    return ticks.rsi(read_ticks(spark, data_dir)).drop("ts", "price")


def tick_macd_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fast and slow EMAs, MACD and signal line per tick, across day boundaries."""
    return ticks.macd(read_ticks(spark, data_dir)).drop("ts", "price")


def minute_bar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled feature table at one-minute resolution directly from ticks."""
    return ticks.minute_features(read_ticks(spark, data_dir))


def describe_tick_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles of finite prices per symbol."""
    raw_ticks = read_ticks(spark, data_dir)
    # Filter explicitly, or Spark infers this only for the segment sizes and scans the ticks twice.
    ticks_with_symbol = raw_ticks.filter("symbol IS NOT NULL")
    prices = ticks_with_symbol.select(
        "symbol", "tick_id", finite_or_null("price").alias("price")
    )
    by_price = Series(("symbol",), ("price", "tick_id"))
    return describe_segments(
        split_series(prices, by_price, at_most=raw_ticks.count()), "price"
    )


def approx_tick_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles and tail quantiles of tick-to-tick returns per symbol."""
    returns = ticks.returns(read_ticks(spark, data_dir)).filter(is_finite("ret"))
    quantiles = approximate_quantiles(returns, ["symbol"], "ret", RETURN_QUANTILES)
    return quantiles.withColumnRenamed("value_count", "return_count")

"""Rolling technical indicators. Windows are row-based, not time-based, and partitioned by series."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lead, row_number, stddev_samp, when

from quotemill.functions.indicators import (
    direction_label,
    gain,
    is_window_full,
    loss,
    relative_strength,
    rolling,
)
from quotemill.functions.numeric import relative_change
from quotemill.functions.series import DAILY_SERIES, Series
from quotemill.settings import RSI_WINDOW, SMA_WINDOWS, VOLATILITY_WINDOW


def with_changes(
    rows: DataFrame, price: str = "close_px", series: Series = DAILY_SERIES
) -> DataFrame:
    """Add ``price_change``, ``ret``, ``gain`` and ``loss`` relative to the previous row."""
    change_sql = f"{price} - _previous"
    return (
        rows.withColumn("_previous", F.lag(price).over(series.ordered))
        .withColumns(
            {
                "price_change": expr(change_sql),
                "ret": relative_change(price, "_previous"),
                "gain": gain(change_sql),
                "loss": loss(change_sql),
            }
        )
        .drop("_previous")
    )


def with_targets(
    rows: DataFrame, price: str = "close_px", series: Series = DAILY_SERIES
) -> DataFrame:
    """Add the prediction targets ``next_close``, ``target_diff`` and ``target_class``."""
    return rows.withColumn("next_close", lead(price).over(series.ordered)).withColumns(
        {
            "target_diff": expr(f"next_close - {price}"),
            "target_class": direction_label(price, "next_close"),
        }
    )


def with_run_length(
    rows: DataFrame, value_col: str, output_col: str, series: Series = DAILY_SERIES
) -> DataFrame:
    """Add ``output_col``, the running count of consecutive rows with the same ``value_col``."""
    window_spec = series.ordered
    run_start = expr(f"max(CASE WHEN {value_col} <=> _previous THEN 1 ELSE _row END)")
    return (
        rows.withColumns(
            {
                "_row": row_number().over(window_spec),
                "_previous": F.lag(value_col).over(window_spec),
            }
        )
        .withColumn("_run_start", run_start.over(series.so_far))
        .selectExpr(
            "* EXCEPT (_row, _previous, _run_start)",
            f"_row - _run_start + 1L AS {output_col}",
        )
    )


def with_moving_averages(
    rows: DataFrame,
    price: str = "close_px",
    series: Series = DAILY_SERIES,
    windows: Sequence[int] = SMA_WINDOWS,
) -> DataFrame:
    """Add ``sma_<n>``, the n-row simple moving average, which is null until the window is full.

    Spark recomputes a sliding frame for every row, so windows that are multiples of the shortest
    one reuse its lagged sums. An average within floating-point error of the price is set to the
    price, so that constant prices never appear as a trend.
    """
    shortest = min(windows)
    steps = {
        window: shortest if window % shortest == 0 else window for window in windows
    }
    sums = {
        f"_sum_{step}_0": rolling(F.sum, price, series, step)
        for step in set(steps.values())
    }
    lagged_sums, means = {}, {}
    for window, step in steps.items():
        for lag in range(step, window, step):
            lagged_sums[f"_sum_{step}_{lag}"] = F.lag(f"_sum_{step}_0", lag).over(
                series.ordered
            )
        total = " + ".join(f"_sum_{step}_{lag}" for lag in range(0, window, step))
        mean = f"({total}) / {window}"
        tolerance = f"{window * math.ulp(1)!r}D * abs({price})"
        means[f"sma_{window}"] = expr(
            f"if(abs({mean} - {price}) < {tolerance}, {price}, {mean})"
        )
    with_sums = rows.withColumns(sums).withColumns(lagged_sums)
    return with_sums.withColumns(means).drop(*sums, *lagged_sums)


def with_volatility(
    rows: DataFrame,
    price: str = "close_px",
    series: Series = DAILY_SERIES,
    window: int = VOLATILITY_WINDOW,
) -> DataFrame:
    """Add ``volatility``, the rolling sample standard deviation of the price, in price units."""
    return rows.withColumn("volatility", rolling(stddev_samp, price, series, window))


def with_gains_and_losses(
    rows: DataFrame,
    price: str = "close_px",
    series: Series = DAILY_SERIES,
    window: int = RSI_WINDOW,
) -> DataFrame:
    """Add ``gains`` and ``losses``, the rolling sums of price increases and decreases.

    The first row of a series counts as zero change, so values start at row ``window``.
    """
    change_sql = f"{price} - _previous"
    window_spec = series.trailing(window)
    is_full = is_window_full(price, series, window)
    sums = {
        "gains": when(is_full, F.sum(gain(change_sql)).over(window_spec)),
        "losses": when(is_full, F.sum(loss(change_sql)).over(window_spec)),
    }
    with_previous = rows.withColumn("_previous", F.lag(price).over(series.ordered))
    return with_previous.withColumns(sums).drop("_previous")


def with_rsi(
    rows: DataFrame,
    price: str = "close_px",
    series: Series = DAILY_SERIES,
    window: int = RSI_WINDOW,
) -> DataFrame:
    """Add ``rsi`` and its underlying simple moving averages, ``mean_gain`` and ``mean_loss``."""
    # Compute RSI from the sums: rounding in the means could push an exact 70 across that threshold.
    rsi_columns = {
        "mean_gain": expr(f"gains / {window}"),
        "mean_loss": expr(f"losses / {window}"),
        "rsi": relative_strength("gains", "losses"),
    }
    return (
        with_gains_and_losses(rows, price, series, window)
        .withColumns(rsi_columns)
        .drop("gains", "losses")
    )

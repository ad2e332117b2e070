"""Technical indicators implemented as single column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import expr, greatest, when

from quotemill.functions.series import Series


def is_window_full(column: str, series: Series, window_size: int) -> Column:
    """Return whether ``column`` has ``window_size`` non-null values in the trailing window."""
    # Spark recomputes a sliding frame for every row, whereas two running counts are O(1) per row.
    count = expr(f"count({column})")
    return (
        count.over(series.so_far) - count.over(series.before_last(window_size))
        == window_size
    )


def rolling(
    agg_func: Callable[[str], Column], column: str, series: Series, window_size: int
) -> Column:
    """Return a rolling aggregate, or null unless the window has ``window_size`` non-null values."""
    return when(
        is_window_full(column, series, window_size),
        agg_func(column).over(series.trailing(window_size)),
    )


def series_mean(column: str, series: Series) -> Column:
    """Return the series mean, clamped so that a constant series never exceeds it."""
    # Floating-point rounding can put the mean of identical values just below them.
    mean = expr(f"avg({column})")
    minimum = expr(f"min({column})")
    return greatest(mean.over(series.whole), minimum.over(series.whole))


def gain(change: str) -> Column:
    """Return ``change`` if it is positive, otherwise 0 (including for null)."""
    return expr(f"CASE WHEN {change} > 0 THEN {change} ELSE 0D END")


def loss(change: str) -> Column:
    """Return the magnitude of ``change`` if it is negative, otherwise 0 (including for null)."""
    return expr(f"CASE WHEN {change} < 0 THEN -({change}) ELSE 0D END")


def relative_strength(gains: str, losses: str) -> Column:
    """Return the RSI (0-100): gains as a percentage of total movement, or null for a flat price."""
    return expr(
        f"""CASE WHEN {losses} > 0 THEN least(100 * {gains} / ({gains} + {losses}), 100D)
                 WHEN {gains} > 0 THEN 100D END"""
    )


def direction_label(close: str, next_close: str) -> Column:
    """Return 1 if the next close is strictly higher, or 0 if it is equal, lower or null."""
    return expr(f"CASE WHEN {next_close} > {close} THEN 1 ELSE 0 END")

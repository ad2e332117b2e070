"""Clean raw bars into one closing price per symbol and day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, last

from quotemill.functions.numeric import finite_or_null
from quotemill.functions.series import DAILY_SERIES, DAY_KEY, Series
from quotemill.operators.changes import get_latest_per_key
from quotemill.settings import StudyScope
from quotemill.workspace import repartition_by_keys


def in_scope(scope: StudyScope) -> Column:
    """Build a predicate for rows in ``scope``. On raw bars, it is pushed down to the file scan."""
    in_range = expr(
        f"trade_date >= DATE '{scope.start}' AND trade_date < DATE '{scope.end}'"
    )
    return (
        in_range
        if scope.symbols is None
        else in_range & col("symbol").isin(list(scope.symbols))
    )


def get_latest_bars(bars: DataFrame) -> DataFrame:
    """Deduplicate bars by symbol and day, keeping the latest restatement (highest ``bar_id``)."""
    return get_latest_per_key(bars, DAY_KEY, "bar_id")


def get_latest_closes(bars: DataFrame) -> DataFrame:
    """Return the latest close per symbol and day, replacing non-finite values with null."""
    return get_latest_bars(bars).select(
        *DAY_KEY, finite_or_null("close_px").alias("close_px")
    )


def forward_fill(
    df: DataFrame, columns: Sequence[str], series: Series = DAILY_SERIES
) -> DataFrame:
    """Forward-fill null and non-finite values within each series. Leading gaps stay null."""
    expanding = series.so_far
    return repartition_by_keys(df, *series.keys).withColumns(
        {
            name: last(finite_or_null(name), ignorenulls=True).over(expanding)
            for name in columns
        }
    )


def get_filled_closes(bars: DataFrame) -> DataFrame:
    """Return the latest close per symbol and day, with missing values forward-filled."""
    return forward_fill(get_latest_closes(bars), ["close_px"])

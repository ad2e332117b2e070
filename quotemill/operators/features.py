"""Feature tables shared by all studies.

Warm-up rows are dropped in two stages, and the order matters. The warm-up of the longest moving
average is dropped first. RSI and MACD are then computed on the remaining rows, and their own
warm-up is dropped afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, coalesce, col, count, expr, lag

from quotemill.functions.indicators import is_window_full
from quotemill.functions.numeric import is_finite
from quotemill.functions.series import DAILY_SERIES, DAY_KEY, Series
from quotemill.operators.cleaning import get_filled_closes, in_scope
from quotemill.operators.indicators import (
    with_changes,
    with_moving_averages,
    with_rsi,
    with_targets,
    with_volatility,
)
from quotemill.operators.smoothing import with_macd
from quotemill.settings import (
    MODEL_FEATURES,
    SMA_WINDOWS,
    TRAIN_FRACTION,
    VOLATILITY_WINDOW,
    DEFAULT_STUDY_SCOPE,
    StudyScope,
)

BASE_COLUMNS = (
    "close_px",
    "ret",
    "sma_50",
    "sma_200",
    "volatility",
    "next_close",
    "target_class",
)
BASE_SCHEMA = (
    "symbol string, trade_date date, close_px double, ret double, sma_50 double, sma_200 double,"
    " volatility double, next_close double, target_class int"
)
IS_TRAINING = "split_name = 'train'"
IS_TEST = "split_name = 'test'"
WARM_UP_ROWS = max(*SMA_WINDOWS, VOLATILITY_WINDOW)


def with_base_indicators(closes: DataFrame, series: Series = DAILY_SERIES) -> DataFrame:
    """Add returns, moving averages, volatility and targets to forward-filled closes.

    Warm-up rows are dropped. The last row of each series is kept, with a null ``next_close``.
    """
    # Filtering by row position rather than indicator value lets Spark prune unused indicators.
    is_warmed_up = is_window_full("close_px", series, WARM_UP_ROWS)
    return (
        closes.withColumn("_is_warm", is_warmed_up)
        .transform(with_changes, series=series)
        .transform(with_targets, series=series)
        .transform(with_volatility, series=series)
        .transform(with_moving_averages, series=series)
        .filter("_is_warm AND ret IS NOT NULL")
        .drop("_is_warm")
    )


def build_labelled_features(closes: DataFrame) -> DataFrame:
    """Build the base feature table from forward-filled daily closes, keeping only complete rows."""
    labelled = with_base_indicators(closes).filter("next_close IS NOT NULL")
    return labelled.selectExpr(*DAY_KEY, *BASE_COLUMNS)


def build_base_features(
    bars: DataFrame, scope: StudyScope = DEFAULT_STUDY_SCOPE, cutoff: date | None = None
) -> DataFrame:
    """Build base features from raw bars in ``scope``, optionally only for days before ``cutoff``."""
    closes = get_filled_closes(bars.filter(in_scope(scope)))
    if cutoff is not None:
        # Indicators only use past rows, but the last label needs the next close, whatever its date.
        prev_date = coalesce(lag("trade_date").over(DAILY_SERIES.ordered), "trade_date")
        closes = (
            closes.withColumn("_needed", prev_date < cutoff)
            .filter("_needed")
            .drop("_needed")
        )
    return build_labelled_features(closes)


def _filter_valid_model_rows(df: DataFrame) -> DataFrame:
    return df.filter(is_finite("rsi", "ret"))


def with_rsi_trimmed(base_df: DataFrame) -> DataFrame:
    """Add ``rsi`` and keep only rows valid for modelling, with a finite RSI and return."""
    return _filter_valid_model_rows(with_rsi(base_df)).drop("mean_gain", "mean_loss")


def model_rows(base_df: DataFrame) -> DataFrame:
    """Return the ``with_rsi_trimmed`` rows with ``macd``, ``signal_line`` and ``target_diff``."""
    return _filter_valid_model_rows(with_macd(with_rsi(base_df))).selectExpr(
        *base_df.columns,
        "rsi",
        "macd",
        "signal_line",
        "next_close - close_px AS target_diff",
    )


def build_scoring_rows(closes: DataFrame) -> DataFrame:
    """Build scoring input from forward-filled closes, requiring all eight features to be finite.

    Unlike ``model_rows``, this keeps the last day of each series, whose ``next_close`` is null.
    """
    features = with_macd(with_rsi(with_base_indicators(closes)))
    scorable = features.filter(is_finite(*MODEL_FEATURES))
    return scorable.selectExpr(*DAY_KEY, *MODEL_FEATURES, "next_close")


def with_time_split(
    df: DataFrame, train_fraction: float = TRAIN_FRACTION, series: Series = DAILY_SERIES
) -> DataFrame:
    """Split each series by time into 'train' then 'test', adding ``row_no`` and ``split_name``."""
    numbered = df.withColumns(
        {
            "row_no": count("*").over(series.so_far),
            "_rows": count("*").over(series.whole),
        }
    )
    return numbered.selectExpr(
        "* EXCEPT (_rows)",
        f"if(row_no <= floor(_rows * {train_fraction!r}D), 'train', 'test') AS split_name",
    )


def summarise_split(split_df: DataFrame) -> DataFrame:
    """Return the train and test row counts and the split boundary dates for each symbol."""
    return split_df.groupBy("symbol").agg(
        expr(f"count_if({IS_TRAINING}) AS train_rows"),
        expr(f"count_if({IS_TEST}) AS test_rows"),
        expr(f"max(trade_date) FILTER (WHERE {IS_TRAINING}) AS last_train_date"),
        expr(f"min(trade_date) FILTER (WHERE {IS_TEST}) AS first_test_date"),
    )


def with_balanced_weight(
    class_counts: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add a sample weight that gives every class in a group the same total weight.

    Expects one row per group and class, with the sample count in ``class_rows``.
    """
    mean_class_size = avg("class_rows").over(Window.partitionBy(*keys))
    return class_counts.withColumn(output_col, mean_class_size / col("class_rows"))

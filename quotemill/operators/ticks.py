"""Intraday operators. Ticks can be heavily skewed by symbol, so no step needs a symbol in one task."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lag, last, lead, lit, max_by

from quotemill.functions.indicators import relative_strength
from quotemill.functions.numeric import finite_or_null, is_finite
from quotemill.functions.series import MINUTE_SERIES, TICK_SERIES
from quotemill.operators.features import (
    BASE_COLUMNS,
    WARM_UP_ROWS,
    with_base_indicators,
)
from quotemill.operators.indicators import (
    with_changes,
    with_gains_and_losses,
    with_moving_averages,
    with_rsi,
    with_volatility,
)
from quotemill.operators.segments import (
    BORROWED,
    SEGMENT,
    SegmentedSeries,
    split_series,
)
from quotemill.operators.smoothing import (
    MACD_SPANS,
    corrected_averages,
    macd_columns,
    compute_segment_averages,
    with_long_exponential_averages,
    with_start_offsets,
)
from quotemill.settings import RSI_HIGH, RSI_WINDOW, SMA_WINDOWS, VOLATILITY_WINDOW
from quotemill.workspace import materialize

# The tick before a crossing needs its own full window, plus one row for the first price change.
RSI_CROSSING_LOOKBACK = RSI_WINDOW + 1

_IS_OWN_ROW = f"NOT {BORROWED}"


def filter_timestamped_ticks(ticks: DataFrame) -> DataFrame:
    """Keep ticks with a non-null symbol and timestamp, without deduplicating."""
    return ticks.filter("symbol IS NOT NULL AND ts IS NOT NULL")


def filter_priced_ticks(ticks: DataFrame) -> DataFrame:
    """Keep ticks with a symbol, a timestamp and a finite price, without deduplicating."""
    return filter_timestamped_ticks(ticks).filter(is_finite("price"))


def _segment_priced_ticks(ticks: DataFrame) -> SegmentedSeries:
    # Count before filtering so that only the file footers need to be read.
    return split_series(filter_priced_ticks(ticks), TICK_SERIES, at_most=ticks.count())


def daily_bars(ticks: DataFrame) -> DataFrame:
    """Aggregate OHLC prices and the closing tick per symbol and day. Duplicates affect neither.

    ``deciding_ticks`` holds the four ticks that set the prices, which are enough to recompute them.
    """
    tick_struct = "struct(ts, tick_id, price)"
    ohlc_ticks = f"min({tick_struct}), max_by({tick_struct}, price), min_by({tick_struct}, price), max({tick_struct})"
    return (
        filter_priced_ticks(ticks)
        .groupBy("symbol", expr("date(ts) AS trade_date"))
        .agg(
            expr(f"min({tick_struct}).price AS open_px"),
            expr("max(price) AS high_px"),
            expr("min(price) AS low_px"),
            expr(f"max({tick_struct}).price AS close_px"),
            expr(f"max({tick_struct}).tick_id AS close_tick_id"),
            expr("count(*) AS row_count"),
            expr(f"array({ohlc_ticks}) AS deciding_ticks"),
        )
    )


def forward_fill(ticks: DataFrame) -> DataFrame:
    """Forward-fill the last finite price, adding ``filled_price``, ``source_tick_id``, ``gap_rows``.

    A gap may span any number of segments.
    """
    timestamped_df = filter_timestamped_ticks(ticks).withColumn(
        "price", finite_or_null("price")
    )
    segmented = split_series(timestamped_df, TICK_SERIES, at_most=ticks.count())
    within = segmented.within
    across = segmented.across
    row_number = count("*").over(within.so_far)
    quote = expr("CASE WHEN price IS NOT NULL THEN struct(_row, tick_id, price) END")

    # Row numbers are relative to the series here, and to the segment elsewhere.
    last_quote = expr(
        """CASE WHEN _last IS NOT NULL
                THEN struct(_start + _last._row AS _row, _last.tick_id, _last.price) END"""
    )
    prior_quotes_df = (
        segmented.summarise(
            segmented.split_rows.withColumn("_row", row_number),
            count("*").alias("_rows"),
            F.max(quote).alias("_last"),
        )
        .withColumn("_start", coalesce(F.sum("_rows").over(across.earlier), lit(0)))
        .withColumn(
            "_inherited", last(last_quote, ignorenulls=True).over(across.earlier)
        )
    )
    filled_df = segmented.rows.withColumn("_row", row_number).withColumn(
        "_own", last(quote, ignorenulls=True).over(within.so_far)
    )
    return segmented.attach(
        filled_df, prior_quotes_df, "_start", "_inherited"
    ).selectExpr(
        *ticks.columns,
        "coalesce(_own.price, _inherited.price) AS filled_price",
        "coalesce(_own.tick_id, _inherited.tick_id) AS source_tick_id",
        "coalesce(_row - _own._row, _start + _row - _inherited._row) AS gap_rows",
    )


def returns(ticks: DataFrame) -> DataFrame:
    """Return priced ticks with ``ret``, the simple return since the previous priced tick."""
    segmented = _segment_priced_ticks(ticks)
    returns_df = with_changes(segmented.with_lookback(1), "price", segmented.within)
    return returns_df.filter(_IS_OWN_ROW).select(*ticks.columns, "ret")


def moving_averages(
    ticks: DataFrame, windows: tuple[int, ...] = SMA_WINDOWS
) -> DataFrame:
    """Return priced ticks with a simple moving average ``sma_<n>`` for each window length."""
    segmented = _segment_priced_ticks(ticks)
    lookback_df = segmented.with_lookback(max(windows))
    sma_df = with_moving_averages(lookback_df, "price", segmented.within, windows)
    return sma_df.filter(_IS_OWN_ROW).select(
        *ticks.columns, *(f"sma_{n}" for n in windows)
    )


def rsi(ticks: DataFrame, window: int = RSI_WINDOW) -> DataFrame:
    """Return priced ticks with ``mean_gain``, ``mean_loss`` and ``rsi``."""
    segmented = _segment_priced_ticks(ticks)
    rsi_df = with_rsi(
        segmented.with_lookback(window), "price", segmented.within, window
    )
    return rsi_df.filter(_IS_OWN_ROW).select(
        *ticks.columns, "mean_gain", "mean_loss", "rsi"
    )


def find_rsi_crossings(
    segmented: SegmentedSeries, threshold: int = RSI_HIGH
) -> DataFrame:
    """Return ticks where ``rsi`` exceeds ``threshold`` and the previous tick's RSI did not."""
    # Cross-multiply to avoid rounding error from division at the threshold.
    gain_loss_ratio = Fraction(threshold, 100 - threshold)
    is_high = expr(
        f"coalesce({gain_loss_ratio.denominator} * gains > {gain_loss_ratio.numerator} * losses, false)"
    )
    return (
        with_gains_and_losses(
            segmented.with_lookback(RSI_CROSSING_LOOKBACK), "price", segmented.within
        )
        .withColumn("is_high", is_high)
        .withColumn("was_high", lag("is_high").over(segmented.within.ordered))
        .filter(f"{_IS_OWN_ROW} AND is_high AND NOT was_high")
        .withColumn("rsi", relative_strength("gains", "losses"))
    )


def volatility(ticks: DataFrame, window: int = VOLATILITY_WINDOW) -> DataFrame:
    """Return priced ticks with rolling ``volatility`` and the per-symbol ``mean_volatility``.

    Values within floating-point tolerance of the mean are set to the mean, so a series with
    constant volatility never exceeds its average.
    """
    segmented = _segment_priced_ticks(ticks)
    volatility_df = with_volatility(
        segmented.with_lookback(window), "price", segmented.within, window
    )
    volatility_df = materialize(
        volatility_df.filter(_IS_OWN_ROW).select(*ticks.columns, "volatility"), "swings"
    )
    # Clamp the mean to [min, max]: summing many equal values accumulates floating-point error.
    mean_expr = "least(greatest(avg(volatility), min(volatility)), max(volatility)) AS mean_volatility"
    # Materialize the means to get a plain join, where Spark can split skewed partitions.
    means_df = materialize(
        volatility_df.groupBy("symbol").agg(expr(mean_expr)), "mean-swings"
    )
    tolerance = f"{window * math.ulp(1)!r}D * (abs(price) + volatility)"
    is_near_mean = (
        f"volatility > 0 AND abs(volatility - mean_volatility) <= {tolerance}"
    )
    return volatility_df.join(means_df, "symbol").selectExpr(
        *ticks.columns,
        f"if({is_near_mean}, mean_volatility, volatility) AS volatility",
        "mean_volatility",
    )


def macd(ticks: DataFrame) -> DataFrame:
    """Return priced ticks with ``ema_12``, ``ema_26``, ``macd`` and ``signal_line``."""
    segmented = _segment_priced_ticks(ticks)
    ema_df = with_long_exponential_averages(segmented, "price", MACD_SPANS)
    return ema_df.withColumns(macd_columns()).select(
        *ticks.columns, "ema_12", "ema_26", "macd", "signal_line"
    )


def update_macd(state_df: DataFrame, ticks: DataFrame) -> DataFrame:
    """Incrementally update ``tick_count``, ``last_tick_id``, EMAs and MACD per symbol in ``ticks``.

    ``state_df`` holds this state for all earlier ticks, so they do not need to be reread.
    """
    segmented = _segment_priced_ticks(ticks)
    last_tick = expr("max_by(tick_id, _row) AS last_tick_id")
    new_segments_df = compute_segment_averages(
        segmented.rows, "price", segmented.within, MACD_SPANS, last_tick
    )
    # Treat each symbol's prior state as an extra segment preceding the new ones.
    prior_segments_df = state_df.selectExpr(
        "*", f"-1 AS {SEGMENT}", "tick_count AS _rows", "double(NULL) AS _first"
    )
    all_segments_df = new_segments_df.unionByName(
        prior_segments_df.select(*new_segments_df.columns)
    )
    state_cols = ["last_tick_id", *(f"ema_{span}" for span in MACD_SPANS)]
    return (
        with_start_offsets(all_segments_df, segmented.across, MACD_SPANS)
        .withColumns(corrected_averages("_rows", MACD_SPANS))
        .filter(f"{SEGMENT} >= 0")
        .groupBy("symbol")
        .agg(
            expr("max(_start + _rows) AS tick_count"),
            *(max_by(name, SEGMENT).alias(name) for name in state_cols),
        )
        .withColumns(macd_columns())
    )


def minute_features(ticks: DataFrame) -> DataFrame:
    """Build the base feature table from one-minute bars per symbol, skipping minutes without ticks."""
    minute_start = expr("ts - make_dt_interval(0, 0, 0, extract(SECOND FROM ts))")
    minute_ticks_df = filter_priced_ticks(ticks).withColumn(
        "minute_start", minute_start
    )
    bars_df = minute_ticks_df.groupBy("symbol", "minute_start").agg(
        expr("max(struct(ts, tick_id, price)).price AS close_px")
    )
    segmented = split_series(
        bars_df, MINUTE_SERIES, at_most=ticks.count(), source=minute_ticks_df
    )
    # A bar's label depends on the next bar, so the next bar's segment emits the row.
    lookback_df = segmented.with_lookback(WARM_UP_ROWS).withColumn(
        "_next_borrowed", lead(BORROWED).over(segmented.within.ordered)
    )
    return (
        with_base_indicators(lookback_df, segmented.within)
        .filter("NOT _next_borrowed")
        .selectExpr("symbol", "minute_start", *BASE_COLUMNS)
    )

"""Exponential moving averages (EMAs) and MACD, computed as window sums entirely in the JVM.

An EMA of span ``s`` is seeded with the first value and has smoothing factor ``2 / (s + 1)``. Its
distance from the price is therefore the sum of all past price changes, each multiplied by
``decay = 1 - 2 / (s + 1)`` once per elapsed row. ``with_decayed_sums`` computes these sums.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, first, lag, lit

from quotemill.functions.series import DAILY_SERIES, Series
from quotemill.operators.segments import SegmentedSeries
from quotemill.settings import FAST_SPAN, SIGNAL_SPAN, SLOW_SPAN

MACD_SPANS = (FAST_SPAN, SLOW_SPAN, SIGNAL_SPAN)


def decay_factor(span: int) -> float:
    """Return the per-row decay factor, ``1 - alpha``, for an EMA of the given span."""
    if span < 2:
        raise ValueError(
            f"An exponential average needs a span of at least 2, not {span}"
        )
    return (span - 1) / (span + 1)


def with_decayed_sums(
    rows: DataFrame,
    keys: Sequence[str],
    position_col: str,
    sum_specs: Mapping[str, tuple[str, float]],
) -> DataFrame:
    """For each ``name: (value, rate)``, add the running sum of ``value * rate ** age``.

    A row's age is its distance behind the current row in the integer ``position_col``. Dividing
    each value by ``rate ** position`` would reduce this to a plain running sum, but overflows.
    Instead, positions are grouped into blocks and values are scaled relative to the block midpoint.
    Each row combines its block's running sum with the previous block's total. Older values have
    decayed by over 50 orders of magnitude, far beyond the 16-digit precision of a double.
    """
    blocks = {}
    scaled = {}
    previous_sums = {}
    running_sums = {}
    results = {}
    for name, (value, rate) in sum_specs.items():
        size = _block_size(rate)
        block_col = f"_block_{size}"
        weight = f"exp({math.log(rate)!r}D * ({position_col} % {size} - {size // 2}))"
        previous_block_window = (
            Window.partitionBy(*keys).orderBy(block_col).rangeBetween(-1, -1)
        )
        blocks[block_col] = expr(f"{position_col} div {size}")
        scaled[f"_scaled_{name}"] = expr(f"({value}) / {weight}")
        running_sums[f"_running_{name}"] = F.sum(f"_scaled_{name}").over(
            Series((*keys, block_col), (position_col,)).so_far
        )
        previous_sums[f"_previous_{name}"] = F.sum(f"_scaled_{name}").over(
            previous_block_window
        )
        results[name] = expr(
            f"{weight} * (_running_{name} + {rate**size!r}D * coalesce(_previous_{name}, 0D))"
        )
    return (
        rows.withColumns(blocks | scaled)
        .withColumns(running_sums)
        .withColumns(previous_sums)
        .withColumns(results)
        .drop(*blocks, *scaled, *previous_sums, *running_sums)
    )


def _block_size(rate: float) -> int:
    """Return the number of positions over which a weight decays to between 1e-50 and 1e-200.

    Sizes come from the sequence 2, 8, 32, ... so that similar rates share one block and one sort.
    """
    max_size = math.log(1e-200) / math.log(rate)
    return 2 * 4 ** int(math.log(max_size / 2, 4))


def with_exponential_averages(
    rows: DataFrame,
    price: str = "close_px",
    series: Series = DAILY_SERIES,
    spans: Sequence[int] = (FAST_SPAN, SLOW_SPAN),
) -> DataFrame:
    """Add ``ema_<span>`` for each span. Prices must not be null."""
    ordered_window = series.ordered
    price_delta = (
        f"if({price} IS NULL, raise_error('Cannot average a missing {price}'),"
        f" coalesce(_before - {price}, 0D))"
    )
    lagged = rows.withColumns(
        {
            "_row": F.row_number().over(ordered_window),
            "_before": lag(price).over(ordered_window),
        }
    )
    sum_specs = {f"ema_{span}": (price_delta, decay_factor(span)) for span in spans}
    ema_cols = {
        name: expr(f"{price} + {rate!r}D * {name}")
        for name, (_, rate) in sum_specs.items()
    }
    summed = with_decayed_sums(lagged, series.keys, "_row", sum_specs)
    return summed.withColumns(ema_cols).drop("_row", "_before")


def macd_columns(
    fast: int = FAST_SPAN, slow: int = SLOW_SPAN, signal: int = SIGNAL_SPAN
) -> dict[str, Column]:
    """Build ``macd`` and ``signal_line`` from price EMAs with three distinct spans.

    The signal line is an EMA of a difference of EMAs. By partial fractions, the EMA (decay
    ``c``) of an EMA (decay ``d``) is ``ema_c + (1 - c) d / (d - c) * (ema_d - ema_c)``,
    so no second pass over the series is needed.
    """

    def build_signal_term(span: int) -> str:
        factor = (
            (1 - decay_factor(signal))
            * decay_factor(span)
            / (decay_factor(span) - decay_factor(signal))
        )
        return f"{factor!r}D * (ema_{span} - ema_{signal})"

    return {
        "macd": expr(f"ema_{fast} - ema_{slow}"),
        "signal_line": expr(f"{build_signal_term(fast)} - {build_signal_term(slow)}"),
    }


def with_macd(
    rows: DataFrame,
    price: str = "close_px",
    series: Series = DAILY_SERIES,
    spans: tuple[int, int, int] = MACD_SPANS,
) -> DataFrame:
    """Add ``macd`` (fast EMA minus slow EMA) and ``signal_line`` (the EMA of ``macd``)."""
    fast, slow, signal = spans
    ema_df = with_exponential_averages(rows, price, series, spans)
    if signal in (fast, slow):
        macd_df = ema_df.withColumn("macd", expr(f"ema_{fast} - ema_{slow}"))
        signal_df = with_exponential_averages(macd_df, "macd", series, [signal])
        result = signal_df.withColumn("signal_line", col(f"ema_{signal}"))
    else:
        result = ema_df.withColumns(macd_columns(*spans))
    return result.drop(*(f"ema_{span}" for span in spans))


def compute_segment_averages(
    rows: DataFrame,
    price: str,
    within_segment: Series,
    spans: Sequence[int],
    *extra_aggs: Column,
) -> DataFrame:
    """Return each segment's row count (``_rows``), first price (``_first``) and final local EMAs,
    seeded with that price. ``extra_aggs`` may reference the row number ``_row``."""
    ordered_window = within_segment.ordered
    numbered = rows.withColumns(
        {
            "_row": F.row_number().over(ordered_window),
            "_first": first(price).over(within_segment.whole),
            "_rows": count("*").over(within_segment.whole),
        }
    )
    final_emas = [expr(f"""first(_first) + {1 - decay_factor(span)!r}D
                * sum(({price} - _first) * exp({math.log(decay_factor(span))!r}D * (_rows - _row)))
                AS ema_{span}""") for span in spans]
    return numbered.groupBy(*within_segment.keys).agg(
        count("*").alias("_rows"),
        first("_first").alias("_first"),
        *final_emas,
        *extra_aggs,
    )


def with_start_offsets(
    segments: DataFrame, across_segments: Series, spans: Sequence[int]
) -> DataFrame:
    """Add ``_offset_<span>`` to the output of ``compute_segment_averages``: the full-series EMA
    just before the segment starts, minus the segment's first price.

    The full-series EMA at the segment's n-th row is the local EMA plus ``offset * decay ** n``.
    """
    ordered_window = across_segments.ordered
    lagged = segments.withColumns(
        {"_start": coalesce(F.sum("_rows").over(across_segments.earlier), lit(0))}
        | {f"_end_{span}": lag(f"ema_{span}").over(ordered_window) for span in spans}
    )
    offset_specs = {
        f"_offset_{span}": (f"coalesce(_end_{span} - _first, 0D)", decay_factor(span))
        for span in spans
    }
    return with_decayed_sums(lagged, across_segments.keys, "_start", offset_specs)


def corrected_averages(row_number: str, spans: Sequence[int]) -> dict[str, Column]:
    """Convert each segment-local ``ema_<span>`` at ``row_number`` to the full-series EMA."""
    return {
        f"ema_{span}": expr(
            f"ema_{span}"
            f" + coalesce(_offset_{span} * exp({math.log(decay_factor(span))!r}D * {row_number}), 0D)"
        )
        for span in spans
    }


def with_long_exponential_averages(
    segmented: SegmentedSeries, price: str, spans: Sequence[int]
) -> DataFrame:
    """Like ``with_exponential_averages``, for series that are split across multiple tasks."""
    within_segment = segmented.within
    local_emas = with_exponential_averages(
        segmented.rows.withColumn("_nth", F.row_number().over(within_segment.ordered)),
        price,
        within_segment,
        spans,
    )
    offsets = with_start_offsets(
        compute_segment_averages(segmented.split_rows, price, within_segment, spans),
        segmented.across,
        spans,
    )
    offset_cols = [f"_offset_{span}" for span in spans]
    joined = segmented.attach(local_emas, offsets, *offset_cols)
    return joined.withColumns(corrected_averages("_nth", spans)).drop(
        "_nth", *offset_cols
    )

"""Data quality checks on raw daily bars for issues that would distort row-based indicators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    first,
    lag,
    last,
    lead,
    max_by,
    row_number,
    sort_array,
    try_divide,
    when,
)

from quotemill.functions.numeric import finite_or_null, is_finite
from quotemill.functions.series import DAILY_SERIES, DAY_KEY, Series
from quotemill.operators.cleaning import forward_fill
from quotemill.operators.indicators import with_run_length

# Currencies do not triple and immediately revert, so such a move suggests a misplaced decimal.
SPIKE_FACTOR = 3
SPIKE_WINDOW_RADIUS = 2


def profile_missing_values(
    df: DataFrame, fields: Sequence[str], series: Series = DAILY_SERIES
) -> DataFrame:
    """Profile null and non-finite values per series and field: the total count, the leading count
    (which cannot be forward-filled) and the longest consecutive gap."""
    running_window = series.so_far
    # Track the row number of each field's last finite value; the distance to it is the gap length.
    last_valid_rows = df.withColumn(
        "_row", count("*").over(running_window)
    ).withColumns(
        {
            name: F.max(when(is_finite(name), col("_row"))).over(running_window)
            for name in fields
        }
    )
    field_stats = ", ".join(
        f"""struct('{name}' AS field_name,
                   count(*) AS row_count,
                   count_if(NOT {name} <=> _row) AS missing_count,
                   any(NOT {name} <=> _row) AS has_missing,
                   count_if({name} IS NULL) AS leading_missing,
                   max(_row - coalesce({name}, 0)) AS longest_gap)""" for name in fields
    )
    return (
        last_valid_rows.groupBy(*series.keys)
        .agg(expr(f"array({field_stats}) AS _findings"))
        .selectExpr(*series.keys, "inline(_findings)")
    )


def audit_history(bars: DataFrame) -> DataFrame:
    """Report duplicates, restatements, missing weekdays, invalid closes and flat runs by symbol."""
    days = (
        bars.groupBy(*DAY_KEY, "bar_id")
        .agg(
            count("*").alias("copies"),
            first(finite_or_null("close_px")).alias("close_px"),
        )
        .groupBy(*DAY_KEY)
        .agg(
            F.sum("copies").alias("deliveries"),
            count("*").alias("versions"),
            max_by("close_px", "bar_id").alias("close_px"),
        )
        .withColumn("nonpositive", expr("close_px <= 0"))
    )
    runs = with_run_length(forward_fill(days, ["close_px"]), "close_px", "flat_rows")
    expected_weekdays = f"{_weekdays_before('max(trade_date) + 1')} - {_weekdays_before('min(trade_date)')}"
    return runs.groupBy("symbol").agg(
        expr("sum(deliveries) AS raw_rows"),
        expr("sum(deliveries - versions) AS repeated_rows"),
        expr("count(*) AS day_count"),
        expr("count_if(versions > 1) AS restated_days"),
        expr("min(trade_date) AS first_date"),
        expr("max(trade_date) AS last_date"),
        expr(
            f"{expected_weekdays} - count_if(weekday(trade_date) < 5) AS absent_weekdays"
        ),
        expr("count_if(nonpositive) AS nonpositive_closes"),
        expr("max(if(close_px IS NULL, 0, flat_rows)) AS longest_flat_run"),
    )


def detect_spikes(
    closes: DataFrame, factor: float = SPIKE_FACTOR, radius: int = SPIKE_WINDOW_RADIUS
) -> DataFrame:
    """Return closes at least ``factor`` times above or below a positive ``usual_close``.

    ``usual_close`` is the rolling median of the close and ``radius`` quotes on either side, padded
    at the edges with the series' first and last quotes. It tracks a level shift immediately and
    tolerates up to ``radius`` outliers. Consecutive equal closes are collapsed to their first date,
    with the run length in ``spike_rows``. Missing closes are skipped.
    """
    ordered_window = DAILY_SERIES.ordered
    full_window = DAILY_SERIES.whole
    helper_cols = {
        "_row": row_number().over(ordered_window),
        "_before": lag("close_px").over(ordered_window),
    }
    neighbours = [
        coalesce(
            shift_fn("close_px", offset).over(ordered_window),
            edge_fn("close_px").over(full_window),
        )
        for shift_fn, edge_fn in ((lag, first), (lead, last))
        for offset in range(1, radius + 1)
    ]
    return (
        closes.filter(is_finite("close_px"))
        .withColumns(helper_cols)
        .filter("NOT close_px <=> _before")
        .select(
            *closes.columns,
            sort_array(array("close_px", *neighbours))[radius].alias("usual_close"),
            (lead("_row").over(ordered_window) - col("_row"))
            .cast("long")
            .alias("spike_rows"),
        )
        .filter("usual_close > 0")
        .withColumn("spike_ratio", try_divide("close_px", "usual_close"))
        .filter(f"spike_ratio >= {factor!r}D OR spike_ratio <= 1 / {factor!r}D")
    )


def _weekdays_before(date_expr: str) -> str:
    """Build SQL that counts weekdays from Monday 0001-01-01 up to, but excluding, ``date_expr``."""
    return f"(datediff({date_expr}, DATE '0001-01-01') div 7 * 5 + least(weekday({date_expr}), 5))"

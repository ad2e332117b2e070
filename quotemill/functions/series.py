"""Partitioning, ordering and window specs for time series."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Window, WindowSpec


@dataclass(frozen=True)
class Series:
    """Window specs for series partitioned by ``keys``; ``order`` must be unique per series.

    All frames share the same partitioning and ordering, so together they need a single shuffle
    and sort. Each series is processed by one task. This suits daily data, where the calendar
    bounds the series length; see ``operators.segments`` for unbounded series.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]

    @cached_property
    def ordered(self) -> WindowSpec:
        """Ordered window for ``lag``, ``lead`` and ``row_number``."""
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    @cached_property
    def so_far(self) -> WindowSpec:
        """Expanding window that includes the current row."""
        return self.ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    @cached_property
    def earlier(self) -> WindowSpec:
        """Expanding window that excludes the current row."""
        return self.before_last(1)

    @cached_property
    def whole(self) -> WindowSpec:
        """Unbounded window over the entire series."""
        return self.ordered.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    def trailing(self, window_size: int) -> WindowSpec:
        """Return a sliding window of ``window_size`` rows, up to and including the current row."""
        return self.ordered.rowsBetween(1 - window_size, Window.currentRow)

    def before_last(self, offset: int) -> WindowSpec:
        """Return an expanding window that ends ``offset`` rows before the current row."""
        return self.ordered.rowsBetween(Window.unboundedPreceding, -offset)


DAILY_SERIES = Series(("symbol",), ("trade_date",))
MINUTE_SERIES = Series(("symbol",), ("minute_start",))
TICK_SERIES = Series(("symbol",), ("ts", "tick_id"))

DAY_KEY = ("symbol", "trade_date")

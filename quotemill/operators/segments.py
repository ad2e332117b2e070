"""Window calculations on series that are too long for one task.

A long series is range-partitioned into segments of similar size, and windows run per segment.
A segment gets the state it needs from earlier segments in one of two ways:

* ``with_lookback`` copies in the immediately preceding rows, for trailing windows;
* ``summarise`` and ``attach`` join in one row computed from all segments, for running totals,
  fills and recurrences.

Boundaries (cuts) are based on row counts rather than time intervals, so a burst of rows with the
same timestamp can still be split. They are sampled, but only affect load balancing, never results.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    collect_list,
    collect_set,
    dense_rank,
    desc,
    expr,
    lead,
    lit,
    size,
    struct,
)

from quotemill.functions.series import Series
from quotemill.settings import SEED
from quotemill.workspace import (
    TASKS_PER_SLOT,
    materialize,
    repartition_by_keys,
    get_parallelism,
)

SEGMENT = "_segment"
IS_SPLIT = "_is_split"
BORROWED = "_borrowed"

# Session config that sets the rows per segment instead of deriving it from the input size.
SEGMENT_ROWS_SETTING = "spark.quotemill.segmentRows"
MIN_SEGMENT_ROWS = 100_000
MAX_SEGMENT_ROWS = 2_000_000

# One task can process this many rows in about the time it takes to compute the boundaries.
SMALL_INPUT_ROWS = 500_000

# Beyond this count, segments get larger instead of more numerous. This bounds every broadcast in
# this module: one boundary, or one summary row, per segment of a split series.
MAX_SEGMENTS = 250_000
_SAMPLES_PER_SEGMENT = 32


@dataclass(frozen=True)
class SegmentedSeries:
    """Segmented series data. ``located`` holds the rows with ``_segment`` and ``_is_split``."""

    located: DataFrame
    series: Series
    has_cuts: bool
    has_repeats: bool

    @cached_property
    def within(self) -> Series:
        """The series spec for windows over the rows within one segment."""
        return Series((*self.series.keys, SEGMENT), self.series.order)

    @cached_property
    def across(self) -> Series:
        """The series spec for windows across segments, for use on the output of ``summarise``."""
        return Series(self.series.keys, (SEGMENT,))

    @cached_property
    def rows(self) -> DataFrame:
        """The deduplicated rows, partitioned for windows over ``within``."""
        return self._gathered(self.located)

    @cached_property
    def split_rows(self) -> DataFrame:
        """The ``rows`` of the series that were split, reusing the same scan and shuffle."""
        if not self.has_cuts:
            return self.rows.limit(0)
        # A plain filter would be pushed down below the shuffle and prevent exchange reuse.
        flagged = self.rows.groupBy(*self.rows.columns).agg(
            bool_or(IS_SPLIT).alias("_wanted")
        )
        return flagged.filter("_wanted").drop("_wanted")

    def with_lookback(self, count: int) -> DataFrame:
        """Return ``rows`` plus copies of at least ``count`` rows preceding each segment.

        The copies are flagged with ``_borrowed``. Drop them after computing the windows.
        """
        base_rows = self.located.withColumn(BORROWED, lit(False))
        return self._gathered(
            base_rows.unionByName(self._borrowed(count)) if self.has_cuts else base_rows
        )

    def summarise(self, df: DataFrame, *aggregates: Column) -> DataFrame:
        """Aggregate ``df``, which must derive from ``split_rows``, to one row per segment."""
        return df.groupBy(*self.within.keys).agg(*aggregates)

    def attach(self, df: DataFrame, summaries: DataFrame, *columns: str) -> DataFrame:
        """Broadcast join ``columns`` of ``summaries`` by segment. Unsplit series get nulls."""
        join_keys = list(self.within.keys)
        return df.join(
            broadcast(summaries.select(*join_keys, *columns)), join_keys, "left"
        )

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Repartition for windows and deduplicate in one shuffle, as duplicates share a segment."""
        keys = (self.within if self.has_cuts else self.series).keys
        partitioned = repartition_by_keys(df, *keys, is_uneven=self.has_cuts)
        return partitioned.distinct() if self.has_repeats else partitioned

    def _borrowed(self, count: int) -> DataFrame:
        keys = self.series.keys
        tails = collect_last_rows(
            self.located.filter(IS_SPLIT), self.within, count, "_tail"
        )
        tails = tails.withColumn("_end", F.sum(size("_tail")).over(self.across.so_far))
        # If a segment is shorter than the lookback, also include the tails of earlier segments.
        tail_window = Window.partitionBy(*keys).orderBy("_end")
        lookback = tails.select(
            *keys,
            lead(SEGMENT).over(tail_window).alias(SEGMENT),
            collect_list("_tail")
            .over(tail_window.rangeBetween(1 - count, 0))
            .alias("_tails"),
        )
        return lookback.filter(f"{SEGMENT} IS NOT NULL").selectExpr(
            *keys, SEGMENT, "inline(flatten(_tails))", f"true AS {BORROWED}"
        )


def collect_last_rows(
    df: DataFrame, series: Series, count: int, name: str
) -> DataFrame:
    """Collect the last ``count`` distinct rows of each series into the array column ``name``.

    Spark also applies the limit before the shuffle, so few extra rows are shuffled.
    """
    descending_window = Window.partitionBy(*series.keys).orderBy(
        *map(desc, series.order)
    )
    value_cols = [column for column in df.columns if column not in series.keys]
    return (
        df.withColumn("_from_end", dense_rank().over(descending_window))
        .filter(f"_from_end <= {count}")
        .groupBy(*series.keys)
        .agg(collect_set(struct(*value_cols)).alias(name))
    )


def split_series(
    df: DataFrame,
    series: Series,
    at_most: int | None = None,
    source: DataFrame | None = None,
) -> SegmentedSeries:
    """Split long series into segments, leaving short ones intact. Duplicate rows count once.

    Takes one scan to count the rows, skipped if the upper bound ``at_most`` is given, and one to
    sample them. If ``df`` is aggregated by the series' key and order columns, pass its ``source``,
    which is cheaper to scan.
    """
    may_have_duplicates = source is None
    scan_df = df if may_have_duplicates else source.select(*series.keys, *series.order)
    total_rows = scan_df.count() if at_most is None else at_most
    segment_rows = _target_segment_size(df.sparkSession, total_rows)
    max_boundaries = 0
    if total_rows > segment_rows:
        boundaries = materialize(
            _choose_boundaries(scan_df, series, segment_rows), "cuts"
        )
        max_boundaries, has_hot_keys = boundaries.agg(
            F.max("_number"), bool_or("_is_crowded")
        ).first()
    if not max_boundaries:
        unsplit = df.selectExpr("*", f"0 AS {SEGMENT}", f"false AS {IS_SPLIT}")
        return SegmentedSeries(
            unsplit, series, has_cuts=False, has_repeats=may_have_duplicates
        )
    if may_have_duplicates and has_hot_keys:
        df = _deduplicate_hot_keys(
            df, series, boundaries.filter("_is_crowded").select(*df.columns)
        )
    segmented = _assign_segments(df, series, boundaries, max_boundaries)
    return SegmentedSeries(
        segmented, series, has_cuts=True, has_repeats=may_have_duplicates
    )


def _choose_boundaries(df: DataFrame, series: Series, segment_rows: int) -> DataFrame:
    """Sample segment start rows, flagging those with enough duplicates to fill a segment."""
    samples_per_segment = min(_SAMPLES_PER_SEGMENT, segment_rows)
    row_number = F.row_number().over(series.ordered)
    return (
        df.sample(samples_per_segment / segment_rows, seed=SEED)
        .withColumn("_nth", row_number)
        .filter(f"_nth % {samples_per_segment} = 0")
        .groupBy(*df.columns)
        .agg(expr("count(*) > 1 AS _is_crowded"))
        .withColumn("_number", row_number)
    )


def _deduplicate_hot_keys(
    df: DataFrame, series: Series, hot_rows: DataFrame
) -> DataFrame:
    """Deduplicate hot keys before the shuffle, since no boundary can split identical rows."""
    join_condition = " AND ".join(
        f"row.{name} <=> cut.{name}" for name in (*series.keys, *series.order)
    )
    hot_keys = broadcast(hot_rows).alias("cut")
    return (
        df.alias("row")
        .join(hot_keys, expr(join_condition), "left_anti")
        .unionByName(hot_rows)
    )


def _assign_segments(
    df: DataFrame, series: Series, boundaries: DataFrame, max_boundaries: int
) -> DataFrame:
    """Add each row's segment ID: the number of boundaries at or before it in its series.

    The ID is computed one hexadecimal digit at a time, each from a lookup of at most 15 boundaries.
    """
    join_keys = [*series.keys, SEGMENT]
    sort_key = f"struct({', '.join(series.order)})"
    digit = " + ".join(f"if(get(_cuts, {i}) <= _place, 1, 0)" for i in range(15))
    segmented = df.selectExpr("*", f"{sort_key} AS _place", f"0 AS {SEGMENT}")
    for power in reversed(range(len(f"{max_boundaries:x}"))):
        stride = 16**power
        boundary_lookup = (
            boundaries.filter(f"_number % {stride} = 0 AND _number % {16 * stride} > 0")
            .withColumn(SEGMENT, expr(f"_number - _number % {16 * stride}"))
            .groupBy(*join_keys)
            .agg(expr(f"collect_list({sort_key}) AS _cuts"))
        )
        segmented = (
            segmented.drop("_cuts")
            .join(broadcast(boundary_lookup), join_keys, "left")
            .withColumn(SEGMENT, expr(f"{SEGMENT} + {stride} * ({digit})"))
        )
    is_split = f"{SEGMENT} > 0 OR _cuts IS NOT NULL AS {IS_SPLIT}"
    return segmented.selectExpr(*df.columns, SEGMENT, is_split)


def _target_segment_size(spark: SparkSession, total_rows: int) -> int:
    if configured := spark.conf.get(SEGMENT_ROWS_SETTING, None):
        target_rows = int(configured)
    elif total_rows <= SMALL_INPUT_ROWS:
        target_rows = SMALL_INPUT_ROWS
    else:
        rows_per_task = total_rows // (TASKS_PER_SLOT * get_parallelism(spark))
        target_rows = min(max(rows_per_task, MIN_SEGMENT_ROWS), MAX_SEGMENT_ROWS)
    return max(target_rows, total_rows // MAX_SEGMENTS + 1)

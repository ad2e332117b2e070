"""Summary statistics, z-scores and correlations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    expr,
    percentile_approx,
    row_number,
    stddev_pop,
    struct,
)

from quotemill.functions.numeric import finite_or_null
from quotemill.functions.series import DAILY_SERIES, Series
from quotemill.operators.segments import SegmentedSeries
from quotemill.workspace import repartition_by_keys

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
SUMMARY_COLUMNS = (
    "value_count",
    "mean_value",
    "std_value",
    "min_value",
    *QUARTILES,
    "max_value",
)

# Bounds the rank error of approximate quantiles at 1 / 5,000 of the row count.
SKETCH_ACCURACY = 5_000


def _summary_aggregates(value_col: str) -> list[Column]:
    # Merging partial aggregates can yield a tiny nonzero stddev for a constant column.
    is_constant = f"count({value_col}) > 1 AND min({value_col}) = max({value_col})"
    return [
        expr(f"count({value_col}) AS value_count"),
        expr(f"avg({value_col}) AS mean_value"),
        expr(f"if({is_constant}, 0D, stddev_samp({value_col})) AS std_value"),
        expr(f"min({value_col}) AS min_value"),
        expr(f"max({value_col}) AS max_value"),
    ]


def _interpolated_quartiles(value_template: str, last_rank: str) -> dict[str, Column]:
    """Build interpolated quartiles from a SQL template for the value at a zero-based ``{rank}``."""

    def interpolate_quantile(probability: float) -> Column:
        position = f"{probability}D * ({last_rank})"
        lower, upper = (
            value_template.format(rank=f"{func}({position})")
            for func in ("floor", "ceil")
        )
        return expr(f"{lower} + ({upper} - {lower}) * ({position} % 1)")

    return {
        name: interpolate_quantile(probability)
        for name, probability in QUARTILES.items()
    }


def unpivot_features(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Cast ``columns`` to double and unpivot them into ``feature`` and ``value``, keeping ``keys``."""
    numeric_df = df.selectExpr(
        *keys, *(f"double({name}) AS {name}" for name in columns)
    )
    return numeric_df.unpivot(list(keys), list(columns), "feature", "value")


def describe(
    df: DataFrame, columns: Sequence[str], series: Series = DAILY_SERIES
) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles per series and column.

    Non-finite values are ignored. Each series is collected in a single task; use
    ``describe_segments`` for series of unbounded length.
    """

    def build_summary(name: str) -> Column:
        sorted_values = expr(f"sort_array(collect_list({name})) AS _sorted")
        return struct(
            expr(f"'{name}' AS feature"), *_summary_aggregates(name), sorted_values
        )

    quartiles = _interpolated_quartiles("get(_sorted, int({rank}))", "value_count - 1")
    return (
        repartition_by_keys(df, *series.keys)
        .withColumns({name: finite_or_null(f"double({name})") for name in columns})
        .groupBy(*series.keys)
        .agg(array(*map(build_summary, columns)).alias("_summaries"))
        .selectExpr(*series.keys, "inline(_summaries)")
        .withColumns(quartiles)
        .selectExpr(*series.keys, "feature", *SUMMARY_COLUMNS)
    )


def describe_segments(segmented: SegmentedSeries, value_col: str) -> DataFrame:
    """Compute the ``describe`` statistics for series ordered and segmented by ``value_col``.

    A value's overall rank is its rank within its segment plus the sizes of the preceding segments.
    Quartiles are interpolated between the values at adjacent ranks, so they are exact.
    """
    keys = segmented.series.keys
    within = segmented.within
    across = segmented.across
    segment_size = count(value_col).alias("_size")
    segment_sizes_df = segmented.summarise(
        segmented.split_rows, segment_size
    ).withColumns(
        {
            "_smaller": F.sum("_size").over(across.earlier),
            "_total": F.sum("_size").over(across.whole),
        }
    )
    counted_df = segmented.rows.withColumns(
        {
            "_nth": count(value_col).over(within.so_far),
            "_size": count(value_col).over(within.whole),
        }
    )
    ranked_df = segmented.attach(
        counted_df, segment_sizes_df, "_smaller", "_total"
    ).selectExpr(
        *keys,
        value_col,
        "coalesce(_smaller, 0) + _nth - 1 AS _rank",
        "coalesce(_total, _size) - 1 AS _last_rank",
    )
    value_template = f"max({value_col}) FILTER (WHERE _rank = {{rank}})"
    quartiles = _interpolated_quartiles(value_template, "_last_rank")
    return (
        ranked_df.groupBy(*keys, "_last_rank")
        .agg(
            *_summary_aggregates(value_col),
            *(quartile.alias(name) for name, quartile in quartiles.items()),
        )
        .selectExpr(*keys, *SUMMARY_COLUMNS)
    )


def approximate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute the exact ``value_count`` and one column per named approximate quantile, by group.

    Bounded-size sketches are merged across tasks, so groups can be arbitrarily large.
    """
    sketch = percentile_approx(value_col, list(probabilities.values()), SKETCH_ACCURACY)
    quantile_exprs = [
        f"_quantiles[{index}] AS {name}" for index, name in enumerate(probabilities)
    ]
    return (
        df.groupBy(*keys)
        .agg(count(value_col).alias("value_count"), sketch.alias("_quantiles"))
        .selectExpr(*keys, "value_count", *quantile_exprs)
    )


def with_z_scores(
    df: DataFrame,
    columns: Sequence[str],
    window_spec: WindowSpec,
    negligible: float = 0.0,
) -> DataFrame:
    """Add ``z_<column>``, the z-score over ``window_spec`` using the population standard deviation.

    The score is 0 where the standard deviation is at most ``negligible`` times the absolute mean.
    """
    moments, z_scores = {}, {}
    for name in columns:
        moments[f"_mean_{name}"] = avg(name).over(window_spec)
        moments[f"_std_{name}"] = stddev_pop(name).over(window_spec)
        z_scores[f"z_{name}"] = expr(
            f"""CASE WHEN _std_{name} > {negligible!r}D * abs(_mean_{name})
                     THEN ({name} - _mean_{name}) / _std_{name} ELSE 0D END"""
        )
    return df.withColumns(moments).withColumns(z_scores).drop(*moments)


def rank_correlations(
    df: DataFrame, keys: Sequence[str], feature_cols: Sequence[str], target_col: str
) -> DataFrame:
    """Rank features per group by descending absolute Pearson ``correlation`` with ``target_col``.

    The correlation is null if either column is constant. Absolute correlations are rounded to
    nine decimals for ranking, and ties are broken by feature name.
    """
    # Spark's corr() fails on a constant column in ANSI mode.
    correlations = [
        expr(
            f"try_divide(covar_pop({name}, {target_col}), stddev_pop({name}) * stddev_pop({target_col}))"
            f" AS {name}"
        )
        for name in feature_cols
    ]
    rank_window = Window.partitionBy(*keys).orderBy(
        expr("round(abs(correlation), 9)").desc_nulls_last(), "feature"
    )
    return (
        df.groupBy(*keys)
        .agg(*correlations)
        .unpivot(list(keys), list(feature_cols), "feature", "correlation")
        .withColumn("feature_rank", row_number().over(rank_window))
    )


def compute_baseline_shift(
    df: DataFrame, keys: Sequence[str], feature_cols: Sequence[str], is_baseline: str
) -> DataFrame:
    """Measure drift per group and feature from the rows matching ``is_baseline`` to the rest.

    ``mean_shift`` is the change in mean in baseline standard deviations, or null for a constant
    baseline. ``outside_share`` is the fraction of non-baseline values outside the baseline range.
    Each group needs both baseline and non-baseline rows, and must fit in a single task.
    """
    group_window = Window.partitionBy(*keys)
    out_of_range_flags, drift_exprs = {}, []
    for name in feature_cols:
        baseline, comparison = (
            f"if({is_baseline}, {name}, NULL)",
            f"if({is_baseline}, NULL, {name})",
        )
        baseline_min, baseline_max = (
            expr(f"{func}({baseline})").over(group_window) for func in ("min", "max")
        )
        out_of_range_flags[f"_outside_{name}"] = ~expr(comparison).between(
            baseline_min, baseline_max
        )
        drift_exprs.append(f"""struct('{name}' AS feature,
                       try_divide(avg({comparison}) - avg({baseline}), stddev_pop({baseline})) AS mean_shift,
                       avg(int(_outside_{name})) AS outside_share)""")
    return (
        df.withColumns(out_of_range_flags)
        .groupBy(*keys)
        .agg(expr(f"array({', '.join(drift_exprs)}) AS _findings"))
        .selectExpr(*keys, "inline(_findings)")
        .filter("outside_share IS NOT NULL")
    )

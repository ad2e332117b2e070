"""Jobs that build, store and profile the feature table and prepare it for models."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, count_if

from quotemill.functions.numeric import is_finite
from quotemill.functions.series import DAILY_SERIES, DAY_KEY
from quotemill.operators.cleaning import get_filled_closes, in_scope
from quotemill.operators.features import (
    BASE_COLUMNS,
    BASE_SCHEMA,
    IS_TRAINING,
    build_base_features,
    model_rows,
    build_scoring_rows,
    summarise_split,
    with_balanced_weight,
    with_rsi_trimmed,
    with_time_split,
)
from quotemill.operators.flags import TREND_UP
from quotemill.operators.indicators import with_run_length
from quotemill.operators.regimes import (
    Z_FEATURES,
    standardized,
    standardize_features_expanding,
)
from quotemill.operators.statistics import (
    QUARTILES,
    approximate_quantiles,
    describe,
    unpivot_features,
    rank_correlations,
    compute_baseline_shift,
)
from quotemill.settings import MODEL_FEATURES, RSI_HIGH, DEFAULT_STUDY_SCOPE, StudyScope
from quotemill.sources.store import CsvTable, ParquetTable, store_tables
from quotemill.sources.tables import read_closes
from quotemill.workspace import (
    materialize,
    new_scratch_path,
    run_concurrently,
    repartition_by_keys,
)

__all__ = [
    "prepare_features",
    "model_features",
    "latest_indicator_screen",
    "trend_series",
    "describe_features",
    "approx_feature_quartiles",
    "time_split",
    "split_sizes",
    "balanced_class_weights",
    "standardize_features",
    "point_in_time_scores",
    "rank_feature_correlations",
    "feature_drift",
]

# Merge keys for each report that accompanies a feature table.
REPORT_KEYS = {"statistics": ("symbol", "feature"), "trend": DAY_KEY}


def get_feature_table(spark: SparkSession, output_dir: str) -> CsvTable:
    """Return the CSV table that ``prepare_features`` writes and the studies read."""
    return CsvTable(spark, f"{output_dir}/features", BASE_SCHEMA, keys=DAY_KEY)


def load_study_input(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> tuple[DataFrame, str]:
    """Load the stored feature table for a study and return it with the output directory.

    If given, ``output_dir`` must contain the table written by ``prepare_features``. Otherwise, the
    table is first built in a new scratch directory.
    """
    if output_dir is None:
        output_dir = new_scratch_path(spark, "study")
        features_df = get_feature_table(spark, output_dir).replace(
            build_base_features(read_closes(spark, data_dir))
        )
    else:
        features_df = get_feature_table(spark, output_dir).read()
    return repartition_by_keys(features_df, "symbol"), output_dir


def compute_model_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ``model_features`` rows, excluding MACD, from the bars without storing them."""
    return with_rsi_trimmed(build_base_features(read_closes(spark, data_dir)))


def _build_reports(features_df: DataFrame) -> dict[str, DataFrame]:
    return {
        "statistics": describe(features_df, BASE_COLUMNS),
        "trend": features_df.select(*DAY_KEY, "close_px", "sma_50"),
    }


def store_feature_reports(features_df: DataFrame, reports_dir: str) -> None:
    """Write a feature table's ``statistics`` report and ``trend`` chart data."""
    store_tables(features_df.sparkSession, reports_dir, **_build_reports(features_df))


def update_feature_reports(
    features_df: DataFrame,
    reports_dir: str,
    filter_affected: Callable[[DataFrame], DataFrame],
) -> None:
    """Refresh the stored reports for the symbols selected by ``filter_affected``."""
    spark = features_df.sparkSession

    def sync_report(name: str, report_df: DataFrame) -> None:
        schema = report_df.schema.toNullable().toDDL()
        table = ParquetTable(spark, f"{reports_dir}/{name}", schema, REPORT_KEYS[name])
        table.synchronize(report_df, part=filter_affected)

    reports = _build_reports(filter_affected(features_df))
    run_concurrently(
        spark,
        *(partial(sync_report, name, report_df) for name, report_df in reports.items()),
    )


def prepare_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: StudyScope = DEFAULT_STUDY_SCOPE,
) -> DataFrame:
    """Build the cleaned, labelled feature table used by all studies from the raw bars in ``scope``.

    Overwrites the ``features`` CSV table and the statistics and trend tables under ``reports`` in
    ``output_dir``, and returns the features read back from storage.
    """
    output_dir = output_dir or new_scratch_path(spark, "features")
    base_df = build_base_features(read_closes(spark, data_dir), scope)
    features_df = get_feature_table(spark, output_dir).replace(base_df)
    store_feature_reports(features_df, f"{output_dir}/reports")
    return features_df


def model_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the stored features with RSI, MACD, its signal line and the next-day price change.

    Models cannot use infinite returns, so those rows are quarantined in ``infinite_returns``.
    """
    features_df, output_dir = load_study_input(spark, data_dir, output_dir)
    store_tables(
        spark, output_dir, infinite_returns=features_df.filter(~is_finite("ret"))
    )
    return model_rows(features_df)


def latest_indicator_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's indicators on its latest day, which training drops as it has no label.

    If an indicator is missing that day, the symbol is omitted with no fallback to an earlier day.
    """
    latest_df = build_scoring_rows(
        get_filled_closes(read_closes(spark, data_dir))
    ).filter("next_close IS NULL")
    return latest_df.selectExpr(
        *DAY_KEY,
        *MODEL_FEATURES,
        f"{TREND_UP} AS trend_up",
        f"rsi > {RSI_HIGH} AS rsi_high",
    )


def trend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily close and 50-row SMA, with the trend direction and its run length."""
    trend_df = build_base_features(read_closes(spark, data_dir)).selectExpr(
        *DAY_KEY, "close_px", "sma_50", f"{TREND_UP} AS trend_up"
    )
    return with_run_length(trend_df, "trend_up", "trend_rows")


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles of each series' base features."""
    return describe(build_base_features(read_closes(spark, data_dir)), BASE_COLUMNS)


def approx_feature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of the eight model features, pooled across all series."""
    features_df = model_rows(build_base_features(read_closes(spark, data_dir)))
    unpivoted_df = unpivot_features(features_df, [], MODEL_FEATURES)
    return approximate_quantiles(unpivoted_df, ["feature"], "value", QUARTILES)


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return model features and targets with a chronological 80/20 train/test split per series."""
    split_df = with_time_split(
        model_rows(build_base_features(read_closes(spark, data_dir)))
    )
    target_cols = ("target_class", "next_close", "target_diff")
    return split_df.select(
        *DAY_KEY, "row_no", "split_name", *MODEL_FEATURES, *target_cols
    )


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each symbol's row counts after each filtering stage and in the train/test split."""
    bars_df = read_closes(spark, data_dir)
    base_df = build_base_features(bars_df)
    days_df = bars_df.select(*DAY_KEY).distinct()
    price_counts_df = days_df.groupBy("symbol").agg(
        count_if(in_scope(DEFAULT_STUDY_SCOPE)).alias("price_rows")
    )
    feature_counts_df = base_df.groupBy("symbol").agg(count("*").alias("feature_rows"))
    split_summary_df = summarise_split(with_time_split(with_rsi_trimmed(base_df)))
    return (
        price_counts_df.join(feature_counts_df, "symbol", "left")
        .join(split_summary_df, "symbol", "left")
        .fillna(0)
        .selectExpr(
            "symbol",
            "price_rows",
            "feature_rows",
            "train_rows + test_rows AS model_rows",
            "train_rows",
            "test_rows",
            "last_train_date",
            "first_test_date",
        )
    )


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class weights that balance up days against other days, per symbol and pooled."""
    train_df = with_time_split(compute_model_days(spark, data_dir)).filter(IS_TRAINING)
    class_counts_df = materialize(
        train_df.groupBy("symbol", "target_class").agg(count("*").alias("class_rows")),
        "classes",
    )
    pooled_counts_df = class_counts_df.groupBy("target_class").agg(
        F.sum("class_rows").alias("class_rows")
    )
    pooled_weights_df = with_balanced_weight(
        pooled_counts_df, [], "pooled_weight"
    ).drop("class_rows")
    weights_df = with_balanced_weight(class_counts_df, ["symbol"], "symbol_weight")
    return weights_df.join(broadcast(pooled_weights_df), "target_class").select(
        *weights_df.columns, "pooled_weight"
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-series z-scores of return, volatility and RSI as input for clustering."""
    return standardized(compute_model_days(spark, data_dir)).select(
        *DAY_KEY, *Z_FEATURES
    )


def point_in_time_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute z-scores over an expanding window to avoid look-ahead bias in backtests."""
    days_df = compute_model_days(spark, data_dir).withColumn(
        "history_rows", count("*").over(DAILY_SERIES.so_far)
    )
    z_scores_df = standardize_features_expanding(days_df)
    return z_scores_df.selectExpr(
        *DAY_KEY, "history_rows", *Z_FEATURES, "z_volatility > 0 AS vol_high"
    )


def rank_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each series' features by correlation with the next-day price change, on training rows.

    A series needs at least three training rows, since any two points are collinear.
    """
    train_df = time_split(spark, data_dir).filter(IS_TRAINING)
    eligible_df = train_df.withColumn(
        "rows", count("*").over(DAILY_SERIES.whole)
    ).filter("rows >= 3")
    return rank_correlations(eligible_df, ["symbol"], MODEL_FEATURES, "target_diff")


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between the training and test rows of each series.

    Random forests cannot extrapolate beyond the training range, so a high ``outside_share`` warns,
    before any model is fitted, that a feature will lose its discriminative power.
    """
    return compute_baseline_shift(
        time_split(spark, data_dir), ["symbol"], MODEL_FEATURES, IS_TRAINING
    )

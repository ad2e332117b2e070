"""Evaluate logged forecasts from external models against actual closes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, dense_rank, expr, row_number, try_divide

from quotemill.functions.indicators import rolling
from quotemill.functions.numeric import root_mean_squared_error
from quotemill.functions.series import DAY_KEY, Series
from quotemill.operators import evaluation
from quotemill.operators.cleaning import get_filled_closes
from quotemill.operators.trading import (
    TRADE_COST,
    compute_daily_wealth,
    summarize_backtest,
)
from quotemill.plans.regimes import assign_regimes
from quotemill.sources.store import ParquetTable
from quotemill.sources.tables import read_closes, read_table
from quotemill.workspace import new_scratch_path

__all__ = [
    "direction_accuracy",
    "confusion_matrix",
    "confusion_grid",
    "classification_report",
    "rolling_direction_accuracy",
    "regime_direction_accuracy",
    "forecast_vs_actual",
    "forecast_rmse",
    "best_model_per_symbol",
    "trading_backtest",
]

ROLLING_DAYS = 20

_FORECAST_COLUMNS = ("forecast_id", *evaluation.FORECAST_KEY)


def _load_scored_directions(spark: SparkSession, data_dir: str) -> DataFrame:
    forecasts = read_table(
        spark, data_dir, "forecast_log", *_FORECAST_COLUMNS, "predicted_class"
    )
    return evaluation.score_direction_forecasts(
        forecasts, get_filled_closes(read_closes(spark, data_dir))
    )


def _load_scored_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = (*_FORECAST_COLUMNS, "predicted_close", "predicted_change")
    forecasts = read_table(spark, data_dir, "forecast_log", *columns)
    return evaluation.score_price_forecasts(
        forecasts, get_filled_closes(read_closes(spark, data_dir))
    )


def direction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute directional accuracy per model and symbol, with a majority-class baseline."""
    return evaluation.accuracy(
        _load_scored_directions(spark, data_dir), ["model_name", "symbol"]
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's forecasts by actual and predicted class, across all symbols."""
    return evaluation.confusion_matrix(
        _load_scored_directions(spark, data_dir), ["model_name"]
    )


def confusion_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Down/Up confusion matrix per model and symbol, for plotting as a heat map."""
    return evaluation.confusion_grid(
        _load_scored_directions(spark, data_dir), ["model_name", "symbol"]
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per model and class, plus summary rows."""
    return evaluation.classification_report(
        _load_scored_directions(spark, data_dir), ["model_name"]
    )


def rolling_direction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy across symbols over its last 20 forecast days to detect decay."""
    daily_accuracy = evaluation.accuracy(
        _load_scored_directions(spark, data_dir), ["model_name", "trade_date"]
    )
    model_series = Series(("model_name",), ("trade_date",))
    rolling_accuracy = try_divide(
        rolling(F.sum, "correct_rows", model_series, ROLLING_DAYS),
        rolling(F.sum, "scored_rows", model_series, ROLLING_DAYS),
    )
    counts = daily_accuracy.select(
        "model_name", "trade_date", "scored_rows", "correct_rows"
    )
    return counts.withColumn("rolling_accuracy", rolling_accuracy)


def regime_direction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy per model and risk regime to assess performance under market stress."""
    scored = _load_scored_directions(spark, data_dir).join(
        assign_regimes(spark, data_dir), list(DAY_KEY)
    )
    return evaluation.accuracy(scored, ["model_name", "regime"])


def forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each price forecast with the actual next close, keyed by the forecast origin date."""
    return _load_scored_prices(spark, data_dir).selectExpr(
        "*", "forecast_price - next_close AS forecast_error"
    )


def forecast_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE in price units per model and symbol, with a naive no-change baseline."""
    return (
        _load_scored_prices(spark, data_dir)
        .groupBy("model_name", "symbol")
        .agg(
            count("*").alias("scored_rows"),
            root_mean_squared_error("forecast_price", "next_close").alias("rmse"),
            root_mean_squared_error("close_px", "next_close").alias("naive_rmse"),
        )
    )


def best_model_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each symbol's lowest-RMSE model, using only days that all its models forecast.

    Errors are first aggregated by the number of models covering each day. Common days are those
    where that count equals the symbol's total model count, which the aggregated rows also provide.
    """
    symbol_window = Window.partitionBy("symbol")
    # Sort before summing so equal errors give identical floating-point totals. The array size is
    # bounded by the number of calendar days.
    squared_errors = "sort_array(collect_list(pow(forecast_price - next_close, 2)))"
    sum_squared_errors = (
        f"aggregate({squared_errors}, 0D, (total, square) -> total + square)"
    )
    rmse_by_coverage = (
        _load_scored_prices(spark, data_dir)
        .withColumn("model_count", count("*").over(Window.partitionBy(*DAY_KEY)))
        .groupBy("symbol", "model_name", "model_count")
        .agg(
            expr(f"sqrt({sum_squared_errors} / count(*)) AS rmse"),
            count("*").alias("common_days"),
        )
    )
    return (
        rmse_by_coverage.withColumn(
            "model_no", dense_rank().over(symbol_window.orderBy("model_name"))
        )
        .withColumn("candidates", F.max("model_no").over(symbol_window))
        .filter("model_count = candidates")
        .withColumn(
            "place", row_number().over(symbol_window.orderBy("rmse", "model_name"))
        )
        .filter("place = 1")
        .select("symbol", "model_name", "rmse", "model_count", "common_days")
    )


def trading_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cost: float = TRADE_COST,
) -> DataFrame:
    """Backtest each model's forecasts per symbol against a buy-and-hold baseline.

    Writes wealth by model, symbol and date to the ``wealth`` table.
    """
    forecasts = read_table(
        spark, data_dir, "forecast_log", *_FORECAST_COLUMNS, "predicted_class"
    )
    wealth = compute_daily_wealth(
        forecasts, get_filled_closes(read_closes(spark, data_dir)), cost
    )
    table = ParquetTable(
        spark, f"{output_dir or new_scratch_path(spark, 'backtest')}/wealth"
    )
    return summarize_backtest(table.replace(wealth))

"""Incrementally maintain monthly forecast accuracy from the forecast and daily bar streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, trunc, try_divide

from quotemill.functions.series import DAY_KEY
from quotemill.operators.changes import get_latest_per_key
from quotemill.operators.evaluation import FORECAST_KEY, IS_SCORED, compute_outcomes
from quotemill.sources.tables import get_declared_schema, stream_table
from quotemill.streaming.bars import BarMaintainer, revisable, stream_closes
from quotemill.workspace import new_scratch_path, run_concurrently

__all__ = ["stream_forecast_scores"]

FORECAST_COLUMNS = ("forecast_id", *FORECAST_KEY, "predicted_class")

_COUNT_COLUMNS = ("scored_rows", "unscored_rows", "correct_rows")
_MONTHLY_SCORE_SCHEMA = "model_name string, month_start date, " + ", ".join(
    f"{name} bigint" for name in _COUNT_COLUMNS
)


class ForecastScores(BarMaintainer):
    """Maintain the ``scores`` table from a stream of bars and forecasts (see ``union_streams``).

    Rows in ``forecasts`` are retained indefinitely because a restated bar can change any outcome.
    Counts are also stored per symbol so that a micro-batch rescores only the affected months.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.forecasts = self.daily_table(
            "forecasts", get_declared_schema("forecast_log", *FORECAST_COLUMNS)
        )
        self.symbol_scores = self.daily_table(
            "symbol_scores",
            f"symbol string, {_MONTHLY_SCORE_SCHEMA}",
            date="month_start",
        )
        self.scores = self.table(
            "scores",
            f"{_MONTHLY_SCORE_SCHEMA}, accuracy double",
            "model_name",
            "month_start",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_forecasts = batch_df.filter("forecast_id IS NOT NULL").select(
            *FORECAST_COLUMNS
        )
        stored_forecasts = self.forecasts.holding(new_forecasts, batch_id)
        latest_forecasts = get_latest_per_key(
            stored_forecasts.rows.unionByName(new_forecasts),
            FORECAST_KEY,
            "forecast_id",
        )
        run_concurrently(
            self.spark,
            lambda: self.store_bars(batch_df.filter("bar_id IS NOT NULL"), batch_id),
            lambda: stored_forecasts.replace(latest_forecasts),
        )
        revision = self.revision(batch_df, batch_id)
        closes = self.context(revision)
        forecasts = revisable(self.forecasts, revision, batch_id + 1).rows
        recomputed_scores = (
            revision.affected(forecasts, "last_day(trade_date)")
            .withColumnRenamed("predicted_class", "prediction")
            .join(compute_outcomes(closes), list(DAY_KEY), "left")
            .groupBy(
                "symbol",
                "model_name",
                trunc("trade_date", "month").alias("month_start"),
            )
            .agg(
                expr(f"count_if({IS_SCORED}) AS scored_rows"),
                expr(f"count(*) - count_if({IS_SCORED}) AS unscored_rows"),
                expr("count_if(prediction = target_class) AS correct_rows"),
            )
        )
        previous_scores = revisable(self.symbol_scores, revision, batch_id)
        unaffected_scores = revision.unaffected(
            previous_scores.rows, "last_day(month_start)"
        )
        updated_scores = previous_scores.replace(
            unaffected_scores.unionByName(recomputed_scores)
        )
        retractions = previous_scores.rows.withColumns(
            {name: -col(name) for name in _COUNT_COLUMNS}
        )
        monthly_scores = (
            self.scores.read_before(batch_id)
            .unionByName(updated_scores.union(retractions), allowMissingColumns=True)
            .groupBy("model_name", "month_start")
            .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
            .withColumn("accuracy", try_divide("correct_rows", "scored_rows"))
        )
        self.scores.synchronize(monthly_scores, batch_id)

    def read(self) -> DataFrame:
        return self.scores.read_or_empty()


def union_streams(bars: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Union the bar and forecast streams so that a single checkpoint tracks both offsets."""
    return bars.unionByName(forecasts, allowMissingColumns=True)


def stream_forecast_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join streaming forecasts to outcomes and return counts and accuracy per model and month."""
    job = ForecastScores(
        spark, output_dir or new_scratch_path(spark, "forecast-scores")
    )
    forecasts = stream_table(spark, data_dir, "forecast_log", *FORECAST_COLUMNS)
    return job.catch_up(union_streams(stream_closes(spark, data_dir), forecasts))

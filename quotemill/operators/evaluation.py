"""Forecast evaluation metrics, built as lazy aggregations that support any grouping keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from quotemill.functions.numeric import finite_or_null
from quotemill.functions.series import DAY_KEY
from quotemill.operators.changes import get_latest_per_key
from quotemill.operators.indicators import with_targets
from quotemill.settings import CLASS_NAMES

FORECAST_KEY = ("model_name", *DAY_KEY)
IS_SCORED = "target_class IS NOT NULL AND prediction IN (0, 1)"

_CLASSES = (0, 1)
_TOTAL_SQL = "(n00 + n01 + n10 + n11)"
_CORRECT_SQL = "(n00 + n11)"


def compute_outcomes(closes: DataFrame) -> DataFrame:
    """Add ``next_close`` and ``target_class`` to filled closes, keeping only known outcomes."""
    labelled = with_targets(closes).filter(
        "close_px IS NOT NULL AND next_close IS NOT NULL"
    )
    return labelled.select(*DAY_KEY, "close_px", "next_close", "target_class")


def get_latest_forecasts(forecast_log: DataFrame) -> DataFrame:
    """Return the latest forecast per model, symbol and day, even if only an older one is valid."""
    return get_latest_per_key(forecast_log, FORECAST_KEY, "forecast_id")


def score_direction_forecasts(forecast_log: DataFrame, closes: DataFrame) -> DataFrame:
    """Join the latest direction forecasts, as ``prediction``, to their actual outcomes."""
    forecasts = get_latest_forecasts(forecast_log).withColumnRenamed(
        "predicted_class", "prediction"
    )
    return forecasts.join(compute_outcomes(closes), list(DAY_KEY)).filter(IS_SCORED)


def score_price_forecasts(forecast_log: DataFrame, closes: DataFrame) -> DataFrame:
    """Join the latest price forecasts to their actual outcomes.

    ``forecast_price`` is the predicted close, falling back to the day's close plus the predicted
    change. ``basis`` records which was used.
    """
    forecasts = get_latest_forecasts(forecast_log).select(
        *FORECAST_KEY,
        finite_or_null("predicted_close").alias("level"),
        finite_or_null("predicted_change").alias("change"),
    )
    return (
        forecasts.filter("level IS NOT NULL OR change IS NOT NULL")
        .join(compute_outcomes(closes), list(DAY_KEY))
        .selectExpr(
            *FORECAST_KEY,
            "close_px",
            "next_close",
            "coalesce(level, close_px + change) AS forecast_price",
            "if(level IS NULL, 'change', 'level') AS basis",
        )
    )


def _compute_confusion_counts(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``target_class``/``prediction`` pairs as ``n<actual><predicted>`` per non-empty group."""
    counts = [
        expr(
            f"count_if(target_class = {actual} AND prediction = {pred}) AS n{actual}{pred}"
        )
        for actual in _CLASSES
        for pred in _CLASSES
    ]
    return scored.groupBy(*keys).agg(*counts).filter(f"{_TOTAL_SQL} > 0")


def _unpivot(
    df: DataFrame, keys: Sequence[str], columns: str, rows: list[str]
) -> DataFrame:
    return df.selectExpr(*keys, f"stack({len(rows)}, {', '.join(rows)}) AS ({columns})")


def accuracy(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute accuracy and the majority-class baseline for each group."""
    return _compute_confusion_counts(scored, keys).selectExpr(
        *keys,
        f"{_TOTAL_SQL} AS scored_rows",
        f"{_CORRECT_SQL} AS correct_rows",
        f"{_CORRECT_SQL} / {_TOTAL_SQL} AS accuracy",
        f"greatest(n00 + n01, n10 + n11) / {_TOTAL_SQL} AS majority_share",
    )


def confusion_matrix(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a long-format confusion matrix: four rows per group, one per actual/predicted pair."""
    rows = [
        f"{actual}, {pred}, n{actual}{pred}" for actual in _CLASSES for pred in _CLASSES
    ]
    return _unpivot(
        _compute_confusion_counts(scored, keys),
        keys,
        "actual_class, predicted_class, cell_rows",
        rows,
    )


def confusion_grid(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a wide confusion matrix per group: actual classes as rows, predicted as columns."""
    rows = [
        f"'{name}', n{actual}0, n{actual}1" for actual, name in enumerate(CLASS_NAMES)
    ]
    return _unpivot(
        _compute_confusion_counts(scored, keys),
        keys,
        "actual_label, predicted_down, predicted_up",
        rows,
    )


def classification_report(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute precision, recall, F1 and support per class.

    Also includes 'macro', 'weighted' and 'accuracy' rows. Metrics with a zero denominator are 0.
    """
    class_metrics = []
    for c in _CLASSES:
        actual = f"(n{c}0 + n{c}1)"
        predicted = f"(n0{c} + n1{c})"
        class_metrics += [
            f"coalesce(try_divide(n{c}{c}, {predicted}), 0D) AS precision_{c}",
            f"coalesce(try_divide(n{c}{c}, {actual}), 0D) AS recall_{c}",
            f"coalesce(try_divide(2 * n{c}{c}, {actual} + {predicted}), 0D) AS f1_{c}",
            f"{actual} AS support_{c}",
        ]

    def build_row(name: str, formula: str, support: str) -> str:
        scores = [
            formula.format(score=score) for score in ("precision", "recall", "f1")
        ]
        return ", ".join([f"'{name}'", *scores, support])

    rows = [
        *(
            build_row(name, f"{{score}}_{c}", f"support_{c}")
            for c, name in enumerate(CLASS_NAMES)
        ),
        f"'accuracy', double(NULL), double(NULL), {_CORRECT_SQL} / {_TOTAL_SQL}, {_TOTAL_SQL}",
        build_row("macro", "({score}_0 + {score}_1) / 2", _TOTAL_SQL),
        build_row(
            "weighted",
            "({score}_0 * support_0 + {score}_1 * support_1) / " + _TOTAL_SQL,
            _TOTAL_SQL,
        ),
    ]
    columns = "report_row, precision_score, recall_score, f1_score, support"
    return _unpivot(
        _compute_confusion_counts(scored, keys).selectExpr("*", *class_metrics),
        keys,
        columns,
        rows,
    )

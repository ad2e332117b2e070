"""Tests for summary statistics, approximate quantiles and classification metrics."""

from __future__ import annotations

import math

import numpy as np
import pytest

from quotemill.functions.series import DAILY_SERIES
from quotemill.operators import evaluation
from quotemill.operators.features import with_balanced_weight
from quotemill.operators.statistics import QUARTILES, describe, with_z_scores
from quotemill.plans.features import approx_feature_quartiles
from quotemill.plans.intraday import RETURN_QUANTILES, approx_tick_return_quantiles
from quotemill.plans.intraday_sql import PRICED_TICKS
from quotemill.settings import MODEL_FEATURES
from quotemill.workspace import create_small_df
from tests.compare import (
    make_closes,
    collect_column,
    to_sorted_pandas,
    run_sql,
    with_segment_rows,
)


def test_describe_interpolates_quartiles_over_finite_values(spark):
    closes_df = make_closes(
        spark, A=[10.0, 1.0, math.inf, 3.0, None, 2.0], B=[5.0], C=[math.nan]
    )
    summaries = [
        tuple(row)[2:] for row in sorted(describe(closes_df, ["close_px"]).collect())
    ]
    assert summaries == [
        (4, 4, pytest.approx(4.082483), 1, 1.75, 2.5, 4.75, 10),
        (1, 5, None, 5, 5, 5, 5, 5),
        (0, *[None] * 7),
    ]


def test_z_scores_use_population_stddev(spark):
    closes_df = make_closes(spark, A=[1.0, 2.0, 3.0, 10.0], B=[0.1] * 3)
    scores = to_sorted_pandas(
        with_z_scores(closes_df, ["close_px"], DAILY_SERIES.whole)
    ).z_close_px
    np.testing.assert_allclose(scores * 3.535534, [-3, -2, -1, 6, 0, 0, 0], rtol=1e-6)


def assert_quantiles_within_tolerance(
    row, values, probabilities: dict[str, float]
) -> None:
    sorted_values, n = np.sort(values), len(values)
    for name, probability in probabilities.items():
        rank_bounds = (
            math.floor((probability - 0.001) * n),
            math.ceil((probability + 0.001) * n) + 1,
        )
        lower_bound, upper_bound = sorted_values[np.clip(rank_bounds, 1, n) - 1]
        assert lower_bound <= row[name] <= upper_bound, (row, name)


def test_approx_feature_quartiles_are_within_tolerance(spark, sample_dir, sample_days):
    rows = approx_feature_quartiles(spark, sample_dir).collect()
    assert sorted(row.feature for row in rows) == sorted(MODEL_FEATURES)
    for row in rows:
        assert row.value_count == len(sample_days)
        assert_quantiles_within_tolerance(row, sample_days[row.feature], QUARTILES)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_approx_tick_return_quantiles_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    ticks = run_sql(f"{PRICED_TICKS} ORDER BY ts, tick_id", data_dir).to_pandas()
    prev_price = ticks.groupby("symbol").price.shift()
    returns = (ticks.price / prev_price - 1)[prev_price.abs() > 0].groupby(ticks.symbol)
    rows = approx_tick_return_quantiles(
        with_segment_rows(spark, 500), data_dir
    ).collect()
    assert {row.symbol: row.return_count for row in rows} == returns.size().to_dict()
    for row in rows:
        assert_quantiles_within_tolerance(
            row, returns.get_group(row.symbol), RETURN_QUANTILES
        )


@pytest.fixture
def eight_forecasts(spark):
    rows = zip([0, 0, 0, 1, 1, 1, 1, 1], [0, 1, 1, 1, 1, 1, 0, 1], strict=True)
    return create_small_df(spark, rows, "target_class int, prediction int")


def test_classification_metrics_match_hand_computed_values(eight_forecasts):
    assert tuple(evaluation.accuracy(eight_forecasts, []).first()) == (
        8,
        5,
        0.625,
        0.625,
    )
    cells = sorted(evaluation.confusion_matrix(eight_forecasts, []).collect())
    assert [cell.cell_rows for cell in cells] == [1, 2, 1, 4]
    report = to_sorted_pandas(
        evaluation.classification_report(eight_forecasts, []), "report_row"
    )
    assert report.pop("report_row").tolist() == [
        "Down",
        "Up",
        "accuracy",
        "macro",
        "weighted",
    ]
    expected = [
        [0.5, 0.333333, 0.4, 3],
        [0.666667, 0.8, 0.727273, 5],
        [math.nan, math.nan, 0.625, 8],
        [0.583333, 0.566667, 0.563636, 8],
        [0.604167, 0.625, 0.604545, 8],
    ]
    np.testing.assert_allclose(report, expected, atol=1e-6)


def test_balanced_weights_match_hand_computed_values(eight_forecasts):
    counts_df = (
        eight_forecasts.groupBy("target_class")
        .count()
        .toDF("target_class", "class_rows")
    )
    weights = collect_column(
        with_balanced_weight(counts_df, [], "weight"), "weight", "target_class"
    )
    assert weights == pytest.approx([4 / 3, 0.8])

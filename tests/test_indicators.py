"""Tests for indicators and feature tables against hand-computed values and pandas."""

from __future__ import annotations

import random
from math import inf, nan

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from quotemill.operators.cleaning import forward_fill
from quotemill.operators.features import (
    build_labelled_features,
    model_rows,
    with_time_split,
)
from quotemill.operators.indicators import (
    with_changes,
    with_moving_averages,
    with_rsi,
    with_targets,
    with_volatility,
)
from quotemill.operators.quality import detect_spikes
from quotemill.operators.smoothing import with_exponential_averages, with_macd
from tests.awkward import generate_random_walk
from tests.compare import (
    assert_same_rows,
    make_closes,
    collect_column,
    to_sorted_pandas,
)


def test_indicators_match_hand_computed_values(spark):
    actual = to_sorted_pandas(
        make_closes(spark, A=[10.0, 11.0, 13.0, 12.0, 12.0, 15.0])
        .transform(with_changes)
        .transform(with_targets)
        .transform(with_moving_averages, windows=[3])
        .transform(with_volatility, window=3)
        .transform(with_rsi, window=3)
        .transform(with_macd, spans=(3, 7, 3))
        .transform(with_exponential_averages, spans=[3])
    )
    expected = {
        "ret": [nan, 0.1, 0.181818, -0.076923, 0, 0.25],
        "gain": [0, 1, 2, 0, 0, 3],
        "loss": [0, 0, 0, 1, 0, 0],
        "sma_3": [nan, nan, 11.333333, 12, 12.333333, 13],
        "volatility": [nan, nan, 1.527525, 1, 0.577350, 1.732051],
        "next_close": [11, 13, 12, 12, 15, nan],
        "target_class": [1, 1, 0, 0, 1, 0],
        "rsi": [nan, nan, 100, 75, 66.666667, 75],
        "ema_3": [10, 10.5, 11.75, 11.875, 11.9375, 13.46875],
        "macd": [0, 0.25, 0.8125, 0.671875, 0.535156, 1.166992],
        "signal_line": [0, 0.125, 0.46875, 0.570313, 0.552734, 0.859863],
    }
    for column, values in expected.items():
        np.testing.assert_allclose(actual[column], values, atol=1e-6, err_msg=column)


def test_forward_fill_uses_last_finite_close(spark):
    filled_df = forward_fill(
        make_closes(spark, A=[None, 5.0, nan, None, -inf, 7.0]), ["close_px"]
    )
    assert collect_column(filled_df, "close_px") == [None, 5, 5, 5, 5, 7]


def test_returns_after_zero_close_are_infinite_or_null(spark):
    changes_df = with_changes(make_closes(spark, A=[2.0, 0.0, 0.0, 3.0, 0.0, -1.0]))
    assert collect_column(changes_df, "ret") == [None, -1, None, inf, -1, -inf]


def test_detects_transient_spikes_but_not_level_shifts(spark):
    closes_df = make_closes(
        spark, A=[1.0, 10.0, None, 2.0, 0.0, 0.0, 2.0, 20.0, 21.0, 20.0, 0.0]
    )
    spikes = to_sorted_pandas(detect_spikes(closes_df))[
        ["close_px", "spike_rows", "spike_ratio"]
    ]
    assert spikes.to_numpy().tolist() == [[10, 1, 10], [0, 2, 0]]


def test_detects_closely_spaced_spikes_without_false_positives(spark):
    closes_df = make_closes(
        spark,
        A=[1.0, 1.01, 10.1, 10.2, 1.02, 1.0],
        B=[1.0, 10.0, 1.01, 10.2, 1.02],
        C=[1.0, 0.0, 10.1, 1.02, 1.03],
    )
    spikes = (
        to_sorted_pandas(detect_spikes(closes_df))
        .groupby("symbol")
        .close_px.agg(list)
        .to_dict()
    )
    assert spikes == {"A": [10.1, 10.2], "B": [10, 10.2], "C": [0, 10.1]}


def test_moving_average_is_null_when_window_contains_null(spark):
    closes_df = make_closes(spark, A=[1.0, 2.0, 3.0, None, 5.0, 6.0, 7.0])
    sma_df = with_moving_averages(closes_df, windows=[2, 3])
    assert collect_column(sma_df, "sma_2") == [None, 1.5, 2.5, None, None, 5.5, 6.5]
    assert collect_column(sma_df, "sma_3") == [None, None, 2, None, None, None, 6]


def test_constant_prices_have_no_trend_and_zero_volatility(spark):
    last_row = to_sorted_pandas(
        build_labelled_features(make_closes(spark, A=[1e9] + [0.1] * 201))
    ).iloc[-1]
    assert (last_row.sma_50, last_row.sma_200, last_row.volatility) == (0.1, 0.1, 0)


def test_rsi_starts_on_row_fourteen_and_reaches_its_bounds(spark):
    closes_df = make_closes(
        spark,
        falling=[-0.1 * day for day in range(14)],
        flat=[1.0] * 14,
        rising=[0.1 * day for day in range(14)],
        seventy=[0.0] * 12 + [77.0, 44.0],
    )
    rsi = to_sorted_pandas(with_rsi(closes_df)).rsi.to_numpy().reshape(4, 14)
    assert np.isnan(rsi[:, :13]).all()
    np.testing.assert_array_equal(rsi[:, 13], [0, nan, 100, 70])


def test_drops_warmup_and_unlabelled_rows(spark):
    series = {
        f"n{n}": [float(day + 1) for day in range(n)] for n in (200, 201, 213, 214)
    }
    features_df = build_labelled_features(make_closes(spark, **series))
    assert dict(features_df.groupBy("symbol").count().collect()) == {
        "n201": 1,
        "n213": 13,
        "n214": 14,
    }
    assert collect_column(model_rows(features_df), "symbol") == ["n214"]


def test_time_split_rounds_train_size_down(spark):
    split_df = with_time_split(make_closes(spark, A=[1.0] * 2_394, B=[1.0]))
    sizes = (
        to_sorted_pandas(split_df).groupby(["symbol", "split_name"]).size().to_dict()
    )
    assert sizes == {("A", "train"): 1_915, ("A", "test"): 479, ("B", "test"): 1}


def reference_ema(values: pd.Series, span: int) -> pd.Series:
    return values.ewm(span=span, adjust=False).mean()


def test_ten_years_of_features_match_pandas(spark):
    prices = pd.Series(generate_random_walk(random.Random(1), 2_607))
    actual = to_sorted_pandas(
        model_rows(build_labelled_features(make_closes(spark, A=prices.tolist())))
    )
    assert len(actual) == 2_394

    trimmed = prices.iloc[199:-1]
    changes = trimmed.diff().fillna(0)
    macd = reference_ema(trimmed, 12) - reference_ema(trimmed, 26)
    expected = {
        "ret": prices / prices.shift() - 1,
        **{f"sma_{window}": prices.rolling(window).mean() for window in (50, 200)},
        "volatility": prices.rolling(20).apply(
            lambda window_prices: window_prices.std(ddof=1), raw=True
        ),
        "rsi": 100
        * changes.clip(lower=0).rolling(14).sum()
        / changes.abs().rolling(14).sum(),
        "macd": macd,
        "signal_line": reference_ema(macd, 9),
        "target_diff": -prices.diff(-1),
    }
    for column, values in expected.items():
        aligned_values = values[trimmed.index[13:]]
        np.testing.assert_allclose(
            actual[column], aligned_values, rtol=1e-9, atol=1e-12, err_msg=column
        )


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    pattern=st.lists(st.floats(-1e9, 1e9), min_size=2, max_size=40),
    span=st.integers(2, 500),
)
def test_ema_matches_pandas_for_any_span(spark, pattern, span):
    prices = pd.Series(np.resize(pattern, 5_000))
    ema_df = with_exponential_averages(
        make_closes(spark, A=prices.tolist()), spans=[span]
    )
    tolerance = 1e-11 * max(prices.abs().max(), 1e-100)
    np.testing.assert_allclose(
        to_sorted_pandas(ema_df)[f"ema_{span}"],
        reference_ema(prices, span),
        0,
        tolerance,
    )


def test_ema_raises_on_null_close(spark):
    with pytest.raises(SparkRuntimeException, match="missing close_px"):
        with_exponential_averages(make_closes(spark, A=[1.0, None])).collect()


def test_features_do_not_leak_from_future_rows_or_other_symbols(spark):
    rng = random.Random(2)
    prices = generate_random_walk(rng, 400)
    expected_df = model_rows(
        build_labelled_features(make_closes(spark, A=prices[:300]))
    )
    all_closes_df = make_closes(
        spark, A=prices, B=generate_random_walk(rng, 400)
    ).repartition(5)
    actual_df = model_rows(build_labelled_features(all_closes_df))
    assert_same_rows(
        actual_df.join(expected_df, ["symbol", "trade_date"], "semi"),
        expected_df,
        tolerance=0,
    )

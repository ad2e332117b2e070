"""Job tests on small inputs with hand-computed expected results."""

from __future__ import annotations

from datetime import date, timedelta
from math import inf, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pytest import approx

from quotemill.jobs import discover_jobs
from quotemill.operators.peers import find_most_correlated_peers
from tests.awkward import make_bars, table, write_tables
from tests.compare import to_sorted_pandas

# Yields ten model rows, starting on day 212. On each of those days the price is rising, above its
# moving average and overbought, with constant volatility. The price drops after the last one.
RISE_THEN_DROP_BARS = make_bars({"A": [*map(float, range(1, 223)), 1.0]})


def day(number: int) -> date:
    return date(2020, 1, 1) + timedelta(number)


def forecasts(
    column: str, first_day: int = 0, **predictions_by_model: list
) -> pa.Table:
    """Build a forecast log with each model's predictions for symbol A on consecutive days."""
    rows = [
        {
            "model_name": model,
            "symbol": "A",
            "trade_date": day(first_day + n),
            column: value,
        }
        for model, values in predictions_by_model.items()
        for n, value in enumerate(values)
    ]
    return table(
        "forecast_log", [row | {"forecast_id": n} for n, row in enumerate(rows)]
    )


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job_name: str, tables: dict[str, pa.Table], **settings) -> list[tuple]:
        result_df = discover_jobs()[job_name](
            spark, write_tables(tmp_path, tables), **settings
        )
        return [tuple(row) for row in result_df.sort(result_df.columns).collect()]

    return run_job


def test_best_model_breaks_ties_by_name(run):
    # Models a and Z both have errors of 3 and 4 on the two days that all models cover.
    # The third day is excluded because Z has no forecast for it.
    forecast_log = forecasts(
        "predicted_close", a=[5.0, 7.0, 4.0], Z=[6.0, 0.0], b=[9.0, 9.0, 4.0]
    )
    tables = {
        "forecast_log": forecast_log,
        "daily_bars": make_bars({"A": [1.0, 2.0, 3.0, 4.0]}),
    }
    assert run("best_model_per_symbol", tables) == [("A", "Z", sqrt(12.5), 3, 2)]


def test_price_requests_use_normalized_symbols_and_half_open_ranges(run):
    raw_requests = [
        (" a ", day(1), day(3)),
        ("A", None, day(1)),
        ("A", day(2), day(1)),
        (None,) * 3,
    ]
    requests = [
        {
            "request_id": request_id,
            "symbol": symbol,
            "start_date": start,
            "end_date": end,
        }
        for request_id, (symbol, start, end) in enumerate(raw_requests)
    ]
    bars = make_bars({"A": [1.0, inf, 3.0, 4.0], "a": [9.0] * 4})
    tables = {"price_requests": table("price_requests", requests), "daily_bars": bars}
    expected = [(0, "A", day(1), None), (0, "A", day(2), 3.0), (1, "A", day(0), 1.0)]
    assert run("load_requested_prices", tables) == expected


def test_same_day_tags_are_merged_into_one_basket(run):
    day_tags = [
        (212, ["x"]),
        (212, ["y", "", "p|q"]),
        (213, ["x"]),
        (214, None),
        (5, ["x"]),
    ]
    baskets = [
        {"basket_id": basket_id, "symbol": "A", "trade_date": day(n), "tag_list": tags}
        for basket_id, (n, tags) in enumerate(day_tags)
    ]
    rules = run(
        "flag_and_tag_rules",
        {"daily_bars": RISE_THEN_DROP_BARS, "day_tags": table("day_tags", baskets)},
    )
    assert len(rules) == 3 * 7
    expected = {("x", 2, 2 / 3, 1, 1), ("y", 1, 1 / 3, 1, 1), ("x|y", 1, 1 / 3, 1, 1)}
    assert {(rule[0], *rule[2:]) for rule in rules} == expected


def test_selects_latest_non_null_close_across_downloads(run):
    closes = [{"ab": 1.0, "cd": 5.0}, {"ab": 2.0, "cd": None}, None]
    panels = pa.table(
        {"download_id": [1, 2, 3], "trade_date": [day(0)] * 3, "close_px": closes}
    )
    expected = [("AB", day(0), 2.0, 2, True), ("CD", day(0), 5.0, 1, False)]
    assert run("closes_from_quote_panels", {"quote_panels": panels}) == expected


def test_direction_accuracy_is_grouped_by_regime(run):
    # Returns decrease over time, so the first five days are assigned to the high-return centroid
    # and the rest to the low-return centroid.
    forecast_log = forecasts("predicted_class", 212, bull=[1] * 10)
    assert run(
        "regime_direction_accuracy",
        {"daily_bars": RISE_THEN_DROP_BARS, "forecast_log": forecast_log},
    ) == [
        ("bull", "Low Risk", 5, 4, 0.8, 0.8),
        ("bull", "Medium", 5, 5, 1.0, 1.0),
    ]


def test_feature_drift_detects_closes_outside_training_range(run):
    # Eight training closes with mean 216.5 and variance 63 / 12; the test closes are 221 and 222.
    drift = {
        row[1]: row[2:]
        for row in run("feature_drift", {"daily_bars": RISE_THEN_DROP_BARS})
    }
    assert drift["close_px"] == (approx(5 / sqrt(63 / 12)), 1.0)
    assert drift["rsi"] == (None, 0.0)


def test_backtest_closes_position_on_missing_forecast(run):
    # Daily equity multipliers: 2 * 0.9, 0.5, 1 (no forecast), 1.5 * 0.9, 1 (no position),
    # 1 (zero close).
    forecast_log = forecasts("predicted_class", m=[1, 1, -1, 1, 0, 1])
    bars = make_bars({"A": [1.0, 2.0, 1.0, 4.0, 6.0, 3.0, 0.0]})
    tables = {"forecast_log": forecast_log, "daily_bars": bars}
    expected = [("m", "A", 4, 3, 2, approx(1.215), approx(0.75), approx(0.5))]
    assert run("trading_backtest", tables, cost=0.1) == expected


def test_blockwise_peer_correlations_match_pandas(spark):
    rng = np.random.default_rng(0)
    returns = pd.DataFrame(rng.normal(size=(60, 12)), columns=list("abcdefghijkl"))
    returns = returns.mask(rng.random(returns.shape) < 0.15)
    is_early = returns.index < 25
    # Add negated and scaled copies of ``a``, and two series that are constant or nearly constant
    # where they overlap with ``short``.
    returns = returns.assign(Z=-returns.a, y=3 * returns.a, short=returns.b[is_early])
    returns = returns.assign(
        flat=returns.c.mask(is_early, 0.1),
        shelf=returns.d.mask(is_early, returns.d + 1e4),
    )
    stacked_returns = (
        returns.rename(day).stack().dropna().rename_axis(["trade_date", "symbol"])
    )
    returns_df = spark.createDataFrame(
        pa.table(stacked_returns.rename("ret").reset_index())
    )
    actual = to_sorted_pandas(
        find_most_correlated_peers(returns_df, 99, 10, block_symbols=4),
        "symbol",
        "peer_rank",
    )
    expected = returns.corr(min_periods=10)
    for symbol, actual_peers in actual.groupby("symbol"):
        expected_peers = expected[symbol].drop(symbol).dropna().sort_index()
        expected_peers = expected_peers.sort_values(
            key=lambda values: -values.abs().round(6), kind="stable"
        )
        assert actual_peers.peer_symbol.tolist() == expected_peers.index.tolist()
        np.testing.assert_allclose(actual_peers.correlation, expected_peers, atol=1e-9)
    top_peers = to_sorted_pandas(
        find_most_correlated_peers(returns_df, 2, 10, block_symbols=4),
        "symbol",
        "peer_rank",
    )
    assert top_peers.equals(actual[actual.peer_rank <= 2].reset_index(drop=True))

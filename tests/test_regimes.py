"""Tests for regime clustering against synthetic clusters and a reference k-means implementation."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from quotemill.operators.clustering import (
    _assign_points,
    fit_best_of_starts,
    cluster_all_rows,
    refine_centres,
    with_nearest_centre,
)
from quotemill.operators.drift import Centre, run_online_kmeans
from quotemill.operators.regimes import Z_FEATURES, fit_regimes
from quotemill.plans import regimes
from quotemill.plans.features import prepare_features
from quotemill.settings import REGIME_CENTRES, REGIME_FEATURES, REGIME_NAMES
from quotemill.sources.store import ParquetTable
from quotemill.workspace import create_small_df
from tests.compare import to_sorted_pandas


@pytest.fixture(scope="module")
def points(sample_days) -> np.ndarray:
    by_symbol = sample_days.groupby("symbol")[list(REGIME_FEATURES)]
    return (
        by_symbol.transform(lambda x: (x - x.mean()) / x.std(ddof=0))
        .fillna(0)
        .to_numpy()
    )


def find_nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


def run_lloyd(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    for iteration in range(1, 301):
        labels = find_nearest_centres(points, centres)
        previous_centres = centres
        membership = labels == np.arange(len(centres))[:, None]
        sizes = membership.sum(axis=1, keepdims=True)
        centres = np.where(
            sizes, membership @ points / np.maximum(sizes, 1), previous_centres
        )
        if ((centres - previous_centres) ** 2).sum() <= 1e-4:
            return centres, labels, iteration
    raise AssertionError("The centres did not settle")


def within_squares(points: np.ndarray, labels) -> float:
    means = pd.DataFrame(points).groupby(np.asarray(labels)).transform("mean")
    return ((points - means.to_numpy()) ** 2).sum()


def best_kmeans_inertia(points: np.ndarray, k: int) -> float:
    rng, inertias = np.random.default_rng(1), []
    for _ in range(10):
        centres = rng.choice(points, 1)
        while len(centres) < k:
            squared_distances = (
                (points - centres[find_nearest_centres(points, centres)]) ** 2
            ).sum(axis=1)
            centres = np.vstack(
                [
                    centres,
                    rng.choice(points, p=squared_distances / squared_distances.sum()),
                ]
            )
        inertias.append(within_squares(points, run_lloyd(points, centres)[1]))
    return min(inertias)


def assert_converged_and_labelled(
    points: np.ndarray, assignments: pd.DataFrame
) -> None:
    means = (
        pd.DataFrame(points)
        .groupby(assignments.cluster_id.to_numpy())
        .mean()
        .to_numpy()
    )
    assert (
        find_nearest_centres(points, means) == assignments.cluster_id
    ).mean() >= 0.98
    volatility_by_regime = (
        pd.Series(points[:, 1])
        .groupby(assignments.regime.to_numpy())
        .mean()
        .sort_values()
    )
    assert tuple(volatility_by_regime.index) == REGIME_NAMES


def test_recovers_synthetic_clusters_and_labels_them_by_volatility(spark):
    rng = np.random.default_rng(0)
    blob_centres = dict(
        zip(REGIME_NAMES, [(5, 1, 20), (-5, 4, 80), (0, 9, 50)], strict=True)
    )
    expected_regimes = [
        REGIME_NAMES[cluster_id] for cluster_id in rng.integers(3, size=90)
    ]
    rows = [
        (symbol, date(2020, 1, 1) + timedelta(day), *point)
        for day, regime in enumerate(expected_regimes)
        for symbol, point in (
            ("BLOBS", rng.normal(blob_centres[regime], 0.1)),
            ("TWO", [day % 2.0] * 3),
        )
    ]
    schema = "symbol string, trade_date date, ret double, volatility double, rsi double"
    assert (
        to_sorted_pandas(
            fit_regimes(create_small_df(spark, rows, schema))
        ).regime.tolist()
        == expected_regimes
    )


def test_per_symbol_clustering_inertia_is_close_to_reference(
    spark, sample_dir, sample_days, points
):
    assignments = to_sorted_pandas(regimes.regime_study(spark, sample_dir))
    actual_inertia = reference_inertia = 0
    for symbol, indices in sample_days.groupby("symbol").indices.items():
        symbol_assignments = assignments[assignments.symbol == symbol]
        assert len(symbol_assignments) == (len(indices) if len(indices) >= 3 else 0)
        if len(symbol_assignments):
            assert_converged_and_labelled(points[indices], symbol_assignments)
            actual_inertia += within_squares(
                points[indices], symbol_assignments.cluster_id
            )
            reference_inertia += best_kmeans_inertia(points[indices], 3)
    assert actual_inertia <= 1.05 * reference_inertia


def test_pooled_regimes_converge_and_persist_centres(
    spark, sample_dir, points, tmp_path
):
    assignments = to_sorted_pandas(
        regimes.pooled_regimes(spark, sample_dir, str(tmp_path))
    )
    assert_converged_and_labelled(points, assignments)
    assert within_squares(points, assignments.cluster_id) <= 1.05 * best_kmeans_inertia(
        points, 3
    )
    centres = to_sorted_pandas(
        ParquetTable(spark, f"{tmp_path}/regime_centres").read(), "regime"
    )
    z_columns = list(Z_FEATURES)
    np.testing.assert_allclose(
        centres[z_columns], assignments.groupby("regime")[z_columns].mean()
    )


def test_inertia_decreases_with_cluster_count(spark, sample_dir, points):
    elbow = to_sorted_pandas(
        regimes.choose_cluster_count(spark, sample_dir), "cluster_count"
    )
    assert elbow.cluster_count.tolist() == [1, 2, 3, 4, 5, 6]
    assert set(elbow.day_count) == {len(points)}
    assert (elbow.smallest_cluster > 0).all()
    assert (
        elbow.within_squares
        <= [1.1 * best_kmeans_inertia(points, k) for k in range(1, 7)]
    ).all()
    np.testing.assert_allclose(
        elbow.total_squares, ((points - points.mean(axis=0)) ** 2).sum()
    )
    assert elbow.explained_share[0] == 0
    assert elbow.explained_share.is_monotonic_increasing


def test_centre_refinement_matches_reference_lloyd(spark, sample_dir, points):
    refined = to_sorted_pandas(
        regimes.refine_regime_centres(spark, sample_dir), "cluster_id"
    )
    centres, labels, iterations = run_lloyd(points, np.array(REGIME_CENTRES))
    np.testing.assert_allclose(refined[list(Z_FEATURES)], centres, atol=1e-9)
    assert refined.day_count.tolist() == np.bincount(labels).tolist()
    assert set(refined.round_count) == {iterations}


def test_ties_use_lowest_cluster_id_and_empty_cluster_keeps_its_centre(spark):
    df = create_small_df(spark, [(0.0,), (1.0,)], "x double")
    assigned_df = with_nearest_centre(df, ["x"], [[2.0], [0.0]])
    assert to_sorted_pandas(assigned_df, "x").cluster_id.tolist() == [1, 0]
    [fit] = refine_centres(df, ["x"], [[[0.0], [9.0]]])
    assert (fit.means.tolist(), fit.sizes.tolist()) == ([[0.5], [9.0]], [2, 0])


def test_best_initialization_is_not_chosen_by_first_iteration_inertia(spark):
    df = create_small_df(
        spark, [(x,) for x in (0.0, 1.0, 2.0, 10.0, 11.0, 19.0)], "x double"
    )
    initializations = [[[5.0], [19.0]], [[0.0], [1.0]]]
    local_optimum_fit, slow_converging_fit = refine_centres(
        df, ["x"], initializations, max_iterations=1
    )
    assert local_optimum_fit.within_squares < slow_converging_fit.within_squares
    assert fit_best_of_starts(df, ["x"], initializations)[2].sizes.tolist() == [3, 3]


def test_nearly_equal_points_are_treated_as_distinct(spark):
    df = create_small_df(spark, [(0.0,), (0.0,), (1e-6,), (2e-6,)], "x double")
    fits = cluster_all_rows(df, ["x"], [3, 4])
    assert {k: sorted(fit.sizes) for k, fit in fits.items()} == {3: [1, 1, 2]}


def test_regime_count_is_configurable(spark, tiny_dir, tmp_path):
    prepare_features(spark, tiny_dir, str(tmp_path))
    assignments = to_sorted_pandas(
        regimes.regime_study(spark, tiny_dir, str(tmp_path), clusters=4)
    )
    volatility_by_regime = (
        assignments[assignments.symbol == assignments.symbol[0]]
        .groupby("regime")
        .volatility.mean()
    )
    expected = ["Low Risk", "Medium 1", "Medium 2", "High Risk"]
    assert volatility_by_regime.sort_values().index.tolist() == expected
    assert (
        ParquetTable(spark, f"{tmp_path}/regimes/profile").read().columns[-1]
        == "cluster_3"
    )


MONDAY = date(2021, 1, 4)


def make_days_with_volatility(spark, volatility_by_day: dict[int, float]):
    rows = [
        (MONDAY + timedelta(day), 0.0, value, 0.0)
        for day, value in volatility_by_day.items()
    ]
    schema = "trade_date date, z_ret double, z_volatility double, z_rsi double"
    return create_small_df(spark, rows, schema)


def test_online_kmeans_decays_weights_without_lookahead(spark):
    initial_centres = [
        Centre(c, [0.0, 10.0 * c, 0.0], 8.0, MONDAY - timedelta(30)) for c in range(3)
    ]
    df = make_days_with_volatility(spark, {-10: 3.0, 0: 5.25})
    labelled_df, centres, _ = run_online_kmeans(
        df, initial_centres, half_life=10, step_days=7
    )

    # The first row moves the low-volatility centre, whose weight has decayed to 2, from 0 to 1.
    # That makes it the nearest centre for the second row.
    assignments = to_sorted_pandas(labelled_df, "trade_date")
    assert assignments.regime.tolist() == ["Low Risk", "Low Risk"]
    assert assignments.centre_distance.tolist() == [3, 4.25]
    assert (assignments.centres_as_of < assignments.trade_date).all()
    assert centres[0] == Centre(0, [0, pytest.approx(2.7), 0], 2.5, MONDAY)
    assert centres[1] == Centre(1, [0, 10, 0], 1, MONDAY)


def test_drift_changes_labels_within_one_step_except_for_late_arriving_rows(spark):
    initial_centres = [Centre(c, [0.0, 10.0 * c, 0.0]) for c in range(3)]
    # A week of values at 4.5 moves the low-volatility centre enough that 5.5 is no longer Medium.
    df = make_days_with_volatility(
        spark, {0: 5.5, 7: 5.5} | dict.fromkeys(range(1, 6), 4.5)
    )
    labelled_df, centres, steps = run_online_kmeans(df, initial_centres, step_days=7)
    assert to_sorted_pandas(labelled_df, "trade_date").regime.tolist() == [
        "Medium",
        *["Low Risk"] * 6,
    ]
    late_df, _, _ = run_online_kmeans(
        make_days_with_volatility(spark, {-90: 5.5, 6: 5.5}),
        centres,
        steps,
        step_days=7,
    )
    assert late_df.select("regime", "centres_as_of").collect() == [("Medium", None)] * 2


def test_assigns_points_for_different_k_in_one_pass_without_arrays(spark, capsys):
    df = spark.range(5).selectExpr("double(id) AS x")
    initializations = [
        np.array([[9.0]]),
        np.array([[3.0], [1.0]]),
        np.array([[0.0], [0.0], [4.0]]),
    ]
    assigned_df = _assign_points(df, ["x"], initializations)
    actual = to_sorted_pandas(assigned_df, "start", "x")
    squared_distances = [(np.arange(5) - centres) ** 2 for centres in initializations]
    assert (
        actual.cluster_id.tolist()
        == np.hstack([d.argmin(axis=0) for d in squared_distances]).tolist()
    )
    assert (
        actual.squared_distance.tolist()
        == np.hstack([d.min(axis=0) for d in squared_distances]).tolist()
    )
    assigned_df.explain()
    assert "array" not in capsys.readouterr().out

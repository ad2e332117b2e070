"""K-means clustering on z-scores, either per series or across all rows."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    explode,
    expr,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from quotemill.functions.series import DAILY_SERIES, Series
from quotemill.kernels.columns import matrix
from quotemill.kernels.kmeans import kmeans
from quotemill.settings import (
    KMEANS_MAX_ITERATIONS,
    KMEANS_STARTS,
    KMEANS_TOLERANCE,
    SEED,
)
from quotemill.workspace import repartition_by_keys

Centres = Sequence[Sequence[float]]

# Bins points into a grid used to choose initial centres. Cells are 0.2 standard deviations wide
# near the mean and widen towards the tails, with at most 61 cells per axis.
_GRID_CELL_SQL = "least(greatest(floor(asinh({}) * 5), -30), 30)"


@dataclass(frozen=True)
class KMeansResult:
    """Result of a k-means run over a DataFrame.

    Assigning each point to its nearest centre in ``boundaries`` yields clusters with the given
    ``sizes`` and ``means``. ``within_squares`` is the within-cluster sum of squares (WCSS) around
    those means.
    """

    boundaries: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    within_squares: float
    iterations: int


def with_nearest_centre(
    df: DataFrame, columns: Sequence[str], centres: Centres
) -> DataFrame:
    """Add the nearest centre's ``cluster_id`` and ``centre_distance``. Ties use the lowest id."""
    with_centres = df.selectExpr("*", f"{_array_literal([centres])}[0] AS _centres")
    return with_nearest_centre_from_column(
        with_centres, columns, "_centres", len(centres)
    ).selectExpr(
        "* EXCEPT (_centres, squared_distance)",
        "sqrt(squared_distance) AS centre_distance",
    )


def with_nearest_centre_from_column(
    df: DataFrame, columns: Sequence[str], centres_col: str, max_centres: int
) -> DataFrame:
    """Add ``cluster_id`` and ``squared_distance`` for the nearest centre in ``centres_col``.

    The column must hold at most ``max_centres`` centres per row.
    """

    def squared_distance_sql(cluster: int) -> str:
        diffs = [
            f"({name} - get({centres_col}, {cluster})[{i}])"
            for i, name in enumerate(columns)
        ]
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    distances = ", ".join(map(squared_distance_sql, range(max_centres)))
    return df.selectExpr("*", f"array({distances}) AS _distances").selectExpr(
        "* EXCEPT (_distances)",
        "int(array_position(_distances, array_min(_distances)) - 1) AS cluster_id",
        "array_min(_distances) AS squared_distance",
    )


def _array_literal(centre_sets: Sequence[Centres]) -> str:
    # Spark inlines numeric literals in generated code but passes arrays as data. Using an array
    # lets every iteration reuse the code compiled for the first.
    centres_json = json.dumps(
        [np.asarray(centres, float).tolist() for centres in centre_sets]
    )
    return f"from_json('{centres_json}', 'array<array<array<double>>>')"


def cluster_each_series(
    df: DataFrame,
    columns: Sequence[str],
    k: int,
    series: Series = DAILY_SERIES,
    n_init: int = KMEANS_STARTS,
    seed: int = SEED,
) -> DataFrame:
    """Fit k-means per series and add ``cluster_id`` from the best of ``n_init`` runs.

    Series with fewer than ``k`` distinct points are dropped. Each series must fit in one task.
    """
    sort_keys = [(name, "ascending") for name in series.order]

    def cluster_series(table):
        table = table.sort_by(sort_keys)
        points = matrix(table, columns)
        weights = np.ones(len(points))
        rng = np.random.default_rng(seed)
        results = [
            kmeans(points, weights, k, KMEANS_MAX_ITERATIONS, rng)
            for _ in range(n_init)
        ]
        labels = (
            min(results, key=lambda result: result.error).labels if all(results) else []
        )
        return table.slice(0, len(labels)).append_column(
            "cluster_id", pa.array(labels, pa.int32())
        )

    grouped = repartition_by_keys(df, *series.keys).groupBy(*series.keys)
    return grouped.applyInArrow(cluster_series, f"{df.schema.toDDL()}, cluster_id int")


def refine_centres(
    points: DataFrame,
    columns: Sequence[str],
    initial_centres: Sequence[Centres],
    tolerance: float = KMEANS_TOLERANCE,
    max_iterations: int = KMEANS_MAX_ITERATIONS,
) -> list[KMeansResult]:
    """Run Lloyd's algorithm from each set of initial centres and return the results in order.

    Each iteration scans ``points`` once, in a single aggregation shared by all unconverged runs,
    and collects one row per centre. A run converges when the sum of its squared centre shifts is
    at most ``tolerance``. Centres of empty clusters are left unchanged.
    """
    active = {
        run_id: np.asarray(centres, float)
        for run_id, centres in enumerate(initial_centres)
    }
    results = {}
    for iteration in range(1, max_iterations + 1):
        if not active:
            break
        step_results = _lloyd_step(points, columns, list(active.values()), iteration)
        results.update(zip(active, step_results, strict=True))
        active = {
            run_id: results[run_id].means
            for run_id, centres in active.items()
            if ((results[run_id].means - centres) ** 2).sum() > tolerance
        }
    return [results[run_id] for run_id in range(len(initial_centres))]


def _assign_points(
    points: DataFrame, columns: Sequence[str], centre_sets: list[np.ndarray]
) -> DataFrame:
    """Return one row per point and run (``start``) with ``cluster_id`` and ``squared_distance``."""
    # Use scalar columns for coordinates and distances to avoid building an array per point and run.
    # Runs with fewer centres have nulls in the unused columns.
    clusters = range(max(map(len, centre_sets)))
    fields = [
        f"_centre_{cluster}_{i}" for cluster in clusters for i in range(len(columns))
    ]
    runs = [
        {"start": run_id} | dict(zip(fields, centres.ravel().tolist(), strict=False))
        for run_id, centres in enumerate(centre_sets)
    ]
    schema = ", ".join(["start int", *(f"{field} double" for field in fields)])
    explode_runs_sql = (
        f"inline(from_json('{json.dumps(runs)}', 'array<struct<{schema}>>'))"
    )

    def squared_distance_sql(cluster: int) -> str:
        diffs = [f"({name} - _centre_{cluster}_{i})" for i, name in enumerate(columns)]
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    distances = {
        f"_distance_{cluster}": expr(squared_distance_sql(cluster))
        for cluster in clusters
    }
    cases = " ".join(
        f"WHEN {name} THEN {cluster}" for cluster, name in enumerate(distances)
    )
    return (
        points.selectExpr(*columns, explode_runs_sql)
        .withColumns(distances)
        .withColumn("squared_distance", least(*distances, lit(None)))
        .withColumn("cluster_id", expr(f"CASE squared_distance {cases} END"))
    )


def _lloyd_step(
    points: DataFrame,
    columns: Sequence[str],
    centre_sets: list[np.ndarray],
    iteration: int,
) -> list[KMeansResult]:
    cluster_stats = (
        _assign_points(points, columns, centre_sets)
        .groupBy("start", "cluster_id")
        .agg(count("*"), F.sum("squared_distance"), *map(avg, columns))
        .collect()
    )
    means = [centres.copy() for centres in centre_sets]
    sizes = [np.zeros(len(centres), np.int64) for centres in centre_sets]
    wcss = [0.0] * len(centre_sets)
    for run_id, cluster, size, sum_squares, *mean in sorted(cluster_stats):
        means[run_id][cluster], sizes[run_id][cluster] = mean, size
        # Distances were measured to the old centre. Subtract the squared shift once per point to
        # get the sum of squares around the new mean.
        squared_shift = (
            (means[run_id][cluster] - centre_sets[run_id][cluster]) ** 2
        ).sum()
        wcss[run_id] += max(sum_squares - size * float(squared_shift), 0.0)
    return [
        KMeansResult(*fields, iteration)
        for fields in zip(centre_sets, means, sizes, wcss, strict=True)
    ]


def cluster_all_rows(
    points: DataFrame,
    columns: Sequence[str],
    cluster_counts: Sequence[int],
    n_init: int = KMEANS_STARTS,
    seed: int = SEED,
    tolerance: float = KMEANS_TOLERANCE,
) -> dict[int, KMeansResult]:
    """Return the best of ``n_init`` k-means runs for each cluster count.

    Counts above the number of distinct points are skipped. MLlib would need a separate fit, with
    dozens of passes, for each count and initialisation. Here, runs are initialised from a weighted
    grid of the points and then share each pass over the full dataset.
    """
    cells = _aggregate_to_grid(points, columns, max(cluster_counts))
    initial_centres = _fit_centres_on_grid(cells, columns, cluster_counts, n_init, seed)
    return fit_best_of_starts(points, columns, initial_centres, tolerance)


def fit_best_of_starts(
    points: DataFrame,
    columns: Sequence[str],
    initial_centres: Sequence[Centres],
    tolerance: float = KMEANS_TOLERANCE,
) -> dict[int, KMeansResult]:
    """Fit k-means from each set of initial centres and keep the best result per cluster count."""
    results = refine_centres(points, columns, initial_centres, tolerance)
    best_by_k = {}
    for result in sorted(
        results, key=lambda result: (0 in result.sizes, result.within_squares)
    ):
        best_by_k.setdefault(len(result.means), result)
    return dict(sorted(best_by_k.items()))


def _aggregate_to_grid(
    points: DataFrame, columns: Sequence[str], max_clusters: int
) -> DataFrame:
    """Downsample ``points`` to a bounded set: one per grid cell, weighted by the cell's count."""
    point = struct(*columns)
    point_hash = xxhash64(*columns)
    cells = (
        points.groupBy(*(expr(_GRID_CELL_SQL.format(name)) for name in columns))
        .agg(min_by(point, point_hash).alias("point"), count("*").alias("weight"))
        .select("point.*", "weight")
    )
    # Binning may leave fewer distinct points than clusters, so add some original points back.
    extra_points = (
        points.select(*columns).distinct().orderBy(point_hash).limit(max_clusters)
    )
    return cells.union(extra_points.withColumn("weight", lit(1)))


def _fit_centres_on_grid(
    cells: DataFrame,
    columns: Sequence[str],
    cluster_counts: Sequence[int],
    n_init: int,
    seed: int,
) -> list[Centres]:
    """Fit weighted k-means on the cells, one task per run, and return the distinct centre sets."""

    def fit_centres(key, table):
        k, run_id = (scalar.as_py() for scalar in key)
        table = table.sort_by([(name, "ascending") for name in columns])
        result = kmeans(
            matrix(table, columns),
            table["weight"].to_numpy().astype(float),
            k,
            KMEANS_MAX_ITERATIONS,
            np.random.default_rng([seed, k, run_id]),
        )
        centres = [sorted(result.centres.tolist())] if result else []
        return pa.table(
            {"centres": pa.array(centres, pa.list_(pa.list_(pa.float64())))}
        )

    replicated = cells.withColumn("k", explode(lit(list(cluster_counts)))).selectExpr(
        "*", f"explode(sequence(1, {n_init})) AS start"
    )
    grouped = repartition_by_keys(replicated, "k", "start").groupBy("k", "start")
    results = grouped.applyInArrow(
        fit_centres, "centres array<array<double>>"
    ).collect()
    return sorted({tuple(map(tuple, row.centres)) for row in results})

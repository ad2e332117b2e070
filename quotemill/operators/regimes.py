"""Cluster trading days into risk regimes, label them by volatility, and build regime reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    explode,
    expr,
    get,
    lag,
    lead,
    lit,
    row_number,
    try_divide,
)

from quotemill.functions.series import DAILY_SERIES, DAY_KEY, Series
from quotemill.operators.clustering import (
    Centres,
    cluster_each_series,
    with_nearest_centre,
)
from quotemill.operators.statistics import with_z_scores
from quotemill.settings import REGIME_CENTRES, REGIME_FEATURES, REGIME_NAMES

Z_FEATURES = tuple(f"z_{name}" for name in REGIME_FEATURES)


def standardized(days: DataFrame) -> DataFrame:
    """Add z-scores for return, volatility and RSI, computed over each full series."""
    return with_z_scores(days, REGIME_FEATURES, DAILY_SERIES.whole)


def standardize_features_expanding(days: DataFrame) -> DataFrame:
    """Add feature z-scores over an expanding window to avoid look-ahead bias."""
    return with_z_scores(days, REGIME_FEATURES, DAILY_SERIES.so_far, negligible=1e-9)


def regime_names(num_clusters: int) -> list[str]:
    """Return regime names from lowest to highest risk. Multiple medium regimes are numbered."""
    if num_clusters < 2:
        raise ValueError("Low and high risk take two clusters at least")
    low, medium, high = REGIME_NAMES
    medium_names = (
        [medium]
        if num_clusters == 3
        else [f"{medium} {n}" for n in range(1, num_clusters - 1)]
    )
    return [low, *medium_names, high]


def name_centres(centres: Centres, names: Sequence[str] = REGIME_NAMES) -> list[str]:
    """Assign ``names`` to z-score centres by ascending volatility, breaking ties by index."""
    volatility_idx = REGIME_FEATURES.index("volatility")
    sorted_clusters = sorted(
        range(len(centres)), key=lambda cluster: centres[cluster][volatility_idx]
    )
    return [names[sorted_clusters.index(cluster)] for cluster in range(len(centres))]


def with_regime_names(
    clustered: DataFrame, names: Sequence[str] = REGIME_NAMES
) -> DataFrame:
    """Add ``regime``, assigning ``names`` to each series' clusters by ascending mean volatility.

    Ties are broken by ``cluster_id``. Empty clusters are skipped.
    """
    full_window = DAILY_SERIES.whole
    cluster_ids = range(len(names))
    means = [
        expr(f"avg(if(cluster_id = {c}, volatility, NULL))").over(full_window)
        for c in cluster_ids
    ]
    cluster_mean = "_means[cluster_id]"
    volatility_rank = " + ".join(
        f"if(_means[{c}] < {cluster_mean} OR (_means[{c}] = {cluster_mean} AND {c} < cluster_id), 1, 0)"
        for c in cluster_ids
    )
    return (
        clustered.withColumn("_means", array(*means))
        .withColumn("regime", get(lit(list(names)), expr(volatility_rank)))
        .drop("_means")
    )


def with_regimes_from_centres(
    days: DataFrame,
    centres: Centres = REGIME_CENTRES,
    names: Sequence[str] = REGIME_NAMES,
) -> DataFrame:
    """Add ``cluster_id``, ``centre_distance`` and ``regime`` from centres given in z-scores."""
    if len(centres) > len(names):
        raise ValueError(
            f"{len(centres)} centres need as many regime names, not {list(names)}"
        )
    return with_regime_names(
        with_nearest_centre(standardized(days), Z_FEATURES, centres), names
    )


def fit_regimes(days: DataFrame, names: Sequence[str] = REGIME_NAMES) -> DataFrame:
    """Fit k-means per series and return each day's features, ``cluster_id`` and ``regime``."""
    features = standardized(days.select(*DAY_KEY, *REGIME_FEATURES))
    clustered = cluster_each_series(features, Z_FEATURES, len(names))
    return with_regime_names(clustered.drop(*Z_FEATURES), names)


def summarise_clusters(days: DataFrame, k: int = len(REGIME_NAMES)) -> DataFrame:
    """Return size, share and unscaled means per symbol and cluster, including empty clusters."""

    def build_summary_sql(cluster_id: int) -> str:
        cluster_filter = f"FILTER (WHERE cluster_id = {cluster_id})"
        metrics = [
            f"{cluster_id} AS cluster_id",
            f"max(regime) {cluster_filter} AS regime",
            f"count(*) {cluster_filter} AS day_count",
            f"100D * count(*) {cluster_filter} / count(*) AS day_percent",
            *(
                f"avg({name}) {cluster_filter} AS mean_{name}"
                for name in REGIME_FEATURES
            ),
        ]
        if "target_class" in days.columns:
            metrics.append(f"avg(target_class) {cluster_filter} AS next_up_share")
        return f"struct({', '.join(metrics)})"

    clusters = expr(f"array({', '.join(map(build_summary_sql, range(k)))}) AS clusters")
    return days.groupBy("symbol").agg(clusters).selectExpr("symbol", "inline(clusters)")


def profile_clusters(summary: DataFrame, k: int = len(REGIME_NAMES)) -> DataFrame:
    """Pivot the output of ``summarise_clusters`` to attributes as rows and clusters as columns."""
    means = ", ".join(f"'{name}', mean_{name}" for name in REGIME_FEATURES)
    metrics = f"map({means}, 'INSTANCES', double(day_count), 'PERCENTAGE', day_percent)"
    attributes = summary.selectExpr(
        "*", f"explode({metrics}) AS (attribute_name, value)"
    )
    return attributes.groupBy("symbol", "attribute_name").agg(
        *(
            expr(
                f"coalesce(max(value) FILTER (WHERE cluster_id = {c}), 0D) AS cluster_{c}"
            )
            for c in range(k)
        )
    )


def build_scatter_points(days: DataFrame) -> DataFrame:
    """Build daily (return, volatility) points, plus a mean 'centre' point per symbol and regime."""
    regime_series = Series(("symbol", "regime"), DAILY_SERIES.order)
    means = {
        f"_mean_{name}": avg(name).over(regime_series.whole)
        for name in ("ret", "volatility")
    }
    # Emit the centre from each regime's first row so that the input is computed only once.
    return (
        days.withColumns(means | {"_nth": row_number().over(regime_series.ordered)})
        .selectExpr(
            "symbol",
            "_nth",
            """stack(2, string(trade_date), 'day', regime, ret, volatility,
                        regime, 'centre', regime, _mean_ret, _mean_volatility)
               AS (point_name, point_kind, regime, ret, volatility)""",
        )
        .filter("point_kind = 'day' OR _nth = 1")
        .drop("_nth")
    )


def find_regime_runs(days: DataFrame) -> DataFrame:
    """Return one row per run of consecutive rows with the same regime in a series."""
    return (
        days.withColumn("_before", lag("regime").over(DAILY_SERIES.ordered))
        .withColumn(
            "_spell", expr("count_if(regime != _before)").over(DAILY_SERIES.so_far)
        )
        .groupBy("symbol", "_spell", "regime")
        .agg(
            expr("min(trade_date) AS first_date"),
            expr("max(trade_date) AS last_date"),
            expr("count(*) AS day_count"),
            expr("min_by(close_px, trade_date) AS first_close"),
            expr("max_by(close_px, trade_date) AS last_close"),
            expr("max(volatility) AS peak_volatility"),
        )
        .select(
            "symbol",
            "first_date",
            "last_date",
            "regime",
            "day_count",
            "first_close",
            "last_close",
            "peak_volatility",
        )
    )


def count_transitions(
    days: DataFrame, names: Sequence[str] = REGIME_NAMES
) -> DataFrame:
    """Return regime transition counts and probabilities per symbol, including zero counts."""
    all_regimes = explode(lit(list(names)))
    from_regime_window = Window.partitionBy("symbol", "from_regime")
    return (
        days.withColumn("next_regime", lead("regime").over(DAILY_SERIES.ordered))
        .groupBy("symbol", "regime", "next_regime")
        .agg(count("*").alias("moves"))
        .withColumn("from_regime", all_regimes)
        .withColumn("to_regime", all_regimes)
        .groupBy("symbol", "from_regime", "to_regime")
        .agg(
            expr(
                "sum(if(regime = from_regime AND next_regime = to_regime, moves, 0)) AS move_count"
            )
        )
        .withColumn(
            "probability",
            try_divide("move_count", F.sum("move_count").over(from_regime_window)),
        )
    )

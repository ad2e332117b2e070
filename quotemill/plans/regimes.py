"""Risk regime jobs: fitting, assignment from predefined centres and reporting.

Z-scores are computed over each full series, so regimes only describe history. Using them as
point-in-time signals would introduce look-ahead bias.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, count, count_if, expr

from quotemill.functions.series import DAY_KEY
from quotemill.operators import regimes
from quotemill.operators.clustering import (
    Centres,
    cluster_all_rows,
    refine_centres,
    with_nearest_centre,
)
from quotemill.operators.features import with_rsi_trimmed
from quotemill.operators.flags import with_flags
from quotemill.operators.regimes import Z_FEATURES, name_centres
from quotemill.plans.features import (
    compute_model_days,
    standardize_features,
    load_study_input,
)
from quotemill.settings import NUM_CLUSTERS, REGIME_CENTRES, REGIME_NAMES
from quotemill.sources.store import ParquetTable, store_tables
from quotemill.workspace import materialize, new_scratch_path, create_small_df

__all__ = [
    "regime_study",
    "pooled_regimes",
    "choose_cluster_count",
    "refine_regime_centres",
    "assign_regimes",
    "cluster_summary",
    "cluster_profile",
    "regime_scatter",
    "regime_spells",
    "regime_transitions",
    "market_breadth",
]

_CENTRE_SCHEMA = (
    "cluster_id int, z_ret double, z_volatility double, z_rsi double, day_count bigint"
)


def _materialize_z_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(standardize_features(spark, data_dir), "z-scores")


def label_model_days(
    spark: SparkSession, data_dir: str, centres: Centres = REGIME_CENTRES
) -> DataFrame:
    """Label each model day with a cluster and regime using the given centres."""
    return regimes.with_regimes_from_centres(
        compute_model_days(spark, data_dir), centres
    )


def store_regime_study(
    model_days: DataFrame, output_dir: str, clusters: int
) -> DataFrame:
    """Cluster each symbol's model days, write the result tables and return the labelled days."""
    spark = model_days.sparkSession
    labelled = regimes.fit_regimes(model_days, regimes.regime_names(clusters))
    model_days = ParquetTable(spark, f"{output_dir}/days").replace(labelled)
    summary = regimes.summarise_clusters(model_days, clusters)
    store_tables(
        spark,
        output_dir,
        clusters=summary,
        profile=regimes.profile_clusters(summary, clusters),
        scatter=regimes.build_scatter_points(model_days),
    )
    return model_days


def regime_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clusters: int = NUM_CLUSTERS,
) -> DataFrame:
    """Cluster each symbol's days into low, medium and high risk by return, volatility and RSI.

    Reads the feature table in ``output_dir``. Writes the labelled days, cluster summary, cluster
    profile and scatter table under ``regimes``.
    """
    features, output_dir = load_study_input(spark, data_dir, output_dir)
    return store_regime_study(
        with_rsi_trimmed(features), f"{output_dir}/regimes", clusters
    )


def pooled_regimes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit one set of regimes on the pooled data so they are comparable across symbols.

    Writes the labelled centres to the ``regime_centres`` table.
    """
    z_scores = _materialize_z_scores(spark, data_dir)
    k = len(REGIME_NAMES)
    fit = cluster_all_rows(z_scores, Z_FEATURES, [k]).get(k)
    # With too few distinct points no centres are fitted, so the join below returns no rows.
    cluster_names = enumerate(name_centres(fit.means)) if fit else ()
    centre_rows = [
        (cluster, *fit.means[cluster], fit.sizes[cluster], name)
        for cluster, name in cluster_names
    ]
    centres = create_small_df(spark, centre_rows, f"{_CENTRE_SCHEMA}, regime string")
    store_tables(
        spark,
        output_dir or new_scratch_path(spark, "pooled-regimes"),
        regime_centres=centres,
    )
    return (
        with_nearest_centre(
            z_scores, Z_FEATURES, fit.boundaries if fit else REGIME_CENTRES
        )
        .join(broadcast(centres.select("cluster_id", "regime")), "cluster_id")
        .select(*z_scores.columns, "cluster_id", "regime")
    )


def choose_cluster_count(
    spark: SparkSession, data_dir: str, max_clusters: int = 6
) -> DataFrame:
    """Compute elbow plot data: the pooled k-means error for each k up to ``max_clusters``."""
    fits = cluster_all_rows(
        _materialize_z_scores(spark, data_dir), Z_FEATURES, range(1, max_clusters + 1)
    )
    rows = []
    for k, fit in fits.items():
        total_ss = fits[1].within_squares
        explained_share = 1 - fit.within_squares / total_ss if total_ss else 0.0
        rows.append(
            (
                k,
                fit.sizes.sum(),
                fit.within_squares,
                total_ss,
                explained_share,
                fit.sizes.min(),
            )
        )
    return create_small_df(
        spark,
        rows,
        "cluster_count int, day_count bigint, within_squares double, total_squares double,"
        " explained_share double, smallest_cluster bigint",
    )


def refine_regime_centres(
    spark: SparkSession, data_dir: str, centres: Centres = REGIME_CENTRES
) -> DataFrame:
    """Run k-means to convergence from the given centres. The result is deterministic."""
    [fit] = refine_centres(
        _materialize_z_scores(spark, data_dir), Z_FEATURES, [centres]
    )
    rows = [
        (i, *mean, fit.sizes[i], fit.iterations) for i, mean in enumerate(fit.means)
    ]
    return create_small_df(spark, rows, f"{_CENTRE_SCHEMA}, round_count int")


def assign_regimes(
    spark: SparkSession, data_dir: str, centres: Centres = REGIME_CENTRES
) -> DataFrame:
    """Assign each day to the nearest centre and label each symbol's clusters by volatility."""
    labelled = label_model_days(spark, data_dir, centres)
    return labelled.select(*DAY_KEY, "cluster_id", "centre_distance", "regime")


def cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each symbol's clusters: size, share, feature means and rate of next-day rises."""
    return regimes.summarise_clusters(label_model_days(spark, data_dir))


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each symbol's cluster summary so features are rows and clusters are columns."""
    return regimes.profile_clusters(cluster_summary(spark, data_dir))


def regime_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build scatter plot data: return and volatility for each day and each regime centre."""
    return regimes.build_scatter_points(label_model_days(spark, data_dir))


def regime_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's runs of consecutive days in the same regime, with their price moves."""
    return regimes.find_regime_runs(label_model_days(spark, data_dir))


def regime_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regime transition counts and probabilities per symbol."""
    return regimes.count_transitions(label_model_days(spark, data_dir))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per date, the number of symbols with each flag set and the share at high risk."""
    flags = ("price_up", "vol_high", "trend_up", "rsi_high")
    return (
        with_flags(label_model_days(spark, data_dir))
        .groupBy("trade_date")
        .agg(
            count("*").alias("symbol_count"),
            *(count_if(flag).alias(f"{flag}_count") for flag in flags),
            expr(f"avg(int(regime = '{REGIME_NAMES[-1]}')) AS high_risk_share"),
        )
    )

"""Online k-means that updates the market regime centroids as bars arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotemill.functions.series import DAY_KEY
from quotemill.operators.cleaning import forward_fill
from quotemill.operators.drift import (
    CENTRE_SCHEMA,
    HALF_LIFE_DAYS,
    INITIAL_CENTRES,
    STEP_DAYS,
    STEP_SCHEMA,
    Centre,
    StepSnapshot,
    run_online_kmeans,
)
from quotemill.operators.features import with_base_indicators, with_rsi_trimmed
from quotemill.operators.regimes import Z_FEATURES, standardize_features_expanding
from quotemill.sources.store import ParquetTable
from quotemill.streaming.bars import BarMaintainer, revisable, stream_closes
from quotemill.workspace import (
    materialize,
    new_scratch_path,
    run_concurrently,
    create_small_df,
)

__all__ = ["stream_regime_updates"]


class RegimeTracker(BarMaintainer):
    """Maintain the three centroids (``centres``), their history (``steps``) and labels (``days``).

    Features are standardized over an expanding window of each series. A day is labelled and
    updates the centroids only once, when all its features first become available. The labels
    are therefore point-in-time: they reflect only what was known when they were assigned.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        half_life: float = HALF_LIFE_DAYS,
        step_days: int = STEP_DAYS,
    ):
        super().__init__(spark, output_dir)
        self.half_life = half_life
        self.step_days = step_days
        self.centres = self.table("centres", CENTRE_SCHEMA)
        self.steps = self.table("steps", STEP_SCHEMA)
        self.days = self.daily_table(
            "days",
            "symbol string, trade_date date, z_ret double, z_volatility double, z_rsi double,"
            " cluster_id int, centre_distance double, regime string, centres_as_of date",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store_bars(batch_df, batch_id)
        revision = self.revision(batch_df, batch_id)
        closes = forward_fill(self.history(revision), ["close_px"])
        scaled_df = standardize_features_expanding(
            with_rsi_trimmed(with_base_indicators(closes))
        )
        existing_labels = revisable(self.days, revision, batch_id)
        new_days = revision.affected(scaled_df.select(*DAY_KEY, *Z_FEATURES)).join(
            existing_labels.rows, list(DAY_KEY), "left_anti"
        )
        # Sort by date so that each update step in a backlog reads only the files for its dates.
        sorted_days = materialize(
            materialize(new_days, "new-days").sort("trade_date"), "new-days"
        )
        new_labels, centres, steps = run_online_kmeans(
            sorted_days,
            _load_state(self.centres, batch_id, Centre) or INITIAL_CENTRES,
            _load_state(self.steps, batch_id, StepSnapshot),
            self.half_life,
            self.step_days,
        )
        run_concurrently(
            self.spark,
            lambda: existing_labels.replace(
                existing_labels.rows.unionByName(new_labels)
            ),
            lambda: self.centres.replace(
                create_small_df(self.spark, centres, CENTRE_SCHEMA), batch_id
            ),
            lambda: self.steps.replace(
                create_small_df(self.spark, steps, STEP_SCHEMA), batch_id
            ),
        )

    def read(self) -> DataFrame:
        return self.days.read_or_empty()


def _load_state(
    table: ParquetTable, batch_id: int, row_type: type[Centre | StepSnapshot]
) -> list:
    return sorted(row_type(*row) for row in table.read_before(batch_id).collect())


def stream_regime_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    half_life: float = HALF_LIFE_DAYS,
    step_days: int = STEP_DAYS,
) -> DataFrame:
    """Assign a point-in-time regime to each incoming day and update the centroids with it.

    Return one row per symbol and day with complete features, including its z-scores, cluster and
    regime. Centroids are updated every ``step_days``. ``centres_as_of`` is the latest date
    included in the centroids used for the label, or null before the first update.
    """
    output_dir = output_dir or new_scratch_path(spark, "regime-updates")
    job = RegimeTracker(spark, output_dir, half_life, step_days)
    return job.catch_up(stream_closes(spark, data_dir))

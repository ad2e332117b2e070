"""Online k-means with exponential decay, used to track drift in market regime centres."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr

from quotemill.operators.clustering import (
    Centres,
    with_nearest_centre,
    with_nearest_centre_from_column,
)
from quotemill.operators.regimes import Z_FEATURES, name_centres
from quotemill.settings import REGIME_CENTRES
from quotemill.workspace import create_small_df

HALF_LIFE_DAYS = 180

# Refresh interval for the centres used for labelling, in calendar days counted from a Monday.
STEP_DAYS = 28

CENTRE_SCHEMA = "cluster_id int, position array<double>, weight double, as_of date"
STEP_SCHEMA = "step_start date, positions array<array<double>>, centres_as_of date"


class Centre(NamedTuple):
    """Weighted mean of the rows assigned to a cluster, and their total ``weight`` as of a date."""

    cluster_id: int
    position: Sequence[float]
    weight: float = 1.0
    as_of: date | None = None


class StepSnapshot(NamedTuple):
    """Centre positions at the start of a step, and the latest trade date they include."""

    start: date
    positions: Centres
    centres_as_of: date | None


INITIAL_CENTRES = tuple(
    Centre(*indexed_centre) for indexed_centre in enumerate(REGIME_CENTRES)
)


def run_online_kmeans(
    df: DataFrame,
    centres: Sequence[Centre],
    steps: Sequence[StepSnapshot] = (),
    half_life: float = HALF_LIFE_DAYS,
    step_days: int = STEP_DAYS,
) -> tuple[DataFrame, Sequence[Centre], list[StepSnapshot]]:
    """Assign daily rows to clusters by their z-scores and update the centres.

    Returns the labelled rows, the updated centres, and ``steps`` with any new steps appended. A
    row's weight halves every ``half_life`` calendar days. Every row, including late arrivals, is
    labelled with the centres from the start of its own step, so labels have no look-ahead and do
    not depend on how a date-ordered feed is batched. Each new step runs one aggregation over its
    own rows.
    """
    start_sql = f"date_sub(trade_date, pmod(datediff(trade_date, DATE '0001-01-01'), {step_days}))"
    with_step = df.withColumn("step_start", expr(start_sql))
    # Safe to collect: there is one row per step, so the date range bounds these lists.
    step_ranges = sorted(
        with_step.groupBy("step_start").agg(F.max("trade_date")).collect()
    )
    steps = list(steps)

    def update_for_range(start: date, end: date) -> Sequence[Centre]:
        batch = df.filter(col("trade_date").between(start, end))
        as_of = max(end, centres[0].as_of or end)
        return _update_centres(centres, batch, steps[-1].positions, as_of, half_life)

    started_ranges = [
        (start, end) for start, end in step_ranges if steps and start <= steps[-1].start
    ]
    if started_ranges:
        centres = update_for_range(started_ranges[0][0], started_ranges[-1][1])
    for start, end in step_ranges[len(started_ranges) :]:
        steps.append(
            StepSnapshot(
                start, [centre.position for centre in centres], centres[0].as_of
            )
        )
        centres = update_for_range(start, end)

    def build_lookup_row(start: date) -> tuple:
        # Dates before the first step fall back to that step's initial centres.
        step = steps[
            max(bisect_right(steps, start, key=lambda step: step.start) - 1, 0)
        ]
        return start, step.positions, step.centres_as_of, name_centres(step.positions)

    lookup = [build_lookup_row(start) for start, _ in step_ranges]
    lookup = create_small_df(
        df.sparkSession, lookup, f"{STEP_SCHEMA}, names array<string>"
    )
    joined = with_step.join(broadcast(lookup), "step_start")
    labelled = with_nearest_centre_from_column(
        joined, Z_FEATURES, "positions", len(centres)
    ).selectExpr(
        *df.columns,
        "cluster_id",
        "sqrt(squared_distance) AS centre_distance",
        "names[cluster_id] AS regime",
        "centres_as_of",
    )
    return labelled, centres, steps


def _update_centres(
    centres: Sequence[Centre],
    df: DataFrame,
    positions: Centres,
    as_of: date,
    half_life: float,
) -> list[Centre]:
    """Assign rows to the nearest of ``positions`` and update each centre's time-decayed mean."""
    # One row per cluster and date. Sort to make the summation order deterministic.
    daily_totals = sorted(
        with_nearest_centre(df, Z_FEATURES, positions)
        .groupBy("cluster_id", "trade_date")
        .agg(count("*"), *map(F.sum, Z_FEATURES))
        .collect()
    )

    def decay_factor(since: date | None) -> float:
        return 0.5 ** ((as_of - (since or as_of)).days / half_life)

    def update_centre(centre: Centre) -> Centre:
        decayed_weight = centre.weight * decay_factor(centre.as_of)
        terms = [
            [decayed_weight, *(decayed_weight * coord for coord in centre.position)]
        ]
        for cluster, trade_date, *totals in daily_totals:
            if cluster == centre.cluster_id:
                terms.append([decay_factor(trade_date) * total for total in totals])
        weight, *sums = map(sum, zip(*terms, strict=True))
        position = [total / weight for total in sums] if weight else centre.position
        return Centre(centre.cluster_id, position, weight, as_of)

    return [update_centre(centre) for centre in centres]

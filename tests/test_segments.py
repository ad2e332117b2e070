"""Tests that long series split into balanced segments whose boundaries do not affect results."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import explode, expr

from quotemill.functions.series import TICK_SERIES
from quotemill.jobs import discover_jobs
from quotemill.operators import segments, ticks
from quotemill.operators.segments import SEGMENT, split_series
from quotemill.sources.tables import read_ticks
from tests.compare import assert_same_rows, to_sorted_pandas, with_segment_rows


def make_single_symbol_ticks(spark, num_ticks: int, seconds_expr: str = "id"):
    return spark.range(num_ticks).selectExpr(
        "id AS tick_id",
        "'HOT' AS symbol",
        f"TIMESTAMP_NTZ '2024-10-01' + make_dt_interval(0, 0, 0, {seconds_expr}) AS ts",
        "10 + sin(id / 100) + sin(id) / 50 AS price",
    )


@pytest.mark.parametrize("seconds", ["id", "0"], ids=["steady", "all in one instant"])
def test_skewed_symbol_is_split_into_balanced_segments(spark, seconds):
    segmented_df = split_series(
        make_single_symbol_ticks(with_segment_rows(spark, 2_000), 60_000, seconds),
        TICK_SERIES,
    ).rows
    sizes = [size for _, size in segmented_df.groupBy(SEGMENT).count().collect()]
    assert sum(sizes) == 60_000
    assert max(sizes) < 4_000


def test_repeated_ticks_are_deduplicated_early_to_avoid_skew(spark):
    ticks_df = make_single_symbol_ticks(with_segment_rows(spark, 1_000), 20_000)
    duplicates_df = ticks_df.where("tick_id = 7").withColumn(
        "copy", explode(expr("sequence(1, 10000)"))
    )
    assert (
        split_series(
            ticks_df.union(duplicates_df.drop("copy")), TICK_SERIES
        ).located.count()
        == 20_000
    )


def test_segment_count_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(segments, "MAX_SEGMENTS", 10)
    segmented_df = split_series(
        make_single_symbol_ticks(with_segment_rows(spark, 5), 20_000), TICK_SERIES
    ).rows
    assert 5 < segmented_df.select(SEGMENT).distinct().count() < 15


@pytest.mark.parametrize(
    "operator",
    [
        ticks.forward_fill,
        ticks.returns,
        ticks.moving_averages,
        ticks.volatility,
        ticks.rsi,
        ticks.macd,
        ticks.minute_features,
    ],
)
def test_three_row_segments_match_unsegmented_results(
    spark, awkward_dir, side_by_side, operator
):
    def check(operator):
        segmented_df = operator(read_ticks(with_segment_rows(spark, 3), awkward_dir))
        assert_same_rows(segmented_df, operator(read_ticks(spark, awkward_dir)))

    side_by_side(check)


@pytest.mark.parametrize(
    "name", [name for name in discover_jobs() if name.startswith("tick_")]
)
def test_segmented_tick_jobs_match_unsegmented_results(
    spark, tiny_dir, side_by_side, name
):
    def check(name):
        job = discover_jobs()[name]
        assert_same_rows(
            job(with_segment_rows(spark, 50), tiny_dir), job(spark, tiny_dir)
        )

    side_by_side(check)


@pytest.mark.parametrize("segment_rows", [300, 10**6], ids=["split", "whole"])
def test_constant_volatility_is_never_flagged_high(spark, tmp_path, segment_rows):
    price_pairs_expr = "explode(array(array(1D, 2D), array(3.75D, 3.7501D), array(1.1D, 1.2D))) AS pair"
    ticks_df = make_single_symbol_ticks(spark, 1_000).selectExpr("*", price_pairs_expr)
    ticks_df = ticks_df.selectExpr(
        "tick_id", "string(pair) symbol", "ts", "pair[tick_id % 2] price"
    )
    ticks_df.write.parquet(f"{tmp_path}/ticks.parquet")
    session = with_segment_rows(spark, segment_rows)
    flags = to_sorted_pandas(
        discover_jobs()["tick_rolling_volatility"](session, str(tmp_path)), "tick_id"
    )
    assert (len(flags), flags.vol_high.sum()) == (3_000, 0)


@pytest.mark.parametrize(
    "segment_rows", [7_000, 1], ids=["long segments", "very many segments"]
)
def test_segmented_macd_matches_pandas_on_long_series(spark, segment_rows):
    ticks_df = make_single_symbol_ticks(with_segment_rows(spark, segment_rows), 70_000)
    result = to_sorted_pandas(ticks.macd(ticks_df), "tick_id")
    fast_ema, slow_ema = (
        result.price.ewm(span=span, adjust=False).mean() for span in (12, 26)
    )
    np.testing.assert_allclose(result.ema_26, slow_ema, rtol=1e-12)
    signal = (fast_ema - slow_ema).ewm(span=9, adjust=False).mean()
    np.testing.assert_allclose(result.signal_line, signal, rtol=0, atol=1e-11)

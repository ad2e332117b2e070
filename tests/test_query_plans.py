"""Check physical plans for the optimizations that let jobs scale to large tables."""

from __future__ import annotations

import re

import pytest

from quotemill.jobs import discover_jobs
from quotemill.plans.prices import load_prices
from quotemill.settings import StudyScope
from tests.compare import with_segment_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_load_prices_pushes_down_filters_and_prunes_columns(spark, tiny_dir, plan_of):
    plan = plan_of(load_prices(spark, tiny_dir, StudyScope(("A", "B"))), "formatted")
    [pushed_filters] = re.findall(r"PushedFilters: .*", plan)
    assert "In(symbol, [A,B])" in pushed_filters
    assert "LessThan(trade_date,2025-01-01)" in pushed_filters
    assert (
        "ReadSchema: struct<bar_id:bigint,symbol:string,trade_date:date,close_px:double>"
        in plan
    )


@pytest.mark.parametrize(
    "name",
    ["tick_rsi", "tick_macd_signal", "tick_forward_fill", "describe_tick_prices"],
)
def test_tick_windows_are_partitioned_by_segment(spark, tiny_dir, plan_of, name):
    plan = plan_of(discover_jobs()[name](with_segment_rows(spark, 100), tiny_dir))
    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)
    tick_windows = [window for window in windows if "tick_id" in window]
    assert tick_windows
    assert all("_segment" in window for window in tick_windows)
    assert not re.search("Python|NestedLoop|Cartesian|SinglePartition", plan)


@pytest.mark.parametrize(
    "name", ["tick_macd_signal", "tick_forward_fill", "describe_tick_prices"]
)
def test_segment_summaries_reuse_shuffle_exchange(spark, tiny_dir, plan_of, name):
    df = discover_jobs()[name](with_segment_rows(spark, 100), tiny_dir)
    df.collect()
    executed_plan = plan_of(df).partition("== Initial Plan ==")[0]
    shuffles = re.findall(r"- (\w*Exchange) .*REPARTITION_BY_NUM", executed_plan)
    assert shuffles.count("Exchange") == 1
    assert "ReusedExchange" in shuffles

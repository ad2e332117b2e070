"""Streaming jobs fed in several deliveries, and stopped in the middle of a micro-batch."""

from __future__ import annotations

import os
import random
import time
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from quotemill.plans.features_sql import SCORING_ROWS
from quotemill.settings import REGIME_NAMES
from quotemill.sources.tables import BATCH_BYTES_SETTING, stream_table
from quotemill.streaming import regimes, scores, tags, ticks
from quotemill.streaming import final_tables_sql as sql
from quotemill.workspace import run_concurrently
from tests import awkward
from tests.compare import assert_same_rows, to_sorted_pandas, run_sql, with_segment_rows


class StreamHarness:
    """A folder of input tables that grow, and a folder for the job that follows them."""

    def __init__(self, folder: Path):
        self.data_dir = str(folder / "data")
        self.output_dir = str(folder / "out")

    def deliver(self, name: str, rows: pa.Table) -> None:
        table = Path(self.data_dir, f"{name}.parquet")
        table.mkdir(parents=True, exist_ok=True)
        pq.write_table(rows, table / f"{len(list(table.iterdir()))}.parquet")

    def in_thirds(
        self, tables: dict[str, pa.Table], run: Callable, stops, stop_at: Sequence[str]
    ):
        """Run after each third. The last two runs are first stopped before a table is written."""
        for third, table in enumerate([None, *stop_at]):
            for name, rows in tables.items():
                self.deliver(
                    name, rows.take(np.array_split(np.arange(len(rows)), 3)[third])
                )
            if table:
                stops.before_writing(f"{self.output_dir}/{table}", run)
            result = run()
        return result


@pytest.mark.parametrize(
    ("maintainer", "stop_at", "expected"),
    [
        (ticks.TickMacd, ["averages", "pending"], sql.STREAM_TICK_MACD),
        (ticks.RsiAlerts, ["context", "horizon"], sql.STREAM_RSI_ALERTS),
    ],
    ids=["macd", "alerts"],
)
def test_ticks_are_put_in_order_across_batches_and_stops(
    spark, awkward_dir, tmp_path, stops, side_by_side, maintainer, stop_at, expected
):
    def check(maintainer, stop_at, expected):
        session = with_segment_rows(spark, 200)
        feed = StreamHarness(tmp_path / maintainer.__name__)
        job = maintainer(session, feed.output_dir)
        delivered = awkward.tables()["ticks"].sort_by("received_at")

        def catch_up():
            return job.catch_up(stream_table(session, feed.data_dir, "ticks"))

        feed.in_thirds({"ticks": delivered}, catch_up, stops, stop_at)
        assert not job.pending.read().isEmpty()
        stops.before_writing(f"{feed.output_dir}/{stop_at[0]}", job.finish)
        job.finish()
        assert_same_rows(job.finish(), run_sql(expected, awkward_dir))

        rows = delivered.to_pandas().drop_duplicates("tick_id")
        is_usable = np.isfinite(rows.price) & (
            rows.received_at - rows.ts <= ticks.MAX_DELAY
        )
        set_aside = to_sorted_pandas(job.set_aside(), "tick_id")
        assert set_aside.tick_id.tolist() == sorted(rows.tick_id[~is_usable])
        assert set(set_aside.reason) == {"no_time", "no_price", "too_late"}

        feed.deliver("ticks", delivered[:1])
        with pytest.raises(StreamingQueryException, match="was finished"):
            catch_up()

    side_by_side(check)


def test_a_batch_that_was_stored_but_not_acknowledged_is_not_doubled(
    spark, awkward_dir, tmp_path
):
    feed = StreamHarness(tmp_path)
    delivered = awkward.tables()["ticks"]

    class StopsAfterStoring(ticks.DailyBars):
        def apply(self, batch, batch_id):
            super().apply(batch, batch_id)
            raise RuntimeError("stopped for the test")

    feed.deliver("ticks", delivered[:2_000])
    stream = stream_table(spark, feed.data_dir, "ticks")
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        StopsAfterStoring(spark, feed.output_dir).catch_up(stream)
    feed.deliver("ticks", delivered[2_000:])
    result = ticks.stream_daily_bars(spark, feed.data_dir, feed.output_dir)
    assert_same_rows(result, run_sql(sql.STREAM_DAILY_BARS, awkward_dir))


def test_a_backlog_is_taken_in_batches_and_ticks_out_of_order_stop_the_job(
    spark, tmp_path
):
    session = spark.newSession()
    feed = StreamHarness(tmp_path)
    session.conf.set(BATCH_BYTES_SETTING, "1")
    delivered = awkward.tables()["ticks"].sort_by("received_at")
    feed.deliver("ticks", delivered[2_000:])
    feed.deliver("ticks", delivered[:2_000])
    os.utime(f"{feed.data_dir}/ticks.parquet/0.parquet", (time.time() - 60,) * 2)
    days = ticks.stream_daily_bars(session, feed.data_dir, feed.output_dir)
    assert_same_rows(days, run_sql(sql.STREAM_DAILY_BARS, feed.data_dir))
    assert ticks.DailyBars(session, feed.output_dir).bars.next_version() == 2
    with pytest.raises(StreamingQueryException, match="came after later ones"):
        ticks.stream_tick_macd(session, feed.data_dir)


def test_pairs_count_from_before_they_were_frequent_and_rules_can_go(spark, tmp_path):
    feed = StreamHarness(tmp_path)
    ids = iter(range(10**4))

    def rules_after(*baskets: list[str]) -> dict[str, int]:
        rows = [{"basket_id": next(ids), "tag_list": basket} for basket in baskets]
        feed.deliver("day_tags", awkward.table("day_tags", rows))
        rules = tags.stream_tag_pair_rules(
            spark, feed.data_dir, feed.output_dir
        ).collect()
        return {rule.antecedent + rule.consequent: rule.freq for rule in rules}

    assert rules_after(["a", "b"], *[["x", "y"]] * 9, *[[]] * 90) == {"xy": 9, "yx": 9}
    assert rules_after(*[["a", "b"]] * 19, *[["b"]] * 281) == {"ab": 20}
    assert rules_after(*[["x", "y"]] * 50) == {"xy": 59, "yx": 59}


def test_thousands_of_tags_may_be_frequent_in_a_small_first_batch(spark, tmp_path):
    feed = StreamHarness(tmp_path)
    wide = [[f"{basket}-{tag}" for tag in range(101)] for basket in range(20)]
    baskets = [*wide, *[["0-0", "0-1"]] * 80]
    rows = [{"basket_id": at, "tag_list": basket} for at, basket in enumerate(baskets)]
    run = partial(tags.stream_tag_pair_rules, spark, feed.data_dir, feed.output_dir)

    feed.deliver("day_tags", awkward.table("day_tags", rows[:20]))
    assert run().count() == 20 * 101 * 100
    feed.deliver("day_tags", awkward.table("day_tags", rows[20:]))
    assert sorted(rule[:3] for rule in run().collect()) == [
        ("0-0", "0-1", 81),
        ("0-1", "0-0", 81),
    ]


def test_a_day_is_labelled_once_and_for_good(spark, awkward_dir, tmp_path, stops):
    feed = StreamHarness(tmp_path)
    delivered = awkward.tables()["daily_bars"].sort_by("trade_date")
    run = partial(regimes.stream_regime_updates, spark, feed.data_dir, feed.output_dir)
    feed.deliver("daily_bars", delivered[:-500])
    early = run()
    feed.deliver("daily_bars", delivered[-600:])
    stops.before_writing(f"{feed.output_dir}/days", run)
    final = run()
    assert 0 < early.count() < final.count()
    assert early.exceptAll(final).isEmpty()
    scorable = run_sql(f"SELECT symbol, trade_date FROM ({SCORING_ROWS})", awkward_dir)
    assert_same_rows(final.select("symbol", "trade_date"), scorable)
    assert set(to_sorted_pandas(final).regime) == set(REGIME_NAMES)
    assert final.where("centres_as_of > trade_date").isEmpty()


def test_regime_labels_depend_neither_on_batches_nor_on_the_future(
    spark, tmp_path, stops
):
    series = {
        name: awkward.generate_random_walk(random.Random(name), 420) for name in "ABC"
    }
    as_received = awkward.make_bars(series)
    by_date = as_received.sort_by("trade_date")

    def labels(name: str, rows: pa.Table, is_split: bool):
        feed = StreamHarness(tmp_path / name)
        run = partial(
            regimes.stream_regime_updates, spark, feed.data_dir, feed.output_dir
        )
        if is_split:
            return feed.in_thirds({"daily_bars": rows}, run, stops, [None, "steps"])
        feed.deliver("daily_bars", rows)
        return run()

    whole, split, late = run_concurrently(
        spark,
        partial(labels, "whole", by_date[1:], False),
        partial(labels, "split", by_date[1:], True),
        partial(labels, "late", as_received, True),
    )
    assert_same_rows(split, whole)
    assert whole.where("datediff(trade_date, centres_as_of) > 28").isEmpty()
    assert late.where("centres_as_of >= trade_date").isEmpty()
    assert late.count() == whole.count() + 1

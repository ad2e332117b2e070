"""Streaming jobs for the live tick feed, which contains out-of-order and duplicate ticks."""

from __future__ import annotations

from abc import abstractmethod
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from quotemill.functions.numeric import finite_or_null
from quotemill.functions.series import TICK_SERIES
from quotemill.operators.segments import collect_last_rows, split_series
from quotemill.operators.smoothing import MACD_SPANS
from quotemill.operators.ticks import (
    RSI_CROSSING_LOOKBACK,
    update_macd,
    daily_bars,
    find_rsi_crossings,
)
from quotemill.sources.tables import TICK_COLUMNS, get_declared_schema, stream_table
from quotemill.streaming.maintainer import Maintainer
from quotemill.workspace import new_scratch_path, run_concurrently

__all__ = ["stream_daily_bars", "stream_tick_macd", "stream_rsi_alerts"]

MAX_DELAY = timedelta(minutes=10)

_TICK_SCHEMA = get_declared_schema("ticks", *TICK_COLUMNS)


class DailyBars(Maintainer):
    """Maintain the ``bars`` table. Late ticks are always included, so there is no watermark.

    No separate state is needed: each bar stores the ticks that determine its OHLC values and is
    recomputed from those and any new ticks.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.bars = self.daily_table(
            "bars",
            "symbol string, trade_date date, open_px double, high_px double, low_px double,"
            " close_px double,"
            " deciding_ticks array<struct<ts timestamp_ntz, tick_id bigint, price double>>",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        stored_bars = self.bars.holding(
            batch_df.selectExpr("symbol", "date(ts) AS trade_date"), batch_id
        )
        stored_ticks = stored_bars.rows.selectExpr("symbol", "inline(deciding_ticks)")
        stored_bars.replace(
            daily_bars(batch_df.select(*TICK_COLUMNS).unionByName(stored_ticks))
        )

    def read(self) -> DataFrame:
        return self.bars.read_or_empty().drop("deciding_ticks")


class OrderedTickJob(Maintainer):
    """Base class for jobs that process each symbol's ticks in event-time order.

    The feed is expected in ``received_at`` order. Ticks more than ``MAX_DELAY`` late are rejected
    to ``set_aside``, so no valid tick can still arrive from before the watermark: the latest
    ``received_at`` minus that delay, stored in ``horizon``. Ticks are buffered in ``pending`` until
    the watermark passes them and are then sent to ``advance``. If an out-of-order feed delivers an
    on-time tick behind the watermark, the job fails before writing any of that batch.

    State is kept in tables because Spark's per-key state store would route all ticks of a
    high-volume symbol through a single task.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.horizon = self.table("horizon", "horizon timestamp_ntz")
        self.finished = self.table("finished", "horizon timestamp_ntz")
        self.pending = self.table("pending", _TICK_SCHEMA)
        self.unusable = self.table(
            "set_aside", f"{get_declared_schema('ticks')}, reason string"
        )

    def set_aside(self) -> DataFrame:
        """Return the distinct rejected ticks with their rejection ``reason``."""
        return self.unusable.read_or_empty().distinct()

    @abstractmethod
    def advance(self, ticks: DataFrame, version: int) -> None:
        """Process ticks newer than all those already processed for the same symbol.

        ``ticks`` may contain duplicates.
        """

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.finished.exists():
            raise RuntimeError(
                f"The feed into {self.output_dir} was finished; it cannot go on"
            )
        [previous_watermark] = self.horizon.read_before(batch_id).first() or [
            datetime.min
        ]
        rejection_reason = (
            when(isnull("ts"), "no_time")
            .when(finite_or_null("price").isNull(), "no_price")
            .when(col("received_at") > col("ts") + lit(MAX_DELAY), "too_late")
        )
        flagged_ticks = batch_df.withColumn("reason", rejection_reason)
        max_received_at, out_of_order_count = flagged_ticks.selectExpr(
            "max(received_at)",
            f"count_if(reason IS NULL AND ts < TIMESTAMP_NTZ '{previous_watermark}')",
        ).first()
        if out_of_order_count:
            raise RuntimeError(
                f"{out_of_order_count} punctual ticks from before {previous_watermark} came after later ones."
                " Deliver files in the order of received_at, or take them in larger batches."
            )
        watermark = (
            max(previous_watermark, max_received_at - MAX_DELAY)
            if max_received_at
            else previous_watermark
        )
        valid_ticks = flagged_ticks.filter(
            "reason IS NULL AND symbol IS NOT NULL"
        ).select(*TICK_COLUMNS)
        rejected_ticks = flagged_ticks.filter("reason IS NOT NULL").distinct()
        buffered_ticks = valid_ticks.unionByName(self.pending.read_before(batch_id))
        is_ready = f"ts < TIMESTAMP_NTZ '{watermark}'"
        watermark_df = self.spark.sql(f"SELECT TIMESTAMP_NTZ '{watermark}' AS horizon")
        run_concurrently(
            self.spark,
            lambda: self.advance(buffered_ticks.filter(is_ready), batch_id),
            lambda: self.pending.replace(
                buffered_ticks.filter(f"NOT {is_ready}").distinct(), batch_id
            ),
            lambda: self.unusable.append(rejected_ticks, batch_id),
            lambda: self.horizon.replace(watermark_df, batch_id),
        )

    def finish(self) -> DataFrame:
        """Mark the feed as finished, flush the pending ticks and return the result.

        Call this after the stream has caught up. It is idempotent.
        """
        version = self.horizon.next_version()
        self.finished.replace(self.horizon.read_or_empty(), version)
        self.advance(self.pending.read_or_empty(), version)
        return self.read()


class TickMacd(OrderedTickJob):
    """Maintain each symbol's EMAs, MACD and signal line as of its latest tick in ``averages``."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        indicator_columns = [
            *(f"ema_{span}" for span in MACD_SPANS),
            "macd",
            "signal_line",
        ]
        indicator_ddl = ", ".join(f"{name} double" for name in indicator_columns)
        schema = (
            f"symbol string, tick_count bigint, last_tick_id bigint, {indicator_ddl}"
        )
        self.averages = self.table("averages", schema, "symbol")

    def advance(self, ticks: DataFrame, version: int) -> None:
        self.averages.upsert(
            update_macd(self.averages.read_before(version), ticks), version
        )

    def read(self) -> DataFrame:
        return self.averages.read_or_empty().drop(f"ema_{MACD_SPANS[-1]}")


class RsiAlerts(OrderedTickJob):
    """Append a tick to ``alerts`` whenever its symbol's RSI crosses above 70."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.alerts = self.table("alerts", f"{_TICK_SCHEMA}, rsi double")
        self.context = self.table(
            "context",
            "symbol string, ticks array<struct<tick_id bigint, ts timestamp_ntz, price double>>",
            "symbol",
        )

    def advance(self, ticks: DataFrame, version: int) -> None:
        lookback_ticks = (
            self.context.read_before(version)
            .join(ticks.select("symbol").distinct(), "symbol", "left_semi")
            .selectExpr("symbol", "inline(ticks)", "false AS is_new")
        )
        new_ticks = ticks.withColumn("is_new", lit(True))
        segmented = split_series(new_ticks.unionByName(lookback_ticks), TICK_SERIES)
        alerts = find_rsi_crossings(segmented).filter("is_new")
        combined_ticks = segmented.located.select(*TICK_COLUMNS)
        updated_lookback = collect_last_rows(
            combined_ticks, TICK_SERIES, RSI_CROSSING_LOOKBACK, "ticks"
        )
        run_concurrently(
            self.spark,
            lambda: self.alerts.append(alerts, version),
            lambda: self.context.upsert(updated_lookback, version),
        )

    def read(self) -> DataFrame:
        return self.alerts.read_or_empty()


def _read_tick_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    # Splitting the input into micro-batches is only safe if the files were written in
    # ``received_at`` order, so users must opt in by setting the session's batch size.
    return stream_table(spark, data_dir, "ticks", batch_bytes=None)


def stream_daily_bars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update daily OHLC bars from the tick feed."""
    job = DailyBars(spark, output_dir or new_scratch_path(spark, "daily-bars"))
    return job.catch_up(stream_table(spark, data_dir, "ticks", *TICK_COLUMNS))


def stream_tick_macd(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keep_open: bool = False,
) -> DataFrame:
    """Incrementally update each symbol's EMAs, MACD and signal line from the tick feed.

    By default, the available ticks are treated as the complete feed. With ``keep_open``, the most
    recent ticks stay pending so that a later run can resume from them.
    """
    job = TickMacd(spark, output_dir or new_scratch_path(spark, "tick-macd"))
    partial_result = job.catch_up(_read_tick_stream(spark, data_dir))
    return partial_result if keep_open else job.finish()


def stream_rsi_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keep_open: bool = False,
) -> DataFrame:
    """Emit one alert each time a symbol's intraday RSI crosses above 70.

    See ``stream_tick_macd`` for the meaning of ``keep_open``.
    """
    job = RsiAlerts(spark, output_dir or new_scratch_path(spark, "rsi-alerts"))
    partial_result = job.catch_up(_read_tick_stream(spark, data_dir))
    return partial_result if keep_open else job.finish()

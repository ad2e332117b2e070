"""Daily price jobs: loading, cleaning, data quality checks and basic derived metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lead, max_by

from quotemill.functions.numeric import is_finite
from quotemill.functions.series import DAILY_SERIES, DAY_KEY
from quotemill.operators.cleaning import (
    get_latest_bars,
    get_latest_closes,
    get_filled_closes,
    forward_fill,
    in_scope,
)
from quotemill.operators.indicators import with_changes, with_targets
from quotemill.operators.peers import PEERS, find_most_correlated_peers
from quotemill.operators.quality import (
    SPIKE_FACTOR,
    audit_history,
    profile_missing_values,
    detect_spikes,
)
from quotemill.operators.requests import serve_requests
from quotemill.operators.smoothing import with_exponential_averages
from quotemill.settings import DEFAULT_STUDY_SCOPE, StudyScope
from quotemill.sources.panels import flatten_panels, read_panels
from quotemill.sources.tables import read_closes, read_table

__all__ = [
    "load_prices",
    "load_requested_prices",
    "flatten_quote_panels",
    "closes_from_quote_panels",
    "missing_value_report",
    "price_history_audit",
    "price_spikes",
    "clean_daily_closes",
    "daily_returns",
    "co_moving_series",
    "next_day_targets",
    "daily_ema",
]

BAR_FIELDS = ("open_px", "high_px", "low_px", "close_px", "volume")


def load_prices(
    spark: SparkSession, data_dir: str, scope: StudyScope = DEFAULT_STUDY_SCOPE
) -> DataFrame:
    """Load a study's input: the latest close per symbol and day in ``scope``, with gaps unfilled."""
    return get_latest_closes(read_closes(spark, data_dir).filter(in_scope(scope)))


def load_requested_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closes matching each analyst request's symbol and half-open date range."""
    requests = read_table(spark, data_dir, "price_requests")
    return serve_requests(requests, get_latest_closes(read_closes(spark, data_dir)))


def flatten_quote_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten multi-symbol downloads into one row per download, symbol and day."""
    key_cols = ["download_id", *DAY_KEY]
    quotes = flatten_panels(read_panels(spark, data_dir).distinct())
    return quotes.select(
        *key_cols, *(name for name in quotes.columns if name not in key_cols)
    )


def closes_from_quote_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate overlapping downloads to one close per symbol and day, flagging conflicts.

    Keeps the finite close with the highest ``download_id``.
    """
    quotes = flatten_panels(read_panels(spark, data_dir)).filter(is_finite("close_px"))
    return quotes.groupBy(*DAY_KEY).agg(
        max_by("close_px", "download_id").alias("close_px"),
        F.max("download_id").alias("download_id"),
        (F.min("close_px") < F.max("close_px")).alias("is_disputed"),
    )


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per symbol and bar field, and how many cannot be forward-filled."""
    bars = read_table(spark, data_dir, "daily_bars", "bar_id", *DAY_KEY, *BAR_FIELDS)
    return profile_missing_values(get_latest_bars(bars), BAR_FIELDS)


def price_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each symbol for duplicates, gaps, zeros and flat runs that would distort indicators."""
    return audit_history(read_closes(spark, data_dir))


def price_spikes(
    spark: SparkSession, data_dir: str, factor: float = SPIKE_FACTOR
) -> DataFrame:
    """Detect transient spikes that are likely bad quotes. Each one distorts 200 feature rows."""
    return detect_spikes(get_latest_closes(read_closes(spark, data_dir)), factor)


def clean_daily_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one forward-filled close per symbol and day, with its source date."""
    source_date = expr("max(if(close_px IS NULL, NULL, trade_date))").over(
        DAILY_SERIES.so_far
    )
    closes = get_latest_closes(read_closes(spark, data_dir)).withColumn(
        "source_date", source_date
    )
    return forward_fill(closes, ["close_px"]).selectExpr(
        "*", "coalesce(source_date < trade_date, false) AS was_filled"
    )


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's price change, return, gain and loss relative to the previous row."""
    return with_changes(get_filled_closes(read_closes(spark, data_dir)))


def co_moving_series(
    spark: SparkSession, data_dir: str, peers: int = PEERS
) -> DataFrame:
    """Find each symbol's top peers by absolute correlation of daily returns."""
    return find_most_correlated_peers(daily_returns(spark, data_dir), peers)


def next_day_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each day with the next row's date and close, the price change and its direction."""
    labelled = with_targets(get_filled_closes(read_closes(spark, data_dir)))
    next_date = lead("trade_date").over(DAILY_SERIES.ordered).alias("next_date")
    return labelled.select(
        *DAY_KEY, "close_px", next_date, "next_close", "target_diff", "target_class"
    )


def daily_ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fast and slow exponential moving averages from each symbol's first close onwards."""
    closes = get_filled_closes(read_closes(spark, data_dir))
    return with_exponential_averages(closes.filter("close_px IS NOT NULL"))

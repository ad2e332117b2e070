"""Find correlated symbols by comparing each pair's returns over their common days.

Symbols are hashed into blocks, and each pair of blocks (a tile) is compared with a few matrix
products. A tile emits only each symbol's top peers, so the full set of pairs is never shuffled.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, expr, row_number, size

from quotemill.functions.numeric import is_finite
from quotemill.workspace import materialize, repartition_by_keys

PEERS = 5
MIN_COMMON_DAYS = 200
BLOCK_SYMBOLS = 512

# Correlations equal to this many decimals are tied, so floating-point error does not affect ranks.
_DECIMALS = 6

# A variance below this fraction of the mean square has lost too much precision to cancellation.
_MIN_VARIANCE = 1e-4

_PEER_SCHEMA = "symbol string, peer_symbol string, correlation double, common_days long, strength double"


def find_most_correlated_peers(
    returns: DataFrame,
    num_peers: int = PEERS,
    min_days: int = MIN_COMMON_DAYS,
    block_symbols: int = BLOCK_SYMBOLS,
) -> DataFrame:
    """Return each symbol's top ``num_peers`` peers by absolute correlation of ``ret``.

    Ties are broken by peer symbol. A pair needs at least ``min_days`` dates on which both returns
    are finite, and neither series may be constant over those dates.
    """
    # The collected array is bounded by the number of calendar days.
    days = expr(
        "sort_array(collect_list(struct(unix_date(trade_date) AS day, ret))) AS days"
    )
    series = returns.filter(is_finite("ret")).groupBy("symbol").agg(days)
    series = series.filter(size("days") >= min_days).select(
        "symbol", "days.day", "days.ret"
    )
    series = materialize(series, "return-series")
    num_blocks = max(math.ceil(series.count() / block_symbols), 1)
    tiled = series.selectExpr(
        "*",
        f"int(pmod(xxhash64(symbol), {num_blocks})) AS block",
        f"explode(sequence(0, {num_blocks - 1})) AS partner",
    ).selectExpr(
        "*", "least(block, partner) AS low", "greatest(block, partner) AS high"
    )

    def process_tile(tile: pa.Table) -> pa.Table:
        return _find_top_peers_in_tile(tile, num_peers, min_days)

    candidates = (
        repartition_by_keys(tiled, "low", "high")
        .groupBy("low", "high")
        .applyInArrow(process_tile, _PEER_SCHEMA)
    )
    rank_window = Window.partitionBy("symbol").orderBy(desc("strength"), "peer_symbol")
    rank = row_number().over(rank_window)
    return candidates.select(
        "symbol", rank.alias("peer_rank"), "peer_symbol", "correlation", "common_days"
    ).filter(col("peer_rank") <= num_peers)


def _find_top_peers_in_tile(tile: pa.Table, num_peers: int, min_days: int) -> pa.Table:
    tile = tile.sort_by("symbol").combine_chunks()
    calendar, day_idx = np.unique(pc.list_flatten(tile["day"]), return_inverse=True)
    returns = np.full((len(tile), len(calendar)), np.nan)
    returns[pc.list_parent_indices(tile["day"]).to_numpy(), day_idx] = pc.list_flatten(
        tile["ret"]
    )
    left, right = (
        np.flatnonzero(pc.equal(tile["block"], tile[side])) for side in ("low", "high")
    )
    correlation, common_days = _pairwise_correlations(
        returns[left], returns[right], min_days
    )
    # Keep each pair once, then mirror it so that it is ranked for both symbols.
    is_unique_pair = np.less.outer(left, right) | (tile["low"][0] != tile["high"][0])
    pairs = np.nonzero(is_unique_pair & ~np.isnan(correlation))
    pair_rows = [left[pairs[0]], right[pairs[1]]]
    symbol_idx = np.concatenate(pair_rows)
    peer_idx = np.concatenate(pair_rows[::-1])
    correlation = np.tile(correlation[pairs], 2)
    common_days = np.tile(common_days[pairs], 2)
    strength = np.abs(correlation).round(_DECIMALS)
    order = np.lexsort((peer_idx, -strength, symbol_idx))
    top_idx = order[
        np.arange(len(order)) - np.searchsorted(symbol_idx[order], symbol_idx[order])
        < num_peers
    ]
    return pa.table(
        {
            "symbol": tile["symbol"].take(symbol_idx[top_idx]),
            "peer_symbol": tile["symbol"].take(peer_idx[top_idx]),
            "correlation": correlation[top_idx],
            "common_days": common_days[top_idx].astype(np.int64),
            "strength": strength[top_idx],
        }
    )


def _pairwise_correlations(
    left: np.ndarray, right: np.ndarray, min_days: int
) -> tuple[np.ndarray, ...]:
    """Return each row pair's correlation (or NaN) and common day count. NaN marks missing days."""
    x, y = (
        np.nan_to_num(v - np.nanmedian(v, axis=1, keepdims=True)) for v in (left, right)
    )
    has_x, has_y = (np.isfinite(values).astype(float) for values in (left, right))
    common_days = has_x @ has_y.T
    with np.errstate(all="ignore"):
        sum_x, sum_y = x @ has_y.T, has_x @ y.T
        sum_sq_x = x**2 @ has_y.T
        sum_sq_y = has_x @ y.T**2
        sq_dev_x = sum_sq_x - sum_x**2 / common_days
        sq_dev_y = sum_sq_y - sum_y**2 / common_days
        correlation = (
            (x @ y.T - sum_x * sum_y / common_days)
            / np.sqrt(sq_dev_x)
            / np.sqrt(sq_dev_y)
        )
    is_eligible = (common_days >= min_days) & (sum_sq_x != 0) & (sum_sq_y != 0)
    is_stable = (sq_dev_x > _MIN_VARIANCE * sum_sq_x) & (
        sq_dev_y > _MIN_VARIANCE * sum_sq_y
    )
    for i, j in np.argwhere(is_eligible & ~is_stable):
        pair_values = np.stack([left[i], right[j]])[:, has_x[i] * has_y[j] > 0]
        ranges = np.ptp(pair_values, axis=1, keepdims=True)
        scaled = (pair_values - pair_values[:, :1]) / np.where(ranges, ranges, np.nan)
        correlation[i, j] = np.corrcoef(scaled)[0, 1]
    return np.where(is_eligible, correlation.clip(-1, 1), np.nan), common_days

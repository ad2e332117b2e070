"""Synthetic model input whose targets depend on a single feature."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from quotemill.settings import MODEL_FEATURES


def make_synthetic_days(num_symbols: int, num_days: int) -> pa.Table:
    """Generate daily rows with random features and targets derived from ``rsi``.

    The next price change is ``rsi - 1`` plus a little noise, so the positive class is rare.
    """
    rng = np.random.default_rng(0)
    num_rows = num_symbols * num_days
    features = {name: rng.normal(size=num_rows) for name in MODEL_FEATURES}
    price_change = features["rsi"] - 1 + rng.normal(0, 0.02, num_rows)
    return pa.table(
        {
            "symbol": np.repeat([f"S{i}" for i in range(num_symbols)], num_days),
            "trade_date": np.tile(
                np.datetime64("2020-01-01") + np.arange(num_days), num_symbols
            ),
            **features,
            "next_close": features["close_px"] + price_change,
            "target_diff": price_change,
            "target_class": (price_change > 0).astype(np.int32),
        }
    )

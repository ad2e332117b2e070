"""Conversion of Arrow columns to NumPy arrays."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa


def matrix(table: pa.Table | pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Stack ``columns`` into a matrix. Raise on null, NaN or infinity, which no model accepts."""
    values = np.column_stack([np.asarray(table[name], float) for name in columns])
    is_finite = np.isfinite(values).all(axis=0)
    if not is_finite.all():
        raise ValueError(
            f"{columns[is_finite.argmin()]} holds values that are not finite"
        )
    return values

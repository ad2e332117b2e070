"""Bitmap-based support counting for candidate itemsets in an Arrow batch of baskets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CANDIDATE_BATCH_SIZE = 2_048


def count_candidates(
    baskets: pa.Array, items: pa.Array, candidates: np.ndarray
) -> np.ndarray:
    """Count the ``baskets`` containing each candidate itemset (a row of indices into ``items``).

    Each item has a bitmap with one bit per basket, so one machine word tests 64 baskets, and a
    basket with hundreds of items costs no more to test than a small one.
    """
    item_idx = pc.index_in(baskets.flatten(), items).fill_null(-1).to_numpy()
    basket_idx = (
        pc.list_parent_indices(baskets).to_numpy()[item_idx >= 0].astype(np.uint64)
    )
    bitmaps = np.zeros((len(items), len(baskets) // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitmaps,
        (item_idx[item_idx >= 0], basket_idx // 64),
        np.uint64(1) << basket_idx % 64,
    )

    counts = np.empty(len(candidates), np.int64)
    for start in range(0, len(candidates), _CANDIDATE_BATCH_SIZE):
        batch_slice = slice(start, start + _CANDIDATE_BATCH_SIZE)
        intersections = np.bitwise_and.reduce(bitmaps[candidates[batch_slice]], axis=1)
        counts[batch_slice] = np.bitwise_count(intersections).sum(axis=1)
    return counts

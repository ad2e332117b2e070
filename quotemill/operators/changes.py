"""Deduplication and change detection for versioned records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

DELETED_COLUMN = "_deleted"


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], sequence_col: str
) -> DataFrame:
    """Return the row with the highest ``sequence_col`` per key. Tied rows must be identical.

    Partial aggregation removes duplicates before the shuffle, even for heavily skewed keys.
    """
    value_cols = [name for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(
        *(expr(f"max_by({name}, {sequence_col}) AS {name}") for name in value_cols)
    )


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the inserts, updates and deletes (flagged ``_deleted``) between two snapshots."""
    value_cols = ", ".join(name for name in old_df.columns if name not in keys)
    return (
        old_df.selectExpr(*keys, f"struct({value_cols}) AS _old")
        .join(
            new_df.selectExpr(*keys, f"struct({value_cols}) AS _new"),
            list(keys),
            "full",
        )
        .filter("NOT (_old <=> _new)")
        .selectExpr(*keys, "_new.*", f"_new IS NULL AS {DELETED_COLUMN}")
    )

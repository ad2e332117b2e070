"""Bounded-size sampling for model fitting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64


def sample_distinct(
    df: DataFrame, column: str, size: int, seed: int, *group_cols: str
) -> DataFrame:
    """Sample up to ``size`` distinct values of ``column`` per group, in deterministic order.

    Values are hashed into ``size`` buckets, and each bucket keeps the value with the smallest hash.
    This takes one pass, allows map-side aggregation, and samples a duplicated value at most once.
    """
    value_hash = xxhash64(lit(seed), column)
    return (
        df.groupBy(*group_cols, pmod(value_hash, lit(size)).alias("slot"))
        .agg(F.min(struct(value_hash.alias("draw"), column)).alias("winner"))
        .orderBy(*group_cols, "slot")
        .select(*group_cols, col("winner")[column].alias(column))
    )

"""Running sums that scale to arbitrarily large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from quotemill.workspace import materialize, get_parallelism


def exclusive_running_sum(value: Column | str, window: WindowSpec) -> Column:
    """Return the sum of ``value`` over the preceding rows of an ordered window; 0 for the first row."""
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(value).over(preceding_rows), lit(0))


def with_exclusive_running_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Add ``output_col``: the per-group exclusive running sum of integer ``value`` by ``order_cols``.

    A plain window would process each group in a single task. Instead, rows are evenly range
    partitioned, and each partition adds the group's total from earlier partitions as an offset. Only
    a partition's first group can have started earlier, so the broadcast has at most one row per
    partition.
    """
    partitioned_df = df.repartitionByRange(
        get_parallelism(df.sparkSession), *group_cols, *order_cols
    )
    # Range boundaries are sampled, so materialize to give both reads below the same partitions.
    partitioned_df = materialize(
        partitioned_df.withColumn("_range", spark_partition_id()), "ranges"
    )
    join_key = struct("_range", *group_cols).alias("_part")
    offsets_df = (
        partitioned_df.groupBy("_range", *group_cols)
        .agg(F.sum(value).alias("_held"))
        .withColumn(
            "_carried",
            exclusive_running_sum(
                "_held", Window.partitionBy(*group_cols).orderBy("_range")
            ),
        )
        .filter(col("_carried") != 0)
        .select(join_key, "_carried")
    )
    local_sum = exclusive_running_sum(
        value, Window.partitionBy("_range", *group_cols).orderBy(*order_cols)
    )
    return (
        partitioned_df.select("*", join_key, local_sum.alias("_within"))
        .join(broadcast(offsets_df), "_part", "left")
        .select(
            *df.columns, (col("_within") + zeroifnull("_carried")).alias(output_col)
        )
    )

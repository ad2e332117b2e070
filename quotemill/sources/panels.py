"""Read and flatten multi-symbol downloads with two-level (field, symbol) columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.types import StructType

from quotemill.functions.numeric import finite_or_null
from quotemill.sources.tables import require_columns, get_table_path


def read_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``quote_panels``. The schema is inferred because its nested field names are symbols."""
    path = get_table_path(data_dir, "quote_panels")
    panels = spark.read.parquet(path)
    require_columns(panels.columns, ["download_id", "trade_date"], path)
    return panels


def flatten_panels(panels: DataFrame) -> DataFrame:
    """Unpivot struct columns that have one field per symbol into scalar columns.

    Each input row produces one row per ``symbol``, the upper-cased field name. Missing or
    non-finite prices become null. Input without struct columns is returned unchanged.
    """
    struct_fields = {
        field.name: {name.upper(): name for name in field.dataType.names}
        for field in panels.schema
        if isinstance(field.dataType, StructType)
    }
    if not struct_fields:
        return panels

    def build_quote_struct(symbol: str) -> Column:
        prices = [
            (col(column)[fields[symbol]] if symbol in fields else lit(None)).alias(
                column
            )
            for column, fields in struct_fields.items()
        ]
        return struct(lit(symbol).alias("symbol"), *prices)

    symbols = sorted(set().union(*struct_fields.values()))
    id_columns = [name for name in panels.columns if name not in struct_fields]
    flat_df = panels.select(
        *id_columns, inline(array(*map(build_quote_struct, symbols)))
    )
    return flat_df.withColumns(
        {column: finite_or_null(f"`{column}`") for column in struct_fields}
    )

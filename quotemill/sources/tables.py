"""Declared schemas and batch and streaming readers for the input tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "ticks": {
        "tick_id": "bigint",
        "symbol": "string",
        "ts": "timestamp_ntz",
        "price": "double",
        "received_at": "timestamp_ntz",
    },
    "daily_bars": {
        "bar_id": "bigint",
        "symbol": "string",
        "trade_date": "date",
        "open_px": "double",
        "high_px": "double",
        "low_px": "double",
        "close_px": "double",
        "volume": "bigint",
        "received_at": "timestamp_ntz",
    },
    "bar_corrections": {
        "correction_id": "bigint",
        "symbol": "string",
        "trade_date": "date",
        "change_kind": "string",
        "close_px": "double",
        "reason": "string",
        "received_at": "timestamp_ntz",
    },
    "forecast_log": {
        "forecast_id": "bigint",
        "model_name": "string",
        "symbol": "string",
        "trade_date": "date",
        "predicted_class": "int",
        "predicted_close": "double",
        "predicted_change": "double",
        "received_at": "timestamp_ntz",
    },
    "day_tags": {
        "basket_id": "bigint",
        "symbol": "string",
        "trade_date": "date",
        "tag_list": "array<string>",
        "received_at": "timestamp_ntz",
    },
    "price_files": {
        "file_id": "bigint",
        "symbol": "string",
        "file_text": "string",
        "received_at": "timestamp_ntz",
    },
    "price_requests": {
        "request_id": "bigint",
        "symbol": "string",
        "start_date": "date",
        "end_date": "date",
    },
}

CLOSE_COLUMNS = ("bar_id", "symbol", "trade_date", "close_px")
TICK_COLUMNS = ("tick_id", "symbol", "ts", "price")

BATCH_BYTES = 64 << 30
BATCH_BYTES_SETTING = "spark.quotemill.batchBytes"


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(
    available: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise ``MissingColumnsError`` listing any ``required`` columns missing from ``source``."""
    available = list(available)
    missing = [name for name in required if name not in available]
    if missing:
        raise MissingColumnsError(
            f"{source} lacks the columns {missing}; it has {available}"
        )


def get_table_path(data_dir: str, table: str) -> str:
    """Return the table's path, which may be a single Parquet file or a directory of them."""
    return f"{data_dir}/{table}.parquet"


def get_declared_schema(table: str, *columns: str) -> str:
    """Return the DDL schema string for the given columns of an input table (all by default)."""
    return ", ".join(
        f"{name} {SCHEMAS[table][name]}" for name in columns or SCHEMAS[table]
    )


def read_table(
    spark: SparkSession, data_dir: str, table: str, *columns: str
) -> DataFrame:
    """Read the given columns of an input table (all by default) with their declared types."""
    schema = _get_validated_schema(spark, data_dir, table, columns)
    return spark.read.schema(schema).parquet(get_table_path(data_dir, table))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    *columns: str,
    batch_bytes: int | None = BATCH_BYTES,
) -> DataFrame:
    """Read an input table like ``read_table``, but as a stream of files in write order.

    Each micro-batch is limited to about ``batch_bytes``, unless ``BATCH_BYTES_SETTING`` overrides
    it, so that a backlog is processed in checkpointed increments.
    """
    reader = spark.readStream.schema(
        _get_validated_schema(spark, data_dir, table, columns)
    )
    if max_bytes := spark.conf.get(BATCH_BYTES_SETTING, None) or batch_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    # The file source treats a plain path as a directory. A glob also matches a single file.
    return reader.parquet(get_table_path(data_dir, f"{{{table}}}"))


def read_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all received versions of each daily close, without deduplication."""
    return read_table(spark, data_dir, "daily_bars", *CLOSE_COLUMNS)


def read_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all received ticks, excluding the ``received_at`` column."""
    return read_table(spark, data_dir, "ticks", *TICK_COLUMNS)


def _get_validated_schema(
    spark: SparkSession, data_dir: str, table: str, columns: tuple[str, ...]
) -> str:
    # Spark returns nulls for declared columns missing from the files, so check the files first.
    path = get_table_path(data_dir, table)
    require_columns(spark.read.parquet(path).columns, columns or SCHEMAS[table], path)
    return get_declared_schema(table, *columns)

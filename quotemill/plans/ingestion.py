"""Ingest and audit landed CSV price files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from quotemill.functions.series import DAY_KEY
from quotemill.operators.cleaning import get_latest_closes
from quotemill.sources.folders import Folder
from quotemill.sources.price_files import (
    REJECT_REASONS,
    accepted_lines,
    audit_files,
    latest_closes,
    parse_lines,
    read_downloads,
    rejected_lines,
)
from quotemill.sources.store import ParquetTable
from quotemill.sources.tables import (
    get_declared_schema,
    read_closes,
    read_table,
    get_table_path,
)
from quotemill.workspace import (
    materialize,
    new_scratch_path,
    run_concurrently,
    create_small_df,
    repartition_small_scan,
)

__all__ = ["ingest_price_files", "price_file_audit", "closes_from_price_files"]


def read_landed_files(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    """Read each file's id, symbol, text and ``extra_cols``, repartitioned for parallel parsing."""
    files = read_table(
        spark, data_dir, "price_files", "file_id", "symbol", "file_text", *extra_cols
    )
    return repartition_small_scan(files, "file_id")


class FileLoader:
    """Incrementally load files into ``prices`` and ``quarantine``, parsing each file once.

    Each load stages the parsed lines of all files not yet in ``loaded_files``, writes them to the
    output tables and passes them to ``consume``, which must be idempotent. Files are marked as
    loaded last. An interrupted load is replayed from its staged lines before the next one starts.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        consume: Callable[[DataFrame], None] = lambda lines: None,
    ):
        self.spark, self.consume = spark, consume
        self.lines = ParquetTable(spark, f"{output_dir}/last_load")
        self.prices = ParquetTable(spark, f"{output_dir}/prices")
        self.quarantine = ParquetTable(spark, f"{output_dir}/quarantine")
        self.loaded = ParquetTable(
            spark, f"{output_dir}/loaded_files", "file_id bigint"
        )

    def load(self, files: DataFrame) -> None:
        """Complete any interrupted load, then ingest the ``files`` not yet loaded."""
        if self.lines.next_version() > self.loaded.next_version():
            self._hand_on(self.lines.read())
        new_files = files.join(self.loaded.read_or_empty(), "file_id", "left_anti")
        rejected_text = when(col("status").isin(*REJECT_REASONS), col("line_text"))
        self._hand_on(
            self.lines.replace(
                parse_lines(new_files).withColumn("line_text", rejected_text)
            )
        )

    def _hand_on(self, lines: DataFrame) -> None:
        version = self.loaded.next_version()
        run_concurrently(
            self.spark,
            lambda: self.prices.append(accepted_lines(lines), version),
            lambda: self.quarantine.append(rejected_lines(lines), version),
            lambda: self.consume(lines),
        )
        self.loaded.append(lines.filter("line_no = 1"), version)


def ingest_price_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append valid lines to the ``prices`` table and rejected lines to ``quarantine``.

    Ingestion is idempotent: files already loaded are skipped, and an interrupted load is safe to
    rerun. Returns the ``prices`` table.
    """
    loader = FileLoader(spark, output_dir or new_scratch_path(spark, "price-files"))
    loader.load(read_landed_files(spark, data_dir))
    return loader.prices.read()


def price_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landed file's header layout, line counts by status and date range."""
    return audit_files(parse_lines(read_landed_files(spark, data_dir)))


def closes_from_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate overlapping files to one close per symbol and day, flagging conflicts."""
    return latest_closes(parse_lines(read_landed_files(spark, data_dir, "received_at")))


def import_downloads(
    spark: SparkSession, download_dir: str, data_dir: str
) -> DataFrame:
    """Append closes from downloaded CSV files to the ``daily_bars`` directory in ``data_dir``.

    Each new day or changed price gets a bar with an id above all existing ids, so reimporting
    appends only the changes. Returns the audit of non-empty files.
    """
    path = get_table_path(data_dir, "daily_bars")
    empty_bars = create_small_df(spark, [], get_declared_schema("daily_bars"))
    existing_closes = (
        read_closes(spark, data_dir) if Folder(spark, path).has("") else empty_bars
    )
    [max_bar_id] = existing_closes.selectExpr("coalesce(max(bar_id), 0)").first()
    lines = materialize(
        parse_lines(read_downloads(spark, download_dir)).drop("line_text"), "downloads"
    )
    current_closes = get_latest_closes(existing_closes).selectExpr(
        *DAY_KEY, "struct(close_px) AS bar"
    )
    new_bars = (
        latest_closes(lines)
        .join(current_closes, list(DAY_KEY), "left")
        .filter("bar IS NULL OR NOT coalesce(close_px, bar.close_px) <=> bar.close_px")
        .selectExpr(
            f"{max_bar_id}L + 1 + monotonically_increasing_id() AS bar_id",
            *DAY_KEY,
            "close_px",
            "convert_timezone('UTC', localtimestamp()) AS received_at",
        )
    )
    empty_bars.unionByName(new_bars, allowMissingColumns=True).write.parquet(
        path, mode="append"
    )
    return audit_files(lines).drop("file_id")

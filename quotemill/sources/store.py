"""Versioned Parquet and CSV tables that support overwrite, append and upsert."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from quotemill.operators.changes import (
    DELETED_COLUMN,
    diff_snapshots,
    get_latest_per_key,
)
from quotemill.sources.tables import require_columns
from quotemill.sources.versions import Version, VersionedTable
from quotemill.workspace import run_concurrently, create_small_df

# Compaction threshold that keeps reads cheap. A keyed table is fully rewritten after this many
# change sets. Appends use tiered compaction: this many versions of one tier are merged into one
# version of the next, so each row is rewritten only a few times.
MAX_CHANGE_SETS = 16

_WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class ParquetTable(VersionedTable):
    """A versioned Parquet table.

    Each version is a snapshot ('full'), an append ('rows'), or a change set ('changes') that is
    merged on ``keys``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        keys: Sequence[str] = (),
    ):
        super().__init__(spark, path)
        self.schema = StructType.fromDDL(schema) if schema else None
        self.keys = list(keys)

    def read(self) -> DataFrame:
        """Read the current snapshot. Raise ``FileNotFoundError`` if no version is committed."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"Nothing has been stored at {self.path}")
        return self._assemble(versions)

    def read_or_empty(self) -> DataFrame:
        """Read the current snapshot, or return an empty DataFrame if no version is committed."""
        return self._assemble(self.versions())

    def read_before(self, version: int | None) -> DataFrame:
        """Read the snapshot preceding ``version``, or an empty DataFrame if there is none."""
        return self._assemble(self.versions(version))

    def replace(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Overwrite the table with ``df`` and return the rows read back from storage."""
        return self._add(df, "full", version)

    def append(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Append ``df`` to an unkeyed table and return the new rows read back from storage."""
        self._merge_appends(version)
        return self._add(df, "rows", version)

    def upsert(self, changes: DataFrame, version: int | None = None) -> None:
        """Insert or update one row per key; delete the keys whose ``_deleted`` column is true."""
        if DELETED_COLUMN not in changes.columns:
            changes = changes.withColumn(DELETED_COLUMN, lit(False))
        changes = changes.select(*self.schema.names, DELETED_COLUMN)
        if 0 < len(self.versions(version)) <= MAX_CHANGE_SETS:
            self._write(partial(self._save, changes), "changes", version)
        else:
            snapshot = self._apply(self.read_before(version), changes)
            self._write(partial(self._save, snapshot), "full", version)

    def synchronize(
        self,
        df: DataFrame,
        version: int | None = None,
        part: Callable[[DataFrame], DataFrame] = lambda table: table,
    ) -> None:
        """Sync the table, or the subset selected by ``part``, to ``df``, writing only the diff."""
        if self.exists(before=version):
            df = diff_snapshots(part(self.read_before(version)), df, self.keys)
        self.upsert(df, version)

    def _save(self, df: DataFrame, folder: str) -> None:
        df.write.options(**_WRITE_OPTIONS).parquet(folder)

    def _load(self, schema: str, *folders: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*folders)

    def _add(self, df: DataFrame, kind: str, version: int | None) -> DataFrame:
        self.schema = self.schema or df.schema.toNullable()
        folder = self._write(
            partial(self._save, df.select(*self.schema.names)), kind, version
        )
        return self._load(self.schema.toDDL(), folder)

    def _merge_appends(self, before: int | None) -> None:
        while (
            len(recent_versions := self.versions(before)[-MAX_CHANGE_SETS:])
            == MAX_CHANGE_SETS
        ):
            if len({(v.kind, v.number - v.first) for v in recent_versions}) > 1:
                break
            folder = self._new_folder(
                recent_versions[-1].number, f"rows{recent_versions[0].first:010d}"
            )
            self._save(self._assemble(recent_versions).hint("rebalance"), folder)

    def _assemble(self, versions: list[Version]) -> DataFrame:
        if not versions:
            return create_small_df(self.spark, [], self.schema.toDDL())
        paths = [version.path for version in versions]
        schema = (self.schema or self.spark.read.parquet(paths[0]).schema).toDDL()
        if all(version.kind != "changes" for version in versions):
            return self._load(schema, *paths)
        if not self.keys:
            raise ValueError(
                f"{self.path} has been upserted into; name its keys to read it"
            )
        change_sets = (
            self._load(f"{schema}, {DELETED_COLUMN} boolean", path).withColumn(
                "_turn", lit(seq)
            )
            for seq, path in enumerate(paths[1:])
        )
        changes = get_latest_per_key(
            reduce(DataFrame.union, change_sets), self.keys, "_turn"
        )
        return self._apply(self._load(schema, paths[0]), changes.drop("_turn"))

    def _apply(self, base_df: DataFrame, changes: DataFrame) -> DataFrame:
        unchanged_df = base_df.join(changes, self.keys, "left_anti")
        upserted_df = changes.filter(f"NOT {DELETED_COLUMN}").drop(DELETED_COLUMN)
        return unchanged_df.unionByName(upserted_df).select(*base_df.columns)


class CsvTable(ParquetTable):
    """A versioned table stored as CSV with a header, readable by people and external tools.

    Dates, full-precision doubles, infinities and arbitrary strings round-trip without loss. Null
    strings are read back as empty strings.
    """

    # Multiline CSV files are not splittable, so limit each file to what one task can process.
    _ROWS_PER_FILE = 2_000_000
    _FORMAT = {
        "header": True,
        "escape": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }

    def read(self) -> DataFrame:
        """Read the current snapshot. Raise if no version is committed or a column is missing."""
        df = super().read()
        folder = self.versions()[0].path
        header = self.spark.read.text(folder).first()
        require_columns(
            header.value.split(",") if header else [], self.schema.names, folder
        )
        return df

    def _save(self, df: DataFrame, folder: str) -> None:
        writer = df.write.options(**_WRITE_OPTIONS, **self._FORMAT)
        writer.option("maxRecordsPerFile", self._ROWS_PER_FILE).csv(folder)

    def _load(self, schema: str, *folders: str) -> DataFrame:
        reader = self.spark.read.schema(schema).options(**self._FORMAT)
        df = reader.csv(
            list(folders),
            multiLine=True,
            enforceSchema=False,
            mode="FAILFAST",
            positiveInf="Infinity",
            negativeInf="-Infinity",
        )
        return df.fillna("")


def store_tables(
    spark: SparkSession, folder: str, **tables: DataFrame
) -> dict[str, DataFrame]:
    """Overwrite one table in ``folder`` per keyword argument, using the keyword as its name.

    Return the tables read back from storage, keyed by name.
    """
    write_tasks = [
        partial(ParquetTable(spark, f"{folder}/{name}").replace, df)
        for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, *write_tasks), strict=True))

"""Helpers for comparing Spark results with reference SQL or other results, ignoring row order."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quotemill.functions.series import DAY_KEY
from quotemill.operators.segments import SEGMENT_ROWS_SETTING
from tests.awkward import make_bars


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, types and values match, using relative ``tolerance`` for floats."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        left = actual[field.name]
        right = expected[field.name]
        if pa.types.is_floating(field.type):
            assert left.is_null().equals(
                right.is_null()
            ), f"nulls differ in {field.name}"
            np.testing.assert_allclose(
                left.to_numpy(),
                right.to_numpy(),
                tolerance,
                tolerance / 100,
                err_msg=field.name,
            )
        else:
            pairs = zip(left.to_pylist(), right.to_pylist(), strict=True)
            mismatches = [pair for pair in pairs if pair[0] != pair[1]]
            assert (
                not mismatches
            ), f"{field.name} differs in {len(mismatches)} rows: {mismatches[:5]}"


def collect_column(df: DataFrame, column: str, order_by: str = "trade_date") -> list:
    """Collect a column's values into a list, sorted by ``order_by``."""
    return [row[column] for row in df.orderBy(order_by).collect()]


def to_sorted_pandas(df: DataFrame, *order_by: str) -> pd.DataFrame:
    """Convert ``df`` to pandas, sorted by ``order_by`` (symbol and date by default)."""
    return (
        df.toArrow()
        .to_pandas()
        .sort_values(list(order_by or DAY_KEY), ignore_index=True)
    )


def make_closes(spark: SparkSession, **series: list) -> DataFrame:
    """Build a DataFrame of each symbol's closing prices on consecutive days."""
    return spark.createDataFrame(make_bars(series)).select(*DAY_KEY, "close_px")


def balanced_accuracy(actual: pd.Series, predicted: pd.Series) -> float:
    """Return the mean per-class recall. A binary classifier that ignores its input scores 0.5."""
    return (actual == predicted).groupby(actual).mean().mean()


def with_segment_rows(spark: SparkSession, segment_rows: int) -> SparkSession:
    """Return a new session that splits series into segments of about ``segment_rows`` rows."""
    session = spark.newSession()
    session.conf.set(SEGMENT_ROWS_SETTING, str(segment_rows))
    return session

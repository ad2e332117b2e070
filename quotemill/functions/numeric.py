"""Numeric expressions that are safe on dirty price data, with ANSI mode on or off."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def _is_finite_sql(column: str) -> str:
    # Spark orders NaN above infinity, so one comparison rules out both.
    return f"abs(double({column})) < double('inf')"


def is_finite(*columns: str) -> Column:
    """Return true if all columns are finite; false or null if any is null, NaN or infinite."""
    return expr(" AND ".join(map(_is_finite_sql, columns)))


def finite_or_null(column: str) -> Column:
    """Return the value if it is finite, otherwise null."""
    return expr(f"CASE WHEN {_is_finite_sql(column)} THEN {column} END")


def relative_change(current: str, previous: str) -> Column:
    """Return ``current / previous - 1``. A change from 0 is signed infinity; 0 to 0 is null."""
    return expr(
        f"""CASE WHEN {previous} != 0 THEN {current} / {previous} - 1
                 WHEN {previous} = 0 AND {current} != 0 THEN {current} * double('inf') END"""
    )


def ratio_or_zero(numerator: str, denominator: str) -> Column:
    """Return the quotient, or 0 if the denominator is zero or either operand is null."""
    return expr(f"coalesce(try_divide({numerator}, {denominator}), 0D)")


def root_mean_squared_error(predicted: str, actual: str) -> Column:
    """Aggregate function: return the RMSE, in the units of the input columns."""
    return expr(f"sqrt(avg(({predicted} - {actual}) * ({predicted} - {actual})))")


def deterministic_sum(column: str) -> Column:
    """Aggregate function: return a sum (below 1e18) that is bit-identical for any row order."""
    return expr(f"double(sum(CAST({column} AS decimal(38, 20))))")

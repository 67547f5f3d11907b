"""Helpers for comparing, cleaning and summing column values."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

CENTS_TYPE = "decimal(38,0)"


def finite_or_null(number: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"IF(abs({number}) < double('infinity'), {number}, NULL)"


def to_cents(amount: str) -> Column:
    """Convert an amount to integer cents, so that sums are exact regardless of order.

    Ties round away from zero and null is treated as 0. The result is null beyond 10^26 cents, which leaves
    enough precision to sum 10^12 amounts; see `bigint_total_or_null`.
    """
    rounded = f"round(coalesce({amount}, 0) * 100)"
    return expr(
        f"CAST(coalesce(try_cast({rounded} AS BIGINT), try_cast({rounded} AS DECIMAL(26))) AS {CENTS_TYPE})"
    )


def bigint_total_or_null(total: str, overflow_count: str) -> Column:
    """Cast a sum of `to_cents` values to bigint. Returns null if the total or any individual amount overflowed."""
    return expr(f"IF({overflow_count} = 0, try_cast({total} AS BIGINT), NULL)")


def sum_columns(*columns: str) -> list[Column]:
    """Return the sum of each column, aliased to its original name and defaulting to 0."""
    return [expr(f"coalesce(sum({column}), 0) AS {column}") for column in columns]


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values, which SQL databases can't store, with null."""
    float_columns = [
        name for name, data_type in df.dtypes if data_type in ("float", "double")
    ]
    return df.withColumns(
        {name: expr(finite_or_null(f"`{name}`")) for name in float_columns}
    )


def normalise_for_comparison(value: str, data_type: str) -> str:
    """Return SQL that casts doubles to float for replica comparison, as they may have been reduced to 32 bits."""
    return f"CAST({value} AS FLOAT)" if data_type == "double" else value


def fingerprint(values: Iterable[str]) -> Column:
    """Return a 128-bit hash of SQL values, to shuffle in place of a wide row when only equality matters.

    Spark's hash functions skip nulls, so each value is preceded by a null flag; otherwise ``(1, null)`` and
    ``(null, 1)`` would collide.
    """
    hash_inputs = ", ".join(f"isnull({value}), {value}" for value in values)
    return expr(
        f"named_struct('high', xxhash64(1L, {hash_inputs}), 'low', xxhash64(2L, {hash_inputs}))"
    )

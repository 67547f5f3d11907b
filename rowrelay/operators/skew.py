"""Skew-resistant joins and group aggregates for data with hot keys."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SALT_BUCKETS = 4096

_NARROW_ROW_BYTES = 64


def get_broadcast_row_limit(
    spark: SparkSession, row_bytes: int = _NARROW_ROW_BYTES
) -> int:
    """Return how many rows of the given size fit the broadcast threshold; negative if broadcasting is disabled."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    size, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return int(size) * 1024 ** " kmgtp".index(unit or " ") // row_bytes


def fits_broadcast(
    spark: SparkSession, row_count: int, row_bytes: int = _NARROW_ROW_BYTES
) -> bool:
    return row_count <= get_broadcast_row_limit(spark, row_bytes)


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_by: str,
    broadcast: bool,
) -> DataFrame:
    """Left-join a lookup table that has one row per join key.

    Enable ``broadcast`` only after checking the lookup table's size. Without it, the join is salted with a hash
    of ``salt_by``, and each lookup row is replicated only to the salt buckets that contain its key.
    """
    if broadcast:
        return df.join(F.broadcast(lookup_df), [*join_keys], "left")
    salted = df.withColumn("_salt", _salt(salt_by))
    salted_lookup = (
        salted.select(*join_keys, "_salt").distinct().join(lookup_df, [*join_keys])
    )
    return salted.join(salted_lookup, [*join_keys, "_salt"], "left").drop("_salt")


def join_small_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Run `join_lookup` on a narrow, likely small table, collecting it up to the broadcast limit to check its size."""
    spark = df.sparkSession
    row_limit = get_broadcast_row_limit(spark)
    if (
        row_limit > 0
        and (
            collected := lookup_df.limit(min(row_limit + 1, 2**31 - 1)).toArrow()
        ).num_rows
        <= row_limit
    ):
        return join_lookup(
            df,
            spark.createDataFrame(collected, lookup_df.schema),
            join_keys,
            salt_by,
            broadcast=True,
        )
    return join_lookup(df, lookup_df, join_keys, salt_by, broadcast=False)


def with_group_totals(
    df: DataFrame, group_columns: Sequence[str], salt_by: str, **totals: tuple[str, str]
) -> DataFrame:
    """Add group aggregates to each row, like an unordered window, but salted to spread each group across tasks.

    Each aggregate is ``(function, SQL expression)``, where the function is ``sum``, ``min`` or ``max``. Group columns
    must not be null; wrap nullable ones in a struct. One task merges at most `SALT_BUCKETS` subtotals per group.
    """
    salted = df.withColumn("_salt", _salt(salt_by))
    subtotals = salted.groupBy(*group_columns, "_salt").agg(
        *(F.expr(f"{func}({expr}) AS {name}") for name, (func, expr) in totals.items())
    )
    group_window = Window.partitionBy(*group_columns)
    group_totals = subtotals.withColumns(
        {
            name: F.expr(f"{func}({name})").over(group_window)
            for name, (func, _) in totals.items()
        }
    )
    return salted.join(group_totals, [*group_columns, "_salt"]).drop("_salt")


def _salt(salt_by: str) -> Column:
    return F.expr(f"pmod(xxhash64({salt_by}), {SALT_BUCKETS})")

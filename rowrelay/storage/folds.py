"""Strategies for merging table rows that share a key. All use partial aggregation before the shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

MergeStrategy = Callable[[DataFrame, Sequence[str]], DataFrame]


def any_row(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping an arbitrary row. Use when rows with the same key are identical."""
    return rows.dropDuplicates([*key])


def aggregate_columns(**aggregations: str) -> MergeStrategy:
    """Aggregate each column with the given SQL function, such as ``sum``, ``min`` or ``bit_or``."""

    def merge_rows(rows: DataFrame, key: Sequence[str]) -> DataFrame:
        return rows.groupBy(*key).agg(
            *(
                expr(f"{func}(`{name}`) AS `{name}`")
                for name, func in aggregations.items()
            )
        )

    return merge_rows


def keep_highest_ranked(*rank_columns: str) -> MergeStrategy:
    """Keep the highest-ranked row for each key, ordered by ``rank_columns``. Nulls rank lowest."""

    def merge_rows(rows: DataFrame, key: Sequence[str]) -> DataFrame:
        value_columns = ", ".join(
            f"`{name}`" for name in rows.columns if name not in key
        )
        top_row = expr(
            f"max_by(struct({value_columns}), struct({', '.join(rank_columns)})) AS _winner"
        )
        return rows.groupBy(*key).agg(top_row).select(*key, "_winner.*")

    return merge_rows

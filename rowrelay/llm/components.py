"""Label linked groups of duplicates with the minimum id in their connected component."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, struct

from rowrelay.operators.chains import find_connected_components


def node_key(id_col: str, key_col: str) -> Column:
    """Build a duplicate group's node key. Keys sort by minimum ``id``, nulls last, and stay distinct if ids repeat."""
    return struct(
        isnull(id_col).alias("unnamed"),
        col(id_col).alias("id"),
        col(key_col).alias("key"),
    )


def with_connected_components(
    duplicate_groups: DataFrame, key_col: str, edges: DataFrame
) -> DataFrame:
    """Add ``group``, the minimum node reachable over edges ``a, b``, to rows with ``first_id, copies`` and a unique key.

    Single-row groups with no edges are omitted, since they are the majority and each is its own component.
    """
    joined_df = duplicate_groups.join(
        find_connected_components(edges).select(
            col("node.key").alias(key_col), "group_id"
        ),
        key_col,
        "left",
    )
    joined_df = joined_df.filter("copies > 1 OR group_id IS NOT NULL")
    return joined_df.withColumn(
        "group", coalesce("group_id", node_key("first_id", key_col))
    ).drop("group_id")

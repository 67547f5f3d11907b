"""Exact percentiles of groups that are too large to sort in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, shiftright

from rowrelay.operators.ordered import BLOCK_BITS
from rowrelay.support.scratch import stage


def compute_exact_percentiles(
    df: DataFrame, group_columns: Sequence[str], value_column: str, **percentiles: int
) -> DataFrame:
    """Compute nearest-rank percentiles of an integer column per group, with counts of ``values`` and ``nulls``.

    A histogram over blocks of values locates the block containing each rank, ``ceil(n * percentile / 100)``, and
    only those blocks are sorted. Spark's built-in ``percentile`` would keep every distinct value of a group in one
    buffer. Group columns must not be null.
    """
    value_counts = df.groupBy(*group_columns, col(value_column).alias("_value")).agg(
        count("*").alias("_count")
    )
    value_counts = stage(value_counts, "value-counts").frame.withColumn(
        "_block", shiftright("_value", BLOCK_BITS)
    )
    group_window = Window.partitionBy(*group_columns)
    histogram = (
        value_counts.groupBy(*group_columns, "_block")
        .agg(
            expr("sum(IF(_value IS NULL, 0, _count)) AS _size"),
            expr("sum(IF(_value IS NULL, _count, 0)) AS nulls"),
        )
        .withColumns(
            {
                "_below": F.sum("_size").over(group_window.orderBy("_block"))
                - col("_size"),
                "values": F.sum("_size").over(group_window),
                "nulls": F.sum("nulls").over(group_window),
            }
        )
    )
    ranks = {
        name: f"(`values` * {percentile} + 99) div 100"
        for name, percentile in percentiles.items()
    }
    contains_rank = " OR ".join(
        f"{rank} BETWEEN _below + 1 AND _below + _size" for rank in ranks.values()
    )
    candidates = histogram.filter(f"_block IS NULL OR {contains_rank}").join(
        value_counts, [*group_columns, "_block"], "left"
    )
    cumulative_count = col("_below") + F.sum("_count").over(
        Window.partitionBy(*group_columns, "_block").orderBy("_value")
    )
    return (
        candidates.withColumn("_reached", cumulative_count)
        .groupBy(*group_columns, "values", "nulls")
        .agg(
            *(
                expr(f"min(IF(_reached >= {rank}, _value, NULL)) AS {name}")
                for name, rank in ranks.items()
            )
        )
    )

"""Skew-resistant window functions for groups of any size.

A standard window processes a whole group in one task, and a single key or topic partition can hold a third of
all rows. These functions split each group into blocks of adjacent positions. Windows run within each block, and
only one or two rows per block are shuffled together to propagate values across block boundaries.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lag, lead, lit, struct

BLOCK_BITS = 14
_COARSE_BITS = 38


@dataclass(frozen=True)
class Ordering:
    """Window specification that partitions rows by ``group`` and sorts them by the SQL expressions in ``by``.

    ``blocks`` are SQL expressions for block ids, from finest to coarsest. They must be non-decreasing in sort order.
    """

    group: tuple[str, ...]
    by: tuple[str, ...]
    blocks: tuple[str, ...]


def log_order(*group_columns: str, ties: tuple[str, ...] = ()) -> Ordering:
    """Order by partition and offset. Offsets are nearly contiguous, so one level of blocks is enough."""
    block_sql = f"named_struct('part', msg_partition, 'block', shiftright(msg_offset, {BLOCK_BITS}))"
    return Ordering(group_columns, ("msg_partition", "msg_offset", *ties), (block_sql,))


def number_order(sort_key: str, *group_columns: str) -> Ordering:
    """Order by an integer that is unique in its group. Two block levels bound the window size for any distribution."""
    return Ordering(
        group_columns,
        (sort_key,),
        tuple(f"shiftright({sort_key}, {bits})" for bits in (BLOCK_BITS, _COARSE_BITS)),
    )


def with_previous(
    rows: DataFrame, ordering: Ordering, *columns: Column | str
) -> DataFrame:
    """Add a ``previous`` struct with the given columns lagged by one row; it is null for a group's first row."""
    sort_columns = [F.expr(expr) for expr in ordering.by]
    rows = rows.withColumns(
        {"_block": F.expr(ordering.blocks[0]), "_own": struct(*columns)}
    )
    block_window = Window.partitionBy(*ordering.group, "_block").orderBy(*sort_columns)
    rows = rows.withColumns(
        {
            "previous": lag("_own").over(block_window),
            "_has_next": lead(lit(True)).over(block_window),
        }
    )
    # The first and last rows of all blocks share a null partition key, so each first row follows the last row of
    # the previous block. Interior rows stay partitioned by block.
    boundary_window = Window.partitionBy(
        *ordering.group, F.expr("IF(previous IS NOT NULL AND _has_next, _block, NULL)")
    )
    rows = rows.withColumn(
        "previous",
        coalesce("previous", lag("_own").over(boundary_window.orderBy(*sort_columns))),
    )
    return rows.drop("_block", "_own", "_has_next")


def with_preceding(
    rows: DataFrame, ordering: Ordering, **totals: tuple[str, str]
) -> DataFrame:
    """Add running aggregates over the group's preceding rows, excluding the current row; null if there are none.

    Each aggregate is ``(function, SQL expression)``, where the function is ``sum``, ``min`` or ``max``. The input is
    read twice, so it should be a plain scan or be wrapped in `enable_shuffle_reuse`.
    """
    return _with_totals(rows, ordering, totals, backwards=False)


def with_following(
    rows: DataFrame, ordering: Ordering, **totals: tuple[str, str]
) -> DataFrame:
    """Add running aggregates over the group's following rows. See `with_preceding`."""
    return _with_totals(rows, ordering, totals, backwards=True)


def with_rank(rows: DataFrame, ordering: Ordering, output_column: str) -> DataFrame:
    """Add a consecutive, zero-based row number within each group."""
    return with_preceding(rows, ordering, **{output_column: ("sum", "1L")}).withColumn(
        output_column, coalesce(output_column, lit(0))
    )


def _with_totals(
    rows: DataFrame,
    ordering: Ordering,
    totals: dict[str, tuple[str, str]],
    backwards: bool,
) -> DataFrame:
    def accumulate(
        df: DataFrame, order_by: tuple[str, ...], block_keys: list[str]
    ) -> DataFrame:
        sort_columns = [
            F.expr(expr).desc() if backwards else F.expr(expr) for expr in order_by
        ]
        if block_keys:
            # Prepend a seed row to each block with the aggregates of all preceding blocks.
            subtotals = df.groupBy(*ordering.group, *block_keys).agg(
                *(agg.alias(name) for name, agg in aggregates.items())
            )
            seeds = accumulate(subtotals, (block_keys[0],), block_keys[1:]).withColumn(
                "_seed", lit(True)
            )
            df = df.withColumn("_seed", lit(False)).unionByName(
                seeds, allowMissingColumns=True
            )
            sort_columns.insert(0, desc("_seed"))
        preceding_window = Window.partitionBy(*ordering.group, *block_keys[:1]).orderBy(
            *sort_columns
        )
        preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
        df = df.withColumns(
            {name: agg.over(preceding_window) for name, agg in aggregates.items()}
        )
        return df.filter("NOT _seed").drop("_seed") if block_keys else df

    aggregates = {name: F.expr(f"{func}({name})") for name, (func, _) in totals.items()}
    block_columns = [f"_block{depth}" for depth in range(len(ordering.blocks))]
    rows = rows.selectExpr(
        "*",
        *(
            f"{block_sql} AS {name}"
            for name, block_sql in zip(block_columns, ordering.blocks)
        ),
        *(f"{expr} AS {name}" for name, (_, expr) in totals.items()),
    )
    return accumulate(rows, ordering.by, block_columns).drop(*block_columns)


def compute_running_balance(
    counts: DataFrame,
    group_column: str,
    period_column: str,
    added_column: str,
    removed_column: str,
    output_column: str,
) -> DataFrame:
    """Fill gaps between integer periods with zero counts and add the running sum of additions minus removals.

    The input has one row per group and period, so window size scales with the time span rather than data volume.
    """
    period_window = Window.partitionBy(group_column).orderBy(period_column)
    counts = counts.withColumns(
        {
            output_column: F.sum(col(added_column) - col(removed_column)).over(
                period_window
            ),
            "_next": lead(period_column).over(period_window),
        }
    )
    filled = counts.selectExpr(
        "*",
        f"explode(sequence({period_column}, coalesce(_next - 1, {period_column}))) AS _period",
    )
    count_exprs = [
        f"IF(_period = {period_column}, {column}, 0) AS {column}"
        for column in (added_column, removed_column)
    ]
    return filled.selectExpr(
        group_column, f"_period AS {period_column}", *count_exprs, output_column
    )

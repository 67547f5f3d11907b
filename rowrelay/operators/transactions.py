"""Operators that group and analyze row changes by source transaction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from rowrelay.operators.chains import resolve_roots
from rowrelay.operators.envelope import deduplicate_messages
from rowrelay.operators.ordered import (
    BLOCK_BITS,
    Ordering,
    number_order,
    with_following,
    with_rank,
)
from rowrelay.operators.progress import with_batch
from rowrelay.support.frames import enable_shuffle_reuse
from rowrelay.support.scratch import stage


def summarize_transactions(changes: DataFrame) -> DataFrame:
    """Return one row per transaction. ``missing_seqs`` counts missing sequence numbers below the highest received."""
    deduplicated = deduplicate_messages(
        changes.filter("tx IS NOT NULL"), "tx", "seq", "op", "id", "msg_timestamp"
    )
    return deduplicated.groupBy("dataset", "tx").agg(
        expr("count_if(op = 'c') AS inserts"),
        expr("count_if(op = 'u') AS updates"),
        expr("count_if(op = 'd') AS deletes"),
        expr("count(DISTINCT id) AS ids"),
        expr("count(DISTINCT msg_partition) AS partitions_used"),
        expr(
            "greatest(max(seq), -1) - count(DISTINCT IF(seq >= 0, seq, NULL)) + 1 AS missing_seqs"
        ),
        expr("min(msg_timestamp) AS first_sent"),
        expr("max(msg_timestamp) AS last_sent"),
    )


def deleted_id_ranges(changes: DataFrame, min_ids: int = 3) -> DataFrame:
    """Return half-open ranges of at least ``min_ids`` consecutive ids deleted by a single transaction."""
    deletes = changes.filter("op = 'd' AND tx IS NOT NULL").groupBy(
        "dataset", "tx", "id"
    )
    deletes = enable_shuffle_reuse(deletes.agg(F.min("msg_timestamp").alias("sent")))
    # Gaps and islands: id - rank is constant within a range of consecutive ids.
    islands = with_rank(deletes, number_order("id", "dataset", "tx"), "rank").groupBy(
        "dataset", "tx", expr("id - rank")
    )
    return (
        islands.agg(
            F.min("id").alias("start_id"),
            count("*").alias("ids"),
            F.min("sent").alias("deleted_at"),
        )
        .filter(col("ids") >= min_ids)
        .selectExpr(
            "dataset",
            "tx",
            "start_id",
            "try_add(start_id, ids) AS end_id",
            "deleted_at",
        )
    )


def find_primary_key_changes(changes: DataFrame) -> DataFrame:
    """Find primary key changes, which arrive as a delete and an insert sharing a transaction and sequence number."""
    inserts_and_deletes = changes.filter(
        "op IN ('c', 'd') AND tx IS NOT NULL AND seq IS NOT NULL"
    )

    def get_id_if_unique(op: str) -> Column:
        ids = when(col("op") == op, col("id"))
        return when(F.min(ids) == F.max(ids), F.max(ids))

    return (
        inserts_and_deletes.groupBy("dataset", "tx", "seq")
        .agg(
            get_id_if_unique("d").alias("old_id"), get_id_if_unique("c").alias("new_id")
        )
        .filter("old_id <> new_id")
    )


def trace_primary_key_lineage(changes: DataFrame) -> DataFrame:
    """Return each primary key change with the row's final id and the number of hops to reach it."""
    key_changes = stage(find_primary_key_changes(changes), "key-moves").frame
    # A key change's successor is the next change whose old_id matches its new_id.
    unpivot_expr = "stack(2, old_id, true, new_id, false) AS (id, departs)"
    key_events = key_changes.selectExpr(
        "dataset", "tx", "seq", "struct(*) AS node", unpivot_expr
    )
    block_exprs = (
        f"named_struct('tx', tx, 'block', shiftright(seq, {BLOCK_BITS}))",
        f"shiftright(tx, {BLOCK_BITS})",
    )
    source_order = Ordering(("dataset", "id"), ("tx", "seq"), block_exprs)
    edges = with_following(
        key_events, source_order, parent=("min", "IF(departs, node, NULL)")
    ).filter("NOT departs")
    lineage = resolve_roots(
        edges.selectExpr("node", "parent", "1L AS value"), "value + further"
    )
    return lineage.frame.selectExpr(
        "node.*", "root.new_id AS final_id", "value AS hops"
    )


def torn_transactions(changes: DataFrame, log_files: DataFrame) -> DataFrame:
    """Find source transactions that were only partially visible in the replica from ``torn_at`` until ``whole_at``.

    Micro-batch boundaries follow offsets, not transactions. The timestamps are those of the first recorded commits at
    which the transaction was partially and fully applied; ``whole_at`` is null while changes are ``waiting``.
    ``status`` is ``torn``, or ``unknown`` if the checkpoint logs no longer show whether all changes were in one batch.
    """
    batched_changes = with_batch(
        enable_shuffle_reuse(
            deduplicate_messages(changes.filter("tx IS NOT NULL"), "topic", "tx")
        ),
        log_files,
    )
    status_expr = "CASE WHEN is_split OR NOT torn_at <=> whole_at THEN 'torn' WHEN unplaced > 0 THEN 'unknown' END"
    return (
        batched_changes.groupBy("dataset", "tx")
        .agg(
            expr("count(*) AS changes"),
            expr("count_if(applied_at IS NULL) AS waiting"),
            expr("min(applied_at) AS torn_at"),
            expr(
                "IF(bool_and(applied_at IS NOT NULL), max(applied_at), NULL) AS whole_at"
            ),
            expr("min(batch) <> max(batch) AS is_split"),
            expr("count_if(batch IS NULL) AS unplaced"),
        )
        .withColumn("status", expr(status_expr))
        .filter("changes > 1 AND torn_at IS NOT NULL AND status IS NOT NULL")
        .drop("is_split", "unplaced")
    )

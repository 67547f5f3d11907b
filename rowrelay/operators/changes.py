"""Derive table state from valid changes, with keyed semantics or the append semantics often confused with them."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    unix_millis,
    when,
)

from rowrelay.functions.clock import millis_to_timestamp
from rowrelay.operators.envelope import (
    POSITION_COLUMNS,
    deduplicate_messages,
    log_position,
)
from rowrelay.operators.sieve import FIXED_WORDS, prefilter_by_keys
from rowrelay.support.frames import enable_shuffle_reuse, union_all


def get_latest_changes(changes: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``id`` and the given columns from each id's latest change in log order.

    Uses an aggregate rather than a window, so each task shuffles one row per id regardless of how often it changed.
    The input does not need to be deduplicated first.
    """
    return (
        changes.groupBy("id")
        .agg(max_by(struct(*columns), log_position()).alias("kept"))
        .select("id", "kept.*")
    )


def get_earliest_changes(changes: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``id`` and the given columns from each id's earliest change in log order."""
    return (
        changes.groupBy("id")
        .agg(min_by(struct(*columns), log_position()).alias("kept"))
        .select("id", "kept.*")
    )


def live_rows(changes: DataFrame, *columns: str) -> DataFrame:
    """Return the table state after applying the changes, plus the given columns from each row's latest change."""
    return (
        get_latest_changes(changes, "op", "after", *columns)
        .filter("op <> 'd'")
        .select("after.*", *columns)
    )


def get_rows_as_of(changes: DataFrame, as_of: datetime) -> DataFrame:
    """Return a point-in-time snapshot of the source table. Changes without a source time use the message timestamp."""
    cutoff = lit(as_of)
    is_within_cutoff = coalesce(
        col("source_ms") <= unix_millis(cutoff), col("msg_timestamp") <= cutoff
    )
    changed_at = when(isnull("source_ms"), col("msg_timestamp")).otherwise(
        millis_to_timestamp(col("source_ms"))
    )
    return live_rows(
        changes.filter(is_within_cutoff).withColumn("changed_at", changed_at),
        "changed_at",
    )


def get_upserts(changes: DataFrame) -> DataFrame:
    """Return the log position, op and row of every snapshot read, insert and update."""
    return deduplicate_messages(changes.filter("op <> 'd'"), "op", "after.*").drop(
        "dataset"
    )


def get_delete_keys(changes: DataFrame) -> DataFrame:
    """Return every delete, flagging those overridden by a later write to the same id.

    A single aggregation deduplicates the deletes and finds the latest write per id. Only the deletes are then
    joined, and adaptive query execution handles skew from hot ids.
    """
    delete_columns = [
        expr(f"IF(op = 'd', {column}, NULL) AS delete_{column}")
        for column in (*POSITION_COLUMNS, "msg_timestamp")
    ]
    aggregated = enable_shuffle_reuse(
        changes.groupBy("dataset", "id", *delete_columns).agg(
            F.max(log_position()).alias("last")
        )
    )
    deletes = aggregated.filter("delete_msg_offset IS NOT NULL")
    last_writes = aggregated.filter("delete_msg_offset IS NULL").selectExpr(
        "dataset", "id", "last AS last_write"
    )
    return deletes.join(last_writes, ["dataset", "id"], "left").selectExpr(
        "dataset",
        "last.*",
        "id",
        "delete_msg_timestamp AS msg_timestamp",
        "(last_write > last) IS TRUE AS overridden",
    )


def append_then_delete(
    table: DataFrame, changes: DataFrame, key: str = "id"
) -> DataFrame:
    """Apply one batch to a table without a key constraint: append inserts and updates, then remove deleted ids.

    This matches the behaviour of simple CDC sinks. It ignores ordering and snapshot reads, and keeps every version of
    an updated row. Use `live_rows` for a keyed replica.
    """
    batch = enable_shuffle_reuse(
        deduplicate_messages(
            changes.filter("op <> 'r'"),
            "id",
            expr("IF(op = 'd', NULL, after) AS after"),
        )
    )
    deleted_keys = enable_shuffle_reuse(
        batch.filter("after IS NULL").select(col("id").alias(key)).distinct()
    )
    # Existing rows that cannot match a delete bypass the join. Adaptive query execution handles skew from hot ids.
    candidates, unaffected = prefilter_by_keys(
        table, deleted_keys, key, words=FIXED_WORDS
    )
    remaining = candidates.unionByName(
        batch.filter("after IS NOT NULL").select("after.*")
    ).join(deleted_keys, key, "left_anti")
    return unaffected.unionByName(remaining)


def find_append_conflicts(
    changes: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Find the ids that would be duplicated if inserts and updates were appended to each dataset's table."""
    writes = deduplicate_messages(
        changes.filter("op IN ('c', 'u')"), "id", "op"
    ).select("dataset", "id", "op")
    existing_ids = [
        table.select(lit(name).alias("dataset"), "id") for name, table in tables.items()
    ]
    grouped = union_all([writes, *existing_ids]).groupBy("dataset", "id")
    return grouped.agg(
        expr("count_if(op = 'c') AS inserts"),
        expr("count_if(op = 'u') AS updates"),
        expr("bool_or(op IS NULL) AS in_target"),
        expr("count(*) AS copies"),
    ).filter("copies > 1")

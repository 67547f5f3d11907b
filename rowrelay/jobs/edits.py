"""Direct edits to a stored keyed table. Each is a single commit and never collects the affected keys to the driver."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from rowrelay.jobs.publishing import publish
from rowrelay.operators import reconcile
from rowrelay.operators.changes import get_earliest_changes
from rowrelay.operators.diff import rows_as_changes
from rowrelay.operators.progress import with_committed_offset
from rowrelay.operators.rides import find_duplicate_rows
from rowrelay.sources.messages import MessageSource
from rowrelay.storage.keyed import KeyedTable
from rowrelay.storage.store import Snapshot
from rowrelay.support.scratch import stage

log = logging.getLogger(__name__)


class VerificationError(RuntimeError):
    """Raised when a table does not match its source."""


def delete_keys(table: KeyedTable, keys: DataFrame) -> int:
    """Delete rows by key and return the number deleted. Duplicate and unknown keys are ignored."""
    with table.transaction() as txn:
        matched_rows = table.read(at=txn).join(
            keys.select(table.key).distinct(), table.key, "left_semi"
        )
        deleted_count = table.delete(txn, matched_rows)
    log.info("%s: deleted %d rows by key", table.dataset.name, deleted_count)
    return deleted_count


def delete_range(
    table: KeyedTable,
    start: int,
    end: int,
    message_log: MessageSource,
    deleted_at: datetime,
) -> int:
    """Delete rows with ``start <= key < end``, publish a delete event for each, and return the number deleted.

    Events are published before the commit for at-least-once delivery. A failure between the two steps resends them
    on the next run, which replicas tolerate; committing first could lose them.
    """
    with table.transaction() as txn:
        rows_to_delete = table.read(at=txn).filter(
            (col(table.key) >= start) & (col(table.key) < end)
        )
        deleted_count = table.delete(txn, rows_to_delete)
        if deleted_count:
            publish(
                rows_as_changes(rows_to_delete, table.dataset, "d"),
                table.dataset,
                message_log,
                deleted_at,
            )
    log.info(
        "%s: deleted %d rows from %d up to %d",
        table.dataset.name,
        deleted_count,
        start,
        end,
    )
    return deleted_count


def remove_duplicates(table: KeyedTable, dedup_columns: Sequence[str]) -> DataFrame:
    """Deduplicate the table on ``dedup_columns``, keeping the lowest key. Returns ``id, kept_id, copies``."""
    with table.transaction() as txn:
        duplicates = stage(
            find_duplicate_rows(table.read(at=txn), dedup_columns, table.key), "copies"
        ).frame
        table.delete(txn, duplicates.select(col("id").alias(table.key)))
    return duplicates


def resync(table: KeyedTable, source: DataFrame) -> DataFrame:
    """Reconcile the table with its source, changing only rows that differ. Returns ``id, action, wrong_columns``.

    The repairs are committed only after a second comparison finds no differences.
    """
    with table.transaction() as txn:
        repairs = stage(
            reconcile.repairs(source, table.read(at=txn), table.dataset), "repairs"
        ).frame
        value_columns = [
            f"row.`{field.column}`" for field in table.dataset.value_fields
        ]
        edits = repairs.selectExpr(
            f"id AS `{table.key}`", *value_columns, "action = 'delete' AS _gone"
        )
        table.edit(txn, edits, deleted=col("_gone"))
        verify(table, source, at=txn)
    return repairs.drop("row")


def verify(table: KeyedTable, source: DataFrame, at: Snapshot | None = None) -> None:
    """Raise `VerificationError` if the table does not match the source."""
    counts = reconcile.status_counts(source, table.read(at=at), table.dataset).first()
    if counts.missing_rows or counts.extra_rows or counts.different_rows:
        raise VerificationError(
            f"{table.store.path} differs from its source: {counts.asDict()}"
        )


def roll_back(
    table: KeyedTable, changes: DataFrame, committed_offsets: DataFrame, since: datetime
) -> int:
    """Roll back committed changes sent at or after ``since``, and return the number of affected keys.

    Each key's earliest such change gives its prior state: no row for an insert, otherwise the before image.
    """
    reversible = changes.filter(
        (col("msg_timestamp") >= since)
        & expr("op = 'c' OR op <> 'r' AND before IS NOT NULL")
    )
    committed = with_committed_offset(reversible, committed_offsets).filter(
        "msg_offset < committed_offset"
    )
    value_columns = [f"before.`{field.column}`" for field in table.dataset.value_fields]
    edits = get_earliest_changes(committed, "op", "before").selectExpr(
        f"id AS `{table.key}`", *value_columns, "op = 'c' AS _gone"
    )
    with table.transaction() as txn:
        return table.edit(txn, edits, deleted=col("_gone"))

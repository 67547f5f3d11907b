"""Full compaction of a stored replica. Safe to run concurrently with the streaming writer and with readers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, input_file_name

from rowrelay.storage.keyed import QUARANTINE_TABLE, KeyedTable
from rowrelay.storage.store import Snapshot, Table
from rowrelay.storage.upkeep import GRACE_SECONDS, compact
from rowrelay.support.frames import union_all
from rowrelay.support.scratch import stage


def compact_table(
    table: KeyedTable,
    grace_seconds: float = GRACE_SECONDS,
    forget_deletes_before: datetime | None = None,
) -> DataFrame:
    """Merge all segments, drop superseded row versions, and report each table's size before and after.

    Delete markers are retained unless they predate ``forget_deletes_before``. That cutoff must be older than any
    message that could still be replayed, and using it requires pausing the stream. Already compacted tables are not
    rewritten. Replaced files that this run didn't write are left in place; `upkeep.find_expired_files` lists them.
    """
    retention_filter = None
    if forget_deletes_before:
        retention_filter = expr("_deleted IS NOT TRUE") | (
            col("_changed_at") >= forget_deletes_before
        )
    before = table.store.snapshot()
    compact(table.store, table.rows, retention_filter)
    compact(table.store, QUARANTINE_TABLE)
    snapshots = {"before": before, "after": table.store.snapshot()}
    stats = union_all(
        _get_table_stats(stored_table, name, snapshot)
        for stored_table in (table.rows, QUARANTINE_TABLE)
        for name, snapshot in snapshots.items()
    )
    report = stage(stats, "maintenance-report").frame
    table.store.release(grace_seconds)
    return report


def _get_table_stats(table: Table, stage_name: str, snapshot: Snapshot) -> DataFrame:
    rows = snapshot.scan(table).withColumn("file", input_file_name())
    return rows.selectExpr(
        f"'{table.name}' AS table_name",
        f"'{stage_name}' AS stage",
        f"{len(snapshot.segments_of(table))}L AS segments",
        "count(DISTINCT file) AS files",
        "count(*) AS stored_rows",
        f"count_if({'_deleted' if '_deleted' in table.columns else 'false'}) AS delete_markers",
    )

"""Row-level history derived from the change log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, max_by, when

from rowrelay.datasets import Dataset, Field
from rowrelay.functions.clock import MICROS_PER_DAY, epoch_day_to_date, period_index
from rowrelay.functions.values import fingerprint
from rowrelay.operators.diff import as_changes
from rowrelay.operators.envelope import (
    POSITION_COLUMNS,
    deduplicate_messages,
    log_position,
)
from rowrelay.operators.ordered import (
    log_order,
    compute_running_balance,
    with_preceding,
    with_previous,
)
from rowrelay.support.frames import enable_shuffle_reuse, without_codegen

_AFTER_IMAGE_SQL = "IF(op = 'd', NULL, after)"
_AUDIT_VALUE_TYPES = {"number": "double", "time": "timestamp", "text": "string"}


def build_version_history(changes: DataFrame, dataset: Dataset) -> DataFrame:
    """Build the SCD Type 2 history of each row, using message timestamps for ``valid_from`` and ``valid_to``.

    No-op writes and deletes of nonexistent rows do not create a version.
    """
    events = deduplicate_messages(
        changes, "id", "msg_timestamp", expr(f"{_AFTER_IMAGE_SQL} AS row")
    )
    events = with_previous(events, log_order("id"), "row").filter(
        "NOT row <=> previous.row"
    )
    events = enable_shuffle_reuse(
        events.selectExpr(
            "id",
            *POSITION_COLUMNS,
            "msg_timestamp",
            "row",
            "previous.row IS NOT NULL AS closes",
        )
    )
    events = with_preceding(
        events, log_order("id"), opened=("sum", "IF(row IS NULL, 0L, 1L)")
    )
    # Emit one row for the version an event closes and one for the version it opens, then group by version.
    boundaries = events.selectExpr(
        "*", "explode(array(false, true)) AS opening"
    ).filter("IF(opening, row IS NOT NULL, closes)")
    versions = boundaries.groupBy(
        "id", expr("coalesce(opened, 0) + IF(opening, 1, 0) AS version_no")
    ).agg(
        expr("any_value(IF(opening, row, NULL), true) AS row"),
        expr("max(IF(opening, msg_timestamp, NULL)) AS valid_from"),
        expr("max(IF(opening, NULL, msg_timestamp)) AS valid_to"),
        expr("max(IF(opening, NULL, IF(row IS NULL, 'delete', 'update'))) AS ended_by"),
    )
    value_columns = [f"row.`{field.column}`" for field in dataset.value_fields]
    return versions.select(
        "id", "version_no", *value_columns, "valid_from", "valid_to", "ended_by"
    )


def compute_net_changes(
    changes: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return one ``id, op, before, after`` change per id whose row differs between two message timestamps."""
    after_image = expr(_AFTER_IMAGE_SQL)
    changes_by_id = changes.filter(col("msg_timestamp") < end).groupBy("id")
    return as_changes(
        changes_by_id.agg(
            max_by(
                after_image, when(col("msg_timestamp") < start, log_position())
            ).alias("before"),
            max_by(after_image, log_position()).alias("after"),
        )
    )


def build_field_audit_trail(changes: DataFrame, dataset: Dataset) -> DataFrame:
    """Return one row per update and changed field, with the old and new values in type-specific columns."""
    entries_sql = ", ".join(_audit_entry_sql(field) for field in dataset.value_fields)
    updates = changes.filter("op = 'u' AND before IS NOT NULL")
    audit_trail = updates.selectExpr(
        *POSITION_COLUMNS, "id", f"array_compact(array({entries_sql})) AS entries"
    )
    audit_trail = audit_trail.selectExpr(
        *POSITION_COLUMNS, "id", "inline_outer(entries)"
    ).filter("column_name IS NOT NULL")
    value_columns = [
        f"{prefix}_{category}"
        for category in _AUDIT_VALUE_TYPES
        for prefix in ("old", "new")
    ]
    return audit_trail.select(
        *POSITION_COLUMNS, "column_name", "id", *value_columns
    ).distinct()


def _audit_entry_sql(field: Field) -> str:
    field_category = (
        "number"
        if field.is_numeric
        else "time" if field.type == "timestamp" else "text"
    )
    old_value = f"before.`{field.column}`"
    new_value = f"after.`{field.column}`"
    values_sql = ", ".join(
        f"CAST({value if category == field_category else 'NULL'} AS {data_type}) AS {prefix}_{category}"
        for category, data_type in _AUDIT_VALUE_TYPES.items()
        for prefix, value in (("old", old_value), ("new", new_value))
    )
    return f"IF({old_value} <=> {new_value}, NULL, struct('{field.column}' AS column_name, {values_sql}))"


def count_daily_live_rows(changes: DataFrame) -> DataFrame:
    """Count added, removed and live rows per dataset and UTC day, including days with no changes."""
    events = deduplicate_messages(
        changes,
        "id",
        period_index("msg_timestamp", MICROS_PER_DAY).alias("day_no"),
        expr("op <> 'd' AS present"),
    )
    daily_counts = (
        with_previous(events, log_order("dataset", "id"), "present")
        .groupBy("dataset", "day_no")
        .agg(
            expr("count_if(present AND previous.present IS NOT TRUE) AS added"),
            expr("count_if(NOT present AND previous.present) AS removed"),
        )
    )
    daily_counts = compute_running_balance(
        daily_counts, "dataset", "day_no", "added", "removed", "live_rows"
    )
    return daily_counts.select(
        "dataset",
        epoch_day_to_date(col("day_no")).alias("change_date"),
        "added",
        "removed",
        "live_rows",
    )


def before_image_breaks(changes: DataFrame, dataset: Dataset) -> DataFrame:
    """Find updates whose before image differs from the id's previous state, a sign of lost or replayed changes."""
    before_hash, after_hash = (
        fingerprint(f"{image}.`{name}`" for name in dataset.columns)
        for image in ("before", "after")
    )
    update_before_hash = when(
        expr("op = 'u' AND before IS NOT NULL"), before_hash
    ).alias("claimed")
    events = deduplicate_messages(
        changes,
        without_codegen("id"),
        update_before_hash,
        when(col("op") != "d", after_hash).alias("row"),
    )
    return (
        with_previous(events, log_order("dataset", "id"), *POSITION_COLUMNS, "row")
        .filter(
            "claimed IS NOT NULL AND previous IS NOT NULL AND NOT claimed <=> previous.row"
        )
        .selectExpr(
            "dataset",
            *POSITION_COLUMNS,
            "id",
            "IF(previous.row IS NULL, 'after_delete', 'mismatch') AS problem",
            "previous.msg_partition AS previous_partition",
            "previous.msg_offset AS previous_offset",
        )
    )

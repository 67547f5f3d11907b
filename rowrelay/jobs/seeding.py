"""Seed a keyed table with rows that already have primary keys. Any key violation rejects the entire load."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, explode, expr, lit, when

from rowrelay.storage.keyed import KeyedTable
from rowrelay.storage.store import Table
from rowrelay.support.scratch import stage

REJECTED_KEYS = Table(
    "refused_keys",
    {"load_no": "int", "id": "bigint", "reason": "string", "offered_rows": "bigint"},
)

_KEY_VIOLATION_CONDITIONS = {
    "null_key": "id IS NULL",
    "repeated_key": "id IS NOT NULL AND offered_rows > 1",
    "stored_key": "is_stored AND offered_rows > 0",
}


class SeedReport(NamedTuple):
    """Result of a seed load. ``null_keys`` counts rows; ``repeated_keys`` and ``stored_keys`` count distinct keys."""

    load_no: int
    status: str
    offered_rows: int
    null_keys: int
    repeated_keys: int
    stored_keys: int


def seed(table: KeyedTable, df: DataFrame) -> SeedReport:
    """Insert all rows, or none if any key is null, duplicated or already stored. Log such keys in `REJECTED_KEYS`.

    The input is read once, so the rows written are the rows validated. Replication continues from the seeded rows:
    the next change to a key replaces its row.
    """
    typed_df = df.selectExpr(
        *(
            f"CAST(`{name}` AS {dtype}) AS `{name}`"
            for name, dtype in table.dataset.columns.items()
        )
    )
    staged_input = stage(typed_df, "offered-rows")
    with table.transaction() as txn:
        load_no = txn.marks["seed_loads"] = txn.marks.get("seed_loads", 0) + 1
        violations = stage(
            _find_key_violations(staged_input.frame, table.read(at=txn), table.key),
            "refused-keys",
            null_keys=expr(
                "coalesce(sum(IF(reason = 'null_key', offered_rows, 0)), 0)"
            ),
            repeated_keys=expr("count_if(reason = 'repeated_key')"),
            stored_keys=expr("count_if(reason = 'stored_key')"),
        )
        if violations.rows:
            txn.add(REJECTED_KEYS, violations.frame.withColumn("load_no", lit(load_no)))
        else:
            table.edit(txn, staged_input.frame)
    staged_input.discard()
    counts = (violations.measures[f"{reason}s"] for reason in _KEY_VIOLATION_CONDITIONS)
    return SeedReport(
        load_no, "refused" if violations.rows else "loaded", staged_input.rows, *counts
    )


def _find_key_violations(
    incoming_df: DataFrame, existing_df: DataFrame, key: str
) -> DataFrame:
    keys = incoming_df.selectExpr(f"`{key}` AS id", "false AS is_stored").union(
        existing_df.selectExpr(f"`{key}`", "true")
    )
    key_stats = keys.groupBy("id").agg(
        expr("count_if(NOT is_stored) AS offered_rows"),
        expr("bool_or(is_stored) AS is_stored"),
    )
    reasons = array_compact(
        array(
            *(
                when(expr(condition), reason)
                for reason, condition in _KEY_VIOLATION_CONDITIONS.items()
            )
        )
    )
    return key_stats.select("id", "offered_rows", explode(reasons).alias("reason"))

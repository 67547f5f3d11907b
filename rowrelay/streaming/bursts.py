"""Sessionize the changes to each row into bursts of activity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, unix_micros

from rowrelay.functions.clock import MICROS_PER_MINUTE, period_index
from rowrelay.operators.envelope import decode_change_headers, deduplicate_messages
from rowrelay.storage.store import Table, Transaction
from rowrelay.streaming.view import SEEN_OFFSETS, Batch, View, first_sightings, hour_no

SESSION_GAP = 30 * MICROS_PER_MINUTE


def merge_bursts(bursts: DataFrame, key: Sequence[str]) -> DataFrame:
    """Merge bursts with the same key that overlap or are at most `SESSION_GAP` apart.

    Bursts that start in the same half hour always belong to one session, so they are pre-aggregated before the
    shuffle. The window therefore processes at most 48 rows per key per day, even for hot keys.
    """
    agg_exprs = [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("changes").alias("changes"),
        F.sum("deletes").alias("deletes"),
    ]
    window = Window.partitionBy(*key).orderBy("first_at")
    previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bursts.groupBy(*key, period_index("first_at", SESSION_GAP))
        .agg(*agg_exprs)
        .withColumn(
            "after_pause",
            unix_micros("first_at") - unix_micros(previous_end) > SESSION_GAP,
        )
        .withColumn("burst_no", count_if("after_pause").over(window))
        .groupBy(*key, "burst_no")
        .agg(*agg_exprs)
    )


_BURSTS_TABLE = Table(
    "bursts",
    {
        "id": "bigint",
        "dataset": "string",
        "first_at": "timestamp",
        "last_at": "timestamp",
        "changes": "bigint",
        "deletes": "bigint",
    },
    key=("id", "dataset"),
    fold=merge_bursts,
)


class EditBursts(View):
    """Sessions of two or more changes to one row, split by `SESSION_GAP`. A late change can merge two sessions."""

    tables = (SEEN_OFFSETS, _BURSTS_TABLE)

    def read(self) -> DataFrame:
        bursts = self.store.snapshot().read(_BURSTS_TABLE).filter("changes >= 2")
        return bursts.select(
            "dataset", "id", "first_at", "last_at", "changes", "deletes"
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        changes = decode_change_headers(messages, self.datasets).filter("op <> 'r'")
        return deduplicate_messages(
            changes,
            hour_no(),
            "id",
            "msg_timestamp",
            expr("IF(op = 'd', 1L, 0L) AS deletes"),
        )

    def update(self, txn: Transaction, batch: Batch) -> None:
        new_changes = first_sightings(txn, batch)
        txn.add(
            _BURSTS_TABLE,
            new_changes.selectExpr(
                "*",
                "msg_timestamp AS first_at",
                "msg_timestamp AS last_at",
                "1L AS changes",
            ),
        )

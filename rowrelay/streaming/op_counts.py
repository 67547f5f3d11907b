"""Hourly message counts by operation type, and alerts on the invalid message rate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from rowrelay.functions.clock import MICROS_PER_HOUR, period_start
from rowrelay.operators.envelope import decode_headers, deduplicate_messages
from rowrelay.storage import folds
from rowrelay.storage.store import Table, Transaction
from rowrelay.streaming.view import SEEN_OFFSETS, Batch, View, first_sightings, hour_no

_MESSAGE_KINDS = {
    "snapshot_reads": "r",
    "inserts": "c",
    "updates": "u",
    "deletes": "d",
    "tombstones": "tombstone",
    "invalid_messages": "invalid",
}

_COUNTS_TABLE = Table(
    "op_counts",
    {
        "hour_no": "bigint",
        "dataset": "string",
        **dict.fromkeys(_MESSAGE_KINDS, "bigint"),
    },
    key=("hour_no", "dataset"),
    fold=folds.aggregate_columns(**dict.fromkeys(_MESSAGE_KINDS, "sum")),
)
_ALERTS_TABLE = Table(
    "alerts",
    {
        "hour_no": "bigint",
        "dataset": "string",
        "messages": "bigint",
        "invalid_messages": "bigint",
    },
)


class HourlyOpCounts(View):
    """Message counts by kind, dataset and UTC hour of the message timestamp."""

    tables = (SEEN_OFFSETS, _COUNTS_TABLE)

    def read(self) -> DataFrame:
        hour_start = period_start(col("hour_no"), MICROS_PER_HOUR).alias("hour_start")
        return (
            self.store.snapshot()
            .read(_COUNTS_TABLE)
            .select("dataset", hour_start, *_MESSAGE_KINDS)
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        kind = expr(
            "CASE WHEN reason IS NULL THEN op WHEN reason = 'null_value' THEN 'tombstone' ELSE 'invalid' END"
        )
        return deduplicate_messages(
            decode_headers(messages, self.datasets), hour_no(), kind.alias("kind")
        )

    def update(self, txn: Transaction, batch: Batch) -> None:
        indicator_exprs = [
            f"IF(kind = '{kind}', 1L, 0L) AS {name}"
            for name, kind in _MESSAGE_KINDS.items()
        ]
        txn.add(
            _COUNTS_TABLE,
            first_sightings(txn, batch).selectExpr(
                "hour_no", "dataset", *indicator_exprs
            ),
        )


class InvalidRateAlerts(HourlyOpCounts):
    """Sliding windows whose invalid message rate exceeds the threshold. Later messages can clear an alert."""

    period_hours = 6
    min_invalid = 2
    max_percent = 10

    def read(self) -> DataFrame:
        window_start = period_start(col("hour_no"), MICROS_PER_HOUR).alias(
            "period_start"
        )
        return (
            self.store.snapshot()
            .read(_ALERTS_TABLE)
            .select("dataset", window_start, "messages", "invalid_messages")
        )

    def update(self, txn: Transaction, batch: Batch) -> None:
        super().update(txn, batch)
        lookback_hours = self.period_hours - 1
        ranges_sql = ", ".join(
            f"array({low}, {high})" for low, high in batch.widened(lookback_hours, 0)
        )
        is_affected = expr(
            f"exists(array({ranges_sql}), ends -> hour_no >= ends[0] AND hour_no <= ends[1])"
        )
        alerts = (
            _COUNTS_TABLE.folded(
                txn.scan_ranges(
                    _COUNTS_TABLE, batch.widened(lookback_hours, lookback_hours)
                )
            )
            .withColumn(
                "hour_no",
                expr(f"explode(sequence(hour_no - {lookback_hours}, hour_no))"),
            )
            .filter(is_affected)
            .groupBy("hour_no", "dataset")
            .agg(
                expr(f"sum({' + '.join(_MESSAGE_KINDS)} - tombstones) AS messages"),
                expr("sum(invalid_messages) AS invalid_messages"),
            )
            .filter(
                f"invalid_messages >= {self.min_invalid} AND invalid_messages * 100 > messages * {self.max_percent}"
            )
        )
        txn.overwrite(
            _ALERTS_TABLE,
            txn.read(_ALERTS_TABLE).filter(~is_affected).unionByName(alerts),
        )

"""Deduplicate an at-least-once CDC feed into an exactly-once journal."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rowrelay.operators.envelope import decode_change_headers, deduplicate_messages
from rowrelay.storage import folds
from rowrelay.storage.store import Table, Transaction
from rowrelay.streaming.view import SEEN_OFFSETS, Batch, View, first_sightings, hour_no

_POSITION_TYPE = "struct<msg_partition int, msg_offset bigint>"
_SOURCE_CHANGE_COLUMNS = {
    "tx": "bigint",
    "seq": "bigint",
    "dataset": "string",
    "op": "string",
    "id": "bigint",
}

_JOURNAL_TABLE = Table(
    "journal",
    {
        **_SOURCE_CHANGE_COLUMNS,
        "alone_at": _POSITION_TYPE,
        "first_at": _POSITION_TYPE,
        "times_sent": "bigint",
    },
    key=(*_SOURCE_CHANGE_COLUMNS, "alone_at"),
    fold=folds.aggregate_columns(first_at="min", times_sent="sum"),
)


class ChangeJournal(View):
    """One row per source change, with its earliest log position and delivery count.

    After a restart, the CDC connector resends changes under new offsets. Duplicates within a dataset are identified
    by ``tx``, ``seq``, ``op`` and ``id``; a change with a null ``tx`` or ``seq`` is treated as unique.
    """

    tables = (SEEN_OFFSETS, _JOURNAL_TABLE)

    def read(self) -> DataFrame:
        entries = self.store.snapshot().read(_JOURNAL_TABLE)
        return entries.select(
            "dataset", "first_at.*", "tx", "seq", "op", "id", "times_sent"
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return deduplicate_messages(
            decode_change_headers(messages, self.datasets),
            hour_no(),
            "tx",
            "seq",
            "op",
            "id",
        )

    def update(self, txn: Transaction, batch: Batch) -> None:
        entries = first_sightings(txn, batch).selectExpr(
            *_SOURCE_CHANGE_COLUMNS,
            "IF(tx IS NULL OR seq IS NULL, struct(msg_partition, msg_offset), NULL) AS alone_at",
            "struct(msg_partition, msg_offset) AS first_at",
            "1L AS times_sent",
        )
        txn.add(_JOURNAL_TABLE, entries)

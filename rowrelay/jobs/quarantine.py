"""Quarantine messages that can't be applied, and recover those that can be repaired."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rowrelay.datasets import Dataset
from rowrelay.operators.envelope import MESSAGE_COLUMNS, invalid
from rowrelay.operators.repair import REPAIR_FLAGS, repair_messages
from rowrelay.storage import folds
from rowrelay.storage.keyed import QUARANTINE_TABLE
from rowrelay.storage.store import Store, Table

REPAIRED = Table(
    "repaired",
    {
        "dataset": "string",
        **MESSAGE_COLUMNS,
        "op": "string",
        "id": "bigint",
        **dict.fromkeys(REPAIR_FLAGS, "boolean"),
    },
    key=QUARANTINE_TABLE.key,
    fold=folds.any_row,
)


def set_aside(store: Store, decoded: DataFrame) -> int:
    """Quarantine invalid messages with their original bytes, and return the number added.

    Messages that are already quarantined or repaired are skipped.
    """
    with store.transaction() as txn:
        new_messages = QUARANTINE_TABLE.folded(invalid(decoded))
        for table in (QUARANTINE_TABLE, REPAIRED):
            new_messages = new_messages.join(
                txn.scan(table), [*QUARANTINE_TABLE.key], "left_anti"
            )
        return txn.add(QUARANTINE_TABLE, new_messages, already_folded=True)


def recover(store: Store, datasets: Sequence[Dataset]) -> int:
    """Move repairable messages from the quarantine to `REPAIRED`, and return the number recovered.

    They keep their original partitions and offsets, so replaying them into a replica can't overwrite a newer change.
    """
    with store.transaction() as txn:
        quarantined = txn.read(QUARANTINE_TABLE)
        recovered_count = txn.add(
            REPAIRED, repair_messages(quarantined, datasets), already_folded=True
        )
        if recovered_count:
            unrepaired = quarantined.join(
                txn.scan(REPAIRED), [*QUARANTINE_TABLE.key], "left_anti"
            )
            txn.overwrite(QUARANTINE_TABLE, unrepaired, already_folded=True)
    return recovered_count


def read_repaired_messages(store: Store) -> DataFrame:
    """Return all messages repaired by `recover`, ready to apply to a replica."""
    return store.snapshot().read(REPAIRED).select(*MESSAGE_COLUMNS)

"""A replica that soft-deletes rows and retains their last values until purged, for auditing and recovery."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, max_by, unix_micros

from rowrelay.datasets import Dataset, to_schema_ddl
from rowrelay.operators.batches import decode_batch
from rowrelay.operators.envelope import invalid, filter_valid
from rowrelay.storage.keyed import QUARANTINE_TABLE
from rowrelay.storage.store import Store, Table, Transaction, Writes
from rowrelay.storage.upkeep import run_maintenance
from rowrelay.support.scratch import cached

_POSITION_TYPE = "struct<msg_partition int, msg_offset bigint>"


class SoftDeleteReplica:
    """Tracks each key's latest upsert and latest change separately, since a delete may arrive before its row."""

    def __init__(self, spark: SparkSession, path: str, dataset: Dataset):
        self.store = Store(spark, path)
        self.dataset = dataset
        self.topics = [dataset.topic]
        columns = {
            "id": "bigint",
            "row": f"struct<{to_schema_ddl(dataset.columns)}>",
            "written_by": _POSITION_TYPE,
            "changed_by": _POSITION_TYPE,
            "deleted_at": "timestamp",
            "newest_at": "timestamp",
        }
        self.rows = Table(
            "rows",
            columns,
            key=("id",),
            fold=_get_latest_write_and_change,
            ignores_repeats=True,
        )

    def read(self) -> DataFrame:
        value_exprs = [f"row.`{field.column}`" for field in self.dataset.value_fields]
        deletion_exprs = ("deleted_at IS NOT NULL AS is_deleted", "deleted_at")
        return (
            self.store.snapshot()
            .read(self.rows)
            .selectExpr(f"id AS `{self.dataset.key}`", *value_exprs, *deletion_exprs)
        )

    def quarantined(self) -> DataFrame:
        return self.store.snapshot().read(QUARANTINE_TABLE)

    def apply(self, messages: DataFrame) -> dict[str, int]:
        """Apply valid changes and quarantine invalid messages. Idempotent and independent of message order."""
        with cached(
            decode_batch(messages, self.dataset)
        ) as batch, self.store.transaction(Writes.BLIND) as txn:
            counts = {
                "keys": self._add(txn, filter_valid(batch)),
                "quarantined": txn.add(QUARANTINE_TABLE, invalid(batch)),
            }
        run_maintenance(self.store, [self.rows, QUARANTINE_TABLE])
        return counts

    def _add(self, txn: Transaction, changes: DataFrame) -> int:
        rows = changes.selectExpr(
            "id",
            "after AS row",
            "IF(op = 'd', NULL, struct(msg_partition, msg_offset)) AS written_by",
            "struct(msg_partition, msg_offset) AS changed_by",
            "IF(op = 'd', msg_timestamp, NULL) AS deleted_at",
            "msg_timestamp AS newest_at",
        )
        return txn.add(self.rows, rows)

    def purge(self, retention: timedelta) -> None:
        """Hard-delete rows that were soft-deleted more than ``retention`` before the latest change.

        The retention must exceed the longest replay window: replaying an old insert can restore a purged row.
        """
        with self.store.transaction() as txn:
            latest_micros = (
                txn.scan(self.rows).agg(F.max(unix_micros("newest_at"))).first()[0] or 0
            )
            within_retention = unix_micros(
                "deleted_at"
            ) >= latest_micros - retention // timedelta(microseconds=1)
            txn.overwrite(
                self.rows,
                txn.read(self.rows).filter(isnull("deleted_at") | within_retention),
                already_folded=True,
            )


def _get_latest_write_and_change(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    return rows.groupBy(*key).agg(
        max_by("row", "written_by").alias("row"),
        F.max("written_by").alias("written_by"),
        F.max("changed_by").alias("changed_by"),
        max_by("deleted_at", "changed_by").alias("deleted_at"),
        F.max("newest_at").alias("newest_at"),
    )

"""Apply batches of CDC messages to a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, struct, when

from rowrelay.operators.batches import (
    BatchCounts,
    deduplicate_batch,
    write_with_counts,
    decode_batch,
)
from rowrelay.operators.envelope import (
    deduplicate_messages,
    invalid,
    filter_by_topics,
    filter_valid,
)
from rowrelay.operators.sieve import prefilter_by_keys
from rowrelay.sources.messages import Offsets, get_next_offsets
from rowrelay.storage.keyed import QUARANTINE_TABLE, RANK_COLUMNS, KeyedTable
from rowrelay.storage.store import Transaction, Writes
from rowrelay.storage.upkeep import run_maintenance
from rowrelay.support.scratch import cached, stage

_MERGE_ACTION = (
    "CASE WHEN new IS NULL THEN IF(old IS NULL, 'ignored', 'deleted') WHEN old IS NULL THEN 'inserted' "
    "WHEN old <=> new THEN 'unchanged' ELSE 'updated' END AS action"
)


class Replica(KeyedTable):
    """A keyed table replicated from a dataset's CDC topic.

    A batch's changes and invalid messages are committed atomically. Applying messages is idempotent regardless of
    order or batching, so multiple jobs may apply messages concurrently.
    """

    @property
    def topics(self) -> list[str]:
        return [self.dataset.topic]

    def apply(self, messages: DataFrame) -> BatchCounts:
        with (
            cached(deduplicate_batch(decode_batch(messages, self.dataset))) as batch,
            self.transaction(Writes.BLIND) as txn,
        ):
            counts = self._write(txn, batch)
        run_maintenance(self.store, [self.rows, QUARANTINE_TABLE])
        return counts

    def backfill(self, snapshot: DataFrame, messages: DataFrame) -> BatchCounts:
        """Bootstrap from a table snapshot plus the log, for when the log no longer retains every row.

        Changes take precedence over the snapshot. End offsets are captured before the log is read, so a stream that
        resumes from `start_offsets` may replay messages but never skips one.
        """
        end_offsets = get_next_offsets(filter_by_topics(messages, [self.dataset]))
        with (
            cached(deduplicate_batch(decode_batch(messages, self.dataset))) as batch,
            self.transaction() as txn,
        ):
            if "start_offsets" not in txn.marks:
                self.add_snapshot(txn, snapshot)
            txn.marks["start_offsets"] = {
                str(partition): offset for partition, offset in end_offsets.items()
            }
            return self._write(txn, batch)

    def start_offsets(self) -> Offsets:
        """Return the starting offsets for a stream after `backfill`. Without a backfill, no partitions are listed."""
        offsets = self.store.snapshot().marks.get("start_offsets", {})
        return {
            self.dataset.topic: {
                int(partition): offset for partition, offset in offsets.items()
            }
        }

    def merge(self, messages: DataFrame, watched: Sequence[str] = ()) -> DataFrame:
        """Apply the messages and return ``id, action, changes`` plus ``old_`` and ``new_`` values of ``watched``.

        The action is ``inserted``, ``updated``, ``unchanged``, ``deleted``, or ``ignored`` if the id is absent
        both before and after the merge.
        """
        with (
            cached(decode_batch(messages, self.dataset)) as decoded,
            cached(deduplicate_batch(decoded)) as batch,
            self.transaction() as txn,
        ):
            change_counts = (
                deduplicate_messages(filter_valid(decoded), "id")
                .groupBy("id")
                .agg(count("*").alias("changes"))
            )
            watched_exprs = [
                f"{prefix}.`{column}` AS `{prefix}_{column}`"
                for column in watched
                for prefix in ("old", "new")
            ]
            diff_df = self._old_and_new(txn, filter_valid(batch)).join(
                change_counts, "id"
            )
            report = stage(
                diff_df.selectExpr("id", _MERGE_ACTION, "changes", *watched_exprs),
                "merge-report",
            )
            self._write(txn, batch)
        return report.frame

    def _write(self, txn: Transaction, batch: DataFrame) -> BatchCounts:
        counts = write_with_counts(
            batch, lambda df: self.add_last_changes(txn, filter_valid(df))
        )
        if counts.quarantined:
            txn.add(QUARANTINE_TABLE, invalid(batch), already_folded=True)
        return counts

    def _old_and_new(self, txn: Transaction, latest_changes: DataFrame) -> DataFrame:
        """Return ``id, old, new``: each changed key's row before and after the merge, or null where it is absent."""

        def pack_row_and_rank(df: DataFrame, name: str) -> DataFrame:
            row = when(expr("_deleted IS NOT TRUE"), struct(*self.dataset.columns))
            return df.select(
                col(self.key).alias("id"),
                row.alias(name),
                struct(*RANK_COLUMNS).alias(f"{name}_rank"),
            )

        incoming_df = self.rows_of_changes(latest_changes)
        existing_df = self.rows.folded(
            prefilter_by_keys(txn.scan(self.rows), incoming_df, self.key).candidates
        )
        joined_df = pack_row_and_rank(incoming_df, "sent").join(
            pack_row_and_rank(existing_df, "old"), "id", "left"
        )
        return joined_df.selectExpr(
            "id", "old", "IF(old_rank > sent_rank, old, sent) AS new"
        )

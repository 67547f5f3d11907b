"""Publish change events to a message log for source tables without native change data capture (CDC)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rowrelay.datasets import Dataset
from rowrelay.operators.diff import rows_as_changes
from rowrelay.operators.encoding import DEFAULT_PARTITIONS, with_message, with_positions
from rowrelay.sources.messages import FolderSource, MessageSource, get_next_offsets
from rowrelay.storage.keyed import KeyedTable
from rowrelay.support.files import Files


def publish(
    changes: DataFrame,
    dataset: Dataset,
    log: MessageSource,
    sent_at: datetime,
    partitions: int = DEFAULT_PARTITIONS,
) -> None:
    """Append one message per ``id, op, before, after`` row. Ids must be unique.

    A broker assigns partitions and offsets itself. For a folder, offsets continue from the topic's existing ones.
    """
    spark = changes.sparkSession
    if isinstance(log, FolderSource):
        log_exists = Files(spark, log.path).exists(log.path)
        changes = with_positions(
            changes,
            get_next_offsets(log.read(spark, [dataset.topic])) if log_exists else {},
            partitions,
        )
    log.append(with_message(changes, dataset, sent_at))


def publish_snapshot(
    rows: DataFrame, dataset: Dataset, log: MessageSource, sent_at: datetime
) -> None:
    """Publish a full table as snapshot read events, which can bootstrap a new replica."""
    publish(rows_as_changes(rows, dataset, "r"), dataset, log, sent_at)


def publish_new_rows(table: KeyedTable, log: MessageSource, sent_at: datetime) -> None:
    """Publish an insert event for each row written since the last call.

    Events are published before the checkpoint is committed, for at-least-once delivery. A failure between the two
    steps resends them, which replicas tolerate; committing first could lose them.
    """
    with table.transaction() as txn:
        published_revision = txn.marks.get("published_revision", -1)
        if txn.revision > published_revision:
            new_rows = table.read("_revision", at=txn).filter(
                col("_revision") > published_revision
            )
            publish(
                rows_as_changes(new_rows, table.dataset, "c"),
                table.dataset,
                log,
                sent_at,
            )
            # Committing this checkpoint itself consumes the next revision.
            txn.marks["published_revision"] = txn.revision + 1

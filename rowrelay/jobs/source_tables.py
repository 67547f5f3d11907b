"""A common interface for jobs that write to a source table, backed by either Parquet or a SQL database."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from rowrelay.datasets import Dataset
from rowrelay.jobs import edits, loading
from rowrelay.jobs.database_sync import load_table
from rowrelay.jobs.publishing import publish_new_rows
from rowrelay.sources.database import Database
from rowrelay.sources.messages import MessageSource
from rowrelay.storage.keyed import KeyedTable
from rowrelay.storage.store import Store


@dataclass(frozen=True)
class StoredSource:
    """A Parquet-backed keyed table. It has no CDC connector, so each job publishes its changes to the message log."""

    table: KeyedTable
    log: MessageSource

    def read(self) -> DataFrame:
        return self.table.read()

    def load_files(
        self, files: DataFrame, file_names: Sequence[str], again: bool = False
    ) -> loading.LoadCounts:
        now = datetime.now(UTC)
        counts = loading.load_files(self.table, files, file_names, now, again)
        publish_new_rows(self.table, self.log, now)
        return counts

    def insert_numbered_users(
        self,
        count: int,
        batch_size: int,
        email_template: str = loading.USER_EMAIL_TEMPLATE,
    ) -> int:
        now = datetime.now(UTC)
        inserted_count = loading.insert_numbered_users(
            self.table, count, now, batch_size, email_template
        )
        publish_new_rows(self.table, self.log, now)
        return inserted_count

    def delete_range(self, start: int, end: int) -> int:
        return edits.delete_range(self.table, start, end, self.log, datetime.now(UTC))


@dataclass(frozen=True)
class DatabaseSource:
    """A SQL table with an auto-generated key and ``created_at``, whose changes are captured by a CDC connector.

    ``notes`` stores rejected rows and the names of loaded files. It commits right after the database, so a file can
    only be loaded twice if the job is interrupted between the two commits.
    """

    database: Database
    table: str
    dataset: Dataset
    notes: Store

    def read(self) -> DataFrame:
        return self.database.read_as(self.notes.spark, self.table, self.dataset)

    def load_files(
        self, files: DataFrame, file_names: Sequence[str], again: bool = False
    ) -> loading.LoadCounts:
        def insert(valid_df: DataFrame) -> int:
            return load_table(
                self.database,
                valid_df.drop("file_name"),
                self.table,
                numbered_by="row_no",
            )

        with self.notes.transaction() as txn:
            return loading.load_once(
                txn, self.dataset, files, file_names, insert, again
            )

    def insert_numbered_users(
        self,
        count: int,
        batch_size: int,
        email_template: str = loading.USER_EMAIL_TEMPLATE,
    ) -> int:
        users = loading.generate_users(
            self.notes.spark, count, batch_size, email_template
        )
        return load_table(
            replace(self.database, batch_size=batch_size),
            users,
            self.table,
            numbered_by="user_no",
        )

    def delete_range(self, start: int, end: int) -> int:
        with self.database.transaction(self.notes.spark) as txn:
            key_column = txn.columns(self.table)[self.dataset.key]
            return txn.execute(
                f"DELETE FROM {self.table} WHERE {key_column} >= {int(start)} AND {key_column} < {int(end)}"
            )


SourceTable = StoredSource | DatabaseSource

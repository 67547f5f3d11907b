"""Plans for historical and point-in-time queries over the change log."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from rowrelay.jobs import edits
from rowrelay.operators import accounts, changes, history, transactions
from rowrelay.operators.diff import flat_image
from rowrelay.plans.tables import Tables
from rowrelay.plans.workspace import create_table
from rowrelay.support.frames import union_all
from rowrelay.support.scratch import stage
from rowrelay.taxi import DATASETS, TRIPS, USERS

WEEK_START = datetime(2024, 7, 8, tzinfo=UTC)
WEEK_END = datetime(2024, 7, 15, tzinfo=UTC)


def user_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return every version of each user with its validity period (SCD Type 2)."""
    return stage(
        history.build_version_history(Tables(spark, folder).changes(USERS), USERS),
        "user-history",
    ).frame


def trips_as_of_time(
    spark: SparkSession, folder: str, instant: datetime = WEEK_END
) -> DataFrame:
    """Reconstruct the source trips table as of ``instant``."""
    return changes.get_rows_as_of(Tables(spark, folder).changes(TRIPS), instant)


def net_user_changes(
    spark: SparkSession,
    folder: str,
    start: datetime = WEEK_START,
    end: datetime = WEEK_END,
) -> DataFrame:
    """Return the net change per user needed to advance a downstream copy from ``start`` to ``end``."""
    net_changes = history.compute_net_changes(
        Tables(spark, folder).changes(USERS), start, end
    )
    fields = USERS.value_fields
    return net_changes.select(
        "id",
        "op",
        *flat_image("before", fields, "old"),
        *flat_image("after", fields, "new"),
    )


def trip_field_audit_trail(spark: SparkSession, folder: str) -> DataFrame:
    """Return the old and new values of each field changed by a trip update."""
    return history.build_field_audit_trail(
        Tables(spark, folder).changes(TRIPS, ops="u"), TRIPS
    )


def roll_back_users(
    spark: SparkSession, folder: str, since: datetime = WEEK_END
) -> DataFrame:
    """Return the users replica after rolling back the changes it received since the given time."""
    tables = Tables(spark, folder)
    table = create_table(tables, USERS, "target_users")
    edits.roll_back(table, tables.changes(USERS), tables.positions(), since)
    return table.read(isnotnull("_revision").alias("restored"))


def daily_live_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Count added, removed and live rows per replicated table and day."""
    return history.count_daily_live_rows(Tables(spark, folder).change_headers())


def before_image_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find updates whose before image does not match the row's previous state."""
    tables = Tables(spark, folder)
    return union_all(
        history.before_image_breaks(tables.changes(dataset), dataset)
        for dataset in DATASETS
    )


def transaction_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize source transactions and identify those that arrived incomplete."""
    return transactions.summarize_transactions(Tables(spark, folder).change_headers())


def deleted_id_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Reconstruct range deletes from the row-level deletes in the change feed."""
    return transactions.deleted_id_ranges(Tables(spark, folder).change_headers(ops="d"))


def key_move_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each primary key change to the row's final id."""
    return transactions.trace_primary_key_lineage(
        Tables(spark, folder).change_headers(ops="cd")
    )


def linked_user_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each user to a group by linking accounts that have ever shared an address."""
    tables = Tables(spark, folder)
    return accounts.find_linked_accounts(tables.source(USERS), tables.changes(USERS))

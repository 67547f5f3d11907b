"""Plans for detecting, diagnosing and repairing differences between source tables and their replicas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowrelay.jobs import edits
from rowrelay.operators import reconcile, rides
from rowrelay.operators.profiles import profile_columns
from rowrelay.plans.tables import Tables
from rowrelay.plans.workspace import create_table
from rowrelay.support.frames import union_all
from rowrelay.taxi import DATASETS, TRIPS, USERS


def reconcile_replicas(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing, extra and mismatched rows in each replica."""
    tables = Tables(spark, folder)
    return union_all(
        reconcile.status_counts(tables.source(d), tables.target(d), d) for d in DATASETS
    )


def sampled_trip_reconcile(
    spark: SparkSession, folder: str, share: float = 0.1
) -> DataFrame:
    """Reconcile a deterministic sample of trip ids. Use when a full comparison is too expensive."""
    tables = Tables(spark, folder)
    return reconcile.sampled_statuses(
        tables.source(TRIPS), tables.target(TRIPS), TRIPS, share
    )


def range_mismatch_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    """Find id ranges where the trips replica differs from the source, from coarse to fine granularity."""
    tables = Tables(spark, folder)
    return reconcile.mismatched_ranges(
        tables.source(TRIPS), tables.target(TRIPS), TRIPS
    )


def missing_trip_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Find id ranges that are missing from the trips replica and need a backfill."""
    tables = Tables(spark, folder)
    return reconcile.missing_ranges(tables.source(TRIPS), tables.target(TRIPS))


def resync_trip_replica(spark: SparkSession, folder: str) -> DataFrame:
    """Resync the trips replica from the source and report the discrepancy for each repaired row."""
    tables = Tables(spark, folder)
    return edits.resync(
        create_table(tables, TRIPS, "target_trips"), tables.source(TRIPS)
    )


def explain_user_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Report the root cause for each row that differs between the users replica and its source."""
    tables = Tables(spark, folder)
    return reconcile.explain_divergence(
        tables.source(USERS),
        tables.target(USERS),
        tables.changes(USERS),
        tables.positions(),
        USERS,
    )


def revenue_control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compare trip counts and revenue between source and replica, by month and vendor with subtotals."""
    tables = Tables(spark, folder)
    return rides.compare_revenue_totals(tables.source(TRIPS), tables.target(TRIPS))


def column_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every source and target column to detect nulled fields, precision loss and timestamp shifts."""
    tables = Tables(spark, folder)
    return union_all(
        profile_columns(read_table(dataset)).selectExpr(
            f"'{dataset.name}' AS dataset", f"'{side}' AS side", "*"
        )
        for dataset in DATASETS
        for side, read_table in (("source", tables.source), ("target", tables.target))
    )


def writes_lost_to_deletes(spark: SparkSession, folder: str) -> DataFrame:
    """Find rows deleted and rewritten within one logged batch, which an append-then-delete sink loses."""
    tables = Tables(spark, folder)
    return reconcile.writes_lost_to_deletes(
        tables.change_headers(), tables.checkpoint_files()
    )

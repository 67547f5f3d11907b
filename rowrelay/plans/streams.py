"""Plans for streaming materialized views. Each plan streams its entire input and returns the final result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowrelay.plans.tables import Tables
from rowrelay.plans.workspace import stream_to_consumer
from rowrelay.streaming.bursts import EditBursts
from rowrelay.streaming.file_ingest import RideIngest
from rowrelay.streaming.journal import ChangeJournal
from rowrelay.streaming.op_counts import HourlyOpCounts, InvalidRateAlerts
from rowrelay.streaming.tombstones import DeleteTombstones
from rowrelay.streaming.view import View
from rowrelay.streaming.zone_revenue import ZoneRevenue
from rowrelay.support.scratch import allocate_scratch_path
from rowrelay.taxi import DATASETS, TRIPS


def stream_op_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count snapshot reads, inserts, updates, deletes, tombstones and invalid messages per hour."""
    return _refresh_and_read_view(
        HourlyOpCounts(spark, allocate_scratch_path(spark, "op-counts"), DATASETS),
        folder,
    )


def stream_invalid_rate_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Find six-hour windows in which more than 10% of a dataset's messages are invalid."""
    return _refresh_and_read_view(
        InvalidRateAlerts(spark, allocate_scratch_path(spark, "alerts"), DATASETS),
        folder,
    )


def stream_drop_resent_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate redelivered messages into a journal with one row per source change."""
    return _refresh_and_read_view(
        ChangeJournal(spark, allocate_scratch_path(spark, "journal"), DATASETS), folder
    )


def stream_edit_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect bursts of changes per key to identify frequently rewritten rows."""
    return _refresh_and_read_view(
        EditBursts(spark, allocate_scratch_path(spark, "bursts"), DATASETS), folder
    )


def stream_delete_tombstones(spark: SparkSession, folder: str) -> DataFrame:
    """Match each delete to its tombstone to identify deletes with missing tombstones."""
    return _refresh_and_read_view(
        DeleteTombstones(spark, allocate_scratch_path(spark, "tombstones"), DATASETS),
        folder,
    )


def stream_zone_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate live trip counts and revenue by pickup zone and month."""
    return _refresh_and_read_view(
        ZoneRevenue(spark, allocate_scratch_path(spark, "zone-revenue"), [TRIPS]),
        folder,
    )


def stream_month_file_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest monthly files into a table partitioned by pickup date, and count accepted and rejected rows per file."""
    ingest = RideIngest(spark, allocate_scratch_path(spark, "ingest"))
    ingest.run(Tables(spark, folder).path("trip_files"))
    return ingest.summary()


def _refresh_and_read_view(view: View, folder: str) -> DataFrame:
    stream_to_consumer(Tables(view.store.spark, folder), view)
    return view.read()

"""Plans for monitoring replication health, performance and data distribution."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from rowrelay.operators import envelope, estimates, message_log, progress, transactions
from rowrelay.plans.tables import Tables
from rowrelay.sources.messages import repartition_for_parsing
from rowrelay.taxi import DATASETS


def replication_health_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each topic contains valid data and each replica is in sync with its source."""
    tables = Tables(spark, folder)
    sources = {dataset.name: tables.source(dataset) for dataset in DATASETS}
    targets = {dataset.name: tables.target(dataset) for dataset in DATASETS}
    return progress.health_report(
        tables.headers(), tables.positions(), sources, targets
    )


def batch_progress_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the size, interval, throughput and duration of each logged micro-batch."""
    return progress.batch_progress(Tables(spark, folder).checkpoint_files())


def batch_duration_model(
    spark: SparkSession, folder: str, cap_records: int = 2000, trigger_ms: int = 3000
) -> DataFrame:
    """Estimate each stream's fixed and per-record batch cost, and whether ``cap_records`` fits the trigger interval."""
    return progress.batch_cost(
        Tables(spark, folder).checkpoint_files(), cap_records, trigger_ms
    )


def checkpoint_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Find batches with missing, corrupt or uncommitted checkpoint entries. Review these before a restart."""
    return progress.checkpoint_faults(Tables(spark, folder).checkpoint_files())


def batch_op_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count upserts, deletes, tombstones and invalid messages in each logged micro-batch."""
    tables = Tables(spark, folder)
    return progress.batch_op_counts(
        envelope.decode_log(repartition_for_parsing(tables.messages()), DATASETS),
        tables.checkpoint_files(),
    )


def consumer_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Report consumer lag for each topic partition."""
    tables = Tables(spark, folder)
    return progress.consumer_backlog(tables.messages(), tables.positions(), DATASETS)


def hourly_backlog_history(spark: SparkSession, folder: str) -> DataFrame:
    """Count produced, applied and pending messages per hour to show outages and recovery."""
    tables = Tables(spark, folder)
    return progress.hourly_backlog(
        tables.messages(), tables.checkpoint_files(), DATASETS
    )


def replication_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily end-to-end latency from source change to batch commit."""
    tables = Tables(spark, folder)
    return progress.replication_latency(
        tables.change_headers(), tables.checkpoint_files()
    )


def offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find offset ranges missing from the stored log."""
    return message_log.offset_gaps(Tables(spark, folder).messages())


def partition_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Report partition skew in messages and bytes, and how much of it is caused by a single hot key."""
    return message_log.summarize_partition_balance(Tables(spark, folder).messages())


def ids_across_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Find ids whose changes span multiple partitions and so cannot be ordered by offset alone."""
    return message_log.find_cross_partition_ids(Tables(spark, folder).change_headers())


def late_change_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report event-time lateness per partition to help choose a watermark delay."""
    return message_log.summarize_late_changes(Tables(spark, folder).change_headers())


def approx_changed_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct ids changed per day and per week, for sizing merges and state."""
    return estimates.estimate_changed_ids(Tables(spark, folder).change_headers())


def approx_capture_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily quantiles of the lag between a source change and its capture."""
    return estimates.estimate_capture_lag(Tables(spark, folder).change_headers())


def approx_hot_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Find hot keys that account for a large share of their dataset's changes and would skew a merge."""
    return estimates.find_hot_ids(Tables(spark, folder).change_headers())


def topic_silences(
    spark: SparkSession, folder: str, longer_than: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Find long idle periods per topic, past or ongoing. Heartbeats distinguish stalled capture from an idle source."""
    return message_log.find_idle_periods(Tables(spark, folder).messages(), longer_than)


def torn_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Report which source transactions replica readers could see partially applied, and for how long."""
    tables = Tables(spark, folder)
    return transactions.torn_transactions(
        tables.change_headers(), tables.checkpoint_files()
    )

"""CLI command handlers. Commands that run a check return 1 if it fails."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from rowrelay.config import Config
from rowrelay.functions.month_files import parse_months
from rowrelay.jobs import edits, erasure, maintenance, quarantine, seeding
from rowrelay.jobs.database_sync import DatabaseReplica
from rowrelay.jobs.export import export_load_files
from rowrelay.jobs.landing import LandingFolder
from rowrelay.jobs.publishing import publish_snapshot
from rowrelay.jobs.replica import Replica
from rowrelay.jobs.unifying import UnifiedRides
from rowrelay.operators import message_log
from rowrelay.operators.envelope import decode_changes, decode_headers
from rowrelay.operators.progress import batch_progress, checkpoint_faults, health_report
from rowrelay.operators.reconcile import status_counts
from rowrelay.plans import catalogue
from rowrelay.sources.checkpoint_logs import read_log_files, get_restart_offsets
from rowrelay.sources.month_files import read_published_files
from rowrelay.storage import upkeep
from rowrelay.streaming.bursts import EditBursts
from rowrelay.streaming.file_ingest import RideIngest
from rowrelay.streaming.journal import ChangeJournal
from rowrelay.streaming.op_counts import HourlyOpCounts, InvalidRateAlerts
from rowrelay.streaming.runner import run_streams
from rowrelay.streaming.tombstones import DeleteTombstones
from rowrelay.streaming.zone_revenue import ZoneRevenue
from rowrelay.support.frames import union_all
from rowrelay.support.scratch import cached

VIEWS = {
    "op-counts": HourlyOpCounts,
    "invalid-rate": InvalidRateAlerts,
    "journal": ChangeJournal,
    "bursts": EditBursts,
    "tombstones": DeleteTombstones,
    "zone-revenue": ZoneRevenue,
}


def replicate(
    spark: SparkSession,
    config: Config,
    datasets: Sequence[str],
    once: bool,
    take_over: str | None,
) -> None:
    """Stream changes from each dataset's topic into its replica."""
    replicas = {
        name: config.replica(spark, name) for name in datasets or config.datasets
    }
    for replica in replicas.values():
        if isinstance(replica, DatabaseReplica):
            replica.create()
    if take_over:
        logs_df = read_log_files(spark, f"{take_over}/*")
        start_offsets = {
            name: get_restart_offsets(logs_df, replica.dataset.topic)
            for name, replica in replicas.items()
        }
    else:
        start_offsets = {
            name: replica.start_offsets()
            for name, replica in replicas.items()
            if isinstance(replica, Replica)
        }
    run_streams(
        spark,
        config.messages,
        replicas,
        config.checkpoints,
        None if once else config.trigger_seconds,
        start_offsets,
    )


def watch(
    spark: SparkSession, config: Config, view: str, path: str, once: bool
) -> None:
    """Keep a streaming view up to date."""
    datasets = (
        [config.dataset("trips")]
        if VIEWS[view] is ZoneRevenue
        else [*config.datasets.values()]
    )
    streaming_view = VIEWS[view](spark, f"{path}/tables", datasets)
    run_streams(
        spark,
        config.messages,
        {view: streaming_view},
        f"{path}/checkpoints",
        None if once else config.trigger_seconds,
    )
    streaming_view.read().show(truncate=False)


def backfill(spark: SparkSession, config: Config, dataset: str) -> None:
    """Backfill a stored replica from its source table and the messages retained in its topic."""
    replica = config.stored_replica(spark, dataset)
    print(
        replica.backfill(
            config.source(spark, dataset).read(),
            config.messages.read(spark, replica.topics),
        )
    )


def seed(spark: SparkSession, config: Config, dataset: str, rows: str) -> int:
    """Seed a stored replica from Parquet rows, preserving their keys; reject the whole load on a key violation."""
    replica = config.stored_replica(spark, dataset)
    report = seeding.seed(replica, spark.read.parquet(rows))
    print(report)
    if report.status == "refused":
        replica.store.snapshot().read(seeding.REJECTED_KEYS).filter(
            col("load_no") == report.load_no
        ).show()
    return int(report.status == "refused")


def export(spark: SparkSession, config: Config, folder: str) -> None:
    """Export all topics as bulk-load files for a SQL target, quarantining text that the target would reject."""
    changes_df = export_load_files(
        config.messages.read(spark, config.topics), [*config.datasets.values()], folder
    )
    changes_df.groupBy("dataset", "action").count().show()


def erase(
    spark: SparkSession,
    config: Config,
    dataset: str,
    folder: str,
    copy_topics: Sequence[str],
) -> None:
    """Copy the message log to a new folder, erasing the values of a dataset's deleted rows."""
    erased_df = erasure.erase_deleted_rows(
        config.messages.read(spark), config.dataset(dataset), copy_topics, folder
    )
    print(f"erased {erased_df.count()} rows")


def unify(spark: SparkSession, config: Config, published: str, output: str) -> None:
    """Combine a folder of monthly files into a new table and report their drift from the declared schema."""
    unified = UnifiedRides(spark, output).build(published)
    unified.read("differences").groupBy(
        "column_name", "difference", "file_type"
    ).count().show(100, truncate=False)
    print(
        f"unified {unified.read().count()} rows and set {unified.read('set_aside').count()} aside"
    )


def snapshot(spark: SparkSession, config: Config, dataset: str) -> None:
    """Publish a full source table as snapshot read events."""
    publish_snapshot(
        config.source(spark, dataset).read(),
        config.dataset(dataset),
        config.messages,
        datetime.now(UTC),
    )


def land(
    spark: SparkSession,
    config: Config,
    published: str,
    landing: str,
    colour: str,
    months: str,
    force: bool,
) -> None:
    """Write monthly files to the landing folder, skipping those already landed."""
    requested_months = parse_months(months)
    files = read_published_files(spark, published, colour, requested_months)
    for result in LandingFolder(spark, landing).land(
        files, colour, requested_months, force
    ):
        print(
            f"{result.colour} {result.ym}: {result.status}, {result.landed_rows} rows"
        )


def load(
    spark: SparkSession,
    config: Config,
    dataset: str,
    landing: str,
    files: Sequence[str],
    again: bool,
) -> None:
    """Append landed monthly files to a source table."""
    landing_folder = LandingFolder(spark, landing)
    file_names = files or landing_folder.file_names()
    print(
        config.source(spark, dataset).load_files(
            landing_folder.read(file_names), file_names, again
        )
    )


def ingest(
    spark: SparkSession, config: Config, inbox: str, path: str, once: bool
) -> None:
    """Ingest monthly files as they arrive, partitioning rows by pickup date."""
    ingest_job = RideIngest(spark, path)
    ingest_job.run(inbox, trigger_seconds=None if once else config.trigger_seconds)
    ingest_job.summary().show(truncate=False)


def insert_users(
    spark: SparkSession,
    config: Config,
    dataset: str,
    count: int,
    batch_size: int,
    email: str,
) -> None:
    """Insert sequentially numbered users into a source table."""
    print(
        f"inserted {config.source(spark, dataset).insert_numbered_users(count, batch_size, email)} rows"
    )


def delete_range(
    spark: SparkSession, config: Config, dataset: str, start: int, end: int
) -> None:
    """Delete rows with keys in the range [start, end) from a source table."""
    print(f"deleted {config.source(spark, dataset).delete_range(start, end)} rows")


def show(spark: SparkSession, config: Config, dataset: str) -> None:
    """Show the first rows of a source table and of its replica."""
    for side, table in (
        ("source", config.source(spark, dataset)),
        ("target", config.replica(spark, dataset)),
    ):
        print(side)
        table.read().show(20)


def peek(spark: SparkSession, config: Config, limit: int) -> None:
    """Show the first messages of each dataset's topic."""
    preview_df = message_log.peek(config.messages.read(spark, config.topics), limit)
    preview_df.orderBy("topic", "message_no").show(
        limit * len(config.topics), truncate=False
    )


def health(spark: SparkSession, config: Config) -> int:
    """Check that topics contain valid data and that replicas are in sync; fail otherwise."""
    decoded_df = decode_headers(
        config.messages.read(spark, config.topics), [*config.datasets.values()]
    )
    source_dfs = {name: config.source(spark, name).read() for name in config.datasets}
    target_dfs = {name: config.replica(spark, name).read() for name in config.datasets}
    return _show_report_and_get_exit_code(
        health_report(
            decoded_df, config.committed_positions(spark), source_dfs, target_dfs
        ),
        "NOT healthy",
    )


def reconcile(spark: SparkSession, config: Config) -> int:
    """Compare every replica with its source row by row; fail if any differs."""
    report_df = union_all(
        status_counts(
            config.source(spark, name).read(),
            config.replica(spark, name).read(),
            dataset,
        )
        for name, dataset in config.datasets.items()
    )
    return _show_report_and_get_exit_code(
        report_df, "missing_rows + extra_rows + different_rows > 0"
    )


def progress(spark: SparkSession, config: Config) -> None:
    """Show the latest micro-batches and any checkpoint errors."""
    logs_df = union_all(
        config.messages.progress_logs(
            spark, [dataset.topic], f"{config.checkpoints}/{name}"
        )
        for name, dataset in config.datasets.items()
    )
    batch_progress(logs_df).orderBy(desc("started_at")).show(truncate=False)
    checkpoint_faults(logs_df).orderBy(desc("batch_id")).show(truncate=False)


def resync(spark: SparkSession, config: Config, dataset: str) -> None:
    """Repair a replica's out-of-sync rows from its source."""
    replica = config.replica(spark, dataset)
    source_df = config.source(spark, dataset).read()
    repairs_df = (
        replica.resync(source_df)
        if isinstance(replica, DatabaseReplica)
        else edits.resync(replica, source_df)
    )
    repairs_df.groupBy("action").count().show()


def repair(spark: SparkSession, config: Config, dataset: str) -> None:
    """Repair quarantined messages with recoverable errors and apply them to the replica."""
    replica = config.replica(spark, dataset)
    print(f"repaired {quarantine.recover(replica.store, [replica.dataset])} messages")
    replica.apply(quarantine.read_repaired_messages(replica.store))


def roll_back(
    spark: SparkSession, config: Config, dataset: str, since: datetime
) -> None:
    """Roll back the changes that a stored replica has received since a given timestamp."""
    replica = config.stored_replica(spark, dataset)
    changes_df = decode_changes(
        config.messages.read(spark, replica.topics), replica.dataset
    )
    print(
        f"rolled back {edits.roll_back(replica, changes_df, config.committed_positions(spark), since)} keys"
    )


def maintain(
    spark: SparkSession,
    config: Config,
    dataset: str,
    forget_deletes_before: datetime | None,
) -> None:
    """Compact a stored replica's files and drop superseded row versions."""
    maintenance.compact_table(
        config.stored_replica(spark, dataset),
        forget_deletes_before=forget_deletes_before,
    ).show()


def leftovers(
    spark: SparkSession, config: Config, dataset: str, output: str, grace_hours: float
) -> None:
    """List a replica's superseded segments and commit files, one path per line, for storage lifecycle cleanup."""
    expired_files_df = upkeep.find_expired_files(
        config.replica(spark, dataset).store, grace_hours * 3600
    )
    expired_files_df.write.partitionBy("kind").text(output)


def plan(
    spark: SparkSession,
    config: Config | None,
    name: str,
    folder: str,
    output: str | None,
) -> int:
    """Run a predefined plan on a folder of exported tables."""
    result_df = catalogue.get_plan(name)(spark, folder)
    if output:
        result_df.write.parquet(output)
        result_df = spark.read.parquet(output)
    if "healthy" in result_df.columns:
        return _show_report_and_get_exit_code(result_df, "NOT healthy")
    result_df.show(truncate=False)
    return 0


def _show_report_and_get_exit_code(report_df: DataFrame, failure_condition: str) -> int:
    with cached(report_df):
        report_df.show(truncate=False)
        return 0 if report_df.filter(failure_condition).isEmpty() else 1

"""Plans for building and maintaining replicas from the change topics."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull

from rowrelay.datasets import Field
from rowrelay.jobs import edits
from rowrelay.jobs.maintenance import compact_table
from rowrelay.jobs.replica import Replica
from rowrelay.jobs.seeding import seed
from rowrelay.jobs.soft_delete import SoftDeleteReplica
from rowrelay.operators import changes
from rowrelay.operators.envelope import deduplicate_messages
from rowrelay.operators.profiles import profile_columns
from rowrelay.plans.tables import Tables
from rowrelay.plans.workspace import create_table, stream_to_consumer
from rowrelay.sources.checkpoint_logs import get_restart_offsets
from rowrelay.sources.messages import repartition_for_parsing
from rowrelay.streaming.runner import run_streams
from rowrelay.support.frames import create_local_df, union_all
from rowrelay.support.scratch import allocate_scratch_path
from rowrelay.taxi import DATASETS, TRIPS, USERS

ZONE_FEE_SINCE = datetime(2024, 7, 23, tzinfo=UTC)

_SEED_COUNT_COLUMNS = (
    "offered_rows",
    "null_keys",
    "repeated_keys",
    "stored_keys",
    "table_rows",
)
_SEED_REPORT_SCHEMA = {
    "dataset": "string",
    "load_no": "int",
    "status": "string",
    **dict.fromkeys(_SEED_COUNT_COLUMNS, "bigint"),
}


def current_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the current trips table from the full change topic in one pass, without writing to storage."""
    return changes.live_rows(Tables(spark, folder).changes(TRIPS))


def replicate_trips_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the trips topic into an empty table and return each row with its last change's partition and offset."""
    tables = Tables(spark, folder)
    replica = create_table(tables, tables.declared()["trips"])
    stream_to_consumer(tables, replica)
    replica_df = replica.read("_partition", "_offset")
    return replica_df.selectExpr(
        *TRIPS.columns, "_partition AS msg_partition", "_offset AS msg_offset"
    )


def replicate_users_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the existing users replica up to date by streaming its topic from the earliest offsets."""
    tables = Tables(spark, folder)
    replica = create_table(tables, tables.declared()["users"], "target_users")
    stream_to_consumer(tables, replica)
    return replica.read().select(*USERS.columns)


def replicate_declared_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Stream each configured dataset into its own table and report completeness and cardinality per declared field."""
    tables = Tables(spark, folder)
    replicas = {
        name: create_table(tables, dataset)
        for name, dataset in tables.declared().items()
    }
    run_streams(
        spark,
        tables.message_source(),
        replicas,
        allocate_scratch_path(spark, "checkpoints"),
    )
    return union_all(
        profile_columns(
            replica.read().toDF(*(field.name for field in replica.dataset.fields))
        ).selectExpr(
            f"'{name}' AS dataset",
            "column_name AS field_name",
            "row_count AS live_rows",
            "row_count - null_count AS filled_rows",
            "distinct_count AS distinct_values",
        )
        for name, replica in replicas.items()
    )


def resume_trips_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Resume a stopped job from its committed offsets. Its uncommitted batch is replayed idempotently."""
    tables = Tables(spark, folder)
    replica = create_table(tables, TRIPS, "target_trips")
    stream_to_consumer(
        tables, replica, get_restart_offsets(tables.checkpoint_files(), TRIPS.topic)
    )
    return replica.read(isnotnull("_offset").alias("replayed"))


def merge_trip_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the change feed into the trips replica in one batch and report the outcome for each key."""
    tables = Tables(spark, folder)
    report = create_table(tables, TRIPS, "target_trips").merge(
        repartition_for_parsing(tables.messages()), watched=["total_amount"]
    )
    return report.withColumnsRenamed(
        {"old_total_amount": "old_total", "new_total_amount": "new_total"}
    )


def backfill_trips_from_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill a trips replica from the source snapshot and the change feed, and report each row's origin."""
    tables = Tables(spark, folder)
    replica = create_table(tables, TRIPS)
    replica.backfill(tables.source(TRIPS), repartition_for_parsing(tables.messages()))
    return replica.read(expr("IF(_offset IS NULL, 'snapshot', 'feed') AS origin"))


def evolve_trip_schema(
    spark: SparkSession, folder: str, added_at: datetime = ZONE_FEE_SINCE
) -> DataFrame:
    """Replicate trips with the declared schema, then restart with ``zone_fee`` added, without rewriting stored rows."""
    tables = Tables(spark, folder)
    dataset = tables.declared()["trips"]
    messages = repartition_for_parsing(tables.messages())
    replica = create_table(tables, dataset)
    replica.apply(messages.filter(col("msg_timestamp") < added_at))
    evolved_replica = Replica(
        spark,
        replica.store.path,
        dataset.with_field(Field("zone_fee", "double", lenient=True)),
    )
    evolved_replica.apply(messages.filter(col("msg_timestamp") >= added_at))
    return evolved_replica.read().select(*TRIPS.columns, "zone_fee")


def soft_delete_users(
    spark: SparkSession, folder: str, retention: timedelta = timedelta(days=7)
) -> DataFrame:
    """Build a users replica that keeps soft-deleted rows until the retention period expires."""
    replica = SoftDeleteReplica(spark, allocate_scratch_path(spark, "users"), USERS)
    replica.apply(repartition_for_parsing(Tables(spark, folder).messages()))
    replica.purge(retention)
    return replica.read()


def delete_trips_by_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the trips replica after removing every id that has a delete in the change feed."""
    tables = Tables(spark, folder)
    table = create_table(tables, TRIPS, "target_trips")
    edits.delete_keys(table, tables.changes(TRIPS, ops="d"))
    return table.read()


def append_then_delete_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate appending the full feed in one batch to a trips table with no primary key, then removing deleted ids."""
    tables = Tables(spark, folder)
    return changes.append_then_delete(tables.target(TRIPS), tables.changes(TRIPS))


def append_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find keys that would violate the targets' primary key constraints if inserts and updates were appended."""
    tables = Tables(spark, folder)
    targets = {dataset.name: tables.target(dataset) for dataset in DATASETS}
    return changes.find_append_conflicts(tables.change_headers(), targets)


def maintain_replica_storage(spark: SparkSession, folder: str) -> DataFrame:
    """Update the trips replica, compact its files and drop superseded versions; report sizes before and after."""
    tables = Tables(spark, folder)
    replica = create_table(tables, TRIPS, "target_trips")
    stream_to_consumer(tables, replica)
    return compact_table(Replica(spark, replica.store.path, TRIPS))


def seed_replicas_with_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Try seeding each replica from snapshot reads and inserts, the old replica, the source, then any missing rows."""
    tables, report = Tables(spark, folder), []

    def seed_and_record(replica: Replica, df: DataFrame) -> None:
        report.append(
            (replica.dataset.name, *seed(replica, df), replica.read().count())
        )

    for dataset in DATASETS:
        replica, source = create_table(tables, dataset), tables.source(dataset)
        seed_and_record(
            replica, deduplicate_messages(tables.changes(dataset, ops="rc"), "after.*")
        )
        seed_and_record(replica, tables.target(dataset))
        seed_and_record(replica, source)
        seed_and_record(replica, source.join(replica.read(), dataset.key, "left_anti"))
    return create_local_df(spark, report, _SEED_REPORT_SCHEMA)

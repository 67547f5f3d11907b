"""Plans for parsing, validating, routing and publishing change messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rowrelay.functions.clock import millis_to_timestamp
from rowrelay.jobs import erasure, export, message_folders, publishing, quarantine
from rowrelay.operators import changes, diff, envelope, message_checks, message_log
from rowrelay.operators.envelope import POSITION_COLUMNS
from rowrelay.operators.repair import REPAIR_FLAGS
from rowrelay.operators.schema_history import build_schema_history
from rowrelay.plans.tables import Tables
from rowrelay.plans.workspace import LOAD_TIME
from rowrelay.sources.messages import FolderSource, repartition_for_parsing
from rowrelay.storage.keyed import QUARANTINE_TABLE
from rowrelay.storage.store import Store
from rowrelay.support.frames import union_all
from rowrelay.support.scratch import allocate_scratch_path, stage
from rowrelay.taxi import DATASETS, TRIPS, USERS


def parse_user_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Parse users messages into typed before and after columns, keeping any readable fields of invalid messages."""
    tables = Tables(spark, folder)
    captured_at = millis_to_timestamp(col("capture_ms")).alias("captured_at")
    image_columns = diff.flat_image("before", USERS.fields) + diff.flat_image(
        "after", USERS.fields
    )
    return envelope.deduplicate_messages(
        tables.decoded(tables.declared()["users"]), "op", captured_at, *image_columns
    ).drop("dataset")


def quarantine_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine messages that cannot be applied and list each with its rejection reason."""
    tables = Tables(spark, folder)
    store = Store(spark, allocate_scratch_path(spark, "quarantine"))
    quarantine.set_aside(
        store,
        envelope.decode_headers(
            repartition_for_parsing(tables.messages()), [*tables.declared().values()]
        ),
    )
    quarantined = store.snapshot().read(QUARANTINE_TABLE)
    return quarantined.selectExpr(
        "dataset",
        *POSITION_COLUMNS,
        "reason",
        "CAST(length(msg_value) AS BIGINT) AS value_bytes",
    )


def repair_quarantined_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid messages, recover those that are safe to repair and list the repairs applied to each."""
    tables = Tables(spark, folder)
    datasets = [*tables.declared().values()]
    store = Store(spark, allocate_scratch_path(spark, "quarantine"))
    quarantine.set_aside(
        store,
        envelope.decode_headers(repartition_for_parsing(tables.messages()), datasets),
    )
    quarantine.recover(store, datasets)
    return (
        store.snapshot()
        .read(quarantine.REPAIRED)
        .select("dataset", *POSITION_COLUMNS, "op", "id", *REPAIR_FLAGS)
    )


def route_topics(
    spark: SparkSession,
    folder: str,
    include_list: str = "source_db.users , source_db.trips",
    prefix: str = "src",
) -> DataFrame:
    """Split the log into one folder per captured table and count received and routed messages per topic."""
    included = message_folders.parse_include_list(include_list, prefix)
    return message_folders.split_by_table(
        Tables(spark, folder).messages(),
        included,
        allocate_scratch_path(spark, "routed"),
    )


def route_trip_upserts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the typed trip rows to upsert from snapshot reads, inserts and updates."""
    return changes.get_upserts(Tables(spark, folder).changes(TRIPS))


def route_delete_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the key of each delete and whether a later write supersedes it."""
    return changes.get_delete_keys(Tables(spark, folder).change_headers())


def peek_topics(spark: SparkSession, folder: str, limit: int = 50) -> DataFrame:
    """Preview the first ``limit`` messages of each topic."""
    return message_log.peek(Tables(spark, folder).messages(), limit)


def compact_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the log to the latest message per key and list the retained messages."""
    return message_folders.compact_log(
        Tables(spark, folder).messages(), allocate_scratch_path(spark, "compacted")
    )


def snapshot_as_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every source table as an initial snapshot, and return the messages written."""
    tables = Tables(spark, folder)
    log = FolderSource(allocate_scratch_path(spark, "snapshot"))
    for dataset in tables.declared().values():
        publishing.publish_snapshot(tables.source(dataset), dataset, log, LOAD_TIME)
    return log.read(spark).selectExpr(
        "topic",
        "CAST(regexp_extract(string(msg_key), ':(-?[0-9]+)') AS BIGINT) AS id",
        "string(msg_key) AS key_text",
        "string(msg_value) AS value_text",
        *POSITION_COLUMNS,
    )


def snapshot_diff_users(spark: SparkSession, folder: str) -> DataFrame:
    """Compute and publish the change feed that syncs the users replica with the current source table."""
    tables = Tables(spark, folder)
    change_feed = stage(
        diff.snapshot_diff(tables.target(USERS), tables.source(USERS), USERS), "diff"
    ).frame
    publishing.publish(
        change_feed,
        USERS,
        FolderSource(allocate_scratch_path(spark, "feed")),
        LOAD_TIME,
    )
    fields = USERS.value_fields
    return change_feed.select(
        "id",
        "op",
        *diff.flat_image("before", fields),
        *diff.flat_image("after", fields),
    )


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report undeclared message fields and declared fields that are missing or have the wrong type."""
    tables = Tables(spark, folder)
    return union_all(
        message_checks.schema_drift(tables.decoded(dataset), dataset)
        for dataset in tables.declared().values()
    )


def field_length_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find written string values that exceed their column's configured maximum length."""
    tables = Tables(spark, folder)
    return union_all(
        message_checks.length_violations(tables.changes(dataset), dataset)
        for dataset in tables.declared().values()
    )


def narrow_type_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Report overflow and precision loss with 32-bit target integers and floats, to identify columns to widen."""
    tables = Tables(spark, folder)
    return union_all(
        message_checks.narrow_type_losses(tables.changes(dataset), dataset)
        for dataset in DATASETS
    )


def key_image_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Find changes whose message key is missing, unparseable or does not match the row image."""
    return message_checks.key_mismatches(
        Tables(spark, folder).change_headers(), DATASETS
    )


def replay_schema_history(
    spark: SparkSession, folder: str, topic: str = "schema-changes.source_db"
) -> DataFrame:
    """Return every schema version of each source table, with target migration DDL for replicated tables."""
    tables = Tables(spark, folder)
    return build_schema_history(tables.messages(), topic, [*tables.declared().values()])


def erase_deleted_users(spark: SparkSession, folder: str) -> DataFrame:
    """Write a copy of the log with deleted users' names and addresses redacted, and list its messages."""
    redacted_path = allocate_scratch_path(spark, "cleaned-log")
    rewritten = erasure.erase_deleted_rows(
        Tables(spark, folder).messages(),
        USERS,
        [f"{USERS.topic}_archive"],
        redacted_path,
    )
    redacted_log = FolderSource(redacted_path).read(spark)
    message_sizes = redacted_log.selectExpr(
        "topic", *POSITION_COLUMNS, "CAST(length(msg_value) AS BIGINT) AS value_bytes"
    )
    return message_sizes.join(rewritten, ["topic", *POSITION_COLUMNS], "left")


def export_target_load_files(spark: SparkSession, folder: str) -> DataFrame:
    """Export both feeds as bulk-load files for the SQL target, and list each line and each change it would reject."""
    tables = Tables(spark, folder)
    datasets = [*tables.declared().values()]
    return export.export_load_files(
        repartition_for_parsing(tables.messages()),
        datasets,
        allocate_scratch_path(spark, "export"),
    )

"""Plans for loading and deleting source table rows and validating monthly files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rowrelay.functions.month_files import months_between
from rowrelay.jobs import edits, fare_model, loading
from rowrelay.jobs.landing import LandingFolder
from rowrelay.jobs.route import run_replication_pipeline
from rowrelay.operators import rides
from rowrelay.plans.tables import Tables
from rowrelay.plans.workspace import LOAD_TIME, create_table
from rowrelay.sources.messages import FolderSource
from rowrelay.storage.store import Store
from rowrelay.support.frames import create_local_df
from rowrelay.support.scratch import allocate_scratch_path
from rowrelay.taxi import RIDE_COLUMNS, TRIPS, USERS

# Each run is (colour, first month, last month, force).
LANDING_RUNS = (
    ("yellow", "2023-10", "2024-02", False),
    ("yellow", "2024-01", "2024-06", False),
    ("green", "2024-01", "2024-04", False),
    ("yellow", "2024-02", "2024-02", True),
)
_LANDING_REPORT_SCHEMA = {
    "run_no": "int",
    "ym": "string",
    "colour": "string",
    "status": "string",
    "rows_written": "bigint",
    "landed_rows": "bigint",
}


def land_month_files(
    spark: SparkSession,
    folder: str,
    runs: Sequence[tuple[str, str, str, bool]] = LANDING_RUNS,
) -> DataFrame:
    """Execute ``runs`` against one initially empty landing folder and report the outcome per run and month."""
    trip_files = Tables(spark, folder).trip_files()
    landing = LandingFolder(spark, allocate_scratch_path(spark, "landing"))
    report = [
        (run_no, *month_result)
        for run_no, (colour, first, last, force) in enumerate(runs, start=1)
        for month_result in landing.land(
            trip_files, colour, months_between(first, last), force
        )
    ]
    return create_local_df(spark, report, _LANDING_REPORT_SCHEMA)


def bulk_load_trip_month(
    spark: SparkSession, folder: str, file_name: str = "yellow_tripdata_2024-02.parquet"
) -> DataFrame:
    """Return the source trips table after appending one monthly file with newly assigned ids."""
    tables = Tables(spark, folder)
    table = create_table(tables, TRIPS, "source_trips")
    loading.load_files(table, tables.trip_files(), [file_name], LOAD_TIME)
    return table.read()


def bulk_insert_users(
    spark: SparkSession, folder: str, count: int = 10_000, batch_size: int = 1000
) -> DataFrame:
    """Return the source users table after inserting ``count`` sequentially numbered users."""
    table = create_table(Tables(spark, folder), USERS, "source_users")
    loading.insert_numbered_users(table, count, LOAD_TIME, batch_size)
    return table.read()


def delete_user_range(
    spark: SparkSession, folder: str, start: int = 1, end: int = 100_000
) -> DataFrame:
    """Return the source users table after deleting ``start <= id < end`` and publishing the deletes."""
    table = create_table(Tables(spark, folder), USERS, "source_users")
    edits.delete_range(
        table,
        start,
        end,
        FolderSource(allocate_scratch_path(spark, "deletes")),
        LOAD_TIME,
    )
    return table.read()


def remove_reloaded_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate trips that were loaded more than once and return each deleted id with the retained id."""
    return edits.remove_duplicates(
        create_table(Tables(spark, folder), TRIPS, "source_trips"), [*RIDE_COLUMNS]
    )


def month_files_to_replica(spark: SparkSession, folder: str) -> DataFrame:
    """Run the end-to-end pipeline (land files, load them, publish inserts, replicate) and return the replica."""
    return run_replication_pipeline(
        Tables(spark, folder).trip_files(),
        allocate_scratch_path(spark, "route"),
        LOAD_TIME,
    ).read()


def month_file_coverage(
    spark: SparkSession, folder: str, first: str = "2023-09", last: str = "2024-07"
) -> DataFrame:
    """Report file availability and date coverage for each taxi colour and requested month."""
    return rides.compute_file_coverage(
        Tables(spark, folder).trip_files(), months_between(first, last)
    )


def month_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many rows of each monthly file are in the source trips table and how many are duplicated."""
    tables = Tables(spark, folder)
    return rides.audit_file_loads(tables.trip_files(), tables.source(TRIPS))


def fare_plausibility_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a fare model on the source trips, save it and score every row of the monthly files."""
    tables = Tables(spark, folder)
    store = Store(spark, allocate_scratch_path(spark, "fare-model"))
    fare_model.fit(tables.source(TRIPS), store)
    return fare_model.score(tables.trip_files(), store)

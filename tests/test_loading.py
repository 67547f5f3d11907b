"""Test loading monthly files into the source tables and publishing source rows as change messages."""

import json
import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, raise_error, when

from rowrelay.functions import month_files
from rowrelay.jobs import edits, loading, publishing
from rowrelay.jobs.landing import LandingFolder
from rowrelay.jobs.route import run_replication_pipeline
from rowrelay.plans.messages import snapshot_as_messages
from rowrelay.sources.messages import FolderSource
from rowrelay.sources.month_files import read_published_files
from rowrelay.storage.keyed import KeyedTable
from rowrelay.taxi import DATASETS, FILE_COLUMNS, PICKUP_COLUMN, TRIPS, USERS
from tests import plain
from tests.comparing import to_records, to_sorted_tuples
from tests.making import START, frame, ride, stored_rows

JANUARY, FEBRUARY = (
    month_files.file_name("yellow", ym) for ym in ("2024-01", "2024-02")
)


def test_parse_months_expands_ranges_sorts_and_deduplicates():
    assert month_files.parse_months("2024-03, 2023-11..2024-01,2023-12") == [
        "2023-11",
        "2023-12",
        "2024-01",
        "2024-03",
    ]


@pytest.mark.parametrize(
    "months", ["2024-13", "2024-1", "2024-02..2024-01", "2024-01..", ""]
)
def test_rejects_invalid_months(months):
    with pytest.raises(ValueError, match="month"):
        month_files.parse_months(months)


def test_rejects_unknown_colour():
    with pytest.raises(ValueError, match="unknown colour"):
        month_files.file_name("Yellow", "2024-01")


def test_landing_recovers_from_failed_write_and_skips_existing_files_unless_forced(
    spark, tmp_path
):
    landing = LandingFolder(spark, str(tmp_path))
    first_df, second_df = (
        frame(spark, [ride(n, JANUARY), ride(n + 1, FEBRUARY)], FILE_COLUMNS)
        for n in (10, 20)
    )
    failing_df = first_df.withColumn(
        "extra", when(col("row_no") == 11, raise_error("broken")).cast("double")
    )
    with pytest.raises(Exception, match="broken"):
        landing.land(failing_df, "yellow", ["2024-01", "2024-02"])
    assert landing.file_names() == []

    landing.land(first_df, "yellow", ["2024-01", "2024-02"])
    assert [
        m.status for m in landing.land(second_df, "yellow", ["2024-02", "2024-03"])
    ] == ["skipped", "unavailable"]
    landing.land(second_df, "yellow", ["2024-02"], force=True)
    assert to_sorted_tuples(landing.read(), "row_no") == [(10,), (21,)]


def test_published_file_columns_resolve_by_name_despite_type_differences(
    spark, tmp_path
):
    january = pa.table(
        {
            "VendorID": [1, 2],
            "passenger_count": [3, None],
            "lpep_pickup_datetime": [START, None],
        }
    )
    february = pa.table(
        {"ehail_fee": [1.0], "passenger_count": [4.0], "lpep_pickup_datetime": [START]}
    )
    february_ntz = february.set_column(
        2, "lpep_pickup_datetime", february[2].cast(pa.timestamp("us"))
    )
    for month, table in (("2024-01", january), ("2024-02", february_ntz)):
        pq.write_table(table, tmp_path / month_files.file_name("green", month))
    result_df = read_published_files(
        spark, str(tmp_path), "green", ["2024-02", "2024-01", "2024-03"]
    )
    actual = [
        row[1:]
        for row in to_sorted_tuples(
            result_df, "row_no", "vendorid", "passenger_count", PICKUP_COLUMN
        )
    ]
    assert actual == [(1, 3.0, START), (2, None, None), (None, 4.0, START)]


def test_load_assigns_ids_cleans_values_rejects_invalid_rows_and_skips_loaded_files(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), TRIPS)
    rows = [
        ride(70),
        ride(5, fare_amount=math.inf),
        ride(6, store_and_fwd_flag="Y "),
        ride(7, JANUARY),
    ]
    raw_df = frame(spark, rows, FILE_COLUMNS)
    assert loading.load_files(table, raw_df, [FEBRUARY], START) == (2, 1)
    assert loading.load_files(table, raw_df, [JANUARY, FEBRUARY], START) == (1, 0)
    assert to_sorted_tuples(table.read(), "id", "fare_amount") == [
        (1, None),
        (2, 9.5),
        (3, 9.5),
    ]
    assert to_sorted_tuples(
        table.store.snapshot().read(loading.rejects_table(TRIPS)), "row_no"
    ) == [(6,)]
    with pytest.raises(ValueError, match=r"extra \(absent in the file"):
        loading.load_files(table, raw_df.drop("extra"), [FEBRUARY], START, again=True)


def test_range_delete_publishes_each_deleted_row_once(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "users"), USERS)
    log = FolderSource(str(tmp_path / "messages"))
    loading.insert_numbered_users(table, 5, START, batch_size=2)
    original_rows = to_records(table.read().orderBy("id"))
    assert [edits.delete_range(table, 2, end, log, START) for end in (4, 4, 5)] == [
        2,
        0,
        1,
    ]
    published = sorted(
        plain.get_valid_changes(to_records(log.read(spark)), USERS),
        key=lambda change: change["id"],
    )
    assert [(change["op"], change["before"]) for change in published] == [
        ("d", row) for row in original_rows[1:4]
    ]
    assert to_sorted_tuples(table.read(), "id") == [(1,), (5,)]


def test_pipeline_rerun_after_failure_creates_no_duplicates(
    spark, tmp_path, monkeypatch
):
    original_publish = publishing.publish

    def publish_then_fail(*args):
        original_publish(*args)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(publishing, "publish", publish_then_fail)
        run_replication_pipeline(
            frame(spark, [ride(8, extra=1.0)], FILE_COLUMNS), str(tmp_path), START
        )
    raw_df = frame(
        spark, [ride(8, extra=1.0), ride(3, JANUARY, extra=2.0)], FILE_COLUMNS
    )
    for _ in range(2):
        assert to_sorted_tuples(
            run_replication_pipeline(raw_df, str(tmp_path), START).read(), "id", "extra"
        ) == [(1, 1.0), (2, 2.0)]


def test_replaying_snapshot_messages_reproduces_source_tables(spark, odd_folder):
    published = to_records(snapshot_as_messages(spark, odd_folder))
    for dataset in DATASETS:
        topic_messages = [
            {**row, "msg_value": row["value_text"].encode()}
            for row in published
            if row["topic"] == dataset.topic
        ]
        source_by_id = {
            row["id"]: row for row in stored_rows(odd_folder, f"source_{dataset.name}")
        }
        assert (len(topic_messages), plain.replay(topic_messages, dataset)) == (
            len(source_by_id),
            source_by_id,
        )
        for partition in range(8):
            offsets = sorted(
                row["msg_offset"]
                for row in topic_messages
                if row["msg_partition"] == partition
            )
            assert offsets == list(range(len(offsets)))
        for row in topic_messages:
            envelope = json.loads(row["value_text"])
            assert (row["key_text"], envelope["op"], envelope["before"]) == (
                f'{{"id":{row["id"]}}}',
                "r",
                None,
            )
            assert set(envelope["after"]) == {field.name for field in dataset.fields}

"""Streaming tests covering batch boundaries, late and duplicate rows, failures and restarts."""

import logging
from datetime import timedelta
from random import Random

import pytest

from rowrelay.jobs.replica import Replica
from rowrelay.plans import cross_checks
from rowrelay.sources.messages import FolderSource
from rowrelay.streaming.bursts import EditBursts
from rowrelay.streaming.file_ingest import RideIngest
from rowrelay.streaming.journal import ChangeJournal
from rowrelay.streaming.op_counts import HourlyOpCounts, InvalidRateAlerts
from rowrelay.streaming.runner import (
    StreamFailure,
    run_available_now,
    follow,
    run_streams,
)
from rowrelay.streaming.tombstones import DeleteTombstones
from rowrelay.streaming.zone_revenue import ZoneRevenue
from rowrelay.taxi import DATASETS, FILE_COLUMNS, TRIPS, USERS
from tests.comparing import assert_same_rows, run_duckdb_query, to_sorted_tuples
from tests.making import (
    START,
    add_parquet_file,
    make_change,
    frame,
    make_message,
    stored_rows,
)


class FailBeforeCommitView:
    """Consumer wrapper that fails after fully applying its second batch, simulating a crash before Spark commits it."""

    def __init__(self, consumer):
        self.consumer = consumer
        self.topics = consumer.topics
        self.batches = 0

    def apply(self, messages_df) -> None:
        self.consumer.apply(messages_df)
        self.batches += 1
        if self.batches == 2:
            raise OSError("stopped")


def test_replica_resumes_after_failure_between_apply_and_commit(
    spark, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "rowrelay")
    input_dir = tmp_path / "messages"
    checkpoint = str(tmp_path / "checkpoint")
    source = FolderSource(
        add_parquet_file(
            input_dir, [make_change(0, "r", 1, name="a"), make_change(2, "c", 2)]
        ),
        max_files=1,
    )
    add_parquet_file(
        input_dir,
        [
            make_change(5, "d", 2),
            make_change(6, "c", 3, name="c"),
            make_message(7, None),
        ],
    )
    add_parquet_file(
        input_dir,
        [make_change(4, "u", 2, name="late"), make_change(8, "u", 1, name="b")],
    )
    replica = Replica(spark, str(tmp_path / "users"), USERS)

    with pytest.raises(StreamFailure):
        run_available_now(spark, source, FailBeforeCommitView(replica), checkpoint)
    assert to_sorted_tuples(replica.read(), "id", "name") == [(1, "a"), (3, "c")]
    assert to_sorted_tuples(
        source.committed_positions(spark, replica.topics, checkpoint)
    ) == [(USERS.topic, 0, 3)]

    caplog.clear()
    run_available_now(
        spark, source, Replica(spark, replica.store.path, USERS), checkpoint
    )
    assert to_sorted_tuples(replica.read(), "id", "name") == [(1, "b"), (3, "c")]
    assert replica.quarantined().count() == 1
    assert "batch 0" not in caplog.text
    assert (
        "batch 1: BatchCounts(records=3, upserts=1, deletes=1, quarantined=1)"
        in caplog.text
    )


def test_processing_time_stream_starts_at_given_offsets_and_picks_up_new_files(
    spark, tmp_path
):
    input_dir = tmp_path / "messages"
    source = FolderSource(
        add_parquet_file(
            input_dir,
            [
                make_change(4, "c", 1),
                make_change(5, "c", 2),
                make_change(0, "c", 3, partition=1),
            ],
        )
    )
    replica = Replica(spark, str(tmp_path / "users"), USERS)
    query = follow(
        spark,
        source,
        replica,
        str(tmp_path / "checkpoint"),
        0.2,
        start={USERS.topic: {0: 5}},
    )
    try:
        query.processAllAvailable()
        add_parquet_file(input_dir, [make_change(6, "c", 4)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_sorted_tuples(replica.read(), "id") == [(2,), (3,), (4,)]


def test_stream_failure_reports_dataset_and_stops_other_streams(spark, tmp_path):
    for offset in (0, 1):
        input_dir = add_parquet_file(
            tmp_path / "messages", [make_change(offset, "c", 1)]
        )
    users_replica, copy_replica = (
        Replica(spark, str(tmp_path / name), USERS) for name in ("users", "copy")
    )
    consumers = {"users": users_replica, "copy": FailBeforeCommitView(copy_replica)}
    with pytest.raises(StreamFailure, match="copy"):
        run_streams(
            spark,
            FolderSource(input_dir, max_files=1),
            consumers,
            str(tmp_path / "checkpoints"),
            0.2,
        )
    assert spark.streams.active == []


def test_rejects_nested_checkpoint_paths(spark, tmp_path):
    with pytest.raises(ValueError, match="inside"):
        run_streams(
            spark,
            FolderSource(str(tmp_path)),
            {"users": None, "users/trips": None},
            str(tmp_path),
        )


@pytest.mark.parametrize(
    ("view", "datasets", "plan"),
    [
        (HourlyOpCounts, DATASETS, "stream_op_counts"),
        (InvalidRateAlerts, DATASETS, "stream_invalid_rate_alerts"),
        (ChangeJournal, DATASETS, "stream_drop_resent_changes"),
        (EditBursts, DATASETS, "stream_edit_bursts"),
        (DeleteTombstones, DATASETS, "stream_delete_tombstones"),
        (ZoneRevenue, [TRIPS], "stream_zone_revenue"),
    ],
)
def test_view_matches_duckdb_after_out_of_order_batches_and_replay(
    spark, tmp_path, odd_folder, view, datasets, plan
):
    messages = stored_rows(odd_folder, "change_messages")
    for part in range(3):
        source = FolderSource(
            add_parquet_file(tmp_path / "messages", messages[part::3]), max_files=1
        )
    path = str(tmp_path / "view")
    checkpoint = str(tmp_path / "checkpoint")
    with pytest.raises(StreamFailure):
        run_available_now(
            spark, source, FailBeforeCommitView(view(spark, path, datasets)), checkpoint
        )
    restarted_view = view(spark, path, datasets)
    run_available_now(spark, source, restarted_view, checkpoint)
    expected = run_duckdb_query(odd_folder, cross_checks.load_query(plan))
    assert expected.num_rows > 0
    assert_same_rows(restarted_view.read(), expected)


def test_later_valid_messages_clear_invalid_rate_alerts(spark, tmp_path):
    alerts = InvalidRateAlerts(spark, str(tmp_path), [USERS])
    alerts.apply(
        frame(spark, [make_message(offset, "made-up damage") for offset in (0, 1)])
    )
    assert alerts.read().count() == 6
    alerts.apply(
        frame(
            spark,
            [
                make_change(offset, "c", 1, sent=START + timedelta(hours=1))
                for offset in range(2, 20)
            ],
        )
    )
    assert to_sorted_tuples(alerts.read()) == [
        ("users", START - timedelta(hours=5), 2, 2)
    ]


def test_matches_deletes_to_tombstones_for_hot_key_with_out_of_order_timestamps(
    spark, tmp_path
):
    rng = Random(8)
    timestamps = [
        START + timedelta(seconds=rng.randrange(0, 14_400, 60), microseconds=n % 3)
        for n in range(300)
    ]
    is_delete = [rng.random() < 0.6 for _ in timestamps]
    messages = [
        (
            make_change(n, "d", 1, sent=sent_at)
            if is_delete[n]
            else make_message(n, None, {"id": 1}, sent=sent_at)
        )
        for n, sent_at in enumerate(timestamps)
    ]

    def find_tombstone_offset(delete_offset: int) -> int | None:
        later_offsets = (
            n for n in range(delete_offset, len(timestamps)) if not is_delete[n]
        )
        return next(
            (
                n
                for n in later_offsets
                if abs(timestamps[n] - timestamps[delete_offset])
                <= timedelta(minutes=10)
            ),
            None,
        )

    view = DeleteTombstones(spark, str(tmp_path), [USERS])
    view.apply(frame(spark, messages))
    expected = [
        (n, find_tombstone_offset(n)) for n in range(len(timestamps)) if is_delete[n]
    ]
    assert to_sorted_tuples(view.read(), "msg_offset", "tombstone_offset") == expected


def test_file_ingest_writes_each_row_exactly_once_across_runs(
    spark, tmp_path, odd_folder
):
    rows = stored_rows(odd_folder, "trip_files")
    ingest = RideIngest(spark, str(tmp_path / "rides"))
    for part in range(2):
        ingest.run(add_parquet_file(tmp_path / "inbox", rows[part::2], FILE_COLUMNS))
    assert_same_rows(
        ingest.summary(),
        run_duckdb_query(
            odd_folder, cross_checks.load_query("stream_month_file_ingest")
        ),
    )
    assert (
        tmp_path / "rides" / "rows" / "outcome=accepted" / "pickup_date=2024-01-31"
    ).is_dir()
    ingested_df = (
        ingest.accepted()
        .drop("pickup_date")
        .unionByName(ingest.rejected().drop("outcome"))
    )
    assert_same_rows(
        ingested_df, spark.read.parquet(f"{odd_folder}/trip_files.parquet")
    )

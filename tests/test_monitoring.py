"""Test the monitoring plans on synthetic messages and checkpoint files against hand-computed results."""

from datetime import date, timedelta

import pytest

from rowrelay.plans import monitoring
from rowrelay.taxi import TRIPS, USERS
from tests.comparing import to_sorted_tuples
from tests.making import (
    START,
    hours_after_start,
    make_change,
    make_checkpoint_files,
    make_message,
    to_epoch_millis,
    with_source_metadata,
)

HOUR_MS = 3_600_000
MESSAGES = [
    with_source_metadata(make_change(0, "c", 1), ts_ms=to_epoch_millis(START)),
    with_source_metadata(
        make_change(2, "u", 1), ts_ms=to_epoch_millis(hours_after_start(-2))
    ),
    with_source_metadata(
        make_change(3, "d", 1, sent=hours_after_start(1)), ts_ms=to_epoch_millis(START)
    ),
    make_message(4, None, {"id": 1}, sent=hours_after_start(1)),
    make_message(5, "made-up damage", sent=hours_after_start(1)),
    with_source_metadata(
        make_change(9, "c", 2, sent=hours_after_start(4)),
        ts_ms=to_epoch_millis(START) - 1,
    ),
]
CHECKPOINT_FILES = [
    *make_checkpoint_files(9, 1, START, hours_after_start(1)),
    *make_checkpoint_files(10, 6, hours_after_start(1), hours_after_start(3)),
    *make_checkpoint_files(11, 10, hours_after_start(1)),
]


def test_progress_report_orders_batch_ids_numerically(run_plan):
    assert to_sorted_tuples(
        run_plan(
            monitoring.batch_progress_report, checkpoint_files=CHECKPOINT_FILES
        ).drop("stream_name")
    ) == [
        (9, START, None, None, None, HOUR_MS),
        (10, hours_after_start(1), 5, HOUR_MS, 5 * 1000 / HOUR_MS, 2 * HOUR_MS),
        (11, hours_after_start(1), 4, 0, None, None),
    ]


def test_op_counts_sum_to_batch_message_count(run_plan):
    result_df = run_plan(
        monitoring.batch_op_counts,
        MESSAGES,
        checkpoint_files=[*CHECKPOINT_FILES, *make_checkpoint_files(12, 10)],
    )
    assert to_sorted_tuples(result_df.drop("stream_name")) == [
        (10, 4, 1, 1, 1, 1),
        (11, 1, 1, 0, 0, 0),
        (12, 0, 0, 0, 0, 0),
    ]


def test_backlog_counts_messages_and_not_offsets(run_plan):
    result_df = run_plan(
        monitoring.consumer_backlog,
        [*MESSAGES, make_change(7, "c", 3, partition=1)],
        checkpoint_files=CHECKPOINT_FILES,
    )
    assert to_sorted_tuples(result_df) == [
        ("users", 0, 6, 10, 4, 1, hours_after_start(4)),
        ("users", 1, 0, 8, 8, 1, START),
    ]


def test_hourly_backlog_includes_empty_hours(run_plan):
    result_df = run_plan(
        monitoring.hourly_backlog_history, MESSAGES, checkpoint_files=CHECKPOINT_FILES
    ).drop("dataset")
    assert to_sorted_tuples(result_df) == [
        (hours_after_start(0), 2, 0, 2),
        (hours_after_start(1), 3, 1, 4),
        (hours_after_start(2), 0, 0, 4),
        (hours_after_start(3), 0, 4, 0),
        (hours_after_start(4), 1, 0, 1),
    ]


def test_latency_groups_by_source_date_and_uses_nearest_rank_percentiles(run_plan):
    assert to_sorted_tuples(
        run_plan(
            monitoring.replication_latency, MESSAGES, checkpoint_files=CHECKPOINT_FILES
        ).drop("dataset")
    ) == [
        (date(2024, 6, 30), 1, 1, 5 * HOUR_MS, 5 * HOUR_MS, 5 * HOUR_MS),
        (date(2024, 7, 1), 2, 0, HOUR_MS, 3 * HOUR_MS, 3 * HOUR_MS),
    ]


def test_equal_event_times_are_not_counted_as_late(run_plan):
    assert to_sorted_tuples(run_plan(monitoring.late_change_report, MESSAGES)) == [
        ("users", 0, 4, 2, 1, 2 * HOUR_MS)
    ]


def test_health_check_requires_valid_messages_no_backlog_and_matching_row_counts(
    run_plan,
):
    checkpoints = [
        *CHECKPOINT_FILES,
        *make_checkpoint_files(0, 1, committed=START, dataset=TRIPS),
    ]
    tables = {
        "checkpoint_files": checkpoints,
        "source_users": [(1,)],
        "source_trips": [(1,)],
        "target_trips": [(1,)],
    }
    assert to_sorted_tuples(
        run_plan(
            monitoring.replication_health_check,
            [*MESSAGES, make_change(0, "c", 1, TRIPS)],
            **tables,
        )
    ) == [
        ("trips", 1, 1, 1, 0, 0, 0, START, True),
        ("users", 1, 0, 6, 1, 1, 1, hours_after_start(4), False),
    ]


def test_batch_duration_model_fits_linear_regression(run_plan):
    end_offsets_and_durations = [(0, 9), (100, 700), (400, 1100), (600, 900)]
    checkpoints = [
        make_checkpoint_files(n, end, START, START + timedelta(milliseconds=ms))
        for n, (end, ms) in enumerate(end_offsets_and_durations)
    ]
    [actual] = to_sorted_tuples(
        run_plan(monitoring.batch_duration_model, checkpoint_files=sum(checkpoints, []))
    )
    assert actual == (
        "users",
        3,
        pytest.approx(500),
        pytest.approx(2),
        pytest.approx(4500),
        False,
    )


def test_detects_offset_gaps_within_and_across_bitmap_words(run_plan):
    offsets = [5, 7, 63, 64, *range(128, 256), 257, 2**40]
    result_df = run_plan(
        monitoring.offset_gaps,
        [make_message(n, None, sent=hours_after_start(n % 100)) for n in offsets],
    )
    assert to_sorted_tuples(result_df.drop("topic", "msg_partition")) == [
        (6, 7, 1, hours_after_start(5), hours_after_start(7)),
        (8, 63, 55, hours_after_start(7), hours_after_start(63)),
        (65, 128, 63, hours_after_start(64), hours_after_start(28)),
        (256, 257, 1, hours_after_start(55), hours_after_start(57)),
        (258, 2**40, 2**40 - 258, hours_after_start(57), hours_after_start(76)),
    ]


def test_partition_shares_sum_to_one_per_topic(run_plan):
    messages = [
        make_message(0, "é", "k"),
        make_message(1, None, "k"),
        make_message(2, "abc", "K"),
        make_message(0, "", partition=1),
    ]
    result_df = run_plan(monitoring.partition_balance, messages)
    assert to_sorted_tuples(result_df) == [
        (USERS.topic, 0, 3, 5, 2, 2, 0.75),
        (USERS.topic, 1, 1, 0, 0, 0, 0.25),
    ]


def test_detects_cross_partition_ids_and_hot_ids(run_plan):
    events = [(1, 0, 5), (1, 2, 5), (2, 0, 6), (2, 1, 5), (2, 1, 5), (3, 0, 0)]
    messages = [
        make_change(n, "u", key, partition=partition, sent=hours_after_start(hour))
        for n, (key, partition, hour) in enumerate(events)
    ]
    result_df = run_plan(monitoring.ids_across_partitions, messages).drop("dataset")
    assert to_sorted_tuples(result_df) == [
        (1, 2, 2, 0, 2, True),
        (2, 3, 2, 0, 1, False),
    ]
    assert to_sorted_tuples(
        run_plan(monitoring.approx_hot_ids, messages).drop("dataset")
    ) == [(1, 4, 12), (2, 6, 12), (3, 2, 12)]


def test_ongoing_topic_inactivity_is_measured_to_end_of_log(run_plan):
    heartbeats = [
        make_message(n, "{}", topic="heartbeat", sent=hours_after_start(hour))
        for n, hour in enumerate([0, 1, 3])
    ]
    changes = [make_change(n, "u", 1, sent=hours_after_start(n)) for n in range(9)]
    assert to_sorted_tuples(
        run_plan(monitoring.topic_silences, heartbeats + changes)
    ) == [
        ("heartbeat", hours_after_start(1), hours_after_start(3), 2 * HOUR_MS),
        ("heartbeat", hours_after_start(3), None, 5 * HOUR_MS),
    ]


def test_partially_applied_transactions_with_purged_checkpoints_and_missing_commit(
    run_plan,
):
    checkpoints = [
        *make_checkpoint_files(5, 10, committed=hours_after_start(1)),
        *make_checkpoint_files(6, 20),
        *make_checkpoint_files(7, 30, committed=hours_after_start(3)),
    ]
    offsets_by_tx = {
        1: (2, 3),
        2: (9, 10),
        3: (11, 12),
        4: (19, 20),
        5: (29, 30),
        6: (31, 32),
        7: (4,),
    }
    messages = [
        with_source_metadata(make_change(offset, "u", offset), tx=tx)
        for tx, offsets in offsets_by_tx.items()
        for offset in offsets
    ]
    result_df = run_plan(
        monitoring.torn_transactions, messages, checkpoint_files=checkpoints
    )
    assert to_sorted_tuples(
        result_df, "tx", "status", "waiting", "torn_at", "whole_at"
    ) == [
        (1, "unknown", 0, hours_after_start(1), hours_after_start(1)),
        (2, "torn", 0, hours_after_start(1), hours_after_start(3)),
        (4, "torn", 0, hours_after_start(3), hours_after_start(3)),
        (5, "torn", 1, hours_after_start(3), None),
    ]

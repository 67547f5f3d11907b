"""Tests for the message and monthly file audits, using small synthetic inputs and hand-computed results."""

import math
from datetime import UTC, datetime

from rowrelay.plans import loading, messages, replication
from rowrelay.taxi import PICKUP_COLUMN, TRIPS
from tests.comparing import to_sorted_tuples
from tests.making import START, hours_after_start, make_change, make_message, ride


def test_delete_is_overridden_only_by_later_write_in_same_dataset(run_plan):
    records = [
        make_change(0, "d", 1),
        make_change(1, "r", 1),
        make_change(2, "d", 1),
        make_change(3, "d", 2),
        make_change(0, "u", 2, partition=1),
    ]
    result_df = run_plan(
        messages.route_delete_keys,
        [*records, make_change(9, "c", 1, TRIPS), make_message(4, None, {"id": 1})],
    )
    assert to_sorted_tuples(result_df, "msg_offset", "id", "overridden") == [
        (0, 1, True),
        (2, 1, False),
        (3, 2, True),
    ]


def test_key_conflicts_count_duplicate_changes_and_existing_target_row(run_plan):
    records = [
        make_change(n, op, key)
        for n, (op, key) in enumerate(
            [("c", 1), ("c", 1), ("u", 2), ("r", 3), ("c", 4)]
        )
    ]
    result_df = run_plan(
        replication.append_key_conflicts, records, target_users=[(2,), (3,)]
    )
    assert to_sorted_tuples(result_df) == [
        ("users", 1, 2, 0, False, 2),
        ("users", 2, 0, 1, True, 2),
    ]


def test_peek_returns_first_fifty_messages_by_partition_and_offset(run_plan):
    records = [make_message(100 * n, "é", b"\xff", partition=n % 2) for n in range(60)]
    actual = to_sorted_tuples(run_plan(messages.peek_topics, records).drop("topic"))
    assert (len(actual), actual[29], actual[49]) == (
        50,
        (30, 0, 5800, None, "é"),
        (50, 1, 3900, None, "é"),
    )


def test_schema_drift_reports_case_mismatch_as_undeclared_and_absent(run_plan):
    records = [
        make_change(
            n,
            "c",
            1,
            sent=hours_after_start(n),
            Name=None,
            email=None,
            created_at=created_at,
        )
        for n, created_at in enumerate([0, "x"])
    ]
    assert to_sorted_tuples(
        run_plan(messages.schema_drift_report, records).drop("dataset")
    ) == [
        ("Name", "undeclared", 2, START, hours_after_start(1)),
        ("created_at", "misfit", 1, hours_after_start(1), hours_after_start(1)),
        ("name", "absent", 2, START, hours_after_start(1)),
    ]


def test_length_check_counts_code_points_and_ignores_deletes(run_plan):
    records = [
        make_change(0, "c", 1, name="😀" * 255, email="e" * 256),
        make_change(1, "d", 1, name="n" * 300),
    ]
    assert to_sorted_tuples(run_plan(messages.field_length_violations, records)) == [
        ("users", 0, 0, "email", 1, 256, 255)
    ]


def test_key_mismatch_check_ignores_json_whitespace(run_plan):
    keys = [b' { "id" : 1 } ', None, b'{"id":"1"}', b'{"id":2}']
    records = [make_change(n, "c", 1) | {"msg_key": key} for n, key in enumerate(keys)]
    result_df = run_plan(messages.key_image_mismatches, records)
    assert to_sorted_tuples(result_df, "msg_offset", "key_id", "problem") == [
        (1, None, "no_key"),
        (2, None, "unreadable_key"),
        (3, 2, "other_id"),
    ]


def test_coverage_counts_out_of_month_rows_null_pickups_and_empty_days(run_plan):
    rides = [
        ride(1),
        ride(2),
        ride(3, **{PICKUP_COLUMN: None}),
        ride(4, **{PICKUP_COLUMN: datetime(2024, 3, 1, tzinfo=UTC)}),
    ]
    result_df = run_plan(loading.month_file_coverage, trip_files=rides).filter(
        "ym = '2024-02'"
    )
    assert to_sorted_tuples(result_df) == [
        ("green", "2024-02", 0, 0, 0, 29, True),
        ("yellow", "2024-02", 4, 1, 1, 28, False),
    ]


def test_duplicate_rides_are_matched_one_to_one(run_plan):
    file_rows = [
        ride(1),
        ride(2),
        ride(3, extra=math.nan),
        ride(4, extra=1.0),
        ride(5, extra=2.0),
    ]
    trips = [
        {**ride(0, extra=extra), "id": key}
        for key, extra in enumerate([None, None, 1.0, 1.0, 1.0])
    ]
    assert to_sorted_tuples(
        run_plan(loading.month_load_audit, trip_files=file_rows, source_trips=trips)
    )[0][1:] == (5, 3, 2, 2)
    assert to_sorted_tuples(
        run_plan(loading.remove_reloaded_trips, source_trips=trips)
    ) == [(1, 0, 2), (3, 2, 3), (4, 2, 3)]

"""Test the history plans on small synthetic change logs against hand-computed results."""

from datetime import date, timedelta

from rowrelay.plans import history
from rowrelay.taxi import TRIPS, USERS
from tests.comparing import to_sorted_tuples
from tests.making import (
    START,
    hours_after_start,
    make_change,
    make_checkpoint_files,
    to_epoch_millis,
    with_source_metadata,
    update,
)


def test_version_history_skips_no_op_changes_and_leaves_current_version_open(run_plan):
    events = [
        ("d", None),
        ("c", "a"),
        ("u", "a"),
        ("u", "b"),
        ("d", None),
        ("d", None),
        ("c", "b"),
    ]
    messages = [
        make_change(n, op, 1, sent=hours_after_start(n), name=name)
        for n, (op, name) in enumerate(events)
    ]
    result_df = run_plan(history.user_version_history, messages)
    assert to_sorted_tuples(
        result_df, "version_no", "name", "valid_from", "valid_to", "ended_by"
    ) == [
        (1, "a", hours_after_start(1), hours_after_start(3), "update"),
        (2, "b", hours_after_start(3), hours_after_start(4), "delete"),
        (3, "b", hours_after_start(6), None, None),
    ]


def test_as_of_query_ignores_changes_after_cutoff_regardless_of_offset(run_plan):
    cutoff = hours_after_start(14 * 24)
    messages = [
        with_source_metadata(
            make_change(0, "c", 1, TRIPS, extra=1), ts_ms=to_epoch_millis(cutoff)
        ),
        with_source_metadata(
            make_change(1, "d", 1, TRIPS), ts_ms=to_epoch_millis(cutoff) + 1
        ),
        with_source_metadata(
            make_change(2, "c", 2, TRIPS, extra=2),
            ts_ms=to_epoch_millis(hours_after_start(5)),
        ),
        make_change(3, "u", 2, TRIPS, sent=hours_after_start(1), extra=3),
        make_change(4, "c", 3, TRIPS, sent=cutoff + timedelta(microseconds=1)),
    ]
    result_df = run_plan(history.trips_as_of_time, messages)
    assert to_sorted_tuples(result_df, "id", "extra", "changed_at") == [
        (1, 1.0, cutoff),
        (2, 3.0, hours_after_start(1)),
    ]


def test_net_changes_exclude_changes_reverted_within_the_window(run_plan):
    initial_messages = [make_change(key, "c", key, name="old") for key in (1, 2, 3)]
    events = [("u", 1, "other"), ("u", 1, "old"), ("u", 2, "new"), ("d", 3, None)]
    events += [("c", 4, "x"), ("d", 4, "x"), ("c", 5, "")]
    window_messages = [
        make_change(n, op, key, sent=hours_after_start(7 * 24), name=name)
        for n, (op, key, name) in enumerate(events, 10)
    ]
    result_df = run_plan(
        history.net_user_changes,
        [
            *initial_messages,
            *window_messages,
            make_change(30, "d", 1, sent=hours_after_start(14 * 24)),
        ],
    )
    assert to_sorted_tuples(result_df, "id", "op", "old_name", "new_name") == [
        (2, "u", "old", "new"),
        (3, "d", "old", None),
        (5, "c", None, ""),
    ]


def test_audit_trail_lists_only_declared_fields_that_changed(run_plan):
    messages = [
        update(
            0,
            1,
            {"extra": 1, "VendorID": 2},
            {"extra": 1.0, "store_and_fwd_flag": "Y"},
            TRIPS,
        ),
        update(
            1,
            1,
            {"created_at": to_epoch_millis(START), "note": 1},
            {"created_at": "2024-07-01T02:00:00+02:00"},
            TRIPS,
        ),
        make_change(2, "u", 1, TRIPS, extra=9),
    ]
    result_df = run_plan(history.trip_field_audit_trail, messages)
    assert to_sorted_tuples(
        result_df,
        "msg_offset",
        "column_name",
        "old_number",
        "new_number",
        "old_text",
        "new_text",
    ) == [
        (0, "store_and_fwd_flag", None, None, None, "Y"),
        (0, "vendorid", 2.0, None, None, None),
    ]


def test_rollback_uses_first_committed_change_since_restore_point(run_plan):
    restore_point = hours_after_start(14 * 24)
    messages = [
        update(0, 1, {"name": "too early"}, {}),
        update(1, 1, {"name": "first"}, {}, sent=restore_point),
        update(2, 1, {"name": "second"}, {}, sent=restore_point),
        make_change(3, "c", 2, sent=restore_point),
        make_change(4, "d", 3, sent=restore_point, name="deleted"),
        make_change(5, "c", 4, sent=restore_point),
    ]
    tables = {
        "target_users": [(1, "now"), (2, "now"), (4, "now")],
        "checkpoint_files": make_checkpoint_files(0, 5, committed=START),
    }
    result_df = run_plan(history.roll_back_users, messages, **tables)
    assert to_sorted_tuples(result_df, "id", "name", "restored") == [
        (1, "first", True),
        (3, "deleted", True),
        (4, "now", False),
    ]


def test_daily_counts_fill_date_gaps_and_end_at_current_row_count(run_plan):
    events = [
        ("c", 1, 0),
        ("u", 1, 0),
        ("u", 2, 23),
        ("d", 3, 23),
        ("d", 1, 48),
        ("d", 1, 48),
    ]
    result_df = run_plan(
        history.daily_live_rows,
        [
            make_change(n, op, key, sent=hours_after_start(hour))
            for n, (op, key, hour) in enumerate(events)
        ],
    )
    assert to_sorted_tuples(
        result_df, "change_date", "added", "removed", "live_rows"
    ) == [
        (date(2024, 7, 1), 2, 0, 2),
        (date(2024, 7, 2), 0, 0, 2),
        (date(2024, 7, 3), 0, 1, 1),
    ]


def test_detects_before_images_inconsistent_with_previous_change(run_plan):
    messages = [
        update(0, 1, {"name": "unknown"}, {"name": "a"}),
        update(1, 1, {"name": "a", "email": None}, {"name": "b"}),
        update(2, 1, {"name": "B"}, {"name": "c"}),
        make_change(3, "d", 1),
        update(4, 1, {"name": "c"}, {}),
    ]
    result_df = run_plan(history.before_image_breaks, messages)
    assert to_sorted_tuples(result_df, "msg_offset", "problem", "previous_offset") == [
        (2, "mismatch", 1),
        (4, "after_delete", 3),
    ]


def test_transaction_summary_counts_redelivered_changes_and_missing_sequence_numbers(
    run_plan,
):
    messages = [
        with_source_metadata(make_change(0, "c", 1), tx=7, seq=1),
        with_source_metadata(
            make_change(1, "c", 1, sent=hours_after_start(1)), tx=7, seq=1
        ),
        with_source_metadata(make_change(0, "d", 2, partition=1), tx="7", seq=4),
        with_source_metadata(make_change(2, "u", 3), tx=8),
        make_change(3, "u", 3),
    ]
    assert to_sorted_tuples(run_plan(history.transaction_summary, messages)) == [
        ("users", 7, 2, 0, 1, 2, 2, 3, START, hours_after_start(1)),
        ("users", 8, 0, 1, 0, 1, 1, 0, START, START),
    ]


def test_deleted_ranges_span_partitions_but_not_transactions_and_ignore_reinserts(
    run_plan,
):
    deletes = [
        with_source_metadata(
            make_change(key, "d", key, partition=key % 2, sent=hours_after_start(key)),
            tx=1,
        )
        for key in (3, 4, 5, 6, 8, 9)
    ]
    other_changes = [
        with_source_metadata(make_change(20, "d", 7), tx=2),
        with_source_metadata(make_change(21, "c", 4), tx=1),
    ]
    assert to_sorted_tuples(
        run_plan(history.deleted_id_ranges, deletes + other_changes)
    ) == [("users", 1, 3, 7, hours_after_start(3))]


def test_primary_key_lineage_handles_reused_ids(run_plan):
    key_changes = [(1, 10, 20), (2, 20, 10), (3, 10, 30), (4, 5, 5)]
    messages = [
        with_source_metadata(make_change(2 * tx + i, op, key), tx=tx, seq=0)
        for tx, old_id, new_id in key_changes
        for i, (op, key) in enumerate([("d", old_id), ("c", new_id)])
    ]
    result_df = run_plan(
        history.key_move_lineage,
        [*messages, with_source_metadata(make_change(50, "d", 30), tx=9, seq=0)],
    )
    assert to_sorted_tuples(result_df, "dataset", "tx", "final_id", "hops") == [
        (USERS.name, tx, 30, 4 - tx) for tx in (1, 2, 3)
    ]

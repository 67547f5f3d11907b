"""Test the reconciliation plans on small synthetic tables against hand-computed results."""

from rowrelay.plans import reconciliation
from tests.comparing import to_sorted_tuples
from tests.making import START, hours_after_start, make_change, make_checkpoint_files


def test_status_counts_sum_to_table_totals_and_doubles_compare_at_float_precision(
    run_plan,
):
    tables = {
        "source_trips": [
            {"id": 1, "extra": 0.1},
            {"id": 2, "extra": 0.1},
            {"id": 3},
            {"id": 4},
        ],
        "target_trips": [
            {"id": 1, "extra": 0.10000000149011612},
            {"id": 2, "mta_tax": 0.1},
            {"id": 5},
        ],
    }
    result_df = run_plan(reconciliation.reconcile_replicas, **tables)
    assert to_sorted_tuples(result_df) == [
        ("trips", 4, 3, 2, 1, 1, 1),
        ("users", 0, 0, 0, 0, 0, 0),
    ]


def test_drilldown_detects_mismatches_at_every_range_width_despite_equal_counts(
    run_plan,
):
    tables = {"source_trips": [(-3,), (40,)], "target_trips": [(-4,), (40,)]}
    result_df = run_plan(reconciliation.range_mismatch_drilldown, **tables)
    assert to_sorted_tuples(result_df) == [
        (width, -width, 1, 1) for width in (16, 256, 4096, 65536, 1048576)
    ]
    assert run_plan(
        reconciliation.range_mismatch_drilldown,
        source_trips=[(1,)],
        target_trips=[(1,)],
    ).isEmpty()


def test_missing_ranges_are_split_only_by_replicated_source_rows(run_plan):
    tables = {"source_trips": [*zip([1, 2, 9, 10, 11])], "target_trips": [(5,), (10,)]}
    assert to_sorted_tuples(run_plan(reconciliation.missing_trip_ranges, **tables)) == [
        (1, 10, 3),
        (11, 12, 1),
    ]


def test_classifies_each_cause_of_divergence(run_plan):
    tables = {
        "source_users": [(1, "a"), (2, "b"), (4, "d"), (5, "same")],
        "target_users": [(2, "B"), (3, "c"), (5, "same")],
        "checkpoint_files": make_checkpoint_files(0, 4, committed=START),
    }
    messages = [
        make_change(2, "u", 2, name="older"),
        make_change(3, "d", 3),
        make_change(4, "c", 4, name="d"),
    ]
    result_df = run_plan(reconciliation.explain_user_divergence, messages, **tables)
    assert to_sorted_tuples(result_df, "id", "difference", "cause") == [
        (1, "missing", "never_captured"),
        (2, "different", "log_behind"),
        (3, "extra", "misapplied"),
        (4, "missing", "pending"),
    ]


def test_column_profiles_measure_strings_in_code_points_and_timestamps_in_epoch_seconds(
    run_plan,
):
    result_df = run_plan(
        reconciliation.column_profiles,
        source_users=[(1, "😀", None, START), (3, ""), (4, "")],
    )
    assert to_sorted_tuples(
        result_df.filter("dataset = 'users' AND side = 'source'").drop(
            "dataset", "side"
        )
    ) == [
        ("created_at", 3, 2, 1, START.timestamp(), START.timestamp()),
        ("email", 3, 3, 0, None, None),
        ("id", 3, 0, 3, 1.0, 4.0),
        ("name", 3, 0, 2, 0.0, 1.0),
    ]


def test_lost_write_requires_earlier_delete_in_same_checkpointed_batch(run_plan):
    # Checkpoints before batch 5 have been purged, and batches 6 and 8 have no commit files.
    checkpoints = [
        *make_checkpoint_files(5, 10, committed=hours_after_start(1)),
        *make_checkpoint_files(6, 20),
        *make_checkpoint_files(7, 30, committed=hours_after_start(3)),
        *make_checkpoint_files(8, 40),
    ]
    delete_and_insert_offsets = {
        1: (2, 3),
        2: (9, 10),
        3: (11, 12),
        4: (19, 20),
        5: (21, 29),
        6: (23, 22),
        7: (30, 31),
    }
    messages = [
        make_change(offset, op, key)
        for key, offsets in delete_and_insert_offsets.items()
        for op, offset in zip("dc", offsets)
    ]
    result_df = run_plan(
        reconciliation.writes_lost_to_deletes, messages, checkpoint_files=checkpoints
    )
    assert to_sorted_tuples(
        result_df, "id", "batch_id", "applied_at", "msg_offset"
    ) == [
        (3, 6, hours_after_start(3), 12),
        (5, 7, hours_after_start(3), 29),
        (7, 8, None, 31),
    ]

from rowrelay.jobs.replica import Replica
from rowrelay.jobs.seeding import REJECTED_KEYS, seed
from rowrelay.plans.replication import seed_replicas_with_key_check
from rowrelay.taxi import USERS
from tests.comparing import to_sorted_tuples
from tests.making import make_change, frame


def test_seed_load_is_atomic_and_replication_continues(spark, tmp_path):
    replica = Replica(spark, str(tmp_path), USERS)
    delete_message = make_change(0, "d", 2)
    replica.apply(frame(spark, [delete_message]))
    assert seed(replica, frame(spark, [(1, "a"), (2, "b")], USERS.columns)) == (
        1,
        "loaded",
        2,
        0,
        0,
        0,
    )
    invalid_df = frame(spark, zip([None, None, 1, 1, 3, 3, 4]), USERS.columns)
    assert seed(replica, invalid_df) == (2, "refused", 7, 2, 2, 1)
    rejected_keys = to_sorted_tuples(
        replica.store.snapshot().read(REJECTED_KEYS), "id", "reason"
    )
    assert rejected_keys == [
        (None, "null_key"),
        (1, "repeated_key"),
        (1, "stored_key"),
        (3, "repeated_key"),
    ]
    replica.apply(frame(spark, [delete_message, make_change(1, "u", 1, name="new")]))
    assert to_sorted_tuples(replica.read(), "id", "name") == [(1, "new"), (2, "b")]


def test_seed_plan_attempts_four_loads_in_order(run_plan):
    tables = {"target_users": [(1,), (9,)], "source_users": [(1,), (2,), (3,)]}
    report_df = run_plan(
        seed_replicas_with_key_check,
        [make_change(0, "r", 1), make_change(1, "c", 1), make_change(2, "u", 2)],
        **tables
    )
    assert to_sorted_tuples(report_df) == [
        *(("trips", load_no, "loaded", 0, 0, 0, 0, 0) for load_no in (1, 2, 3, 4)),
        ("users", 1, "refused", 2, 0, 1, 0, 0),
        ("users", 2, "loaded", 2, 0, 0, 0, 2),
        ("users", 3, "refused", 3, 0, 0, 1, 2),
        ("users", 4, "loaded", 2, 0, 0, 0, 4),
    ]

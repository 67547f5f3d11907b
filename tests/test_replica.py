from datetime import timedelta
from itertools import product
from random import Random

import pytest

from rowrelay.datasets import Field
from rowrelay.jobs import edits
from rowrelay.jobs.maintenance import compact_table
from rowrelay.jobs.replica import Replica
from rowrelay.jobs.soft_delete import SoftDeleteReplica
from rowrelay.operators.batches import BatchCounts
from rowrelay.operators.changes import append_then_delete
from rowrelay.operators.envelope import decode_changes
from rowrelay.storage import layouts
from rowrelay.storage.upkeep import find_expired_files
from rowrelay.taxi import USERS
from tests import plain
from tests.comparing import to_records, to_sorted_tuples
from tests.making import (
    START,
    add_parquet_file,
    make_change,
    frame,
    make_message,
    stored_rows,
)

# Every sequence of up to three CDC operations, once for a key in the initial load and once for a new key.
HISTORIES = [
    (preloaded, ops)
    for preloaded in (False, True)
    for size in (1, 2, 3)
    for ops in product("rcud", repeat=size)
]
STARTING_ROWS = [
    (key, "start") for key, (preloaded, _) in enumerate(HISTORIES) if preloaded
]
HISTORY_MESSAGES = [
    make_change(step * 1000 + key, op, key, name=f"{op}{step}")
    for key, (_, ops) in enumerate(HISTORIES)
    for step, op in enumerate(ops)
]


@pytest.fixture
def replica(spark, tmp_path) -> Replica:
    return Replica(spark, str(tmp_path / "users"), USERS)


def apply(replica: Replica, *messages: dict) -> BatchCounts:
    return replica.apply(frame(replica.store.spark, messages))


def names(replica: Replica) -> list[tuple]:
    return to_sorted_tuples(replica.read(), "id", "name")


@pytest.mark.parametrize(
    "batches",
    [["012"], ["2", "0", "1", "0"]],
    ids=["one-batch", "out-of-order-and-replayed"],
)
def test_latest_change_wins_for_all_operation_sequences(replica, tmp_path, batches):
    replica.start_from(
        add_parquet_file(tmp_path / "start", STARTING_ROWS, USERS.columns)
    )
    for steps in batches:
        apply(
            replica,
            *(
                message
                for message in HISTORY_MESSAGES
                if str(message["msg_offset"] // 1000) in steps
            ),
        )
    expected = [
        (key, f"{ops[-1]}{len(ops) - 1}")
        for key, (_, ops) in enumerate(HISTORIES)
        if ops[-1] != "d"
    ]
    assert names(replica) == expected


def test_append_then_delete_for_all_operation_sequences(spark):
    changes_df = decode_changes(frame(spark, HISTORY_MESSAGES * 2), USERS)
    appended = [
        (key, f"{op}{n}")
        for key, (_, ops) in enumerate(HISTORIES)
        for n, op in enumerate(ops)
        if op in "cu"
    ]
    expected = sorted(
        row for row in STARTING_ROWS + appended if "d" not in HISTORIES[row[0]][1]
    )
    assert (
        to_sorted_tuples(
            append_then_delete(frame(spark, STARTING_ROWS, USERS.columns), changes_df),
            "id",
            "name",
        )
        == expected
    )


def test_random_overlapping_batches_match_reference_replay(replica, odd_folder):
    messages = stored_rows(odd_folder, "change_messages")
    boundaries = [0, *sorted(Random(2).sample(range(len(messages)), 3)), len(messages)]
    for start, end in zip(boundaries, boundaries[1:]):
        apply(replica, *messages[max(0, start - 25) : end])
    assert {row["id"]: row for row in to_records(replica.read())} == plain.replay(
        messages, USERS
    )


def test_apply_returns_batch_counts_and_quarantines_invalid_messages_once(replica):
    # The second message is deliberately malformed. Its offset equals a primary key, and the two must not be grouped.
    batch = [
        make_change(0, "c", 1),
        make_message(1, b"\xff", key="k"),
        make_change(2, "u", 1),
        make_change(3, "d", 2),
        make_message(4, None),
    ]
    assert apply(replica, *batch) == BatchCounts(
        records=5, upserts=2, deletes=1, quarantined=2
    )
    assert apply(replica, *batch[1:2] * 2) == BatchCounts(
        records=2, upserts=0, deletes=0, quarantined=2
    )
    assert apply(replica) == BatchCounts(0, 0, 0, 0)
    quarantined = to_sorted_tuples(
        replica.quarantined(), "msg_offset", "reason", "msg_key", "msg_value"
    )
    assert quarantined == [
        (1, "bad_json", b"k", b"\xff"),
        (4, "null_value", None, None),
    ]
    assert names(replica) == [(1, None)]


def test_small_batch_writes_one_file_regardless_of_shuffle_partitions(
    replica, tmp_path, set_conf
):
    set_conf("spark.sql.shuffle.partitions", "200")
    apply(replica, *(make_change(key, "c", key) for key in range(500)))
    assert len(list(tmp_path.rglob("*.parquet"))) == 1


@pytest.mark.parametrize(
    "threshold", ["10m", "24", "-1"], ids=["exact-sieve", "crowded-sieve", "no-sieve"]
)
def test_small_batch_merges_into_large_base_at_any_broadcast_threshold(
    replica, tmp_path, set_conf, threshold
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", threshold)
    replica.start_from(
        add_parquet_file(
            tmp_path / "start", [(key, "start") for key in range(200)], USERS.columns
        )
    )
    apply(
        replica,
        make_change(0, "u", 20, name="new"),
        make_change(1, "d", 25),
        make_change(0, "u", 20, partition=1, name="newer"),
    )
    assert names(replica) == [
        (key, "newer" if key == 20 else "start") for key in range(200) if key != 25
    ]


def test_direct_delete_survives_replay_but_is_overridden_by_newer_change(
    replica, spark
):
    inserts = [make_change(0, "c", 1, name="a"), make_change(1, "c", 2, name="b")]
    apply(replica, *inserts)
    assert (
        edits.delete_keys(
            replica, frame(spark, [(1,), (1,), (2,), (3,), (None,)], {"id": "bigint"})
        )
        == 2
    )
    apply(replica, *inserts, make_change(2, "u", 2, name="back"))
    assert names(replica) == [(2, "back")]


def test_backfill_never_overrides_cdc_changes(replica, spark):
    apply(replica, make_change(3, "d", 1))
    snapshot_df = frame(spark, [(key, "snapshot") for key in (1, 2, 3)], USERS.columns)
    replica.backfill(
        snapshot_df,
        frame(
            spark,
            [make_change(7, "u", 2, name="feed"), make_message(40, None, partition=2)],
        ),
    )
    assert names(replica) == [(2, "feed"), (3, "snapshot")]
    assert replica.start_offsets() == {USERS.topic: {0: 8, 2: 41}}


def test_merge_is_idempotent(replica, spark):
    apply(replica, *(make_change(key, "c", key, name="old") for key in (1, 2, 3)))
    changes = [
        ("u", 1, "new"),
        ("u", 2, "old"),
        ("d", 3, None),
        ("c", 4, None),
        ("d", 5, None),
    ]
    batch_df = frame(
        spark, [make_change(10 + key, op, key, name=name) for op, key, name in changes]
    )
    first, second = (
        [
            action
            for _, action in to_sorted_tuples(replica.merge(batch_df), "id", "action")
        ]
        for _ in range(2)
    )
    assert first == ["updated", "unchanged", "deleted", "inserted", "ignored"]
    assert second == ["unchanged", "unchanged", "ignored", "unchanged", "ignored"]


def test_adding_column_does_not_rewrite_existing_files(replica, spark):
    apply(replica, make_change(0, "c", 1, credit=9))
    old_segments = replica.store.snapshot().segments
    evolved_replica = Replica(
        spark,
        replica.store.path,
        USERS.with_field(Field("credit", "double", lenient=True)),
    )
    apply(
        evolved_replica,
        make_change(1, "c", 2, credit=2),
        make_change(2, "c", 3, credit="much"),
    )
    assert to_sorted_tuples(evolved_replica.read(), "id", "credit") == [
        (1, None),
        (2, 2.0),
        (3, None),
    ]
    assert set(old_segments) < set(evolved_replica.store.snapshot().segments)


def test_compaction_retains_live_rows_and_recent_delete_markers(replica):
    apply(replica, *(make_change(key, "c", key, name="old") for key in (1, 2, 3)))
    apply(
        replica,
        make_change(4, "u", 1, name="new"),
        make_change(5, "d", 2),
        make_change(6, "d", 3, sent=START + timedelta(days=9)),
    )
    report_df = compact_table(
        replica, grace_seconds=0, forget_deletes_before=START + timedelta(days=1)
    )
    sizes = to_sorted_tuples(
        report_df.filter("table_name = 'rows'"),
        "stage",
        "segments",
        "stored_rows",
        "delete_markers",
    )
    assert sizes == [("after", 1, 2, 1), ("before", 2, 6, 2)]
    apply(replica, make_change(3, "c", 3, name="replayed"))
    assert names(replica) == [(1, "new")]


def test_resync_repairs_only_mismatched_rows(replica, spark):
    apply(replica, *(make_change(key, "c", key, name="same") for key in (1, 2, 3)))
    source_df = frame(spark, [(1, "same"), (2, "Same", ""), (4, None)], USERS.columns)
    with pytest.raises(edits.VerificationError):
        edits.verify(replica, source_df)
    expected_repairs = [
        (2, "update", "name,email"),
        (3, "delete", None),
        (4, "insert", None),
    ]
    assert (
        to_sorted_tuples(edits.resync(replica, source_df)),
        to_sorted_tuples(edits.resync(replica, source_df)),
    ) == (expected_repairs, [])


def test_initial_load_rejects_null_keys(replica, tmp_path):
    with pytest.raises(ValueError, match="rows without id"):
        replica.start_from(
            add_parquet_file(tmp_path / "start", [(1,), (None,)], USERS.columns)
        )


def test_initial_load_and_backfill_reject_duplicate_keys(replica, spark, tmp_path):
    rows_with_duplicate = [(key,) for key in (*range(-70, 100), 5)]
    with pytest.raises(ValueError, match="1 rows whose id is taken"):
        replica.start_from(
            add_parquet_file(tmp_path / "repeated", rows_with_duplicate, USERS.columns)
        )
    with pytest.raises(ValueError, match="id is taken"):
        replica.backfill(
            frame(spark, rows_with_duplicate, USERS.columns), frame(spark, [])
        )
    replica.start_from(
        add_parquet_file(tmp_path / "start", [(5, "first")], USERS.columns)
    )
    with pytest.raises(ValueError, match="id is taken"):
        replica.backfill(frame(spark, [(5, "second")], USERS.columns), frame(spark, []))
    assert names(replica) == [(5, "first")]


def test_operation_sequences_over_bucketed_base(replica, monkeypatch, either_join):
    monkeypatch.setattr(layouts, "ROWS_PER_FILE", 50)
    apply(
        replica,
        *(
            message
            for message in HISTORY_MESSAGES
            if message["msg_offset"] // 1000 == 1
        ),
    )
    compact_table(replica)
    apply(
        replica,
        *(
            message
            for message in HISTORY_MESSAGES
            if message["msg_offset"] % 1000 % 5 == 0
        ),
    )
    last_steps = {
        key: len(ops) - 1 if key % 5 == 0 else 1
        for key, (_, ops) in enumerate(HISTORIES)
    }
    latest_changes = [
        (key, HISTORIES[key][1][step], step)
        for key, step in last_steps.items()
        if step < len(HISTORIES[key][1])
    ]
    assert [segment.buckets for segment in replica.store.snapshot().segments] == [
        4,
        None,
    ]
    assert names(replica) == [
        (key, f"{op}{step}") for key, op, step in latest_changes if op != "d"
    ]


def test_compaction_is_idempotent_and_expires_all_but_live_segment(
    replica, spark, tmp_path
):
    def list_segment_paths() -> set[str]:
        return {f"file:{path}" for path in tmp_path.glob("users/rows/*")}

    apply(replica, make_change(0, "c", 1))
    apply(replica, make_change(1, "u", 1))
    compact_table(Replica(spark, replica.store.path, USERS))
    compacted_snapshot = replica.store.snapshot()
    segment_paths = list_segment_paths()
    compact_table(
        Replica(spark, replica.store.path, USERS), forget_deletes_before=START
    )
    assert (replica.store.snapshot().number, list_segment_paths()) == (
        compacted_snapshot.number,
        segment_paths,
    )
    expired_paths = {
        path
        for _, path in to_sorted_tuples(
            find_expired_files(replica.store, grace_seconds=0)
        )
    }
    assert segment_paths - expired_paths == {
        *map(replica.store.locate, compacted_snapshot.segments)
    }
    assert len(expired_paths - segment_paths) == compacted_snapshot.number - 1


def test_soft_delete_retains_last_values_when_changes_arrive_out_of_order(
    spark, tmp_path
):
    table = SoftDeleteReplica(spark, str(tmp_path), USERS)
    week_later = START + timedelta(days=7)
    deletes = [
        make_change(5, "d", 1),
        make_change(6, "d", 2, sent=START - timedelta(microseconds=1)),
        make_change(7, "d", 3),
    ]
    inserts = [
        make_change(1, "c", 1, name="kept"),
        make_change(2, "c", 2),
        make_change(8, "c", 3, sent=week_later, name="back"),
    ]
    for batch in (deletes, inserts):
        table.apply(frame(spark, [*batch, make_message(9, "made-up damage")]))
    assert to_sorted_tuples(table.quarantined(), "msg_offset", "reason") == [
        (9, "bad_json")
    ]
    table.purge(timedelta(days=7))
    assert to_sorted_tuples(table.read(), "id", "name", "deleted_at") == [
        (1, "kept", START),
        (3, "back", None),
    ]

"""Test message quarantine and repair, and log splitting and compaction. The malformed messages are synthetic."""

import json
from datetime import timedelta

import pytest

from rowrelay.jobs import message_folders
from rowrelay.operators.envelope import decode_headers
from rowrelay.operators.repair import REPAIR_FLAGS
from rowrelay.plans.messages import repair_quarantined_changes
from rowrelay.sources.messages import FolderSource
from rowrelay.taxi import DATASETS, USERS
from tests import plain
from tests.comparing import assert_same_rows, to_sorted_tuples
from tests.making import START, make_change, frame, make_message, stored_rows

# Message values paired with the expected op, id and repair flags, given a message key with id 9.
REPAIRABLE = [
    (
        {"op": None, "payload": {"op": "c", "after": {"id": 1}}},
        ("c", 1, True, False, False),
    ),
    (
        {"op": "u", "before": {"extra": "-1.5e1"}, "after": {"id": "2"}},
        ("u", 2, False, True, False),
    ),
    ({"op": "d", "before": {}, "after": {"id": 3}}, ("d", 9, False, False, True)),
    (
        {"payload": {"op": "r", "after": {"id": None, "VendorID": "4"}}},
        ("r", 9, True, True, True),
    ),
]
UNREPAIRABLE = [
    None,
    '{"payload":',
    {"op": "x", "payload": {"op": "c", "after": {"id": 1}}},
    {"payload": '{"op":"c","after":{"id":1}}'},
    {"op": "c", "after": '{"id":1}'},
    *(
        {"op": "c", "after": {"id": text}}
        for text in ("1.0", "01", " 1", "+1", "1\n", "")
    ),
    {"op": "c", "after": {"id": "1", "VendorID": 1.0}},
    {"op": "c", "after": {"id": 1, "extra": "1e999"}},
    {"op": "c", "after": {"created_at": "1719792000000"}},
]


def test_repair_plan_matches_python_reference(spark, sample_folder):
    datasets_by_topic = {dataset.topic: dataset for dataset in DATASETS}
    expected = set()
    for message in stored_rows(sample_folder, "change_messages"):
        if message["topic"] in datasets_by_topic and (
            repaired := plain.repair(message, datasets_by_topic[message["topic"]])
        ):
            expected.add(
                tuple(
                    repaired[c]
                    for c in (
                        "dataset",
                        "msg_partition",
                        "msg_offset",
                        "op",
                        "id",
                        *REPAIR_FLAGS,
                    )
                )
            )
    assert expected
    assert to_sorted_tuples(repair_quarantined_changes(spark, sample_folder)) == sorted(
        expected
    )


@pytest.mark.parametrize("copies", [1, 2])
def test_split_writes_included_topics_unchanged(spark, tmp_path, either_join, copies):
    user_messages = [
        make_change(0, "c", 1),
        make_message(1, b"\xff"),
        make_message(2, None),
    ]
    messages_df = frame(
        spark,
        [
            *user_messages * copies,
            make_message(0, "{}", topic=f"{USERS.topic}_archive"),
        ],
    )
    included_tables = message_folders.parse_include_list(
        " source_db.users , ,source_db.trips", "src"
    )
    assert to_sorted_tuples(
        message_folders.split_by_table(
            messages_df, included_tables, str(tmp_path / "split")
        )
    ) == [
        (USERS.topic, "source_db.users", 3 * copies, 3, 3),
        (f"{USERS.topic}_archive", None, 1, 1, 0),
    ]
    assert [path.name for path in (tmp_path / "split").glob("*=*")] == [
        "included_table=source_db.users"
    ]
    assert_same_rows(
        FolderSource(f"{tmp_path}/split/included_table=source_db.users").read(spark),
        frame(spark, user_messages),
    )


def test_compaction_preserves_message_bytes_and_is_idempotent(spark, tmp_path):
    next_day = START + timedelta(hours=24)
    retained = [
        make_message(2, b"\xff", "a", sent=next_day),
        make_message(3, "x"),
        make_message(4, "x"),
        make_message(6, None, "b"),
    ]
    dropped = [
        make_message(1, "old", "a"),
        make_message(5, "old", "b"),
        make_message(7, None, "c", sent=START - timedelta(seconds=1)),
    ]
    log_df = frame(spark, (retained + dropped) * 2)
    for name in ("once", "twice"):
        message_folders.compact_log(log_df, str(tmp_path / name))
        log_df = FolderSource(str(tmp_path / name)).read(spark)
        assert_same_rows(log_df, frame(spark, retained))

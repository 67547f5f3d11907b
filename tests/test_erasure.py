import pytest

from rowrelay.jobs.erasure import erase_deleted_rows
from rowrelay.plans.messages import erase_deleted_users
from rowrelay.sources.messages import FolderSource
from rowrelay.taxi import USERS
from tests import plain
from tests.comparing import assert_same_rows, to_records, to_sorted_tuples
from tests.making import make_change, frame, make_message, stored_rows

ARCHIVE_TOPIC = f"{USERS.topic}_archive"
# The names and malformed payloads are synthetic test data.
ERASED_MESSAGES = [
    make_change(0, "c", 1, name="secret") | {"msg_key": b'{"id":2}'},
    make_message(1, "damaged secret", {"id": 1}),
    make_change(2, "d", 1, name="secret"),
    make_message(3, "secret", {"id": 1}, topic=ARCHIVE_TOPIC),
]
LAST_DELETE = make_change(3, "d", 1, name="secret")
RETAINED_MESSAGES = [
    make_message(4, None, {"id": 1}),
    make_message(5, "damage without a key"),
    make_change(6, "d", 2, name="back"),
    make_change(7, "c", 2, name="back") | {"msg_key": b'{"id":1}'},
    make_message(0, "another topic", {"id": 1}, topic="heartbeat.src"),
]
KEY_ONLY_DELETE = b'{"before":{"id":1},"after":null,"op":"d"}'


def test_erasure_removes_only_deleted_row_values_and_is_idempotent(spark, tmp_path):
    log_df = frame(spark, [*ERASED_MESSAGES, LAST_DELETE, *RETAINED_MESSAGES] * 2)
    for output_path in (str(tmp_path / "first"), str(tmp_path / "second")):
        assert to_sorted_tuples(
            erase_deleted_rows(log_df, USERS, [ARCHIVE_TOPIC], output_path)
        ) == [(USERS.topic, 0, 3, 1)]
        log_df = FolderSource(output_path).read(spark)
        assert_same_rows(
            log_df,
            frame(
                spark,
                [LAST_DELETE | {"msg_value": KEY_ONLY_DELETE}, *RETAINED_MESSAGES],
            ),
        )
    with pytest.raises(FileExistsError):
        erase_deleted_rows(log_df, USERS, [], str(tmp_path / "first"))
    assert sorted(path.name for path in tmp_path.iterdir()) == ["first", "second"]


def test_erasure_plan_returns_redacted_log(run_plan):
    result_df = run_plan(
        erase_deleted_users, [*ERASED_MESSAGES, LAST_DELETE, RETAINED_MESSAGES[0]]
    )
    assert to_sorted_tuples(result_df) == [
        (USERS.topic, 0, 3, len(KEY_ONLY_DELETE), 1),
        (USERS.topic, 0, 4, None, None),
    ]


def test_erasure_preserves_live_rows(spark, odd_folder, tmp_path):
    messages = stored_rows(odd_folder, "change_messages")
    assert (
        erase_deleted_rows(
            frame(spark, messages), USERS, [ARCHIVE_TOPIC], str(tmp_path / "log")
        ).count()
        > 0
    )
    redacted_messages = to_records(FolderSource(str(tmp_path / "log")).read(spark))
    assert plain.replay(redacted_messages, USERS) == plain.replay(messages, USERS)

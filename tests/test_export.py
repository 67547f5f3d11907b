from pathlib import Path

import pytest

from rowrelay.jobs import export
from rowrelay.taxi import DATASETS, TRIPS
from tests.comparing import to_sorted_tuples
from tests.making import make_change, frame, make_message

# Synthetic messages covering special characters, invalid values and malformed JSON.
MESSAGES = [
    make_change(
        0, "c", 1, name="a\tb\n\r\\N é", email="", created_at="2024-09-29T03:00:00.5Z"
    ),
    make_change(1, "u", 1, name="\0" * 256),
    make_change(2, "u", 1, email="e" * 256),
    make_change(3, "c", 2),
    make_change(4, "d", 2, name="\0"),
    make_message(5, "damage"),
    make_change(0, "r", 1, TRIPS, VendorID=-2, Airport_fee=1e-7),
]
USER_LINE = "1\ta\\tb\\n\\r\\\\N é\t\t2024-09-29 03:00:00.500000"


def read_exported_lines(folder: Path) -> list[str]:
    return [
        line
        for path in folder.rglob("part-*")
        for line in path.read_text(encoding="utf-8").splitlines()
    ]


def test_export_is_idempotent_and_writes_latest_valid_change_per_key(spark, tmp_path):
    for _ in range(2):
        result_df = export.export_load_files(
            frame(spark, MESSAGES * 2), DATASETS, str(tmp_path / "export")
        )
    assert to_sorted_tuples(
        result_df, "dataset", "msg_offset", "action", "load_line"
    ) == [
        ("trips", 0, "upsert", "\t".join(["1", "-2", *["\\N"] * 17, "1.0E-7", "\\N"])),
        ("users", 0, "upsert", USER_LINE),
        ("users", 1, "nul_character", None),
        ("users", 2, "too_long", None),
        ("users", 4, "delete", "2"),
    ]
    assert read_exported_lines(
        tmp_path / "export/lines/dataset=users/action=upsert"
    ) == [USER_LINE]
    assert read_exported_lines(
        tmp_path / "export/lines/dataset=users/action=delete"
    ) == ["2"]
    assert read_exported_lines(tmp_path / "export/columns/dataset=users") == [
        "id\tname\temail\tcreated_at"
    ]
    quarantined = to_sorted_tuples(
        spark.read.parquet(str(tmp_path / "export/quarantine")), "msg_offset", "reason"
    )
    assert quarantined == [(1, "nul_character"), (2, "too_long"), (5, "bad_json")]


def test_failed_export_leaves_no_partial_output(spark, tmp_path, monkeypatch):
    def fail(df):
        raise OSError("stopped")

    monkeypatch.setattr(export, "invalid", fail)
    with pytest.raises(OSError, match="stopped"):
        export.export_load_files(
            frame(spark, MESSAGES), DATASETS, str(tmp_path / "export")
        )
    assert list(tmp_path.iterdir()) == []

from datetime import timedelta

import pytest

from rowrelay.operators.schema_history import build_schema_history
from rowrelay.taxi import USERS
from tests.comparing import to_records
from tests.making import START, frame, make_message, to_epoch_millis

TOPIC = "schema-changes.shop"
STATEMENTS = [
    "CREATE TABLE shop.`Items` (id BIGINT NOT NULL, price DECIMAL(8, 2) DEFAULT '1,5', PRIMARY KEY (id, price));",
    "CREATE INDEX by_price ON items (price)",
    "alter table items /* , drop id */ add column checked tinyint(1),\n modify id bigint unsigned, add key (checked)",
    "CREATE TABLE IF NOT EXISTS items (other TEXT)",
    "CREATE TABLE draft LIKE items",
    "ALTER TABLE draft RENAME COLUMN price TO cost, CHANGE checked seen DATETIME, DROP COLUMN id",
    "RENAME TABLE items TO old, draft TO items",
    "DROP TABLE IF EXISTS old, never_made",
    "ALTER TABLE older_than_the_log ADD note TEXT",
    "ALTER TABLE source_db.users ADD locale VARCHAR(8), ADD visits INT UNSIGNED, DROP email",
]
ITEMS_SCHEMA = "id bigint unsigned, price decimal(8, 2), checked tinyint(1)"
DRAFT_SCHEMA = "cost decimal(8, 2), seen datetime"


@pytest.fixture(scope="module")
def versions(spark) -> dict[str, list[dict]]:
    messages = [
        make_message(
            offset,
            {"ddl": ddl, "ts_ms": to_epoch_millis(START + timedelta(days=offset))},
            topic=TOPIC,
        )
        for offset, ddl in enumerate(STATEMENTS)
    ]
    # Deliberately invalid messages, plus a DDL statement outside the schema change topic.
    invalid_messages = [
        make_message(50, '{"ddl":', topic=TOPIC),
        make_message(51, None, topic=TOPIC),
        make_message(0, {"ddl": "DROP TABLE x"}),
    ]
    history_df = build_schema_history(
        frame(spark, messages[::-1] + messages[:3] + invalid_messages), TOPIC, [USERS]
    )
    by_table = {}
    for row in to_records(history_df.orderBy("msg_offset", "step")):
        by_table.setdefault(row["table_name"].removeprefix("shop."), []).append(row)
    return by_table


def test_tracks_columns_across_alters_copies_and_renames(versions):
    def get_table_history(table: str) -> list[tuple]:
        return [(version["action"], version["columns"]) for version in versions[table]]

    created = ("create", "id bigint, price decimal(8, 2)")
    assert get_table_history("items") == [
        created,
        ("alter", ITEMS_SCHEMA),
        ("create", ITEMS_SCHEMA),
        ("drop", ""),
        ("rename", DRAFT_SCHEMA),
    ]
    assert get_table_history("draft") == [
        ("copy", ITEMS_SCHEMA),
        ("alter", DRAFT_SCHEMA),
        ("drop", ""),
    ]
    assert get_table_history("old") == [("rename", ITEMS_SCHEMA), ("drop", "")]
    assert set(versions) == {
        "items",
        "draft",
        "old",
        "never_made",
        "older_than_the_log",
        "source_db.users",
    }


def test_schema_version_is_valid_until_next_version(versions):
    days = [START + timedelta(days=offset) for offset in (4, 5, 6)]
    assert [(row["valid_from"], row["valid_to"]) for row in versions["draft"]] == [
        *zip(days, [*days[1:], None])
    ]


def test_table_predating_ddl_log_is_marked_incomplete(versions):
    assert [
        (row["columns"], row["is_complete"]) for row in versions["older_than_the_log"]
    ] == [("note text", False)]


def test_generates_migration_ddl_for_replicated_table(versions):
    clauses = [
        "ADD COLUMN locale text",
        "ADD COLUMN visits bigint",
        "DROP COLUMN email",
    ]
    migration = "; ".join(f"ALTER TABLE users {clause}" for clause in clauses)
    assert [row["target_ddl"] for row in versions["source_db.users"]] == [
        None,
        migration,
    ]


def replay_users_schema_history(spark, *entries: str | dict) -> list[dict]:
    entries = [
        {"db": "source_db", "ddl": entry} if isinstance(entry, str) else entry
        for entry in entries
    ]
    messages_df = frame(
        spark,
        [
            make_message(offset, entry, topic=TOPIC)
            for offset, entry in enumerate(entries)
        ],
    )
    history_df = build_schema_history(messages_df, TOPIC, [USERS]).filter(
        "table_name = 'source_db.users' AND action <> 'declared'"
    )
    return to_records(history_df.orderBy("msg_offset"))


def test_migrations_are_incremental_and_preserve_data(spark):
    steps = {
        "RENAME COLUMN email TO mail": ["RENAME COLUMN email TO mail"],
        "ADD COLUMN IF NOT EXISTS fee DECIMAL(10,2) AFTER id": [
            "ADD COLUMN fee decimal(10,2)"
        ],
        "ADD COLUMN IF NOT EXISTS fee INT, DROP IF EXISTS absent, ENGINE=InnoDB": [],
        "ADD visits INT NOT NULL DEFAULT 0 FIRST": ["ADD COLUMN visits integer"],
        "MODIFY COLUMN visits BIGINT": ["ALTER COLUMN visits SET DATA TYPE bigint"],
        "CHANGE `name` label TEXT AFTER mail": [
            "RENAME COLUMN name TO label",
            "ALTER COLUMN label SET DATA TYPE text",
        ],
    }
    history = replay_users_schema_history(
        spark, *(f"ALTER TABLE users {step}" for step in steps)
    )
    expected = [
        "; ".join(f"ALTER TABLE users {clause}" for clause in clauses) or None
        for clauses in steps.values()
    ]
    assert [(row["target_ddl"], row["is_complete"]) for row in history] == [
        (ddl, True) for ddl in expected
    ]
    column_names = [column.split()[0] for column in history[-1]["columns"].split(", ")]
    assert column_names == ["visits", "id", "fee", "mail", "label", "created_at"]


def test_parenthesized_column_list_adds_each_column(spark):
    statements = [
        "ADD COLUMN (a INT, b DECIMAL(8,2), KEY (a)), DROP email",
        "ADD(c BIGINT)",
    ]
    first, second = replay_users_schema_history(
        spark, *(f"ALTER TABLE users {statement}" for statement in statements)
    )
    clauses = ["ADD COLUMN a integer", "ADD COLUMN b decimal(8,2)", "DROP COLUMN email"]
    assert first["target_ddl"] == "; ".join(
        f"ALTER TABLE users {clause}" for clause in clauses
    )
    assert (second["is_complete"], second["target_ddl"]) == (
        True,
        "ALTER TABLE users ADD COLUMN c bigint",
    )


def test_same_table_name_in_another_database_does_not_affect_history(spark):
    other_db_entry = {"db": "other_db", "ddl": "ALTER TABLE users DROP COLUMN name"}
    assert (
        replay_users_schema_history(
            spark, "ALTER TABLE other_db.users DROP COLUMN email", other_db_entry
        )
        == []
    )


@pytest.mark.parametrize(
    "clause",
    [
        "ADD COLUMN (a INT, `b c` INT)",
        "ADD `two words` INT",
        "DROP absent",
        "RENAME COLUMN name TO email",
    ],
)
def test_unsupported_or_invalid_clause_stops_migration_generation(spark, clause):
    history = replay_users_schema_history(
        spark, f"ALTER TABLE users {clause}, ADD c INT", "ALTER TABLE users ADD d INT"
    )
    assert [(row["is_complete"], row["target_ddl"]) for row in history] == [
        (False, None)
    ] * 2

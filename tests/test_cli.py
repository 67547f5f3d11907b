"""End-to-end CLI tests against a deployment in a temporary directory."""

import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rowrelay.cli import main
from rowrelay.taxi import FILE_COLUMNS, RIDE_FIELDS, TRIPS, USERS
from tests.making import TYPE_NAMES, add_parquet_file, make_change, ride


@pytest.fixture
def deploy(spark, tmp_path, capsys):
    """Provide a factory that writes one dataset's config and returns a CLI runner that captures stdout."""

    def configure(dataset, tables=None, **overrides):
        columns = [
            {
                "name": field.name,
                "type": TYPE_NAMES[field.type],
                "max_length": field.max_length,
            }
            for field in dataset.fields
        ]
        settings = {
            "spark": {
                "spark.sql.session.timeZone": spark.conf.get(
                    "spark.sql.session.timeZone"
                )
            },
            "messages": {"folder": {"path": str(tmp_path / "messages")}},
            "datasets": {
                dataset.name: {
                    "topic": dataset.topic,
                    "columns": columns,
                    **(tables or {}),
                }
            },
            **{
                name: str(tmp_path / name)
                for name in ("checkpoints", "source_tables", "replicas")
            },
        }
        (tmp_path / "settings.json").write_text(json.dumps(settings | overrides))

        def run(command: str, status: int = 0) -> str:
            assert (
                main(["--config", str(tmp_path / "settings.json"), *command.split()])
                == status
            )
            return capsys.readouterr().out

        return run

    return configure


def test_users_from_insert_to_healthy_replica(deploy, tmp_path):
    run = deploy(USERS)
    assert "inserted 30 rows" in run("insert-users users --count 30")
    run("health", status=1)
    run("replicate --once")
    run("health")
    assert "deleted 28 rows" in run("delete-range users --end 29")
    run("reconcile", status=1)
    run("replicate users --once")
    run("maintain users")
    run("reconcile")
    assert run("show users").count("email29@example.com") == 2
    assert run("peek --limit 3").count(USERS.topic) == 3
    progress_rows = [
        line.replace(" ", "").split("|")
        for line in run("progress").splitlines()
        if line.startswith("|users")
    ]
    assert [(cells[2], cells[4]) for cells in progress_rows] == [
        ("1", "28"),
        ("0", "NULL"),
    ]
    run(f"leftovers users {tmp_path}/leftovers --grace-hours 0")
    assert (
        sum(
            len(path.read_text().split())
            for path in tmp_path.glob("leftovers/kind=segment/part-*")
        )
        == 2
    )
    assert "rolled back 30 keys" in run("roll-back users 2000-01-01")


def test_trips_from_published_file_to_backfilled_replica(deploy, tmp_path):
    run = deploy(TRIPS)
    rides = {field.name: [1, 2] for field in RIDE_FIELDS if field.is_numeric} | {
        "store_and_fwd_flag": ["N", "NO"]
    }
    pq.write_table(pa.table(rides), tmp_path / "green_tripdata_2024-02.parquet")
    land_output = run(
        f"land {tmp_path} {tmp_path}/landing --colour green --months 2024-01..2024-02"
    )
    assert land_output.splitlines() == [
        "green 2024-01: unavailable, 0 rows",
        "green 2024-02: written, 2 rows",
    ]
    assert "loaded=1, rejected=1" in run(f"load trips {tmp_path}/landing")
    assert "insert" in run("resync trips")
    run("snapshot trips")
    assert "records=2" in run("backfill trips")
    assert "unknown" in run(f"watch zone-revenue {tmp_path}/revenue --once")
    assert "accepted" in run(
        f"ingest {add_parquet_file(tmp_path / 'inbox', [ride(1)], FILE_COLUMNS)} {tmp_path}/rides --once"
    )


def test_seed_export_erase_and_unify_commands(deploy, tmp_path):
    run = deploy(USERS)
    seed_path = add_parquet_file(tmp_path / "rows", [(1,), (2,)], USERS.columns)
    assert "loaded" in run(f"seed users {seed_path}")
    assert run(f"seed users {seed_path}", status=1).count("|stored_key|") == 2
    add_parquet_file(
        tmp_path / "messages", [make_change(0, "u", 1), make_change(1, "d", 2)]
    )
    assert "upsert" in run(f"export {tmp_path}/export")
    assert "erased 1 rows" in run(f"erase users {tmp_path}/erased")
    pq.write_table(
        pa.table({"VendorID": [1, 2**40]}), tmp_path / "green_tripdata_2024-02.parquet"
    )
    assert "unified 1 rows and set 1 aside" in run(
        f"unify {tmp_path} {tmp_path}/unified"
    )


def test_plan_command_writes_output_and_exits_nonzero_on_failed_check(
    spark, deploy, odd_folder, tmp_path
):
    run = deploy(USERS)
    run(f"plan month_file_coverage {odd_folder} --output {tmp_path}/coverage")
    assert spark.read.parquet(f"{tmp_path}/coverage").count() == 22
    run(f"plan replication_health_check {odd_folder}", status=1)


@pytest.mark.parametrize(
    "command",
    ["show orders", "land a b --colour yellow --months 2024-00", "plan nothing here"],
)
def test_invalid_arguments_exit_with_status_2(deploy, command):
    with pytest.raises(SystemExit, match="2"):
        deploy(USERS)(command)

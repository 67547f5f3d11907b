"""Test physical plan properties that determine performance at scale but don't show up in results on small tables."""

import re
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame

from rowrelay.jobs.replica import Replica
from rowrelay.operators import changes, message_log
from rowrelay.operators.envelope import decode_change_headers, decode_changes
from rowrelay.operators.history import build_version_history
from rowrelay.plans import catalogue
from rowrelay.plans.tables import Tables
from rowrelay.storage import layouts
from rowrelay.support.scratch import stage
from rowrelay.taxi import USERS
from tests.making import add_parquet_file, make_change, frame, make_message


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_shuffle_stats(df: DataFrame) -> list[tuple[int, set[str]]]:
    """Execute the DataFrame and return the row count and column names of each shuffle."""

    def walk_shuffles(node) -> Iterator[tuple[int, set[str]]]:
        if node.nodeName() == "Exchange":
            columns = re.findall(r"(\w+)#\d+", node.output().toString())
            yield node.metrics().apply("shuffleRecordsWritten").value(), set(columns)
        if node.nodeName().endswith("QueryStage"):
            yield from walk_shuffles(node.plan())
        for child_index in range(node.children().size()):
            yield from walk_shuffles(node.children().apply(child_index))

    df.collect()
    return [*walk_shuffles(df._jdf.queryExecution().executedPlan().executedPlan())]


def assert_parses_once_in_the_jvm(df: DataFrame) -> None:
    plan = get_executed_plan(df)
    assert len(re.findall("Generate inline.*from_json", plan)) == 1
    assert not re.search("Python|Cartesian|NestedLoop", plan)


@pytest.fixture(autouse=True)
def plan_as_for_large_tables(set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.maxMetadataStringLength", "2000")


@pytest.mark.parametrize(
    "name",
    [
        "current_trips",
        "append_then_delete_trips",
        "route_delete_keys",
        "deleted_id_ranges",
        "batch_op_counts",
        "late_change_report",
        "torn_transactions",
        "replication_health_check",
        "approx_hot_ids",
    ],
)
def test_messages_are_parsed_once(spark, odd_folder, name):
    assert_parses_once_in_the_jvm(catalogue.get_plan(name)(spark, odd_folder))


def test_version_history_parses_once(spark, odd_folder):
    assert_parses_once_in_the_jvm(
        build_version_history(Tables(spark, odd_folder).changes(USERS), USERS)
    )


@pytest.mark.parametrize(
    "name", ["offset_gaps", "consumer_backlog", "hourly_backlog_history"]
)
def test_offset_reports_prune_message_value_column(spark, odd_folder, name):
    assert "msg_value" not in get_executed_plan(
        catalogue.get_plan(name)(spark, odd_folder)
    )


def test_current_trips_uses_topic_filter_pushdown_and_partial_aggregation(
    spark, odd_folder
):
    plan = get_executed_plan(catalogue.get_plan("current_trips")(spark, odd_folder))
    assert "EqualTo(topic,src.source_db.trips)" in plan
    assert "partial_max_by" in plan


@pytest.mark.parametrize(
    "name",
    [
        "route_trip_upserts",
        "trip_field_audit_trail",
        "before_image_breaks",
        "reconcile_replicas",
    ],
)
def test_codegen_methods_stay_under_jit_size_limit(spark, odd_folder, name):
    result_df = catalogue.get_plan(name)(spark, odd_folder)
    result_df.collect()
    generated_code = spark._jvm.PythonSQLUtils.explainString(
        result_df._jdf.queryExecution(), "codegen"
    )
    assert (
        max(
            int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", generated_code)
        )
        < 8000
    )


@pytest.mark.parametrize(
    "rows_per_file",
    [100, 2000, 10**6],
    ids=["many-buckets", "few-buckets", "one-bucket"],
)
def test_replica_read_does_not_shuffle_base_rows(
    spark, tmp_path, monkeypatch, rows_per_file
):
    monkeypatch.setattr(layouts, "ROWS_PER_FILE", rows_per_file)
    replica = Replica(spark, str(tmp_path / "the users' table"), USERS)
    replica.start_from(
        add_parquet_file(tmp_path / "start", zip(range(3000)), USERS.columns)
    )
    for batch in range(3):
        replica.apply(
            frame(
                spark,
                [
                    make_change(10 * batch + n, "u", 333 * n, name=str(batch))
                    for n in range(10)
                ],
            )
        )
    assert max(row_count for row_count, _ in get_shuffle_stats(replica.read())) <= 20
    assert dict(replica.read().groupBy("name").count().collect()) == {
        None: 2990,
        "2": 10,
    }
    assert spark.catalog.listTables() == []


def test_delete_keys_use_three_shuffles_without_message_values(spark, odd_folder):
    shuffles = get_shuffle_stats(
        changes.get_delete_keys(
            decode_change_headers(Tables(spark, odd_folder).messages(), [USERS])
        )
    )
    assert len(shuffles) == 3
    assert not any("msg_value" in columns for _, columns in shuffles)


def test_append_then_delete_does_not_shuffle_target_rows(spark):
    batch_df = decode_changes(
        frame(spark, [make_change(0, "d", 7), make_change(1, "u", 8)]), USERS
    )
    shuffles = get_shuffle_stats(
        changes.append_then_delete(
            frame(spark, zip(range(3000)), USERS.columns), batch_df
        )
    )
    assert max(row_count for row_count, _ in shuffles) == 2


@pytest.mark.parametrize("op", ["u", "d"])
def test_hot_key_triggers_skew_join_optimization(spark, set_conf, op):
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "2k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2k")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    messages = [make_change(n, op, 1, name=str(n)) for n in range(6000)] + [
        make_change(-n, "ud"[n % 2], n) for n in range(2, 50)
    ]
    batch_df = decode_changes(frame(spark, messages), USERS)
    target_df = frame(spark, [(3,)], USERS.columns)
    result_df = (
        changes.get_delete_keys(batch_df)
        if op == "d"
        else changes.append_then_delete(target_df, batch_df)
    )
    assert "skew=true" in get_executed_plan(result_df)


def test_offset_gaps_shuffle_only_bitmap_words_and_gap_boundaries(
    spark, set_conf, monkeypatch
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "10m")
    shuffles = []
    monkeypatch.setattr(
        message_log,
        "stage",
        lambda df, label: shuffles.extend(get_shuffle_stats(df)) or stage(df, label),
    )
    shuffles += get_shuffle_stats(
        message_log.offset_gaps(
            frame(spark, [make_message(n, None) for n in range(6400) if n != 700])
        )
    )
    assert max(row_count for row_count, _ in shuffles) < 150

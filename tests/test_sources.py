"""Tests for configuration, Kafka options and checkpoint logs. All hosts and passwords are dummy values."""

import json
from pathlib import Path

import pytest

from rowrelay.config import load_config, parse_config
from rowrelay.datasets import Dataset, Field, build_datasets, to_sql_type
from rowrelay.plans.tables import DECLARATION_COLUMNS, Tables
from rowrelay.sources.checkpoint_logs import read_log_files
from rowrelay.sources.messages import KafkaSource, from_kafka_records
from rowrelay.taxi import DATASETS
from tests.comparing import assert_same_rows
from tests.making import make_change, frame

SETTINGS = {
    "messages": {"folder": {"path": "messages"}},
    "checkpoints": "checkpoints",
    "source_tables": "sources",
    "replicas": "replicas",
    "datasets": {
        "items": {
            "topic": "shop.items",
            "columns": [{"name": "id", "type": "IntegerType"}],
        }
    },
}


def test_example_config_declares_taxi_datasets(monkeypatch):
    for name in (
        "SOURCE_DB_USER",
        "SOURCE_DB_PASSWORD",
        "TARGET_DB_USER",
        "TARGET_DB_PASSWORD",
    ):
        monkeypatch.setenv(name, f"made-up-{name.lower()}")
    config = load_config(Path(__file__).parents[1] / "config" / "taxi.yml")
    assert tuple(config.datasets.values()) == DATASETS
    assert (
        config.databases["target"].properties()["password"]
        == "made-up-target_db_password"
    )
    assert "db_password" not in repr(config)


@pytest.mark.parametrize(
    ("changed", "complaint"),
    [
        ({"trigger": 3}, "unknown settings in the configuration: trigger"),
        ({"messages": {}}, "exactly one of"),
        ({"messages": {"broker": {}}}, "incomplete settings in broker"),
        ({"replicas": "${ROWRELAY_NOT_SET}"}, "ROWRELAY_NOT_SET is not set"),
        ({"datasets": {}}, "no datasets"),
        (
            {
                "datasets": {
                    "items": {"topic": "t", "columns": [{"name": "id", "type": "Int"}]}
                }
            },
            "unknown type name",
        ),
        (
            {"datasets": {"items": {"topic": "t", "columns": []}}},
            "needs an integer field 'id'",
        ),
        ({"datasets": {"items": {"target_table": "items"}}}, "no target database"),
    ],
)
def test_rejects_invalid_config(changed, complaint):
    with pytest.raises(ValueError, match=complaint):
        parse_config(SETTINGS | changed)


def test_maps_type_names_to_sql_and_rejects_duplicate_fields():
    assert [to_sql_type(name) for name in ("FloatType", "DecimalType(10, 2)")] == [
        "float",
        "decimal(10,2)",
    ]
    with pytest.raises(ValueError, match="twice"):
        Dataset("items", "shop.items", (Field("id", "int"), Field("ID", "int")))


def test_builds_datasets_from_declaration_table(spark, sample_folder):
    datasets = Tables(spark, sample_folder).declared()
    assert {d.name: set(d.fields) for d in datasets.values()} == {
        d.name: set(d.fields) for d in DATASETS
    }
    with pytest.raises(ValueError, match="unknown type name 'UuidType'"):
        build_datasets(
            frame(
                spark,
                [("items", "shop.items", 1, "id", "UuidType")],
                DECLARATION_COLUMNS,
            )
        )


def test_kafka_stream_options():
    source = KafkaSource(
        "broker.example:9092",
        max_offsets=2000,
        min_partitions=8,
        options={"groupIdPrefix": "x"},
    )
    assert source.stream_options(["a", "b"], {"a": {}}) == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "groupIdPrefix": "x",
        "subscribe": "a,b",
        "minPartitions": "8",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "2000",
    }
    assert json.loads(
        source.stream_options(["a"], {"a": {0: 17}})["startingOffsets"]
    ) == {"a": {"0": 17}}
    partial_offset_options = source.stream_options(
        ["a", "b"], {"a": {1: 17}}, {"a": 3, "b": 1}
    )
    assert json.loads(partial_offset_options["startingOffsets"]) == {
        "a": {"0": -2, "1": 17, "2": -2},
        "b": {"0": -2},
    }


def test_kafka_records_map_to_message_schema(spark):
    kafka_columns = (
        "key",
        "value",
        "topic",
        "partition",
        "offset",
        "timestamp",
        "timestampType",
    )
    messages_df = frame(spark, [make_change(7, "c", 1, partition=3)])
    assert_same_rows(
        from_kafka_records(
            messages_df.toDF(*kafka_columns).select(*reversed(kafka_columns))
        ),
        messages_df,
    )

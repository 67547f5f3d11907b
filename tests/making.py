"""Test data builders. All rows, names and addresses here and in the tests are synthetic."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rowrelay.datasets import Dataset, to_sql_type
from rowrelay.operators.envelope import MESSAGE_COLUMNS
from rowrelay.taxi import DROPOFF_COLUMN, PICKUP_COLUMN, USERS

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
START = datetime(2024, 7, 1, tzinfo=UTC)
TYPE_NAMES = {
    to_sql_type(f"{name}Type"): f"{name}Type"
    for name in ("Long", "Integer", "Double", "String", "Timestamp")
}

_ARROW_TYPES = {
    "binary": pa.binary(),
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def to_epoch_millis(timestamp: datetime) -> int:
    return (timestamp - EPOCH) // timedelta(milliseconds=1)


def hours_after_start(hours: int) -> datetime:
    return START + timedelta(hours=hours)


def make_message(
    offset: int,
    value,
    key=None,
    topic: str = USERS.topic,
    partition: int = 0,
    sent: datetime = START,
) -> dict:
    """Build a broker record. Key and value may be bytes, a string, a dict (serialized as JSON), or None."""

    def to_bytes(payload) -> bytes | None:
        payload = (
            json.dumps(payload, separators=(",", ":"))
            if isinstance(payload, dict)
            else payload
        )
        return payload.encode() if isinstance(payload, str) else payload

    return dict(
        zip(
            MESSAGE_COLUMNS,
            (to_bytes(key), to_bytes(value), topic, partition, offset, sent, 0),
        )
    )


def make_change(
    offset: int,
    op: str,
    key: int,
    dataset: Dataset = USERS,
    partition: int = 0,
    sent: datetime = START,
    **fields,
) -> dict:
    """Build a well-formed CDC record whose row image has the given key and fields."""
    envelope = {
        "before" if op == "d" else "after": {"id": key, **fields},
        "op": op,
        "ts_ms": to_epoch_millis(sent),
    }
    return make_message(offset, envelope, {"id": key}, dataset.topic, partition, sent)


def update(
    offset: int,
    key: int,
    before: dict,
    after: dict,
    dataset: Dataset = USERS,
    sent: datetime = START,
) -> dict:
    envelope = {
        "before": {"id": key, **before},
        "after": {"id": key, **after},
        "op": "u",
    }
    return make_message(offset, envelope, {"id": key}, dataset.topic, sent=sent)


def with_source_metadata(record: dict, **source) -> dict:
    """Return a copy of a CDC record with its ``source`` metadata set to the given fields."""
    return record | {
        "msg_value": json.dumps(
            json.loads(record["msg_value"]) | {"source": source}
        ).encode()
    }


def make_checkpoint_files(
    batch_id: int,
    end_offset: int,
    started_at: datetime = START,
    committed: datetime | None = None,
    dataset: Dataset = USERS,
) -> list[tuple]:
    """Build the checkpoint files for a micro-batch that read partition 0 up to ``end_offset``."""
    offset_log = f'v1\n{{"batchTimestampMs":{to_epoch_millis(started_at)}}}\n{json.dumps({dataset.topic: {"0": end_offset}})}'
    commit_files = (
        [(f"{dataset.name}/commits/{batch_id}", "v1\n{}", committed)]
        if committed
        else []
    )
    return [
        (f"{dataset.name}/offsets/{batch_id}", offset_log, started_at),
        *commit_files,
    ]


def ride(
    row_no: int, file_name: str = "yellow_tripdata_2024-02.parquet", **values
) -> dict:
    pickup = datetime(2024, 2, 10, 12, tzinfo=UTC)
    defaults = {
        PICKUP_COLUMN: pickup,
        DROPOFF_COLUMN: pickup + timedelta(minutes=9),
        "store_and_fwd_flag": "N",
        "fare_amount": 9.5,
    }
    return {"row_no": row_no, "file_name": file_name, **defaults, **values}


def to_arrow_table(rows: Iterable[dict | tuple], columns: dict[str, str]) -> pa.Table:
    """Convert rows to an Arrow table, using null for missing dict keys and omitted trailing tuple values."""
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: _ARROW_TYPES[sql_type] for name, sql_type in columns.items()}),
    )


def frame(
    spark: SparkSession,
    rows: Iterable[dict | tuple],
    columns: dict[str, str] = MESSAGE_COLUMNS,
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows, columns))


def add_parquet_file(
    folder: Path,
    rows: Iterable[dict | tuple],
    columns: dict[str, str] = MESSAGE_COLUMNS,
) -> str:
    """Add a Parquet file that a stream reads after the existing files, and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    file_index = len(list(folder.iterdir()))
    path = folder / f"part-{file_index:03d}.parquet"
    pq.write_table(to_arrow_table(rows, columns), path)
    os.utime(path, (START.timestamp() + file_index,) * 2)
    return str(folder)


def stored_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()

"""Generators for small input tables with many edge cases. All data, valid or corrupt, is synthetic.

IDs and offsets include negative values, very large values and values that span window bucket boundaries. One hot
user key has a third of the changes. Timestamps tie, arrive out of order and fall exactly on the plans' cutoffs.
"""

from __future__ import annotations

import json
import math
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from rowrelay.datasets import Dataset, Field
from rowrelay.operators.envelope import MESSAGE_COLUMNS
from rowrelay.plans.tables import DECLARATION_COLUMNS
from rowrelay.sources.checkpoint_logs import LOG_FILE_COLUMNS
from rowrelay.taxi import DATASETS, FILE_COLUMNS, RIDE_COLUMNS, TRIPS, USERS
from tests.making import (
    START,
    TYPE_NAMES,
    to_arrow_table,
    make_message,
    to_epoch_millis,
)

_IDS = (
    -(2**40),
    -17,
    -1,
    0,
    *range(1, 13),
    *range(16381, 16388),
    99_999,
    100_000,
    2**38 - 1,
    2**38,
    2**53 + 1,
)
_NEVER_DELETED_IDS = (9, 10, 11, 100_000)
_NAMES = (None, "", " Ola ", "ola", "Zoe\u0308", "Zo\u00eb", 'a "b"\n\tc\\', "😀" * 255)
_EMAILS = (
    None,
    "",
    " ",
    " A@x.example",
    "a@X.example ",
    "É@x.example",
    *(f"{n}@x.example" for n in range(150)),
)
_VALUES_BY_TYPE = {
    "int": (None, 1, 2, 77, -1),
    "double": (None, 0.0, 1.0, 2.675, -2.675, 0.125, 18.3, 18.299999237060547, 1e7),
    "timestamp": (
        None,
        datetime(1969, 12, 31, 23, 59, 59, 999_000, UTC),
        datetime(2024, 1, 31, 23, 59, 59, 999_999, UTC),
        datetime(2024, 2, 1, tzinfo=UTC),
        datetime(2024, 2, 29, 12, 0, 0, 1, UTC),
    ),
}
_FILE_NAMES = (
    "yellow_tripdata_2024-01.parquet",
    "yellow_tripdata_2024-02.parquet",
    "green_tripdata_2024-02.parquet",
    "Yellow_tripdata_2024-02.parquet",
    "yellow_tripdata_2024-13.parquet",
    "yellow_tripdata_2024-02.parquet\n",
)


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    rng = Random(seed)
    messages = [m for dataset in DATASETS for m in _generate_messages(rng, dataset)]
    messages += [{**m, "topic": f"{USERS.topic}_archive"} for m in messages[:20]]
    messages += [
        make_message(offset, b"\xff" if offset else "{}", topic="heartbeat.src")
        for offset in (0, 1, 5)
    ]
    messages += rng.sample(messages, 60)
    rng.shuffle(messages)
    tables = {
        "change_messages": messages,
        "checkpoint_files": _generate_checkpoint_files(rng, messages),
    }
    for dataset in DATASETS:
        source_rows = [_generate_row(rng, dataset, key) for key in _IDS]
        target_rows = [
            _mutate_row(rng, dataset, row) if rng.random() < 0.4 else row
            for row in source_rows
        ]
        tables[f"source_{dataset.name}"] = rng.sample(source_rows, 24)
        tables[f"target_{dataset.name}"] = rng.sample(target_rows, 17)
    tables["source_trips"] += [
        {**tables["source_trips"][n % 2], "id": 500 + n} for n in range(5)
    ]
    tables["trip_files"] = _generate_trip_file_rows(rng, tables["source_trips"])
    return write_tables(folder, tables)


def write_empty_tables(folder: Path) -> str:
    return write_tables(folder, {})


def write_tables(folder: Path, tables: dict[str, list]) -> str:
    declarations = [
        (
            dataset.name,
            dataset.topic,
            ordinal,
            field.name,
            TYPE_NAMES[field.type],
            field.max_length,
        )
        for dataset in DATASETS
        for ordinal, field in enumerate(reversed(dataset.fields), start=1)
    ]
    schemas = {
        "change_messages": MESSAGE_COLUMNS,
        "checkpoint_files": LOG_FILE_COLUMNS,
        "dataset_columns": DECLARATION_COLUMNS,
        "trip_files": FILE_COLUMNS,
        **{
            f"{side}_{dataset.name}": dataset.columns
            for side in ("source", "target")
            for dataset in DATASETS
        },
    }
    for name, columns in schemas.items():
        rows = declarations if name == "dataset_columns" else tables.get(name, [])
        pq.write_table(to_arrow_table(rows, columns), folder / f"{name}.parquet")
    return str(folder)


def _generate_field_value(rng: Random, field: Field):
    values_by_column = {
        "name": _NAMES,
        "email": _EMAILS,
        "store_and_fwd_flag": (None, "", "N", "Y", "😀"),
    }
    return rng.choice(values_by_column.get(field.column) or _VALUES_BY_TYPE[field.type])


def _generate_row(rng: Random, dataset: Dataset, key: int) -> dict:
    return {
        "id": key,
        **{
            field.column: _generate_field_value(rng, field)
            for field in dataset.value_fields
        },
    }


def _mutate_row(rng: Random, dataset: Dataset, row: dict) -> dict:
    field = rng.choice(dataset.value_fields)
    return {**row, field.column: _generate_field_value(rng, field)}


def _generate_transaction(rng: Random, dataset: Dataset) -> list[tuple[str, int, int]]:
    """Return an ``(op, id, seq)`` tuple for each change in a random transaction."""
    draw = rng.random()
    id_index = rng.randrange(len(_IDS))
    if draw < 0.06:
        return [
            ("d", key, seq)
            for seq, key in enumerate(_IDS[id_index : id_index + 6])
            if key not in _NEVER_DELETED_IDS
        ]
    if draw < 0.2:
        return [("d", rng.choice(_IDS[:8]), 2), ("c", rng.choice(_IDS[:8]), 2)]
    key = 1 if dataset is USERS and draw < 0.7 else _IDS[id_index]
    return [(rng.choice("rcuuuu" if key in _NEVER_DELETED_IDS else "rcuuud"), key, 0)]


def _generate_messages(rng: Random, dataset: Dataset) -> list[dict]:
    rows_by_key = {}
    messages = []
    offsets = [16_370, 0, 2**33]

    def append_message(
        value: bytes | None, key, partition: int, sent_at: datetime
    ) -> None:
        messages.append(
            make_message(
                offsets[partition], value, key, dataset.topic, partition, sent_at
            )
        )
        offsets[partition] += rng.choice((1,) * 12 + (3, 20_000))

    for tx in range(180):
        sent_at = START + timedelta(
            days=tx // 7, minutes=rng.choice((0, 0, 10, 30, 60, 61, -200))
        )
        for op, key, seq in _generate_transaction(rng, dataset):
            previous_row = rows_by_key.get(key) or _generate_row(rng, dataset, key)
            rows_by_key[key] = _mutate_row(rng, dataset, previous_row)
            source = {
                "ts_ms": to_epoch_millis(sent_at) - rng.choice((0, 7, 90_000, -5)),
                "tx": tx * 1000,
                "seq": seq,
            }
            envelope = {
                "before": (
                    _generate_row_image(rng, dataset, previous_row)
                    if op == "d" or op == "u" and tx % 9
                    else None
                ),
                "after": (
                    None
                    if op == "d"
                    else _generate_row_image(rng, dataset, rows_by_key[key])
                ),
                "source": rng.choice(
                    [source] * 8
                    + [None, {name: str(number) for name, number in source.items()}]
                ),
                "op": op,
                "ts_ms": to_epoch_millis(sent_at),
            }
            partition = key % 3 if rng.random() < 0.9 else 2
            message_key = rng.choice(
                [{"id": key}] * 15
                + [None, {"id": key + 1}, {"id": "7"}, f'{{ "id" : {key} }}']
            )
            for _ in range(rng.choice((1,) * 9 + (2,))):
                append_message(
                    _serialize_with_random_corruption(rng, envelope),
                    message_key,
                    partition,
                    sent_at,
                )
            for _ in range(rng.choice((0, 1, 1, 2)) if op == "d" else 0):
                append_message(
                    None,
                    message_key,
                    partition,
                    sent_at + timedelta(seconds=rng.choice((0, 600, 601, -600, -601))),
                )
    return messages


def _generate_row_image(rng: Random, dataset: Dataset, row: dict) -> dict:
    def to_json_value(value):
        if not isinstance(value, datetime):
            return value
        iso_with_offset = value.astimezone(
            timezone(timedelta(hours=5, minutes=45))
        ).isoformat()
        return rng.choice(
            (
                value.isoformat().replace("+00:00", "Z"),
                iso_with_offset,
                to_epoch_millis(value),
            )
        )

    image = {
        field.name: to_json_value(row[field.column])
        for field in dataset.fields
        if rng.random() > 0.01
    }
    overrides = [
        {"zone_fee": 1.5},
        {"zone_fee": "1.5"},
        {"locale": None},
        {"ID": {"op": "d"}},
        {"name": "n" * 256},
    ]
    overrides += [
        {"store_and_fwd_flag": "Y "},
        {"created_at": "2023-02-29T00:00:00Z"},
        {"id": str(row["id"])},
    ]
    return image | rng.choice(overrides) if rng.random() < 0.15 else image


def _serialize_with_random_corruption(rng: Random, envelope: dict) -> bytes:
    payload = json.dumps(
        envelope, ensure_ascii=rng.random() < 0.5, sort_keys=rng.random() < 0.2
    ).encode()
    corrupt_payloads = (
        payload[:-9],
        payload + b"}",
        b"\xc3" + payload,
        b"",
        b'{"payload":%s}' % payload,
        payload.replace(b"op", b"Op"),
    )
    return rng.choice(corrupt_payloads) if rng.random() < 0.07 else payload


def _generate_checkpoint_files(rng: Random, messages: list[dict]) -> list[tuple]:
    files = []
    for stream, dataset, partitions in (
        ("users", USERS, (0, 1)),
        ("trips", TRIPS, (0,)),
        ("Trips", TRIPS, (0, 1, 2)),
    ):
        files += [
            (f"{stream}/{name}", "v1", START)
            for name in ("metadata", "offsets/.9.tmp", "commits/09")
        ]
        for batch_id in range(5, 22):
            started_at = START + timedelta(days=batch_id)
            consumed = [
                m
                for m in messages
                if m["topic"] == dataset.topic and m["msg_timestamp"] < started_at
            ]
            batch_partitions = [
                partition for partition in partitions if rng.random() < 0.9
            ] or partitions
            end_offsets = {
                p: max(
                    (m["msg_offset"] + 1 for m in consumed if m["msg_partition"] == p),
                    default=0,
                )
                for p in batch_partitions
            }
            offset_log = f'v1\n{{"batchTimestampMs":{to_epoch_millis(started_at)}}}\n{json.dumps({dataset.topic: end_offsets})}'
            committed_at = started_at + timedelta(
                microseconds=rng.choice((900_500, 2_000_000, 3_500_999, 10**11))
            )
            for log_type, content, modified_at in (
                ("offsets", offset_log, started_at),
                ("commits", "v1\n{}", committed_at),
            ):
                content = rng.choice([content] * 16 + [None, "", content[:-3]])
                if content is not None:
                    files.append(
                        (f"{stream}/{log_type}/{batch_id}", content, modified_at)
                    )
    return files


def _generate_trip_file_rows(rng: Random, source_trips: list[dict]) -> list[dict]:
    overrides = [{}] * 6 + [
        {"fare_amount": math.nan},
        {"extra": -math.inf},
        {"store_and_fwd_flag": "NO"},
    ]
    rides = [
        rng.choice([*source_trips, _generate_row(rng, TRIPS, 0)])
        | rng.choice(overrides)
        for _ in range(150)
    ]
    return [
        {
            "row_no": row_no,
            "file_name": rng.choice(_FILE_NAMES),
            **{name: ride[name] for name in RIDE_COLUMNS},
        }
        for row_no, ride in zip(
            rng.sample([*range(-40_000, 40_000, 500), 2**38, 2**45], len(rides)), rides
        )
    ]

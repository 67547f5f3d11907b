"""Pure-Python, row-at-a-time reference implementation of the CDC message rules, used to verify the Spark code."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterable
from datetime import datetime, timedelta

from rowrelay.datasets import Dataset
from tests.making import EPOCH

_INVALID_VALUE = object()
_TIMESTAMP_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)", re.ASCII
)


def decode(message: dict, dataset: Dataset) -> dict:
    """Return the message with all decoded columns added."""
    envelope = _parse_json_object(message["msg_value"])
    payload = envelope or {}
    images = {
        name: _parse_row_image(payload.get(name), dataset)
        for name in ("before", "after")
    }
    op = _parse_value(payload.get("op"), "string")
    has_invalid_field = any(
        _INVALID_VALUE in image.values() for image in images.values() if image
    )
    for image in filter(None, images.values()):
        image.update(
            {name: None for name, value in image.items() if value is _INVALID_VALUE}
        )
    key_image = images["before" if op == "d" else "after"]
    key = key_image and key_image[dataset.key]
    error_conditions = {
        "null_value": message["msg_value"] is None,
        "bad_json": envelope is None,
        "unknown_op": op not in ("r", "c", "u", "d"),
        "missing_image": key_image is None,
        "null_key": key is None,
        "bad_field": has_invalid_field,
    }
    source = payload["source"] if isinstance(payload.get("source"), dict) else {}
    return {
        **message,
        **images,
        "dataset": dataset.name,
        "reason": next(
            (reason for reason, failed in error_conditions.items() if failed), None
        ),
        "op": op,
        "id": key,
        "capture_ms": _parse_header_number(payload.get("ts_ms")),
        "source_ms": _parse_header_number(source.get("ts_ms")),
        "tx": _parse_header_number(source.get("tx")),
        "seq": _parse_header_number(source.get("seq")),
    }


def get_valid_changes(messages: Iterable[dict], dataset: Dataset) -> list[dict]:
    """Return the dataset's valid changes, deduplicated and sorted by partition and offset."""
    messages_by_position = {
        (m["msg_partition"], m["msg_offset"]): m
        for m in messages
        if m["topic"] == dataset.topic
    }
    decoded = (
        decode(messages_by_position[position], dataset)
        for position in sorted(messages_by_position)
    )
    return [change for change in decoded if change["reason"] is None]


def replay(messages: Iterable[dict], dataset: Dataset) -> dict[int, dict]:
    """Apply the valid changes in log order and return the resulting rows by ID."""
    table = {}
    for change in get_valid_changes(messages, dataset):
        if change["op"] == "d":
            table.pop(change["id"], None)
        else:
            table[change["id"]] = change["after"]
    return table


def repair(message: dict, dataset: Dataset) -> dict | None:
    """Repair and decode an invalid message, with a flag for each of the three repairs. Return None if not repaired."""
    envelope = _parse_json_object(message["msg_value"])
    if envelope is None or decode(message, dataset)["reason"] is None:
        return None
    unwrapped = envelope.get("op") is None and isinstance(envelope.get("payload"), dict)
    envelope = envelope["payload"] if unwrapped else envelope
    quoted_fields = [
        (image, field.name)
        for image in (envelope.get("before"), envelope.get("after"))
        for field in dataset.fields
        if field.is_numeric
        and isinstance(image, dict)
        and _is_numeric_string(image.get(field.name))
    ]
    for image, name in quoted_fields:
        image[name] = json.loads(image[name])
    image = envelope.get("before" if envelope.get("op") == "d" else "after")
    key = _parse_value(
        (_parse_json_object(message["msg_key"]) or {}).get("id"), "bigint"
    )
    id_from_key = (
        isinstance(image, dict) and image.get("id") is None and isinstance(key, int)
    )
    if id_from_key:
        image["id"] = key
    repaired = decode({**message, "msg_value": json.dumps(envelope).encode()}, dataset)
    flags = {
        "unwrapped": unwrapped,
        "unquoted": bool(quoted_fields),
        "id_from_key": id_from_key,
    }
    return None if repaired["reason"] else repaired | flags


def least_connected(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components: dict[int, set[int]] = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def _parse_json_object(raw: bytes | None) -> dict | None:
    try:
        # NaN and Infinity are not valid JSON; parse_constant=int makes them raise ValueError.
        parsed = json.loads((raw or b"").decode(), parse_constant=int)
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def _is_numeric_string(value) -> bool:
    return isinstance(value, str) and bool(
        re.fullmatch(r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?", value, re.ASCII)
    )


def _parse_row_image(raw_image, dataset: Dataset) -> dict | None:
    if not isinstance(raw_image, dict):
        return None
    return {
        field.column: _parse_value(raw_image.get(field.name), field.type)
        for field in dataset.fields
    }


def _parse_value(value, sql_type: str):
    if value is None:
        return None
    if sql_type == "string":
        return (
            value
            if isinstance(value, str)
            else json.dumps(value, separators=(",", ":"), ensure_ascii=False)
        )
    if sql_type == "double":
        return (
            float(value)
            if type(value) in (int, float) and math.isfinite(value)
            else _INVALID_VALUE
        )
    if sql_type == "timestamp":
        return _parse_timestamp(value)
    limit = 2**31 if sql_type == "int" else 2**63
    return value if type(value) is int and -limit <= value < limit else _INVALID_VALUE


def _parse_timestamp(value):
    try:
        if type(value) is int:
            return EPOCH + timedelta(milliseconds=value)
        return (
            datetime.fromisoformat(value)
            if isinstance(value, str) and _TIMESTAMP_PATTERN.fullmatch(value)
            else _INVALID_VALUE
        )
    except (ValueError, OverflowError):
        return _INVALID_VALUE


def _parse_header_number(value) -> int | None:
    number = _parse_value(
        (
            int(value)
            if isinstance(value, str) and re.fullmatch("[0-9]+", value)
            else value
        ),
        "bigint",
    )
    return None if number is _INVALID_VALUE else number

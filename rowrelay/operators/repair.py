"""Repair invalid messages that have known, safely recoverable errors.

The envelope and its before and after images are parsed into maps from field name to raw JSON, edited, and
serialized again, which preserves all fields that no repair modifies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from rowrelay.datasets import Dataset
from rowrelay.functions.strict_json import json_object_to_map, map_to_json_object
from rowrelay.operators.envelope import (
    MESSAGE_COLUMNS,
    case_by_topic,
    decode_change_headers,
    key_id,
)
from rowrelay.support.frames import enable_shuffle_reuse

REPAIR_FLAGS = ("unwrapped", "unquoted", "id_from_key")

_IMAGES = ("before", "after")
_QUOTED_NUMBER_PATTERN = r'^"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?"\z'


def repair_messages(rejected: DataFrame, datasets: Sequence[Dataset]) -> DataFrame:
    """Repair rejected messages and return those that become valid changes, decoded and with a flag per repair.

    ``unwrapped``    the envelope was nested in ``payload``, as produced by converters that embed a schema
    ``unquoted``     a numeric field was encoded as a string
    ``id_from_key``  the image's primary key was missing and was filled from the message key
    """
    messages = rejected.filter("reason NOT IN ('null_value', 'bad_json')").select(
        *MESSAGE_COLUMNS
    )
    messages = _fill_missing_key(
        _unquote_numbers(_parse_images(_unwrap_payload(messages)), datasets), datasets
    )
    repaired = messages.withColumn("msg_value", _serialize_envelope()).select(
        *MESSAGE_COLUMNS, *REPAIR_FLAGS
    )
    return decode_change_headers(
        enable_shuffle_reuse(repaired).filter(" OR ".join(REPAIR_FLAGS)), datasets
    )


def _unwrap_payload(messages: DataFrame) -> DataFrame:
    is_wrapped = (
        "(coalesce(sent.op, 'null') = 'null' AND startswith(sent.payload, '{')) IS TRUE"
    )
    return (
        messages.withColumn(
            "sent", expr(json_object_to_map("CAST(msg_value AS STRING)"))
        )
        .withColumn("unwrapped", expr(is_wrapped))
        .withColumn(
            "envelope",
            expr(f"IF(unwrapped, {json_object_to_map('sent.payload')}, sent)"),
        )
    )


def _parse_images(messages: DataFrame) -> DataFrame:
    def parse_image(image: str) -> Column:
        return when(
            col("envelope")[image].startswith("{"),
            expr(json_object_to_map(f"envelope.{image}")),
        )

    return messages.withColumns({image: parse_image(image) for image in _IMAGES})


def _unquote_numbers(messages: DataFrame, datasets: Sequence[Dataset]) -> DataFrame:
    numeric_fields_sql = case_by_topic(
        datasets,
        lambda d: f"array({', '.join(repr(f.name) for f in d.fields if f.is_numeric)})",
    )
    is_quoted = f"array_contains({numeric_fields_sql}, name) AND json RLIKE r'{_QUOTED_NUMBER_PATTERN}'"
    has_quoted_number = " OR ".join(
        f"(size(map_filter({image}, (name, json) -> {is_quoted})) > 0) IS TRUE"
        for image in _IMAGES
    )
    unquote_sql = f"""(name, json) -> IF({is_quoted}, btrim(json, '"'), json)"""
    images = {
        image: expr(f"transform_values({image}, {unquote_sql})") for image in _IMAGES
    }
    return messages.withColumns({"unquoted": expr(has_quoted_number), **images})


def _fill_missing_key(messages: DataFrame, datasets: Sequence[Dataset]) -> DataFrame:
    key_field_sql = case_by_topic(
        datasets, lambda dataset: repr(dataset.key_field.name)
    )
    is_delete = """envelope.op <=> '"d"'"""
    is_key_missing = (
        f"coalesce(IF({is_delete}, before, after)[{key_field_sql}], 'null') = 'null'"
    )

    def fill_image_key(image: str, requires_key: str) -> Column:
        key_map_sql = f"map({key_field_sql}, CAST(key_id AS STRING))"
        merged_sql = f"map_zip_with({image}, {key_map_sql}, (name, own, given) -> coalesce(given, own))"
        return expr(f"IF(id_from_key AND {requires_key}, {merged_sql}, {image})")

    return (
        messages.withColumn("key_id", key_id(datasets))
        .withColumn("id_from_key", expr(f"key_id IS NOT NULL AND {is_key_missing}"))
        .withColumns(
            {
                "before": fill_image_key("before", is_delete),
                "after": fill_image_key("after", f"NOT {is_delete}"),
            }
        )
    )


def _serialize_envelope() -> Column:
    image_cases = " ".join(
        f"WHEN '{image}' THEN {map_to_json_object(image)}" for image in _IMAGES
    )
    envelope_sql = f"transform_values(envelope, (member, json) -> coalesce(CASE member {image_cases} END, json))"
    return expr(map_to_json_object(envelope_sql)).cast("binary")

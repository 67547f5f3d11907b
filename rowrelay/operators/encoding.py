"""Encode changes as messages that `rowrelay.operators.envelope` can decode losslessly."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, struct, to_json, unix_millis

from rowrelay.datasets import Dataset
from rowrelay.operators.envelope import message_key_sql
from rowrelay.operators.ordered import number_order, with_rank

DEFAULT_PARTITIONS = 8

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
}
_TIMESTAMP_TYPE_CREATE_TIME = 0


def with_positions(
    changes: DataFrame, start_offsets: Mapping[int, int], num_partitions: int
) -> DataFrame:
    """Assign ``msg_partition`` and ``msg_offset`` to changes with unique ids, as a broker would.

    The partition depends only on the id, so all changes to a row stay in order. Each partition's offsets are
    contiguous and begin at its entry in ``start_offsets``, or at 0 if it has none.
    """
    partitioned = changes.withColumn(
        "msg_partition", expr(f"CAST(pmod(xxhash64(id), {num_partitions}) AS INT)")
    )
    start_offsets_sql = ", ".join(
        f"{start_offsets.get(partition, 0)}L" for partition in range(num_partitions)
    )
    ranked = with_rank(partitioned, number_order("id", "msg_partition"), "msg_offset")
    return ranked.withColumn(
        "msg_offset", expr(f"array({start_offsets_sql})[msg_partition] + msg_offset")
    )


def with_message(changes: DataFrame, dataset: Dataset, sent_at: datetime) -> DataFrame:
    """Add the message key, value, topic and timestamp to each ``id, op, before, after`` row."""
    timestamp = lit(sent_at)
    images = [
        expr(_declared_image_sql(image, dataset)) for image in ("before", "after")
    ]
    envelope = struct(*images, "op", unix_millis(timestamp).alias("ts_ms"))
    return changes.withColumns(
        {
            "msg_key": expr(message_key_sql(dataset)).cast("binary"),
            "msg_value": to_json(envelope, _JSON_OPTIONS).cast("binary"),
            "topic": lit(dataset.topic),
            "msg_timestamp": timestamp,
            "timestamp_type": lit(_TIMESTAMP_TYPE_CREATE_TIME),
        }
    )


def _declared_image_sql(image: str, dataset: Dataset) -> str:
    fields_sql = ", ".join(
        f"'{field.name}', {image}.`{field.column}`" for field in dataset.fields
    )
    return f"IF({image} IS NULL, NULL, named_struct({fields_sql})) AS {image}"

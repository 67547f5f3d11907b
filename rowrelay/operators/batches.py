"""Decode and deduplicate a batch of messages into the rows a target has to write."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, max_by, struct

from rowrelay.datasets import Dataset
from rowrelay.operators.envelope import MESSAGE_COLUMNS, decode, log_position

_RAW_COLUMNS = ("msg_key", "msg_value")
_COUNT_EXPRS = {
    "records": "delivered",
    "upserts": "IF(reason IS NULL, delivered - delivered_deletes, 0)",
    "deletes": "IF(reason IS NULL, delivered_deletes, 0)",
    "quarantined": "IF(reason IS NULL, 0, delivered)",
}


class BatchCounts(NamedTuple):
    """Record counts for a batch, before deduplication."""

    records: int
    upserts: int
    deletes: int
    quarantined: int


def decode_batch(
    messages: DataFrame, dataset: Dataset, extra_rejection_reason: Column | None = None
) -> DataFrame:
    """Decode a batch, keeping only what is needed to apply it: ``after`` for valid changes, raw bytes for invalid ones.

    ``extra_rejection_reason`` lets a target reject valid changes that it can't store.
    """
    decoded = decode(messages, dataset)
    if extra_rejection_reason is not None:
        decoded = decoded.withColumn(
            "reason", coalesce("reason", extra_rejection_reason)
        )
    return decoded.selectExpr(
        *(
            (
                f"IF(reason IS NULL, NULL, {name}) AS {name}"
                if name in _RAW_COLUMNS
                else name
            )
            for name in MESSAGE_COLUMNS
        ),
        "dataset",
        "reason",
        "op",
        "id",
        "after",
    )


def deduplicate_batch(batch: DataFrame) -> DataFrame:
    """Keep the latest valid change per key and one row per invalid message, in a single shuffle.

    Each task shuffles one row per key, regardless of how often the key changed. ``delivered`` and
    ``delivered_deletes`` count the input rows that each output row represents.
    """
    key_or_position = [
        F.expr("IF(reason IS NULL, id, msg_offset)"),
        F.expr("IF(reason IS NULL, NULL, msg_partition)"),
    ]
    return (
        batch.groupBy(*key_or_position)
        .agg(
            max_by(struct(*batch.columns), log_position()).alias("last"),
            F.expr("count(*) AS delivered"),
            F.expr("count_if(op = 'd') AS delivered_deletes"),
        )
        .select("last.*", "delivered", "delivered_deletes")
    )


def write_with_counts(
    deduplicated: DataFrame, write: Callable[[DataFrame], object]
) -> BatchCounts:
    """Run the ``write`` action on a deduplicated batch and collect the batch counts in the same pass."""
    observation = Observation()
    write(
        deduplicated.observe(
            observation,
            *(F.expr(f"sum({expr}) AS {name}") for name, expr in _COUNT_EXPRS.items()),
        )
    )
    return BatchCounts(
        *(observation.get.get(name) or 0 for name in BatchCounts._fields)
    )

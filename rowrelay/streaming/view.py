"""Base class for materialized views that are maintained incrementally from a message stream.

Views must count each message exactly once, even with late or duplicate delivery. A watermark would drop late
rows, and without one Spark's state store would retain an entry per message indefinitely. Each view therefore keeps
its state in a ``Store``, commits it atomically with its result, and reads only the state that a batch can affect.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from rowrelay.datasets import Dataset
from rowrelay.functions.bitmaps import bit_mask, bitmap_word_index
from rowrelay.functions.clock import MICROS_PER_HOUR, period_index
from rowrelay.storage import folds
from rowrelay.storage.layouts import Ranges
from rowrelay.storage.store import Store, Table, Transaction
from rowrelay.storage.upkeep import run_maintenance
from rowrelay.support.scratch import cached

# Deduplication bitmap, one bit per message. Duplicates share a timestamp, so only the batch's hours need scanning.
SEEN_OFFSETS = Table(
    "seen",
    {
        "hour_no": "bigint",
        "dataset": "string",
        "msg_partition": "int",
        "word_no": "bigint",
        "bits": "bigint",
    },
    key=("hour_no", "dataset", "msg_partition", "word_no"),
    fold=folds.aggregate_columns(bits="bit_or"),
)
# Above this many distinct span column values, a batch is summarized as min/max ranges over equal-width buckets.
_MAX_RANGES = 4096


class Batch(NamedTuple):
    """A prepared micro-batch: its rows, row count, and the ranges covering its ``span_column`` values."""

    rows: DataFrame
    size: int
    ranges: Ranges

    def widened(self, lower_margin: int, upper_margin: int) -> Ranges:
        return [(low - lower_margin, high + upper_margin) for low, high in self.ranges]


class View(ABC):
    tables: tuple[Table, ...]
    span_column = "hour_no"

    def __init__(self, spark: SparkSession, path: str, datasets: Sequence[Dataset]):
        self.store = Store(spark, path)
        self.datasets = datasets
        self.topics = [dataset.topic for dataset in datasets]

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the view."""

    @abstractmethod
    def prepare(self, messages: DataFrame) -> DataFrame:
        """Decode a batch and select the rows and columns that `update` needs."""

    @abstractmethod
    def update(self, txn: Transaction, batch: Batch) -> None:
        """Write the changes from a non-empty batch."""

    def apply(self, messages: DataFrame) -> dict[str, int]:
        with cached(self.prepare(messages)) as df, self.store.transaction() as txn:
            count, low, high = df.agg(
                F.count("*"), F.min(self.span_column), F.max(self.span_column)
            ).first()
            if count:
                ranges = self._ranges(df, low, high) if txn.segments else [(low, high)]
                self.update(txn, Batch(df, count, ranges))
        run_maintenance(self.store, self.tables)
        return {"rows": count}

    def _ranges(self, df: DataFrame, low: int, high: int) -> Ranges:
        column = self.span_column
        if high - low < 2:
            return [(low, high)]
        values = df.select(column).distinct().limit(_MAX_RANGES + 1).collect()
        if len(values) <= _MAX_RANGES:
            return sorted((value, value) for (value,) in values)
        buckets = df.groupBy(expr(f"{column} div {(high - low) // _MAX_RANGES + 1}"))
        return sorted(
            (first, last)
            for _, first, last in buckets.agg(F.min(column), F.max(column)).collect()
        )


def hour_no() -> Column:
    return period_index("msg_timestamp", MICROS_PER_HOUR).alias("hour_no")


def first_sightings(txn: Transaction, batch: Batch) -> DataFrame:
    """Deduplicate a batch against earlier batches and mark its offsets as seen in this transaction."""
    df = batch.rows.select("*", bitmap_word_index(), bit_mask().alias("bits"))
    seen = txn.scan_ranges(SEEN_OFFSETS, batch.ranges)
    txn.add(SEEN_OFFSETS, df)
    join_condition = [df[column] == seen[column] for column in SEEN_OFFSETS.key] + [
        df.bits.bitwiseAND(seen.bits) != 0
    ]
    return df.join(seen, join_condition, "left_anti").drop("word_no", "bits")

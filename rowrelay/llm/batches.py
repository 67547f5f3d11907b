"""Run NumPy code over Arrow batches, with memory usage that scales with the largest row rather than the table."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

SLICE_BYTES = 2**20
SLICE_ROWS = 2**13

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20

Arrays = Iterator[pa.Array]
Batches = Iterator[pa.RecordBatch]


def arrow_column(
    spark: SparkSession,
    kernel: Callable[[Arrays], Arrays],
    return_type: str,
    column: Column,
) -> Column:
    """Apply ``kernel`` as an Arrow UDF that iterates over a task's values and yields one output per input row."""
    _limit_arrow_batch_size(spark)

    def compute(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _run_and_release(kernel, arrays)

    # Mark the UDF nondeterministic so Spark doesn't evaluate it again for a filter on its result.
    return arrow_udf(compute, return_type).asNondeterministic()(column)


def map_batches(
    df: DataFrame, kernel: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(partial(_run_and_release, kernel), schema)


def map_groups(
    groups: GroupedData,
    kernel: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Apply a kernel to each group. Each group is fully loaded into memory, so group sizes must be bounded."""

    def compute(group: pa.Table) -> pa.Table:
        return kernel(group)

    return groups.applyInArrow(compute, schema)


def _run_and_release(
    kernel: Callable[[Iterator], Iterator], inputs: Iterator
) -> Iterator:
    """Run the kernel, then release unused Arrow pool memory, which workers reused across tasks would retain."""
    yield from kernel(inputs)
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap batch bytes unless the user has set a limit. Spark's default of 10,000 rows is too large for documents."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def slice_by_size(
    sizes: np.ndarray, max_total: int, max_rows: int | None = None
) -> Iterator[slice]:
    """Yield slices of consecutive rows with total size at most ``max_total``. An oversized row gets its own slice."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_total, "right")) - 1,
            start + 1,
        )
        stop = min(stop, start + max_rows) if max_rows else stop
        yield slice(start, stop)
        start = stop


def slice_texts(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(texts).to_numpy(), max_bytes, SLICE_ROWS)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_run_ids(sizes: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def positions_in_runs(values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of consecutive equal values."""
    indices = np.arange(len(values))
    run_starts = indices.copy()
    run_starts[1:][values[1:] == values[:-1]] = 0
    return indices - np.maximum.accumulate(run_starts)


class MemoCache(dict):
    """A bounded memoization cache. It is cleared when full, which keeps hits as cheap as plain dict lookups."""

    def __init__(
        self,
        compute: Callable[[Any], Any],
        max_entries: int = 340_000,
        max_key_length: int = 64,
    ):
        super().__init__()
        self._compute = compute
        self._max_entries = max_entries
        self._max_key_length = max_key_length

    def __missing__(self, key: Hashable) -> Any:
        value = self._compute(key)
        if len(key) <= self._max_key_length:
            if len(self) >= self._max_entries:
                self.clear()
            self[key] = value
        return value

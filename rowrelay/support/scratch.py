"""Intermediate results that outlive a lost executor: tables under ``spark.checkpoint.dir``, or a cache."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from rowrelay.support.files import Files, ManagedPath

_CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
_CACHED_PLAN_PARTITIONING_CONF = (
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
)
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def allocate_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path accessible to all executors. Its contents are deleted when the application exits."""
    return f"{_allocate_managed_path(spark, label).path}/data"


def _allocate_managed_path(spark: SparkSession, label: str) -> ManagedPath:
    root = (
        spark.conf.get(_CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        root = tempfile.gettempdir()
    scratch_dir = Files(spark, root).new_folder(root, f"rowrelay-{label}")
    scratch_dir.remove_at_exit()
    return scratch_dir


def write_with_metrics(
    rows: DataFrame, write: Callable[[DataFrame], None], **metrics: Column
) -> dict[str, Any]:
    """Write a DataFrame and return the observed metrics, including the row count as ``rows``, in a single pass."""
    observation = Observation()
    metric_columns = [
        metric.alias(name) for name, metric in {"rows": count("*"), **metrics}.items()
    ]
    write(rows.observe(observation, *metric_columns))
    return observation.get


class StagedDataFrame(NamedTuple):
    frame: DataFrame
    rows: int
    measures: dict[str, Any]
    folder: ManagedPath

    def discard(self) -> None:
        """Delete the staged files now. DataFrames derived from ``frame`` can no longer be evaluated."""
        self.folder.remove()


def stage(rows: DataFrame, label: str, **metrics: Column) -> StagedDataFrame:
    """Materialize a DataFrame in scratch storage, truncating its lineage and recording its row count and metrics."""
    spark = rows.sparkSession
    scratch_dir = _allocate_managed_path(spark, label)
    path = f"{scratch_dir.path}/data"
    with shuffle_cleanup_enabled(spark):
        metric_values = write_with_metrics(
            rows, lambda df: df.write.parquet(path), **metrics
        )
    return StagedDataFrame(
        spark.read.schema(rows.schema).parquet(path),
        metric_values["rows"],
        metric_values,
        scratch_dir,
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the context. Lineage is preserved, so lost blocks are recomputed.

    Adaptive query execution is allowed to coalesce the cached plan's partitions. Otherwise even the smallest
    micro-batch would be written as one file per shuffle partition.
    """
    with _conf_enabled(rows.sparkSession, _CACHED_PLAN_PARTITIONING_CONF):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def shuffle_cleanup_enabled(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files as each write in the context finishes, instead of waiting for garbage collection."""
    return _conf_enabled(spark, _SHUFFLE_CLEANUP_CONF)


@contextmanager
def _conf_enabled(spark: SparkSession, setting: str) -> Iterator[None]:
    original_value = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, original_value)

"""Read Parquet files as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowrelay.datasets import to_schema_ddl
from rowrelay.support.files import Files

DEFAULT_BATCH_BYTES = 256 * 2**30


def stream_parquet(
    spark: SparkSession,
    path: str,
    columns: dict[str, str],
    max_files: int | None = None,
    max_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Stream a single Parquet file, or the files in a folder as they arrive."""
    rate_limit = (
        {"maxFilesPerTrigger": max_files}
        if max_files
        else {"maxBytesPerTrigger": max_bytes}
    )
    if Files(spark, path).is_file(path):
        # The file source accepts only directories and globs, so pass a single file as a glob.
        folder, separator, name = path.rpartition("/")
        path = f"{folder}{separator}{{{name}}}"
    return (
        spark.readStream.schema(to_schema_ddl(columns))
        .options(**rate_limit)
        .parquet(path)
    )

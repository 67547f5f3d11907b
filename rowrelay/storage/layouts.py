"""Bucketed and range-partitioned layouts for large segments, so that reads can avoid shuffles and full scans."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, shiftright

from rowrelay.datasets import to_schema_ddl
from rowrelay.support.files import Files

Ranges = Sequence[tuple[int, int]]
"""Inclusive integer ranges in ascending order."""

ROWS_PER_FILE = 2**20

_MAX_BUCKET_BITS = 16
_MAX_FILTER_RANGES = 32
_BLOCK_COLUMN = "key_block"


def get_bucket_count(rows: int) -> int:
    return 2 ** min((rows // ROWS_PER_FILE).bit_length(), _MAX_BUCKET_BITS)


def write_buckets(rows: DataFrame, path: str, key: Sequence[str], buckets: int) -> None:
    """Write Parquet bucketed by key. Input with matching hash partitioning produces one file per bucket."""
    with _temporary_table(rows.sparkSession) as table_name:
        rows.write.bucketBy(buckets, *key).sortBy(*key).saveAsTable(
            table_name, "parquet", path=path
        )


def read_buckets(
    spark: SparkSession,
    path: str,
    columns: dict[str, str],
    key: Sequence[str],
    buckets: int,
) -> DataFrame:
    """Read the files as a bucketed table, so that a join on the key shuffles only the other side."""
    with _temporary_table(spark) as table_name:
        bucket_clause = f"CLUSTERED BY (`{'`, `'.join(key)}`) INTO {buckets} BUCKETS"
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE {table_name} ({to_schema_ddl(columns)}) USING parquet {bucket_clause} LOCATION '{location}'"
        )
        return spark.table(table_name)


def block_bits(rows: int, low: int, high: int) -> int:
    """Return the number of low-order key bits to drop for about one file per block, assuming uniform keys."""
    return min(((high - low) * ROWS_PER_FILE // rows).bit_length(), 63)


def write_blocks(rows: DataFrame, path: str, key: Sequence[str], bits: int) -> None:
    """Write Parquet partitioned by block, where a block is a contiguous range of the first key column."""
    rows_with_block = rows.withColumn(
        _BLOCK_COLUMN, shiftright(col(key[0]).cast("bigint"), bits)
    )
    rows_with_block.sortWithinPartitions(_BLOCK_COLUMN, *key).write.partitionBy(
        _BLOCK_COLUMN
    ).parquet(path)


def list_block_folders(files: Files, path: str, bits: int, ranges: Ranges) -> list[str]:
    """List the partition folders written by `write_blocks` that overlap the ranges."""
    blocks = sorted(
        {
            block
            for low, high in ranges
            for block in range(low >> bits, (high >> bits) + 1)
        }
    )
    return [
        *filter(files.exists, (f"{path}/{_BLOCK_COLUMN}={block}" for block in blocks))
    ]


def build_range_filter(column: str, ranges: Ranges) -> Column:
    """Build a range filter for Parquet page skipping. With too many ranges, it also matches the narrowest gaps."""
    gaps = [(high, low) for (_, high), (low, _) in pairwise(ranges) if low > high + 1]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_FILTER_RANGES - 1]
    )
    bounds = [
        ranges[0][0],
        *(bound for gap in widest_gaps for bound in gap),
        ranges[-1][1],
    ]
    return expr(
        " OR ".join(
            f"`{column}` >= {a} AND `{column}` <= {b}"
            for a, b in zip(bounds[::2], bounds[1::2])
        )
    )


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark tracks bucketing only in its catalog. The table is external, so its files and DataFrames survive the drop.
    """
    table_name = f"spark_catalog.default.rowrelay_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")

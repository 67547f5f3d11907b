"""Write rows to shards in uniformly random order using a two-pass external shuffle.

The first pass partitions rows by a seeded hash into buckets that fit in memory. The second shuffles each bucket
with Fisher-Yates. Concatenating the buckets gives a uniform permutation of all rows (Rao, 1961), which is split
into contiguous shards of equal size.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, first, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema

from rowrelay.functions.values import fingerprint
from rowrelay.llm.documents import pack_columns, unpack_columns
from rowrelay.operators.ordered import number_order, with_preceding
from rowrelay.operators.sieve import FIXED_WORDS, prefilter_by_keys
from rowrelay.support.scratch import stage

BUCKET_BYTES = 32 * 2**20

# Not read from the session config, because the output order must not depend on the cluster.
_MIN_BUCKETS = 256
_COPIES_PER_BLOCK = 4096
# Serialises distinct rows to distinct strings. Spark's built-in hashes reject maps and ignore nulls in nested values.
_ROW_JSON_SQL = """to_json(row, map(
    'timeZone', 'UTC',
    'timestampFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS',
    'timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS'))"""


def write_shards(
    df: DataFrame,
    path: str,
    shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write the rows to ``path/shard=<n>`` and return the written data. ``path`` must not already exist.

    Adds ``shard`` and ``slot`` (the zero-based position in the shard), replacing any columns with those names. Shard
    row counts differ by at most one. The order depends only on the row values and these arguments. Nulls are allowed
    anywhere. Duplicate rows are preserved and shuffled independently. Empty input produces an empty directory.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    rows = pack_columns(df).withColumn("key", fingerprint([_ROW_JSON_SQL]))
    key_stats = rows.groupBy("key").agg(
        expr("count(*) AS copies"), expr(f"sum(octet_length({_ROW_JSON_SQL})) AS bytes")
    )
    key_stats = stage(
        key_stats, "census", total_rows=F.sum("copies"), total_bytes=F.sum("bytes")
    )
    total_rows, total_bytes = (
        key_stats.measures[name] or 0 for name in ("total_rows", "total_bytes")
    )

    num_buckets = max(_MIN_BUCKETS, math.ceil(total_bytes / bucket_bytes))
    bucket = pmod(xxhash64(lit(seed), "key", "copy_no"), lit(num_buckets)).alias(
        "bucket"
    )
    bucket_sizes = stage(
        _explode_copies(key_stats.frame, total_rows > key_stats.rows)
        .groupBy(bucket)
        .count(),
        "buckets",
    )
    offsets_df = with_preceding(
        bucket_sizes.frame, number_order("bucket"), start=("sum", "count")
    ).select("bucket", "start")

    if total_rows > key_stats.rows:
        rows = _deduplicate_with_counts(rows, key_stats.frame.where("copies > 1"))
    bucketed_df = _explode_copies(rows, total_rows > key_stats.rows).select(
        bucket, "key.*", "row"
    )
    schema = rows.select(
        "row", lit(0).alias("shard"), lit(0).cast("bigint").alias("slot")
    ).schema
    shuffle_fn = partial(
        _shuffle_bucket, seed, shards, total_rows, to_arrow_schema(schema)
    )
    sharded_df = (
        bucketed_df.groupBy("bucket")
        .cogroup(offsets_df.groupBy("bucket"))
        .applyInArrow(shuffle_fn, schema)
    )

    sharded_df = unpack_columns(sharded_df, "shard", "slot")
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return df.sparkSession.read.schema(sharded_df.schema).parquet(path)


def fisher_yates(count: int, rng: np.random.Generator) -> list[int]:
    """Return a uniformly random permutation of ``range(count)``."""
    permutation = [*range(count)]
    for i, j in enumerate(rng.integers(np.arange(count), count).tolist()):
        permutation[i], permutation[j] = permutation[j], permutation[i]
    return permutation


def _deduplicate_with_counts(rows: DataFrame, duplicate_keys: DataFrame) -> DataFrame:
    """Deduplicate rows and count their ``copies``. Duplicates combine map-side, and most other rows skip the shuffle."""
    candidates_df, unique_df = prefilter_by_keys(
        rows.select("*", "key.low"),
        duplicate_keys.select("key.low"),
        "low",
        words=FIXED_WORDS,
    )
    counts_df = candidates_df.groupBy("key").agg(
        first("row").alias("row"), F.count("*").alias("copies")
    )
    return unique_df.selectExpr("key", "row", "1L AS copies").unionByName(counts_df)


def _explode_copies(rows: DataFrame, has_duplicates: bool) -> DataFrame:
    """Explode each row into ``copies`` rows numbered by ``copy_no``, repartitioning in blocks to avoid skew."""
    first_copy_no = lit(0).cast("bigint")
    if not has_duplicates:
        return rows.withColumn("copy_no", first_copy_no)
    block = expr(f"explode(sequence(0, copies - 1, {_COPIES_PER_BLOCK}))")
    copy_no = expr(
        f"explode(sequence(block, least(block + {_COPIES_PER_BLOCK}, copies) - 1))"
    )
    duplicates_df = (
        rows.where("copies > 1").withColumn("block", block).repartition("key", "block")
    )
    duplicates_df = duplicates_df.withColumn("copy_no", copy_no).drop("block")
    return (
        rows.where("copies = 1")
        .withColumn("copy_no", first_copy_no)
        .unionByName(duplicates_df)
    )


def _shuffle_bucket(
    seed: int,
    shards: int,
    total_rows: int,
    schema: pa.Schema,
    rows: pa.Table,
    bucket: pa.Table,
) -> pa.Table:
    """Shuffle one bucket and assign shards and slots. Rows are sorted first because input order is nondeterministic."""
    bucket_id = bucket["bucket"][0].as_py()
    offset = bucket["start"][0].as_py() or 0
    sorted_indices = np.lexsort((rows["low"].to_numpy(), rows["high"].to_numpy()))
    permutation = sorted_indices[
        fisher_yates(len(rows), np.random.default_rng([seed % 2**64, bucket_id]))
    ]
    positions = offset + np.arange(len(rows))
    shard_starts = np.arange(shards) * total_rows // shards
    shard_ids = np.searchsorted(shard_starts, positions, "right") - 1
    return pa.table(
        [rows["row"].take(permutation), shard_ids, positions - shard_starts[shard_ids]],
        schema.names,
    ).cast(schema)

"""Bitmap prefilters that avoid shuffling wide rows unnecessarily.

The lookup keys are encoded in a bitmap sized by the session's broadcast threshold, regardless of the key count.
Like a Bloom filter, it has no false negatives. The false positive rate rises as the bitmap fills, until in the
worst case every row is a candidate. This affects performance only, never results.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_or, broadcast, col, lit, pmod, xxhash64

from rowrelay.functions.bitmaps import bit_mask, bitmap_word_index
from rowrelay.operators.skew import get_broadcast_row_limit

# Size for bitmaps that must work regardless of the threshold: 16 million bits, at most 6 MB as a broadcast table.
FIXED_WORDS = 2**18

_BITMAP_ROW_BYTES = 24


class PrefilterResult(NamedTuple):
    """Every row is in exactly one of the two. Each reads the input anew, so that should be a plain scan."""

    candidates: DataFrame
    rest: DataFrame


def get_prefilter_capacity(spark: SparkSession) -> int:
    """Return how many keys the session's bitmap can hold with a false positive rate of at most 1/16."""
    return max(get_broadcast_row_limit(spark, _BITMAP_ROW_BYTES), 0) * 64 // 16


def prefilter_by_keys(
    df: DataFrame,
    lookup_keys: DataFrame,
    key_column: str,
    predicate: Column | None = None,
    words: int = 0,
) -> PrefilterResult:
    """Split rows by whether their integer key may be in ``lookup_keys``.

    ``predicate`` is a condition that all lookup keys are known to satisfy. It is pushed down to the candidate scan.
    ``words`` sets the bitmap size explicitly instead of deriving it from the session's broadcast threshold.
    """
    predicate = lit(True) if predicate is None else predicate
    words = words or get_broadcast_row_limit(df.sparkSession, _BITMAP_ROW_BYTES)
    if words < 1:
        return PrefilterResult(df.filter(predicate), df.filter(~predicate))
    word_index = pmod(bitmap_word_index(key_column), lit(words))
    bitmap = broadcast(
        lookup_keys.groupBy(word_index.alias("_word")).agg(
            bit_or(bit_mask(key_column)).alias("_bits")
        )
    )
    is_candidate = (
        predicate
        & (word_index == col("_word"))
        & (bit_mask(key_column).bitwiseAND(col("_bits")) != 0)
    )
    return PrefilterResult(
        df.join(bitmap, is_candidate, "left_semi"),
        df.join(bitmap, is_candidate, "left_anti"),
    )


def prefilter_duplicates(df: DataFrame, columns: Sequence[str]) -> PrefilterResult:
    """Split rows by whether they may be duplicates on the given columns. Only a hash of each row is shuffled."""
    hashed = df.withColumn("_hash", xxhash64(*columns))
    prefiltered = prefilter_by_keys(
        hashed, hashed.groupBy("_hash").count().filter("count > 1"), "_hash"
    )
    return PrefilterResult(*(subset.drop("_hash") for subset in prefiltered))

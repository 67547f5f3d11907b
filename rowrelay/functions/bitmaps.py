"""Bitmap encoding of integer sets: each 64-bit word represents 64 consecutive integers.

Offsets and generated keys are nearly dense, so grouping by `bitmap_word_index` and aggregating with ``bit_or``
deduplicates them at a fraction of the shuffle and storage cost of one row per value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import bit_count, bit_or, expr, shiftright, when


def bitmap_word_index(col_name: str = "msg_offset") -> Column:
    return shiftright(col_name, 6).alias("word_no")


def bit_mask(col_name: str = "msg_offset") -> Column:
    """Return a 64-bit word with only the bit for the column's value set."""
    return expr(f"shiftleft(1L, CAST(`{col_name}` & 63 AS INT))")


def count_distinct_offsets(condition: Column | None = None) -> Column:
    """Count the distinct message offsets in a group. The group must not span more than one `bitmap_word_index`."""
    return bit_count(
        bit_or(
            bit_mask()
            if condition is None
            else when(condition, bit_mask()).otherwise(0)
        )
    )

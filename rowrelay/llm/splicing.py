"""Replace text spans in time linear in the text length, regardless of the number of spans."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, make_valid_utf8, size, struct, when

from rowrelay.llm.batches import Arrays, arrow_column


def apply_text_edits(spark: SparkSession, text: Column, edits: Column) -> Column:
    """Apply an array of ``start, end, insert`` edits to the text. Offsets are in code points and ``end`` is exclusive.

    Overlapping edits are merged and use the first edit's ``insert``. Text that is null or has no edits is unchanged.
    """
    has_edits = size(edits) > 0
    udf_input = struct(
        when(has_edits, make_valid_utf8(text)).alias("text"), edits.alias("edits")
    )
    return coalesce(arrow_column(spark, _splice_batches, "string", udf_input), text)


def _splice_batches(arrays: Arrays) -> Arrays:
    for batch in arrays:
        yield pa.array(
            [
                row["text"] and _splice(row["text"], row["edits"])
                for row in batch.to_pylist()
            ],
            pa.string(),
        )


def _splice(text: str, edits: Iterable[Mapping]) -> str:
    parts, cursor = [], 0
    for start, end, replacement in sorted(
        map(itemgetter("start", "end", "insert"), edits)
    ):
        if start >= cursor:
            parts += text[cursor:start], replacement
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])

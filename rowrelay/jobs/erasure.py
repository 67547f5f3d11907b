"""Erase deleted rows' data from a stored message log, keeping the delete events that replicas need."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    format_string,
    isnull,
    nvl2,
    struct,
    when,
    xxhash64,
)

from rowrelay.datasets import Dataset
from rowrelay.operators.changes import get_latest_changes
from rowrelay.operators.envelope import (
    MESSAGE_COLUMNS,
    POSITION_COLUMNS,
    decode_log,
    key_id,
    filter_by_topics,
)
from rowrelay.operators.sieve import FIXED_WORDS, prefilter_by_keys
from rowrelay.operators.skew import fits_broadcast, join_lookup
from rowrelay.sources.messages import repartition_for_parsing
from rowrelay.support.files import Files
from rowrelay.support.frames import union_all
from rowrelay.support.scratch import shuffle_cleanup_enabled, stage

_MESSAGE_ID_COLUMNS = ["topic", *POSITION_COLUMNS]


def erase_deleted_rows(
    messages: DataFrame, dataset: Dataset, copy_topics: Sequence[str], output_path: str
) -> DataFrame:
    """Atomically rewrite the log to a new folder, erasing rows whose latest change is a delete.

    That delete is redacted to its key, and the row's other messages are dropped, except for tombstones. Messages that
    aren't valid changes, including everything on ``copy_topics``, are matched to a row by their message key. All other
    messages are deduplicated but otherwise unchanged. No erased values are left in scratch space.
    Returns the position and ``erased_id`` of each redacted delete.
    """
    spark = messages.sparkSession
    datasets = [dataset, *(replace(dataset, topic=topic) for topic in copy_topics)]
    erasures = stage(
        _find_messages_to_erase(
            filter_by_topics(repartition_for_parsing(messages), datasets), datasets
        ),
        "erasures",
    ).frame
    position_hash = xxhash64(*_MESSAGE_ID_COLUMNS).alias("place")
    erased_or_duplicate_hashes = erasures.select(position_hash).union(
        messages.groupBy(position_hash).count().filter("count > 1").select("place")
    )
    candidates, unaffected = prefilter_by_keys(
        messages.select("*", position_hash),
        erased_or_duplicate_hashes,
        "place",
        words=FIXED_WORDS,
    )

    redacted_delete = format_string(
        f'{{"before":{{"{dataset.key_field.name}":%d}},"after":null,"op":"d"}}',
        "erased_id",
    )
    cleaned = (
        candidates.distinct()
        .join(erasures, _MESSAGE_ID_COLUMNS, "left")
        .filter("is_removed IS NOT TRUE")
    )
    cleaned = cleaned.withColumn(
        "msg_value", nvl2("erased_id", redacted_delete.cast("binary"), "msg_value")
    )
    with Files(spark, output_path).whole_folder(
        output_path
    ) as staging_path, shuffle_cleanup_enabled(spark):
        union_all([unaffected, cleaned]).select(*MESSAGE_COLUMNS).write.parquet(
            staging_path
        )
    return erasures.filter("NOT is_removed").drop("is_removed")


def _find_messages_to_erase(
    messages: DataFrame, datasets: Sequence[Dataset]
) -> DataFrame:
    """Return deleted rows' message positions, with ``erased_id`` on the final delete and ``is_removed`` on the rest."""
    row_id = when(isnull("reason"), col("id")).otherwise(key_id(datasets)).alias("id")
    decoded = decode_log(messages.filter("msg_value IS NOT NULL"), datasets[:1])
    keyed_messages = stage(
        decoded.select(
            *_MESSAGE_ID_COLUMNS, row_id, expr("IF(reason IS NULL, op, NULL) AS op")
        ),
        "owners",
    ).frame
    latest_changes = get_latest_changes(
        keyed_messages.filter("op IS NOT NULL"),
        "op",
        struct(*_MESSAGE_ID_COLUMNS).alias("last"),
    )
    erased_ids = stage(latest_changes.filter("op = 'd'").drop("op"), "erased-ids")
    joined = join_lookup(
        keyed_messages,
        erased_ids.frame,
        ["id"],
        "msg_offset",
        fits_broadcast(messages.sparkSession, erased_ids.rows),
    )
    is_final_delete = col("last") == struct(*_MESSAGE_ID_COLUMNS)
    erasure_columns = [
        (~is_final_delete).alias("is_removed"),
        when(is_final_delete, col("id")).alias("erased_id"),
    ]
    return (
        joined.filter("last IS NOT NULL")
        .select(*_MESSAGE_ID_COLUMNS, *erasure_columns)
        .distinct()
    )

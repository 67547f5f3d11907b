"""Message log diagnostics: previews, gaps, partition balance and out-of-order changes."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    lead,
    lit,
    max_by,
    row_number,
    unix_micros,
    xxhash64,
)

from rowrelay.functions.bitmaps import bit_mask, bitmap_word_index
from rowrelay.functions.clock import floor_div, period_index
from rowrelay.functions.strict_json import decode_utf8
from rowrelay.operators.envelope import POSITION_COLUMNS, deduplicate_messages
from rowrelay.operators.ordered import log_order, with_preceding, with_previous
from rowrelay.operators.sieve import prefilter_by_keys
from rowrelay.operators.skew import fits_broadcast, join_lookup
from rowrelay.support.frames import enable_shuffle_reuse
from rowrelay.support.scratch import stage

PARTITION_COLUMNS = ("topic", "msg_partition")


def peek(messages: DataFrame, limit: int = 50) -> DataFrame:
    """Return the first messages of each topic, with key and value decoded where they are valid UTF-8.

    A first pass reads only the positions to find the 64-offset blocks that contain those messages. The block
    bounds are then pushed down to the scan that reads keys and values.
    """
    block_keys = (*PARTITION_COLUMNS, "stretch_end")
    messages = messages.withColumn("stretch_end", expr("msg_offset | 63"))
    block_rank = row_number().over(
        Window.partitionBy("topic").orderBy("msg_partition", "stretch_end")
    )
    first_blocks = (
        messages.select(*block_keys)
        .distinct()
        .withColumn("stretch_no", block_rank)
        .filter(f"stretch_no <= {limit}")
    )
    first_blocks = stage(
        first_blocks,
        "peek",
        msg_partition=F.max("msg_partition"),
        msg_offset=F.max("stretch_end"),
    )
    for column in POSITION_COLUMNS:
        messages = messages.filter(col(column) <= lit(first_blocks.measures[column]))
    candidates = join_lookup(
        messages,
        first_blocks.frame,
        block_keys,
        "msg_offset",
        fits_broadcast(messages.sparkSession, first_blocks.rows),
    )
    candidates = (
        candidates.filter("stretch_no IS NOT NULL")
        .select("topic", *POSITION_COLUMNS, "msg_key", "msg_value")
        .distinct()
    )
    return candidates.select(
        "topic",
        row_number()
        .over(Window.partitionBy("topic").orderBy(*POSITION_COLUMNS))
        .alias("message_no"),
        *POSITION_COLUMNS,
        expr(decode_utf8("msg_key")).alias("key_text"),
        expr(decode_utf8("msg_value")).alias("value_text"),
    ).filter(f"message_no <= {limit}")


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the half-open ranges of offsets missing between the stored messages of each partition.

    Gaps are detected in a bitmap of the offsets. Timestamps are looked up only for messages adjacent to a gap.
    """
    bitmap = messages.groupBy(*PARTITION_COLUMNS, bitmap_word_index())
    bitmap = bitmap.agg(
        bit_or(bit_mask()).alias("bits"), F.max("msg_offset").alias("msg_offset")
    )
    bitmap = with_previous(bitmap, log_order(*PARTITION_COLUMNS), "msg_offset")
    stored_offsets_sql = "transform(filter(sequence(0, 63), bit -> getbit(bits, bit) = 1), bit -> word_no * 64 + bit)"
    offsets = bitmap.filter(
        "bits <> -1 OR previous.msg_offset + 1 < word_no * 64"
    ).selectExpr(
        *PARTITION_COLUMNS,
        f"array_prepend({stored_offsets_sql}, previous.msg_offset) AS held",
    )
    adjacent_pairs_sql = (
        "zip_with(held, slice(held, 2, 64), (last, next) -> struct(last, next))"
    )
    gaps = stage(
        offsets.selectExpr(
            *PARTITION_COLUMNS,
            f"inline(filter({adjacent_pairs_sql}, n -> n.last + 1 < n.next))",
        ),
        "gaps",
    )

    position_hash = xxhash64(*PARTITION_COLUMNS, "msg_offset").alias("position")
    boundaries = gaps.frame.withColumn("msg_offset", explode(array("last", "next")))
    prefiltered = prefilter_by_keys(
        messages.select("topic", *POSITION_COLUMNS, "msg_timestamp", position_hash),
        boundaries.select(position_hash),
        "position",
    )
    return (
        boundaries.join(prefiltered.candidates, ["topic", *POSITION_COLUMNS])
        .groupBy(
            *PARTITION_COLUMNS, expr("last + 1 AS gap_start"), expr("next AS gap_end")
        )
        .agg(
            expr("max(next - last - 1) AS missing_offsets"),
            expr("min_by(msg_timestamp, msg_offset) AS previous_at"),
            expr("max_by(msg_timestamp, msg_offset) AS next_at"),
        )
    )


def summarize_partition_balance(messages: DataFrame) -> DataFrame:
    """Return each partition's message, byte and key counts, share of the topic, and hottest key's message count."""
    message_sizes = messages.selectExpr(
        "topic", *POSITION_COLUMNS, "msg_key", "coalesce(length(msg_value), 0) AS bytes"
    ).distinct()
    key_stats = message_sizes.groupBy(*PARTITION_COLUMNS, "msg_key").agg(
        count("*").alias("sent"), F.sum("bytes").alias("bytes")
    )
    partition_stats = key_stats.groupBy(*PARTITION_COLUMNS).agg(
        expr("sum(sent) AS messages"),
        expr("sum(bytes) AS value_bytes"),
        expr("count(msg_key) AS distinct_keys"),
        expr("max(IF(msg_key IS NULL, 0, sent)) AS top_key_messages"),
    )
    return partition_stats.withColumn(
        "topic_share",
        col("messages") / F.sum("messages").over(Window.partitionBy("topic")),
    )


def find_cross_partition_ids(changes: DataFrame) -> DataFrame:
    """Find ids that span partitions, and flag whether log order and timestamp order agree on the latest change."""
    id_partition_stats = (
        deduplicate_messages(changes, "id", "msg_timestamp")
        .groupBy("dataset", "id", "msg_partition")
        .agg(
            count("*").alias("changes"),
            max_by("msg_timestamp", "msg_offset").alias("last_sent"),
            F.max("msg_timestamp").alias("newest"),
        )
    )
    return (
        id_partition_stats.groupBy("dataset", "id")
        .agg(
            expr("sum(changes) AS changes"),
            expr("count(*) AS partitions_used"),
            expr("min(msg_partition) AS low_partition"),
            expr("max(msg_partition) AS high_partition"),
            expr("max_by(last_sent, msg_partition) = max(newest) AS order_agrees"),
        )
        .filter("partitions_used > 1")
    )


def summarize_late_changes(changes: DataFrame) -> DataFrame:
    """Count changes that arrive out of source-time order in each partition, and report the maximum lateness."""
    events = enable_shuffle_reuse(
        deduplicate_messages(changes.filter("source_ms IS NOT NULL"), "source_ms")
    )
    events = with_preceding(
        events, log_order("dataset", "msg_partition"), newest_ms=("max", "source_ms")
    )
    return (
        events.withColumn(
            "lateness", expr("try_subtract(greatest(newest_ms, source_ms), source_ms)")
        )
        .groupBy("dataset", "msg_partition")
        .agg(
            expr("count(*) AS changes"),
            expr("count_if(lateness > 0) AS late_changes"),
            expr("count_if(lateness > 3600000) AS late_over_hour"),
            expr("max(lateness) AS max_lateness_ms"),
        )
    )


def find_idle_periods(messages: DataFrame, idle_threshold: timedelta) -> DataFrame:
    """Find periods longer than ``idle_threshold``, following a message, in which all of a topic's partitions were idle.

    An ongoing period has a null ``silent_until`` and is measured up to the latest message of any topic. Timestamps
    are grouped into buckets of width ``idle_threshold``. No qualifying period fits inside a bucket, so only its first
    and last timestamps are kept, and the window size scales with the time span rather than the message count.
    """
    threshold_micros = idle_threshold // timedelta(microseconds=1)
    buckets = messages.groupBy(
        "topic", period_index("msg_timestamp", threshold_micros).alias("slot")
    ).agg(
        F.min("msg_timestamp").alias("first_sent"),
        F.max("msg_timestamp").alias("silent_from"),
    )
    buckets = stage(buckets, "send-times", log_end=F.max(unix_micros("silent_from")))
    idle_end = (
        lead("first_sent")
        .over(Window.partitionBy("topic").orderBy("slot"))
        .alias("silent_until")
    )
    idle_micros = coalesce(
        unix_micros("silent_until"), lit(buckets.measures["log_end"])
    ) - unix_micros("silent_from")
    idle_periods = buckets.frame.select("topic", "silent_from", idle_end)
    return idle_periods.filter(idle_micros > threshold_micros).withColumn(
        "silent_ms", floor_div(idle_micros, 1000)
    )

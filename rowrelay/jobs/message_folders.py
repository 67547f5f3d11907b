"""Jobs that rewrite a message log into Parquet folders: topic routing and log compaction."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    expr,
    isnotnull,
    lit,
    max_by,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from rowrelay.functions.values import sum_columns
from rowrelay.operators.envelope import MESSAGE_COLUMNS, POSITION_COLUMNS
from rowrelay.operators.sieve import get_prefilter_capacity, prefilter_by_keys
from rowrelay.sources.messages import FolderSource
from rowrelay.support.frames import union_all
from rowrelay.support.scratch import stage


def parse_include_list(include_list: str, topic_prefix: str) -> dict[str, str]:
    """Parse a CDC table include list, such as ``db.users , db.trips``, into a topic-to-table mapping."""
    tables = [entry.strip(" ") for entry in include_list.split(",")]
    return {f"{topic_prefix}.{table}": table for table in tables if table}


def split_by_table(
    messages: DataFrame, tables_by_topic: dict[str, str], output_path: str
) -> DataFrame:
    """Deduplicate the included topics' messages and write them unchanged to ``<output_path>/included_table=<table>``.

    Returns input and output message counts for every topic in the log, whether or not it is included.
    """
    table = create_map(
        *(lit(name) for pair in tables_by_topic.items() for name in pair)
    )[col("topic")].cast("string")
    is_included = col("topic").isin(*tables_by_topic)
    position_hash = xxhash64("topic", *POSITION_COLUMNS)
    # Compute the per-topic counts and the hashes of duplicate messages in a single pass over the positions.
    topic_stats = (
        messages.groupBy("topic", *POSITION_COLUMNS)
        .count()
        .groupBy(
            "topic",
            when(is_included & (col("count") > 1), position_hash).alias("digest"),
        )
        .agg(F.sum("count").alias("delivered_rows"), count("*").alias("messages"))
    )
    topic_stats = stage(topic_stats, "census", repeated=count("digest"))
    included = messages.filter(is_included).select(
        *MESSAGE_COLUMNS, position_hash.alias("digest")
    )
    routed = _deduplicate(
        included,
        topic_stats.frame.filter("digest IS NOT NULL"),
        topic_stats.measures["repeated"],
    )
    routed.select(*MESSAGE_COLUMNS, table.alias("included_table")).write.partitionBy(
        "included_table"
    ).parquet(output_path)

    written = FolderSource(output_path).read(messages.sparkSession)
    written_counts = written.groupBy("topic").agg(count("*").alias("routed_messages"))
    return (
        union_all([topic_stats.frame, written_counts])
        .groupBy("topic", table.alias("included_table"))
        .agg(*sum_columns("delivered_rows", "messages", "routed_messages"))
    )


def _deduplicate(
    df: DataFrame, duplicate_hashes: DataFrame, duplicate_count: int
) -> DataFrame:
    """Remove duplicate rows, scanning the input twice only when prefiltering keeps most rows out of the shuffle."""
    if not duplicate_count:
        return df
    if duplicate_count > get_prefilter_capacity(df.sparkSession):
        return df.distinct()
    candidates, unique_rows = prefilter_by_keys(df, duplicate_hashes, "digest")
    return unique_rows.unionByName(candidates.distinct())


def compact_log(
    messages: DataFrame,
    output_path: str,
    tombstone_retention: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Write the latest message per partition and key to a new folder, without parsing the payloads.

    Messages without a key are not compacted. Tombstones expire once they are more than ``tombstone_retention`` older
    than the latest message. Returns each written message's position, size and number of superseded messages.
    """
    compaction_key = (
        "topic",
        "msg_partition",
        "msg_key",
        expr("IF(msg_key IS NULL, msg_offset, NULL)"),
    )
    key_stats = (
        messages.select(
            "topic",
            *POSITION_COLUMNS,
            "msg_key",
            unix_micros("msg_timestamp").alias("sent"),
        )
        .distinct()
        .groupBy(*compaction_key)
        .agg(
            F.max("msg_offset").alias("msg_offset"),
            expr("count(*) - 1 AS superseded"),
            F.max("sent").alias("sent"),
        )
        .select("topic", *POSITION_COLUMNS, "superseded", "sent")
    )
    key_stats = stage(key_stats, "superseded", newest=F.max("sent"))
    tombstone_cutoff = (
        key_stats.measures["newest"] or 0
    ) - tombstone_retention // timedelta(microseconds=1)
    message_struct = struct(
        "msg_value", "msg_offset", "msg_timestamp", "timestamp_type"
    )
    compacted = (
        messages.groupBy(*compaction_key)
        .agg(max_by(message_struct, "msg_offset").alias("last"))
        .select(*compaction_key[:3], "last.*")
    )
    compacted = compacted.filter(
        isnotnull("msg_value") | (unix_micros("msg_timestamp") >= tombstone_cutoff)
    )
    compacted.select(*MESSAGE_COLUMNS).write.parquet(output_path)

    written = FolderSource(output_path).read(messages.sparkSession)
    sizes = written.selectExpr(
        "topic",
        *POSITION_COLUMNS,
        "msg_timestamp",
        "CAST(length(msg_value) AS BIGINT) AS value_bytes",
    )
    return sizes.join(key_stats.frame.drop("sent"), ["topic", *POSITION_COLUMNS])

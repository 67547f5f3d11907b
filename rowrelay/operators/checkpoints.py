"""Parse the offset and commit logs of Structured Streaming checkpoints into DataFrames.

A batch is *planned* once its offsets file is complete, and *committed* once its commits file is too. Corrupt,
temporary and unrelated files are tolerated, since the logs are most often read after a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, split

from rowrelay.functions.strict_json import parse_object

BATCH_KEY = ("stream_name", "batch_id")

_LOG_PATH_PATTERN = r"^([^/]+)/(offsets|commits)/(0|[1-9][0-9]*)\z"


def get_logged_batches(files: DataFrame) -> DataFrame:
    """Return one row per batch that has an offsets or a commits file.

    ``started_ms`` and ``ends`` are set for planned batches, and ``committed_at`` for committed ones. ``ends`` lists
    ``(topic, part, end_offset)``, where ``end_offset`` is exclusive.
    """
    started_ms_sql = f"{parse_object('lines[1]', 'struct<batchTimestampMs bigint>')}.batchTimestampMs"
    end_offsets_sql = (
        f"flatten(transform(map_entries({parse_object('lines[2]', 'map<string,map<string,bigint>>')}), t -> "
        "transform(map_entries(t.value), p -> named_struct('topic', t.key, 'part', p.key, 'end_offset', p.value))))"
    )
    entries = (
        files.filter(col("file_path").rlike(_LOG_PATH_PATTERN))
        .select(
            split("file_path", "/").alias("path"),
            split("file_text", "\n").alias("lines"),
            "modified_at",
        )
        .selectExpr(
            "path[0] AS stream_name",
            "try_cast(get(path, 2) AS BIGINT) AS batch_id",
            "path[1] = 'offsets' AS is_offsets",
            "IF(path[1] = 'commits' AND lines[0] = 'v1', modified_at, NULL) AS commit_time",
            "IF(path[1] = 'offsets' AND lines[0] = 'v1' AND size(lines) = 3, "
            f"named_struct('started_ms', {started_ms_sql}, 'ends', {end_offsets_sql}), NULL) AS plan",
        )
        .filter("batch_id IS NOT NULL")
    )
    batches = entries.groupBy(*BATCH_KEY).agg(
        expr("bool_or(is_offsets) AS has_offsets"),
        expr("bool_or(NOT is_offsets) AS has_commit"),
        expr("max(commit_time) AS commit_time"),
        expr("max(plan) AS plan"),
    )
    is_planned_sql = "plan.started_ms IS NOT NULL AND forall(plan.ends, e -> e.end_offset IS NOT NULL)"
    return batches.selectExpr(
        *BATCH_KEY,
        "has_offsets",
        "has_commit",
        f"IF({is_planned_sql}, plan.started_ms, NULL) AS started_ms",
        f"IF({is_planned_sql}, plan.ends, NULL) AS ends",
        f"IF({is_planned_sql}, commit_time, NULL) AS committed_at",
    )


def get_planned_batches(files: DataFrame) -> DataFrame:
    """Return the planned batches, with offset ranges and timings relative to the previous batch.

    ``spans`` lists the offset ranges a batch read as ``(topic, msg_partition, start_offset, end_offset)``. ``spans``,
    ``records`` and ``gap_ms`` are null unless the previous batch is also planned.
    """
    planned = get_logged_batches(files).filter("started_ms IS NOT NULL")
    exploded = planned.selectExpr(
        "stream_name",
        "struct(started_ms, ends, committed_at) AS batch",
        "posexplode(array(batch_id, try_add(batch_id, 1))) AS (is_before, batch_id)",
    )
    batch_pairs = exploded.groupBy(*BATCH_KEY).agg(
        expr("max(IF(is_before = 0, batch, NULL)) AS own"),
        expr("max(IF(is_before = 1, batch, NULL)) AS before"),
    )
    start_offset_sql = "coalesce(get(filter(before.ends, b -> b.topic = e.topic AND b.part = e.part), 0).end_offset, 0)"
    offset_range_sql = (
        "named_struct('topic', e.topic, 'msg_partition', try_cast(e.part AS INT), "
        f"'start_offset', {start_offset_sql}, 'end_offset', e.end_offset)"
    )
    return (
        batch_pairs.filter("own IS NOT NULL")
        .selectExpr(
            *BATCH_KEY,
            "own.started_ms",
            "own.started_ms - before.started_ms AS gap_ms",
            "unix_millis(own.committed_at) - own.started_ms AS duration_ms",
            f"IF(before IS NOT NULL, transform(own.ends, e -> {offset_range_sql}), NULL) AS spans",
        )
        .withColumn(
            "records",
            expr(
                "aggregate(spans, 0L, (total, s) -> total + s.end_offset - s.start_offset)"
            ),
        )
    )


def get_committed_end_offsets(files: DataFrame) -> DataFrame:
    """Return ``topic, msg_partition, end_offset, committed_at`` for every partition of every committed batch."""
    return (
        get_logged_batches(files)
        .filter("committed_at IS NOT NULL")
        .selectExpr("inline(ends)", "committed_at")
        .selectExpr(
            "topic",
            "try_cast(part AS INT) AS msg_partition",
            "end_offset",
            "committed_at",
        )
        .filter("msg_partition IS NOT NULL")
    )


def committed_positions(files: DataFrame) -> DataFrame:
    """Return the ``topic, msg_partition, committed_offset`` to resume from on restart. Missing partitions start at 0."""
    return (
        get_committed_end_offsets(files)
        .groupBy("topic", "msg_partition")
        .agg(F.max("end_offset").alias("committed_offset"))
    )

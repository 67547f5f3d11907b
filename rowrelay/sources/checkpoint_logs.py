"""Read Structured Streaming checkpoint directories."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    format_string,
    regexp_extract,
    regexp_replace,
    substring_index,
)

from rowrelay.functions.values import sum_columns
from rowrelay.operators.checkpoints import committed_positions, get_logged_batches
from rowrelay.operators.ordered import number_order, with_preceding
from rowrelay.support.files import Files
from rowrelay.support.frames import (
    create_local_df,
    create_empty_df,
    enable_shuffle_reuse,
)

LOG_FILE_COLUMNS = {
    "file_path": "string",
    "file_text": "string",
    "modified_at": "timestamp",
}

_LOG_OFFSET_PATTERN = r'\{"logOffset":(\d+)\}\z'


def read_log_files(spark: SparkSession, checkpoint_glob: str) -> DataFrame:
    """Return one row per offset or commit log file under a checkpoint path or a glob such as ``root/*``."""
    pattern = f"{checkpoint_glob.rstrip('/')}/{{offsets,commits}}"
    if not Files(spark, checkpoint_glob).matches_any(pattern):
        return create_empty_df(spark, LOG_FILE_COLUMNS)
    files_df = spark.read.format("binaryFile").load(pattern)
    contents_df = files_df.select(
        substring_index("path", "/", -3).alias("file_path"),
        col("content").cast("string").alias("file_text"),
        col("modificationTime").alias("modified_at"),
    )
    # The scan skips empty files, so recover them from the input file listing.
    paths = [("/".join(unquote(uri).split("/")[-3:]),) for uri in files_df.inputFiles()]
    return (
        create_local_df(spark, paths, {"file_path": "string"})
        .join(contents_df, "file_path", "left")
        .fillna("")
    )


def read_committed_files(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Return the ``file_name`` of every input file that a file stream has read in a committed batch."""
    last_batch_id = (
        get_logged_batches(read_log_files(spark, checkpoint))
        .filter("has_commit")
        .agg(F.max("batch_id"))
        .first()[0]
    )
    if last_batch_id is None:
        return create_empty_df(spark, {"file_name": "string"})
    return (
        _read_listed_files(spark, checkpoint)
        .filter(col("listing_no") <= last_batch_id)
        .select("file_name")
    )


def with_record_offsets(checkpoint: str, record_counts: DataFrame) -> DataFrame:
    """Return a file stream's checkpoint logs with each ``logOffset`` replaced by the cumulative record count.

    ``record_counts`` holds the ``count`` of records for each ``file_name``.
    """
    spark = record_counts.sparkSession
    listings = (
        _read_listed_files(spark, checkpoint)
        .distinct()
        .join(record_counts, "file_name", "left")
        .groupBy("listing_no")
    )
    listings = enable_shuffle_reuse(listings.agg(*sum_columns("count")))
    listings = with_preceding(
        listings, number_order("listing_no"), before=("sum", "count")
    )
    log_offset = regexp_extract("file_text", _LOG_OFFSET_PATTERN, 1).try_cast("bigint")
    logs = (
        read_log_files(spark, checkpoint)
        .withColumn("listing_no", log_offset)
        .join(listings, "listing_no", "left")
    )
    end_offset_json = format_string(
        '{"records":{"0":%d}}', expr("coalesce(before, 0) + count")
    )
    return logs.withColumn(
        "file_text", regexp_replace("file_text", _LOG_OFFSET_PATTERN, end_offset_json)
    ).select(*LOG_FILE_COLUMNS)


def _read_listed_files(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Return ``listing_no, file_name`` for the input files that a file stream has discovered."""
    path = f"{checkpoint}/sources/0"
    if not Files(spark, path).exists(path):
        return create_empty_df(spark, {"listing_no": "bigint", "file_name": "string"})
    source_log = spark.read.schema("path string, batchId bigint").json(path)
    return source_log.selectExpr(
        "batchId AS listing_no", "substring_index(path, '/', -1) AS file_name"
    )


def get_restart_offsets(log_files: DataFrame, topic: str) -> dict[str, dict[int, int]]:
    """Return a topic's committed offset for each Kafka partition, for use as a stream's starting offsets."""
    positions = committed_positions(log_files).filter(col("topic") == topic).collect()
    return {topic: {row.msg_partition: row.committed_offset for row in positions}}

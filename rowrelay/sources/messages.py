"""Message sources with a common schema: a Kafka broker, or a Parquet folder of records copied from one."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from rowrelay.datasets import to_schema_ddl
from rowrelay.operators import checkpoints
from rowrelay.operators.envelope import MESSAGE_COLUMNS
from rowrelay.sources import checkpoint_logs
from rowrelay.sources.parquet import DEFAULT_BATCH_BYTES, stream_parquet
from rowrelay.support.frames import create_local_df, ensure_parallelism

_BROKER_COLUMNS = (
    "key",
    "value",
    "topic",
    "partition",
    "offset",
    "timestamp",
    "timestampType",
)
# The Kafka connector's sentinel value for a partition's earliest available offset.
_EARLIEST_OFFSET = -2

Offsets = Mapping[str, Mapping[int, int]]
"""The first offset to read, by topic and partition."""


@dataclass(frozen=True)
class FolderSource:
    """Kafka records stored as Parquet. Micro-batches are limited by ``max_files`` if set, else by ``max_bytes``."""

    path: str
    max_files: int | None = None
    max_bytes: int = DEFAULT_BATCH_BYTES

    def read(
        self, spark: SparkSession, topics: Sequence[str] | None = None
    ) -> DataFrame:
        messages = spark.read.schema(to_schema_ddl(MESSAGE_COLUMNS)).parquet(self.path)
        return (
            messages if topics is None else messages.filter(col("topic").isin(*topics))
        )

    def stream(
        self,
        spark: SparkSession,
        topics: Sequence[str],
        start_offsets: Offsets | None = None,
    ) -> DataFrame:
        """Stream the topics. Partitions missing from ``start_offsets`` are read from the earliest offset."""
        messages = stream_parquet(
            spark, self.path, MESSAGE_COLUMNS, self.max_files, self.max_bytes
        )
        messages = messages.filter(col("topic").isin(*topics))
        offset_rows = [
            (topic, *entry)
            for topic, partitions in (start_offsets or {}).items()
            for entry in partitions.items()
        ]
        if not offset_rows:
            return messages
        offsets_df = create_local_df(
            spark,
            offset_rows,
            {"topic": "string", "msg_partition": "int", "first": "bigint"},
        )
        return (
            messages.join(broadcast(offsets_df), ["topic", "msg_partition"], "left")
            .filter("msg_offset >= coalesce(first, 0)")
            .select(*MESSAGE_COLUMNS)
        )

    def append(self, messages: DataFrame) -> None:
        messages.select(*MESSAGE_COLUMNS).write.mode("append").parquet(self.path)

    def committed_positions(
        self, spark: SparkSession, topics: Sequence[str], checkpoint: str
    ) -> DataFrame:
        """Return ``topic, msg_partition, committed_offset``, derived from the checkpoint's committed files."""
        messages = self.read(spark, topics).withColumn(
            "file_name", col("_metadata.file_name")
        )
        last_offsets = messages.groupBy("file_name", "topic", "msg_partition").agg(
            F.max("msg_offset").alias("last_offset")
        )
        committed_df = last_offsets.join(
            checkpoint_logs.read_committed_files(spark, checkpoint),
            "file_name",
            "left_semi",
        )
        return committed_df.groupBy("topic", "msg_partition").agg(
            expr("max(last_offset) + 1 AS committed_offset")
        )

    def progress_logs(
        self, spark: SparkSession, topics: Sequence[str], checkpoint: str
    ) -> DataFrame:
        """Return the checkpoint's log files with offsets converted to Kafka-style record offsets."""
        record_counts = (
            self.read(spark, topics)
            .groupBy(col("_metadata.file_name").alias("file_name"))
            .count()
        )
        return checkpoint_logs.with_record_offsets(checkpoint, record_counts)


@dataclass(frozen=True)
class KafkaSource:
    """Topics on a Kafka broker. Requires Spark's Kafka connector on the classpath.

    ``max_offsets`` limits the records per micro-batch, and ``min_partitions`` splits the read over more tasks
    than the topic has partitions. ``options`` are passed to the connector unchanged.
    """

    bootstrap_servers: str
    starting_offsets: str = "earliest"
    max_offsets: int | None = None
    min_partitions: int | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(
        self, spark: SparkSession, topics: Sequence[str] | None = None
    ) -> DataFrame:
        return from_kafka_records(
            spark.read.format("kafka").options(**self.read_options(topics)).load()
        )

    def stream(
        self,
        spark: SparkSession,
        topics: Sequence[str],
        start_offsets: Offsets | None = None,
    ) -> DataFrame:
        """Stream the topics. If ``start_offsets`` lists any partition, the rest are read from the earliest offset."""
        partition_counts = (
            self.partition_counts(spark, topics)
            if start_offsets and any(start_offsets.values())
            else {}
        )
        options = self.stream_options(topics, start_offsets, partition_counts)
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )

    def append(self, messages: DataFrame) -> None:
        """Publish the messages with at-least-once delivery. Kafka partitions them by message key."""
        records = messages.selectExpr("msg_key AS key", "msg_value AS value", "topic")
        records.write.format("kafka").options(**self._connection()).save()

    def committed_positions(
        self, spark: SparkSession, topics: Sequence[str], checkpoint: str
    ) -> DataFrame:
        """Return ``topic, msg_partition, committed_offset`` from the stream's checkpoint."""
        logs = checkpoint_logs.read_log_files(spark, checkpoint)
        return checkpoints.committed_positions(logs).filter(col("topic").isin(*topics))

    def progress_logs(
        self, spark: SparkSession, topics: Sequence[str], checkpoint: str
    ) -> DataFrame:
        return checkpoint_logs.read_log_files(spark, checkpoint)

    def read_options(self, topics: Sequence[str] | None) -> dict[str, str]:
        options = self._connection()
        options.update(
            {"subscribePattern": ".*"}
            if topics is None
            else {"subscribe": ",".join(topics)}
        )
        if self.min_partitions:
            options["minPartitions"] = str(self.min_partitions)
        return options

    def stream_options(
        self,
        topics: Sequence[str],
        start_offsets: Offsets | None = None,
        partition_counts: Mapping[str, int] | None = None,
    ) -> dict[str, str]:
        """Build the streaming options. The connector requires starting offsets for either all partitions or none."""
        options = self.read_options(topics) | {"startingOffsets": self.starting_offsets}
        if start_offsets and any(start_offsets.values()):
            defaults = {
                topic: dict.fromkeys(
                    range((partition_counts or {}).get(topic, 0)), _EARLIEST_OFFSET
                )
                for topic in topics
            }
            options["startingOffsets"] = json.dumps(
                {t: {**defaults[t], **start_offsets.get(t, {})} for t in topics}
            )
        if self.max_offsets:
            options["maxOffsetsPerTrigger"] = str(self.max_offsets)
        return options

    def partition_counts(
        self, spark: SparkSession, topics: Sequence[str]
    ) -> dict[str, int]:
        """Fetch partition counts with the connector's Kafka AdminClient, since a read would miss empty partitions."""
        properties = spark._jvm.java.util.Properties()
        for name, value in self._connection().items():
            if name.startswith("kafka."):
                properties.setProperty(name.removeprefix("kafka."), value)
        with closing(
            getattr(spark._jvm, "org.apache.kafka.clients.admin.AdminClient").create(
                properties
            )
        ) as admin:
            descriptions = admin.describeTopics([*topics]).allTopicNames().get()
            return {topic: descriptions[topic].partitions().size() for topic in topics}

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.bootstrap_servers, **self.options}


MessageSource = FolderSource | KafkaSource


def from_kafka_records(records: DataFrame) -> DataFrame:
    return records.select(*_BROKER_COLUMNS).toDF(*MESSAGE_COLUMNS)


def get_next_offsets(messages: DataFrame) -> dict[int, int]:
    """Return the offset after the last message in each Kafka partition of a single topic."""
    return dict(
        messages.groupBy("msg_partition").agg(F.max("msg_offset") + 1).collect()
    )


def repartition_for_parsing(messages: DataFrame) -> DataFrame:
    """Repartition so that parsing uses all cores, even with a few large row groups or a single-partition topic."""
    # Hash the offset: with the raw column, Spark would eliminate the post-parse shuffle that plan branches reuse.
    return ensure_parallelism(messages, xxhash64("msg_offset"))

"""Run change message consumers as Structured Streaming queries."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from itertools import permutations
from typing import Protocol

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rowrelay.sources.messages import MessageSource, Offsets, repartition_for_parsing

log = logging.getLogger(__name__)

_POLL_SECONDS = 0.2


class Consumer(Protocol):
    """Applies each batch of messages atomically and idempotently."""

    topics: Sequence[str]

    def apply(self, messages: DataFrame) -> object: ...


class StreamFailure(RuntimeError):
    """Raised when a streaming query terminates with an error."""


def follow(
    spark: SparkSession,
    source: MessageSource,
    consumer: Consumer,
    checkpoint_path: str,
    trigger_seconds: float | None = None,
    start: Offsets | None = None,
) -> StreamingQuery:
    """Start the consumer's streaming query from its checkpoint, or from ``start`` if there is none.

    With ``trigger_seconds``, the query runs until stopped. Otherwise, it terminates after processing the messages
    available at startup. A failed batch terminates the query with its error and is retried on restart.
    """

    def apply_batch(messages: DataFrame, batch_id: int) -> None:
        log.info(
            "%s batch %d: %s",
            ", ".join(consumer.topics),
            batch_id,
            consumer.apply(repartition_for_parsing(messages)),
        )

    writer = source.stream(spark, consumer.topics, start).writeStream.foreachBatch(
        apply_batch
    )
    return configure_writer(writer, checkpoint_path, trigger_seconds).start()


def run_available_now(
    spark: SparkSession,
    source: MessageSource,
    consumer: Consumer,
    checkpoint_path: str,
    start: Offsets | None = None,
) -> None:
    """Process all currently available messages, then return."""
    await_termination(
        {
            ", ".join(consumer.topics): follow(
                spark, source, consumer, checkpoint_path, start=start
            )
        }
    )


def run_streams(
    spark: SparkSession,
    source: MessageSource,
    consumers: Mapping[str, Consumer],
    checkpoint_root: str,
    trigger_seconds: float | None = None,
    starting_offsets: Mapping[str, Offsets] | None = None,
) -> None:
    """Run one query per consumer, each checkpointed at ``<root>/<name>``, until all terminate or one fails."""
    for name, other in permutations(consumers, 2):
        if f"{name}/".lower().startswith(f"{other}/".lower()):
            raise ValueError(
                f"the checkpoint of {name} would lie inside that of {other}"
            )
    queries = {}
    try:
        for name, consumer in consumers.items():
            checkpoint_path = f"{checkpoint_root.rstrip('/')}/{name}"
            queries[name] = follow(
                spark,
                source,
                consumer,
                checkpoint_path,
                trigger_seconds,
                (starting_offsets or {}).get(name),
            )
        await_termination(queries)
    finally:
        _stop_queries(queries)


def configure_writer(
    writer: DataStreamWriter, checkpoint_path: str, trigger_seconds: float | None
) -> DataStreamWriter:
    writer = writer.option("checkpointLocation", checkpoint_path)
    if trigger_seconds is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=f"{int(trigger_seconds * 1000)} milliseconds")


def await_termination(queries: Mapping[str, StreamingQuery]) -> None:
    """Wait for all queries to terminate. On a failure or interrupt, stop the remaining queries and raise."""
    active_queries = dict(queries)
    try:
        while active_queries:
            for name, query in [*active_queries.items()]:
                try:
                    if query.awaitTermination(_POLL_SECONDS):
                        del active_queries[name]
                except StreamingQueryException as error:
                    raise StreamFailure(f"the stream of {name} failed") from error
    finally:
        _stop_queries(active_queries)


def _stop_queries(queries: Mapping[str, StreamingQuery]) -> None:
    for query in queries.values():
        if query.isActive:
            query.stop()

"""Working tables for the plans. They are stored in scratch space, so a plan never modifies its input folder."""

from __future__ import annotations

from datetime import UTC, datetime

from rowrelay.datasets import Dataset
from rowrelay.jobs.replica import Replica
from rowrelay.plans.tables import Tables
from rowrelay.sources.messages import Offsets
from rowrelay.streaming.runner import Consumer, run_available_now
from rowrelay.support.scratch import allocate_scratch_path

LOAD_TIME = datetime(2024, 8, 1, tzinfo=UTC)


def create_table(
    tables: Tables, dataset: Dataset, seed_table_name: str | None = None
) -> Replica:
    """Create a keyed table in scratch space, either empty or initialized from the named input table."""
    table = Replica(
        tables.spark, allocate_scratch_path(tables.spark, dataset.name), dataset
    )
    if seed_table_name:
        table.start_from(tables.path(seed_table_name))
    return table


def stream_to_consumer(
    tables: Tables, consumer: Consumer, starting_offsets: Offsets | None = None
) -> None:
    """Stream all available messages to the consumer with a new checkpoint, from ``starting_offsets`` if given."""
    run_available_now(
        tables.spark,
        tables.message_source(),
        consumer,
        allocate_scratch_path(tables.spark, "checkpoint"),
        starting_offsets,
    )

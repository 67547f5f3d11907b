"""Segment compaction, which keeps reads fast while writes stay small."""

from __future__ import annotations

import logging
import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, lit

from rowrelay.operators.sieve import get_prefilter_capacity
from rowrelay.storage import layouts
from rowrelay.storage.store import (
    ConflictError,
    Segment,
    Store,
    Table,
    Transaction,
    Writes,
)
from rowrelay.support.frames import create_empty_df

log = logging.getLogger(__name__)

MAX_SEGMENTS = 12
GRACE_SECONDS = 6 * 3600


def compact(store: Store, table: Table, row_filter: Column | None = None) -> None:
    """Rewrite the whole table as one segment, unless it is already compacted.

    ``row_filter`` selects the merged rows to keep. Filtering changes data, so other writers must be paused.
    """
    with store.transaction(
        Writes.FILES_ONLY if row_filter is None else Writes.DERIVED
    ) as txn:
        segments = txn.segments_of(table)
        is_compacted = len(segments) < 2 and all(
            s.buckets or not table.bucketed for s in segments
        )
        if not is_compacted or (
            row_filter is not None
            and not txn.scan(table).filter(~row_filter.eqNullSafe(True)).isEmpty()
        ):
            _merge_segments(txn, table, segments, row_filter)


def run_maintenance(
    store: Store,
    tables: Sequence[Table],
    max_segments: int = MAX_SEGMENTS,
    grace_seconds: float = GRACE_SECONDS,
) -> None:
    """Run maintenance after a micro-batch: compact small segments if there are too many, and remove expired ones."""
    try:
        with store.transaction(Writes.FILES_ONLY) as txn:
            for table in tables:
                if len(txn.segments_of(table)) > max_segments:
                    _merge_segments(
                        txn, table, select_smallest_tier(txn.segments_of(table))
                    )
                if table.bucketed and _needs_buckets(store, txn.segments_of(table)):
                    _merge_segments(txn, table, txn.segments_of(table))
    except ConflictError:
        log.info("%s: another job merged the same segments first", store.path)
    store.release(grace_seconds)


def find_expired_files(store: Store, grace_seconds: float = GRACE_SECONDS) -> DataFrame:
    """Return ``kind, path`` for the segments and commit files superseded for longer than the grace period.

    A run deletes only the files it wrote. This list is meant for the storage system's own expiry process, which
    should delete segments first. It may include paths that have already been deleted.
    """
    latest_version = store.snapshot().number
    if not latest_version:
        return create_empty_df(store.spark, {"kind": "string", "path": "string"})
    reader = store.spark.read.schema(
        "committed_ms bigint, retired array<string>"
    ).option("ignoreMissingFiles", True)
    expired_df = reader.json(f"{store.path}/_commits").filter(
        f"committed_ms <= {(time.time() - grace_seconds) * 1000:.0f}"
    )
    commits = expired_df.filter(
        f"CAST(substring_index(_metadata.file_name, '.', 1) AS BIGINT) < {latest_version}"
    )
    folder = lit(f"{store.path}/_commits/")
    commits = commits.select(
        lit("commit").alias("kind"), concat(folder, "_metadata.file_name").alias("path")
    )
    return expired_df.selectExpr(
        "'segment' AS kind", "explode(retired) AS path"
    ).unionByName(commits)


def select_smallest_tier(segments: Sequence[Segment]) -> list[Segment]:
    """Select the two smallest segments, then add more until one has more rows than all smaller ones combined.

    A row is rewritten only when its segment roughly doubles, so write amplification is logarithmic, and a
    large base segment is not rewritten until the deltas reach a comparable size.
    """
    sorted_segments = sorted(segments, key=lambda segment: segment.rows)
    tier = sorted_segments[:2]
    for segment in sorted_segments[2:]:
        if segment.rows > sum(smaller.rows for smaller in tier):
            break
        tier.append(segment)
    return tier


def _needs_buckets(store: Store, segments: Sequence[Segment]) -> bool:
    """Check whether the deltas are too large for the prefilter that lets reads avoid shuffling an unbucketed base."""
    *deltas, base = sorted(segments, key=lambda segment: segment.rows) or [None]
    return (
        bool(deltas)
        and not base.buckets
        and sum(s.rows for s in deltas) > get_prefilter_capacity(store.spark)
    )


def _merge_segments(
    txn: Transaction,
    table: Table,
    segments: Sequence[Segment],
    row_filter: Column | None = None,
) -> None:
    df = txn.scan(table, segments)
    row_count = sum(segment.rows for segment in segments)
    layout = {}
    # Each segment is already merged by key, so there is no key skew. The merge below reuses this shuffle.
    if table.bucketed:
        layout["buckets"] = layouts.get_bucket_count(row_count)
        df = df.repartition(layout["buckets"], *table.key)
    else:
        df = df.repartitionByRange(*table.key) if table.key else df.hint("rebalance")
        if table.has_ranges and row_count > layouts.ROWS_PER_FILE:
            layout["block_bits"] = layouts.block_bits(
                row_count, min(s.low for s in segments), max(s.high for s in segments)
            )
    df = table.folded(df)
    # A long compaction would always lose commit conflicts to a stream's short ones, so let both commit when safe.
    txn.retire(
        segments, exclusively=row_filter is not None or not table.ignores_repeats
    )
    txn.add(
        table,
        df if row_filter is None else df.filter(row_filter),
        already_folded=True,
        **layout,
    )

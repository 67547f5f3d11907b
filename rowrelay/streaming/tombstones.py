"""Match delete events to the tombstones that allow log compaction to remove their keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    isnull,
    lit,
    struct,
    unix_micros,
)

from rowrelay.functions.clock import MICROS_PER_MINUTE, floor_div
from rowrelay.operators.envelope import (
    POSITION_COLUMNS,
    decode_headers,
    deduplicate_messages,
    may_have_op,
)
from rowrelay.operators.ordered import log_order, with_following
from rowrelay.operators.skew import fits_broadcast, join_lookup
from rowrelay.storage import folds
from rowrelay.storage.store import Table, Transaction
from rowrelay.streaming.view import Batch, View, hour_no
from rowrelay.support.frames import union_all
from rowrelay.support.scratch import cached

TOLERANCE = 10 * MICROS_PER_MINUTE

_MESSAGE_SCHEMA = {
    "hour_no": "bigint",
    "dataset": "string",
    "msg_partition": "int",
    "msg_offset": "bigint",
    "msg_key": "binary",
    "sent": "bigint",
}
_JOIN_KEYS = ("dataset", "msg_partition", "msg_key")

_TOMBSTONES_TABLE = Table(
    "tombstones", _MESSAGE_SCHEMA, key=(*_MESSAGE_SCHEMA,), fold=folds.any_row
)
_DELETES_TABLE = Table(
    "deletes",
    {**_MESSAGE_SCHEMA, "id": "bigint", "tombstone_offset": "bigint"},
    key=(*_MESSAGE_SCHEMA, "id"),
    fold=folds.aggregate_columns(tombstone_offset="min"),
)


class DeleteTombstones(View):
    """Tracks each delete and its tombstone offset, which is null until matched. Either message may arrive first."""

    tables = (_TOMBSTONES_TABLE, _DELETES_TABLE)

    def read(self) -> DataFrame:
        return (
            self.store.snapshot()
            .read(_DELETES_TABLE)
            .select("dataset", *POSITION_COLUMNS, "id", "tombstone_offset")
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        is_delete_or_tombstone = "reason IS NULL AND op = 'd' OR reason = 'null_value' AND msg_key IS NOT NULL"
        decoded = decode_headers(
            messages.filter(isnull("msg_value") | may_have_op("d")), self.datasets
        ).filter(is_delete_or_tombstone)
        return deduplicate_messages(
            decoded,
            hour_no(),
            "msg_key",
            unix_micros("msg_timestamp").alias("sent"),
            "id",
        )

    def update(self, txn: Transaction, batch: Batch) -> None:
        def read_state(table: Table) -> DataFrame:
            return _filter_nearby_messages(
                txn.scan_ranges(table, batch.widened(1, 1)), batch.rows, batch.size
            )

        new_tombstones = batch.rows.filter("id IS NULL").drop("id")
        tombstones = union_all([new_tombstones, read_state(_TOMBSTONES_TABLE)])
        deletes = union_all(
            [
                batch.rows.filter("id IS NOT NULL"),
                read_state(_DELETES_TABLE).drop("tombstone_offset"),
            ]
        )
        with cached(_find_candidate_tombstones(deletes, tombstones)) as candidates:
            matches = [candidates]
            unresolved = candidates.filter("doubtful").select(*deletes.columns)
            if count := unresolved.count():
                matches.append(
                    _find_exact_tombstones(
                        unresolved,
                        _filter_nearby_messages(tombstones, unresolved, count),
                    )
                )
            txn.add(_DELETES_TABLE, union_all(matches))
        txn.add(_TOMBSTONES_TABLE, new_tombstones, already_folded=True)


def _filter_nearby_messages(
    messages: DataFrame, reference_df: DataFrame, reference_count: int
) -> DataFrame:
    """Keep messages whose join key appears in ``reference_df`` in the same or an adjacent hour."""
    hours = expr("explode(sequence(hour_no - 1, hour_no + 1)) AS hour_no")
    lookup_df = reference_df.select(
        *_JOIN_KEYS, hours, lit(True).alias("wanted")
    ).distinct()
    can_broadcast = fits_broadcast(messages.sparkSession, 3 * reference_count)
    return (
        join_lookup(
            messages, lookup_df, [*_JOIN_KEYS, "hour_no"], "msg_offset", can_broadcast
        )
        .filter("wanted")
        .drop("wanted")
    )


def _find_candidate_tombstones(deletes: DataFrame, tombstones: DataFrame) -> DataFrame:
    """Find each delete's next tombstone among those within ``TOLERANCE`` of its time bucket.

    If the candidate is not within ``TOLERANCE`` of the delete itself, the row is flagged ``doubtful`` and needs
    an exact search.
    """

    def time_bucket(shift: int) -> Column:
        return floor_div(col("sent") + shift, 2 * TOLERANCE)

    nearby_buckets = explode(array(time_bucket(-TOLERANCE), time_bucket(TOLERANCE)))
    candidates = _with_next_tombstone_in_slot(
        deletes.withColumn("slot", time_bucket(0)),
        tombstones.withColumn("slot", nearby_buckets),
    )
    within_tolerance = f"abs(next.sent - sent) <= {TOLERANCE}"
    return candidates.selectExpr(
        "*",
        f"IF({within_tolerance}, next.msg_offset, NULL) AS tombstone_offset",
        f"NOT {within_tolerance} AS doubtful",
    )


def _find_exact_tombstones(deletes: DataFrame, tombstones: DataFrame) -> DataFrame:
    """Cover each delete's tolerance window exactly with power-of-two intervals and find the next tombstone in each.

    The lowest resulting offset is the match. Each row is replicated at most a few dozen times, whereas joining on
    the key would produce the Cartesian product of a hot key's deletes and tombstones.
    """
    levels = f"explode(sequence(0, {(2 * TOLERANCE).bit_length() - 1})) AS level"
    delete_intervals = (
        deletes.selectExpr("*", levels)
        .selectExpr(
            "*",
            f"shiftright(sent - {TOLERANCE} - 1, level) + 1 AS first",
            f"shiftright(sent + {TOLERANCE} + 1, level) - 1 AS last",
        )
        .filter("first <= last")
        .withColumn("piece", expr("explode(array(first, last))"))
    )
    tombstone_intervals = tombstones.selectExpr("*", levels).withColumn(
        "piece", expr("shiftright(sent, level)")
    )
    interval_key = struct("level", "piece")
    matches = _with_next_tombstone_in_slot(
        delete_intervals.withColumn("slot", interval_key),
        tombstone_intervals.withColumn("slot", interval_key),
    )
    return matches.select(
        *deletes.columns, col("next.msg_offset").alias("tombstone_offset")
    )


def _with_next_tombstone_in_slot(
    deletes: DataFrame, tombstones: DataFrame
) -> DataFrame:
    tombstone_agg = ("min", "IF(id IS NULL, struct(msg_offset, sent), NULL)")
    combined = with_following(
        union_all([deletes, tombstones]),
        log_order(*_JOIN_KEYS, "slot"),
        next=tombstone_agg,
    )
    return combined.filter("id IS NOT NULL").drop("slot")

"""A primary-key table populated from snapshots, CDC events and direct edits.

Every stored row has a rank. The highest-ranked row for each key is the current one, regardless of write order:

* a snapshot row has no log position, so any change supersedes it;
* a CDC event ranks by partition and offset, so a replayed or late event never overwrites a newer one;
* a direct edit takes the log position of the row it replaces plus the commit's revision, so it supersedes that row
  and its replays, and is superseded by the next CDC event.

A delete is stored as a tombstone with its own rank, which prevents a late insert from restoring the key.
"""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, current_timestamp, expr, lit

from rowrelay.datasets import Dataset
from rowrelay.functions.bitmaps import bit_mask, bitmap_word_index
from rowrelay.operators.envelope import MESSAGE_COLUMNS
from rowrelay.operators.sieve import prefilter_by_keys
from rowrelay.storage import folds
from rowrelay.storage.store import Snapshot, Store, Table, Transaction, Writes
from rowrelay.support.files import Files
from rowrelay.support.scratch import cached

QUARANTINE_TABLE = Table(
    "quarantine",
    {"dataset": "string", "reason": "string", **MESSAGE_COLUMNS},
    key=("msg_offset", "msg_partition", "topic"),
    fold=folds.any_row,
    ignores_repeats=True,
)

RANK_COLUMNS = ("_partition", "_offset", "_revision")
_METADATA_COLUMNS = {
    "_partition": "int",
    "_offset": "bigint",
    "_revision": "bigint",
    "_deleted": "boolean",
    "_changed_at": "timestamp",
}


class KeyedTable:
    def __init__(self, spark: SparkSession, path: str, dataset: Dataset):
        self.store = Store(spark, path)
        self.dataset = dataset
        self.key = dataset.key
        self.rows = Table(
            "rows",
            {**dataset.columns, **_METADATA_COLUMNS},
            key=(dataset.key,),
            fold=folds.keep_highest_ranked(*RANK_COLUMNS),
            ignores_repeats=True,
            bucketed=True,
        )

    def transaction(
        self, write_mode: Writes = Writes.DERIVED
    ) -> AbstractContextManager[Transaction]:
        return self.store.transaction(write_mode)

    def read(
        self, *metadata_columns: Column | str, at: Snapshot | None = None
    ) -> DataFrame:
        """Return the non-deleted rows as of snapshot ``at``, which defaults to the latest.

        ``metadata_columns`` are added to the result. They can reference ``_partition`` and ``_offset``, which are
        null unless the row came from the CDC log, and ``_revision``, which is null unless it came from a direct edit.
        """
        return (
            self.ranked(at)
            .filter("_deleted IS NOT TRUE")
            .select(*self.dataset.columns, *metadata_columns)
        )

    def greatest_key(self, at: Snapshot | None = None) -> int:
        """Return the maximum key among non-deleted rows, or 0 if the table is empty."""
        return self.read(at=at).agg(F.max(self.key)).first()[0] or 0

    def quarantined(self) -> DataFrame:
        return self.store.snapshot().read(QUARANTINE_TABLE)

    def ranked(self, at: Snapshot | None = None) -> DataFrame:
        """Return the highest-ranked row for each key, including tombstones.

        Avoids shuffling the largest segment by using its buckets, or a key prefilter until maintenance buckets it.
        """
        at = at or self.store.snapshot()
        segments = sorted(at.segments_of(self.rows), key=lambda segment: -segment.rows)
        if len(segments) < 2:
            return at.read(self.rows)
        base_df = at.scan(self.rows, segments[:1])
        delta_df = at.scan(self.rows, segments[1:])
        if segments[0].buckets:
            newer_df = self.rows.folded(self._unbeaten(delta_df, base_df, ">"))
            return self._unbeaten(base_df, delta_df, ">=").unionByName(newer_df)
        if segments[0].rows < 2 * sum(segment.rows for segment in segments[1:]):
            return at.read(self.rows)
        in_range = col(self.key).between(
            min(s.low for s in segments[1:]), max(s.high for s in segments[1:])
        )
        candidates_df, unchanged_df = prefilter_by_keys(
            base_df, delta_df, self.key, in_range
        )
        return unchanged_df.unionByName(
            self.rows.folded(candidates_df.unionByName(delta_df))
        )

    def start_from(self, parquet_path: str) -> KeyedTable:
        """Register existing Parquet as the initial snapshot without copying it. Raises on null or duplicate keys.

        The files are never modified and must remain in place until the table is compacted. This call is idempotent.
        """
        path = Files(self.store.spark, parquet_path).qualified(parquet_path)
        with self.transaction() as txn:
            if txn.marks.get("started_from") == path:
                return self
            if txn.segments_of(self.rows):
                raise ValueError(f"{self.store.path} holds rows already")
            keys = self.store.spark.read.schema(
                f"`{self.key}` {self.dataset.key_field.type}"
            ).parquet(path)
            row_count, min_key, max_key = self._checked_keys(keys, parquet_path)
            if row_count:
                txn.attach(self.rows, path, rows=row_count, low=min_key, high=max_key)
            txn.marks["started_from"] = path
        return self

    def add_snapshot(self, txn: Transaction, df: DataFrame) -> int:
        """Write snapshot rows, which rank below all CDC events, including those already applied.

        Raises on null or duplicate keys, and on keys from an earlier snapshot, since the two rows would tie on rank.
        """
        existing_keys = (
            txn.scan(self.rows)
            .filter("_offset IS NULL AND _revision IS NULL")
            .select(self.key)
            .distinct()
        )
        self._checked_keys(df.select(self.key).union(existing_keys), "the snapshot")
        return txn.add(self.rows, self._with_bookkeeping(df), already_folded=True)

    def add_last_changes(self, txn: Transaction, changes: DataFrame) -> int:
        """Append one valid change per key. No existing data is read, so the cost depends only on the batch."""
        return txn.add(self.rows, self.rows_of_changes(changes), already_folded=True)

    def rows_of_changes(self, changes: DataFrame) -> DataFrame:
        value_exprs = [
            f"IF(op = 'd', NULL, after.`{f.column}`) AS `{f.column}`"
            for f in self.dataset.value_fields
        ]
        return changes.selectExpr(
            f"id AS `{self.key}`",
            *value_exprs,
            "msg_partition AS _partition",
            "msg_offset AS _offset",
            "CAST(NULL AS BIGINT) AS _revision",
            "op = 'd' AS _deleted",
            "msg_timestamp AS _changed_at",
        )

    def edit(
        self, txn: Transaction, df: DataFrame, deleted: Column | None = None
    ) -> int:
        """Upsert the rows, or delete their keys where ``deleted`` is true. Keys must be unique."""
        edits = df.withColumns(
            {
                "_deleted": lit(False) if deleted is None else deleted,
                "_revision": lit(txn.revision + 1),
                "_changed_at": current_timestamp(),
            }
        )
        txn.revision += 1
        managed_segments = [
            segment for segment in txn.segments_of(self.rows) if not segment.external
        ]
        if not managed_segments:
            return txn.add(
                self.rows, self._with_bookkeeping(edits), already_folded=True
            )
        with cached(edits):
            edits_with_positions = edits.join(
                self._log_positions(txn.scan(self.rows, managed_segments), edits),
                self.key,
                "left",
            )
            return txn.add(self.rows, edits_with_positions, already_folded=True)

    def delete(self, txn: Transaction, keys: DataFrame) -> int:
        """Write a tombstone for each key, whether or not it exists in the table. Keys must be unique."""
        null_exprs = [
            f"NULL AS `{field.column}`" for field in self.dataset.value_fields
        ]
        return self.edit(
            txn, keys.selectExpr(f"`{self.key}`", *null_exprs), deleted=lit(True)
        )

    def _log_positions(self, stored_df: DataFrame, edits: DataFrame) -> DataFrame:
        """Return the highest log position for each edited key. Other keys are filtered out before the shuffle."""
        min_key, max_key = edits.agg(F.min(self.key), F.max(self.key)).first()
        prefiltered = prefilter_by_keys(
            stored_df.filter("_offset IS NOT NULL"),
            edits,
            self.key,
            col(self.key).between(min_key, max_key),
        )
        positions = prefiltered.candidates.groupBy(self.key).agg(
            expr("max(struct(_partition, _offset)) AS position")
        )
        return positions.select(self.key, "position.*")

    def _unbeaten(
        self, df: DataFrame, other_df: DataFrame, comparison_op: str
    ) -> DataFrame:
        """Drop rows outranked on their key by ``other_df``, per ``comparison_op``. Only its keys and ranks are read."""
        rank = f"struct({', '.join(RANK_COLUMNS)})"
        other_df = other_df.selectExpr(f"`{self.key}` AS _rival", f"{rank} AS _rank")
        return df.join(
            other_df,
            expr(f"_rival = `{self.key}` AND _rank {comparison_op} {rank}"),
            "left_anti",
        )

    def _checked_keys(
        self, keys: DataFrame, label: str
    ) -> tuple[int, int | None, int | None]:
        """Return the count, minimum and maximum of the keys. Raises on null or duplicate keys."""
        key = f"`{self.key}`"
        word_stats = keys.groupBy(bitmap_word_index(self.key)).agg(
            expr(
                f"struct(count(*) AS rows, min({key}) AS low, max({key}) AS high) AS word"
            ),
            bit_count(bit_or(bit_mask(self.key))).alias("keys"),
        )
        agg_exprs = (
            "sum(word.rows)",
            "sum(keys)",
            "bool_or(word_no IS NULL)",
            "min(word.low)",
            "max(word.high)",
        )
        row_count, distinct_count, has_null, min_key, max_key = word_stats.selectExpr(
            *agg_exprs
        ).first()
        if has_null:
            raise ValueError(f"{label} has rows without {self.key}")
        if distinct_count != row_count:
            raise ValueError(
                f"{label} has {row_count - distinct_count} rows whose {self.key} is taken"
            )
        return row_count or 0, min_key, max_key

    @staticmethod
    def _with_bookkeeping(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "*",
            *(
                f"NULL AS {name}"
                for name in _METADATA_COLUMNS
                if name not in df.columns
            ),
        )

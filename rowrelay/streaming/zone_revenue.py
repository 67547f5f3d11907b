"""Trip counts and revenue per pickup zone and month, maintained incrementally from inserts, updates and deletes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit, struct

from rowrelay.functions.clock import format_month, utc_month
from rowrelay.functions.values import CENTS_TYPE, to_cents, bigint_total_or_null
from rowrelay.operators.envelope import POSITION_COLUMNS, decode_changes
from rowrelay.operators.sieve import prefilter_by_keys
from rowrelay.storage import folds
from rowrelay.storage.store import Table, Transaction
from rowrelay.streaming.view import Batch, View
from rowrelay.taxi import PICKUP_COLUMN

_GROUP_COLUMNS = {"pulocationid": "int", "month": "date"}
_AMOUNTS = ("total", "tip")
_MEASURES = {
    "trips": "bigint",
    **{f"{amount}_cents": CENTS_TYPE for amount in _AMOUNTS},
    **{f"{amount}_left_out": "bigint" for amount in _AMOUNTS},
}


def _aggregate_net_measures(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    sums = folds.aggregate_columns(**dict.fromkeys(_MEASURES, "sum"))(rows, key)
    return sums.filter(" OR ".join(f"{measure} <> 0" for measure in _MEASURES))


_SUMMARY_TABLE = Table(
    "zone_revenue",
    {**_GROUP_COLUMNS, **_MEASURES},
    key=(*_GROUP_COLUMNS,),
    fold=_aggregate_net_measures,
)
_CONTRIBUTIONS_TABLE = Table(
    "trip_shares",
    {
        "id": "bigint",
        "msg_partition": "int",
        "msg_offset": "bigint",
        **_GROUP_COLUMNS,
        **_MEASURES,
    },
    key=("id",),
    fold=folds.keep_highest_ranked(*POSITION_COLUMNS),
)


class ZoneRevenue(View):
    """Maintains the summary by retracting each changed trip's previous contribution and adding its new one.

    Previous contributions come from the view's own state, since before images can be missing or wrong. A total is
    null for as long as it overflows 64 bits.
    """

    tables = (_SUMMARY_TABLE, _CONTRIBUTIONS_TABLE)
    span_column = "id"

    def read(self) -> DataFrame:
        year_month = coalesce(format_month("month"), lit("unknown")).alias("ym")
        sums = [
            bigint_total_or_null(f"{amount}_cents", f"{amount}_left_out").alias(
                f"{amount}_cents"
            )
            for amount in _AMOUNTS
        ]
        return (
            self.store.snapshot()
            .read(_SUMMARY_TABLE)
            .select("pulocationid", year_month, "trips", *sums)
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        [trips] = self.datasets
        changes = decode_changes(messages, trips).withColumn(
            "trip", expr("IF(op = 'd', NULL, after)")
        )
        contributions = changes.select(
            "id",
            *POSITION_COLUMNS,
            expr("coalesce(trip.pulocationid, -1) AS pulocationid"),
            utc_month(f"trip.{PICKUP_COLUMN}").alias("month"),
            expr("IF(op = 'd', 0L, 1L) AS trips"),
            *(to_cents(f"trip.{amount}_amount").alias(amount) for amount in _AMOUNTS),
        )
        cents_exprs = [
            f"coalesce({amount}, 0) AS {amount}_cents" for amount in _AMOUNTS
        ]
        null_flags = [
            f"IF({amount} IS NULL, 1L, 0L) AS {amount}_left_out" for amount in _AMOUNTS
        ]
        return _CONTRIBUTIONS_TABLE.folded(
            contributions.selectExpr("*", *cents_exprs, *null_flags)
        )

    def update(self, txn: Transaction, batch: Batch) -> None:
        def pack_structs(rows: DataFrame, name: str) -> DataFrame:
            return rows.select(
                "id",
                struct(*POSITION_COLUMNS).alias(f"{name}_at"),
                struct(*_GROUP_COLUMNS, *_MEASURES).alias(name),
            )

        stored = _CONTRIBUTIONS_TABLE.folded(
            prefilter_by_keys(
                txn.scan_ranges(_CONTRIBUTIONS_TABLE, batch.ranges), batch.rows, "id"
            ).candidates
        )
        joined = pack_structs(batch.rows, "new").join(
            pack_structs(stored, "old"), "id", "left"
        )
        upserts = joined.filter("old IS NULL OR new_at > old_at")
        signed_contributions = upserts.selectExpr(
            "stack(2, 1, new, -1, old) AS (sign, share)"
        ).filter("share IS NOT NULL")
        deltas = [f"sign * share.{measure} AS {measure}" for measure in _MEASURES]
        txn.add(
            _SUMMARY_TABLE,
            signed_contributions.selectExpr(
                *(f"share.{column}" for column in _GROUP_COLUMNS), *deltas
            ),
        )
        txn.add(_CONTRIBUTIONS_TABLE, batch.rows, already_folded=True)

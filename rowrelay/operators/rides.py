"""Data quality checks for taxi rides: validation of the keyless monthly files, load audits and revenue reconciliation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, count, expr, isnull, lit, struct, when

from rowrelay.functions import month_files
from rowrelay.functions.clock import format_month, utc_date, utc_month
from rowrelay.functions.values import (
    to_cents,
    fingerprint,
    nullify_non_finite,
    sum_columns,
    bigint_total_or_null,
)
from rowrelay.operators.message_checks import is_too_long
from rowrelay.operators.sieve import prefilter_duplicates
from rowrelay.operators.skew import with_group_totals
from rowrelay.support.frames import create_local_df, union_all
from rowrelay.taxi import PICKUP_COLUMN, RIDE_COLUMNS, RIDE_FIELDS


def ingest_outcome() -> Column:
    """Return the first rejection reason that applies to a ride row, or ``accepted`` if it is valid."""
    return (
        when(~month_files.is_month_file(), "bad_name")
        .when(isnull(PICKUP_COLUMN), "no_pickup")
        .when(
            ~utc_month(PICKUP_COLUMN).eqNullSafe(
                month_files.extract_file_month().try_cast("date")
            ),
            "wrong_month",
        )
        .when(is_too_long(RIDE_FIELDS), "long_flag")
        .otherwise("accepted")
    )


def compute_file_coverage(
    files: DataFrame,
    months: Sequence[str],
    colours: Sequence[str] = month_files.COLOURS,
) -> DataFrame:
    """Count total, undated and out-of-month rows, and days with no pickups, per requested colour and month."""
    file_names = [
        month_files.file_name(colour, month) for colour in colours for month in months
    ]
    daily_counts = (
        files.filter(col("file_name").isin(file_names))
        .groupBy("file_name", utc_date(PICKUP_COLUMN).alias("day"))
        .count()
    )
    expected_files = create_local_df(
        files.sparkSession,
        [(name, 0) for name in file_names],
        {"file_name": "string", "count": "bigint"},
    )
    daily_counts = union_all([daily_counts, expected_files]).withColumns(
        {
            "colour": month_files.extract_file_colour(),
            "ym": month_files.extract_file_month(),
        }
    )
    in_month = "trunc(day, 'month') = CAST(ym AS DATE)"
    return daily_counts.groupBy("colour", "ym").agg(
        expr("sum(count) AS file_rows"),
        expr("sum(IF(day IS NULL, count, 0)) AS undated_rows"),
        expr(f"sum(IF(NOT {in_month}, count, 0)) AS stray_rows"),
        expr(
            f"CAST(day(last_day(CAST(ym AS DATE))) - count_if({in_month}) AS INT) AS empty_days"
        ),
        expr("sum(count) = 0 AS is_missing"),
    )


def audit_file_loads(files: DataFrame, trips: DataFrame) -> DataFrame:
    """Reconcile each file against the trips table, matching on all ride columns and accounting for duplicates."""
    ride_hash = fingerprint(RIDE_COLUMNS).alias("ride")
    rides = union_all(
        [
            nullify_non_finite(files).select(ride_hash, "file_name"),
            nullify_non_finite(trips).select(ride_hash),
        ]
    )
    ride_counts = rides.groupBy("ride.high", "ride.low", "file_name").agg(
        count("*").alias("copies")
    )
    # After aggregation, each ride has at most one row per file, regardless of how many duplicates it has.
    loaded_count = expr("max(IF(file_name IS NULL, copies, 0))").over(
        Window.partitionBy("high", "low")
    )
    return (
        ride_counts.withColumn("stored", loaded_count)
        .filter("file_name IS NOT NULL")
        .groupBy("file_name")
        .agg(
            expr("sum(copies) AS file_rows"),
            expr("sum(least(copies, stored)) AS found_rows"),
            expr("sum(greatest(copies - stored, 0)) AS unmatched_rows"),
            expr("sum(greatest(stored - copies, 0)) AS surplus_rows"),
        )
    )


def find_duplicate_rows(
    df: DataFrame, compare_columns: Sequence[str], key_column: str = "id"
) -> DataFrame:
    """Return ``id, kept_id, copies`` for each row that matches a row with a lower key on all ``compare_columns``.

    The result is used to delete rows, so hashes only prefilter candidates and duplicates are confirmed by value.
    """
    candidates = prefilter_duplicates(df, compare_columns).candidates.select(
        col(key_column).alias("id"), struct(*compare_columns).alias("content")
    )
    candidates = with_group_totals(
        candidates, ["content"], "id", kept_id=("min", "id"), copies=("sum", "1L")
    )
    return candidates.filter("copies > 1 AND id <> kept_id").select(
        "id", "kept_id", "copies"
    )


def compare_revenue_totals(source: DataFrame, target: DataFrame) -> DataFrame:
    """Compare source and target trip counts and revenue in cents by pickup month and vendor.

    Monthly subtotals and the grand total are labelled ``all``. Totals that overflow 64 bits are null.
    """
    measures = [
        f"{side}_{measure}"
        for side in ("source", "target")
        for measure in ("rows", "cents", "left_out")
    ]
    vendor_totals = union_all(
        trips.withColumn("cents", to_cents("total_amount"))
        .groupBy(utc_month(PICKUP_COLUMN).alias("month"), "vendorid")
        .agg(
            expr(f"count(*) AS {side}_rows"),
            expr(f"sum(cents) AS {side}_cents"),
            expr(f"count_if(cents IS NULL) AS {side}_left_out"),
        )
        for side, trips in (("source", source), ("target", target))
    ).select(
        coalesce(format_month("month"), lit("unknown")).alias("month"),
        "vendorid",
        *measures,
    )
    rollup_sql = "stack(3, month, coalesce(string(vendorid), 'unknown'), month, 'all', 'all', 'all') AS (ym, vendor)"
    grand_total_placeholder = source.sparkSession.sql(
        "SELECT 'all' AS ym, 'all' AS vendor"
    )
    return (
        union_all(
            [vendor_totals.selectExpr(rollup_sql, *measures), grand_total_placeholder]
        )
        .groupBy("ym", "vendor")
        .agg(*sum_columns(*measures))
        .select(
            "ym",
            "vendor",
            "source_rows",
            "target_rows",
            bigint_total_or_null("source_cents", "source_left_out").alias(
                "source_cents"
            ),
            bigint_total_or_null("target_cents", "target_left_out").alias(
                "target_cents"
            ),
            bigint_total_or_null(
                "source_cents - target_cents", "source_left_out + target_left_out"
            ).alias("gap_cents"),
        )
    )

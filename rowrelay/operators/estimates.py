"""Sizing estimates for a change feed, computed from sketches and aggregates that combine map-side."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from rowrelay.functions.clock import (
    MICROS_PER_DAY,
    epoch_day_to_date,
    floor_div,
    period_index,
)
from rowrelay.operators.envelope import deduplicate_messages
from rowrelay.support.frames import enable_shuffle_reuse

# 2**15 registers give a standard error of about 0.6 %.
_SKETCH_BITS = 15
# The relative rank error of a quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2000


def estimate_changed_ids(changes: DataFrame) -> DataFrame:
    """Estimate the number of distinct ids changed per dataset for each UTC day and its trailing seven-day window.

    Weekly counts come from the union of daily HyperLogLog sketches, so the ids themselves are never shuffled.
    """
    daily_groups = changes.groupBy(
        "dataset", period_index("msg_timestamp", MICROS_PER_DAY).alias("day_no")
    )
    week_window = Window.partitionBy("dataset").orderBy("day_no").rangeBetween(-6, 0)
    return daily_groups.agg(hll_sketch_agg("id", _SKETCH_BITS).alias("ids")).select(
        "dataset",
        epoch_day_to_date(col("day_no")).alias("change_date"),
        hll_sketch_estimate("ids").alias("day_ids"),
        hll_sketch_estimate(hll_union_agg("ids").over(week_window)).alias("week_ids"),
    )


def estimate_capture_lag(changes: DataFrame) -> DataFrame:
    """Estimate quantiles of the lag between a source change and its capture, per dataset and UTC day."""
    lags = deduplicate_messages(
        changes.filter(
            "op <> 'r' AND source_ms IS NOT NULL AND capture_ms IS NOT NULL"
        ),
        epoch_day_to_date(floor_div(col("source_ms"), MICROS_PER_DAY // 1000)).alias(
            "change_date"
        ),
        expr("try_subtract(capture_ms, source_ms) AS lag"),
    )
    return (
        lags.groupBy("dataset", "change_date")
        .agg(
            count("*").alias("changes"),
            percentile_approx("lag", [0.5, 0.9, 0.99], _RANK_ACCURACY).alias("at"),
            F.max("lag").alias("max_ms"),
        )
        .selectExpr(
            "dataset",
            "change_date",
            "changes",
            "at[0] AS p50_ms",
            "at[1] AS p90_ms",
            "at[2] AS p99_ms",
            "max_ms",
        )
    )


def find_hot_ids(changes: DataFrame, min_fraction: float = 0.002) -> DataFrame:
    """Find the ids that account for at least ``min_fraction`` of their dataset's delivered changes.

    Counts are exact, since summing one narrow row per id and task is cheap compared with parsing the log.
    """
    counts = enable_shuffle_reuse(
        changes.groupBy("dataset", "id").agg(count("*").alias("estimated_changes"))
    )
    dataset_totals = counts.groupBy("dataset").agg(
        F.sum("estimated_changes").alias("dataset_changes")
    )
    counts = counts.join(broadcast(dataset_totals), "dataset")
    return counts.filter(
        col("estimated_changes") / col("dataset_changes") >= min_fraction
    )

"""Tests that check approximate aggregates against exact values and models against held-out rows."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta
from statistics import median

import pytest
from rowrelay.operators import estimates
from rowrelay.plans import loading, monitoring
from rowrelay.taxi import DATASETS, PICKUP_COLUMN
from tests import plain
from tests.comparing import to_sorted_tuples
from tests.making import EPOCH, frame, stored_rows


@pytest.fixture(scope="module", params=["odd_folder", "sample_folder"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def changes(folder) -> list[dict]:
    messages = stored_rows(folder, "change_messages")
    return [
        change
        for dataset in DATASETS
        for change in plain.get_valid_changes(messages, dataset)
    ]


def test_changed_id_estimates_are_within_tolerance(spark, folder, changes):
    ids_by_day = defaultdict(set)
    for change in changes:
        ids_by_day[change["dataset"], change["msg_timestamp"].date()].add(change["id"])
    actual = to_sorted_tuples(monitoring.approx_changed_ids(spark, folder))
    assert [row[:2] for row in actual] == sorted(ids_by_day)
    for dataset, day, daily_estimate, weekly_estimate in actual:
        weekly_ids = set().union(
            *(
                ids_by_day[dataset, day - timedelta(days=days_ago)]
                for days_ago in range(7)
            )
        )
        assert (daily_estimate, weekly_estimate) == pytest.approx(
            (len(ids_by_day[dataset, day]), len(weekly_ids)), rel=0.03, abs=1
        )


def test_changed_id_estimates_are_within_tolerance_at_high_cardinality(spark):
    timestamp_expr = "timestamp_seconds(id div 150000 * 86400) AS msg_timestamp"
    result_df = estimates.estimate_changed_ids(
        spark.range(300_000).selectExpr(
            "'users' AS dataset", "id % 200000 AS id", timestamp_expr
        )
    )
    first_day, second_day = (row[2:] for row in to_sorted_tuples(result_df))
    assert (*first_day, *second_day) == pytest.approx(
        (150_000, 150_000, 150_000, 200_000), rel=0.03
    )


def test_capture_lag_quantiles_are_within_rank_tolerance(spark, folder, changes):
    lags = defaultdict(list)
    for change in changes:
        if change["op"] != "r" and None not in (
            change["source_ms"],
            change["capture_ms"],
        ):
            day = (EPOCH + timedelta(milliseconds=change["source_ms"])).date()
            lags[change["dataset"], day].append(
                change["capture_ms"] - change["source_ms"]
            )
    actual = to_sorted_tuples(monitoring.approx_capture_lag(spark, folder))
    assert [row[:2] for row in actual] == sorted(lags)
    for dataset, day, count, *quantiles, max_lag in actual:
        sorted_lags = sorted(lags[dataset, day])
        assert (count, max_lag) == (len(sorted_lags), sorted_lags[-1])
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = range(
                bisect_left(sorted_lags, value) + 1,
                bisect_right(sorted_lags, value) + 1,
            )
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.005 * count + 1
            )


def test_fare_model_outperforms_median_baseline_on_held_out_rides(spark, sample_folder):
    trips = stored_rows(sample_folder, "source_trips")
    file_rows = stored_rows(sample_folder, "trip_files")
    predictions = dict(
        to_sorted_tuples(
            loading.fare_plausibility_model(spark, sample_folder),
            "row_no",
            "expected_fare",
        )
    )
    median_fare = median(
        trip["fare_amount"] for trip in trips if (trip["fare_amount"] or 0) > 0
    )
    training_pickups = {trip[PICKUP_COLUMN] for trip in trips}
    holdout_rows = [
        row
        for row in file_rows
        if row[PICKUP_COLUMN] not in training_pickups
        and 0 < (row["fare_amount"] or 0) < math.inf
    ]
    model_error = median(
        abs(row["fare_amount"] - predictions[row["row_no"]]) for row in holdout_rows
    )
    assert len(predictions) == len(file_rows)
    assert (
        model_error
        <= median(abs(row["fare_amount"] - median_fare) for row in holdout_rows) / 3
    )

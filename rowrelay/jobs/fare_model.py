"""A fare regression model for detecting anomalous fares before they are loaded.

A meter charges a base fare plus per-mile and per-minute rates, all of which depend on the tariff. The model is
therefore one robust linear regression per tariff, with fallback fits for trips without a usable distance or
duration. Each pass aggregates the trips to a few sums per tariff; only those sums are collected to the driver.
"""

from __future__ import annotations

from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    expr,
    lit,
    percentile_approx,
)

from rowrelay.functions.clock import MICROS_PER_MINUTE
from rowrelay.functions.values import finite_or_null
from rowrelay.storage.store import Store, Table
from rowrelay.support.frames import create_local_df
from rowrelay.taxi import DROPOFF_COLUMN, PICKUP_COLUMN

# Tariff codes have two digits; any other value maps to -1. This limits the model to 101 rows.
_TARIFFS = range(-1, 100)
_MIN_RIDES = 10
_REWEIGHT_ITERATIONS = 2
# Values above this multiple of the 95th percentile are treated as meter errors.
_OUTLIER_FACTOR = 5
# Residuals above this fraction of the expected fare are down-weighted, as with Huber loss.
_TOLERANCE = 0.1
_TERMS = ("1D", "miles", "minutes", "fare_amount")
_TERM_PAIRS = list(combinations_with_replacement(range(len(_TERMS)), 2))
# Term indices for each combination of available features: none, miles, minutes, both.
_FEATURE_SUBSETS = ([0], [0, 1], [0, 2], [0, 1, 2])


class _OutlierBounds(NamedTuple):
    """Outlier thresholds for trip distance, duration and fare, plus the median fare."""

    max_miles: float
    max_minutes: float
    min_fare: float
    usual_fare: float
    max_fare: float


MODEL = Table(
    "model",
    {
        "tariff": "int",
        "rates": "array<array<double>>",
        **dict.fromkeys(_OutlierBounds._fields, "double"),
    },
)


def fit(trips: DataFrame, store: Store) -> None:
    """Train the model on trips with a positive fare and save it, overwriting any existing model."""
    features = _extract_features(trips).filter("fare_amount > 0")
    bounds = _compute_outlier_bounds(features)
    features = features.filter(
        (col("miles") <= bounds.max_miles)
        & (col("minutes") <= bounds.max_minutes)
        & (col("fare_amount") <= bounds.max_fare)
    )
    model = _fit_weighted_least_squares(features.withColumn("weight", lit(1.0)), bounds)
    weight = expr(
        f"1 / greatest(1, abs(fare_amount - expected_fare) / ({_TOLERANCE}D * expected_fare))"
    )
    for _ in range(_REWEIGHT_ITERATIONS):
        model = _fit_weighted_least_squares(
            _with_expected_fare(features, model).withColumn("weight", weight), bounds
        )
    with store.transaction() as txn:
        txn.overwrite(MODEL, model.coalesce(1))


def score(trips: DataFrame, store: Store) -> DataFrame:
    """Score trips with the saved model, flagging fares that are missing, or under half or over twice the prediction."""
    snapshot = store.snapshot()
    if not snapshot.segments_of(MODEL):
        raise ValueError(f"{store.path} holds no fare model")
    return _with_expected_fare(
        _extract_features(trips, "row_no"), snapshot.read(MODEL)
    ).selectExpr(
        "row_no",
        "fare_amount",
        "expected_fare",
        "(fare_amount >= expected_fare / 2 AND fare_amount <= expected_fare * 2) IS NOT TRUE AS suspect",
    )


def _extract_features(trips: DataFrame, *passthrough_columns: str) -> DataFrame:
    minutes = f"(double(unix_micros({DROPOFF_COLUMN})) - unix_micros({PICKUP_COLUMN})) / {MICROS_PER_MINUTE}"
    return trips.selectExpr(
        *passthrough_columns,
        f"{finite_or_null('fare_amount')} AS fare_amount",
        f"CASE WHEN trip_distance > 0 THEN {finite_or_null('trip_distance')} END AS miles",
        f"CASE WHEN {minutes} > 0 THEN {minutes} END AS minutes",
        f"IF(ratecodeid >= 0 AND ratecodeid < {_TARIFFS.stop}, int(ratecodeid), -1) AS tariff",
    )


def _compute_outlier_bounds(features: DataFrame) -> _OutlierBounds:
    quantiles = [
        percentile_approx(name, [0.01, 0.5, 0.95], 1000)
        for name in ("miles", "minutes", "fare_amount")
    ]
    miles, minutes, fares = (
        values or [1.0, 1.0, 1.0] for values in features.agg(*quantiles).first()
    )
    return _OutlierBounds(
        _OUTLIER_FACTOR * miles[-1],
        _OUTLIER_FACTOR * minutes[-1],
        fares[0],
        fares[1],
        _OUTLIER_FACTOR * fares[-1],
    )


def _with_expected_fare(features: DataFrame, model: DataFrame) -> DataFrame:
    has_miles = "miles <= max_miles"
    has_minutes = "minutes <= max_minutes"
    rates = f"rates[IF({has_miles}, 1, 0) + IF({has_minutes}, 2, 0)]"
    fare = f"{rates}[0] + IF({has_miles}, {rates}[1] * miles, 0) + IF({has_minutes}, {rates}[2] * minutes, 0)"
    return features.join(broadcast(model), "tariff").withColumn(
        "expected_fare", expr(f"greatest({fare}, min_fare)")
    )


def _fit_weighted_least_squares(
    weighted_features: DataFrame, bounds: _OutlierBounds
) -> DataFrame:
    """Fit a weighted least squares model per tariff. Tariffs with too few trips fall back to the global fit."""
    sums = array(
        *(expr(f"sum(weight * {_TERMS[i]} * {_TERMS[j]})") for i, j in _TERM_PAIRS)
    )
    tariff_stats = (
        weighted_features.groupBy("tariff")
        .agg(count("*").alias("rides"), sums.alias("sums"))
        .collect()
    )
    global_rates = [[bounds.usual_fare, 0.0, 0.0]] * len(_FEATURE_SUBSETS)
    if tariff_stats:
        global_rates = _solve_normal_equations(
            np.sum([row.sums for row in tariff_stats], axis=0)
        )
    rates_by_tariff = {
        row.tariff: _solve_normal_equations(row.sums)
        for row in tariff_stats
        if row.rides >= _MIN_RIDES
    }
    rows = [
        (tariff, rates_by_tariff.get(tariff, global_rates), *bounds)
        for tariff in _TARIFFS
    ]
    return create_local_df(weighted_features.sparkSession, rows, MODEL.columns)


def _solve_normal_equations(sums: np.ndarray) -> list[list[float]]:
    """Solve the normal equations for each of `_FEATURE_SUBSETS`, given the weighted sums over `_TERM_PAIRS`."""
    moments = np.zeros((len(_TERMS), len(_TERMS)))
    for (i, j), total in zip(_TERM_PAIRS, sums):
        moments[i, j] = moments[j, i] = total
    coefficients = np.zeros((len(_FEATURE_SUBSETS), len(_TERMS) - 1))
    for rates, terms in zip(coefficients, _FEATURE_SUBSETS):
        rates[terms] = np.linalg.lstsq(
            moments[np.ix_(terms, terms)], moments[terms, -1], rcond=1e-10
        )[0]
    # Floating-point sums vary slightly with task order, so round to keep the stored rates reproducible.
    return coefficients.round(6).tolist()

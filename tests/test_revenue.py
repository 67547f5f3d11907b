"""Test that monetary sums are exact and that an overflowing total is null rather than a plausible but wrong value."""

from rowrelay.operators.rides import compare_revenue_totals
from rowrelay.streaming.zone_revenue import ZoneRevenue
from rowrelay.taxi import PICKUP_COLUMN, TRIPS
from tests.comparing import to_sorted_tuples
from tests.making import START, make_change, frame


def make_trips_df(spark, *rows: tuple):
    return frame(
        spark,
        [dict(zip(("vendorid", "total_amount", PICKUP_COLUMN), row)) for row in rows],
        TRIPS.columns,
    )


def test_half_cents_round_away_from_zero_and_subtotals_add_up(spark):
    source_df = make_trips_df(
        spark, (1, 0.125, START), (1, None, START), (None, -0.375)
    )
    target_df = make_trips_df(spark, (2, 1.0, START))
    assert to_sorted_tuples(compare_revenue_totals(source_df, target_df)) == [
        ("2024-07", "1", 2, 0, 13, 0, 13),
        ("2024-07", "2", 0, 1, 0, 100, -100),
        ("2024-07", "all", 2, 1, 13, 100, -87),
        ("all", "all", 3, 1, -25, 100, -125),
        ("unknown", "all", 1, 0, -38, 0, -38),
        ("unknown", "unknown", 1, 0, -38, 0, -38),
    ]


def test_control_totals_are_null_on_bigint_overflow(spark):
    source_df = make_trips_df(
        spark,
        (1, 1e17),
        (2, 9e16),
        (2, 9e16),
        (3, 1e17),
        (3, -1e17),
        (3, 0.05),
        (4, 1e300),
    )
    totals_df = compare_revenue_totals(
        source_df, make_trips_df(spark, (2, 9e16))
    ).filter("ym = 'unknown'")
    assert to_sorted_tuples(totals_df, "vendor", "source_cents", "gap_cents") == [
        ("1", None, None),
        ("2", None, 9 * 10**18),
        ("3", 5, 5),
        ("4", None, None),
        ("all", None, None),
    ]


def test_zone_revenue_is_null_on_overflow_and_recovers_after_correction(
    spark, tmp_path
):
    view = ZoneRevenue(spark, str(tmp_path), [TRIPS])

    def apply_updates(first_offset: int, *rows: tuple) -> list[tuple]:
        messages = [
            make_change(
                offset,
                "u",
                key,
                TRIPS,
                PULocationID=zone,
                total_amount=amount,
                tip_amount=1,
            )
            for offset, (key, zone, amount) in enumerate(rows, first_offset)
        ]
        view.apply(frame(spark, messages))
        return to_sorted_tuples(
            view.read(), "pulocationid", "trips", "total_cents", "tip_cents"
        )

    overflow_rows = [(1, 1, 1e17), (2, 2, 9e16), (3, 2, 9e16), (4, 3, 1e308)]
    assert apply_updates(0, *overflow_rows) == [
        (1, 1, None, 100),
        (2, 2, None, 200),
        (3, 1, None, 100),
    ]
    corrections = [(1, 1, 2), (3, 2, 0.01), (4, 3, 4)]
    assert apply_updates(9, *corrections) == [
        (1, 1, 200, 100),
        (2, 2, 9 * 10**18 + 1, 200),
        (3, 1, 400, 100),
    ]

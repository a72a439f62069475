"""Tests for opening hours, the polling schedule and gap filling."""

from datetime import date

import pytest

from crowdgauge.operators import gaps, quality
from tests.rows import ALWAYS_OPEN, at, frame, values_in_time_order, readings, values

USUAL_HOURS = [
    *[(1, dow, 450, 1350) for dow in range(5)],
    (1, 5, 540, 1260),
    (1, 6, 570, 900),
]


@pytest.fixture
def places(spark):
    return frame(spark, "places", [(1, 1, "Gym", 1), (2, 1, "Pool", 2)])


def test_interior_gaps_are_linearly_interpolated_and_rounded_half_to_even(
    spark, places
):
    series = readings(
        spark, [(1, at("10:00"), 10), (1, at("10:30"), 15), (1, at("11:15"), 30)]
    )
    filled_df = gaps.fill_gaps(
        series, places, frame(spark, "opening_hours", ALWAYS_OPEN)
    )
    assert values_in_time_order(filled_df, "occupancy") == [10, 12, 15, 20, 25, 30]


def test_interpolation_fills_trailing_gaps_and_backfill_fills_leading_gaps(
    spark, places
):
    series = readings(
        spark, [(1, at("10:15"), 8), (2, at("10:00"), 1), (2, at("10:30"), 1)]
    )
    grid_df = gaps.resample_grid(series, places).filter("place_id = 1")
    interpolated_df = gaps.interpolate_linear(grid_df)
    assert values_in_time_order(grid_df, "occupancy") == [None, 8, None]
    assert values_in_time_order(interpolated_df, "occupancy") == [None, 8, 8]
    assert values_in_time_order(gaps.backfill(interpolated_df), "occupancy") == [
        8,
        8,
        8,
    ]
    assert values_in_time_order(gaps.backfill(interpolated_df), "fill") == [
        "backward",
        "observed",
        "forward",
    ]


def test_resampling_adds_overnight_slots_only_with_series_scope(spark, places):
    series = readings(spark, [(1, at("22:30"), 1), (1, at("07:30", days=1), 1)])
    assert gaps.resample_grid(series, places).count() == 2
    assert gaps.resample_grid(series, places, scope="series").count() == 37
    assert (
        gaps.resample_grid(series, places, scope="series", step_minutes=5).count()
        == 109
    )


def test_outage_continues_overnight_and_ignores_unscheduled_readings(spark, places):
    timestamps = [at("21:30"), at("22:15"), at("03:00", days=1), at("08:00", days=1)]
    df = readings(spark, [(2, ts, None) for ts in timestamps])
    outages_df = quality.find_collector_outages(
        df, places, frame(spark, "opening_hours", USUAL_HOURS)
    )
    assert values(outages_df) == [(1, at("22:00"), at("07:30", days=1), 3)]

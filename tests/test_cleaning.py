"""Tests for deduplication, outlier fences, closed-day detection and iterative cleaning."""

from datetime import date, datetime

import pytest
from crowdgauge.operators import cleaning, stable_cleaning
from crowdgauge.operators.readings import (
    clamp_negatives,
    get_latest_per_slot,
    prepare_readings,
    build_slot_series,
)
from tests.rows import (
    at,
    frame,
    values_in_time_order,
    monday_readings,
    readings,
    values,
)


def test_deduplication_keeps_last_arriving_row_including_nulls(spark):
    df = readings(spark, [(1, at("10:14"), 9, 50, 9, 0), (1, at("10:01"), None, 40)])
    assert values(get_latest_per_slot(df)) == [
        (2, 1, at("10:00"), None, 40, None, None)
    ]
    assert build_slot_series(df).isEmpty()


def test_clamping_preserves_nulls(spark):
    clamped_df = clamp_negatives(monday_readings(spark, [-3, 0, None, 5]))
    assert values_in_time_order(clamped_df, "occupancy") == [0, 0, None, 5]


def test_prepared_and_raw_readings_produce_same_series(spark):
    raw_df = readings(
        spark, [(1, at("10:05"), 4), (1, at("10:10"), -2), (1, at("10:15"), None)]
    )
    for df in (raw_df, prepare_readings(raw_df)):
        assert values(build_slot_series(df), "ts", "occupancy") == [(at("10:00"), 0)]


@pytest.mark.parametrize(
    "counts, by_default, by_iqr",
    [
        ([100, 102, 104, 106, 200], [], [200]),
        ([0, 0, 4, 8, 10], [10], []),
        ([1, 100, 102, 104, 106], [], [1]),
        ([2, 2, 2, 2, 5], [], [5]),
        ([2, 2, 2, 2, 6], [6], [6]),
        ([7], [], []),
    ],
)
def test_drops_outliers_with_q1_and_iqr_margins(spark, counts, by_default, by_iqr):
    for margin, outliers in (("q1", by_default), ("iqr", by_iqr)):
        filtered_df = cleaning.drop_outliers(
            monday_readings(spark, counts), margin=margin
        )
        assert values(filtered_df, "occupancy") == [
            count for count in counts if count not in outliers
        ]


def test_quartiles_interpolate_and_ignore_nulls(spark):
    series = monday_readings(spark, [10, None, 40, 20, 30])
    assert values(
        cleaning.compute_slot_quartiles(series), "n_readings", "q1", "q3"
    ) == [(4, 17.5, 32.5)]
    assert (
        values(cleaning.with_slot_quartiles(series), "q1", "q3") == [(17.5, 32.5)] * 4
    )


def test_dates_with_same_week_number_and_weekday_are_grouped_separately(spark):
    first_day = datetime(2023, 1, 1)
    last_day = datetime(2023, 12, 31)
    rows = [(1, first_day, 0), (1, first_day.replace(hour=1), 0)]
    rows += [(1, last_day, 0), (1, last_day.replace(hour=1), 40)]
    open_days_df = cleaning.drop_closed_days(readings(spark, rows))
    assert values(open_days_df, "date", "occupancy") == [
        (last_day.date(), 0),
        (last_day.date(), 40),
    ]


def test_day_is_closed_when_only_nonzero_reading_is_an_outlier(spark):
    rows = [(1, at("10:00", weeks=week), 50 if week == 4 else 1) for week in range(5)]
    rows += [(1, at("11:00", weeks=4), 0), (2, at(weeks=4), 3), (9, at(), 0)]
    places = frame(spark, "places", [(1, 1, "Gym", 1), (2, 1, "Pool", 2)])
    assert values(cleaning.find_closed_days(readings(spark, rows), places)) == [
        (1, date(2021, 2, 1), 1, 1, False),
        (9, date(2021, 1, 4), 1, 0, None),
    ]


def test_iterative_cleaning_records_pass_that_removed_each_outlier(spark):
    flagged_df = stable_cleaning.clean_until_stable(
        monday_readings(spark, [1, 1, 1, 1, 10, 100])
    )
    assert values_in_time_order(flagged_df, "removed_in") == [
        None,
        None,
        None,
        None,
        1,
        1,
    ]
    flagged_df = stable_cleaning.clean_until_stable(
        monday_readings(spark, [1, 1, 1, 10, 100])
    )
    assert values_in_time_order(flagged_df, "removed_in") == [None, None, None, 2, 1]


def _reference_cleaning_pass(place_pdf):
    slot_groups = place_pdf.groupby(["dow", "slot"]).occupancy
    q1, q3 = (slot_groups.transform("quantile", p) for p in (0.25, 0.75))
    inliers = place_pdf[place_pdf.occupancy <= q3 + 1.5 * q1]
    return inliers[inliers.groupby("date").occupancy.transform("max") > 0]

"""Tests for the dashboard pages and their options, using small hand-computed cases."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from crowdgauge.functions.timeparts import day_period
from crowdgauge.operators import daily, filters, profiles, trend
from crowdgauge.plans import extract, live, statistics
from crowdgauge.sources.folders import materialize
from crowdgauge.sources.tables import read_table
from tests.rows import at, frame, monday_readings, readings, values

TWO_PLACES = [(1, 1, "Gym", 1), (2, 1, "Pool", 2)]


def days(spark, rows):
    return spark.createDataFrame(rows, "place_id long, date date, peak int, mean int")


def test_crossfilter_matches_all_year_month_combinations_unless_pairs_is_set(spark):
    df = readings(
        spark, [(1, datetime(y, m, 9), 1) for y in (2023, 2024) for m in (1, 2, 3)]
    )
    selected_months = frame(spark, "month_picks", [(2023, 1), (2024, 2), (2024, 2)])
    assert filters.crossfilter_months(df, selected_months).count() == 4
    assert filters.crossfilter_months(df, selected_months, pairs=True).count() == 2


def test_selection_is_not_cleaned_by_default_and_does_not_affect_monthly_report(spark):
    counts = [10, 20, 30, 40, 200]
    df = readings(
        spark, [(1, at(weeks=8 + week), count) for week, count in enumerate(counts)]
    )
    march = frame(spark, "month_picks", [(2021, 3)])

    def get_month_and_weekday_means(**options):
        page = statistics.build_temporal_comparison(df, **options)
        by_report = dict(values(page.combined, "report", "people"))
        return by_report["month"], by_report["weekday"]

    assert get_month_and_weekday_means() == (25, 25)
    assert get_month_and_weekday_means(selection=march) == (25, 60)
    assert get_month_and_weekday_means(selection=march, clean_selection=True) == (
        25,
        25,
    )


def test_year_filter_is_applied_before_cleaning(spark):
    df = readings(
        spark, [(1, at(weeks=-week), 100 if week == 0 else 2) for week in range(6)]
    )
    assert values(statistics.build_cleaned_series(df), "occupancy") == [2] * 5
    assert values(statistics.build_cleaned_series(df, [2021]), "occupancy") == [100]
    assert statistics.build_cleaned_series(df, []).isEmpty()


def test_page_tables_match_standalone_operators(spark, small_data):
    df = read_table(spark, small_data, "readings")
    cleaned_df = materialize(statistics.build_cleaned_series(df))
    comparison = statistics.build_temporal_comparison(df).tables()
    seasons = statistics.build_season_overview(df).tables()
    for table, operator in [
        (comparison["month"], profiles.monthly_means),
        (comparison["weekday"], profiles.weekday_means),
        (comparison["period"], profiles.period_means),
        (comparison["slot"], profiles.slot_profile),
        (seasons["year"], profiles.season_year_means),
        (seasons["weekday"], profiles.season_weekday_means),
        (seasons["period"], profiles.season_period_means),
    ]:
        assert values(table) == values(operator(cleaned_df), *table.columns)


def test_winter_groups_january_and_december_of_same_year(spark):
    df = readings(
        spark, [(1, datetime(2023, 1, 10), 10), (1, datetime(2023, 12, 28), 30)]
    )
    assert values(profiles.season_year_means(df)) == [(1, "winter", 2023, 20, 2)]


def test_period_means_uses_existing_period_column(spark):
    df = readings(spark, [(1, at("11:00"), 10), (1, at("13:00"), 30)])
    means = profiles.period_means(
        df.withColumn("period", day_period("ts", split_hour=12))
    )
    assert values(means, "period", "people") == [("afternoon", 30), ("morning", 10)]


def test_calendar_day_mean_weights_both_periods_equally(spark):
    rows = [(1, at(time), 10) for time in ("09:00", "10:00", "11:00")]
    rows += [(1, at("16:00"), 31), (1, at(days=1), 5)]
    tables = statistics.calendar_overview(readings(spark, rows)).tables()
    assert values(tables["days"], "day_mean", "delta", "extent") == [
        (5, 0, 21),
        (20, 21, 21),
    ]
    assert values(tables["level_matrix"], "d04", "d05", "d31") == [(20, 5, 0)]
    assert values(tables["delta_matrix"], "d04", "d05", "d31") == [(21, 0, 0)]


def test_weekly_level_averages_peaks_and_means_and_uses_latest_date(spark):
    daily_df = days(
        spark, [(1, date(2021, 1, 4), 100, 40), (1, date(2021, 1, 5), 80, 30)]
    )
    assert values(trend.compute_weekly_level(daily_df), "week_level", "week_date") == [
        (62, date(2021, 1, 5))
    ]
    assert values(trend.compute_weekly_level(daily_df, basis="mean"), "week_level") == [
        35
    ]


def test_trend_ignores_week_gaps_unless_x_axis_is_calendar(spark):
    rows = [
        (1, at(weeks=w).date(), level, level)
        for w, level in ((0, 10), (1, 20), (3, 40))
    ]
    weekly_df = trend.compute_weekly_level(days(spark, [*rows, (2, at().date(), 5, 5)]))
    assert values(trend.fit_weekly_trend(weekly_df), "place_id", "trend", "slope") == [
        (1, 8.33, 15),
        (1, 23.33, 15),
        (1, 38.33, 15),
        (2, None, None),
    ]
    assert values(trend.fit_weekly_trend(weekly_df, x="calendar"), "slope") == [
        None,
        10,
        10,
        10,
    ]


def test_annual_axis_limit_is_computed_before_period_filter(spark):
    rows = [
        (1, at("10:00"), 100),
        (1, at("16:00"), 10),
        (1, at("16:00", weeks=-2), 500),
    ]
    page = statistics.build_annual_overview(
        readings(spark, rows), since=2021, periods=["afternoon"]
    )
    tables = page.tables()
    assert values(tables["daily"]) == [(1, date(2021, 1, 4), 10, 10, 120)]
    assert values(tables["weekly"]) == [(1, 2021, 1, 10, date(2021, 1, 4), None, None)]
    assert values(tables["year_starts"]) == [(1, date(2021, 1, 1))]


def test_deduplicated_day_stats_match_aggregated_daily_stats(spark):
    df = readings(spark, [(1, at("10:00"), 1), (1, at("11:00"), 4), (1, at(days=1), 7)])
    daily_stats = daily.aggregate_daily_stats(df)
    deduplicated_df = daily.deduplicate_days(daily.with_day_stats(df))
    assert values(deduplicated_df) == values(
        daily_stats, "place_id", "date", "peak", "day_mean"
    )
    first_day = daily.unpivot_daily_stats(daily_stats).filter(
        F.col("date") == at().date()
    )
    assert values(first_day, "series", "people") == [("mean", 2), ("peak", 4)]


def test_level_shift_ties_resolve_to_earliest_date(spark):
    peaks = [10] * 15 + [2_000_000_000] * 7 + [10] * 15
    daily_stats = days(
        spark, [(1, at(days=n).date(), peak, peak) for n, peak in enumerate(peaks)]
    )
    assert values(trend.level_shifts(daily_stats), "shift_date") == [at(days=15).date()]
    assert trend.level_shifts(daily_stats, min_days=19).isEmpty()


def test_comparison_uses_slots_of_first_week_or_baseline(spark):
    rows = [
        (1, at("10:00"), 7),
        (1, at("10:00", weeks=1), 33),
        (1, at("11:00", weeks=1), 30),
    ]
    rows += [
        (2, at("10:30"), 0),
        (1, at("10:14", weeks=4), 5),
        (1, at("10:30", weeks=4), 6),
    ]

    def collect_series(series, **options):
        places = frame(spark, "places", TWO_PLACES)
        as_of = at("10:01", weeks=4)
        comparison_df = live.compare_to_baseline(
            readings(spark, rows), places, as_of, **options
        )
        return values(
            comparison_df.filter(F.col("series") == series),
            "place_id",
            "slot",
            "people",
        )

    assert collect_series("baseline") == [
        (1, 600, 20),
        (1, 630, None),
        (2, 600, None),
        (2, 630, 0),
    ]
    assert collect_series("current")[:2] == [(1, 600, 5), (1, 630, None)]
    assert collect_series("baseline", frame="baseline")[:2] == [
        (1, 600, 20),
        (1, 660, 30),
    ]
    assert collect_series("baseline", weekdays=[1]) == []
    assert collect_series("baseline", weeks=12) == []
    with pytest.raises(ValueError, match="lookback"):
        collect_series("baseline", weeks=5)


def test_ceiling_is_computed_before_weekday_filter(spark):
    df = readings(spark, [(1, at(), 0), (1, at(days=1), 1000)])
    curve = live.day_curve(df, at(days=6), weekdays=[0])
    assert values(curve, "occupancy", "ceiling") == [(0, pytest.approx(992))]


@pytest.mark.parametrize("selector", ["names", "weekdays", "years", "periods"])
def test_empty_selector_returns_no_rows(spark, selector):
    df = monday_readings(spark, [1])
    places = frame(spark, "places", TWO_PLACES)
    assert extract.slice_readings(df, places, **{selector: None}).count() == 1
    assert extract.slice_readings(df, places, **{selector: []}).isEmpty()


def test_time_filters_apply_to_floored_timestamps(spark):
    df = readings(
        spark, [(1, at("10:10"), 1), (1, at("10:16"), 2), (1, at("10:29"), 3)]
    )
    places = frame(spark, "places", TWO_PLACES)
    filtered_df = extract.slice_readings(df, places, start=at("10:05"), end=at("10:20"))
    assert values(filtered_df, "ts", "occupancy") == [(at("10:15"), 3)]

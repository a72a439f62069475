"""Tests for the trickiest rule of each query, using synthetic rows and hand-computed results."""

import json
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.errors import PySparkException

from crowdgauge.operators import filters
from crowdgauge.operators.correlation import place_correlation
from crowdgauge.operators.readings import build_slot_series
from crowdgauge.plans.live import compare_to_baseline
from crowdgauge.queries.catalog import QUERIES
from tests.rows import at, frame, with_seq, readings, values, write_tables

GYM, POOL = (1, 1, "Gym", 5), (2, 1, "Pool", 6)
MONDAY = at().date()


@pytest.fixture
def run(spark, tmp_path):
    """Return a query runner. Readings are `(place_id, ts, occupancy, ...)` in arrival order."""

    def run_query(name, rows=(), **tables):
        data_dir = write_tables(tmp_path, readings=with_seq(rows), **tables)
        return values(QUERIES[name](spark, data_dir))

    return run_query


def polls(*counts):
    bodies = [
        (time, json.dumps([{"IdRecinto": 5, "Ocupacion": n}])) for time, n in counts
    ]
    return with_seq((1, at(time), body) for time, body in bodies)


def log(*lines, name="counts_2021_week_01.csv"):
    csv_lines = [f'monday,{time},"{{{entries}}}"' for time, entries in lines]
    return [(1, name, line_no, text) for line_no, text in enumerate(csv_lines, start=1)]


def test_merge_feeds_falls_back_from_null_to_earlier_count_or_next_feed(run):
    rows = [
        (1, at("10:00"), 4),
        (1, at("10:01"), None),
        (1, at("11:00"), None),
        (9, at(), 1),
    ]
    log_rows = log(
        ("10:00", "'Gym': (6, 0)"),
        ("11:00", "'Gym': (7, 0)"),
        ("12:05", "'Gym': (8, 0)"),
    )
    log_rows += log(("12:00", "'Gym': (9, 0)"), name="z_2021_week_01.csv")
    snapshots = polls(("10:00", 5), ("11:00", -2), ("11:14", "x"), ("12:00", None))
    assert run(
        "merge_feeds", rows, snapshots=snapshots, weekly_logs=log_rows, places=[GYM]
    ) == [
        (1, at("10:00"), 4, "reading", 3),
        (1, at("11:00"), 0, "snapshot", 2),
        (1, at("12:00"), 9, "log", 1),
    ]


def test_feed_agreement_compares_only_slots_present_in_both_feeds(run):
    rows = [(1, at("10:00"), 4), (1, at("11:00"), 9), (1, at("12:00"), 1)]
    snapshots = polls(("10:00", 5), ("11:00", 6))
    log_rows = log(("12:00", "'Gym': (1, 0)"))
    assert run(
        "feed_agreement", rows, snapshots=snapshots, weekly_logs=log_rows, places=[GYM]
    ) == [
        (1, "reading", "log", 1, 0, 0, 0),
        (1, "reading", "snapshot", 2, 2, 2, 1),
    ]


def test_refresh_changes_distinguishes_null_count_from_missing_row(run):
    stored_rows = [(1, at("10:00"), None), (1, at("11:00"), None), (1, at("12:00"), -3)]
    stored_rows += [(1, at("13:00"), None), (1, at(weeks=1), 5), (2, at(), 5)]
    fresh_rows = [(1, at("10:00"), None), (1, at("11:00"), 0), (1, at("12:00"), 0)]
    fresh_rows += [(1, at("14:00"), None)]
    assert run("refresh_changes", stored_rows, fresh_readings=with_seq(fresh_rows)) == [
        (1, at("11:00"), "changed", None, 0),
        (1, at("13:00"), "removed", None, None),
        (1, at("14:00"), "added", None, None),
    ]


def test_backtest_removes_outliers_from_lookback_but_not_target_week(run):
    # Week 4's lookback has an outlier threshold of 71.25, leaving 10 and 11 for a baseline of 10.
    counts = {0: 10, 1: 11, 2: 100, 3: 4, 8: 7}
    rows = [(1, at(weeks=week), count) for week, count in counts.items()]
    assert [row[2:] for row in run("baseline_backtest", rows)] == [
        (1, 1, 0, None, None),
        (2, 1, 1, 1, 1),
        (3, 1, 1, 90, 90),
        (4, 1, 1, 6, -6),
        (9, 1, 0, None, None),
    ]


def test_range_label_starts_on_profile_weekday_and_ends_on_current_monday(run):
    daily_counts = [(datetime(2021, 2, 3, 10), 20), (datetime(2021, 3, 3, 10), 13)]
    daily_counts += [(datetime(2021, 3, 8), 9)]
    assert run("baseline_profiles", [(1, *day) for day in daily_counts]) == [
        (1, 1, 2, 600, 13, 1, "03/03/2021 - 08/03/2021"),
        (1, 4, 2, 600, 13, 1, "10/02/2021 - 08/03/2021"),
        (1, 12, 2, 600, 16, 2, "16/12/2020 - 08/03/2021"),
        (1, 52, 2, 600, 16, 2, "11/03/2020 - 08/03/2021"),
    ]


def test_year_over_year_uses_364_day_offset(run):
    rows = [
        (1, at(days=-364), 8),
        (1, at(days=-365), 50),
        (1, at(days=-366), 60),
        (1, at(), 12),
    ]
    rows += [
        (1, at("11:00"), 70),
        (2, at(days=-364), 0),
        (2, at("11:00", days=-364), 1),
    ]
    rows += [(2, at(), 0), (2, at("12:00"), 1)]
    assert run("year_over_year", rows) == [
        (1, 2021, 1, 1, 12, 8, 1.5),
        (2, 2021, 1, 1, 0, 0, None),
    ]


def test_moving_window_spans_calendar_days_and_skips_closed_days(run):
    rows = [(1, at(), 10), (1, at("11:00"), 30), (1, at(days=1), 0)]
    rows += [(1, at(days=27), 4), (1, at("12:00", days=28), 8)]
    assert run("moving_daily_mean", rows) == [
        (1, MONDAY, 20, 1, 20, 30),
        (1, MONDAY + timedelta(27), 4, 2, 12, 30),
        (1, MONDAY + timedelta(28), 8, 2, 6, 8),
    ]


def test_reading_quality_ignores_nulls_in_conflicts_and_treats_zero_capacity_as_unlimited(
    run,
):
    rows = [(1, at(), 5, 0), (1, at("10:00:00.001"), None), (1, at("11:00"), -1, 9)]
    rows += [(1, at("11:14"), 10, 9), (9, at(), 9, 9)]
    assert run("reading_quality", rows, places=[GYM, POOL]) == [
        (1, True, 4, 2, 1, 1, 1, 1, 2, at(), at("11:14")),
        (2, True, 0, 0, 0, 0, 0, 0, 0, None, None),
        (9, False, 1, 1, 0, 0, 0, 0, 0, at(), at()),
    ]


def test_coverage_includes_weeks_without_readings(run):
    rows = [
        (1, at(), 1),
        (1, at("10:05"), None),
        (1, at("10:15"), None),
        (1, at("10:45"), 0),
    ]
    rows += [(1, at("03:00", weeks=2), 1), (1, at(weeks=5), None)]
    assert run(
        "collection_coverage", rows, places=[GYM], opening_hours=[(1, 0, 595, 645)]
    ) == [
        (1, 2021, 1, 4, 2, 0.5),
        (1, 2021, 2, 4, 0, 0),
        (1, 2021, 3, 4, 0, 0),
    ]


def test_counter_balance_keeps_negative_counts_and_exact_timestamps(run):
    rows = [
        (1, at(), 3, 0, 5, 2),
        (1, at("10:01"), -4, 0, 5, 2),
        (1, at("10:02"), 1, 0, 5, 2),
    ]
    rows += [(1, at("10:03"), 99, 0, 5, 2), (1, at("10:03"), 3, 0, None, 2)]
    assert run("counter_balance", rows) == [(1, MONDAY, 3, 2, 7, -2, at("10:01"))]


def test_capacity_is_forward_filled_only_from_rows_with_non_null_count(run):
    rows = [(1, at("09:00"), 5), (1, at(), 10, 20), (1, at("11:00"), None, 5)]
    rows += [(1, at(weeks=5), 30), (1, at(weeks=6), 5, 0), (1, at(weeks=7), 5)]
    assert run("capacity_utilisation", rows) == [
        (1, 2021, 1, 1, 0.5, 0.5, 0),
        (1, 2021, 2, 1, 1.5, 1.5, 1),
    ]


def test_best_times_exclude_last_hour_before_closing_and_break_ties_by_earliest_slot(
    run,
):
    counts = {
        "09:30": 1,
        "10:00": 5,
        "10:15": 1,
        "10:30": 5,
        "11:00": 9,
        "11:30": 2,
        "12:00": 1,
    }
    rows = [(1, at(time), count) for time, count in counts.items()]
    best_times = run(
        "best_times_to_visit", rows, places=[GYM], opening_hours=[(1, 0, 600, 750)]
    )
    assert [row[2:] for row in best_times] == [
        *[("busiest", 1, 660, 9), ("busiest", 2, 600, 5), ("busiest", 3, 630, 5)],
        *[("quietest", 1, 690, 2), ("quietest", 2, 600, 5), ("quietest", 3, 630, 5)],
    ]


def test_rollup_aggregates_every_grain_from_individual_readings(run):
    rows = [(1, at(weeks=-2), 1), (1, at("11:00"), 2), (1, at("12:00"), 6)]
    rows += [(2, at(), 31), (9, at(), 9)]
    assert run("occupancy_rollup", rows, places=[GYM, POOL]) == [
        ("all", None, None, None, 4, 10, 4, 31),
        ("centre", 1, None, None, 4, 10, 4, 31),
        ("place", 1, 1, None, 3, 3, 2, 6),
        ("place", 1, 2, None, 1, 31, 31, 31),
        ("place_year", 1, 1, 2020, 1, 1, 1, 1),
        ("place_year", 1, 1, 2021, 2, 4, 4, 6),
        ("place_year", 1, 2, 2021, 1, 31, 31, 31),
    ]


def test_year_start_uses_iso_year_and_year_uses_calendar_year(run):
    rows = [
        (1, datetime(2019, 12, 31, 14, 59), None),
        (1, datetime(2021, 1, 1, 15), None),
    ]
    assert [row[1:] for row in run("selector_values", rows)] == [
        *[("period", "afternoon", 2), ("period", "morning", 1)],
        *[("weekday", "friday", 2), ("weekday", "tuesday", 1)],
        *[("year", "2019", 2), ("year", "2021", 1), ("year_start", "2020-01-01", 1)],
    ]


def test_monthly_means_are_ordered_by_month_then_year_descending(run):
    daily_counts = [
        (2019, 1, 7, 9),
        (2020, 1, 6, 2),
        (2020, 1, 7, 3),
        (2020, 12, 2, 5),
        (2021, 1, 1, 7),
    ]
    assert run(
        "monthly_means_labelled",
        [(1, datetime(*day), count) for *day, count in daily_counts],
    ) == [
        (1, 2020, 1, "Enero", 2, 2),
        (1, 2020, 12, "Diciembre", 5, 3),
        (1, 2021, 1, "Enero", 7, 1),
    ]


def test_log_catalog_counts_missing_weeks_across_53_week_year(run):
    file_names = [
        "a_2020_w_52.csv",
        "a_2021_w_02.csv",
        "a_2021_w_53.csv",
        "b_2021_w_02.csv",
    ]
    log_rows = [(1, name, 1, "x") for name in file_names] + [
        (1, file_names[0], 2, "x\r")
    ]
    second_monday = date(2021, 1, 11)
    assert [row[2:] for row in run("log_file_catalog", weekly_logs=log_rows)] == [
        (2, 1, 2020, 52, date(2020, 12, 21), date(2020, 12, 28), None),
        (1, 0, 2021, 2, second_monday, second_monday, 2),
        (1, 0, None, None, None, None, None),
        (1, 0, 2021, 2, second_monday, second_monday, 2),
    ]


def test_log_layout_preserves_key_order_and_duplicates_but_ignores_values(run):
    log_rows = log(
        ("11:00", "'Pool (2, 5)': (1, None), 'Gym': (1, 2, 3, 4)"),
        ("9:05", "'Pool (2, 5)': (7, 8), 'Gym': (0, 0, 0, 0)"),
        ("11:00", "'Gym': (1, 2), 'Gym': (1, 2)"),
        ("12:00", "'Gym': (1, 2, 3)"),
    )
    assert run("log_layout_history", weekly_logs=log_rows) == [
        (1, "'Gym': 2, 'Gym': 2", at("11:00"), at("11:00"), 1),
        (1, "'Pool (2, 5)': 2, 'Gym': 4", at("09:05"), at("11:00"), 2),
    ]


def test_normalized_names_match_only_within_same_centre(run):
    log_rows = log(
        ("10:00", "'Gym': (1, 2), 'gym ': (1, 2), 'spa': (1, 2)"),
        ("11:00", "'gym ': (1, 2)"),
    )
    assert run(
        "unregistered_names", weekly_logs=log_rows, places=[GYM, (3, 2, "Spa", 1)]
    ) == [
        (1, "gym ", 2, at("10:00"), at("11:00"), 1),
        (1, "spa", 1, at("10:00"), at("10:00"), None),
    ]


def test_polling_cadence_ignores_late_poll_and_day_with_too_few_readings(run):
    def make_day_rows(day_offset, step_minutes, n_rows):
        return [
            (1, at(days=day_offset) + timedelta(minutes=step_minutes * n), 1)
            for n in range(n_rows)
        ]

    rows = [
        *make_day_rows(0, 30, 8),
        (1, at("10:15"), 1),
        *make_day_rows(1, 15, 7),
        *make_day_rows(2, 30, 8),
        *make_day_rows(3, 15, 8),
    ]
    thursday = MONDAY + timedelta(3)
    assert run("polling_cadence", rows) == [
        (1, 15, thursday, thursday, 1),
        (1, 30, MONDAY, MONDAY + timedelta(2), 2),
    ]


def test_row_is_dropped_once_lateness_past_slot_end_reaches_limit(run):
    times = ["10:00", "11:15", "10:14", "10:15"]
    rows = [(2, at(weeks=9), 1), *[(1, at(time), 1) for time in times]]
    assert run("lateness_limit_losses", rows)[:3] == [
        (1, 15, 4, 2, 2, 1),
        (1, 60, 4, 1, 1, 0),
        (1, 360, 4, 0, 0, 0),
    ]


def test_gap_to_misdated_reading_is_interpolated_within_opening_hours(run):
    rows = [(1, at(), 0), (1, at(weeks=5200), 5200)]
    filled_days = run(
        "fill_gaps_across_days", rows, places=[GYM], opening_hours=[(1, 0, 590, 610)]
    )
    assert filled_days == [
        (1, MONDAY + timedelta(weeks=n), 1, 0 < n < 5200, n) for n in range(5201)
    ]


@pytest.mark.parametrize("pairs, years", [(False, [2019, 2020]), (True, [2019])])
def test_crossfilter_uses_valid_part_of_invalid_year_month_unless_pairs_is_set(
    spark, monkeypatch, pairs, years
):
    monkeypatch.setattr(filters, "SCAN_RANGES", 1)
    df = readings(
        spark, [(1, datetime(y, m, 1), 1) for y in (2019, 2020, 2021) for m in (1, 2)]
    )
    selected_months = frame(
        spark, "month_picks", [(2019, 1), (2020, 13), (9999, 12), (-5, 1)]
    )
    filtered_df = filters.crossfilter_months(df, selected_months, pairs)
    assert values(filtered_df, "ts") == [datetime(year, 1, 1) for year in years]


def test_place_filter_keeps_slots_from_whole_centre(spark):
    df = readings(
        spark, [(1, at(), 4), (2, at("11:00"), 5), (1, at("11:00", weeks=1), 6)]
    )
    places = frame(spark, "places", [GYM, POOL])
    as_of = at("12:00", weeks=1)
    single_place_df = compare_to_baseline(
        df, places, as_of, 1, chosen=places.filter("place_id = 1")
    )
    all_places_df = compare_to_baseline(df, places, as_of, 1)
    assert values(single_place_df) == values(all_places_df.filter("place_id = 1"))
    assert (660, "current", 6) in values(single_place_df, "slot", "series", "people")


def test_readings_without_seq_must_be_aligned_to_quarter_hours(spark):
    unordered_df = readings(spark, [(1, at("10:07"), 1), (1, at("10:09"), 2)]).drop(
        "seq"
    )
    with pytest.raises(PySparkException, match="must lie on quarter hours"):
        build_slot_series(unordered_df).collect()


def test_correlation_is_numerically_stable_for_counts_near_int_max(spark):
    offsets = np.array([[0, 1, 2, 70_000], [3, 1, 4, 1]])
    rows = [
        (1 + p, at(days=day), 2**31 - 1 - int(n))
        for (p, day), n in np.ndenumerate(offsets)
    ]
    correlation_df = place_correlation(
        readings(spark, rows), frame(spark, "places", [GYM, POOL])
    )
    assert values(correlation_df, "correlation") == [
        pytest.approx(np.corrcoef(offsets)[0, 1], rel=1e-12)
    ]

"""Tests for operators that compare consecutive raw readings, including across block boundaries."""

from datetime import timedelta

from crowdgauge.operators import correlation, flows, quality, runs
from crowdgauge.queries import usage_sql
from crowdgauge.queries.inputs import read_cleaned
from crowdgauge.sources.tables import read_table
from tests.comparing import assert_matches_sql
from tests.rows import at, readings, values


def every(minutes, start, rows):
    return [
        (1, start + timedelta(minutes=minutes * n), *row) for n, row in enumerate(rows)
    ]


def test_frozen_counter_run_spans_blocks_but_ends_at_midnight(spark):
    df = readings(spark, every(60, at("03:00"), [(5,)] * 24))
    assert values(runs.find_frozen_counters(df)) == [
        (1, at("03:00"), at("23:00"), 5, 21)
    ]


def test_count_change_within_block_splits_run(spark):
    df = readings(spark, every(60, at("02:00"), [(5,)] * 6 + [(6,)] + [(5,)] * 6))
    assert values(runs.find_frozen_counters(df), "first_ts", "last_ts") == [
        (at("02:00"), at("07:00")),
        (at("09:00"), at("14:00")),
    ]


def test_crowding_episode_spans_midnight_but_splits_on_long_gap(spark):
    rows = every(30, at("23:30"), [(10, 10), (12, 10), (None, 10), (11, 10), (50, 0)])
    assert values(runs.find_crowding_episodes(readings(spark, rows))) == [
        (1, at("23:30"), at("00:00", days=1), 2, 12),
        (1, at("01:00", days=1), at("01:00", days=1), 1, 11),
    ]


def test_reverting_to_previous_capacity_starts_new_period(spark):
    rows = every(1, at(), [(0, 20), (0, 0), (0, 9), (0, None), (0, 20)]) + [
        (1, at(weeks=9), 0, 20)
    ]
    assert values(runs.build_capacity_history(readings(spark, rows))) == [
        (1, at("10:00"), at("10:01"), 20, 1),
        (1, at("10:01"), at("10:02"), 0, 1),
        (1, at("10:02"), at("10:04"), 9, 1),
        (1, at("10:04"), None, 20, 2),
    ]


def test_flows_restart_from_zero_after_counter_reset_and_midnight(spark):
    totals = [(0, 0, 5, 1), (0, 0, 9, 4), (0, 0, 2, 6), (0, 0, 3, 6), (0, 0, 1, 1)]
    hourly_df = flows.compute_hourly_flows(
        readings(spark, every(30, at("22:00"), totals))
    )
    assert [row[2:] for row in values(hourly_df)] == [(9, 4, 0), (3, 6, 1), (1, 1, 0)]


def test_stay_time_caps_reading_duration_at_30_minutes(spark):
    rows = [
        (1, at("10:50"), 4, 0, 4),
        (1, at("11:00:30"), 2, 0, 6),
        (1, at("14:00"), 9, 0, None),
    ]
    stay_df = flows.compute_daily_stay_time(readings(spark, rows))
    assert values(stay_df, "person_minutes", "visits", "mean_stay") == [
        (4 * 10.5 + 2 * 30, 6, 17)
    ]


def test_early_arrival_marks_rows_late_in_all_later_range_partitions(spark):
    rows = [(1, at(days=2))] + every(1, at(), [()] * 999)
    lateness_df = quality.late_arrivals(readings(spark, rows))
    assert values(lateness_df) == [(1, 1000, 999, 999, 999, 172_800)]


def test_tiled_correlation_matches_reference_sql(spark, medium_data):
    places = read_table(spark, medium_data, "places")
    tiled_df = correlation.place_correlation(
        read_cleaned(spark, medium_data), places, tile_places=2
    )
    assert_matches_sql(tiled_df, medium_data, usage_sql.PLACE_CORRELATION)

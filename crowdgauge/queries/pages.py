"""Queries for the dashboard pages, baselines and selectors."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from crowdgauge.operators import baseline, charts, daily, profiles, reshape
from crowdgauge.plans import live, statistics
from crowdgauge.queries.inputs import read_cleaned, read_series
from crowdgauge.queries.settings import AS_OF
from crowdgauge.sources.tables import read_table, read_tables

IntFilter = Collection[int] | None


def day_curve(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    weekdays: IntFilter = None,
) -> DataFrame:
    """Return week-to-date readings for the live page, with an outlier-robust axis limit."""
    return live.day_curve(read_table(spark, data_dir, "readings"), as_of, weekdays)


def current_vs_baseline(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    weeks: int = 4,
    weekdays: IntFilter = None,
) -> DataFrame:
    """Compare the current week with the cleaned mean of the preceding weeks for the live page."""
    readings, places = read_tables(spark, data_dir, "readings", "places")
    return live.compare_to_baseline(readings, places, as_of, weeks, weekdays)


def rest_of_day_outlook(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, weeks: int = 4
) -> DataFrame:
    """Forecast each place's occupancy for the rest of the day, given that day's readings so far."""
    return live.forecast_rest_of_day(
        read_table(spark, data_dir, "readings"), as_of, weeks
    )


def baseline_profiles(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the live page's baselines for all four lookback windows and all weekdays."""
    return baseline.baseline_profiles(read_table(spark, data_dir, "readings"), as_of)


def baseline_backtest(spark: SparkSession, data_dir: str, weeks: int = 4) -> DataFrame:
    """Backtest the live baseline against every past week and return its error metrics."""
    return baseline.baseline_backtest(read_series(spark, data_dir, by_week=True), weeks)


def temporal_comparison(
    spark: SparkSession, data_dir: str, years: IntFilter = None
) -> DataFrame:
    """Build the comparison page: cleaned means by month, weekday, period of day and half hour."""
    return statistics.build_temporal_comparison(
        read_table(spark, data_dir, "readings"), years
    ).combined


def temporal_crossfilter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the comparison page cross-filtered by the selected months, using uncleaned data."""
    readings, selected_months = read_tables(spark, data_dir, "readings", "month_picks")
    return statistics.temporal_crossfilter(readings, selected_months).combined


def picked_months_weekday_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekday means for the selected (year, month) pairs, cleaning after filtering."""
    readings, selected_months = read_tables(spark, data_dir, "readings", "month_picks")
    return profiles.weekday_means(
        statistics.build_selected_series(
            readings, selected_months, pairs=True, clean=True
        )
    )


def monthly_means_labelled(
    spark: SparkSession, data_dir: str, years: IntFilter = (AS_OF.year - 1, AS_OF.year)
) -> DataFrame:
    """Compute monthly means for `years`, with the comparison chart's labels and sort order."""
    cleaned_df = statistics.build_cleaned_series(
        read_table(spark, data_dir, "readings"), years
    )
    monthly_df = charts.calendar_order(
        profiles.monthly_means(cleaned_df), by=("month", "year")
    )
    return charts.format_labels(monthly_df).select(
        "place_id", "year", "month", "month_label", "people", "chart_order"
    )


def weekday_slot_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot cleaned means into weekday rows and half-hour columns for the default heatmap."""
    return reshape.weekday_slot_matrix(
        profiles.slot_profile(read_cleaned(spark, data_dir))
    )


def annual_overview(
    spark: SparkSession,
    data_dir: str,
    years: IntFilter = None,
    since: int | None = None,
    periods: Collection[str] | None = None,
) -> DataFrame:
    """Build the annual page: daily peak and mean, weekly level and trend line."""
    readings = read_table(spark, data_dir, "readings")
    return statistics.build_annual_overview(readings, years, since, periods).combined


def afternoon_daily_series(
    spark: SparkSession, data_dir: str, since: int = AS_OF.year - 1
) -> DataFrame:
    """Return the annual chart's afternoon peak and mean series in long format from `since` on."""
    readings = read_table(spark, data_dir, "readings")
    daily_stats, axis_limits = statistics.compute_annual_daily_stats(
        readings, since=since, periods=["afternoon"]
    )
    return daily.explode_daily_series(daily_stats.join(axis_limits, "place_id")).select(
        "place_id", "date", "series", "people", "peak", "mean", "axis_top"
    )


def season_overview(
    spark: SparkSession, data_dir: str, years: IntFilter = None
) -> DataFrame:
    """Build the seasons page: cleaned means per season by year, weekday and period of day."""
    return statistics.build_season_overview(
        read_table(spark, data_dir, "readings"), years
    ).combined


def calendar_overview(
    spark: SparkSession, data_dir: str, years: IntFilter = None
) -> DataFrame:
    """Build the calendar page: mean and afternoon-minus-morning delta for each day of the year."""
    return statistics.calendar_overview(
        read_table(spark, data_dir, "readings"), years
    ).combined


def calendar_matrices(
    spark: SparkSession, data_dir: str, years: IntFilter = None
) -> DataFrame:
    """Return the two calendar heatmaps as month-by-day matrices."""
    return reshape.build_calendar_matrices(calendar_overview(spark, data_dir, years))


def selector_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each place's selector options: years, weekdays, periods and year start dates."""
    return charts.selector_values(read_table(spark, data_dir, "readings"))

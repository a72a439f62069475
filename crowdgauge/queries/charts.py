"""Queries for individual charts, for callers that don't need a whole page."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from crowdgauge.operators import baseline, charts, daily, profiles, reshape
from crowdgauge.plans import live
from crowdgauge.queries.inputs import read_cleaned, read_cleaned_days
from crowdgauge.queries.settings import AS_OF
from crowdgauge.sources.tables import read_table


def slot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned mean occupancy per place, weekday and half hour, with display labels."""
    return charts.format_labels(profiles.slot_profile(read_cleaned(spark, data_dir)))


def season_year_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned means and reading counts per season and year."""
    return profiles.season_year_means(read_cleaned(spark, data_dir))


def season_weekday_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned means and reading counts per season and weekday."""
    return profiles.season_weekday_means(read_cleaned(spark, data_dir))


def season_period_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned means and reading counts per season and period of day."""
    return profiles.season_period_means(read_cleaned(spark, data_dir))


def period_delta_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return afternoon minus morning occupancy, pivoted to months as rows and days as columns."""
    period_means = profiles.compute_calendar_period_means(read_cleaned(spark, data_dir))
    return reshape.build_period_delta_matrix(
        profiles.compute_calendar_day_means(period_means)
    )


def distinct_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak and unrounded mean for each day a place was open."""
    return daily.deduplicate_days(daily.with_day_stats(read_cleaned(spark, data_dir)))


def daily_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the annual chart's daily peak and mean series for all years, in long format."""
    return daily.unpivot_daily_stats(read_cleaned_days(spark, data_dir))


def year_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the annual chart's markers for years in which a place was open in ISO week 1."""
    return charts.year_starts(read_cleaned_days(spark, data_dir))


def common_slots(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, weeks: int = 4
) -> DataFrame:
    """Return the week-to-date slots that have a baseline, not a fallback, in the live comparison."""
    readings = read_table(spark, data_dir, "readings")
    current = baseline.week_values(live.get_week_to_date(readings, as_of), "current")
    return baseline.common_slots(
        current, baseline.baseline_profile(readings, as_of, weeks)
    )

"""Queries for daily occupancy statistics and trends over time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from crowdgauge.operators import daily, trend
from crowdgauge.plans import statistics
from crowdgauge.queries.inputs import read_cleaned, read_cleaned_days
from crowdgauge.queries.settings import AS_OF
from crowdgauge.schemas import WEEK_KEY
from crowdgauge.sources.tables import read_table


def annotate_day_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the daily peak and mean occupancy to each cleaned reading."""
    annotated_df = daily.with_day_stats(read_cleaned(spark, data_dir))
    return annotated_df.select("place_id", "ts", "occupancy", "day_peak", "day_mean")


def busiest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each place's days by mean occupancy relative to its overall mean."""
    return daily.rank_busiest_days(read_cleaned_days(spark, data_dir))


def moving_daily_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing four-week moving average of each place's daily mean."""
    return daily.moving_daily_mean(read_cleaned_days(spark, data_dir))


def weekly_trend_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly levels from daily means only and fit a trend over calendar time."""
    weekly_df = trend.compute_weekly_level(
        read_cleaned_days(spark, data_dir), basis="mean"
    )
    return trend.fit_weekly_trend(weekly_df, x="calendar").select(
        "place_id", *WEEK_KEY, "week_date", "week_index", "week_level", "trend", "slope"
    )


def monthly_trend(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build the trends page: each place's monthly mean and its trend over the last two years."""
    return statistics.build_trends_overview(
        read_table(spark, data_dir, "readings"), as_of
    )


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month with 52 weeks earlier, using only slots present in both periods."""
    return trend.year_over_year(read_cleaned(spark, data_dir))


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date of the strongest level shift in each place's daily peaks."""
    return trend.level_shifts(read_cleaned_days(spark, data_dir))

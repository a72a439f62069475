"""Queries for forecasting, clustering, robust fitting, counter repair and anomaly detection."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from crowdgauge.models import (
    daily_fits,
    forecast,
    full_days,
    neighbours,
    repair,
    rhythms,
)
from crowdgauge.models import unusual_days as day_scores
from crowdgauge.operators.daily import aggregate_daily_stats
from crowdgauge.queries.inputs import read_cleaned_days, read_series
from crowdgauge.sources.folders import create_scratch_folder
from crowdgauge.sources.releases import publish_table
from crowdgauge.sources.tables import read_tables


def forecast_occupancy(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2021, 3, 1)
) -> DataFrame:
    """Return readings from `cutoff` onward with model and naive forecasts from earlier data."""
    model_dir = create_scratch_folder(spark, "forecast-model")
    return forecast.run_holdout_forecast(
        read_series(spark, data_dir), cutoff, model_dir
    )


def predict_full_days(
    spark: SparkSession, data_dir: str, cutoff: date = date(2021, 2, 15)
) -> DataFrame:
    """Predict the probability that a place reaches capacity on each date from `cutoff` onward."""
    return full_days.predict_full_days(read_series(spark, data_dir), cutoff)


def cluster_place_profiles(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Cluster places by hourly profile, publish a cluster summary and return the assignments."""
    assignments = rhythms.cluster_profiles(
        rhythms.build_hourly_profiles(read_series(spark, data_dir)), k
    )
    cluster_summary = rhythms.summarize_clusters(assignments)
    publish_table(cluster_summary, create_scratch_folder(spark, "clusters"), "clusters")
    return assignments.drop("profile")


def similar_places(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find each place's `k` nearest neighbours by hourly profile, across all centres."""
    return neighbours.find_similar_places(
        rhythms.build_hourly_profiles(read_series(spark, data_dir)), k
    )


def robust_peak_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a trend to each place's daily peaks that is robust to spikes and special events."""
    return daily_fits.fit_robust_peak_trend(
        aggregate_daily_stats(read_series(spark, data_dir))
    )


def week_weekday_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each place's daily means into a weekly level plus a weekday effect."""
    return daily_fits.decompose_week_weekday(read_cleaned_days(spark, data_dir))


def unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each day by the distance between its occupancy curve and the place's typical curve."""
    return day_scores.score_unusual_days(read_series(spark, data_dir))


def repair_counter_resets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each slot's count with an estimate corrected for counter resets and freezes."""
    return repair.repair_counter_resets(
        *read_tables(spark, data_dir, "readings", "places")
    )

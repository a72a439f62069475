"""Exact and approximate queries for capacity, visitor flows and cross-place aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crowdgauge.jobs import statistics
from crowdgauge.operators import correlation, flows, profiles, runs, sketches, usage
from crowdgauge.queries.inputs import read_cleaned, read_series
from crowdgauge.sources.folders import create_scratch_folder
from crowdgauge.sources.tables import read_table, read_tables


def capacity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity interval of each capacity value per place."""
    return runs.build_capacity_history(read_table(spark, data_dir, "readings"))


def capacity_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly occupancy relative to capacity for each place."""
    return usage.capacity_utilisation(read_series(spark, data_dir))


def crowding_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the episodes in which a place stayed at or above its capacity."""
    return runs.find_crowding_episodes(read_table(spark, data_dir, "readings"))


def hourly_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly arrivals and departures from the cumulative entry and exit counters."""
    return flows.compute_hourly_flows(read_table(spark, data_dir, "readings"))


def daily_stay_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total person-minutes and mean visit duration per place and day."""
    return flows.compute_daily_stay_time(read_table(spark, data_dir, "readings"))


def best_times_to_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three quietest and three busiest half-hour slots per place and weekday."""
    profile_df = profiles.slot_profile(read_cleaned(spark, data_dir))
    places_df, opening_hours_df = read_tables(
        spark, data_dir, "places", "opening_hours"
    )
    return usage.best_times_to_visit(profile_df, places_df, opening_hours_df)


def centre_daily_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each centre's daily peak occupancy, summed across its places."""
    places_df = read_table(spark, data_dir, "places")
    return usage.compute_centre_daily_peaks(read_series(spark, data_dir), places_df)


def occupancy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up mean, median and peak occupancy by centre, place and year, with a grand total."""
    places_df = read_table(spark, data_dir, "places")
    return usage.occupancy_rollup(read_cleaned(spark, data_dir), places_df)


def place_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise occupancy correlation between places in the same centre."""
    places_df = read_table(spark, data_dir, "places")
    return correlation.place_correlation(read_cleaned(spark, data_dir), places_df)


def approx_slot_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles per place, weekday and slot using bounded-size sketches."""
    return sketches.approx_slot_quartiles(read_series(spark, data_dir))


def approx_ceiling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each place's median and chart ceiling from stored weekly sketches."""
    return statistics.update_ceilings(
        spark, data_dir, create_scratch_folder(spark, "ceilings")
    )


def approx_active_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of reporting places and slots per month, per year and overall."""
    return sketches.approx_active_places(read_table(spark, data_dir, "readings"))

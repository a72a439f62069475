"""Data quality queries for feed faults, gaps, late arrivals and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crowdgauge.jobs.history import FEED_INPUTS
from crowdgauge.operators import drift, merging, quality, runs
from crowdgauge.queries.inputs import read_series
from crowdgauge.sources.tables import read_table, read_tables


def reading_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, conflicting, null, negative and over-capacity readings per place."""
    return quality.reading_quality(*read_tables(spark, data_dir, "readings", "places"))


def collection_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed and expected slot counts per place and week."""
    tables = read_tables(spark, data_dir, "readings", "places", "opening_hours")
    return quality.collection_coverage(*tables)


def collector_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals within opening hours in which a centre reported no readings."""
    tables = read_tables(spark, data_dir, "readings", "places", "opening_hours")
    return quality.find_collector_outages(*tables)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far out of order each place's readings arrive."""
    return quality.late_arrivals(read_table(spark, data_dir, "readings"))


def frozen_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in which a counter was stuck at the same non-zero value for hours."""
    return runs.find_frozen_counters(read_table(spark, data_dir, "readings"))


def counter_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile occupancy with entries minus exits, per place and day."""
    return quality.counter_balance(read_table(spark, data_dir, "readings"))


def lateness_limit_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and slots each place would lose under lateness thresholds of up to a week."""
    return quality.lateness_limit_losses(read_table(spark, data_dir, "readings"))


def feed_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement among stored readings, raw snapshots and legacy logs where they overlap."""
    return merging.feed_agreement(
        merging.feed_counts(*read_tables(spark, data_dir, *FEED_INPUTS))
    )


def polling_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the periods in which each place was polled at 30-minute or 15-minute intervals."""
    return drift.polling_cadence(read_table(spark, data_dir, "readings"))


def observed_opening_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each centre's opening hours from occupancy and compare with the configured hours."""
    places, opening_hours = read_tables(spark, data_dir, "places", "opening_hours")
    return drift.infer_opening_hours(
        read_series(spark, data_dir), places, opening_hours
    )


def unregistered_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names in the logs that match no registered place and suggest a match for each."""
    return drift.unregistered_names(
        *read_tables(spark, data_dir, "weekly_logs", "places")
    )

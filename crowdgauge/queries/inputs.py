"""Input DataFrames shared by the predefined queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crowdgauge.operators.cleaning import clean_readings
from crowdgauge.operators.daily import aggregate_cleaned_days
from crowdgauge.operators.readings import build_slot_series
from crowdgauge.sources.tables import read_table


def read_series(spark: SparkSession, data_dir: str, by_week: bool = False) -> DataFrame:
    """Read the stored readings as a series with one count per place and 15-minute slot."""
    return build_slot_series(read_table(spark, data_dir, "readings"), by_week)


def read_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the slot series with outliers and closed days removed."""
    return clean_readings(read_series(spark, data_dir))


def read_cleaned_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily aggregates of the cleaned slot series."""
    return aggregate_cleaned_days(read_series(spark, data_dir))

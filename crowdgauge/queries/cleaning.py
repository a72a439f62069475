"""Queries for cleaning, slicing and gap filling."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from crowdgauge.jobs import statistics
from crowdgauge.operators import cleaning, gaps, hours, reshape
from crowdgauge.operators.readings import with_calendar
from crowdgauge.plans import extract
from crowdgauge.queries.inputs import read_cleaned, read_series
from crowdgauge.queries.settings import AS_OF
from crowdgauge.sources.folders import create_scratch_folder
from crowdgauge.sources.tables import read_table, read_tables

WIDE_COLUMNS = {"gym": "Gym", "pool": "Pool", "spin_room": "Spin Room", "hall": "Hall"}


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every place's history with outliers and closed days removed."""
    return read_cleaned(spark, data_dir).select("place_id", "ts", "occupancy")


def slot_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact quartiles and outlier fences per place, weekday and slot."""
    return cleaning.compute_slot_quartiles(read_series(spark, data_dir))


def outlier_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings flagged as outliers by the default fence or the IQR fence."""
    return cleaning.find_outlier_readings(read_series(spark, data_dir))


def closed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a place was closed, flagging centre-wide closures."""
    return cleaning.find_closed_days(
        read_series(spark, data_dir), read_table(spark, data_dir, "places")
    )


def clean_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat cleaning until convergence and summarize the remaining readings per place."""
    return statistics.clean_until_stable(
        spark, data_dir, create_scratch_folder(spark, "stable")
    )


def opening_hours_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings taken during their centre's opening hours."""
    places, opening_hours = read_tables(spark, data_dir, "places", "opening_hours")
    filtered = hours.filter_opening_hours(
        read_series(spark, data_dir), places, opening_hours
    )
    return with_calendar(filtered, "dow", "slot").select(
        "place_id", "ts", "dow", "slot", "occupancy"
    )


def fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample half-hourly and incomplete days to the 15-minute grid, within opening hours."""
    places, opening_hours = read_tables(spark, data_dir, "places", "opening_hours")
    return gaps.fill_gaps(read_series(spark, data_dir), places, opening_hours)


def fill_gaps_across_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps across nights and missing weeks, and count the filled slots per place and day."""
    return statistics.fill_series(
        spark, data_dir, create_scratch_folder(spark, "filled")
    )


def slice_readings(
    spark: SparkSession,
    data_dir: str,
    names: Collection[str] | None = ("Gym", "Pool"),
    weekdays: Collection[int] | None = (AS_OF.weekday(),),
    start: datetime | None = datetime(2018, 10, 1),
    end: datetime | None = AS_OF,
    years: Collection[int] | None = (2019, 2021),
    periods: Collection[str] | None = ("afternoon",),
) -> DataFrame:
    """Return the readings matching the filters; by default Wednesday afternoons in gyms and pools."""
    readings, places = read_tables(spark, data_dir, "readings", "places")
    return extract.slice_readings(
        readings, places, names, weekdays, start, end, years, periods
    )


def places_wide(
    spark: SparkSession, data_dir: str, columns: Mapping[str, str] = WIDE_COLUMNS
) -> DataFrame:
    """Pivot each centre's readings to one column per selected place."""
    places = read_table(spark, data_dir, "places")
    return reshape.pivot_places(read_series(spark, data_dir), places, columns)

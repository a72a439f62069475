"""Extraction of a chart's underlying readings using the dashboard's filters."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from crowdgauge.functions.timeparts import slot_end
from crowdgauge.operators import filters
from crowdgauge.operators.readings import build_slot_series


def _ceil_to_slot(ts: datetime | None) -> datetime | None:
    return None if ts is None else slot_end(ts - timedelta.resolution)


def slice_readings(
    readings: DataFrame,
    places: DataFrame,
    names: Collection[str] | None = None,
    weekdays: Collection[int] | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
    years: Collection[int] | None = None,
    periods: Collection[str] | None = None,
) -> DataFrame:
    """Return the uncleaned series of registered places, with any given filters applied.

    `start` is inclusive and `end` exclusive; both apply to timestamps floored to their slot.
    """
    selected_places = (
        None if names is None else filters.find_places_by_name(places, names)
    )
    filtered = (
        readings.transform(
            filters.filter_time_range, _ceil_to_slot(start), _ceil_to_slot(end)
        )
        .transform(filters.filter_years, years)
        .transform(filters.filter_weekday, weekdays)
        .transform(filters.filter_periods, periods)
        .transform(filters.filter_places, selected_places)
    )
    series = build_slot_series(filtered).select("place_id", "ts", "occupancy")
    enriched = series.join(
        places if selected_places is None else selected_places, "place_id"
    )
    return enriched.select("place_id", "centre_id", "place", "ts", "occupancy")

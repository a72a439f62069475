"""Detect feeds that have drifted from their configuration or their past collection pattern."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdgauge.operators.logs import parse_dated_lines
from crowdgauge.operators.readings import (
    collect_reported_slots,
    with_calendar,
    with_centre_id,
)
from crowdgauge.schemas import LOG_PLACE_KEY
from crowdgauge.sources.log_format import decode_payload


def polling_cadence(readings: DataFrame, min_slots: int = 8) -> DataFrame:
    """Return the periods in which each place was polled every 15 or every 30 minutes.

    A day has a 15-minute cadence if over 25% of its slots fall on minute 15 or 45, so that a few
    late polls don't change its classification. Days with fewer than `min_slots` slots are skipped.
    """
    date_window = Window.partitionBy("place_id").orderBy("date")
    quarter_hour_share = "size(filter(slots, slot -> slot % 30 = 15)) / size(slots)"
    return (
        collect_reported_slots(readings)
        .filter(F.size("slots") >= min_slots)
        .withColumn(
            "cadence_minutes", F.expr(f"IF({quarter_hour_share} > 0.25, 15, 30)")
        )
        .withColumn(
            "changed",
            F.col("cadence_minutes") != F.lag("cadence_minutes").over(date_window),
        )
        .withColumn("period_no", F.count_if("changed").over(date_window))
        .groupBy("place_id", "period_no", "cadence_minutes")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count("*").alias("n_days"),
        )
        .drop("period_no")
    )


def infer_opening_hours(
    series: DataFrame, places: DataFrame, opening_hours: DataFrame
) -> DataFrame:
    """Compare observed and configured opening hours per centre and weekday.

    `usual_first` and `usual_last` are the median first and last occupied slots. `days_outside`
    counts the days with occupancy outside the configured hours, which a collector would miss.
    """
    is_within_hours = (
        "coalesce(first_slot >= open_slot AND last_slot <= close_slot, false)"
    )
    return (
        with_calendar(
            with_centre_id(series.filter("occupancy > 0"), places),
            "date",
            "dow",
            "slot",
        )
        .groupBy("centre_id", "dow", "date")
        .agg(F.min("slot").alias("first_slot"), F.max("slot").alias("last_slot"))
        .join(opening_hours, ["centre_id", "dow"], "left")
        .groupBy("centre_id", "dow", "open_slot", "close_slot")
        .agg(
            F.median("first_slot").alias("usual_first"),
            F.median("last_slot").alias("usual_last"),
            F.count("*").alias("n_days"),
            F.expr(f"count_if(NOT {is_within_hours}) AS days_outside"),
        )
    )


def unregistered_names(log_lines: DataFrame, places: DataFrame) -> DataFrame:
    """Return logged names that match no place in their centre and so are missing from merged feeds.

    `likely_place_id` is the centre's lowest place id whose name matches when case and leading or
    trailing spaces are ignored.
    """
    normalized_name = F.lower(F.trim("place")).alias("loose_name")
    name_lookup = places.groupBy("centre_id", normalized_name).agg(
        F.min("place_id").alias("likely_place_id")
    )
    aggregates = {
        "n_lines": F.count("*"),
        "first_ts": F.min("ts"),
        "last_ts": F.max("ts"),
    }
    return (
        decode_payload(parse_dated_lines(log_lines))
        .groupBy(*LOG_PLACE_KEY)
        .agg(*[expr.alias(name) for name, expr in aggregates.items()])
        .join(places, list(LOG_PLACE_KEY), "left_anti")
        .select("*", normalized_name)
        .join(name_lookup, ["centre_id", "loose_name"], "left")
        .select(*LOG_PLACE_KEY, *aggregates, "likely_place_id")
    )

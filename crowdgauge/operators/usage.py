"""Utilisation and peak-time metrics for places and centres."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdgauge.operators.daily import peak_sort_key
from crowdgauge.operators.hours import HOURS_COLUMNS, with_place_hours
from crowdgauge.operators.readings import with_calendar, with_centre_id


def capacity_utilisation(series: DataFrame) -> DataFrame:
    """Compute occupancy as a fraction of capacity per place and month.

    Null capacities are forward-filled. Readings that still lack a positive capacity are dropped.
    """
    fill_window = (
        Window.partitionBy("place_id")
        .orderBy("ts")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled = series.withColumn(
        "capacity", F.last("capacity", ignorenulls=True).over(fill_window)
    )
    utilisation = F.col("occupancy") / F.col("capacity")
    return (
        with_calendar(filled.filter(F.col("capacity") > 0), "year", "month")
        .groupBy("place_id", "year", "month")
        .agg(
            F.count("*").alias("n_readings"),
            F.avg(utilisation).alias("mean_load"),
            F.max(utilisation).alias("peak_load"),
            F.count_if(utilisation >= 1).alias("full_slots"),
        )
    )


def best_times_to_visit(
    profile: DataFrame,
    places: DataFrame,
    opening_hours: DataFrame,
    top_n: int = 3,
    visit_minutes: int = 60,
) -> DataFrame:
    """Return the `top_n` quietest and busiest slots per place and weekday of a slot profile.

    Only slots within opening hours and at least `visit_minutes` before closing are ranked.
    """
    opens_at, closes_at = (F.get(name, F.col("dow")) for name in HOURS_COLUMNS)
    weekday_window = Window.partitionBy("place_id", "dow")
    ranks = {
        "quietest": F.row_number().over(weekday_window.orderBy("people", "slot")),
        "busiest": F.row_number().over(
            weekday_window.orderBy(F.desc("people"), "slot")
        ),
    }
    return (
        with_place_hours(profile, places, opening_hours)
        .filter(
            (F.col("slot") >= opens_at) & (F.col("slot") + visit_minutes <= closes_at)
        )
        .withColumns(ranks)
        .unpivot(
            ["place_id", "dow", "slot", "people"], list(ranks), "kind", "slot_rank"
        )
        .filter(F.col("slot_rank") <= top_n)
        .select("place_id", "dow", "kind", "slot_rank", "slot", "people")
    )


def compute_centre_daily_peaks(series: DataFrame, places: DataFrame) -> DataFrame:
    """Return each centre's daily peak occupancy, with its time and the top contributing place."""
    # Pack the ordering (highest occupancy, then lowest id) into one number to avoid a sort aggregate.
    occupancy_key = F.col("occupancy").cast("decimal(10,0)") * F.lit(str(2**64)).cast(
        "decimal(20,0)"
    )
    centre_totals = (
        with_centre_id(series, places)
        .groupBy("centre_id", "ts")
        .agg(
            F.sum("occupancy").alias("total"),
            F.count("*").alias("reporting"),
            F.max_by("place_id", occupancy_key - F.col("place_id")).alias("top"),
        )
    )
    peak_columns = {
        "peak_ts": "ts",
        "places_reporting": "reporting",
        "top_place_id": "top",
    }
    return (
        with_calendar(centre_totals, "date")
        .groupBy("centre_id", "date")
        .agg(
            F.max("total").alias("peak_total"),
            *[
                F.max_by(c, peak_sort_key("total")).alias(name)
                for name, c in peak_columns.items()
            ],
        )
    )


def occupancy_rollup(series: DataFrame, places: DataFrame) -> DataFrame:
    """Roll up count, mean, exact median and peak by place and year, place, centre, and overall.

    Readings are pre-aggregated into a frequency table of occupancy values, so even the overall
    median needs only one entry per distinct value rather than one per reading.
    """
    rollup_keys = ("centre_id", "place_id", "year")
    grain = (
        F.when(F.grouping("centre_id") == 1, "all")
        .when(F.grouping("place_id") == 1, "centre")
        .when(F.grouping("year") == 1, "place")
        .otherwise("place_year")
    )
    frequencies = (
        with_calendar(series, "year").groupBy("place_id", "year", "occupancy").count()
    )
    occupancy = F.col("occupancy")
    count = F.col("count")
    return (
        with_centre_id(frequencies, places)
        .rollup(*map(F.col, rollup_keys))
        .agg(
            grain.alias("grain"),
            F.sum(count).alias("n_readings"),
            (F.sum(occupancy.cast("double") * count) / F.sum(count)).alias("mean"),
            F.percentile(occupancy, 0.5, count).alias("median"),
            F.max(occupancy).alias("peak"),
        )
        .select("grain", *rollup_keys, "n_readings", "mean", "median", "peak")
    )
